"""Near-duplicate documents by SimHash fingerprints.

A text is lower-cased (A-Z), cut into words, and every run of ``shingle`` words
(joined by one space; the whole text if it is shorter) is hashed with XXH64,
seed 42. A fingerprint bit is set if it is set in over half of the hashes; a
text without words has fingerprint zero. Documents link if their fingerprints
differ in at most ``max_bits`` bits, and groups are the connected components.

Links are searched among distinct fingerprints. Fingerprints that differ in at
most b bits agree on one of b + 1 blocks of bits, so each goes into one shard
per block, keyed by the block's value. A shard is searched with a vantage-point
tree: fingerprints are split at the median distance from a vantage point, and
the triangle inequality limits the search across the split to the two zones next
to it. On its own such a tree prunes little here, because distances between
unrelated 64-bit fingerprints all lie near 32 bits; the blocks do most of the
pruning. Shards above ``TILE`` fingerprints are cut into chunks, and every pair
of chunks is a task of its own. A search returns links that connect what is
connected, not every pair.

Null texts have no words. Null ids stay in the result, and a group's id is the
smallest id that is not null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.llm.components import smallest_reachable
from medreg.llm.frames import cut, keyed
from medreg.llm.texts import U64

TILE = 8192
LEAF = 512
_LOW_BITS = U64(0x0101010101010101)


def _shingle_hashes(text: str, shingle: int) -> np.ndarray:
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, U64)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), (ends[min(shingle, len(words)) - 1:] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b], 42) for a, b in spans], U64)


def fingerprint(text: str, shingle: int = 4) -> int:
    hashes = _shingle_hashes(text, shingle)
    if not len(hashes):
        return 0
    counts = np.zeros((8, 8), np.int64)  # [bit within byte, byte]
    cuts = np.arange(0, len(hashes), 255)  # a byte holds sums up to 255
    for bit in range(8):
        sums = np.add.reduceat((hashes >> U64(bit)) & _LOW_BITS, cuts)
        counts[bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(hashes)).T.reshape(-1)  # bit i of the fingerprint
    return int(np.packbits(bits, bitorder="little").view(U64)[0])


def _fingerprints(shingle: int):
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column("text")], U64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])
    return run


def _join(a: np.ndarray, b: np.ndarray, most: int, found: list) -> None:
    """Links between ``a`` and ``b``: all if they are few, else such as connect the same ones."""
    near = np.bitwise_count(a[:, None] ^ b[None, :]) <= most
    rows, cols = np.nonzero(np.triu(near, 1) if a is b else near)
    if len(rows) <= 4 * (len(a) + len(b)):
        found.append(np.stack([a[rows], b[cols]], axis=1))
        return
    for row in range(len(a)):
        new = near[row].copy()
        if not new.any():
            continue
        mine, cols = np.zeros(len(a), bool), np.zeros(len(b), bool)
        while new.any():  # all that this row can reach within the block
            cols |= new
            mine |= (reached := near[:, new].any(axis=1))
            new = near[reached].any(axis=0) & ~cols
        near[mine] = False
        ends = np.concatenate([a[mine], b[cols]])
        found.append(np.stack([np.full_like(ends, a[row]), ends], axis=1))


def close_links(prints: np.ndarray, most: int, found: list) -> None:
    """Add links that connect all fingerprints within ``most`` bits of each other."""
    todo = [prints]
    while todo:
        part = todo.pop()
        if len(part) > LEAF:
            away = np.bitwise_count(part ^ part[0]).astype(np.int16)
            middle = int(np.median(away))
            inner, outer = part[away <= middle], part[away > middle]
            if len(inner) and len(outer):
                todo += [inner, outer]
                edge = part[(away <= middle) & (away > middle - most)], part[(away > middle) & (away <= middle + most)]
                _blocks(*edge, most, found)
                continue
        _blocks(part, part, most, found)


def _blocks(a: np.ndarray, b: np.ndarray, most: int, found: list) -> None:
    for i in range(0, len(a), LEAF):
        for j in range(i if a is b else 0, len(b), LEAF):
            left = a[i:i + LEAF]
            _join(left, left if a is b and i == j else b[j:j + LEAF], most, found)


def _search(most: int):
    """Links within each tile; tiles come as consecutive rows of sorted partitions."""
    def links(tile: np.ndarray) -> pa.RecordBatch:
        found: list[np.ndarray] = []
        for part in np.split(tile, np.flatnonzero((tile[1:, :4] != tile[:-1, :4]).any(axis=1)) + 1):
            prints, mine, other = part[:, 5].view(U64), part[:, 4], part[0, 3]
            if part[0, 2] == other:
                close_links(prints, most, found)
            else:
                _blocks(prints[mine != other], prints[mine == other], most, found)
        pairs = np.concatenate(found) if found else np.zeros((0, 2), U64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, i].copy().view(np.int64)) for i in (0, 1)], names=["a", "b"])

    def run(batches):
        held = np.zeros((0, 6), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1)])
            new = np.flatnonzero((held[1:, :4] != held[:-1, :4]).any(axis=1))
            if len(new):
                yield links(held[:new[-1] + 1])
                held = held[new[-1] + 1:]
        if len(held):
            yield links(held)
    return run


def linked_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``most`` bits."""
    bounds = [round(i * 64 / (most + 1)) for i in range(most + 2)]
    shards = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << (hi - lo)) - 1).alias("value"))
        for i, (lo, hi) in enumerate(zip(bounds, bounds[1:], strict=False))])).alias("shard")).select("fingerprint", "shard.*")
    sizes = shards.groupBy("block", "value").agg(F.ceil(F.count("*") / TILE).cast("int").alias("chunks"))
    dealt = (shards.join(sizes.filter("chunks > 1"), ["block", "value"], "left")
             .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("mine", F.pmod(F.xxhash64("fingerprint"), "chunks").cast("int"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("block", "value", F.least("mine", "partner").alias("chunk"),
                     F.greatest("mine", "partner").alias("other"), "mine", "fingerprint"))
    tile = ["block", "value", "chunk", "other"]
    return dealt.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_search(most), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``."""
    prints = cut(keyed(docs, id_col, text_col).mapInArrow(_fingerprints(shingle), "doc_id long, fingerprint long"))
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    roots = smallest_reachable(linked_fingerprints(lowest.select("fingerprint"), max_bits))
    groups = (lowest.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")))
    ids = groups.groupBy("root").agg(F.min("low").alias("component_id"))
    return (prints.join(groups.join(ids, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
