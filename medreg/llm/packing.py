"""Packing of tokenized documents into training sequences of fixed length.

A document's tokens are the ids of its text and an end id. Only documents longer
than a sequence are cut, into full pieces and a rest. Pieces are dealt at random
into lots of about ``LOT`` pieces, each packed in one task: best fit in order of
falling length, then a local search over all underfull sequences that empties them
by moving pieces and by swapping one or two pieces for one, accepting what raises the
sum of squared fills. A lot leaves about one sequence partly filled, so packing lots
apart costs a few sequences in ten thousand at any size.

Tokenization works on distinct words: normaliser and splitting rule of the
vocabulary act within runs of text between ASCII white space, so a text's ids are
those of its words in a row. Null texts count as empty and consist of the end id.
Null and repeated ids stay apart as rows of their own.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LOT = 20_000
CACHED_WORDS = 1_500_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit bytes, computed once per word."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > 1 and word[-1] in b".," and 97 <= word[-2] <= 122:  # always tokens of their own
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        """Ids of a text. The vocabulary ignores case, so A-Z are lowered first, but not in
        words that may hold a special token, whose names do mind case."""
        words = text.encode()
        if b"<|" in words:
            return b"".join(self[w if b"<|" in w else w.lower()] for w in words.split())
        return b"".join(map(self.__getitem__, words.lower().split()))


@lru_cache(1)
def _word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def _pieces(path: str, size: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        ids_of = _word_ids(path)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = ids_of.text_ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*out, strict=True)) if out else [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Sequences as lists of places in ``lengths``: each piece, longest first,
    goes where it leaves the least room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free, bin), in order
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        if free > lengths[i]:
            insort(room, (free - lengths[i], b))
    return bins


def _exchange(a: int, bins: list[list[int]], fill: np.ndarray, length: np.ndarray, where: np.ndarray,
              open_: np.ndarray, size: int) -> bool:
    """The exchange with sequence ``a`` that fills another, fuller one most: one or two pieces of
    ``a`` for one or none. Every such exchange raises the sum of squared fills."""
    mine = np.array(bins[a])
    own, first, held = np.unique(length[mine], return_index=True, return_counts=True)  # equal lengths are as good as each other
    i, j = np.triu_indices(len(own))
    able = (i < j) | (held[i] > 1)
    i, j = np.concatenate([np.arange(len(own)), i[able]]), np.concatenate([np.full(len(own), -1), j[able]])
    taken = own[i] + np.where(j < 0, 0, own[j])
    order = np.argsort(taken, kind="stable")
    taken = taken[order]
    # what may leave: each piece of the fuller underfull sequences, or nothing
    fuller = np.flatnonzero((fill >= fill[a]) & (fill < size))
    fuller = fuller[fuller != a]
    out = open_[np.isin(where[open_], fuller, kind="table")]
    target = np.concatenate([fuller, where[out]])
    less = np.concatenate([np.zeros(len(fuller), np.int64), length[out]])
    at = np.searchsorted(taken, size - fill[target] + less, "right") - 1
    gain = np.where(at >= 0, taken[at] - less, 0)
    if not len(gain) or gain.max() <= 0:
        return False
    best = int(gain.argmax())
    b, pick = int(target[best]), order[at[best]]
    moved = [int(mine[first[i[pick]]])]
    if j[pick] >= 0:
        moved.append(next(int(p) for p in mine if length[p] == own[j[pick]] and p != moved[0]))
    back = [int(out[best - len(fuller)])] if best >= len(fuller) else []
    bins[a] = [p for p in bins[a] if p not in moved] + back
    bins[b] = [p for p in bins[b] if p not in back] + moved
    where[moved], where[back] = b, a
    fill[a] -= gain[best]
    fill[b] += gain[best]
    return True


def local_search(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Exchange pieces between underfull sequences, emptying the least full first, until no
    fewer sequences can hold them or no exchange is left."""
    length, fill = np.array(lengths, np.int64), np.array([sum(lengths[i] for i in b) for b in bins], np.int64)
    where = np.empty(len(length), np.int64)
    for b, pieces in enumerate(bins):
        where[pieces] = b
    left, better, fewest = len(bins), True, -(-sum(lengths) // size)
    while better and fewest < left:
        better, stuck = False, set()  # what sequences hold that found no exchange since the last one
        open_ = np.flatnonzero(fill[where] < size)
        for a in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[a] < size and (held := tuple(sorted(lengths[i] for i in bins[a]))) not in stuck:
                if _exchange(a, bins, fill, length, where, open_, size):
                    better, stuck = True, set()
                else:
                    stuck.add(held)
            left = int(np.count_nonzero(fill))
            if left == fewest:
                break
    return [b for b in bins if b]


def _pack(size: int):
    def run(key, table):
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table.column("length").to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, b in enumerate(local_search(best_fit(lengths, size), lengths, size)):
            at = 0
            for i in b:
                sequence[i], offset[i] = (key[0].as_py() << 32) + number, at
                at += lengths[i]
        return table.drop_columns("lot").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
    return run


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` in the
    document's ids, ``ids_crc32`` of the ids, ``sequence_id`` and ``offset`` in it.
    ``vocabulary``: path of a tokenizers file that executors can open."""
    from medreg.llm.frames import cut

    pieces = cut(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                 .mapInArrow(_pieces(vocabulary, size, end_id), PIECE))
    lots = max(1, round(pieces.count() / LOT))
    return (pieces.withColumn("lot", F.pmod(F.xxhash64(*pieces.columns), F.lit(lots)).cast("long"))
            .groupBy("lot").applyInArrow(_pack(size), f"{PIECE}, sequence_id long, offset long"))
