"""Benchmark passages in documents, with small edits.

A document holds an item if some stretch of it turns into the item's whole text by
edits of at most ``EDITS`` of its length. Lengths and edits count UTF-8 bytes after
A-Z is lowered and white space made equal.

By the q-gram lemma such a stretch shares at least m - q + 1 - k*q of its q-grams
with an item of m bytes and k edits, all within k diagonals of each other. Three
steps use that: windows with too few q-grams of any item of similar length go
first; in the rest, shared q-grams are counted per item in overlapping bands of
diagonals; bands that reach the bound are verified by alignment within the band.

Items are read in lots of ``LOT`` bytes, so memory does not grow with their number;
each lot is one more pass over the documents. Items shorter than q bytes, and null
ones, are never found. Null texts hold nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.llm.frames import packed
from medreg.llm.texts import U64, Slice, slices

Q, EDITS = 8, 0.08
LOT = 4 << 20
_BITS = 22
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number."""
    out = data.astype(U64)
    for span in (1, 2, 4):
        out = out[:-span] | (out[span:] << U64(8 * span))
    return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * U64(0x9E3779B97F4A7C15)) >> U64(64 - _BITS)).astype(np.int64)


def _crowded(places: np.ndarray, window: int, least: int) -> np.ndarray:
    """Which of the sorted places share some stretch of ``window`` with others, at least ``least`` in all?"""
    last = places[least - 1:]
    first = places[:len(last)]
    full = last - first < window
    begin = np.searchsorted(places, last[full] - window, "right")
    end = np.searchsorted(places, first[full] + window)
    return np.cumsum(np.bincount(begin, minlength=len(places) + 1) - np.bincount(end, minlength=len(places) + 1))[:-1] > 0


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits that turn the item into a stretch of the text, on diagonals
    (place in text minus place in item) from low to high, and the stretch's end."""
    steps = np.arange(high - low + 1)
    padded = np.full(len(item) + high - low + 1, 256, np.int16)  # 256 equals no byte
    a, b = max(0, low), min(len(text), low + len(padded))
    if a < b:
        padded[a - low:b - low] = text[a:b]
    place = steps + low
    cost = np.where((place >= 0) & (place <= len(text)), 0, 1 << 20)
    for i, byte in enumerate(item):
        new = cost + (padded[i:i + len(steps)] != byte)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - steps) + steps
    end = steps + low + len(item)
    cost = np.where(end <= len(text), cost, 1 << 20)
    best = int(cost.argmin())
    return int(cost[best]), int(end[best])


class Items:
    """Benchmark texts with their q-grams, grouped by similar length."""

    def __init__(self, texts: list[tuple[int, str]]):
        folded = [(i, _FOLD[np.frombuffer(t.encode(), np.uint8)]) for i, t in texts]
        self.items = sorted(((i, t) for i, t in folded if len(t) >= Q), key=lambda x: len(x[1]))
        self.edits = [min(int(EDITS * len(t)), (len(t) - Q) // Q) for _, t in self.items]
        self.least = [len(t) - Q + 1 - k * Q for (_, t), k in zip(self.items, self.edits, strict=True)]
        self.groups = []
        sizes = [int(math.log(len(t), 1.25)) for _, t in self.items]
        for size in sorted(set(sizes)):
            mine = [n for n, s in enumerate(sizes) if s == size]
            grams = np.concatenate([_grams(self.items[n][1]) for n in mine])
            owner = np.repeat(mine, [len(self.items[n][1]) - Q + 1 for n in mine])
            place = np.concatenate([np.arange(len(self.items[n][1]) - Q + 1) for n in mine])
            order, table = np.argsort(grams, kind="stable"), np.zeros(1 << _BITS, bool)
            table[_slot(grams)] = True
            window = max(len(self.items[n][1]) + self.edits[n] for n in mine)
            self.groups.append((table, grams[order], owner[order], place[order], window, min(self.least[n] for n in mine)))
        self.any = np.logical_or.reduce([g[0] for g in self.groups]) if self.groups else None

    def _candidates(self, data: np.ndarray):
        """Item and lowest and highest diagonal of every band that reaches its bound."""
        grams = _grams(data)
        slots = _slot(grams)
        shared = np.flatnonzero(self.any[slots])
        slots = slots[shared]
        for table, known, owner, place, window, least in self.groups:
            at = shared[table[slots]]
            at = at[_crowded(at, window, least)]
            if not len(at):
                continue
            first, last = (np.searchsorted(known, grams[at], side) for side in ("left", "right"))
            count = last - first
            which = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
            item, diagonal = owner[which], np.repeat(at, count) - place[which]
            width = np.array(self.edits)[item] + 1
            band = np.floor_divide(diagonal, width)
            keys, found = np.unique(np.stack([np.tile(item, 2), np.concatenate([band, band - 1])]), axis=1, return_counts=True)
            for n, b in keys[:, found >= np.array(self.least)[keys[0]]].T.tolist():
                yield n, b * (self.edits[n] + 1), (b + 2) * (self.edits[n] + 1) - 1

    def search(self, part: Slice) -> list[tuple[int, int, int, int, int]]:
        """Text (place in the slice), item id, start, end (bytes) and edits of every item found."""
        best: dict[tuple, tuple] = {}
        data = _FOLD[part.data]
        if len(data) < Q or not self.groups:
            return []
        for n, low, high in self._candidates(data):
            item_id, item = self.items[n]
            middle = min(max((low + high + len(item)) // 2, 0), len(data) - 1)
            text = int(np.searchsorted(part.offsets, middle, "right")) - 1
            for t in range(max(0, text - 1), min(text + 2, len(part.offsets) - 1)):  # a band may touch the next text
                a, b = int(part.offsets[t]), int(part.offsets[t + 1])
                k = self.edits[n]
                if min(b, high + k + len(item)) - max(a, low - k) < len(item) - k:
                    continue  # too little of the text lies in the band
                edits, end = align(item, data[a:b], low - a - k, high - a + k)
                if edits <= k:
                    back = data[a:a + end][::-1]
                    start = end - align(item[::-1], back, -k, k)[1]
                    key = (t, item_id, end // len(item))
                    best[key] = min(best.get(key, (k + 1,)), (edits, start, end))
        return [(t, i, start, end, edits) for (t, i, _), (edits, start, end) in sorted(best.items())]


def _lots(benchmark: DataFrame, id_col: str, text_col: str):
    """Items in lots of bounded size."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lots = size // LOT + 1
    for lot in range(lots):
        yield Items([(r.id, r.text) for r in items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(lots)) == lot).collect()])


def _matches(items: Items):
    def run(batches):
        for batch in batches:
            ids, out = batch.column("doc_id").to_pylist(), []
            for part in slices(batch.column("text")):
                for t, item, start, end, edits in items.search(part):
                    raw = part.data[part.offsets[t]:part.offsets[t + 1]].tobytes()
                    at = [len(raw[:x].decode(errors="ignore")) for x in (start, end)]
                    out.append((ids[t + part.rows.start], item, *at, edits))
            columns = list(zip(*out, strict=True)) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "item_id", "start", "end", "edits"])
    return run


def _clean(items: Items, text_col: str):
    def run(batches):
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for part in slices(batch.column("row").field(text_col)):
                keep[[part.rows.start + found[0] for found in items.search(part)]] = False
            yield batch.filter(pa.array(keep))
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` (characters) and ``edits`` of every passage found."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = [rows.mapInArrow(_matches(items), "doc_id long, item_id long, start long, end long, edits long")
             for items in _lots(benchmark, item_col, item_text_col)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                     item_text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    rows = packed(docs)
    for items in _lots(benchmark, item_col, item_text_col):
        rows = rows.mapInArrow(_clean(items, text_col), rows.schema)
    return rows.select("row.*")
