"""Removal of word windows that an earlier document already holds.

A window is ``n`` consecutive words of one document. Every word covered by a
window whose word sequence also starts in a document with a smaller id goes;
windows are judged on the input, not on what is left of it.

Every window has a Rabin-Karp hash, and Spark finds the smallest document per
hash. Few windows need a row of their own for that:

* A window's anchor is the smallest hash among its runs of ``ANCHOR_WORDS``
  words. Equal windows have equal anchors, so a window whose anchor occurs in one
  document only is unique.
* Neighbouring windows with the same anchor form a stretch, and equal stretches
  hold equal windows. If an earlier document has the same stretch, all its
  windows go. The others, one document per distinct stretch, are counted window
  by window, and only where an anchor has several stretches.

Hashes have 64 bits, and a false match needs a collision between windows whose
anchors are both shared.

Null texts have no words. Rows with a null id come after all others and never
remove words from each other. Rows that repeat an id with the same text get the
same result; one id with several texts never removes words from itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.llm.frames import LAST_ID, cut, keyed
from medreg.llm.texts import Words, mix, rolling_hash, slices, sliding_min, span_sums

ANCHOR_WORDS = 10


def _anchors(hashes: np.ndarray, n: int) -> np.ndarray:
    k = min(ANCHOR_WORDS, n)
    return sliding_min(rolling_hash(hashes, k), n - k + 1)


def _stretches(words: Words, n: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first word and number of windows of every stretch, and its text."""
    hashes = words.hashes()
    anchor, inside = _anchors(hashes, n), words.within(n)
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (words.text[1:len(anchor)] != words.text[:len(anchor) - 1])
    start = np.flatnonzero(new)
    stop = np.minimum(np.append(start[1:], len(anchor)), words.first[words.text[start] + 1] - n + 1)
    return anchor[start], mix(span_sums(hashes, start, stop + n - 1)), start, stop - start, words.text[start]


def _stretch_rows(n: int):
    def run(batches):
        for batch in batches:
            keys, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "rank"))
            for part in slices(batch.column("text")):
                words = part.words()
                if len(words.starts) < n:
                    continue
                anchor, stretch, start, count, text = _stretches(words, n)
                at = text + part.rows.start
                columns = (anchor.view(np.int64), stretch.view(np.int64), ids[at], keys[at],
                           (start - words.first[text]).astype(np.int32), count.astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 names=["anchor", "stretch", "rank", "key", "place", "count"])
    return run


def _window_rows(n: int):
    """Hash and place of every window of the stretches listed with a text."""
    def run(batches):
        for batch in batches:
            found = [np.zeros((0, 4), np.int64)]
            ids, keys = (batch.column(c).to_pylist() for c in ("doc_id", "key"))
            for doc_id, key, text, listed in zip(ids, keys, batch.column("text"), batch.column("open"), strict=True):
                part = next(slices(pa.array([text.as_py()], pa.string())))
                hashes = rolling_hash(part.words().hashes(), n).view(np.int64)
                places = np.unique(np.concatenate([np.arange(x["place"], x["place"] + x["count"]) for x in listed.as_py()]))
                found.append(np.stack(np.broadcast_arrays(
                    hashes[places], LAST_ID if doc_id is None else doc_id, key, places), axis=1))
            columns = np.concatenate(found).T.copy()
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:3]), pa.array(columns[3].astype(np.int32))],
                                             names=["window", "rank", "key", "place"])
    return run


def removed_windows(rows: DataFrame, n: int) -> DataFrame:
    """``key`` and ``spans`` (first word, number of windows): a row's windows that
    start in an earlier document too. ``rows`` as from ``keyed``."""
    stretches = (rows.withColumn("rank", F.coalesce("doc_id", F.lit(LAST_ID)))
                 .mapInArrow(_stretch_rows(n), "anchor long, stretch long, rank long, key long, place int, count int"))
    shared = (stretches.groupBy("anchor").agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
              .filter("low < high").select("anchor"))
    stretches = cut(stretches.join(shared, "anchor"))
    first = stretches.groupBy("anchor", "stretch").agg(F.min("rank").alias("low"))
    varied = (first.groupBy("anchor").agg((F.min("stretch") < F.max("stretch")).alias("varied"))
              .filter("varied"))
    judged = stretches.join(first, ["anchor", "stretch"])
    whole = judged.filter("low < rank").select("key", "place", "count")
    open_ = (judged.filter("low = rank").join(varied, "anchor")
             .groupBy("key").agg(F.collect_list(F.struct("place", "count")).alias("open")))
    windows = rows.join(open_, "key").mapInArrow(_window_rows(n), "window long, rank long, key long, place int")
    earlier = windows.groupBy("window").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).filter("low < high")
    single = windows.join(earlier, "window").filter("low < rank").select("key", "place", F.lit(1).alias("count"))
    return whole.union(single).groupBy("key").agg(F.collect_list(F.struct("place", "count")).alias("spans"))


def _covered(spans: pa.StructArray, n_words: int, n: int) -> np.ndarray:
    place, count = (spans.field(i).to_numpy() for i in (0, 1))
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, place, 1)
    np.subtract.at(edge, place + count + n - 1, 1)
    return np.cumsum(edge[:-1]) > 0


def _kept(n: int):
    def run(batches):
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if spans.is_valid:
                    gone = _covered(spans.values, len(words), n)
                    words = [w for w, x in zip(words, gone.tolist(), strict=True) if not x]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])
    return run


def remove_repeated_windows(docs: DataFrame, n: int = 50, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the words left, joined by one space."""
    rows = keyed(docs, id_col, text_col)
    return (rows.join(removed_windows(rows, n), "key", "left")
            .mapInArrow(_kept(n), "doc_id long, n_words long, n_removed long, kept string"))
