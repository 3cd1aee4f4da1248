"""Removal of runs of lines that occur earlier in the corpus.

Lines are hashed without outer white space; blank ones don't count. A run repeats
if it has ``run`` lines, or fewer with over ``words`` words: short lines recur by
chance, long ones (often whole paragraphs) don't. Every window of lines that is
enough for a run is counted by its hash, except where smaller such windows cover
it. Overlapping windows that occur earlier join into one repeated run. A run stays
in the document with the smallest id, where it comes first, and goes elsewhere.

Null texts stay null. Rows with a null id come last. Only removed lines leave a
text; the others keep their bytes and order. Rows that repeat an id and a text
keep both copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.llm.frames import LAST_ID, packed, row_key
from medreg.llm.texts import U64, mix


def _lines(text: str) -> tuple[list[str], list[int]]:
    """All lines, and the places of those that are not blank."""
    lines = text.split("\n")
    return lines, [i for i, line in enumerate(lines) if line.strip()]


def _windows(text: str, run: int, words: int) -> np.ndarray:
    """Hash (two numbers), first line and number of lines of every window that is enough for a run."""
    lines = [s for line in text.split("\n") if (s := line.strip())]
    hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(s) for s in lines]), U64).reshape(-1, 2)
    ends = np.cumsum([0, *[len(s.split()) for s in lines]])
    total, smaller, found = np.zeros_like(hashes), np.zeros(len(lines) + 1, bool), [np.zeros((0, 4), np.int64)]
    for n in range(1, min(run, len(lines)) + 1):
        total = mix(total[:len(lines) - n + 1] + hashes[n - 1:])
        enough = (ends[n:] - ends[:-n] > words) | (n == run)
        at = np.flatnonzero(enough & ~(smaller[:-1] & smaller[1:]))
        found.append(np.column_stack([total[at].view(np.int64), at, np.full(len(at), n)]))
        smaller = enough
    return np.concatenate(found)


def _all_windows(run: int, words: int):
    def rows(batches):
        for batch in batches:
            found = [_windows(text.as_py() or "", run, words) for text in batch.column("text")]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            hashes = np.concatenate([np.zeros((0, 4), np.int64), *found])
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(hashes[:, i].copy()) for i in range(4)], batch.column("rank").take(row), batch.column("key").take(row)],
                names=["high", "low", "place", "lines", "rank", "key"])
    return rows


def _without(text_at: int):
    def rows(batches):
        for batch in batches:
            row = batch.column("row")
            fields = [row.field(i) for i in range(row.type.num_fields)]
            texts = fields[text_at].to_pylist()
            for i, places in enumerate(batch.column("places").to_pylist()):
                if places:
                    lines, solid = _lines(texts[i])
                    gone = {k for p in places for k in solid[p["place"]:p["place"] + p["lines"]]}
                    texts[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
            fields[text_at] = pa.array(texts, row.type.field(text_at).type)
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, fields=list(row.type))], names=["row"])
    return rows


def remove_repeated_lines(docs: DataFrame, run: int = 3, words: int = 50, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` without later copies of lines in a row: ``run`` or more, or fewer with over ``words`` words."""
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("rank"),
                       F.col(text_col).alias("text"))
    found = rows.mapInArrow(_all_windows(run, words), "high long, low long, place long, lines long, rank long, key long")
    where = F.struct("rank", "key", "place")
    first = (found.groupBy("high", "low").agg(F.min(where).alias("first"), F.max(where).alias("last"))
             .filter("first < last").select("high", "low", "first"))
    later = (found.join(first, ["high", "low"]).filter(where > F.col("first"))
             .groupBy("key").agg(F.collect_set(F.struct("place", "lines")).alias("places")))
    whole = packed(docs).withColumn("key", row_key(f"row.{id_col}", f"row.{text_col}"))
    return (whole.join(later, "key", "left").select("row", "places")
            .mapInArrow(_without(docs.columns.index(text_col)), f"row {whole.schema['row'].dataType.simpleString()}")
            .select("row.*"))
