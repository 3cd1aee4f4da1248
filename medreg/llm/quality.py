"""Quality rules whose limits follow the corpus.

Every text gets the counts below. Texts of fewer than ``MIN_WORDS`` words, or with
more than half of their words in repeated three-word windows, fail outright. The
others are held against limits learned from all documents: per language and
source, quantile sketches (KLL) of four rates give the median and the upper
quartile, and a text is rejected where a rate lies above the quartile by more than
``SPREADS`` times the distance of the two, plus what ``SLACK`` single findings (a
symbol, a repeated line, an overlong word) add to a text of its size. Sketches are
built where the rows are and merged, so a source of any size costs a few
kilobytes. Groups with fewer than ``MIN_GROUP`` texts use the sketch of their
language, merged from those of its sources.

* ``word_chars``: characters in words
* ``n_symbols``: characters of ``# * $ % & | < >``
* ``n_dup_lines``: lines with a word that equal an earlier line
* ``n_repeat_words``: words in three-word windows found twice or more

Null texts have no words and fail. Null languages and sources are groups like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medreg.llm.frames import cut, packed
from medreg.llm.texts import U64, Slice, is_space, mix, rolling_hash, slices

MIN_WORDS = 50
MIN_GROUP = 100
SPREADS, SLACK = 8, 4
SMALL = 50_000  # groups whose limits every task can hold
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
# rate: its value, and what a single finding adds to it
RATES = {
    "symbols": ("n_symbols / n_words", f"1 / {MIN_WORDS}"),
    "repeats": ("n_repeat_words / n_words", "1 / n_lines"),
    "lines": ("n_dup_lines / n_lines", "1 / n_lines"),
    "length": ("word_chars / n_words", "10 / n_words"),
}
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_TEXT = U64(0xD6E8FEB86659FD93)


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value: does its text hold it twice or more, and is this a later one?"""
    _, first, group, count = np.unique(values + text.astype(U64) * _TEXT, return_index=True,
                                       return_inverse=True, return_counts=True)
    later = np.ones(len(values), bool)
    later[first] = False
    return count[group] > 1, later


def text_counts(part: Slice) -> np.ndarray:
    """One row per text with the columns of ``COUNTS``."""
    words, lines = part.words(), part.lines()
    blank = is_space(part.data)
    solid = np.concatenate(([0], np.cumsum(~blank)))
    real = solid[lines.ends] > solid[lines.starts]
    _, later = _repeated(lines.hashes()[real], lines.text[real])
    n_lines = np.bincount(lines.text[real], minlength=len(words.counts))
    covered = np.zeros(len(words.text), bool)
    if len(words.text) >= 3:
        inside = np.flatnonzero(words.within(3))
        twice, _ = _repeated(rolling_hash(words.hashes(), 3)[inside], words.text[inside])
        for shift in range(3):
            covered[inside[twice] + shift] = True
    return np.stack([
        words.counts, _per_text(~blank & ((part.data & 0xC0) != 0x80), part.offsets),
        _per_text(_SYMBOL[part.data], part.offsets),
        np.bincount(lines.text[real][later], minlength=len(words.counts)),
        _per_text(covered, words.first), n_lines], axis=1)


def _count_columns(text_col: str):
    def run(batches):
        for batch in batches:
            row = batch.column("row")
            counts = [text_counts(part) for part in slices(row.field(text_col))]
            table = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *counts]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([row, *(pa.array(c.copy()) for c in table.T)], names=["row", *COUNTS])
    return run


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` with all columns of ``docs``, and the counts."""
    rows = packed(docs)
    return rows.mapInArrow(_count_columns(text_col), f"row {rows.schema['row'].dataType.simpleString()}, "
                           + ", ".join(f"{c} long" for c in COUNTS))


def limits(counted: DataFrame) -> DataFrame:
    """``lang``, ``source`` and per rate its ``median`` and ``quartile``, from texts
    that pass the fixed rules."""
    passed = counted.filter("not base_failed")
    sketch = {r: F.kll_sketch_agg_double(F.expr(value)).alias(r) for r, (value, _) in RATES.items()}
    groups = passed.groupBy("lang", "source").agg(F.count("*").alias("texts"), *sketch.values())
    whole = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RATES])
    best = {r: F.when(F.col("texts") >= MIN_GROUP, F.col(r)).otherwise(F.col(f"all_{r}")) for r in RATES}
    point = {"median": 0.5, "quartile": 0.75}
    return (groups.join(whole.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
            .select("lang", "source", *[F.kll_sketch_get_quantile_double(best[r], F.lit(q)).alias(f"{r}_{name}")
                                        for r in RATES for name, q in point.items()]))


def base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words")


def judged(counted: DataFrame) -> DataFrame:
    """``counted`` (counts, ``lang``, ``source`` and any others) with ``base_failed`` and ``kept``."""
    counted = counted.withColumn("base_failed", base_failed())
    bounds = cut(limits(counted).withColumnsRenamed({"lang": "of_lang", "source": "of_source"}))
    if bounds.count() <= SMALL:
        bounds = F.broadcast(bounds)
    within = " and ".join(
        f"{value} <= {r}_quartile + {SPREADS} * ({r}_quartile - {r}_median) + {SLACK} * {single}"
        for r, (value, single) in RATES.items())
    return (counted.join(bounds, F.col("lang").eqNullSafe(F.col("of_lang"))
                         & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.expr(within)))
            .select(*counted.columns, "kept"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts and verdict of every document."""
    counted = with_counts(docs.select(id_col, text_col, lang_col, source_col), text_col)
    return judged(cut(counted.select(F.col(f"row.{id_col}").alias("doc_id"), *COUNTS, F.col(f"row.{lang_col}").alias("lang"),
                                     F.col(f"row.{source_col}").alias("source"))))


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` without the documents that fail."""
    counted = with_counts(docs, text_col).select("*", F.col(f"row.{lang_col}").alias("lang"),
                                                 F.col(f"row.{source_col}").alias("source"))
    return judged(counted).filter("kept").select("row.*")
