"""Landed registry files, line by line, and their parsing into fixed layouts.

Landed files arrive as rows ``(snapshot, source_file, line_no, line, landed_at)``
where ``line`` holds the raw bytes of one physical line. A file is the set of
rows sharing ``(snapshot, source_file)``.

Parsing rules (the same for every job that reads the feed):

* bytes are decoded with the feed encoding (latin-1 by default), one trailing
  carriage return is removed;
* lines that are empty or hold only spaces are skipped (``blank``);
* fields are the tab-separated pieces, empty ones included; quotes are ordinary;
* the file's width is the field count of its kept line with the lowest
  ``line_no``; kept lines with more fields are rejected (``too wide``);
* '' and the NA tokens become NULL; fields bind to layout positions, missing ones
  are NULL and extras beyond the layout are dropped. Nothing is trimmed.

The width needs one aggregate per file; it is computed as a one-row-per-file
frame and broadcast back, so a file of any size is parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medreg.functions.columns import is_na, normalize_na
from medreg.schemas import BY_FILE, FEED_ENCODING

FILE_KEYS = ["snapshot", "source_file"]


def decoded_text(line: Column, encoding: str = FEED_ENCODING) -> Column:
    """The line's text, minus one trailing carriage return."""
    text = F.decode(line, encoding)
    return F.when(F.endswith(text, F.lit("\r")),
                  F.substr(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def is_blank(text: Column) -> Column:
    """Empty or only spaces."""
    return F.btrim(text, F.lit(" ")) == F.lit("")


def split_lines(lines: DataFrame, encoding: str = FEED_ENCODING) -> DataFrame:
    """Adds ``text``, ``blank``, ``raw_fields`` (all tab-separated pieces) and ``n_fields``."""
    text = decoded_text(F.col("line"), encoding)
    return (lines
            .withColumn("text", text)
            .withColumn("blank", is_blank(F.col("text")))
            .withColumn("raw_fields", F.split(F.col("text"), "\t", -1))
            .withColumn("n_fields", F.size("raw_fields")))


def file_widths(split: DataFrame) -> DataFrame:
    """One row per file: the field count of its first kept line.

    The result has one row per landed file, a small frame by construction."""
    return (split.filter(~F.col("blank"))
            .groupBy(*FILE_KEYS)
            .agg(F.min_by("n_fields", "line_no").alias("width")))


def with_width(split: DataFrame) -> DataFrame:
    """Joins each line to its file's width (broadcast: one row per landed file)."""
    return split.join(F.broadcast(file_widths(split)), FILE_KEYS, "left")


def layout_fields(raw_fields: Column, n: int) -> Column:
    """An array of exactly ``n`` fields: NA-normalised, NULL-padded, extras cut."""
    return F.array(*[normalize_na(F.get(raw_fields, i)) for i in range(n)])


def kept_lines(lines: DataFrame, encoding: str = FEED_ENCODING) -> DataFrame:
    """Lines that survive parsing (not blank, not wider than the file), with
    ``raw_fields``, ``n_fields`` and ``width``."""
    w = with_width(split_lines(lines, encoding))
    return w.filter(~F.col("blank") & (F.col("n_fields") <= F.col("width")))


def parse_file_lines(lines: DataFrame, layout: list[str] | tuple[str, ...],
                     encoding: str = FEED_ENCODING) -> DataFrame:
    """Parsed lines of the given feed rows: ``snapshot, source_file, line_no`` and
    one column per layout field."""
    kept = kept_lines(lines, encoding)
    return kept.select(
        *FILE_KEYS, "line_no",
        *[normalize_na(F.get("raw_fields", i)).alias(name) for i, name in enumerate(layout)])


def select_file(feed: DataFrame, source_file: str, snapshot: str | None = None) -> DataFrame:
    """Rows of one landed file. Without ``snapshot``, the newest snapshot that
    has this file is taken. It is a scalar subquery, so the scan gets its value
    as a filter and skips the lines of older snapshots."""
    rows = feed.filter(F.col("source_file") == F.lit(source_file))
    if snapshot is not None:
        return rows.filter(F.col("snapshot") == F.lit(snapshot))
    return rows.filter(F.col("snapshot") == rows.agg(F.max("snapshot")).scalar())


def parse_feed(feed: DataFrame, snapshot: str, source_file: str,
               layout: list[str] | tuple[str, ...] | None = None,
               encoding: str = FEED_ENCODING) -> DataFrame:
    """``line_no`` and ``fields`` (an array as long as the layout) for every kept
    line of one landed file; no rows when the file has not landed."""
    if layout is None:
        layout = BY_FILE[source_file].file_fields
    kept = kept_lines(select_file(feed, source_file, snapshot), encoding)
    return kept.select("line_no", layout_fields(F.col("raw_fields"), len(layout)).alias("fields"))


def na_field_count(raw_fields: Column, n_fields: Column, layout_len: Column) -> Column:
    """Fields within the layout that are '' or an NA token (plain column
    arithmetic over the widest layout, so it stays in generated code)."""
    widest = max(len(spec.file_fields) for spec in BY_FILE.values())
    within = F.least(n_fields, layout_len)
    total = F.lit(0).cast("long")
    for i in range(widest):
        total = total + F.when((F.lit(i) < within) & is_na(F.get(raw_fields, i)), 1).otherwise(0)
    return total


def layout_length(source_file: Column) -> Column:
    """Number of layout fields of a registry file, by file name."""
    expr = None
    for spec in BY_FILE.values():
        cond = source_file == F.lit(spec.source_file)
        expr = F.when(cond, len(spec.file_fields)) if expr is None else \
            expr.when(cond, len(spec.file_fields))
    return expr


def key_position(source_file: Column) -> Column:
    """0-based position of the upsert key in the file (products and packs), else NULL."""
    expr = None
    for spec in BY_FILE.values():
        if spec.mode != "upsert":
            continue
        cond = source_file == F.lit(spec.source_file)
        expr = F.when(cond, spec.key_position) if expr is None else \
            expr.when(cond, spec.key_position)
    return expr
