"""Landed registry files read straight from a landing folder.

Layout: ``<landing>/<snapshot>/<source file>``, one folder per publication date
(``yyyy-mm-dd``) holding the published text files. The result has the shape of
landed feed lines: ``snapshot, source_file, line_no, line, landed_at``, so every
parsing, checking and loading job takes it unchanged.

* Lines are split on ``\\n`` only; the raw bytes are kept (the text source does
  not decode), so latin-1 survives and a trailing ``\\r`` is left for the parser.
* ``line_no`` follows file order across input splits without a global sort:
  each split's lines are numbered from the split's byte offset
  (``_metadata.file_block_start``) plus the row's position inside the split.
  Every line holds at least one byte, so numbers never overlap between splits;
  gaps are allowed. The per-split first positions form a small frame (one row
  per input split).
* ``landed_at`` is the file's modification time.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medreg.sources.store import file_sizes, list_children


def _with_source(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("value").cast("binary").alias("line"),
                        F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("block_start"),
                        F.col("_metadata.file_modification_time").alias("landed_at"))


def read_landed_files(spark: SparkSession, landing: str, pattern: str = "*/*.txt") -> DataFrame:
    """Every line of the text files under ``landing`` as landed feed lines."""
    raw = _with_source(spark.read.option("lineSep", "\n").text(f"{landing.rstrip('/')}/{pattern}"))
    return number_lines(raw)


def newest_landed(spark: SparkSession, landing: str) -> str | None:
    """The newest snapshot with a text file, from the file listing alone; None without any."""
    for snapshot in sorted(list_children(spark, landing), reverse=True):
        if any(name.endswith(".txt") for name in list_children(spark, f"{landing.rstrip('/')}/{snapshot}")):
            return snapshot
    return None


def read_published_file(spark: SparkSession, path: str, snapshot: str | None, source_file: str) -> DataFrame:
    """Landed feed lines of one published file, whatever its path is called. A large file may
    come as a folder of parts, which follow each other in the order of their names."""
    lines = number_lines(_with_source(spark.read.option("lineSep", "\n").text(path)))
    sizes = sorted(file_sizes(spark, path).items())
    if len(sizes) > 1:
        # every line holds a byte at least, so its number is below the size of the parts up to its own
        before = accumulate((size + 1 for _, size in sizes), initial=0)
        starts = spark.createDataFrame([(name, start) for (name, _), start in zip(sizes, before)], "source_file string, start long")
        lines = lines.join(F.broadcast(starts), "source_file").withColumn("line_no", F.col("line_no") + F.col("start")).drop("start")
    return lines.withColumns({"snapshot": F.lit(snapshot or ""), "source_file": F.lit(source_file)})


def landing_stream(spark: SparkSession, landing: str, pattern: str = "*/*.txt",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the landing folder: raw lines with their file and split,
    to be numbered with ``number_lines`` inside each micro-batch (a file is read
    whole within one micro-batch)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_source(reader.text(f"{landing.rstrip('/')}/{pattern}"))


def number_lines(raw: DataFrame) -> DataFrame:
    """Landed feed lines from raw lines with ``path``, ``block_start`` and
    ``landed_at``: ``line_no`` from the split offset plus the position in the split."""
    raw = raw.withColumn("_pos", F.monotonically_increasing_id())
    first = raw.groupBy("path", "block_start").agg(F.min("_pos").alias("_first"))
    parts = F.split(F.col("path"), "/")
    return (raw.join(F.broadcast(first), ["path", "block_start"])
            .select(F.element_at(parts, -2).alias("snapshot"),
                    F.element_at(parts, -1).alias("source_file"),
                    (F.col("block_start") + F.col("_pos") - F.col("_first")).alias("line_no"),
                    "line", "landed_at"))
