"""Dense row numbers in line order without a single-partition window.

Lines are cut into fixed-width ranges of ``line_no`` (buckets). The per-bucket
counts form a small frame (one row per 65,536 line numbers) whose running sum
gives each bucket's offset; inside a bucket, rows are numbered by a window
partitioned by bucket, so no task ever holds more than one bucket. The result is
exact and deterministic: number = offset of the bucket + rank within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medreg.operators.components import cut

BUCKET_BITS = 16


def number_in_order(df: DataFrame, order_col: str, start: int | DataFrame = 0,
                    out_col: str = "id") -> DataFrame:
    """Adds ``out_col`` = start + 1, start + 2, ... following ``order_col``.

    ``start`` is a number or a one-row, one-column frame (for example the stored
    table's largest id), evaluated as a scalar subquery."""
    bucket = F.shiftright(F.col(order_col), BUCKET_BITS)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # running sum over bucket counts: one row per bucket, a small frame
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    # the offsets frame has one row per bucket; the planner broadcasts it while
    # it is small and otherwise joins on the bucket partitioning already in place
    numbered = with_bucket.withColumn("_rank", rank).join(offsets, "_bucket")
    if isinstance(start, DataFrame):
        first = F.coalesce(start.select(F.col(start.columns[0]).cast("long")).scalar(),
                           F.lit(0).cast("long"))
    else:
        first = F.lit(int(start)).cast("long")
    return (numbered.withColumn(out_col, first + F.col("_offset") + F.col("_rank"))
            .drop("_bucket", "_rank", "_offset"))


def number_sorted(df: DataFrame, *order: str | Column, out_col: str = "position") -> DataFrame:
    """Adds ``out_col`` = 1, 2, ... following any order, such as one by text.

    The sort deals the rows to tasks by ranges of the order. The sorted rows are kept in
    the shared checkpoint folder, so that the ranges stay as they are; a row's position is
    its place within its range plus the rows of the ranges before (one count per task)."""
    rows = cut(df.orderBy(*order)).withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)  # the upper bits tell the task, the lower ones the place
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (rows.withColumn("_part", part).join(before, "_part")
            .withColumn(out_col, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_part", "_at", "_before"))
