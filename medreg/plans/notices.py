"""Safety notices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.schemas import ALERTES
from medreg.sources.feed import parse_file_lines


def notice_timeline(feed: DataFrame) -> DataFrame:
    """For every notice ever landed (product, type and link taken together): the first and
    last snapshot that holds it, the number of snapshots that do, and whether the newest
    notice file still has it.

    The snapshots of a notice are bits in whole numbers, 64 snapshots each. Bits of the same
    notice are merged by OR where the lines lie, so repeated lines, gaps and the order in
    which files landed make no difference, and one shuffle is enough."""
    lines = feed.filter(F.col("source_file") == ALERTES.source_file)
    # one row per published file: a few a month
    snapshots = [r[0] for r in lines.select("snapshot").distinct().orderBy("snapshot").collect()]
    number = F.array_position(F.array(*map(F.lit, snapshots)).cast("array<string>"), F.col("snapshot")) - 1
    notices = parse_file_lines(lines, ALERTES.file_fields).withColumn("number", number)
    words = range(max(1, -(-len(snapshots) // 64)))
    bits = [F.bit_or(F.expr(f"if(number div 64 = {w}, shiftleft(1L, cast(number % 64 as int)), 0L)")) for w in words]
    held = sum((F.bit_count(b) for b in bits[1:]), F.bit_count(bits[0]))
    return (notices.groupBy(*ALERTES.file_fields)
            .agg(F.min("snapshot").alias("first_seen"), F.max("snapshot").alias("last_seen"), held.cast("long").alias("snapshots"))
            .withColumn("still_published", F.col("last_seen") == F.lit(snapshots[-1] if snapshots else None)))
