"""Keyed upsert: the last line per key wins, new keys are added, known keys are
replaced whole and absent keys are kept.

Deduplication is an aggregate (``max_by`` on the line number) rather than a
window: the aggregate is combined map-side, so a key repeated on a third of the
lines still costs one partial row per task, where a window would pull every
copy of that key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_line_per_key(parsed: DataFrame, key: str, order_col: str = "line_no") -> DataFrame:
    """One row per non-NULL key: the row with the highest ``order_col``."""
    others = [c for c in parsed.columns if c != key]
    return (parsed.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*others), order_col).alias("_last"))
            .select(key, "_last.*"))


def merge_lines_by_key(stored: DataFrame, lines: DataFrame, key: str,
                       order_col: str = "line_no") -> DataFrame:
    """Stored rows whose key the file lacks, and the last line of every key the
    file has (NULL keys dropped). ``lines`` has the stored columns plus
    ``order_col``.

    Only the file is deduplicated. Stored rows meet just its keys, so when those
    are few enough to broadcast, the stored table is neither shuffled nor sorted."""
    cols = stored.columns
    latest = last_line_per_key(lines.select(*cols, order_col), key, order_col)
    keys = lines.filter(F.col(key).isNotNull()).select(key)
    return stored.join(keys, key, "left_anti").select(*cols).unionByName(latest.select(*cols))
