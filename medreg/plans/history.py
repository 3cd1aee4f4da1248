"""The history that loads overwrite: every version of every product and pack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medreg.operators.upsert import last_line_per_key
from medreg.schemas import PRESENTATIONS, SPECIALITES, TableSpec
from medreg.sources.feed import parse_file_lines


def _at(values: list[str], place: Column) -> Column:
    """The element at a place of a short list; NULL outside it."""
    return F.get(F.array(*map(F.lit, values)).cast("array<string>"), place.cast("int"))


def table_versions(stored: DataFrame, feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Versions of one keyed table. Its states are the stored table (state 0) and every landed
    file with a parsed line, by snapshot. Consecutive states that hold a key with equal
    fields are one version; a state without the key ends it.

    A key has at most one row per state, so a window by key stays small."""
    names = [c for c in spec.stored_fields if c != spec.key]
    lines = parse_file_lines(feed.filter(F.col("source_file") == spec.source_file), spec.file_fields)
    snapshots = [r[0] for r in lines.select("snapshot").distinct().orderBy("snapshot").collect()]  # a few a month
    # one key per snapshot: the snapshot goes into the key for the last line to be found
    keyed = lines.withColumn("_key", F.when(F.col(spec.key).isNotNull(), F.struct("snapshot", spec.key)))
    landed = last_line_per_key(keyed.select("_key", "line_no", *names), "_key")
    fields = F.array(F.col("key"), *names).alias("fields")
    number = F.array_position(F.array(*map(F.lit, snapshots)).cast("array<string>"), F.col("_key.snapshot"))
    states = (stored.withColumn("key", F.col(spec.key)).select("key", F.lit(0).cast("long").alias("state"), fields)
              .unionByName(landed.withColumn("key", F.col(f"_key.{spec.key}")).select("key", number.alias("state"), fields)))
    by_key = Window.partitionBy("key").orderBy("state")
    same = (F.lag("state").over(by_key) == F.col("state") - 1) & F.lag("fields").over(by_key).eqNullSafe(F.col("fields"))
    return (states.withColumn("new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
            .withColumn("version", F.sum("new").over(by_key))
            .groupBy("key", "version")
            .agg(F.min("state").alias("first"), F.max("state").alias("last"), F.first("fields").alias("fields"))
            .select(F.lit(spec.name).alias("table_name"), "key", "version", _at(snapshots, F.col("first") - 1).alias("valid_from"),
                    _at(snapshots, F.col("last")).alias("valid_to"), "fields"))


def registry_history(specialites: DataFrame, presentations: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every product and pack, with the snapshot that brought it and the one
    that ended it. ``valid_from`` is NULL for what the stored table held, ``valid_to`` for what
    still holds."""
    return table_versions(specialites, feed, SPECIALITES).unionByName(table_versions(presentations, feed, PRESENTATIONS))
