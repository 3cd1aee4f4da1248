"""Do the columns of landed files still hold what the stored columns hold? Files have no
header, so a column that moved would be loaded under the wrong name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medreg.schemas import TableSpec
from medreg.sources.feed import parse_file_lines


def _forms(rows: DataFrame, columns: tuple[str, ...], *keys: str) -> DataFrame:
    """``keys``, ``place`` of the column, and ``form``: the value with every digit as 9."""
    form = lambda c: F.translate(F.col(c), "012345678", "999999999")
    return rows.select(*keys, F.posexplode(F.array(*map(form, columns))).alias("place", "form")).filter("form is not null")


def column_fits(stored: DataFrame, feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Moved columns in the landed files of one table.

    The forms of each field are counted first and meet each stored column's distinct forms
    once, so the join is as small as the variety of forms."""
    names = spec.file_fields
    lines = parse_file_lines(feed.filter(F.col("source_file") == spec.source_file), names)
    field = ["snapshot", "source_file", "place"]
    counted = _forms(lines, names, "snapshot", "source_file").groupBy(*field, "form").agg(F.count(F.lit(1)).alias("n"))
    known = _forms(stored, names).withColumnRenamed("place", "column").distinct()
    total = counted.groupBy(*field).agg(F.sum("n").alias("total"))
    # most matches first, then the field's own column, then the first of the layout
    order = F.struct("hits", (F.col("column") == F.col("place")).alias("own"), (-F.col("column")).alias("early"))
    fits = (counted.join(known, "form").groupBy(*field, "column").agg(F.sum("n").alias("hits"))
            .groupBy(*field).agg(F.max_by("column", order).alias("best"),
                                 F.max(F.when(F.col("column") == F.col("place"), F.col("hits"))).alias("own_hits")))
    files = feed.filter(F.col("source_file") == spec.source_file).select("snapshot", "source_file").distinct()
    fields = files.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))

    def name(place: Column) -> Column:
        return F.get(F.array(*map(F.lit, names)), place)

    return (fields.join(total, field, "left").join(fits, field, "left")
            .select("snapshot", "source_file", name(F.col("place")).alias("expected_column"),
                    F.when(F.col("total").isNotNull(), F.coalesce("own_hits", F.lit(0)) / F.col("total")).alias("fit"),
                    name(F.col("best")).alias("best_column"), F.coalesce(F.col("best") != F.col("place"), F.lit(False)).alias("moved")))


def moved_column_report(sources: list[tuple[TableSpec, DataFrame, DataFrame]]) -> DataFrame:
    """One row per landed file and field of its layout, for several tables, each given with its
    stored rows and the landed lines. ``fit`` is the share of the field's values whose form
    also occurs in the stored column it is loaded into; ``best_column`` is the column of the
    layout with the greatest share."""
    return reduce(DataFrame.unionByName, [column_fits(stored, feed, spec) for spec, stored, feed in sources])
