"""Publishing only what changed: product records are compared by content.

The record of a product is its row and its rows in the six child tables, without ids and
load stamps. Each of the seven parts is told by the number of its rows and two sums of row
hashes: equal rows in any order give equal sums, and partial sums combine where the rows
lie, whatever the size of a record. The sums of what was published last are a stored table,
``published_records``."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.plans import catalog
from medreg.schemas import BY_TABLE, CHILD_TABLES
from medreg.sources.store import Store

PARTS = ("specialites", *CHILD_TABLES)
PUBLISHED = "published_records"


def record_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """``cis`` of every product and, by part, ``rows`` and two sums of hashes; NULL for a part without rows."""
    def hashed(name: str) -> DataFrame:
        # a hash skips NULLs, so each field is hashed with whether it has a value
        fields = [x for c in BY_TABLE[name].stored_fields for x in (F.col(c), F.col(c).isNull())]
        return tables[name].filter("cis is not null").select("cis", F.lit(name).alias("part"), *[
            F.xxhash64(F.lit(seed), *fields).cast("decimal(38,0)").alias(f"h{seed}") for seed in (1, 2)])

    stacked = reduce(DataFrame.unionByName, map(hashed, PARTS))
    counted = stacked.groupBy("cis", "part").agg(F.struct(
        F.count(F.lit(1)).alias("rows"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2")).alias("content"))
    return (counted.groupBy("cis").agg(*[F.any_value(F.when(F.col("part") == p, F.col("content")), True).alias(p) for p in PARTS])
            .filter(F.col("specialites").isNotNull()))


def changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """``cis``, ``change`` (``new`` or ``changed``) and ``changed_parts`` of the products whose
    record differs. A new product is compared with an empty record."""
    old = before.select("cis", F.struct(*PARTS).alias("old"))
    parts = F.array_compact(F.array(*[F.when(~F.col(p).eqNullSafe(F.col(f"old.{p}")), p) for p in PARTS]))
    return (after.join(old, "cis", "left")
            .select("cis", F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"), parts.alias("changed_parts"))
            .filter(F.size("changed_parts") > 0))


def _tables(store: Store) -> dict[str, DataFrame]:
    return {name: store.table(name) for name in PARTS}


def mark_published(store: Store) -> None:
    """Take the tables as they are for published, so that the next export starts from here."""
    store.write(PUBLISHED, record_contents(_tables(store)))


def export_changes(store: Store) -> DataFrame:
    """Write the records that changed since the last export as JSON lines, into a new folder of
    ``<warehouse>/exports/changed_records``, and return what changed. Without an earlier export
    all products are new. The comparison table is replaced last, so an export that fails is
    made up for by the next one."""
    tables = _tables(store)
    after = record_contents(tables).persist()  # compared first and stored last
    try:
        before = store.table(PUBLISHED) if store.exists(PUBLISHED) else after.limit(0)
        run = uuid.uuid4().hex
        changes = f"{store.warehouse}/exports/changes/{run}"
        changed_records(before, after).write.parquet(changes)
        found = store.spark.read.parquet(changes)
        if not found.isEmpty():
            records = catalog.export_product_records(tables["specialites"], {t: tables[t] for t in CHILD_TABLES}, found)
            catalog.write_product_records(records, f"{store.warehouse}/exports/changed_records/{run}")
            store.write(PUBLISHED, after)
        return found
    finally:
        after.unpersist()
