"""Load jobs: one landed file into its stored table, a full refresh of a
snapshot, table creation and start-up bootstrap.

A load reads the landed lines of one file, parses them, builds the whole new
table as a plan over the current version and writes it as the next version of
the table (visible only once committed), then appends one row to the load log.

* Upsert tables (products by ``cis``, packs by ``cip13``): the last line per key
  wins and replaces the stored row whole; absent keys keep their old row and
  stamp; lines with a NULL key are rejected and counted in the log message.
* Snapshot tables (compositions, groups, notices, ratings): all parsed lines,
  repeats included, numbered after the stored table's largest id in line order.

A missing or empty file logs an ``ERROR`` row and leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import accumulate

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.functions.columns import normalize_na
from medreg.operators.numbering import number_in_order
from medreg.operators.upsert import merge_lines_by_key
from medreg.schemas import (BY_TABLE, FEED_ENCODING, SCRAPE_LOG_SCHEMA, SOURCES,
                            STORE_TABLES, STORED_SCHEMAS, TableSpec)
from medreg.sources.feed import select_file, split_lines
from medreg.sources.landing import newest_landed, read_published_file
from medreg.sources.store import Store


def utc_stamp() -> str:
    """Current UTC time as naive ISO-8601 text, the format of every stored stamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()


@dataclass
class LoadOutcome:
    table_name: str
    status: str
    rows_inserted: int
    message: str
    executed_at: str


# --------------------------------------------------------------------------- table builders
def build_upserted(stored: DataFrame, parsed: DataFrame, spec: TableSpec, ts: str) -> DataFrame:
    """The whole new upsert table: stored rows with keys absent from the file, plus
    the last parsed line of every non-NULL key, stamped ``ts``."""
    names = [f.name for f in spec.schema.fields]
    lines = parsed.select("line_no", *spec.file_fields).withColumn("updated_at", F.lit(ts))
    return merge_lines_by_key(stored.select(*names), lines, spec.key)


def build_replaced(stored: DataFrame, parsed: DataFrame, spec: TableSpec, ts: str) -> DataFrame:
    """The whole new snapshot table: every parsed line, numbered after the stored
    table's largest id in line order, stamped ``ts``."""
    max_id = stored.agg(F.max("id").alias("max_id"))
    numbered = number_in_order(parsed.select("line_no", *spec.file_fields), "line_no", max_id)
    return numbered.withColumn("updated_at", F.lit(ts)).select(
        *[f.name for f in spec.schema.fields])


def stage_parsed(store: Store, feed: DataFrame, spec: TableSpec, snapshot: str | None,
                 encoding: str, path: str) -> DataFrame:
    """Parse the file's raw lines once and write them to the staging folder
    ``path``: every line with its blank flag, field count and layout fields.
    Returns the kept lines (width applied) read back from there. Reading the raw
    lines once and cutting the lineage here keeps the later counts and the table
    build from re-parsing."""
    lines = split_lines(select_file(feed, spec.source_file, snapshot), encoding)
    staged = lines.select("line_no", "blank", "n_fields",
                          *[normalize_na(F.get("raw_fields", i)).alias(name)
                            for i, name in enumerate(spec.file_fields)])
    staged.write.mode("errorifexists").parquet(path)
    back = store.spark.read.parquet(path)
    width = back.filter(~F.col("blank")).agg(F.min_by("n_fields", "line_no").alias("width"))
    kept = (back.filter(~F.col("blank") & (F.col("n_fields") <= width.scalar()))
            .drop("blank", "n_fields"))
    return kept


# --------------------------------------------------------------------------- load log
def append_log(store: Store, outcomes: list[LoadOutcome]) -> DataFrame:
    """Add load-log rows, numbered after the log's largest id, and return them. Earlier
    rows are not rewritten, so a file stream can follow the log."""
    start = store.table("scrape_log").agg(F.max("id")).first()[0] or 0
    rows = [(start + i + 1, o.table_name, int(o.rows_inserted), o.status, o.message, o.executed_at)
            for i, o in enumerate(outcomes)]
    new = store.spark.createDataFrame(rows, SCRAPE_LOG_SCHEMA)
    store.append("scrape_log", new)
    return new


# --------------------------------------------------------------------------- one file
def load_table(store: Store, feed: DataFrame, table: str, snapshot: str | None = None,
               ts: str | None = None, encoding: str = FEED_ENCODING,
               log: bool = True, stored: DataFrame | None = None) -> LoadOutcome:
    """Load one landed file into its stored table (default: the newest snapshot
    holding that file) and append its load-log row. ``stored`` overrides the
    table the load starts from (default: the current version)."""
    spec = BY_TABLE[table]
    ts = ts or utc_stamp()
    staging = f"{store.warehouse}/_staging/{spec.name}-{uuid.uuid4().hex[:12]}"
    try:
        parsed = stage_parsed(store, feed, spec, snapshot, encoding, staging)
        key_null = F.col(spec.key).isNull() if spec.mode == "upsert" else F.lit(False)
        counts = parsed.agg(F.count(F.lit(1)).alias("n"), F.count_if(key_null).alias("null_keys")).first()
        n, null_keys = int(counts["n"]), int(counts["null_keys"])
        if n == 0:
            outcome = LoadOutcome(table, "ERROR", 0,
                                  f"{spec.source_file}: file missing from the snapshot or without a parsed line",
                                  ts)
        else:
            stored = store.table(table) if stored is None else stored
            if spec.mode == "upsert":
                new = build_upserted(stored, parsed, spec, ts)
                message = f"rejected_null_keys={null_keys}"
            else:
                new = build_replaced(stored, parsed, spec, ts)
                message = ""
            store.write(table, new)
            outcome = LoadOutcome(table, "OK", n, message, ts)
    finally:
        store.remove_own(staging)
    if log:
        append_log(store, [outcome])
    return outcome


# --------------------------------------------------------------------------- store
def init_tables(store: Store) -> DataFrame:
    """Create every missing stored table, empty with its fixed schema; existing
    tables are left alone. One row per table: created, rows after the job."""
    spark = store.spark
    out = []
    for name in STORE_TABLES:
        created = not store.exists(name)
        if created:
            store.write(name, spark.createDataFrame([], STORED_SCHEMAS[name]).coalesce(1))
        out.append((name, created, store.table(name).count()))
    return spark.createDataFrame(out, "table_name string, created boolean, rows bigint")


# Result of init_tables on a store where every table already exists.
INIT_TABLES_ON_FULL_STORE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, false AS created, count(*) AS rows FROM {t}"
    for t in STORE_TABLES)


# Result of bootstrap_if_empty on a store whose products table has rows: no refresh.
BOOTSTRAP_ON_LOADED_STORE_SQL = "SELECT false AS ran, count(*) AS products FROM specialites"


def newest_snapshot(feed: DataFrame) -> str | None:
    return feed.agg(F.max("snapshot")).first()[0]


def refresh_sources(store: Store, feeds: dict[str, Callable[[], DataFrame]], snapshot: str | None,
                    clock: Callable[[], str] = utc_stamp) -> tuple[list[LoadOutcome], DataFrame]:
    """Load several tables, each from the landed lines that its function in ``feeds`` opens.

    The loads don't depend on each other, so they run as Spark jobs side by side. One that
    fails, even on opening its source, leaves its table as it was, and its ``ERROR`` row says
    why. Log rows and stamps follow the order of ``feeds``, whichever load ends first."""
    init_tables(store)
    stamps = dict(zip(feeds, accumulate((clock() for _ in feeds), max), strict=True))

    def load(table: str) -> LoadOutcome:
        try:
            return load_table(store, feeds[table](), table, snapshot, stamps[table], log=False)
        except Exception as exc:
            return LoadOutcome(table, "ERROR", 0, f"{type(exc).__name__}: {exc}", stamps[table])

    with ThreadPoolExecutor(len(feeds)) as pool:
        outcomes = list(pool.map(inheritable_thread_target(store.spark)(load), feeds))
    return outcomes, append_log(store, outcomes)


def refresh_all(store: Store, feed: DataFrame, snapshot: str | None = None,
                clock: Callable[[], str] = utc_stamp) -> DataFrame:
    """Load the seven files of one snapshot (default: the newest landed). A missing or empty
    source is logged as ``ERROR`` and skipped; the rest still load. Returns the load-log rows
    appended by this refresh."""
    snapshot = snapshot or newest_snapshot(feed)
    return refresh_sources(store, {spec.name: lambda: feed for spec in SOURCES}, snapshot, clock)[1]


def refresh_from_files(store: Store, landing: str, snapshot: str | None = None,
                       locations: dict[str, str] | None = None, clock: Callable[[], str] = utc_stamp) -> DataFrame:
    """Load all tables from published text files: ``<landing>/<snapshot>/<file>`` of the newest
    snapshot there, or of the given one, except for tables whose file has a path of its own in
    ``locations``. Each file is read by its own load alone. One row per table: the status and
    parsed lines of its load, and its rows afterwards."""
    snapshot = snapshot or newest_landed(store.spark, landing)

    def opener(spec: TableSpec) -> Callable[[], DataFrame]:
        path = (locations or {}).get(spec.name) or f"{landing.rstrip('/')}/{snapshot}/{spec.source_file}"
        return lambda: read_published_file(store.spark, path, snapshot, spec.source_file)

    outcomes, _ = refresh_sources(store, {spec.name: opener(spec) for spec in SOURCES}, snapshot, clock)
    return store.spark.createDataFrame(
        [(o.table_name, o.status, o.rows_inserted, store.table(o.table_name).count()) for o in outcomes],
        "table_name string, status string, rows_inserted bigint, rows_stored bigint")


def bootstrap_if_empty(store: Store, feed: DataFrame,
                       clock: Callable[[], str] = utc_stamp) -> DataFrame:
    """Run a full refresh of the newest snapshot only when the products table is
    missing or empty. One row: whether it ran, products afterwards."""
    init_tables(store)
    ran = store.table("specialites").isEmpty()
    if ran:
        refresh_all(store, feed, None, clock)
    products = store.table("specialites").count()
    return store.spark.createDataFrame([(ran, products)], "ran boolean, products bigint")
