"""Streaming monitors: arrivals of landed files, notice counts while notice
files land, and per-table load health while the load log grows.

Each monitor is a streaming aggregation whose state is keyed by something small
(a landed file, a notice type, a table), written in complete mode through
``foreachBatch`` as a new version of a result table in the store. Progress and
state live in the query checkpoint under the store's warehouse, so a restart
counts no line twice; the final result does not depend on how lines were cut
into micro-batches because every aggregate is order-free (counts, minimums).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from medreg.functions.columns import normalize_na
from medreg.schemas import ALERTES, FEED_ENCODING, FEED_LINES_SCHEMA, SCRAPE_LOG_SCHEMA
from medreg.sources.feed import decoded_text, is_blank
from medreg.sources.store import Store, make_folder
from medreg.streaming.sources import parquet_stream


def _run_complete(store: Store, aggregated: DataFrame, table: str, name: str,
                  processing_time: str | None = None) -> StreamingQuery | None:
    """Run a complete-mode aggregation, writing each batch's full result as the
    next version of ``table``. Without ``processing_time`` the query processes all
    available input and stops (``availableNow``); with it, the running query is
    returned."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(table, batch.coalesce(1))

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{store.warehouse}/_checkpoints/{name}"))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


# --------------------------------------------------------------------------- arrivals
def arrival_counts(lines: DataFrame) -> DataFrame:
    """Per landed file: lines and earliest arrival (works on a stream or a batch)."""
    return (lines.groupBy("snapshot", "source_file")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("landed_at")))


def with_late_flag(files: DataFrame) -> DataFrame:
    """``late``: another file of the same source with a newer snapshot landed
    earlier. Runs on one row per landed file."""
    newer = (Window.partitionBy("source_file").orderBy(F.desc("snapshot"))
             .rowsBetween(Window.unboundedPreceding, -1))
    earliest_newer = F.min("landed_at").over(newer)
    return files.withColumn("late", F.coalesce(earliest_newer < F.col("landed_at"), F.lit(False)))


def feed_arrival_monitor(store: Store, feed_path: str, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Lines and arrival time per landed file, and whether it landed late. With
    ``processing_time`` the running query is returned; ``feed_arrivals`` reads
    its latest result."""
    lines = parquet_stream(store.spark, feed_path, FEED_LINES_SCHEMA, max_files_per_trigger)
    query = _run_complete(store, arrival_counts(lines), "feed_arrivals", "feed_arrivals",
                          processing_time)
    return query if query is not None else feed_arrivals(store)


FEED_ARRIVALS_SQL = """
WITH f AS (
  SELECT snapshot, source_file, count(*) AS lines, min(landed_at) AS landed_at
  FROM feed_lines GROUP BY 1, 2
)
SELECT a.snapshot, a.source_file, a.lines, a.landed_at,
       EXISTS (SELECT 1 FROM f b WHERE b.source_file = a.source_file
               AND b.snapshot > a.snapshot AND b.landed_at < a.landed_at) AS late
FROM f a
"""


def feed_arrivals(store: Store) -> DataFrame:
    """The monitor's latest published result."""
    return with_late_flag(store.table("feed_arrivals")).select(
        "snapshot", "source_file", "lines", "landed_at", "late")


# --------------------------------------------------------------------------- notices
def notice_type_counts(lines: DataFrame, encoding: str = FEED_ENCODING) -> DataFrame:
    """Order-free partial counts of notice lines: per (snapshot, field count,
    type), the number of lines and the lowest line number. The file width (field
    count of the first kept line) is only known at the end, so lines are kept
    apart by field count until then."""
    text = decoded_text(F.col("line"), encoding)
    fields = F.split(text, "\t", -1)
    return (lines.filter(F.col("source_file") == F.lit(ALERTES.source_file))
            .filter(~is_blank(text))
            .select("snapshot", F.size(fields).alias("n_fields"),
                    normalize_na(F.get(fields, 1)).alias("type_info"), "line_no")
            .groupBy("snapshot", "n_fields", "type_info")
            .agg(F.count(F.lit(1)).alias("nb"), F.min("line_no").alias("first_line")))


def finish_notice_counts(partial: DataFrame) -> DataFrame:
    """Apply each file's width and sum per (snapshot, type)."""
    width = F.min_by("n_fields", "first_line").over(Window.partitionBy("snapshot"))
    return (partial.withColumn("width", width)
            .filter((F.col("n_fields") <= F.col("width")) & F.col("type_info").isNotNull())
            .groupBy("snapshot", "type_info").agg(F.sum("nb").cast("long").alias("nb")))


def alert_feed_counts_stream(store: Store, feed_path: str, processing_time: str | None = None,
                             max_files_per_trigger: int | None = None
                             ) -> DataFrame | StreamingQuery:
    """Parsed notice lines per snapshot and notice type (the running query with
    ``processing_time``; ``notice_counts`` reads its latest result)."""
    lines = parquet_stream(store.spark, feed_path, FEED_LINES_SCHEMA, max_files_per_trigger)
    query = _run_complete(store, notice_type_counts(lines), "notice_type_counts",
                          "notice_type_counts", processing_time)
    return query if query is not None else notice_counts(store)


def notice_counts(store: Store) -> DataFrame:
    """The notice counts as of the latest published batch."""
    return finish_notice_counts(store.table("notice_type_counts"))


# --------------------------------------------------------------------------- load log
def load_health(log: DataFrame) -> DataFrame:
    """Per table: last good load, latest attempt, failures and attempts (works on
    a stream or a batch)."""
    latest = F.max(F.struct("id", "status", "executed_at"))
    return (log.groupBy("table_name")
            .agg(F.max(F.when(F.col("status") == F.lit("OK"), F.col("executed_at"))).alias("last_ok"),
                 latest.alias("_latest"),
                 F.count(F.when(F.col("status") == F.lit("ERROR"), F.lit(1))).alias("failures"),
                 F.count(F.lit(1)).alias("attempts")))


def load_failure_stream(store: Store, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Per table: last good load, latest attempt, failures and attempts (the
    running query with ``processing_time``; ``load_health_result`` reads its
    latest result). Follows the whole log: the rows that the store came with and
    those that loads append."""
    appended = store.appended_path("scrape_log")
    make_folder(store.spark, appended)
    paths = [f"{store.base}/scrape_log.parquet"] if store.base else []
    parts = [parquet_stream(store.spark, path, SCRAPE_LOG_SCHEMA, max_files_per_trigger) for path in [*paths, appended]]
    log = reduce(DataFrame.unionByName, parts)
    query = _run_complete(store, load_health(log), "load_health", "load_health", processing_time)
    return query if query is not None else load_health_result(store)


def load_health_result(store: Store) -> DataFrame:
    """Per-table load health as of the latest published batch."""
    return store.table("load_health").select(
        "table_name", "last_ok", F.col("_latest.status").alias("last_status"),
        F.col("_latest.executed_at").alias("last_attempt"), "failures", "attempts")
