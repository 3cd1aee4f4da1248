"""Apply newly landed snapshots as they arrive.

The stream stages landed lines into the store (``_feed_staging``), one folder
per micro-batch id, so a replayed batch overwrites its own folder with the same
lines and changes nothing. Each batch also leaves one row per file with its lines
and landing time (``_feed_arrivals``), so deciding reads no lines again. After each
run, every staged file is decided:

* a file is applied when its snapshot is newer than that of every file of the
  same source that landed earlier (by ``landed_at``); otherwise it is skipped,
  so a late old snapshot never overwrites newer data;
* the applied files of a source are loaded in snapshot order by the table's
  load job, each with its own load-log row.

Decisions and staged line counts are kept in ``_feed_files``. When new input
only adds newer applied files, they are loaded on top of the table. When it
changes anything already applied (more lines of an applied file arrived after a
stop, or a file that landed earlier reached the stream later), the table is
rebuilt from its version before the stream's first load (kept in
``_stream_base``) by loading its applied files again in snapshot order. So the
stored tables do not depend on micro-batching, stops or restarts, and a replay
changes nothing. Once another job has loaded a table too, its load stays: from then
on, files are loaded on top of the table as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from medreg.plans.loads import load_table, utc_stamp
from medreg.schemas import BY_FILE, FEED_LINES_SCHEMA, SOURCES
from medreg.sources.landing import landing_stream, number_lines
from medreg.sources.store import Store, list_children, path_exists
from medreg.streaming.sources import parquet_stream

FILES_SCHEMA = ("snapshot string, source_file string, table_name string, applied boolean, "
                "rows_parsed bigint, landed_at timestamp, staged_lines bigint")
BASE_SCHEMA = "table_name string, path string, written string"
ARRIVALS_SCHEMA = "snapshot string, source_file string, landed_at timestamp, staged_lines bigint"
# staged lines: data columns, then the folder columns (batch id, snapshot, file)
STAGED_SCHEMA = StructType([f for f in FEED_LINES_SCHEMA.fields
                            if f.name not in ("snapshot", "source_file")]
                           + [StructField("batch", LongType()),
                              StructField("snapshot", StringType()),
                              StructField("source_file", StringType())])
_SOURCE_ORDER = {spec.source_file: i for i, spec in enumerate(SOURCES)}


def _staging(store: Store) -> str:
    return f"{store.warehouse}/_feed_staging"


def _arrivals(store: Store) -> str:
    return f"{store.warehouse}/_feed_arrivals"


def _stage_batch(store: Store, lines: DataFrame, batch_id: int) -> None:
    """Keep the lines of a micro-batch, in a folder per landed file so that loading one
    reads no other, and what has arrived of each file."""
    folder = f"{_staging(store)}/batch={batch_id}"
    lines.write.mode("overwrite").partitionBy("snapshot", "source_file").parquet(folder)
    (store.spark.read.schema(STAGED_SCHEMA).parquet(folder).groupBy("snapshot", "source_file")
     .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("staged_lines"))
     .coalesce(1).write.mode("overwrite").parquet(f"{_arrivals(store)}/batch={batch_id}"))


def stage_feed(store: Store, feed_path: str, processing_time: str | None = None,
               max_files_per_trigger: int | None = None,
               clock: Callable[[], str] = utc_stamp) -> StreamingQuery | None:
    """Stage landed lines into the store, exactly once per micro-batch. With
    ``processing_time`` the query keeps running, applies files after every
    micro-batch and is returned; otherwise it stages what has landed and stops."""
    def stage(batch: DataFrame, batch_id: int) -> None:
        _stage_batch(store, batch, batch_id)
        if processing_time:
            # safe per batch: a file that gets more lines later is reloaded from
            # the table's pre-stream version
            apply_pending(store, clock)

    lines = parquet_stream(store.spark, feed_path, FEED_LINES_SCHEMA, max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(stage)
              .option("checkpointLocation", f"{store.warehouse}/_checkpoints/feed_staging"))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def staged_lines(store: Store) -> DataFrame | None:
    staging = _staging(store)
    committed = [name for name in list_children(store.spark, staging)
                 if path_exists(store.spark, f"{staging}/{name}/_SUCCESS")]
    if not committed:
        return None
    paths = [f"{staging}/{name}" for name in committed]
    return (store.spark.read.schema(STAGED_SCHEMA).option("basePath", staging)
            .parquet(*paths).select(*FEED_LINES_SCHEMA.fieldNames()))


def _small_table(store: Store, name: str, schema: str) -> DataFrame:
    if store.exists(name):
        return store.table(name)
    return store.spark.createDataFrame([], schema)


def decided_files(store: Store) -> DataFrame:
    return _small_table(store, "_feed_files", FILES_SCHEMA)


def decide(files: list) -> dict[tuple[str, str], bool]:
    """Applied or skipped for every landed file, from snapshots and landing times."""
    out = {}
    for f in files:
        spec = BY_FILE.get(f["source_file"])
        earlier = [g for g in files if g["source_file"] == f["source_file"]
                   and g["landed_at"] < f["landed_at"]]
        out[(f["snapshot"], f["source_file"])] = spec is not None and all(
            g["snapshot"] < f["snapshot"] for g in earlier)
    return out


def apply_pending(store: Store, clock: Callable[[], str] = utc_stamp) -> DataFrame:
    """Decide every staged file and bring the stored tables in line with the
    decisions; returns one row per landed file."""
    lines = staged_lines(store)
    if lines is None:
        return decided_files(store).drop("landed_at", "staged_lines")
    # one row per landed file: a small list, collected to plan the loads
    files = (store.spark.read.schema(ARRIVALS_SCHEMA).parquet(_arrivals(store)).groupBy("snapshot", "source_file")
             .agg(F.min("landed_at").alias("landed_at"), F.sum("staged_lines").alias("staged_lines"))
             .collect())
    applied = decide(files)
    before = {(r["snapshot"], r["source_file"]): r for r in decided_files(store).collect()}
    bases = {r["table_name"]: (r["path"], r["written"]) for r in _small_table(store, "_stream_base", BASE_SCHEMA).collect()}

    def remember(table: str, path: str | None, written: str | None) -> None:
        bases[table] = path, written
        store.write("_stream_base", store.spark.createDataFrame(
            [(name, *paths) for name, paths in bases.items()], BASE_SCHEMA).coalesce(1))

    rows_parsed = {k: (r["rows_parsed"] if r["applied"] else 0) for k, r in before.items()}
    recorded = {k: (r["snapshot"], r["source_file"], r["table_name"], r["applied"],
                    r["rows_parsed"], r["landed_at"], r["staged_lines"]) for k, r in before.items()}
    last = ""

    def stamp() -> str:
        nonlocal last
        last = max(clock(), last)
        return last

    def record(source_files: list) -> None:
        """Write the decisions of these files, so a restart after this point does
        not load them again."""
        changed = False
        for f in source_files:
            key = (f["snapshot"], f["source_file"])
            spec = BY_FILE.get(f["source_file"])
            row = (f["snapshot"], f["source_file"], spec.name if spec else None, applied[key],
                   rows_parsed.get(key, 0) if applied[key] else 0, f["landed_at"],
                   f["staged_lines"])
            if recorded.get(key) != row:
                recorded[key] = row
                changed = True
        if changed:
            store.write("_feed_files", store.spark.createDataFrame(
                list(recorded.values()), FILES_SCHEMA).coalesce(1))

    for spec in SOURCES:
        mine = sorted((f for f in files if f["source_file"] == spec.source_file),
                      key=lambda f: f["snapshot"])
        wanted = [f for f in mine if applied[(f["snapshot"], f["source_file"])]]
        done = {k: r for k, r in before.items() if k[1] == spec.source_file and r["applied"]}
        lines_now = {(f["snapshot"], f["source_file"]): f["staged_lines"] for f in wanted}
        new = [f for f in wanted if (f["snapshot"], f["source_file"]) not in done]
        newest_done = max((k[0] for k in done), default="")
        incremental = (all(lines_now.get(k) == r["staged_lines"] for k, r in done.items())
                       and all(f["snapshot"] > newest_done for f in new))
        if new or not incremental:
            if spec.name not in bases:
                remember(spec.name, store.current_path(spec.name), store.current_path(spec.name))
            base, written = bases[spec.name]
            alone = store.current_path(spec.name) == written  # no other job has loaded the table since
            rebuild = not incremental and alone
            # files from the first changed one on go on top of other jobs' loads
            first = next((i for i, f in enumerate(wanted) if f in new or f["staged_lines"] != done[
                (f["snapshot"], f["source_file"])]["staged_lines"]), len(wanted))
            to_load = wanted if rebuild else wanted[first:]
            if rebuild and not to_load:
                # every applied file of this source was withdrawn: back to the base
                store.write(spec.name, store.read_path(spec.name, base))
            for i, f in enumerate(to_load):
                stored = store.read_path(spec.name, base) if rebuild and i == 0 else None
                outcome = load_table(store, lines, spec.name, f["snapshot"], stamp(), stored=stored)
                rows_parsed[(f["snapshot"], f["source_file"])] = outcome.rows_inserted
            remember(spec.name, base, store.current_path(spec.name) if alone else None)
        record(mine)
    record([f for f in files if f["source_file"] not in BY_FILE])
    return decided_files(store).drop("landed_at", "staged_lines")


def stage_landing(store: Store, landing: str, processing_time: str | None = None,
                  max_files_per_trigger: int | None = None,
                  clock: Callable[[], str] = utc_stamp) -> StreamingQuery | None:
    """Like ``stage_feed``, from published text files in a landing folder
    (``<landing>/<snapshot>/<file>``): each micro-batch numbers its lines, stages
    them and, in continuous mode, applies the new files."""
    def stage(batch: DataFrame, batch_id: int) -> None:
        _stage_batch(store, number_lines(batch), batch_id)
        if processing_time:
            apply_pending(store, clock)

    lines = landing_stream(store.spark, landing, max_files_per_trigger=max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(stage)
              .option("checkpointLocation", f"{store.warehouse}/_checkpoints/landing_staging"))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def refresh_from_landing(store: Store, landing: str, clock: Callable[[], str] = utc_stamp,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage the text files landed so far, then bring the tables in line with them."""
    stage_landing(store, landing, max_files_per_trigger=max_files_per_trigger, clock=clock)
    return apply_pending(store, clock)


def refresh_stream(store: Store, feed_path: str, clock: Callable[[], str] = utc_stamp,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage all lines landed so far, then bring the tables in line with the
    landed files. Safe to rerun: the checkpoint skips lines already staged and
    files already applied with the same lines are not loaded again."""
    stage_feed(store, feed_path, max_files_per_trigger=max_files_per_trigger)
    return apply_pending(store, clock)
