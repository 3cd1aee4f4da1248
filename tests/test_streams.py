"""Streaming jobs: results equal the batch computation whatever the
micro-batching, and restarts neither lose nor double-count input."""

import os

import pyarrow.parquet as pq
import pytest

from helpers import norm_rows
from medreg.plans import feed_checks, reports
from medreg.sources.feed import parse_file_lines
from medreg.sources.store import Store
from medreg.streaming import monitors, refresh
from medreg.schemas import ALERTES


def split_parquet(src: str, folder: str, parts: int, first: int | None = None) -> None:
    """Write the rows of ``src`` as ``parts`` consecutive slices into ``folder``
    (only the first ``first`` slices when given)."""
    table = pq.read_table(src)
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts if first is None else first):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def batch_arrivals(spark, sf):
    lines = spark.read.parquet(f"{sf}/feed_lines.parquet")
    return monitors.with_late_flag(monitors.arrival_counts(lines)).collect()


def test_arrival_monitor_with_restart(spark, sf001, scratch):
    feed_dir = f"{scratch}/feed"
    store = Store(spark, None, f"{scratch}/store")
    split_parquet(f"{sf001}/feed_lines.parquet", feed_dir, 6, first=3)
    monitors.feed_arrival_monitor(store, feed_dir, max_files_per_trigger=1)
    split_parquet(f"{sf001}/feed_lines.parquet", feed_dir, 6)
    got = monitors.feed_arrival_monitor(store, feed_dir, max_files_per_trigger=2).collect()
    assert norm_rows(got) == norm_rows(batch_arrivals(spark, sf001))
    late = {(r["snapshot"], r["source_file"]) for r in got if r["late"]}
    assert late == {("2026-11-27", "CIS_InfoImportantes.txt")}


def test_notice_counts_stream(spark, sf001, scratch):
    feed_dir = f"{scratch}/feed"
    split_parquet(f"{sf001}/feed_lines.parquet", feed_dir, 7)
    store = Store(spark, None, f"{scratch}/store")
    got = monitors.alert_feed_counts_stream(store, feed_dir, max_files_per_trigger=1).collect()
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet").filter(
        "source_file = 'CIS_InfoImportantes.txt'")
    parsed = parse_file_lines(lines, ALERTES.file_fields)
    expected = (parsed.filter("type_info IS NOT NULL").groupBy("snapshot", "type_info").count()
                .collect())
    assert norm_rows(got) == norm_rows(expected)


def test_load_failure_stream_equals_freshness(spark, sf001, scratch):
    split_parquet(f"{sf001}/scrape_log.parquet", f"{scratch}/base/scrape_log.parquet", 5)
    store = Store(spark, f"{scratch}/base", f"{scratch}/store")
    got = monitors.load_failure_stream(store, max_files_per_trigger=1).collect()
    expected = reports.load_freshness(spark.read.parquet(f"{sf001}/scrape_log.parquet")).collect()
    assert norm_rows(got) == norm_rows(expected)


def _tables(store):
    return {t: norm_rows(store.table(t).drop("updated_at").collect())
            for t in ("specialites", "presentations", "generiques", "alertes")}


def test_refresh_stream_restart_and_replay(spark, sf001, scratch):
    feed_dir = f"{scratch}/feed"
    split_parquet(f"{sf001}/feed_lines.parquet", feed_dir, 8, first=4)
    store = Store(spark, sf001, f"{scratch}/store")
    refresh.refresh_stream(store, feed_dir, max_files_per_trigger=1)
    split_parquet(f"{sf001}/feed_lines.parquet", feed_dir, 8)
    decisions = refresh.refresh_stream(store, feed_dir, max_files_per_trigger=3).collect()
    again = refresh.refresh_stream(store, feed_dir).collect()
    assert norm_rows(decisions) == norm_rows(again)
    by_file = {(r["snapshot"], r["source_file"]): r for r in decisions}
    assert not by_file[("2026-11-27", "CIS_InfoImportantes.txt")]["applied"]
    assert all(r["applied"] for k, r in by_file.items() if k[0] == "2026-12-30")
    quality = {(r["snapshot"], r["source_file"]): r["parsed_lines"] for r in
               feed_checks.feed_quality_report(spark.read.parquet(f"{sf001}/feed_lines.parquet")).collect()}
    for k, r in by_file.items():
        assert r["rows_parsed"] == (quality[k] if r["applied"] else 0)
    # one pass over the whole feed in a fresh store gives the same tables
    other = Store(spark, sf001, f"{scratch}/other")
    refresh.refresh_stream(other, f"{sf001}/feed_lines.parquet")
    assert _tables(store) == _tables(other)
    # the log records every load, including the reload of a file whose lines
    # arrived across a restart; its newest row per table matches the one pass
    def newest(st):
        rows = st.table("scrape_log").filter("id > 257").collect()
        last = {}
        for r in sorted(rows, key=lambda r: r["id"]):
            last[r["table_name"]] = (r["rows_inserted"], r["status"], r["message"])
        return last
    assert newest(store) == newest(other)


def test_refresh_stream_resumes_after_a_failed_load(spark, sf001, scratch, monkeypatch):
    store = Store(spark, sf001, f"{scratch}/store")
    real = refresh.load_table
    calls = []

    def failing_once(st, lines, table, *args, **kwargs):
        calls.append(table)
        if table == "generiques" and calls.count("generiques") == 1:
            raise RuntimeError("executor lost")  # made-up failure for the test
        return real(st, lines, table, *args, **kwargs)

    monkeypatch.setattr(refresh, "load_table", failing_once)
    with pytest.raises(RuntimeError):
        refresh.refresh_stream(store, f"{sf001}/feed_lines.parquet")
    refresh.refresh_stream(store, f"{sf001}/feed_lines.parquet")
    # products and packs were recorded before the failure and are not loaded again
    assert calls.count("specialites") == 1 and calls.count("presentations") == 1
    assert calls.count("generiques") == 2 and calls.count("alertes") == 1
    log = store.table("scrape_log").filter("id > 257").collect()
    assert sorted(r["table_name"] for r in log) == ["alertes", "generiques", "presentations",
                                                    "specialites"]


def test_continuous_monitor_and_refresh(spark, sf001, scratch):
    feed_dir = f"{scratch}/feed"
    split_parquet(f"{sf001}/feed_lines.parquet", feed_dir, 4, first=2)
    store = Store(spark, sf001, f"{scratch}/store")
    monitor = monitors.feed_arrival_monitor(store, feed_dir, processing_time="1 second")
    staging = refresh.stage_feed(store, feed_dir, processing_time="1 second")
    try:
        monitor.processAllAvailable()
        staging.processAllAvailable()
        split_parquet(f"{sf001}/feed_lines.parquet", feed_dir, 4)
        monitor.processAllAvailable()
        staging.processAllAvailable()
    finally:
        monitor.stop()
        staging.stop()
    assert norm_rows(monitors.feed_arrivals(store).collect()) == norm_rows(batch_arrivals(spark, sf001))
    other = Store(spark, sf001, f"{scratch}/other")
    refresh.refresh_stream(other, f"{sf001}/feed_lines.parquet")
    assert _tables(store) == _tables(other)


def test_load_failure_stream_follows_store_appends(spark, sf001, scratch):
    from medreg.plans import loads
    store = Store(spark, sf001, f"{scratch}/store")
    before = monitors.load_failure_stream(store).collect()
    loads.load_table(store, store.raw("feed_lines"), "alertes")
    got = monitors.load_failure_stream(store).collect()
    assert norm_rows(got) == norm_rows(reports.load_freshness(store.table("scrape_log")).collect()) != norm_rows(before)


def test_loads_of_other_jobs_stay(spark, scratch):
    import datetime as dt
    from medreg.plans import loads
    from medreg.schemas import FEED_LINES_SCHEMA
    store = Store(spark, None, f"{scratch}/store")

    def land(part, snapshot, *lines):  # made-up products; the part is a file of the feed table
        rows = [(snapshot, "CIS_bdpm.txt", 10 * part + i, line.encode(), dt.datetime(2030, int(snapshot), 1)) for i, line in enumerate(lines)]
        frame = spark.createDataFrame(rows, FEED_LINES_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        return frame

    def products():
        return {r["cis"]: r["denomination"] for r in store.table("specialites").collect()}

    land(0, "01", "1\ta")
    refresh.refresh_stream(store, f"{scratch}/feed")
    loads.load_table(store, spark.createDataFrame([("x", "CIS_bdpm.txt", 1, b"9\tother", dt.datetime(2030, 1, 2))], FEED_LINES_SCHEMA),
                     "specialites")
    land(1, "01", "2\tb")  # more lines of the applied file
    refresh.refresh_stream(store, f"{scratch}/feed")
    assert products() == {"1": "a", "2": "b", "9": "other"}
    land(2, "02", "1\tnew")
    refresh.refresh_stream(store, f"{scratch}/feed")
    land(3, "02", "3\tc")
    refresh.refresh_stream(store, f"{scratch}/feed")
    assert products() == {"1": "new", "2": "b", "3": "c", "9": "other"}
