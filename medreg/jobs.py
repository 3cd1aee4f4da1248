"""Runnable jobs: each takes a Spark session and the folder of a store and
returns the job's result as a DataFrame, with default parameters.

Read-only jobs read the store's current tables. Jobs that write (loads,
refreshes, exports, streams) write new table versions into the store's
warehouse, which is the session setting ``spark.medreg.warehouse`` when set and
otherwise a fresh folder under ``spark.checkpoint.dir`` (so the store folder
itself is never modified). ``init_tables`` and ``bootstrap_if_empty`` use a folder
there that stays the same for each store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from medreg import schemas
from medreg.plans import (bundle, catalog, equivalents, estimates, feed_checks, history, layouts, learn, loads,
                          lookup, matching, notices, profiles, publish, reports)
from medreg.schemas import CHILD_TABLES
from medreg.sources import feed as feed_source
from medreg.streaming import monitors
from medreg.streaming import refresh as stream_refresh
from medreg.sources.store import WAREHOUSE_CONF, Store, lasting_dir


# tables whose files land in the second place
SECOND_PLACE = ("compositions", "smr", "asmr")


def open_store(spark: SparkSession, store_dir: str) -> Store:
    return Store(spark, store_dir, spark.conf.get(WAREHOUSE_CONF, None) or store_dir)


def writable_store(spark: SparkSession, store_dir: str) -> Store:
    """The store with writes directed to the configured warehouse, or to a fresh
    shared folder when none is configured."""
    warehouse = spark.conf.get(WAREHOUSE_CONF, None)
    if warehouse:
        return Store(spark, store_dir, warehouse)
    return Store.scratch(spark, store_dir)


def _lasting_store(spark: SparkSession, store_dir: str) -> Store:
    """Like ``writable_store``, but without a configured warehouse every call for the same
    store folder gets the same shared folder. For jobs that write only what is missing, so
    that a second run finds what the first one made."""
    if spark.conf.get(WAREHOUSE_CONF, None):
        return writable_store(spark, store_dir)
    return Store(spark, store_dir, lasting_dir(spark, store_dir))


def _children(store: Store) -> dict[str, DataFrame]:
    return {name: store.table(name) for name in CHILD_TABLES}


# --------------------------------------------------------------------------- reports
def overview_kpis(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return reports.overview_kpis(s.table("specialites"), s.table("alertes"), s.table("generiques"),
                                 s.table("presentations"), s.table("scrape_log"))


def search_products(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameters: q, statut, etat, titulaire, limit, offset."""
    return reports.search_products(open_store(spark, store_dir).table("specialites"), **params)


def search_products_paged(spark: SparkSession, store_dir: str, q: str = "comprimé", statut: str = "Autorisation active",
                          etat: str = "Commercialisée", titulaire: str = "lab", limit: int = 100) -> DataFrame:
    """All pages of one search, by default for marketed tablets of laboratories."""
    return reports.search_pages(open_store(spark, store_dir).table("specialites"), limit,
                                q=q, statut=statut, etat=etat, titulaire=titulaire)


def search_products_indexed(spark: SparkSession, store_dir: str, q: str = "lumfen", **params) -> DataFrame:
    """``search_products`` through the name index, which the first search after a load makes.
    Parameters: q, statut, etat, titulaire, limit, offset."""
    return lookup.search_with_index(_lasting_store(spark, store_dir), q, **params)


def lab_generic_ratio(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameter: top."""
    s = open_store(spark, store_dir)
    return reports.lab_generic_ratio(s.table("specialites"), s.table("generiques"), **params)


def lab_generic_split(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return reports.lab_generic_split(s.table("specialites"), s.table("generiques"))


def approvals_by_year(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.approvals_by_year(open_store(spark, store_dir).table("specialites"))


def top_labs(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameter: top_labos."""
    return reports.top_labs(open_store(spark, store_dir).table("specialites"), **params)


def approvals_by_lab_year(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameter: top_labos."""
    return reports.approvals_by_lab_year(open_store(spark, store_dir).table("specialites"), **params)


def products_by_form(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.products_by_form(open_store(spark, store_dir).table("specialites"))


def products_by_procedure(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.products_by_procedure(open_store(spark, store_dir).table("specialites"))


def reimbursement_breakdown(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.reimbursement_breakdown(open_store(spark, store_dir).table("presentations"))


def price_stats_by_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.price_stats_by_rate(open_store(spark, store_dir).table("presentations"))


def latest_alerts(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameter: limit."""
    s = open_store(spark, store_dir)
    return reports.latest_alerts(s.table("alertes"), s.table("specialites"), **params)


def alerts_by_type(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.alerts_by_type(open_store(spark, store_dir).table("alertes"))


def generic_groups(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameter: limit."""
    s = open_store(spark, store_dir)
    return reports.generic_groups(s.table("generiques"), s.table("specialites"), **params)


def load_history(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameter: limit."""
    return reports.load_history(open_store(spark, store_dir).table("scrape_log"), **params)


def load_freshness(spark: SparkSession, store_dir: str) -> DataFrame:
    return reports.load_freshness(open_store(spark, store_dir).table("scrape_log"))


# --------------------------------------------------------------------------- catalogue
def product_detail(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameter: cis (one code or a list; all products by default)."""
    s = open_store(spark, store_dir)
    return catalog.product_detail(s.table("specialites"), _children(s), **params)


def latest_notice_records(spark: SparkSession, store_dir: str, limit: int = 10) -> DataFrame:
    """Full records of the products that the latest safety notices are about, read from copies
    sorted by code, which the first call after a load makes."""
    if not 0 <= limit <= 100:
        raise ValueError(f"limit must lie between 0 and 100, got {limit}")
    s = _lasting_store(spark, store_dir)
    latest = reports.latest_alerts(s.table("alertes"), s.table("specialites"), limit=limit)
    return lookup.product_records(s, sorted({r.cis for r in latest.select("cis").collect() if r.cis is not None}))


def export_product_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes the records as JSON lines into the warehouse and returns them as
    read back from the written folder."""
    s = writable_store(spark, store_dir)
    records = catalog.export_product_records(s.table("specialites"), _children(s))
    path = f"{s.warehouse}/exports/product_records/{uuid.uuid4().hex}"
    catalog.write_product_records(records, path)
    return catalog.read_product_records(spark, path)


def _newest_feeds(store: Store) -> tuple[dict[str, Callable[[], DataFrame]], str | None]:
    """The landed lines of every table's file, and the newest snapshot of the first landing
    place. Files that don't land there are taken from the second one, where a store has it."""
    feed = store.raw("feed_lines")
    second = store.raw("second_feed_lines") if store.has_raw("second_feed_lines") else feed
    return ({spec.name: (lambda lines=second if spec.name in SECOND_PLACE else feed: lines) for spec in schemas.SOURCES},
            loads.newest_snapshot(feed))


def export_changed_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """Refreshes the store from the newest landed snapshot, then publishes the records of the
    products that this changed. A store that never published anything starts from its state
    before the refresh."""
    s = writable_store(spark, store_dir)
    if not s.exists(publish.PUBLISHED):
        publish.mark_published(s)
    loads.refresh_sources(s, *_newest_feeds(s))
    return publish.export_changes(s)


def registry_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stores the history as the table ``registry_history`` and returns it."""
    s = writable_store(spark, store_dir)
    s.write("registry_history", history.registry_history(s.table("specialites"), s.table("presentations"), s.raw("feed_lines")))
    return s.table("registry_history")


def stale_products(spark: SparkSession, store_dir: str) -> DataFrame:
    return catalog.stale_products(open_store(spark, store_dir).table("specialites"))


def orphan_child_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return catalog.orphan_child_rows(s.table("specialites"), _children(s))


def products_by_substance(spark: SparkSession, store_dir: str) -> DataFrame:
    return catalog.products_by_substance(open_store(spark, store_dir).table("compositions"))


def products_with_substance(spark: SparkSession, store_dir: str, q: str | None = None) -> DataFrame:
    """Without ``q``, searches for the most used substance code of the store."""
    s = open_store(spark, store_dir)
    compositions = s.table("compositions")
    if q is None:
        top = catalog.products_by_substance(compositions).limit(1).collect()
        q = top[0]["code_substance"] if top else "-"
    return catalog.products_with_substance(compositions, s.table("specialites"), q)


def ratings_by_value(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return catalog.ratings_by_value(s.table("smr"), s.table("asmr"))


def lab_alert_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return catalog.lab_alert_counts(s.table("alertes"), s.table("specialites"))


def generic_group_prices(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return catalog.generic_group_prices(s.table("generiques"), s.table("presentations"))


def generic_substitutes(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameter: cis (one code or a list; all products by default)."""
    s = open_store(spark, store_dir)
    return catalog.generic_substitutes(s.table("generiques"), s.table("specialites"), **params)


def generic_substitutes_for(spark: SparkSession, store_dir: str) -> DataFrame:
    """Substitutes of all products under a safety notice."""
    s = open_store(spark, store_dir)
    noticed = s.table("alertes").filter("cis is not null")
    return catalog.generic_substitutes(s.table("generiques"), s.table("specialites"), noticed)


def composition_equivalents(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return equivalents.composition_equivalents(s.table("compositions"), s.table("generiques"))


def cheapest_equivalent_packs(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return equivalents.cheapest_equivalent_packs(s.table("presentations"), s.table("generiques"), s.table("specialites"))


def substance_supply(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return equivalents.substance_supply(s.table("compositions"), s.table("specialites"), s.table("alertes"))


def product_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stores the profiles as the table ``product_profiles`` and returns it."""
    s = writable_store(spark, store_dir)
    s.write("product_profiles", profiles.product_profiles(s.table("specialites"), _children(s)))
    return s.table("product_profiles")


def holder_name_variants(spark: SparkSession, store_dir: str) -> DataFrame:
    return catalog.holder_name_variants(open_store(spark, store_dir).table("specialites"))


# --------------------------------------------------------------------------- landed files
def _feed(spark: SparkSession, store_dir: str) -> DataFrame:
    return open_store(spark, store_dir).raw("feed_lines")


def parse_feed(spark: SparkSession, store_dir: str, snapshot: str | None = None,
               source_file: str = schemas.SPECIALITES.source_file,
               encoding: str = schemas.FEED_ENCODING, layout: list[str] | None = None) -> DataFrame:
    """One landed file parsed with its layout, by default the newest products file.
    A file that hasn't landed gives no rows; ``layout`` names the fields of files
    that are not the registry's own."""
    feed = _feed(spark, store_dir)
    layout = layout or schemas.BY_FILE.get(source_file, schemas.SPECIALITES).file_fields
    return feed_source.parse_feed(feed, snapshot, source_file, layout, encoding)


def feed_quality_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return feed_checks.feed_quality_report(_feed(spark, store_dir))


def quarantine_rejected_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes the rejected lines to a quarantine table beside the store and
    returns the written rows."""
    store = writable_store(spark, store_dir)
    store.write("quarantine", feed_checks.rejected_lines(store.raw("feed_lines")))
    return store.table("quarantine")


def duplicate_key_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return feed_checks.duplicate_key_report(_feed(spark, store_dir))


def encoding_suspects(spark: SparkSession, store_dir: str) -> DataFrame:
    return feed_checks.encoding_suspects(_feed(spark, store_dir))


def product_changes(spark: SparkSession, store_dir: str, snapshot: str | None = None) -> DataFrame:
    s = open_store(spark, store_dir)
    return feed_checks.product_changes(s.table("specialites"), s.raw("feed_lines"),
                                      snapshot)


def upsert_change_summary(spark: SparkSession, store_dir: str,
                          snapshot: str | None = None) -> DataFrame:
    s = open_store(spark, store_dir)
    return feed_checks.upsert_change_summary(s.table("specialites"), s.table("presentations"),
                                             s.raw("feed_lines"), snapshot)


def pack_price_changes(spark: SparkSession, store_dir: str, snapshot: str | None = None) -> DataFrame:
    s = open_store(spark, store_dir)
    return feed_checks.pack_price_changes(s.table("presentations"), s.raw("feed_lines"),
                                      snapshot)


def group_membership_changes(spark: SparkSession, store_dir: str, snapshot: str | None = None) -> DataFrame:
    s = open_store(spark, store_dir)
    return feed_checks.group_membership_changes(s.table("generiques"), s.raw("feed_lines"),
                                      snapshot)


def alert_changes(spark: SparkSession, store_dir: str, snapshot: str | None = None) -> DataFrame:
    s = open_store(spark, store_dir)
    return feed_checks.alert_changes(s.table("alertes"), s.raw("feed_lines"),
                                      snapshot)


def moved_column_report(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    feeds, _ = _newest_feeds(s)
    return layouts.moved_column_report([(spec, s.table(spec.name), feeds[spec.name]()) for spec in schemas.SOURCES])


def notice_timeline(spark: SparkSession, store_dir: str) -> DataFrame:
    return notices.notice_timeline(_feed(spark, store_dir))


# --------------------------------------------------------------------------- loads
def _load(spark: SparkSession, store_dir: str, table: str, snapshot: str | None = None,
          ts: str | None = None, encoding: str = schemas.FEED_ENCODING) -> DataFrame:
    store = writable_store(spark, store_dir)
    loads.load_table(store, store.raw("feed_lines"), table, snapshot, ts, encoding)
    return store.table(table)


def load_specialites(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameters: snapshot (default: newest with the file), ts (default: now),
    encoding (default: latin-1)."""
    return _load(spark, store_dir, "specialites", **params)


def load_presentations(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameters: snapshot (default: newest with the file), ts (default: now),
    encoding (default: latin-1)."""
    return _load(spark, store_dir, "presentations", **params)


def load_compositions(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameters: snapshot (default: newest with the file), ts (default: now),
    encoding (default: latin-1)."""
    return _load(spark, store_dir, "compositions", **params)


def load_generiques(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameters: snapshot (default: newest with the file), ts (default: now),
    encoding (default: latin-1)."""
    return _load(spark, store_dir, "generiques", **params)


def load_alertes(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameters: snapshot (default: newest with the file), ts (default: now),
    encoding (default: latin-1)."""
    return _load(spark, store_dir, "alertes", **params)


def load_smr(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameters: snapshot (default: newest with the file), ts (default: now),
    encoding (default: latin-1)."""
    return _load(spark, store_dir, "smr", **params)


def load_asmr(spark: SparkSession, store_dir: str, **params) -> DataFrame:
    """Parameters: snapshot (default: newest with the file), ts (default: now),
    encoding (default: latin-1)."""
    return _load(spark, store_dir, "asmr", **params)


def refresh_all(spark: SparkSession, store_dir: str, snapshot: str | None = None) -> DataFrame:
    store = writable_store(spark, store_dir)
    return loads.refresh_all(store, store.raw("feed_lines"), snapshot)


def refresh_from_files(spark: SparkSession, store_dir: str, landing: str, snapshot: str | None = None,
                       **locations: str) -> DataFrame:
    """Refreshes the store from published text files ``<landing>/<snapshot>/<file>``,
    by default those of the newest snapshot. A table's name with a path reads that
    table's file from there, for example ``alertes="/elsewhere/notices.txt"``."""
    unknown = locations.keys() - schemas.BY_TABLE.keys()
    if unknown:
        raise ValueError(f"not a table with a published file: {', '.join(sorted(unknown))}")
    return loads.refresh_from_files(writable_store(spark, store_dir), landing, snapshot, locations)


def init_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    return loads.init_tables(_lasting_store(spark, store_dir))


def bootstrap_if_empty(spark: SparkSession, store_dir: str) -> DataFrame:
    store = _lasting_store(spark, store_dir)
    return loads.bootstrap_if_empty(store, store.raw("feed_lines"))


# --------------------------------------------------------------------------- streams
def feed_arrival_monitor(spark: SparkSession, store_dir: str) -> DataFrame:
    store = writable_store(spark, store_dir)
    return monitors.feed_arrival_monitor(store, f"{store_dir}/feed_lines.parquet")


def alert_feed_counts_stream(spark: SparkSession, store_dir: str) -> DataFrame:
    store = writable_store(spark, store_dir)
    return monitors.alert_feed_counts_stream(store, f"{store_dir}/feed_lines.parquet")


def load_failure_stream(spark: SparkSession, store_dir: str) -> DataFrame:
    store = writable_store(spark, store_dir)
    return monitors.load_failure_stream(store)


def refresh_stream(spark: SparkSession, store_dir: str) -> DataFrame:
    store = writable_store(spark, store_dir)
    return stream_refresh.refresh_stream(store, f"{store_dir}/feed_lines.parquet")


# --------------------------------------------------------------------------- estimates, matching, learning
def approx_distinct_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    tables = {t: s.table(t) for t in ("specialites", "presentations", "compositions",
                                      "generiques", "alertes")}
    return estimates.approx_distinct_counts(tables)


def price_quantiles_by_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    return estimates.price_quantiles_by_rate(open_store(spark, store_dir).table("presentations"))


def top_substances_approx(spark: SparkSession, store_dir: str) -> DataFrame:
    return estimates.top_substances_approx(open_store(spark, store_dir).table("compositions"))


def near_duplicate_products(spark: SparkSession, store_dir: str) -> DataFrame:
    return matching.near_duplicate_products(open_store(spark, store_dir).table("specialites"))


def linked_generic_groups(spark: SparkSession, store_dir: str) -> DataFrame:
    return matching.linked_generic_groups(open_store(spark, store_dir).table("generiques"))


def predict_reimbursement_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    s = open_store(spark, store_dir)
    return learn.predict_reimbursement_rate(s.raw("pack_rates"), s.table("presentations"), s.table("specialites"),
                                            s.table("generiques"))


def classify_alert_type(spark: SparkSession, store_dir: str) -> DataFrame:
    return learn.classify_alert_type(open_store(spark, store_dir).table("alertes"))


def report_bundle_export(spark: SparkSession, store_dir: str) -> DataFrame:
    """Refreshes the store from the newest landed snapshot, then publishes the
    bundle of headline reports as JSON lines in the warehouse and returns it as
    read back."""
    s = writable_store(spark, store_dir)
    path = bundle.refresh_and_publish(s, s.raw("feed_lines"), f"{s.warehouse}/exports/report_bundle")
    return spark.read.schema("report string, record string").json(path)
