"""The headline reports published together as one JSON bundle.

Every report is turned into rows of ``(report, record)`` where ``record`` is
the report row as a JSON object with every column present; the bundle is the
union of all reports, written as one folder of JSON-lines files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.plans import reports
from medreg.plans.loads import refresh_all
from medreg.sources.store import Store


def headline_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    s, p, g = tables["specialites"], tables["presentations"], tables["generiques"]
    a, log = tables["alertes"], tables["scrape_log"]
    return {
        "overview_kpis": reports.overview_kpis(s, a, g, p, log),
        "lab_generic_ratio": reports.lab_generic_ratio(s, g),
        "lab_generic_split": reports.lab_generic_split(s, g),
        "approvals_by_year": reports.approvals_by_year(s),
        "top_labs": reports.top_labs(s),
        "approvals_by_lab_year": reports.approvals_by_lab_year(s),
        "products_by_form": reports.products_by_form(s),
        "products_by_procedure": reports.products_by_procedure(s),
        "reimbursement_breakdown": reports.reimbursement_breakdown(p),
        "price_stats_by_rate": reports.price_stats_by_rate(p),
        "latest_alerts": reports.latest_alerts(a, s),
        "alerts_by_type": reports.alerts_by_type(a),
        "generic_groups": reports.generic_groups(g, s),
        "load_history": reports.load_history(log),
    }


def report_bundle(tables: dict[str, DataFrame]) -> DataFrame:
    """All headline reports as ``(report, record)`` rows."""
    out = None
    for name, df in headline_reports(tables).items():
        part = df.select(F.lit(name).alias("report"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
        out = part if out is None else out.unionByName(part)
    return out


def write_report_bundle(bundle: DataFrame, path: str) -> None:
    """Publish the bundle as JSON lines: one object per report row."""
    bundle.coalesce(1).write.mode("errorifexists").json(path)


BUNDLE_TABLES = ("specialites", "presentations", "generiques", "alertes", "scrape_log")


def publish_store_reports(store: Store, folder: str) -> str:
    """Recompute the headline reports over the store's current tables and
    publish them under ``folder``, in a sub-folder named after the newest load
    stamp, so each refresh publishes once and earlier bundles stay readable.
    Returns the bundle's folder."""
    tables = {t: store.table(t) for t in BUNDLE_TABLES}
    newest = tables["scrape_log"].agg(F.max("executed_at")).first()[0] or "empty"
    path = f"{folder.rstrip('/')}/{newest.replace(':', '-')}"
    write_report_bundle(report_bundle(tables), path)
    return path


def refresh_and_publish(store: Store, feed: DataFrame, folder: str,
                        snapshot: str | None = None) -> str:
    """A full refresh of one snapshot followed by the bundle of headline reports."""
    refresh_all(store, feed, snapshot).collect()
    return publish_store_reports(store, folder)
