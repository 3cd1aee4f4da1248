"""Each report against its DuckDB statement, on the sf0.01 store and on the odd
store (nulls, repeated rows and keys)."""

import pytest

from helpers import duck, norm_rows, store_dirs
from medreg import jobs
from medreg.plans import catalog, reports

STATEMENTS = {
    "overview_kpis": reports.OVERVIEW_KPIS_SQL,
    "search_products": reports.SEARCH_PRODUCTS_SQL,
    "lab_generic_ratio": reports.LAB_GENERIC_RATIO_SQL,
    "approvals_by_year": reports.APPROVALS_BY_YEAR_SQL,
    "top_labs": reports.TOP_LABS_SQL,
    "approvals_by_lab_year": reports.APPROVALS_BY_LAB_YEAR_SQL,
    "products_by_form": reports.PRODUCTS_BY_FORM_SQL,
    "products_by_procedure": reports.PRODUCTS_BY_PROCEDURE_SQL,
    "reimbursement_breakdown": reports.REIMBURSEMENT_BREAKDOWN_SQL,
    "price_stats_by_rate": reports.PRICE_STATS_BY_RATE_SQL,
    "latest_alerts": reports.LATEST_ALERTS_SQL,
    "alerts_by_type": reports.ALERTS_BY_TYPE_SQL,
    "generic_groups": reports.GENERIC_GROUPS_SQL,
    "load_history": reports.LOAD_HISTORY_SQL,
    "load_freshness": reports.LOAD_FRESHNESS_SQL,
    "stale_products": catalog.STALE_PRODUCTS_SQL,
    "orphan_child_rows": catalog.ORPHAN_CHILD_ROWS_SQL,
    "products_by_substance": catalog.PRODUCTS_BY_SUBSTANCE_SQL,
    "ratings_by_value": catalog.RATINGS_BY_VALUE_SQL,
    "lab_alert_counts": catalog.LAB_ALERT_COUNTS_SQL,
    "generic_group_prices": catalog.GENERIC_GROUP_PRICES_SQL,
    "generic_substitutes": catalog.GENERIC_SUBSTITUTES_SQL,
}


@pytest.mark.parametrize("store_dir", store_dirs())
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement(spark, store_dir, name):
    got = getattr(jobs, name)(spark, store_dir).collect()
    expected = duck(store_dir).execute(STATEMENTS[name]).fetchall()
    assert norm_rows(got) == norm_rows(expected)


@pytest.mark.parametrize("store_dir", store_dirs())
def test_ordered_reports_keep_their_order(spark, store_dir):
    for name in ("lab_generic_ratio", "top_labs", "products_by_form", "latest_alerts",
                 "generic_groups", "load_history", "price_stats_by_rate"):
        got = [tuple(r) for r in getattr(jobs, name)(spark, store_dir).collect()]
        expected = duck(store_dir).execute(STATEMENTS[name]).fetchall()
        assert norm_rows(got) == norm_rows(expected)
        assert [r[0] for r in got] == [r[0] for r in expected], name


def test_products_with_substance_matches_statement(spark, sf001):
    for q in ("61242", "BRI", "azole"):
        got = jobs.products_with_substance(spark, sf001, q).collect()
        expected = duck(sf001).execute(catalog.products_with_substance_sql(q)).fetchall()
        assert norm_rows(got) == norm_rows(expected), q


def test_stream_load_and_search_jobs_match_statements(spark, sf001):
    from medreg.plans import loads
    from medreg.streaming import monitors
    con = duck(sf001, tables=("specialites", "presentations", "compositions", "generiques",
                              "alertes", "smr", "asmr", "scrape_log", "feed_lines"))
    cases = {
        "products_with_substance": catalog.TOP_SUBSTANCE_PRODUCTS_SQL,
        "feed_arrival_monitor": monitors.FEED_ARRIVALS_SQL,
        "load_failure_stream": reports.LOAD_FRESHNESS_SQL,
        "init_tables": loads.INIT_TABLES_ON_FULL_STORE_SQL,
        "bootstrap_if_empty": loads.BOOTSTRAP_ON_LOADED_STORE_SQL,
    }
    for name, sql in cases.items():
        got = getattr(jobs, name)(spark, sf001).collect()
        assert norm_rows(got) == norm_rows(con.execute(sql).fetchall()), name
