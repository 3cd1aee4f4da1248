"""Shape of the physical plans: no Python UDF in the relational jobs, filters
and column pruning reach the parquet scan, bounded top-k, no single-partition
window over table rows."""

import pytest

from medreg import jobs
from medreg.plans import learn, loads, profiles, reports
from medreg.schemas import BY_TABLE, CHILD_TABLES
from medreg.sources.feed import parse_feed, parse_file_lines, select_file

RELATIONAL = ["overview_kpis", "search_products", "lab_generic_ratio", "lab_generic_split",
              "approvals_by_year", "approvals_by_lab_year", "products_by_form",
              "products_by_procedure", "reimbursement_breakdown", "price_stats_by_rate",
              "latest_alerts", "alerts_by_type", "generic_groups", "load_history",
              "load_freshness", "product_detail", "orphan_child_rows", "products_by_substance",
              "generic_substitutes", "holder_name_variants", "product_changes",
              "feed_quality_report", "duplicate_key_report", "encoding_suspects",
              "near_duplicate_products", "approx_distinct_counts", "price_quantiles_by_rate",
              "top_substances_approx"]


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_udf(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text, name


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    s = spark.read.parquet(f"{sf001}/specialites.parquet")
    text = plan(reports.search_products(s, statut="Autorisation active", etat="Commercialisée"))
    assert "PushedFilters: [IsNotNull(statut_amm), IsNotNull(etat_commercialisation), EqualTo(statut_amm" in text
    text = plan(reports.products_by_form(s))
    assert "ReadSchema: struct<forme_pharma:string>" in text
    assert "TakeOrderedAndProject" in text


def test_feed_file_selection_is_pushed(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    text = plan(parse_feed(feed, "2026-12-30", "CIS_bdpm.txt"))
    assert "EqualTo(source_file,CIS_bdpm.txt)" in text and "EqualTo(snapshot,2026-12-30)" in text


def test_newest_snapshot_reaches_the_scan(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    text = plan(select_file(feed, "CIS_bdpm.txt").select("line"))
    assert "EqualTo(snapshot,ScalarSubquery" in text
    assert "Join" not in text


def test_upsert_leaves_the_stored_table_in_place(spark, sf001):
    spec = BY_TABLE["specialites"]
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    parsed = parse_file_lines(select_file(feed, spec.source_file, "2026-12-30"), spec.file_fields).limit(10)
    stored = spark.read.parquet(f"{sf001}/specialites.parquet")
    text = plan(loads.build_upserted(stored, parsed, spec, "t"))
    above_join, below = text.split("LeftAnti", 1)
    assert "BroadcastHashJoin" in above_join and "Exchange" not in above_join
    assert "Sort [" not in below.split("BroadcastExchange", 1)[0]


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_unpartitioned_window(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for line in text.splitlines():
        if "Window [" in line:
            assert ", [], [" not in line, (name, line)


def test_rates_look_products_up_without_copying_them(spark, sf001):
    # copies of a lookup don't count in its estimated size, so it may be broadcast whatever it takes
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("pack_rates", "presentations", "specialites", "generiques")]
    assert "Generate" not in plan(learn.pack_features(*tables))


def test_profiles_are_not_stacked(spark, sf001):
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("specialites", *CHILD_TABLES)}
    assert "Union" not in plan(profiles.product_profiles(tables.pop("specialites"), tables))
