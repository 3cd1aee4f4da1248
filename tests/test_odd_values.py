"""Values outside the usual range, empty stores and repeated runs."""

import pytest

from medreg import jobs
from medreg.plans import estimates, reports
from medreg.sources.store import WAREHOUSE_CONF


@pytest.fixture()
def warehouse(spark, scratch):
    spark.conf.set(WAREHOUSE_CONF, f"{scratch}/warehouse")
    yield
    spark.conf.unset(WAREHOUSE_CONF)


@pytest.mark.parametrize("prices, expected", [
    (["1e30"], (1e30, 1e30, 1e30)),
    (["1" * 27], (float("1" * 27),) * 3),
    (["-1,005"], (-1.01, -1.01, -1.01)),
    (["1e21", "2e21", "5"], (1e21, 5.0, 2e21)),
    (["1,005", "libre"], (0.5, 0.0, 1.01)),
])
def test_prices_of_any_size(spark, prices, expected):
    packs = spark.createDataFrame([("65%", p) for p in prices], "taux_remboursement string, prix_sans_honoraires string")
    got = reports.price_stats_by_rate(packs).first()
    assert (got.prix_moyen, got.prix_min, got.prix_max) == pytest.approx(expected)


def test_empty_string_is_a_distinct_value(spark):
    targets = {t for t, _ in estimates.DISTINCT_TARGETS}
    columns = {t: [c for n, c in estimates.DISTINCT_TARGETS if n == t] for t in targets}
    tables = {t: spark.createDataFrame([("a",) * len(c), ("b",) * len(c), ("",) * len(c)], c) for t, c in columns.items()}
    assert {round(r.estimate) for r in estimates.approx_distinct_counts(tables).collect()} == {3}


def test_writes_last_in_a_warehouse(spark, sf0001, warehouse):
    before = jobs.load_history(spark, sf0001).first().id
    jobs.load_alertes(spark, sf0001).collect()
    assert jobs.load_history(spark, sf0001).first().id > before
    first = jobs.export_product_records(spark, sf0001).count()
    assert jobs.export_product_records(spark, sf0001).count() == first > 0


def test_unknown_file_has_no_rows(spark, sf0001):
    assert jobs.parse_feed(spark, sf0001, source_file="other.txt").count() == 0


def test_learners_without_labels(spark, sf0001):
    from medreg.plans import learn
    store = jobs.open_store(spark, sf0001)
    packs, products, groups, notices = (store.table(t).limit(0) for t in ("presentations", "specialites", "generiques", "alertes"))
    assert learn.predict_reimbursement_rate(store.raw("pack_rates").limit(0), packs, products, groups).collect() == []
    assert learn.classify_alert_type(notices).collect() == []
