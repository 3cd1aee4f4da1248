"""Searches through the name index and lookups in sorted copies return what the plain jobs
return, from fewer rows, and follow the tables they were made from."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import store_dirs
from medreg.plans import catalog, lookup, reports
from medreg.schemas import CHILD_TABLES
from medreg.sources.store import Store


def rows_scanned(df) -> int:
    """Rows that the Parquet scans of a finished query gave out."""
    def scans(plan):
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return scans(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return scans(plan.plan())
        if name == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        children = plan.children()
        return sum(scans(children.apply(i)) for i in range(children.size()))

    df.collect()
    return scans(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("folder", store_dirs())
def test_search_equals_plain_search(spark, folder, scratch):
    store = Store(spark, folder, scratch)
    products = store.table("specialites")
    for q, filters in [("lumfen", {}), ("COMPRIMé pell", {"limit": 7, "offset": 3}), ("mg%gél", {"limit": -1}), ("00_mg", {}),
                       ("m_g", {}), ("", {}), ("zzzz", {}), ("\\00 ", {}), ("comp", {"etat": "Commercialisée", "titulaire": "lab"})]:
        assert lookup.search_with_index(store, q, **filters).collect() == reports.search_products(products, q=q, **filters).collect(), q


def test_search_reads_few_names(spark, data_root, scratch):
    store = Store(spark, f"{data_root}/sf0.1", scratch)
    name = store.table("specialites").filter("length(denomination) > 8").orderBy("cis").first().denomination
    found = lookup.search_with_index(store, name)
    assert 0 < found.count() <= rows_scanned(found) < store.table("specialites").count() / 4


def test_index_repeats_codes_and_names_only(spark, sf001, scratch):
    store = Store(spark, sf001, scratch)
    lookup.search_with_index(store, "lumfen")
    assert store.table(f"name_index_of_{store.edition('specialites')}").columns == ["piece", "cis", "denomination"]


def test_index_follows_the_table(spark, scratch):
    # made-up products: a name shorter than a piece, a missing name, characters beyond two bytes
    def products(*names):
        columns = {c: pa.array([None] * len(names), pa.string()) for c in reports.SPECIALITES_COLUMNS}
        return pa.table(columns | {"cis": [str(i) for i in range(len(names))], "denomination": pa.array(names, pa.string())})

    os.mkdir(f"{scratch}/base")
    path, store = f"{scratch}/base/specialites.parquet", Store(spark, f"{scratch}/base", f"{scratch}/warehouse")
    find = lambda q: [r.cis for r in lookup.search_with_index(store, q).collect()]
    pq.write_table(products("ab", None, "x😀yz abab abab", "été"), path)
    assert find("😀y") == ["2"] and find("BAB") == ["2"] and find("été") == ["3"] and find("ÉTÉ") == [] and find("ab") == ["0", "2"]
    pq.write_table(products("Beta", "alphabet"), path)
    os.utime(path, (1, 1))
    spark.catalog.refreshByPath(path)
    assert find("bet") == ["0", "1"]
    store.write("specialites", store.table("specialites").filter("cis = '1'"))
    assert find("bet") == ["1"]


def test_records_equal_plain_records(spark, sf001, scratch):
    store = Store(spark, sf001, scratch)
    codes = [r.cis for r in store.table("specialites").orderBy("cis").limit(400).collect()][::100] + ["no such code"]
    plain = catalog.product_detail(store.table("specialites"), {name: store.table(name) for name in CHILD_TABLES}, codes)
    found = lookup.product_records(store, codes)
    assert found.orderBy("cis").collect() == plain.orderBy("cis").collect() != []
    assert lookup.product_records(store, []).collect() == []


def test_lookup_skips_row_groups(spark, scratch):
    # made-up notices of 200,000 products in no order, in small row groups
    store = Store(spark, None, scratch)
    notices = spark.range(200_000).selectExpr("id", "cast((id * 7919) % 200000 + 60000000 as string) cis", "'x' type_info",
                                              "sha2(string(id), 256) lien_html", "'2025-01-01' updated_at")
    store.write("alertes", notices)
    lookup.product_records(store, ["60000007"])
    copy = store.table(f"alertes_by_product_of_{store.edition('alertes')}")
    one = copy.filter("cis = '60000007'").select("lien_html")
    assert len(one.collect()) == 1 and rows_scanned(one) < 50_000
