"""Reports over a six-product store with answers worked by hand, including
ties, orphans, odd dates and prices, and an empty store."""

import pytest

from medreg.plans import catalog, reports
from medreg.schemas import STORED_SCHEMAS

# Made-up registry rows for the test.
PRODUCTS = [
    ("1", "ALPHA 10 mg", "comprimé", "active", "nationale", "Commercialisée", "12/03/1989", "LAB A"),
    ("2", "alpha 20 mg", "comprimé", "active", "nationale", "Commercialisée", "01/01/1990", "LAB A"),
    ("3", "BÊTA 5%", "gélule", "retirée", "nationale", "Non commercialisée", "31/12/1995", "LAB A"),
    ("4", "GAMMA", "gélule", "active", "centralisée", "Commercialisée", "15/06/1995", "LAB B"),
    ("5", "DELTA", None, None, "centralisée", "Commercialisée", "2020-01-15", "LAB B"),
    ("6", None, "sirop", "active", None, None, None, None),
]
PACKS = [  # cis, cip7, cip13, rate, price
    ("1", "101", "P1", "65%", "2,50"), ("1", "102", "P2", "65%", "3,50"),
    ("2", "103", "P3", "65 %", "1,234,56"), ("3", "104", "P4", None, "9,00"),
    ("4", "105", "P5", "100%", "libre"), ("4", "106", "P6", "100%", None),
]
GROUPS = [(1, "G1", "GROUPE 1", "1"), (2, "G1", "GROUPE 1", "4"), (3, "G2", "GROUPE 2", "1"),
          (4, "G3", "GROUPE 3", "99")]
ALERTS = [(1, "1", "rappel"), (2, "99", "rappel"), (3, "3", None)]


def _frame(spark, table, rows):
    schema = STORED_SCHEMAS[table]
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def store(spark):
    s = _frame(spark, "specialites", [dict(zip(
        ["cis", "denomination", "forme_pharma", "statut_amm", "type_amm", "etat_commercialisation",
         "date_amm", "titulaire"], p), updated_at="t") for p in PRODUCTS])
    p = _frame(spark, "presentations", [dict(cis=a, cip7=b, cip13=c, taux_remboursement=d,
                                             prix_sans_honoraires=e, updated_at="t")
                                        for a, b, c, d, e in PACKS])
    g = _frame(spark, "generiques", [dict(id=i, id_groupe=a, libelle_groupe=b, cis=c, updated_at="t")
                                     for i, a, b, c in GROUPS])
    a = _frame(spark, "alertes", [dict(id=i, cis=c, type_info=t, updated_at="t") for i, c, t in ALERTS])
    empty = {t: spark.createDataFrame([], STORED_SCHEMAS[t]) for t in
             ("compositions", "smr", "asmr", "scrape_log")}
    return dict(specialites=s, presentations=p, generiques=g, alertes=a, **empty)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_overview(store):
    got = rows(reports.overview_kpis(store["specialites"], store["alertes"], store["generiques"],
                                     store["presentations"], store["scrape_log"]))
    assert got == [(6, 4, 3, 2, 3, 3, None)]


def test_search(store):
    s = store["specialites"]
    assert [r[0] for r in rows(reports.search_products(s))] == ["6", "1", "3", "5", "4", "2"]
    assert [r[0] for r in rows(reports.search_products(s, q="alpha"))] == ["1", "2"]
    assert [r[0] for r in rows(reports.search_products(s, q="_0 mg"))] == ["1", "2"]
    assert rows(reports.search_products(s, q="bêta")) == []
    assert [r[0] for r in rows(reports.search_products(s, q="bÊta"))] == ["3"]
    assert [r[0] for r in rows(reports.search_products(s, q="%"))] == ["1", "3", "5", "4", "2"]
    pages = [r[0] for o in range(0, 6, 2) for r in rows(reports.search_products(s, limit=2, offset=o))]
    assert pages == [r[0] for r in rows(reports.search_products(s, limit=-1))]
    with pytest.raises(ValueError):
        reports.search_products(s, limit=501)


def test_laboratories(store):
    s, g = store["specialites"], store["generiques"]
    assert rows(reports.lab_generic_ratio(s, g)) == [("LAB A", 3, 1, 2, 33.3)]
    assert sorted(rows(reports.lab_generic_split(s, g))) == [
        ("Développe des génériques", 2, 2), ("Pas de génériques", 2, 3)]
    assert rows(reports.top_labs(s)) == [("LAB A", 3), ("LAB B", 2)]
    assert rows(reports.approvals_by_lab_year(s)) == [("LAB A", "1995", 1), ("LAB B", "1995", 1)]


def test_years_forms_procedures(store):
    s = store["specialites"]
    assert rows(reports.approvals_by_year(s)) == [("1990", 1), ("1995", 2)]
    assert rows(reports.products_by_form(s)) == [("comprimé", 2), ("gélule", 2), ("sirop", 1)]
    assert rows(reports.products_by_procedure(s)) == [
        ("nationale", "active", 2), ("centralisée", None, 1), ("centralisée", "active", 1),
        ("nationale", "retirée", 1)]


def test_prices(store):
    p = store["presentations"]
    assert rows(reports.reimbursement_breakdown(p)) == [("100%", 2, 1), ("65%", 2, 1), ("65 %", 1, 1)]
    assert rows(reports.price_stats_by_rate(p)) == [
        ("65%", 2, 3.0, 2.5, 3.5), ("100%", 1, 0.0, 0.0, 0.0), ("65 %", 1, 1.23, 1.23, 1.23)]


def test_alerts_groups_log(store):
    a, s, g = store["alertes"], store["specialites"], store["generiques"]
    got = rows(reports.latest_alerts(a, s))
    assert [r[0] for r in got] == [3, 2, 1]
    assert got[1][5:] == (None, None, None)
    assert rows(reports.alerts_by_type(a)) == [("rappel", 2)]
    assert rows(reports.generic_groups(g, s)) == [
        ("G1", "GROUPE 1", 2, "LAB A,LAB B"), ("G2", "GROUPE 2", 1, "LAB A"), ("G3", "GROUPE 3", 1, None)]
    assert rows(reports.load_history(store["scrape_log"])) == []


def test_product_detail(store):
    children = {t: store[t] for t in ("presentations", "compositions", "generiques", "alertes",
                                      "smr", "asmr")}
    [one] = catalog.product_detail(store["specialites"], children, "1").collect()
    assert [x["cip13"] for x in one["presentations"]] == ["P1", "P2"]
    assert [x["id"] for x in one["generiques"]] == [1, 3]
    assert len(one["alertes"]) == 1
    assert one["compositions"] == [] and one["smr"] == [] and one["asmr"] == []
    assert catalog.product_detail(store["specialites"], children, "99").collect() == []


def test_empty_store(spark):
    empty = {t: spark.createDataFrame([], STORED_SCHEMAS[t]) for t in STORED_SCHEMAS}
    got = rows(reports.overview_kpis(empty["specialites"], empty["alertes"], empty["generiques"],
                                     empty["presentations"], empty["scrape_log"]))
    assert got == [(0, 0, 0, 0, 0, 0, None)]
    assert rows(reports.lab_generic_ratio(empty["specialites"], empty["generiques"])) == []
    assert rows(reports.generic_groups(empty["generiques"], empty["specialites"])) == []
    assert rows(catalog.stale_products(empty["specialites"])) == []
    orphans = rows(catalog.orphan_child_rows(empty["specialites"], empty))
    assert sorted(orphans) == sorted((t, 0, 0, 0, 0) for t in (
        "presentations", "compositions", "generiques", "alertes", "smr", "asmr"))


def test_search_parameters(spark):
    # made-up products whose names hold wildcard and escape characters
    rows = [("10", "A%B", "X"), ("11", "A_B", "x lab"), ("12", "A\\B", "LAB x"), ("13", "AZB", None),
            ("14", None, "X")]
    schema = STORED_SCHEMAS["specialites"]
    named = [{"cis": c, "denomination": d, "titulaire": t} for c, d, t in rows]
    s = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in named], schema)

    def codes(**kw):
        return [r["cis"] for r in reports.search_products(s, **kw).collect()]
    assert codes(q="a\\b") == ["12"]            # backslash is an ordinary character
    # names sort by code point: '%' < 'Z' < '\\' < '_'
    assert codes(q="a_b") == ["10", "13", "12", "11"]   # '_' matches any one character
    assert codes(q="%") == ["10", "13", "12", "11"]     # NULL names never match
    assert codes(titulaire="X") == ["14", "10", "12", "11"]
    assert codes(titulaire="") == codes()             # '' means no filter
    assert codes(limit=-1, offset=-3) == ["14", "10", "13", "12", "11"]
    assert codes(limit=2, offset=1) == ["10", "13"]
    assert codes(limit=0) == []
