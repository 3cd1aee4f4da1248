"""Loads into a versioned store: the reload sequence, refresh, bootstrap,
table creation, and the whole loaded tables against rows built line by line in Python."""

import datetime as dt
import os

import pytest

from helpers import feed_files, norm_rows, py_parse_file, read_table
from medreg.plans import loads
from medreg.schemas import BY_TABLE, FEED_LINES_SCHEMA, STORE_TABLES
from medreg.sources.store import Store

T = dt.datetime(2026, 1, 1)


def feed(spark, files):
    rows = [(snap, name, i + 1, line, T) for (snap, name), lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def product_line(cis, name):
    # a made-up 12-field products line
    return "\t".join([cis, name] + [""] * 10).encode("latin-1")


def alert_line(cis, kind):
    return f"{cis}\t{kind}\t<a>{kind}</a>".encode("latin-1")


def products(store):
    return sorted((r["cis"], r["denomination"], r["updated_at"])
                  for r in store.table("specialites").collect())


def test_reload_sequence(spark, scratch):
    store = Store(spark, None, scratch)
    loads.init_tables(store)
    f1 = feed(spark, {("s1", "CIS_bdpm.txt"): [product_line("1", "a"), product_line("2", "b"),
                                               product_line("2", "c")],
                      ("s1", "CIS_InfoImportantes.txt"): [alert_line("1", "x")] * 3})
    loads.load_table(store, f1, "specialites", "s1", "t1")
    loads.load_table(store, f1, "alertes", "s1", "t1")
    assert products(store) == [("1", "a", "t1"), ("2", "c", "t1")]
    assert sorted(r["id"] for r in store.table("alertes").collect()) == [1, 2, 3]
    f2 = feed(spark, {("s2", "CIS_bdpm.txt"): [product_line("2", "NA"), product_line("3", "d"),
                                               product_line("", "e")],
                      ("s2", "CIS_InfoImportantes.txt"): [alert_line("2", "y")] * 2})
    out = loads.load_table(store, f2, "specialites", "s2", "t2")
    assert out.rows_inserted == 3 and out.message.endswith("=1")
    loads.load_table(store, f2, "alertes", "s2", "t2")
    assert products(store) == [("1", "a", "t1"), ("2", None, "t2"), ("3", "d", "t2")]
    assert sorted(r["id"] for r in store.table("alertes").collect()) == [4, 5]
    f3 = feed(spark, {("s3", "CIS_InfoImportantes.txt"): [alert_line("3", "z")]})
    failed = loads.load_table(store, f3, "specialites", "s3", "t3")
    assert failed.status == "ERROR" and failed.rows_inserted == 0
    loads.load_table(store, f3, "alertes", "s3", "t3")
    assert products(store) == [("1", "a", "t1"), ("2", None, "t2"), ("3", "d", "t2")]
    assert [r["id"] for r in store.table("alertes").collect()] == [6]
    log = sorted(store.table("scrape_log").collect(), key=lambda r: r["id"])
    assert [r["id"] for r in log] == [1, 2, 3, 4, 5, 6]
    assert [(r["table_name"], r["status"], r["rows_inserted"]) for r in log] == [
        ("specialites", "OK", 3), ("alertes", "OK", 3), ("specialites", "OK", 3),
        ("alertes", "OK", 2), ("specialites", "ERROR", 0), ("alertes", "OK", 1)]


def test_loading_twice_changes_only_stamps(spark, sf001, scratch):
    store = Store(spark, sf001, scratch)
    fl = store.raw("feed_lines")
    loads.load_table(store, fl, "specialites", ts="2030-01-01T00:00:00")
    first = {r["cis"]: r.asDict() for r in store.table("specialites").collect()}
    loads.load_table(store, fl, "specialites", ts="2030-02-01T00:00:00")
    second = {r["cis"]: r.asDict() for r in store.table("specialites").collect()}
    assert first.keys() == second.keys()
    for k in first:
        a, b = dict(first[k]), dict(second[k])
        stamp_a, stamp_b = a.pop("updated_at"), b.pop("updated_at")
        assert a == b
        assert stamp_b == stamp_a or (stamp_a, stamp_b) == ("2030-01-01T00:00:00", "2030-02-01T00:00:00")


@pytest.mark.parametrize("table", ["specialites", "presentations"])
def test_upsert_matches_line_by_line(spark, sf001, scratch, table):
    spec = BY_TABLE[table]
    files = feed_files(sf001)
    snap = max(s for s, n in files if n == spec.source_file)
    parsed = py_parse_file(files[(snap, spec.source_file)], len(spec.file_fields))["parsed"]
    expected = {r[spec.key]: r for r in read_table(sf001, table)}
    for no, f, *_ in sorted(parsed):
        if f[spec.key_position] is not None:
            row = dict(zip(spec.file_fields, f))
            row["updated_at"] = "T"
            expected[row[spec.key]] = row
    store = Store(spark, sf001, scratch)
    loads.load_table(store, store.raw("feed_lines"), table, ts="T")
    names = [f.name for f in spec.schema.fields]
    got = store.table(table).collect()
    assert got[0].__fields__ == names
    assert norm_rows(got) == norm_rows([tuple(r[n] for n in names) for r in expected.values()])


@pytest.mark.parametrize("table", ["generiques", "alertes"])
def test_replace_matches_line_by_line(spark, sf001, scratch, table):
    spec = BY_TABLE[table]
    files = feed_files(sf001)
    snap = max(s for s, n in files if n == spec.source_file)
    parsed = sorted(py_parse_file(files[(snap, spec.source_file)], len(spec.file_fields))["parsed"])
    start = max(r["id"] for r in read_table(sf001, table))
    expected = [(start + i + 1, *f, "T") for i, (no, f, *_) in enumerate(parsed)]
    store = Store(spark, sf001, scratch)
    out = loads.load_table(store, store.raw("feed_lines"), table, ts="T")
    assert out.rows_inserted == len(parsed)
    assert norm_rows(store.table(table).collect()) == norm_rows(expected)


def test_refresh_all_and_bootstrap(spark, sf001, scratch):
    empty_store = Store(spark, None, scratch + "/empty")
    fl = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    first = loads.bootstrap_if_empty(empty_store, fl).collect()[0]
    assert first["ran"] is True and first["products"] > 0
    log = sorted(empty_store.table("scrape_log").collect(), key=lambda r: r["id"])
    assert [r["table_name"] for r in log] == [s.name for s in BY_TABLE.values()]
    assert [r["id"] for r in log] == list(range(1, 8))
    stamps = [r["executed_at"] for r in log]
    assert stamps == sorted(stamps)
    for r in log:
        if r["status"] == "ERROR":
            assert r["rows_inserted"] == 0 and r["message"]
    second = loads.bootstrap_if_empty(empty_store, fl).collect()[0]
    assert second["ran"] is False and second["products"] == first["products"]
    assert empty_store.table("scrape_log").count() == 7

    store = Store(spark, sf001, scratch + "/full")
    new_rows = loads.refresh_all(store, fl).collect()
    assert [r["id"] for r in new_rows] == list(range(258, 265))
    ok = {r["table_name"] for r in new_rows if r["status"] == "OK"}
    assert ok == {"specialites", "presentations", "generiques", "alertes"}
    assert store.table("compositions").count() == 12218  # missing source leaves the table


def test_init_tables_is_idempotent(spark, scratch):
    store = Store(spark, None, scratch)
    first = {r["table_name"]: (r["created"], r["rows"]) for r in loads.init_tables(store).collect()}
    assert set(first) == set(STORE_TABLES) and all(c and n == 0 for c, n in first.values())
    second = {r["table_name"]: (r["created"], r["rows"]) for r in loads.init_tables(store).collect()}
    assert all(not c and n == 0 for c, n in second.values())


def test_second_runs_without_a_warehouse(spark, sf001, scratch):
    from medreg import jobs
    os.symlink(f"{sf001}/feed_lines.parquet", f"{scratch}/feed_lines.parquet")
    assert all(r["created"] for r in jobs.init_tables(spark, scratch).collect())
    assert not any(r["created"] for r in jobs.init_tables(spark, scratch + "/").collect())
    first, second = (jobs.bootstrap_if_empty(spark, scratch).first() for _ in range(2))
    assert first["ran"] and not second["ran"] and first["products"] == second["products"] > 0


def test_odd_key_lines(spark, scratch):
    store = Store(spark, None, scratch)
    loads.init_tables(store)
    # made-up products: NA token and empty key are rejected, a blank-text key is a key
    f = feed(spark, {("s1", "CIS_bdpm.txt"): [product_line("NA", "a"), product_line("", "b"),
                                              product_line("  ", "c"), product_line("1", "d"),
                                              b"   ", b"", product_line("1", "e")]})
    out = loads.load_table(store, f, "specialites", "s1", "t1")
    assert out.status == "OK" and out.rows_inserted == 5 and out.message.endswith("=2")
    assert products(store) == [("  ", "c", "t1"), ("1", "e", "t1")]


@pytest.mark.parametrize("table, name, columns", [
    ("compositions", "CIS_COMPO_bdpm.txt",
     "cis designation_elem_pharma code_substance denomination_substance dosage ref_dosage nature_composant numero_liaison"),
    ("smr", "CIS_HAS_SMR_bdpm.txt",
     "cis code_dossier_has motif_evaluation date_avis_commission valeur_smr libelle_smr"),
    ("asmr", "CIS_HAS_ASMR_bdpm.txt",
     "cis code_dossier_has motif_evaluation date_avis_commission valeur_asmr libelle_asmr"),
])
def test_fields_land_in_their_columns(spark, scratch, table, name, columns):
    store = Store(spark, None, scratch)
    # a made-up line whose fields say which column they belong to
    f = feed(spark, {("s1", name): ["\t".join(columns.split()).encode()]})
    assert loads.load_table(store, f, table, "s1", "t1").status == "OK"
    row = store.table(table).first().asDict()
    assert row == {"id": 1, "updated_at": "t1"} | {c: c for c in columns.split()}


def test_blank_only_file_is_an_error(spark, scratch):
    store = Store(spark, None, scratch)
    loads.init_tables(store)
    f = feed(spark, {("s1", "CIS_InfoImportantes.txt"): [b"", b"   ", b"\r"]})
    out = loads.load_table(store, f, "alertes", "s1", "t1")
    assert out.status == "ERROR" and out.rows_inserted == 0 and out.message
    assert store.table("alertes").count() == 0
    log = store.table("scrape_log").collect()
    assert [(r["table_name"], r["status"]) for r in log] == [("alertes", "ERROR")]
