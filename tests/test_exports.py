"""Published JSON round-trips exactly to the tables and reports it was built
from; holder spellings against a brute-force grouping."""

import json
import os
import re

from pyspark.sql import functions as F

from helpers import norm_rows, read_table
from medreg import jobs
from medreg.plans import bundle, catalog
from medreg.schemas import CHILD_TABLES, STORED_SCHEMAS


def test_product_records_are_compressed(spark, scratch):
    records = spark.createDataFrame([(str(i), json.dumps({"specialite": {"denomination": i}})) for i in range(5000)], "cis string, record string")
    catalog.write_product_records(records.coalesce(1), f"{scratch}/records")
    written = sum(os.path.getsize(f"{scratch}/records/{name}") for name in os.listdir(f"{scratch}/records"))
    assert written < records.agg(F.sum(F.length("record"))).first()[0] / 5
    assert catalog.read_product_records(spark, f"{scratch}/records").count() == 5000


def test_product_records_round_trip(spark, sf0001):
    records = {r["cis"]: json.loads(r["record"])
               for r in jobs.export_product_records(spark, sf0001).collect()}
    products = read_table(sf0001, "specialites")
    assert set(records) == {p["cis"] for p in products}
    for p in products:
        assert records[p["cis"]]["specialite"] == p
    for table in CHILD_TABLES:
        expected = {}
        for row in read_table(sf0001, table):
            if row["cis"] in records:
                expected.setdefault(row["cis"], []).append(row)
        order = "cip13" if table == "presentations" else "id"
        for cis, rec in records.items():
            rows = sorted(expected.get(cis, []), key=lambda r: r[order])
            assert rec[table] == rows, (table, cis)
            assert list(rec) == ["specialite", *CHILD_TABLES]
            if rows:
                assert list(rec[table][0]) == STORED_SCHEMAS[table].fieldNames()


def test_report_bundle_round_trip(spark, sf0001, scratch):
    from medreg.sources.store import Store
    store = Store(spark, sf0001, scratch)
    path = bundle.refresh_and_publish(store, store.raw("feed_lines"), f"{scratch}/bundles")
    published = {}
    for r in spark.read.schema("report string, record string").json(path).collect():
        published.setdefault(r["report"], []).append(json.loads(r["record"]))
    tables = {t: store.table(t) for t in bundle.BUNDLE_TABLES}
    assert tables["scrape_log"].count() == 257 + 7
    for name, df in bundle.headline_reports(tables).items():
        rows = [tuple(r) for r in df.collect()]
        back = [tuple(d[c] for c in df.columns) for d in published.get(name, [])]
        assert norm_rows(back) == norm_rows(rows), name


def test_holder_name_variants_brute_force(spark, sf001):
    groups = {}
    for p in read_table(sf001, "specialites"):
        t = p["titulaire"]
        if t is None:
            continue
        key = re.sub(" +", " ", t.strip(" ")).upper()
        if key:
            g = groups.setdefault(key, [set(), 0])
            g[0].add(t)
            g[1] += 1
    expected = [(k, sorted(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2]
    got = catalog.holder_name_variants(spark.read.parquet(f"{sf001}/specialites.parquet")).collect()
    assert norm_rows(got) == norm_rows(expected)
    assert any(len(r["spellings"]) > 2 or r["spellings"][0].upper() != r["spellings"][0] for r in got)
