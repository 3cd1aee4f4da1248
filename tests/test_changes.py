"""What a load would change, against dictionaries built in Python from the
stored tables and the parsed file."""

from collections import Counter

from helpers import feed_files, lenient, norm_rows, py_parse_file, read_table
from medreg.plans import feed_checks
from medreg.schemas import ALERTES, GENERIQUES, PRESENTATIONS, SPECIALITES


def _newest(files, name):
    return max(s for s, n in files if n == name)


def _latest_by_key(lines, spec):
    out = {}
    for no, f, *_ in sorted(py_parse_file(lines, len(spec.file_fields))["parsed"]):
        if f[spec.key_position] is not None:
            out[f[spec.key_position]] = dict(zip(spec.file_fields, f))
    return out


def _classify(stored, latest, spec):
    fields = [f for f in spec.file_fields if f != spec.key]
    out = {}
    for k in set(stored) | set(latest):
        if k not in stored:
            out[k] = ("new", [])
        elif k not in latest:
            out[k] = ("missing", [])
        else:
            diff = [f for f in fields if stored[k][f] != latest[k][f]]
            out[k] = ("changed", diff) if diff else ("same", [])
    return out


def test_product_changes(spark, sf001):
    files = feed_files(sf001)
    snap = _newest(files, SPECIALITES.source_file)
    latest = _latest_by_key(files[(snap, SPECIALITES.source_file)], SPECIALITES)
    stored = {r["cis"]: r for r in read_table(sf001, "specialites")}
    expected = [(k, c, d) for k, (c, d) in _classify(stored, latest, SPECIALITES).items()]
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    got = feed_checks.product_changes(spark.read.parquet(f"{sf001}/specialites.parquet"), feed).collect()
    assert norm_rows(got) == norm_rows(expected)
    assert {r["change"] for r in got} == {"new", "missing", "changed", "same"}


def test_upsert_change_summary(spark, sf001):
    files = feed_files(sf001)
    snap = max(s for s, _ in files)
    expected = []
    for spec, table in ((SPECIALITES, "specialites"), (PRESENTATIONS, "presentations")):
        if (snap, spec.source_file) not in files:
            continue
        latest = _latest_by_key(files[(snap, spec.source_file)], spec)
        stored = {r[spec.key]: r for r in read_table(sf001, table)}
        counts = Counter(c for c, _ in _classify(stored, latest, spec).values())
        expected += [(spec.source_file, c, n) for c, n in counts.items()]
        assert counts["new"] + counts["changed"] + counts["same"] == len(latest)
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    got = feed_checks.upsert_change_summary(spark.read.parquet(f"{sf001}/specialites.parquet"),
                                            spark.read.parquet(f"{sf001}/presentations.parquet"),
                                            feed).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_pack_price_changes(spark, sf001):
    files = feed_files(sf001)
    snap = _newest(files, PRESENTATIONS.source_file)
    latest = _latest_by_key(files[(snap, PRESENTATIONS.source_file)], PRESENTATIONS)
    stored = {r["cip13"]: r for r in read_table(sf001, "presentations")}
    expected = []
    for k in set(stored) & set(latest):
        old, new = stored[k]["prix_sans_honoraires"], latest[k]["prix_sans_honoraires"]
        if old != new:
            ov, nv = lenient(old), lenient(new)
            expected.append((k, latest[k]["cis"], old, new, None if ov is None else float(ov),
                             None if nv is None else float(nv)))
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    got = feed_checks.pack_price_changes(spark.read.parquet(f"{sf001}/presentations.parquet"),
                                         feed).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_group_membership_changes(spark, sf001):
    files = feed_files(sf001)
    snap = _newest(files, GENERIQUES.source_file)
    parsed = py_parse_file(files[(snap, GENERIQUES.source_file)], 5)["parsed"]
    in_file = {(f[0], f[2]) for _, f, *_ in parsed}
    stored = {(r["id_groupe"], r["cis"]) for r in read_table(sf001, "generiques")}
    expected = [(g, c, "added") for g, c in in_file - stored] + \
               [(g, c, "removed") for g, c in stored - in_file]
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    got = feed_checks.group_membership_changes(spark.read.parquet(f"{sf001}/generiques.parquet"),
                                               feed).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_alert_changes(spark, sf001):
    files = feed_files(sf001)
    snap = _newest(files, ALERTES.source_file)
    parsed = py_parse_file(files[(snap, ALERTES.source_file)], 3)["parsed"]
    in_file = Counter(tuple(f) for _, f, *_ in parsed)
    stored = Counter((r["cis"], r["type_info"], r["lien_html"]) for r in read_table(sf001, "alertes"))
    expected = []
    for t in set(in_file) | set(stored):
        d = in_file[t] - stored[t]
        if d:
            expected.append((*t, "new" if d > 0 else "gone", abs(d)))
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    got = feed_checks.alert_changes(spark.read.parquet(f"{sf001}/alertes.parquet"), feed).collect()
    assert norm_rows(got) == norm_rows(expected)
