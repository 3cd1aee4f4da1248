"""Landed text files read from a landing folder keep their bytes and line
order, with one input split or many."""

import os

import pytest

from helpers import norm_rows
from medreg.schemas import BY_FILE
from medreg.sources.feed import parse_feed
from medreg.sources.landing import read_landed_files, read_published_file

# Made-up file content: latin-1 accents, a literal quote, NA token, a wide line,
# a space-only line, C1 control bytes, CRLF line ends.
LINES = [b'1\tCommercialis\xe9e\t"q', b"", b"2\tNA", b"3\ta\tb\tEXTRA", b"4\t x \t", b"   ",
         b"5\tl\x92eau\x85z\tb"]


def write_landing(root: str, snapshot: str, name: str, lines: list[bytes]) -> None:
    os.makedirs(f"{root}/{snapshot}", exist_ok=True)
    with open(f"{root}/{snapshot}/{name}", "wb") as f:
        f.write(b"".join(line + b"\r\n" for line in lines))


@pytest.mark.parametrize("split_bytes", [None, 16])
def test_landed_file_round_trip(spark, scratch, split_bytes):
    root = f"{scratch}/landing"
    many = [f"{i}\tvaleur {i}\t\xe9t\xe9".encode("latin-1") for i in range(200)]
    write_landing(root, "2026-12-30", "f.txt", LINES)
    write_landing(root, "2026-12-30", "g.txt", many)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        feed = read_landed_files(spark, root)
        rows = feed.collect()
        by_file = {}
        for r in rows:
            by_file.setdefault(r["source_file"], []).append((r["line_no"], bytes(r["line"])))
        for name, expected in (("f.txt", LINES), ("g.txt", many)):
            got = [line for _, line in sorted(by_file[name])]
            assert got == [line + b"\r" for line in expected]
            assert len({n for n, _ in by_file[name]}) == len(expected)
        parsed = [tuple(r) for r in parse_feed(feed, "2026-12-30", "f.txt", ["a", "b", "c"])
                  .orderBy("line_no").collect()]
        assert [fields for _, fields in parsed] == [
            ["1", "Commercialisée", '"q'], ["2", None, None], ["4", " x ", None],
            ["5", "l\x92eau\x85z", "b"]]
        assert all(r["snapshot"] == "2026-12-30" and r["landed_at"] is not None for r in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_landed_registry_file_loads_like_feed_lines(spark, scratch, sf001):
    import pyarrow.parquet as pq
    from medreg.plans.feed_checks import feed_quality_report
    root = f"{scratch}/landing"
    table = pq.read_table(f"{sf001}/feed_lines.parquet").to_pylist()
    files = {}
    for r in table:
        files.setdefault((r["snapshot"], r["source_file"]), []).append((r["line_no"], r["line"]))
    for (snap, name), lines in files.items():
        os.makedirs(f"{root}/{snap}", exist_ok=True)
        with open(f"{root}/{snap}/{name}", "wb") as f:
            f.write(b"".join(line + b"\n" for _, line in sorted(lines)))
    landed = read_landed_files(spark, root)
    stored = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    a = {tuple(r) for r in feed_quality_report(landed).collect()}
    b = {tuple(r) for r in feed_quality_report(stored).collect()}
    assert a == b
    spec = BY_FILE["CIS_bdpm.txt"]
    got = [r["fields"] for r in parse_feed(landed, "2026-12-30", spec.source_file).orderBy("line_no").collect()]
    exp = [r["fields"] for r in parse_feed(stored, "2026-12-30", spec.source_file).orderBy("line_no").collect()]
    assert got == exp


def test_refresh_from_landing_equals_refresh_from_feed_lines(spark, scratch, sf001):
    import pyarrow.parquet as pq
    from medreg.sources.store import Store
    from medreg.streaming import refresh
    root = f"{scratch}/landing"
    files = {}
    for r in pq.read_table(f"{sf001}/feed_lines.parquet").to_pylist():
        files.setdefault((r["snapshot"], r["source_file"]), []).append((r["line_no"], r["line"]))
    for snap, name in sorted(files):
        os.makedirs(f"{root}/{snap}", exist_ok=True)
        with open(f"{root}/{snap}/{name}", "wb") as f:
            f.write(b"".join(line + b"\n" for _, line in sorted(files[(snap, name)])))
    # landing times follow the stored feed: the older notices file lands last
    os.utime(f"{root}/2026-11-27/CIS_InfoImportantes.txt", (2_000_000_000, 2_000_000_000))
    from_text = Store(spark, sf001, f"{scratch}/text")
    decided = refresh.refresh_from_landing(from_text, root, max_files_per_trigger=2).collect()
    from_feed = Store(spark, sf001, f"{scratch}/feed")
    refresh.refresh_stream(from_feed, f"{sf001}/feed_lines.parquet")
    applied = {(r["snapshot"], r["source_file"]): r["applied"] for r in decided}
    assert applied[("2026-11-27", "CIS_InfoImportantes.txt")] is False
    for t in ("specialites", "presentations", "generiques", "alertes"):
        a = norm_rows(from_text.table(t).drop("updated_at").collect())
        b = norm_rows(from_feed.table(t).drop("updated_at").collect())
        assert a == b, t


def test_published_file_in_parts(spark, scratch):
    # made-up parts of one file: the same key in each, so the last part must win
    for k in range(12):
        write_landing(scratch, "my file.txt", f"part {k:02}", [b"x" * (40 - 3 * k), b"1\tv%d" % k])
    lines = read_published_file(spark, f"{scratch}/my file.txt", "2026-12-30", "CIS_bdpm.txt").orderBy("line_no").collect()
    assert [bytes(r["line"]) for r in lines] == [line + b"\r" for k in range(12) for line in (b"x" * (40 - 3 * k), b"1\tv%d" % k)]
    assert len({r["line_no"] for r in lines}) == 24 and {r["source_file"] for r in lines} == {"CIS_bdpm.txt"}


def test_refresh_from_files_with_missing_sources(spark, scratch):
    from medreg import jobs
    from medreg.plans import loads
    from medreg.sources.store import Store
    landing = f"{scratch}/landing"
    # made-up lines: two products, one notice, a file of blank lines
    write_landing(landing, "2026-12-30", "CIS_bdpm.txt", [b"1\ta", b"2\tb", b"2\tc"])
    write_landing(landing, "2026-11-30", "CIS_bdpm.txt", [b"9\told"])
    write_landing(landing, "2026-12-30", "CIS_HAS_SMR_bdpm.txt", [b"", b"  "])
    write_landing(scratch, "elsewhere", "notices", [b"1\tx\ty"])
    store = Store(spark, None, f"{scratch}/store")
    got = loads.refresh_from_files(store, landing, locations={"alertes": f"{scratch}/elsewhere/notices", "asmr": f"{scratch}/nowhere"})
    assert {r["table_name"]: tuple(r)[1:] for r in got.collect()} == {
        "specialites": ("OK", 3, 2), "alertes": ("OK", 1, 1),
        **{t: ("ERROR", 0, 0) for t in ("presentations", "compositions", "generiques", "smr", "asmr")}}
    log = store.table("scrape_log").orderBy("id").collect()
    assert [r["table_name"] for r in log] == ["specialites", "presentations", "compositions", "generiques", "alertes", "smr", "asmr"]
    assert all(bool(r["message"]) for r in log if r["status"] == "ERROR")
    assert [r["cis"] for r in store.table("specialites").orderBy("cis").collect()] == ["1", "2"]
    with pytest.raises(ValueError):
        jobs.refresh_from_files(spark, scratch, landing, notices="x")
    nothing = loads.refresh_from_files(store, f"{scratch}/nowhere").collect()
    assert {r["status"] for r in nothing} == {"ERROR"} and nothing[0]["rows_stored"] == 2
