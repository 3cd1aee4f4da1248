"""Parsing of landed lines and the checks built on it, against a plain-Python
parser applied line by line."""

import datetime as dt

import pytest

from helpers import feed_files, norm_rows, py_parse_file
from medreg import jobs
from medreg.plans import feed_checks
from medreg.schemas import BY_FILE, FEED_LINES_SCHEMA
from medreg.sources.feed import parse_feed

T0 = dt.datetime(2026, 1, 2, 3, 4, 5)


def feed_frame(spark, files):
    """files: {(snapshot, source_file): [bytes lines]}; line numbers follow list order."""
    rows = [(snap, name, i + 1, line, T0) for (snap, name), lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


# Made-up lines covering latin-1 bytes, quotes, NA tokens, short, wide and blank lines.
BYTE_LINES = [
    b'1\tCommercialis\xe9e\t"q\r',
    b"\r",
    b"2\tNA\r",
    b"3\ta\tb\tEXTRA\r",
    b"4\t x \t\r",
    b"   \r",
    b"5\tl\x92eau\x85z\tb\r",
]


def test_byte_fixture(spark):
    feed = feed_frame(spark, {("2026-01-01", "f.txt"): BYTE_LINES})
    got = [tuple(r) for r in parse_feed(feed, "2026-01-01", "f.txt", ["a", "b", "c"]).orderBy("line_no").collect()]
    assert got == [
        (1, ["1", "Commercialisée", '"q']),
        (3, ["2", None, None]),
        (5, ["4", " x ", None]),
        (7, ["5", "l\x92eau\x85z", "b"]),
    ]
    two = parse_feed(feed, "2026-01-01", "f.txt", ["a", "b"]).orderBy("line_no").collect()
    assert [len(r["fields"]) for r in two] == [2, 2, 2, 2]
    four = parse_feed(feed, "2026-01-01", "f.txt", ["a", "b", "c", "d"]).orderBy("line_no").collect()
    assert all(r["fields"][3] is None for r in four)


def test_width_comes_from_first_kept_line(spark):
    lines = [b"   ", BYTE_LINES[3]] + [BYTE_LINES[0], BYTE_LINES[2]]
    feed = feed_frame(spark, {("s", "f.txt"): lines})
    got = parse_feed(feed, "s", "f.txt", ["a", "b", "c"]).collect()
    assert len(got) == 3  # the wide line sets width 4, nothing is rejected


def test_missing_file_gives_no_rows(spark):
    feed = feed_frame(spark, {("s", "f.txt"): BYTE_LINES})
    assert parse_feed(feed, "s", "g.txt", ["a"]).collect() == []
    assert parse_feed(feed, "other", "f.txt", ["a"]).collect() == []


def test_parse_feed_matches_line_by_line(spark, sf001):
    files = feed_files(sf001)
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    for (snap, name), lines in files.items():
        layout = BY_FILE[name].file_fields
        ref = py_parse_file(lines, len(layout))
        got = parse_feed(feed, snap, name, layout).collect()
        assert norm_rows(got) == norm_rows([(no, f) for no, f, *_ in ref["parsed"]]), name


def test_quality_report_matches_line_by_line(spark, sf001):
    files = feed_files(sf001)
    expected = []
    for (snap, name), lines in files.items():
        spec = BY_FILE[name]
        n = len(spec.file_fields)
        ref = py_parse_file(lines, n)
        key_pos = spec.key_position if spec.mode == "upsert" else 0
        parsed = ref["parsed"]
        na = sum(1 for _, _, k, _, pieces in parsed for i in range(min(k, n))
                 if pieces[i] in __import__("helpers").NA)
        expected.append((snap, name, len(lines), len(ref["blank"]), ref["width"], len(ref["wide"]),
                         len(parsed), sum(1 for p in parsed if p[2] < n), na,
                         sum(1 for p in parsed if p[1][key_pos] is None)))
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    got = feed_checks.feed_quality_report(feed).collect()
    assert norm_rows(got) == norm_rows(expected)
    for r in got:
        assert r["lines"] == r["blank_lines"] + r["wide_lines"] + r["parsed_lines"]


def test_rejected_lines_match_line_by_line(spark, sf001):
    files = feed_files(sf001)
    expected = []
    for (snap, name), lines in files.items():
        spec = BY_FILE[name]
        ref = py_parse_file(lines, len(spec.file_fields))
        expected += [(snap, name, no, "too_wide", raw) for no, raw in ref["wide"]]
        if spec.mode == "upsert":
            expected += [(snap, name, no, "null_key", raw) for no, f, _, raw, _ in ref["parsed"]
                         if f[spec.key_position] is None]
    got = jobs.quarantine_rejected_lines(spark, sf001).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_duplicate_keys_match_line_by_line(spark, sf001):
    expected = []
    for (snap, name), lines in feed_files(sf001).items():
        spec = BY_FILE[name]
        if spec.mode != "upsert":
            continue
        by_key = {}
        for no, f, *_ in py_parse_file(lines, len(spec.file_fields))["parsed"]:
            if f[spec.key_position] is not None:
                by_key.setdefault(f[spec.key_position], []).append((no, f))
        for key, rows in by_key.items():
            if len(rows) >= 2:
                expected.append((snap, name, key, len(rows), max(n for n, _ in rows),
                                 all(f == rows[0][1] for _, f in rows)))
    got = feed_checks.duplicate_key_report(spark.read.parquet(f"{sf001}/feed_lines.parquet")).collect()
    assert norm_rows(got) == norm_rows(expected)
    assert any(not r["identical"] for r in got) and any(r["identical"] for r in got)


def _utf8(raw: bytes) -> bool:
    try:
        raw.decode("utf-8", errors="strict")
        return True
    except UnicodeDecodeError:
        return False


def test_encoding_suspects_match_line_by_line(spark, sf001):
    expected = []
    for (snap, name), lines in feed_files(sf001).items():
        high = [raw for _, raw in lines if any(b >= 128 for b in raw)]
        good = sum(1 for raw in high if _utf8(raw))
        expected.append((snap, name, len(lines), len(high), good, good / len(high) if high else None))
    got = feed_checks.encoding_suspects(spark.read.parquet(f"{sf001}/feed_lines.parquet")).collect()
    assert norm_rows(got) == norm_rows(expected)
    late = [r for r in got if r["snapshot"] == "2026-11-27"]
    assert late and late[0]["utf8_share"] == pytest.approx(1.0)
