"""Reusable operators on small frames built here, including a hot key that
holds most of the rows."""

from helpers import norm_rows
from medreg.operators.numbering import number_in_order
from medreg.operators.skew import salted_lookup
from medreg.operators.upsert import merge_lines_by_key


def test_salted_lookup_equals_plain_join(spark):
    large = spark.createDataFrame([("hot", i) for i in range(500)] + [("cold", 1), ("none", 2)],
                                  "k string, v long")
    lookup = spark.createDataFrame([("hot", "H"), ("cold", "C")], "k string, name string")
    for how in ("inner", "left"):
        got = salted_lookup(large, lookup, "k", spread_by="v", salts=7, how=how).collect()
        assert norm_rows(got) == norm_rows(large.join(lookup, "k", how).collect())


def test_number_in_order_across_buckets(spark):
    # line numbers with gaps, spread over several buckets of 65,536
    numbers = [1, 2, 70_000, 70_001, 140_000, 5, 65_535, 65_536, 1_000_000]
    df = spark.createDataFrame([(n,) for n in numbers], "line_no long")
    got = sorted((r["line_no"], r["id"]) for r in number_in_order(df, "line_no", 10).collect())
    assert got == [(n, 10 + i + 1) for i, n in enumerate(sorted(numbers))]
    start = spark.createDataFrame([(None,)], "m long")
    ids = sorted(r["id"] for r in number_in_order(df, "line_no", start).collect())
    assert ids == list(range(1, len(numbers) + 1))


def test_merge_lines_by_key(spark):
    stored = spark.createDataFrame([("1", "a", "t0"), ("2", "b", "t0")], "k string, v string, u string")
    # made-up file lines: key 2 appears three times (hot), key 3 is new, a NULL key is dropped
    lines = spark.createDataFrame(
        [("2", f"x{i}", "t1", i) for i in range(300)] + [("3", "c", "t1", 400), (None, "z", "t1", 401)],
        "k string, v string, u string, line_no long")
    got = sorted(tuple(r) for r in merge_lines_by_key(stored, lines, "k").collect())
    assert got == [("1", "a", "t0"), ("2", "x299", "t1"), ("3", "c", "t1")]
