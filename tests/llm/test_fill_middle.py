import hashlib
import re

from medreg.llm import queries
from medreg.llm.fill_middle import fill_in_middle, restore
from tests.llm.samples import clashing, frame, overlapping

TEXTS = [*overlapping(), "a", "é漢𝒳 ab1cd", "has <P> in it", "<", "P>x", "x<M", "<S", ">", "<P<S", "<M>", "𝒳" * 9, "ab " * 20_000]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_round_trip(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(None, "no id"), (7, "an id again"), (-3, "below zero")]
    got = restore(fill_in_middle(clashing(frame(spark, rows)))).collect()
    assert len(got) == len(rows)
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in got), key=key) == \
        sorted(((i, *expected(i, t), t or "") for i, t in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_restore_needs_only_output_and_form(spark):
    rows = spark.createDataFrame([("psm", "<P>a<S>c<M>b", "x"), ("spm", "<S><P>a<M>", "x"), ("plain", "<P>", "x")],
                                 "form string, output string, restored string")
    assert [r.restored for r in restore(rows).collect()] == ["abc", "a", "<P>"]


def test_query_digests(spark, tmp_path):
    frame(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.fill_in_middle(spark, str(tmp_path)).collect():
        assert r.restored_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(expected(r.doc_id, TEXTS[r.doc_id])[-1].encode()).hexdigest()


def test_empty_table(spark):
    assert restore(fill_in_middle(frame(spark, []))).collect() == []
