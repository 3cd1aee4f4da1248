import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import frame, words


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    good = [" ".join(words(rng, 120, 5000)) for _ in range(30)]
    item = " ".join(words(rng, 40, 5000))
    shared = "\n".join(" ".join(words(rng, 8, 5000)) for _ in range(4))
    rows = [*enumerate(good), (100, good[3]), (101, good[4] + " " + item), (102, "too short"), (103, None),
            (104, good[5] + "x\n" + shared), (105, " ".join(words(rng, 90, 5000)) + "\n" + shared)]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert {102, 103}.isdisjoint(seen[0]) and len(seen[0]) == 34
    assert "\n" in seen[1][104] and "\n" not in seen[1][105]
    assert 3 in seen[2] and 100 not in seen[2]
    assert 101 in seen[2] and 101 not in seen[3]
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.collect()} == set(seen[3])
    assert os.listdir(spark.conf.get("spark.checkpoint.dir"))


def test_near_duplicates_without_ids(spark):
    rng = random.Random(9)
    a, b, c = (" ".join(words(rng, 120, 5000)) for _ in range(3))
    docs = frame(spark, [(1, a), (None, a), (None, b), (None, b), (None, b.upper()), (None, c), (2, "own text")])
    got = corpus_pipeline.near_duplicate_stage(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text.lower()) for r in got.collect()) == sorted([(0, b), (0, c), (1, a), (2, "own text")])


def test_repeated_rows_and_ids(spark):
    rng = random.Random(10)
    a, b, c = (" ".join(words(rng, 120, 5000)) for _ in range(3))
    docs = frame(spark, [(1, a), (2, b), (2, b), (2, a), (2, c), (None, c), (3, c)])
    for name in ("row_id", "key", "place"):
        docs = docs.withColumn(name, F.lit("mine"))
    got = corpus_pipeline.near_duplicate_stage(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.row_id, r.key) for r in got.collect()) == sorted((i, t, "mine", "mine") for i, t in [(1, a), (2, b), (2, c)])


def test_rests_of_copies_go(spark):
    rng = random.Random(11)
    lines = [" ".join(words(rng, 15, 5000)) for _ in range(12)]
    near = [*lines[:6], "another line in between", *lines[6:]]
    docs = frame(spark, [(1, "\n".join(lines)), (2, "\n".join(near)), (3, "\n".join(lines[:3] + [" ".join(words(rng, 80, 5000))]))])
    got = {r.doc_id: r.n_chars for r in corpus_pipeline.line_stage(spark, docs, "").collect()}
    assert got.keys() == {1, 3} and got[1] == len("\n".join(lines))
