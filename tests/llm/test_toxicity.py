import random

import numpy as np
import pytest

from medreg.llm import toxicity
from tests.llm.samples import clashing, frame, words


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    net = toxicity.Network(np.arange(20, dtype=np.uint64))
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    ids, labels = rng.integers(0, 20, (5, 6, 4)), np.array([0, 1, 1, 0, 1])
    ids[0, 4:] = -1

    def loss():
        z = net.forward(net.inputs(ids.transpose(1, 0, 2)), ids[..., 0].T < 0)
        return float(np.mean(np.log1p(np.exp(z)) - labels * z))

    for name, g in net.gradients(ids, labels).items():
        at = tuple(rng.integers(0, n) for n in g.shape) if name != "table" else (int(ids[1, 0, 0]), 2)
        old = net.p[name][at]
        net.p[name][at] = old + 1e-2
        up = loss()
        net.p[name][at] = old - 1e-2
        down = loss()
        net.p[name][at] = old
        assert g[at] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=2e-5), name


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    rows, marks = [], []
    for i in range(600):
        text = words(rng, rng.randrange(5, 150))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(["Grumble", "grumbling,", "snarl!"])  # stand in for insults
        rows.append((i, " ".join(text)))
        marks.append((i, int(i % 4 == 0)))
    late = " ".join(words(rng, 5000)) + " snarl"  # only the last window shows it
    rows += [(9000, None), (9001, ""), (9002, late)]
    labels = spark.createDataFrame([*marks, (9100, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(clashing(frame(spark, rows)), labels).collect()}
    assert len(got) == len(rows)
    tested = [(got[i].score >= 0.5) == bool(y) for i, y in marks if got[i].held_out]
    assert np.mean(tested) > 0.95
    assert got[9000].score == got[9001].score == 0 and got[9002].score > 0.5


def test_late_passages_are_learned(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(words(rng, 5000 if i % 4 == 0 else 60)) + (" snarl" if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    short = [(1000, " ".join(words(rng, 20)) + " snarl"), (1001, " ".join(words(rng, 21)))]  # "snarl" stands in for an insult
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, rows + short), labels).collect()}
    assert got[1000] > 0.5 > got[1001]


def test_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(frame(spark, ["a"]), labels).first().score == 0
    assert toxicity.score_toxicity(frame(spark, []), labels).collect() == []


def test_layout_of_the_table_changes_no_score(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, 30)) + (" snarl" if i % 3 == 0 else "")) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    one, other = (sorted(map(tuple, toxicity.score_toxicity(docs, labels).collect()))
                  for docs in (frame(spark, rows).coalesce(1), frame(spark, rows[::-1]).repartition(7)))
    assert [r[:2] for r in one] == [r[:2] for r in other] and np.allclose([r[2] for r in one], [r[2] for r in other], atol=1e-4)
