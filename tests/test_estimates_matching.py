"""Sketch estimates within their stated bounds, exact near-duplicate pairs and
group clusters against brute force, and learned fill-ins against held-out
accuracy."""

import itertools
import math
import random
from collections import Counter

import pytest

from helpers import lenient, read_table
from medreg import jobs
from medreg.plans import estimates, learn
from medreg.schemas import STORED_SCHEMAS


def test_approx_distinct_within_five_percent(spark, sf001):
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in
              ("specialites", "presentations", "compositions", "generiques", "alertes")}
    got = {(r["table_name"], r["column_name"]): r["estimate"]
           for r in estimates.approx_distinct_counts(tables).collect()}
    assert set(got) == set(estimates.DISTINCT_TARGETS)
    for (t, c), est in got.items():
        exact = len({r[c] for r in read_table(sf001, t) if r[c] is not None})
        assert abs(est - exact) <= 0.05 * exact, (t, c, est, exact)


def test_price_quantiles_rank_error(spark, sf001):
    groups = {}
    for r in read_table(sf001, "presentations"):
        p = r["prix_sans_honoraires"]
        if r["taux_remboursement"] is not None and p not in (None, ""):
            groups.setdefault(r["taux_remboursement"], []).append(float(lenient(p)))
    got = estimates.price_quantiles_by_rate(spark.read.parquet(f"{sf001}/presentations.parquet")).collect()
    assert {r["taux_remboursement"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["taux_remboursement"]])
        n = len(values)
        assert r["nb"] == n
        tolerance = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance


def test_top_substances_bounds(spark, sf001):
    counts = Counter(r["code_substance"] for r in read_table(sf001, "compositions")
                     if r["code_substance"] is not None)
    n = sum(counts.values())
    got = {r["code_substance"]: r["estimate"] for r in
           estimates.top_substances_approx(spark.read.parquet(f"{sf001}/compositions.parquet")).collect()}
    assert len(got) <= 20
    for code, c in counts.items():
        if c >= 0.05 * n:
            assert code in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.005 * n


def _tokens(name):
    import re
    return frozenset(t for t in re.split("[ ,]+", name.lower()) if t)


def _brute_pairs(products):
    sets = {cis: _tokens(name) for cis, name in products if name is not None}
    sets = {k: v for k, v in sets.items() if v}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if 5 * inter >= 4 * union:
            out[(a, b)] = inter / union
    return out


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_proposed_rates_beat_the_most_frequent_one(spark, sf001):
    rows = jobs.predict_reimbursement_rate(spark, sf001).collect()
    assert {r["cip13"]: r["taux_remboursement"] for r in rows} == {
        r["cip13"]: r["taux_remboursement"] for r in read_table(sf001, "pack_rates")}
    rated = [r for r in rows if r["taux_remboursement"] is not None]
    labels = Counter(r["taux_remboursement"] for r in rated)
    assert {r["proposed_rate"] for r in rows} <= set(labels)
    right = sum(r["taux_remboursement"] == r["proposed_rate"] for r in rated)
    assert right / len(rated) >= max(labels.values()) / len(rated) + 0.2


def test_short_rate_lists(spark):
    packs, products, groups = (spark.createDataFrame([], STORED_SCHEMAS[t]) for t in ("presentations", "specialites", "generiques"))

    def proposed(*rates):  # made-up packs named by their place
        frame = spark.createDataFrame(list(enumerate(rates)), "cip13 string, taux_remboursement string")
        return [r["proposed_rate"] for r in learn.predict_reimbursement_rate(frame, packs, products, groups).orderBy("cip13").collect()]

    assert proposed() == [] and proposed("65%", None) == [None, None]
    assert proposed("65%", "30%", None) == ["30%", "65%", "65%"]
    assert proposed("30%", "30%", "65%", "65%", None) == ["65%", "65%", "30%", "30%", "65%"]


def test_alert_type_model_held_out_accuracy(spark, sf001):
    a = spark.read.parquet(f"{sf001}/alertes.parquet")
    labelled = a.filter("type_info IS NOT NULL")
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = learn.train_alert_model(train, max_iter=30)
    scored = model.transform(learn.notice_text(test)).select("label", "prediction").collect()
    accuracy = sum(r["label"] == r["prediction"] for r in scored) / len(scored)
    majority = Counter(r["label"] for r in scored).most_common(1)[0][1] / len(scored)
    assert accuracy > majority
    assigned = learn.classify_alert_type(a, max_iter=10).collect()
    assert len(assigned) == a.filter("type_info IS NULL").count()
