import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from medreg.llm import divergence
from tests.llm.samples import DOCUMENTS, clashing


def expected(rows, top=10):
    words = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        held[lang or ""].update(set(words(text)))
        counts[lang or "", source or ""].update(words(text))
    out = []
    for lang, found in held.items():
        kept = {t for t, n in found.items() if n >= divergence.MIN_DOCS}
        groups = {s: {t: c[t] for t in kept} for (g, s), c in counts.items() if g == lang}
        groups[None] = {t: sum(c[t] for c in groups.values()) for t in kept}

        def shares(group):
            total = sum(group.values()) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (n + 2) // total for t, n in group.items()}

        p = {s: shares(c) for s, c in groups.items()}
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for source in groups.keys() - {None}:
            pairs = [(-sum(apart(p[source][t], p[o][t]) for t in kept), o) for o in groups.keys() - {None, source}]
            terms = [(-apart(p[source][t], p[None][t]), t) for t in kept if groups[source][t] and p[source][t] > p[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items = sorted(items, key=lambda i: (i[0], i[1].encode()))[:most]
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def documents(seed=3, n=300):
    rng = random.Random(seed)
    vocabulary = ["Été", "été", "漢字", "a", "B", "b", "ß"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    rows = []
    for i in range(n):
        lang, source = rng.choice(["en", "en", "fr"]), rng.choice(["hot"] * 4 + ["s1", "s2", "s3", None, ""])
        mine = vocabulary[:40] if source == "s1" else vocabulary
        rows.append((i, " ".join(rng.choices(mine, k=rng.randrange(40))), lang, source, 0))
    return rows + [(None, None, "de", "only", 0), (1, "", "de", "other", 0), (1, "12 !", None, None, 0), (1, "a " * 50_000, "fr", "s4", 0),
                   rows[5], rows[5]]


@pytest.mark.parametrize("cells", [1 << 20, 40])
def test_equals_the_sum_over_all_words(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "TREE_CELLS", cells)
    rows = documents()
    got = divergence.audit_sources(clashing(spark.createDataFrame(rows, DOCUMENTS).repartition(5))).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_shares_stay_exact_for_counts_beyond_64_bits(spark):
    n, total = 9_000_000_000_000, 31_000_000_000_007
    row = spark.createDataFrame([(n, total)], "n long, total long").select(divergence._share("n", "total").alias("share")).first()
    assert row.share == 1 + 1_000_000_000 * (n + 2) // total


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_no_word_is_common_enough(spark):
    rows = [(i, f"word{chr(97 + i)}", "en", f"s{i}", 0) for i in range(3)]
    got = divergence.audit_sources(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    assert {r.value for r in got} == {0} and len(got) == 6
