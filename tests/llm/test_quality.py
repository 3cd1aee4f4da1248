import random
import re
from collections import Counter

from medreg.llm.quality import keep_good, quality_verdicts
from tests.llm.samples import clashing, frame, overlapping, words


def brute(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
    covered = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(found) < 50 or 100 * len(covered) > 50 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_counts(spark):
    texts = overlapping(6) + ["a b c\n\n a b c\na b c\n a b c\n| é # ½", "\n\n", "a b a b a b a", "x\x00y \x85 z　w"]
    rows = list(enumerate(texts)) + [(None, texts[1]), (1, texts[2])]
    got = quality_verdicts(clashing(frame(spark, rows))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, *brute(t)) for i, t in rows), key=repr)


def test_limits_follow_the_source(spark):
    rng = random.Random(7)
    plain = [" ".join(words(rng, 100, 5000)) for _ in range(150)]
    marked = [" ".join(w + rng.choice(["", "#"]) for w in words(rng, 100, 5000)) for _ in range(150)]
    prose = frame(spark, plain + marked[:3])
    code = frame(spark, [(i + 1000, t) for i, t in enumerate(marked)], source="code")
    kept = {r.doc_id for r in keep_good(clashing(prose.union(code))).select("doc_id").collect()}
    assert kept == {*range(150), *range(1000, 1150)}  # marks are usual in one source only


def test_null_groups_and_empty_table(spark):
    assert keep_good(frame(spark, [" ".join(f"w{i}" for i in range(60)), None], lang=None, source=None)).count() == 1
    assert quality_verdicts(frame(spark, [])).collect() == []
    assert keep_good(frame(spark, [])).columns == ["doc_id", "text", "lang", "source", "n_chars"]
