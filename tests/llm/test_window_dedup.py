from medreg.llm.window_dedup import remove_repeated_windows
from tests.llm.samples import clashing, frame, overlapping


def brute(rows, n):
    docs = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in docs:
        for at in range(len(words) - n + 1):
            w = tuple(words[at:at + n])
            first[w] = min(first.get(w, float("inf")), float("inf") if i is None else i)
    out = []
    for i, words in docs:
        gone = set()
        for at in range(len(words) - n + 1):
            if first[tuple(words[at:at + n])] < (float("inf") if i is None else i):
                gone |= set(range(at, at + n))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=repr)


def result(df, n):
    return sorted((tuple(r) for r in remove_repeated_windows(df, n).collect()), key=repr)


def test_matches_brute_force(spark):
    for n in (50, 12, 3):
        rows = list(enumerate(overlapping(n)))
        assert result(frame(spark, rows), n) == brute(rows, n)


def test_null_and_repeated_ids(spark):
    texts = overlapping(5)
    rows = list(enumerate(texts)) + [(None, texts[3]), (None, texts[3]), (2, texts[2]), (2, texts[3]), (None, None)]
    assert result(clashing(frame(spark, rows)), 20) == brute(rows, 20)


def test_empty_table(spark):
    assert result(frame(spark, []), 50) == []
