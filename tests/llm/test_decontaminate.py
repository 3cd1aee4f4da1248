import random

import numpy as np

from medreg.llm.decontaminate import align, find_passages, without_passages
from tests.llm.samples import clashing, frame


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1:]
    return text


def distance(item, text):
    """Fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_matches_full_table():
    rng = random.Random(1)
    for _ in range(50):
        item = "".join(rng.choices("ab c", k=20))
        text = "".join(rng.choices("ab c", k=rng.randrange(30))) + edited(rng, item, rng.randrange(4)) + "ab"
        as_bytes = [np.frombuffer(x.encode(), np.uint8) for x in (item, text)]
        assert align(*as_bytes, -len(item), len(text))[0] == distance(item, text)


def test_finds_edited_passages_only(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(2, 8)))
    items = [" ".join(word() for _ in range(rng.randrange(20, 60))) for _ in range(12)]
    rows, expected = [], set()
    for i in range(60):
        text = " ".join(word() for _ in range(rng.randrange(80)))
        if i % 3:
            item = rng.randrange(12)
            passage = edited(rng, items[item].upper() if i % 5 == 0 else items[item], rng.choice([0, 0, 3, 40]))
            at = rng.randrange(len(text) + 1)
            text = text[:at] + " é " + passage + text[at:]
        rows.append((i, text))
        expected |= {(i, n) for n, item in enumerate(items)
                     if distance(item, text.lower()) <= min(int(0.08 * len(item)), (len(item) - 8) // 8)}
    rows += [(100, None), (101, ""), (102, "short"), (103, items[0]), (None, items[1])]
    expected |= {(103, 0), (None, 1)}
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "tiny")], "item_id long, text string")
    docs = clashing(frame(spark, rows))
    found = find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert next((r.start, r.end, r.edits) for r in found if r.doc_id == 103) == (0, len(items[0]), 0)
    kept = without_passages(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in expected}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(frame(spark, ["a text"]), none).collect() == []
    assert without_passages(frame(spark, ["a text", None]), none).count() == 2
    assert find_passages(frame(spark, []), none).collect() == []
