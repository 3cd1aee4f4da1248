import random
import re

from medreg.llm import licenses, queries
from tests.llm.samples import clashing, frame, overlapping

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files (the \"Software\"), to deal in the Software without restriction")


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))


def texts():
    rng = random.Random(4)
    pool = ["GNU", "general", "Public", "license", "MIT", "CC", "by", "Apache", "é", "İ", "K", "-", "nc", "<br>", "\x00", "9"]
    return [*overlapping(), "MIT-License", "CC BY", "ccK by", "mit  license mit license", "gnu general public licenses",
            *(rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=rng.randrange(60))) for _ in range(80)),
            "gnu general public license " * 5_000]


def test_phrases(spark, tmp_path):
    clashing(frame(spark, texts())).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.license_labels(spark, str(tmp_path)).collect()
    assert len(got) == len(texts())
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(texts()[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score > 0) == bool(r.labels)


def test_notices(spark):
    prose = " ".join(["some prose of a person with files and copies"] * 30)
    edited = MIT.replace("any person", "any natural or legal person").replace("associated ", "")
    rows = [f"{prose} {MIT} {prose}", edited, prose, MIT.replace("free of charge", "for a charge"), "Permission to file. " * 50,
            " ".join(reversed(MIT.split())), "Released under CC BY-NC 4.0.", f"{MIT}\n{licenses.NOTICES['bsd'][0]}", None]
    got = {r.doc_id: [n.label for n in r.notices] for r in licenses.find_licenses(frame(spark, rows)).collect()}
    assert {i for i, found in got.items() if "mit-notice" in found} == {0, 1, 7}
    assert [got[i] for i in (2, 3, 4, 5, 8)] == [[]] * 5
    assert set(got[6]) == {"cc-by-nc"} and set(got[7]) == {"bsd", "mit-notice"}


def test_index_holds_the_rarest_words():
    index = licenses.rare_word_index({"x": ("the the rare of words to be in the index here now", [])}, {"the": 9, "of": 8, "to": 7, "be": 6})
    assert "the" not in index and index["rare"] == [(0, 2)] and sum(map(len, index.values())) == licenses.ANCHORS


def test_empty_table(spark):
    assert licenses.find_licenses(frame(spark, [])).collect() == []
