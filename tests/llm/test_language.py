import os
import random

import numpy as np
import pytest

from medreg.llm.language import Vocabulary, _sample_counts, fit, forward, predict_languages
from tests.llm.samples import clashing, frame

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
WORDS = {"en": "the of and that with from this have which would there their about".split(),
         "fr": "le des et que avec dans pour une sont cette leur être après".split(),
         "de": "der und das nicht mit für eine werden durch nach über sich".split()}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(VOCABULARY)


def test_forward_sums_all_segmentations(vocabulary):
    words = ["▁there", "▁nicht", "▁ß漢xqz"]
    lattice = vocabulary.lattice(words)
    rng = np.random.default_rng(1)
    chance = rng.random((len(vocabulary.hashes) + 2, 2))
    chance[-1] = 0

    def total(word, column, at):
        if at == 6:
            return 1.0
        return sum(chance[lattice[n, at + n, word], column] * total(word, column, at + n + 1) for n in range(6 - at))

    got = forward(lattice, chance)[-1]
    for word in range(3):
        for column in range(2):
            assert got[word, column] == pytest.approx(total(word, column, 0))


def test_fitting_raises_the_likelihood(vocabulary, monkeypatch):
    counts = {"en": {"▁" + w: 5 for w in WORDS["en"]}}
    totals = []
    for rounds in (1, 2, 6):
        monkeypatch.setattr("medreg.llm.language.ROUNDS", rounds)
        totals.append(fit(vocabulary, counts).word_scores(list(counts["en"])).sum())
    assert totals == sorted(totals)


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    frames, truth = [], {}
    for k, (lang, words) in enumerate(WORDS.items()):
        rows = [(1000 * k + i, " ".join(rng.choices(words, k=12)).capitalize() + ".") for i in range(60)]
        truth |= {i: lang for i, _ in rows}
        frames.append(frame(spark, rows, lang=lang))
    odd = frame(spark, [(9000, None), (9001, ""), (9002, "12 -- ½ !"), (9003, "der " * 3000), (9004, "x" * 3000),
                        (None, "das und nicht")], lang=None)
    got = {r.doc_id: r for r in predict_languages(clashing(frames[0].union(frames[1]).union(frames[2]).union(odd)), VOCABULARY).collect()}
    assert len(got) == 186
    tested = [i for i in truth if got[i].held_out]
    assert 15 < len(tested) < 60
    assert sum(got[i].lang_pred == truth[i] for i in tested) >= 0.97 * len(tested)
    assert [got[i].lang_pred for i in (9000, 9001, 9002, 9003, None)] == ["und", "und", "und", "de", "de"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_long_words_outside_the_vocabulary(spark):
    rng = random.Random(3)
    rows = [(1000 * k + i, " ".join(rng.choices(words, k=12)), lang) for k, (lang, words) in enumerate(WORDS.items()) for i in range(40)]
    strange = "\u1330" * 60  # made up: sixty letters of a script that has no piece
    asked = [(5000, strange, None), (5001, f"der und {strange} nicht", None)]
    schema = "doc_id long, text string, lang string"
    plain = {r.doc_id: r for r in predict_languages(spark.createDataFrame(rows + asked, schema), VOCABULARY).collect()}
    taught = [(9000 + i, f"le des {strange}", "fr") for i in range(5)]
    got = {r.doc_id: r for r in predict_languages(spark.createDataFrame(rows + asked + taught, schema), VOCABULARY).collect()}
    assert all(0 <= r.score <= 1 for r in [*plain.values(), *got.values()])
    assert [got[i].lang_pred for i, *_ in rows] == [plain[i].lang_pred for i, *_ in rows] == [lang for *_, lang in rows]
    assert plain[5001].lang_pred == "de"


def test_every_piece_is_used(vocabulary):
    word = max((w for w in ["▁characteristics", "▁administration", "▁responsibility"]), key=len)
    assert vocabulary.longest >= len(word)
    assert vocabulary.lattice([word])[len(word) - 1, -1, 0] < len(vocabulary.hashes)


def test_words_are_counted_to_the_end(spark):
    docs = spark.createDataFrame([(1, "der " * 3000 + "schluss", "de")], "key long, text string, lang string")
    assert sorted(_sample_counts(docs)["de"].values()) == [1, 3000]


def test_no_rows_or_labels(spark):
    assert predict_languages(frame(spark, []), VOCABULARY).collect() == []
    assert predict_languages(frame(spark, ["a text"], lang=None), VOCABULARY).first().lang_pred == "und"
