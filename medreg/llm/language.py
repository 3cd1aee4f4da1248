"""Language of a text from unigram models over a fixed vocabulary of pieces.

For every language the model holds a probability per piece. A word's probability
is the sum over all its segmentations into pieces, found by the forward
algorithm, so no single segmentation is preferred. Piece probabilities are fitted
with expectation maximisation on word counts of labelled texts; the sample is
bounded by ``FIT_TEXTS`` texts a language, which are read whole.
Prediction reads whole texts: it sums the log-probabilities of their words, each
computed once per word, and the score is the posterior of the best language.

Words are runs of letters, lower-cased; longer ones than ``LONGEST`` letters count
as several. Probabilities are kept times ``SCALE`` for each letter, so that words of any
script, even without a single piece of the vocabulary, stay within the range of doubles. Null texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from medreg.llm.texts import U64, mix, slices

FIT_TEXTS, ROUNDS = 400, 4
LONGEST = 40
SCALE = 1e4
CACHED_WORDS = 600_000
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_STEP = U64(0x9E3779B97F4A7C15)
_START = "▁"
_RARE = 1e-8  # probability of a letter that no piece covers


def _codes(strings: list[str], width: int) -> np.ndarray:
    return np.array(strings, f"U{width}").view(np.uint32).reshape(len(strings), width).astype(U64)


class Vocabulary:
    """Pieces by hash. Two more ids follow them: a lone letter without a piece, and no piece."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.longest = max(map(len, pieces))
        groups = {n: sorted(p for p in pieces if len(p) == n) for n in range(1, self.longest + 1)}
        hashes = [self._ending(_codes(group, n), n)[n - 1][:, -1] for n, group in groups.items() if group]
        self.hashes, first = np.unique(np.concatenate(hashes), return_index=True)
        letters = np.repeat([n for n, group in groups.items() if group], [len(h) for h in hashes])[first]
        # by piece; a lone letter counts as one, and no piece has probability 0 anyway
        self.scale = SCALE ** np.append(letters, [1, 0]).astype(float)[:, None]

    @staticmethod
    def _ending(codes: np.ndarray, longest: int) -> list[np.ndarray]:
        """Hashes of the substrings of 1, 2, ... letters by their last letter."""
        codes = mix(codes)
        out = [codes]
        for n in range(1, longest):
            longer = codes.copy()
            longer[:, n:] += out[-1][:, n - 1:-1] * _STEP
            out.append(longer)
        return out

    def lattice(self, words: list[str]) -> np.ndarray:
        """Piece ids [letter count - 1, last letter, word]; words have equal length."""
        width = len(words[0])
        out = np.full((min(self.longest, width), width, len(words)), len(self.hashes) + 1, np.int32)
        for n, found in enumerate(self._ending(_codes(words, width), len(out))):
            found = found[:, n:]
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            out[n, n:] = np.where(self.hashes[at] == found, at, len(self.hashes) + (n > 0)).T
        return out


def forward(lattice: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Probability of every prefix [letters, word, language], summed over segmentations."""
    ahead = np.zeros((lattice.shape[1] + 1, lattice.shape[2], chance.shape[1]))
    ahead[0] = 1
    for end in range(lattice.shape[1]):
        for n in range(min(end + 1, len(lattice))):
            ahead[end + 1] += ahead[end - n] * chance[lattice[n, end]]
    return ahead


def _by_length(words: list[str], most: int = 20_000):
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    at = 0
    while at < len(order):
        stop = at
        while stop < len(order) and stop - at < most and len(words[order[stop]]) == len(words[order[at]]):
            stop += 1
        yield order[at:stop]
        at = stop


def runs(token: str) -> list[str]:
    return [_START + run[i:i + LONGEST] for run in _LETTERS.findall(token.lower()) for i in range(0, len(run), LONGEST)]


class Model:
    def __init__(self, vocabulary: Vocabulary, languages: list[str], chance: np.ndarray):
        self.vocabulary, self.languages, self.chance = vocabulary, languages, chance
        self.places: dict[str, int] = {}
        self.values = np.zeros((0, len(languages) + 1))

    def word_scores(self, words: list[str]) -> np.ndarray:
        out, scaled = np.zeros((len(words), len(self.languages))), self.chance * self.vocabulary.scale
        for part in _by_length(words):
            letters = len(words[part[0]])
            out[part] = np.log(forward(self.vocabulary.lattice([words[i] for i in part]), scaled)[-1]) - letters * np.log(SCALE)
        return out

    def learn(self, tokens: set[str]) -> None:
        """Keep the scores of new tokens: one column a language, and the number of words.
        Costs least for many tokens at once."""
        new = [t for t in tokens if t not in self.places]
        if not new:
            return
        if len(self.places) + len(new) > CACHED_WORDS:
            self.places, self.values, new = {}, self.values[:0], list(tokens)
        parts = [runs(t) for t in new]
        words = sorted({w for p in parts for w in p})
        at = {w: i for i, w in enumerate(words)}
        scores = np.concatenate([self.word_scores(words), np.ones((len(words), 1))], axis=1)
        values = np.zeros((len(new), scores.shape[1]))
        owner = np.repeat(np.arange(len(new)), [len(p) for p in parts])
        np.add.at(values, owner, scores[[at[w] for p in parts for w in p]])
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
        self.values = np.concatenate([self.values, values])

    def predict(self, tokens: list[str]) -> tuple[str, float]:
        """Best language of learned tokens, and its posterior."""
        total = self.values[[self.places[t] for t in tokens]].sum(axis=0)
        if not total[-1] or not self.languages:
            return "und", 0.0
        chance = np.exp(total[:-1] - total[:-1].max())
        return self.languages[int(chance.argmax())], float(chance.max() / chance.sum())


def fit(vocabulary: Vocabulary, counts: dict[str, dict[str, int]]) -> Model:
    """Piece probabilities from word counts per language, by expectation maximisation."""
    languages, size = sorted(counts), len(vocabulary.hashes)
    chance = np.full((size + 2, len(languages)), 1 / size)
    chance[size:] = [[_RARE], [0]]
    for column, language in enumerate(languages):
        words = list(counts[language])
        weight = np.array([counts[language][w] for w in words], float)
        lattices = [(vocabulary.lattice([words[i] for i in part]), weight[part]) for part in _by_length(words)]
        for _ in range(ROUNDS):
            mine, expected = chance[:, column:column + 1] * vocabulary.scale, np.full(size + 2, 0.01)
            for lattice, times in lattices:
                ahead = forward(lattice, mine)[:, :, 0]
                behind = np.zeros_like(ahead)
                behind[-1] = times / ahead[-1]
                for end in range(lattice.shape[1] - 1, -1, -1):
                    for n in range(min(end + 1, len(lattice))):
                        piece = lattice[n, end]
                        step = behind[end + 1] * mine[piece, 0]
                        behind[end - n] += step
                        expected += np.bincount(piece, step * ahead[end - n], size + 2)
            chance[:size, column] = expected[:size] / expected[:size].sum()
    return Model(vocabulary, languages, chance)


def held_out(id_col: str) -> Column:
    """One document in five, by its id; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def _sample_counts(docs: DataFrame) -> dict[str, dict[str, int]]:
    """Word counts of a bounded sample of ``docs`` (``key``, ``text``, ``lang``)."""
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    counts: dict[str, dict[str, int]] = {language: {} for language in sizes}
    if not sizes:
        return counts
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, FIT_TEXTS / n))])
    words = (docs.filter(F.pmod("key", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
             .select("lang", F.explode(F.split("text", r"\s+")).alias("token")))
    for language, token, n in words.groupBy("lang", "token").count().toLocalIterator():
        for word in runs(token):
            counts[language][word] = counts[language].get(word, 0) + n
    return counts


def _predictions(model: Model):
    def run(batches):
        for batch in batches:
            found = []
            for part in slices(batch.column("text")):
                texts = [(t or "").split() for t in batch.column("text")[part.rows].to_pylist()]
                model.learn(set().union(*texts))
                found += map(model.predict, texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document. Labels
    are read from documents that are not held out. ``vocabulary``: path of a
    sentencepiece model on the driver."""
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col)).alias("key"))
    model = fit(Vocabulary(vocabulary), _sample_counts(
        rows.filter("not held_out and lang is not null and text is not null").select("key", "text", "lang")))
    return rows.select("doc_id", "held_out", "text").mapInArrow(
        _predictions(model), "doc_id long, held_out boolean, lang_pred string, score double")
