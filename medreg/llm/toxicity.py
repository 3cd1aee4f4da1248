"""Toxicity of texts by a small recurrent network, trained with numpy.

Texts are read in overlapping windows of ``WINDOW`` words, ``STRIDE`` apart, to the
end. A word enters as the embedding of the word and the mean embedding of its first
three, first five and last four bytes. A gated recurrent layer runs in each
direction, attention pools its states, and a logistic output scores the window. A
text is as toxic as its worst window.

Labels belong to texts, so each round of training picks the window that stands for
a text: first by the words' log-odds between the classes, then by the network. The
network is fitted on at most ``FIT_TEXTS`` labelled texts of each class. Training and
scoring read whole texts.

Null and empty texts score 0. Without labels of both classes, every text does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medreg.llm.language import held_out
from medreg.llm.texts import Slice, mix, slices, span_sums

WINDOW, STRIDE = 32, 16
FIT_TEXTS = 1500
SIZE, HIDDEN = 8, 8
ROUNDS, EPOCHS, BATCH, RATE = 2, 6, 128, 0.01
CACHED = 1024
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LETTERS = mix(_LOWER + np.uint64(1))


def _features(part: Slice):
    """Words of a slice, and hashes of each word and of its ends [word, 4]."""
    words = part.words()
    values, a, b = _LETTERS[part.data], words.starts, words.ends
    trim = b - ((b - a > 1) & np.isin(part.data[b - 1], np.frombuffer(b".,;:!?", np.uint8))) if len(a) else b
    spans = [(a, trim), (a, np.minimum(a + 3, trim)), (a, np.minimum(a + 5, trim)), (np.maximum(trim - 4, a), trim)]
    return words, np.stack([mix(span_sums(values, x, y) + np.uint64(k)) for k, (x, y) in enumerate(spans)], axis=1)


def _windows(counts: np.ndarray, first: np.ndarray):
    """Word places [window, WINDOW] (-1: none) and the text of each window."""
    number = np.where(counts > WINDOW, -(-(counts - WINDOW) // STRIDE) + 1, (counts > 0).astype(int))
    text = np.repeat(np.arange(len(counts)), number)
    step = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    start = np.minimum(step * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < counts[text][:, None], place + first[:-1][text][:, None], -1), text


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    def __init__(self, known: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.known = known  # sorted hashes; the last row of the table is for all others
        table = np.zeros((len(known) + 1, SIZE), np.float32)
        table[:-1] = rng.normal(size=(len(known), SIZE)) * 0.3
        self.p = {"table": table, "attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"in_{way}": normal(2 * SIZE, 3 * HIDDEN), f"state_{way}": normal(HIDDEN, 3 * HIDDEN),
                       f"add_{way}": np.zeros(3 * HIDDEN, np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps, self.shift = 0, 0.0

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, len(self.known))

    def _layer(self, x: np.ndarray, way: str, saved: list | None) -> np.ndarray:
        """States [WINDOW, HIDDEN, window]; windows come last, so that every step works on long rows."""
        gates = self.p[f"in_{way}"].T @ x.transpose(0, 2, 1) + self.p[f"add_{way}"][:, None]
        h = np.zeros((HIDDEN, x.shape[1]), np.float32)
        out = np.empty((len(x), *h.shape), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            state = self.p[f"state_{way}"].T @ h
            both = _sigmoid(gates[t, :2 * HIDDEN] + state[:2 * HIDDEN])
            keep, reset = both[:HIDDEN], both[HIDDEN:]
            new = np.tanh(gates[t, 2 * HIDDEN:] + reset * state[2 * HIDDEN:])
            if saved is not None:
                saved.append((t, h, keep, reset, new, state[2 * HIDDEN:]))
            h = new + keep * (h - new)
            out[t] = h
        return out

    def inputs(self, ids: np.ndarray) -> np.ndarray:
        """Embeddings of words; ids [..., 4], -1 for no word."""
        table = self.p["table"]
        return np.concatenate([table[ids[..., 0]], (table[ids[..., 1]] + table[ids[..., 2]] + table[ids[..., 3]]) / 3], axis=-1)

    def forward(self, x: np.ndarray, empty: np.ndarray, saved: dict | None = None) -> np.ndarray:
        """Logits of windows; x [WINDOW, window, 2 * SIZE], ``empty`` where a window has no word."""
        steps = {"f": [], "b": []} if saved is not None else {"f": None, "b": None}
        states = np.concatenate([self._layer(x, way, steps[way]) for way in "fb"], axis=1)
        weight = np.where(empty, -1e9, self.p["attend"] @ states)
        weight = np.exp(weight - weight.max(axis=0))
        weight = (weight / weight.sum(axis=0)).astype(np.float32)
        pooled = (weight[:, None] * states).sum(axis=0)
        if saved is not None:
            saved |= {"x": x, "steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return self.p["out"] @ pooled + self.p["bias"]

    def logits(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Logits of windows given by the places of their words in ``ids``, in
        batches that fit a processor's cache."""
        x, places = self.inputs(ids), places.T
        out = [self.forward(x[places[:, at:at + CACHED]], places[:, at:at + CACHED] < 0) for at in range(0, places.shape[1], CACHED)]
        return np.concatenate([np.zeros(0), *out])

    def gradients(self, ids: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """``ids`` [window, WINDOW, 4]"""
        s: dict = {}
        ids = ids.transpose(1, 0, 2)
        wrong = ((_sigmoid(self.forward(self.inputs(ids), ids[..., 0] < 0, s)) - labels) / len(labels)).astype(np.float32)
        pooled = self.p["out"][:, None] * wrong
        toward = (s["states"] * pooled).sum(axis=1)
        score = s["weight"] * (toward - (s["weight"] * toward).sum(axis=0))
        states = s["weight"][:, None] * pooled + score[:, None] * self.p["attend"][:, None]
        g = {"out": s["pooled"] @ wrong, "bias": wrong.sum(keepdims=True), "attend": np.einsum("thb,tb->h", s["states"], score)}
        x = np.zeros_like(s["x"])
        for k, way in enumerate("fb"):
            gates = np.zeros((len(x), 3 * HIDDEN, x.shape[1]), np.float32)
            inner, back = np.zeros_like(self.p[f"state_{way}"]), np.zeros((HIDDEN, x.shape[1]), np.float32)
            for t, h, keep, reset, new, state in reversed(s["steps"][way]):
                back = back + states[t, k * HIDDEN:(k + 1) * HIDDEN]
                d_new = back * (1 - keep) * (1 - new * new)
                d_keep = back * (h - new) * keep * (1 - keep)
                d_reset = d_new * state * reset * (1 - reset)
                gates[t] = np.concatenate([d_keep, d_reset, d_new])
                through = np.concatenate([d_keep, d_reset, d_new * reset])
                inner += h @ through.T
                back = back * keep + self.p[f"state_{way}"] @ through
            g |= {f"state_{way}": inner, f"add_{way}": gates.sum(axis=(0, 2)),
                  f"in_{way}": np.einsum("tbi,tob->io", s["x"], gates, optimize=True)}
            x += gates.transpose(0, 2, 1) @ self.p[f"in_{way}"].T
        g["table"] = np.zeros_like(self.p["table"])
        np.add.at(g["table"], ids[..., 0], x[..., :SIZE])
        for k in (1, 2, 3):
            np.add.at(g["table"], ids[..., k], x[..., SIZE:] / 3)
        g["table"][-1] = 0  # unknown words and empty places stay at zero
        return g

    def train(self, ids: np.ndarray, labels: np.ndarray) -> None:
        """One step of Adam."""
        self.steps += 1
        for name, g in self.gradients(ids, labels).items():
            m, v = self.moments[name]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            self.p[name] -= RATE * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.999 ** self.steps)) + 1e-8)

    def scores(self, part: Slice) -> np.ndarray:
        """Score of every text of a slice: that of its worst window."""
        words, hashes = _features(part)
        worst = np.full(len(words.counts), -np.inf)
        if len(hashes):
            ids = np.concatenate([self.ids(hashes), np.full((1, 4), -1)])
            places, text = _windows(words.counts, words.first)
            np.maximum.at(worst, text, self.logits(ids, places))
        return _sigmoid(np.maximum(worst - self.shift, -700))


def fit(texts: list[str], labels: np.ndarray) -> Network:
    rng = np.random.default_rng(1)
    found = [_features(part) for part in slices(pa.array(texts, pa.string()))]
    hashes = np.concatenate([h for _, h in found])
    counts = np.concatenate([w.counts for w, _ in found])
    first = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(texts)), counts)
    # in how many texts of each class does a word or an end occur?
    known, at = np.unique(hashes, return_inverse=True)
    pairs = np.unique(at.reshape(-1, 4) * len(texts) + owner[:, None])
    held = np.stack([np.bincount((pairs // len(texts))[labels[pairs % len(texts)] == y], minlength=len(known)) for y in (0, 1)])
    odds = np.log((held[1] + 0.5) / (labels.sum() + 1)) - np.log((held[0] + 0.5) / ((1 - labels).sum() + 1))
    word_odds = np.where(held.sum(axis=0) >= 5, odds, 0)[at.reshape(-1, 4)].max(axis=1)
    net = Network(known[held.sum(axis=0) >= 3] if (held.sum(axis=0) >= 3).any() else known)
    ids = np.concatenate([net.ids(hashes), np.full((1, 4), -1)])
    places, text = _windows(counts, first)
    worst = np.append(word_odds, -np.inf)[places].max(axis=1)
    for _ in range(ROUNDS):
        order = np.lexsort((worst, text))
        top = order[np.append(text[order][1:] != text[order][:-1], True)]
        clean = np.flatnonzero(labels[text] == 0)
        chosen = np.concatenate([top, rng.choice(clean, min(len(clean), len(top)), replace=False)])
        for _ in range(EPOCHS):
            for part in np.array_split(rng.permutation(chosen), -(-len(chosen) // BATCH)):
                net.train(ids[places[part]], labels[text[part]])
        worst = net.logits(ids, places)
    logits = np.full(len(texts), -np.inf)
    np.maximum.at(logits, text, worst)
    levels = np.sort(logits[np.isfinite(logits)])  # the level that splits the classes best scores one half
    middles = (levels[1:] + levels[:-1]) / 2 if len(levels) > 1 else levels
    right = [(np.mean(logits[labels == 1] >= m) + np.mean(logits[labels == 0] < m)) for m in middles]
    best = np.flatnonzero(np.array(right) >= max(right) - 1e-12)
    net.shift = float(middles[best[len(best) // 2]])
    return net


def _score(net: Network | None):
    def run(batches):
        for batch in batches:
            scores = [net.scores(part) if net else np.zeros(len(part.offsets) - 1) for part in slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             names=["doc_id", "held_out", "score"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every document; labels of held-out ones are not read."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")).filter(
        ~held_out(id_col) & F.col("label").isin(0, 1))
    sample = []
    for label in (0, 1):
        mine = known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(FIT_TEXTS)
        # in a fixed order, so that the network doesn't depend on how the table is stored
        sample += (rows.join(F.broadcast(mine), "doc_id").filter("text is not null")
                   .orderBy(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label").limit(FIT_TEXTS).collect())
    marks = np.array([r[1] for r in sample])
    net = fit([r[0] for r in sample], marks) if len(set(marks.tolist())) == 2 else None
    return rows.mapInArrow(_score(net), "doc_id long, held_out boolean, score double")
