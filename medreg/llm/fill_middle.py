"""Fill-in-the-middle training texts, and the way back.

A text is cut at two places into prefix, middle and suffix, which are put into one of
these orders, each part behind its mark:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is. Empty texts and texts that hold a mark always are.

Cuts lie between units: runs of ASCII letters, and single other characters. Where they
lie, and which form a text gets, follows from a hash of its id, so the result does not
depend on how rows are dealt to tasks. A null id counts as an id without digits; null
texts are empty; rows that repeat an id are cut by the same numbers.

Texts are moved a batch at a time. Each byte gets its displacement between text and
output from a difference array over the cuts and its running sum: one scatter writes
all outputs of a batch, and the same displacements, found again from the marks of the
outputs, gather the texts back.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from medreg.llm.texts import slices

SEED = 1
PLAIN_PERCENT, SPM_PERCENT = 10, 20
FORMS = ("plain", "psm", "spm")
_PLAIN, _PSM, _SPM = range(3)
_MARKS = np.frombuffer(b"<P><S><M>", np.uint8).reshape(3, 3)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def _numbers(doc_id: int | None) -> list[int]:
    digest = sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and text of every mark that lies within one text."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, np.int64)
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], _MARKS[:, 1])]
    owner = np.searchsorted(offsets, at, "right") - 1
    inside = at + 3 <= offsets[owner + 1]
    return at[inside], owner[inside]


class Layout:
    """Where the parts of every text of a batch lie, in the texts and in the outputs."""

    def __init__(self, form: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray):
        """Forms, and the lengths of the parts in bytes; a plain text is all prefix."""
        moved = form != _PLAIN
        self.form = form
        self.texts = np.concatenate([[0], np.cumsum(prefix + middle + suffix)])
        self.outputs = np.concatenate([[0], np.cumsum(prefix + middle + suffix + 9 * moved)])
        start = self.outputs[:-1]
        # where each mark goes; its part follows
        p = start + np.where(form == _SPM, suffix + 3, 0)
        s = start + np.where(form == _PSM, prefix + 3, 0)
        m = start + prefix + suffix + 6
        self.marks = np.stack([p, s, m])[:, moved]
        text = self.texts[:-1]
        self._cuts = np.stack([text, text + prefix, text + prefix + middle])
        self._moves = np.stack([p + 3 * moved, m + 3, s + 3]) - self._cuts
        self._moves[1:, ~moved] = self._moves[0, ~moved]

    def places(self) -> np.ndarray:
        """Place in the outputs of every byte of the texts."""
        moves = self._moves.T.ravel()
        jumps = np.zeros(self.texts[-1] + 1, np.int64)
        np.add.at(jumps, self._cuts.T.ravel(), np.diff(moves, prepend=0))
        return np.arange(self.texts[-1]) + np.cumsum(jumps[:-1])


def _strings(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _transform(batches):
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for part in slices(batch.column("text")):
            data, offsets = part.data, part.offsets
            sizes = np.diff(offsets)
            letter = _LETTER[data]
            character = (data & 0xC0) != 0x80
            unit = character.copy()
            unit[1:] &= ~(letter[1:] & letter[:-1])
            unit[offsets[:-1][sizes > 0]] = True
            unit = np.flatnonzero(unit)
            first = np.searchsorted(unit, offsets)
            n = np.diff(first)
            h = np.array([_numbers(i) for i in ids[part.rows]], np.int64).reshape(-1, 4)
            cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
            # the end of a text is where the next one's units begin
            low, high = np.where(cuts == n[:, None], offsets[1:, None],
                                 np.append(unit, len(data))[first[:-1, None] + cuts]).T
            form = np.where(h[:, 3] % 100 < SPM_PERCENT, _SPM, _PSM)
            form[(sizes == 0) | (h[:, 2] % 100 >= 100 - PLAIN_PERCENT)] = _PLAIN
            form[_marks(data, offsets)[1]] = _PLAIN
            plain = form == _PLAIN
            low, high = np.where(plain, offsets[1:], low), np.where(plain, offsets[1:], high)
            layout = Layout(form, low - offsets[:-1], high - low, offsets[1:] - high)
            out = np.empty(layout.outputs[-1], np.uint8)
            out[layout.places()] = data
            out[layout.marks[:, :, None] + np.arange(3)] = _MARKS[:, None]
            characters = np.concatenate([[0], np.cumsum(character)])
            lengths = [pa.array(characters[b] - characters[a], pa.int64(), mask=plain) for a, b in ((offsets[:-1], low), (low, high))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[part.rows.start:part.rows.stop], pa.array(n, pa.int64()), pa.array(FORMS).take(pa.array(form)), *lengths,
                 _strings(layout.outputs, out)], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (null in plain
    texts) and ``output`` of every row."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def _restore(batches):
    for batch in batches:
        for part in slices(batch.column("output")):
            form = np.array([FORMS.index(f) for f in batch.column("form")[part.rows.start:part.rows.stop].to_pylist()], np.int64)
            sizes, moved = np.diff(part.offsets), form != _PLAIN
            mark, owner = _marks(part.data, part.offsets)
            mark = mark[moved[owner]].reshape(-1, 3)  # the three of each output, in order
            lengths = np.stack([sizes, 0 * sizes, 0 * sizes])
            one, two = mark[:, 1] - mark[:, 0] - 3, mark[:, 2] - mark[:, 1] - 3
            turned = form[moved] == _SPM
            lengths[0, moved], lengths[2, moved] = np.where(turned, two, one), np.where(turned, one, two)
            lengths[1, moved] = sizes[moved] - one - two - 9
            layout = Layout(form, *lengths)
            texts = _strings(layout.texts, part.data[layout.places()])
            rest = batch.slice(part.rows.start, len(sizes))
            yield pa.RecordBatch.from_arrays([*rest.columns, texts], names=[*batch.schema.names, "restored"])


def restore(outputs: DataFrame) -> DataFrame:
    """Adds ``restored``, the text that ``output`` was made from, known from ``form`` and the
    marks alone. A column of that name is replaced."""
    outputs = outputs.drop("restored")
    return outputs.mapInArrow(_restore, StructType([*outputs.schema, StructField("restored", StringType())]))
