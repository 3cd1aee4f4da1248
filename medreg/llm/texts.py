"""Words and hashes of whole Arrow batches of texts, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Batches are cut into slices of about one megabyte (a
longer text is a slice of its own), so memory follows the longest text and not
the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp value of values[start:end] for every span, modulo 2^64."""
    bits = max(16, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _powers(_BASE, bits)[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, bits)[starts]


def rolling_hash(values: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hash of every run of n values, by its first position."""
    starts = np.arange(max(0, len(values) - n + 1))
    return mix(span_sums(values, starts, starts + n))


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of every run of n values, by its first position."""
    span = 1
    while span * 2 <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (n - span)], values[n - span:]) if n > span else values


class Slice:
    """Consecutive texts of a batch: ``rows`` (their places in the batch), the
    bytes of all texts in a row, and where each text starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rows: slice):
        self.rows = rows
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]

    def spans(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that are not breaks; runs end with their text."""
        inside = np.zeros(len(breaks) + 2, bool)
        np.logical_not(breaks, out=inside[1:-1])
        first = np.zeros(len(breaks) + 1, bool)
        first[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
        return starts, ends

    def words(self) -> Words:
        return Words(self, *self.spans(is_space(self.data)))

    def lines(self) -> Words:
        """Lines with at least one byte, as spans."""
        return Words(self, *self.spans(self.data == 0x0A))


class Words:
    """Spans of a slice with the text each lies in; ``first[i]:first[i+1]`` are
    the spans of text i."""

    def __init__(self, part: Slice, starts: np.ndarray, ends: np.ndarray):
        self.part, self.starts, self.ends = part, starts, ends
        self.first = np.searchsorted(starts, part.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return mix(span_sums(_BYTE[self.part.data], self.starts, self.ends)
                   + (self.ends - self.starts).astype(U64))

    def within(self, n: int) -> np.ndarray:
        """For every run of n spans, by its first: does it stay in one text?"""
        return self.text[:max(0, len(self.text) - n + 1)] == self.text[n - 1:]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Slices of a string column; null texts count as empty."""
    flat = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(flat):
        return
    _, offsets, data = flat.buffers()
    offsets = np.frombuffer(offsets, np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(flat):
        end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        end = min(max(end, at + 1), len(flat))
        yield Slice(data, offsets[at:end + 1], slice(at, end))
        at = end
