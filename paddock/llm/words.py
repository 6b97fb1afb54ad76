"""Words of many texts at once, as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes in UTF-8, so words are
found on the bytes of an Arrow batch without a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts.

    ``data`` holds the bytes, ``text_at`` the bounds of the texts in it,
    ``starts`` and ``ends`` the bounds of the words, and ``word_at`` the bounds
    of each text in the list of words.
    """

    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    def owner(self) -> np.ndarray:
        """For each word the position of its text."""
        return np.repeat(np.arange(len(self.word_at) - 1), self.counts)

    def hashes(self, lower: bool = True, keep: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z as a-z if ``lower``.

        ``keep`` marks the byte values that count; a word of which none counts
        has the hash of an empty word.
        """
        data = _LOWER[self.data] if lower else self.data
        power, inverse = _powers_to(len(data) + 1)
        if keep is None:
            terms = (data.astype(np.uint64) + np.uint64(1)) * power[: len(data)]
            shift = self.starts
        else:
            counts = keep[self.data]
            at = np.zeros(len(data) + 1, np.int64)
            np.cumsum(counts, out=at[1:])
            terms = (data.astype(np.uint64) + np.uint64(1)) * power[at[:-1]] * counts
            shift = at[self.starts]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * inverse[shift])


def words_of(texts: pa.Array) -> Words:
    """The words of every text of an Arrow string or binary array; null has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, at, starts, ends, np.searchsorted(starts, at))


def chunks(batches: Iterator[pa.RecordBatch], column: str, most_rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``CHUNK_BYTES`` of text and ``most_rows``, one row at least.

    This bounds the working memory by the longest single text.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        if most_rows:
            piece += np.arange(len(sizes)) // most_rows
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
