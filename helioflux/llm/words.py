"""Words and word shingles of whole Arrow batches as numpy arrays.

A word is a run of bytes other than ASCII white space (tab to carriage
return, and the space).  Each word gets a 64-bit fingerprint, computed for a
whole batch of texts at once from running sums over its bytes, so that the
operators on shingles and windows touch no text word by word in Python.

Two different words, or two different shingles, share a fingerprint with a
probability of about 2**-50 for a given pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space between words.
SPACES = (9, 10, 11, 12, 13, 32)

_RANDOM = np.random.default_rng(20240501)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_BASE = (int(_RANDOM.integers(1, 2**60)) << 3) + 3
PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), SPACES)
_powers: dict[str, np.ndarray] = {}


def _power(base: int, name: str, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next batch."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 20), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts, in order.

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``end``
    are byte positions in ``data``, the joined UTF-8 texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    total: np.ndarray

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of byte spans of ``data``."""
        down = _power(pow(_BASE, -1, 2**64), "down", len(self.data) + 1)
        return mix((self.total[end] - self.total[start]) * down[start])

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of some texts; ``lower`` takes A-Z as a-z."""
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.r_[False, solid[:-1]] if len(data) else solid, np.r_[solid[1:], False] if len(data) else solid
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    if len(data):
        part = (_LOWER if lower else _BYTES)[data]
        part *= _power(_BASE, "up", len(data))
        np.cumsum(part, out=total[1:])
    words = Words(np.zeros(0, np.uint64), np.searchsorted(start, offsets), start, end, data, offsets, total)
    words.hashes = words.spans(start, end)
    return words


def word_slices(column: pa.Array, lower: bool = False, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, their words) for runs of whole texts.

    Runs hold at most ``max_bytes`` of text, or one longer text, so memory
    stays bounded whatever the size of a batch.
    """
    data, offsets = texts_of(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        stop = min(stop, rows)
        yield row, stop, words_of(data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row], lower)
        row = stop


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of each run of ``size`` words that lies in one text, and its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        h += words.hashes[k: n + k] * PLACES[k]
    text = words.text
    at = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(h[at]), at


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """For each text its distinct shingles of ``size`` words, sorted.

    A text of fewer words has its whole word sequence as its one shingle, and
    a text without words has none.
    """
    h, at = windows(words, size)
    cuts = np.searchsorted(at, words.first)
    counts = np.diff(words.first)
    sets = []
    for i, n in enumerate(counts):
        if n >= size:
            s = np.sort(h[cuts[i]: cuts[i + 1]])
            sets.append(s[np.r_[True, s[1:] != s[:-1]]])
        elif n:
            own = words.hashes[words.first[i]: words.first[i + 1]]
            sets.append(mix((own * PLACES[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
