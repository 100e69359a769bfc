"""Word and shingle hashes of whole Arrow string columns, in numpy.

A column's texts lie end to end in one byte buffer, so a few array passes
hash every word of many documents at once.  Words are runs of characters
other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18    # the arrays of a slice take many times its memory
_SEEDED = np.random.default_rng(20240229)
_BYTE = _SEEDED.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_BLANK] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWER = np.cumprod(np.full(4096, _BASE, np.uint64), dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, text offsets) for runs of texts of about ``size`` bytes.

    A text is never cut; nulls count as empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[ends[row]:ends[end]], ends[row:end + 1] - ends[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte at which each word starts, and the number of words of each text."""
    inside = ~_BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    return starts, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the number of words of each text."""
    starts, counts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    data = data[starts[0]:]
    at = np.arange(len(data))
    at -= np.repeat(starts - starts[0], np.diff(np.append(starts - starts[0], len(data))))
    values = _BYTE[data] * _POWER[at & 4095]
    return mix(np.add.reduceat(values, starts - starts[0])), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = 5
                   ) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words, and the number of runs of each text.

    A shorter text has one shingle, all its words; a text without words has none.
    """
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    last = np.cumsum(counts)
    at = np.arange(runs.sum()) + np.repeat(last - counts - (np.cumsum(runs) - runs), runs)
    left = np.repeat(last, runs) - at
    padded = np.append(words, np.zeros(size, np.uint64))
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        h = h * _BASE + np.where(k < left, padded[at + k], np.uint64(0))
    return mix(h), runs


def occurrence_labelled(shingles: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Shingle hashes that also tell a shingle's first, second, ... occurrence in its text apart."""
    text = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    own = mix(shingles ^ mix(text + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = np.append(False, own[order][1:] == own[order][:-1])
    if not same.any():
        return shingles
    place = np.arange(len(own))
    nth = np.empty(len(own), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return np.where(nth > 0, mix(shingles + nth * _BASE), shingles)
