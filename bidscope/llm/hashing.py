"""Vectorised Rabin-Karp hashing of Arrow text columns, for use inside Spark tasks.

A prefix sum of ``value[i] * BASE**i`` (mod 2**64) gives the polynomial hash of any
range as a difference of two entries, so the hash of every word, and of every window of
a fixed length, costs a few array operations over a whole batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the result."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        size = 1 << max(10, (n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _prefix(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:], dtype=np.uint64)
    return sums


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive values, by its first position."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = _prefix(values)
    return mix((sums[length:] - sums[:-length]) * _power(_INVERSE, n))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values from each start to its end (exclusive)."""
    sums = _prefix(values)
    hashes = (sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUE[data]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind each other, and where each text starts in
    them (with the total length at the end). Nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text; one longer text is its own range."""
    _, at = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + limit, "right")) - 1)
        yield low, min(high, len(texts))
        low = high


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run without ASCII white space) of all texts, and the index
    of each text's first word (with the total at the end). ``lower`` folds A-Z."""
    data, at = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    if lower:
        data = _LOWER[data]
    gap = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    before = cut[:-1].copy()
    before[1:] |= gap[:-1]
    after = cut[1:].copy()
    after[:-1] |= gap[1:]
    starts = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(after & ~gap) + 1
    sums = _prefix(_BYTE_VALUE[data])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, at)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word shingles of each text and the index of each text's
    first one. A text with fewer words has its whole sequence as one shingle; a text
    without words has none."""
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(n)))
    out = np.zeros(int(at[-1]), np.uint64)
    long = counts >= size
    if long.any():
        rolled = window_hashes(words, size)
        row = np.repeat(np.arange(len(n)), n)
        inside = long[row]
        offset = np.arange(len(out)) - at[row]
        out[inside] = rolled[(first[row] + offset)[inside]]
    for i in np.flatnonzero((counts > 0) & ~long):
        part = words[first[i]:first[i + 1]]
        out[at[i]] = window_hashes(part, len(part))[0] + np.uint64(len(part))
    return out, at
