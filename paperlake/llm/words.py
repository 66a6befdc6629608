"""Vectorised word splitting and hashing over Arrow text columns.

Words are the runs of bytes other than the ASCII white space 0x20 and
0x09-0x0D. Whole texts are read; a chunk holds as many texts as fit a byte
budget, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.RandomState(20240607).randint(0, 2**32, (256, 2), dtype=np.uint64) @ np.array([1, 2**32], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next chunk."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Words:
    """The words of consecutive texts.

    ``first_row`` is the position of the first text in its column;
    ``offsets[i]:offsets[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` delimit each word in ``data``, and ``bounds`` each text.
    """

    first_row: int
    offsets: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def split_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of a string column, chunk by chunk; a null text has none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    everything = np.frombuffer(raw, np.uint8) if raw is not None and len(raw) else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        yield _words_of(everything[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row], row, lower)
        row = stop


def _words_of(data: np.ndarray, ends: np.ndarray, first_row: int, lower: bool) -> Words:
    n = len(data)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = ends[1:-1]  # a text's first byte starts a word even right after the text before
    starts[cuts] = inside[cuts + 1]
    stops[cuts] = inside[cuts]
    start, end = np.flatnonzero(starts), np.flatnonzero(stops)
    return Words(first_row, np.searchsorted(start, ends, "left"), hash_spans(_BYTE_CODES[data], start, end), start, end, data, ends)


def hash_spans(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each slice ``codes[start:end]``, whatever its length."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(codes) + 1)[start])


def hash_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each byte slice, with A-Z in lower case if asked for."""
    return hash_spans(_BYTE_CODES[_LOWER[data] if lower else data], start, end)


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    marks = np.bincount(starts, minlength=n + size + 1)
    marks[size:] -= marks[:-size].copy()
    return np.cumsum(marks[:n]) > 0


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the ``size``-word windows inside each text, and each window's text."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[text], text


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of the word sequence of each window."""
    n = len(hashes) - size + 1
    if n <= 0 or not len(starts):
        return np.zeros(0, np.uint64)
    base = np.uint64((_BASE + 2 * 0x632BE59BD9B4E019 * seed) % 2**64 | 1)
    out = hashes[:n] ^ np.uint64(seed)
    for i in range(1, size):
        out *= base
        out += hashes[i : i + n]
    return mix(out[starts])
