"""Hashing the words and shingles of many texts at once with NumPy.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.  The
functions take the texts of an Arrow batch as one byte buffer with offsets, so
no Python code runs per word.  Hashes are 64-bit: equal word sequences always
have equal hashes, and different ones collide with negligible probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 19
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, mod 2^64, for n positions."""
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, _BLOCK + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text; a longer text gets its own."""
    _, offsets = text_buffers(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield start, end
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the first word of each text
    (one entry more than there are texts)."""
    inside = _WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[filled] = inside[filled]
    last[filled[1:] - 1] = inside[filled[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        s, e = starts[i:j] - base, ends[i:j] - base
        up, down = _power_table(int(e[-1]) + 1)
        sums = np.zeros(int(e[-1]) + 1, np.uint64)
        np.cumsum((_LOWER[data[base: base + e[-1]]].astype(np.uint64) + np.uint64(1)) * up[: e[-1]], out=sums[1:])
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, in order, and
    the first run of each text.  A text with fewer words, but some, has its
    whole word sequence as its only run."""
    counts = np.diff(firsts)
    n_runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    run_firsts = np.concatenate([[0], np.cumsum(n_runs)])
    begin = np.arange(run_firsts[-1]) + np.repeat(firsts[:-1] - run_firsts[:-1], n_runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(begin), np.uint64)
    for k in range(width):
        part = padded[begin + k]
        short = np.flatnonzero((counts <= k) & (counts > 0))
        part[run_firsts[short]] = 0
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + part
    return mix(total), run_firsts


def sequence_hashes(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One hash for the whole word sequence of each text."""
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(firsts[:-1], np.diff(firsts)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place * np.uint64(_BASE)))])
    return mix(sums[firsts[1:]] - sums[firsts[:-1]] + np.diff(firsts).astype(np.uint64))
