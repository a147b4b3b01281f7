"""Vectorised 64-bit hashing of words and word sequences over batches of texts.

Everything works on unsigned 64-bit NumPy arrays whose arithmetic wraps around.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)
_STIR = np.uint64(0xBF58476D1CE4E5B9)
BYTES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def stir(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    out = values ^ (values >> np.uint64(32))
    out *= _STIR
    out ^= out >> np.uint64(29)
    out *= MULTIPLIER
    out ^= out >> np.uint64(32)
    return out


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``: words are runs of anything but space, tab, line feed,
    vertical tab, form feed and carriage return, with A-Z in lower case. NULL has none."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    raw = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    letters = np.repeat(starts, lengths)
    places = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = BYTES[raw[letters + places]] * _powers(int(lengths.max()))[places]
    sums = np.add.reduceat(terms, np.cumsum(lengths) - lengths)
    return stir(sums + lengths.astype(np.uint64))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words, in text order."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = words[:count].copy()
    for k in range(1, size):
        out = stir(out * MULTIPLIER + words[k : k + count])
    return out


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of ``size``-word shingles; a text with fewer words has its
    whole word sequence as the only one, a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(sequence_hashes(words, min(size, len(words))))
