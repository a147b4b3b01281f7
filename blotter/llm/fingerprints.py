"""Order MinHash fingerprints, whose agreement follows edit distance.

A text is its overlapping k-mers, each numbered by how often it came before, so repeats count.
For every part of the fingerprint a hash picks the few smallest of them, and those are hashed
together in text order: two texts agree in a part if they share its k-mers in the same order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.hashing import MULTIPLIER, stir

#: Characters of a k-mer, parts of a fingerprint and k-mers in each part.
LETTERS, PARTS, TUPLE = 8, 64, 2
_DIGITS = 4
#: Odd factors that put the k-mers, which are hashes already, in another order for each part.
_FACTORS = (stir(np.arange(1, PARTS + 1, dtype=np.uint64) * MULTIPLIER) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
#: Hashes held at once: as many parts as fit are worked off together.
_BLOCK = 1 << 16


def numbered_kmers(text: str) -> np.ndarray:
    """Hash of every k-mer and its occurrence number, in text order; a text shorter than a
    k-mer is one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    size = min(LETTERS, len(codes))
    count = len(codes) - size + 1
    kmers = codes[:count].copy()
    for k in range(1, size):
        kmers *= MULTIPLIER
        kmers += codes[k : k + count]
        kmers ^= kmers >> np.uint64(31)
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if not new.all():
        place = np.arange(count)
        occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
        kmers[order] = ranked + occurrence.astype(np.uint64) * MULTIPLIER
    return stir(kmers)


def _smallest(kmers: np.ndarray, size: int) -> np.ndarray:
    """Places of the ``size`` k-mers that each part picks out of all, in text order."""
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    chosen = np.empty((PARTS, size), dtype=np.int64)
    step = max(1, _BLOCK // len(kmers))
    for low in range(0, PARTS, step):
        hashes = short * _FACTORS[low : low + step]
        rows = np.arange(len(hashes))
        for k in range(size):
            chosen[low : low + step, k] = least = hashes.argmin(axis=1)
            hashes[rows, least] = np.iinfo(np.uint32).max
    return np.sort(chosen, axis=1)


def fingerprint(text: str | None) -> str:
    """PARTS groups of hexadecimal digits; the empty string for an empty or NULL text."""
    if not text:
        return ""
    kmers = numbered_kmers(text)
    size = min(TUPLE, len(kmers))
    chosen = _smallest(kmers, size)
    parts = np.zeros(PARTS, dtype=np.uint64)
    for k in range(size):
        parts = stir(parts * MULTIPLIER + kmers[chosen[:, k]] + np.uint64(1))
    return (parts >> np.uint64(48)).astype(">u2").tobytes().hex()


def order_minhash(text: Column) -> Column:
    """Fingerprint of a text column. Equal texts have equal ones; NULL counts as empty."""

    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype=object)

    return apply(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of equal parts of two fingerprints, 0 to 1: 1 for two empty texts, 0 if only one
    is empty or either is NULL."""
    parts = [F.substring(side, 1 + k * _DIGITS, _DIGITS) for k in range(PARTS) for side in (left, right)]
    equal = sum((F.when(a == b, 1).otherwise(0) for a, b in zip(parts[::2], parts[1::2], strict=True)), F.lit(0))
    return F.when(left == right, 1.0).when((left == "") | (right == "") | left.isNull() | right.isNull(), 0.0
                                           ).otherwise(equal / PARTS)
