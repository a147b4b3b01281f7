"""Runs of periodic text, found by enumerating maximal pairs.

A run is a stretch of consecutive words that repeats itself with a period of at most half its
length and that neither neighbouring word continues. Boilerplate stuck in a loop looks like this.

Two equal strings that can't be extended to either side are a maximal pair. If they overlap or
touch, the text from the first one's start to the second one's end is a run, and their distance is
its period. So it's enough to enumerate maximal pairs that close together:

1. The suffixes of a document are ranked by prefix doubling, and the lengths that neighbours share
   (LCP) are read off.
2. The tree of LCP intervals is worked off from the bottom. An interval holds the starts of one
   string, in text order, each classed by the word to its left. Where intervals merge, the words to
   the right differ, so starts that become neighbours and have different words to their left are
   maximal pairs. Only neighbours can be at the smallest period.

The smaller of two intervals moves into the larger, so a start moves log(n) times at most.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.hashing import sequence_hashes, stir

#: Words that a run has at least.
SHORTEST = 12


def _numbered(words: list[bytes]) -> np.ndarray:
    """Words as numbers from 0, equal for equal words."""
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))


def _repeats(words: np.ndarray, size: int) -> bool:
    """False if no ``size`` consecutive words occur twice."""
    hashes = np.sort(sequence_hashes(stir(words.astype(np.uint64) + np.uint64(1)), size))
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in lexicographic order, by prefix doubling."""
    ranks, reach = words, 1
    while True:
        after = np.zeros(len(ranks), dtype=np.int64)
        after[:-reach] = ranks[reach:] + 1
        keys = ranks * (int(ranks.max()) + 2) + after
        order = np.argsort(keys, kind="stable")
        new = np.empty(len(ranks), dtype=np.int64)
        new[order] = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        ranks, reach = new, 2 * reach
        if reach >= len(words) or ranks[order[-1]] == len(words) - 1:
            return order


def _shared(words: list[int], order: np.ndarray) -> list[int]:
    """How many words each suffix in ``order`` shares with the next one; 0 for the last."""
    count, shared, same = len(words), [0] * len(words), 0
    place = np.empty(count, dtype=np.int64)
    place[order] = np.arange(count)
    follower = np.append(order, count)[place + 1].tolist()
    for start, (k, other) in enumerate(zip(place.tolist(), follower, strict=True)):
        if other == count:
            same = 0
            continue
        limit = count - max(start, other)
        while same < limit and words[start + same] == words[other + same]:
            same += 1
        shared[k] = same
        same = max(0, same - 1)
    return shared


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` words, in that order of
    start and period. ``words`` are numbers from 0."""
    least = -(-shortest // 2)
    if len(words) < shortest or not _repeats(words, least):
        return []
    order, values = suffix_order(words), words.tolist()
    left = [-1, *values]
    periods: dict[tuple[int, int], int] = {}

    def merged(some: list[int], others: list[int], common: int) -> list[int]:
        large, small = (some, others) if len(some) >= len(others) else (others, some)
        for start in small:
            place = bisect_left(large, start)
            for first, second in [(k, start) for k in large[max(0, place - 1) : place]] + [
                    (start, k) for k in large[place : place + 1]]:
                end = second + common
                if second - first <= common and end - first >= shortest and left[first] != left[second]:
                    periods[first, end] = min(second - first, periods.get((first, end), end))
        for start in small:
            insort(large, start)
        return large

    open_intervals: list[tuple[int, list[int]]] = []
    for start, common in zip(order.tolist(), _shared(values, order), strict=True):
        starts = [start]
        while open_intervals and open_intervals[-1][0] >= common:
            depth, before = open_intervals.pop()
            starts = merged(before, starts, depth)
            if depth == common:
                break
        if common >= least:
            open_intervals.append((common, starts))
    return sorted(((low, high - low, period) for (low, high), period in periods.items()),
                  key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, of each run only the first period."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join(word for word, covered in zip(words, np.cumsum(edges).tolist(), strict=False) if not covered)


def find_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """One row per document: doc_id, n_words, runs, an array of (start, length, period) in words
    from 0, and collapsed, the text with every run cut down to its first period and words joined by
    single spaces.

    ``docs`` needs doc_id and text; other columns are ignored, repeated rows and rows without an
    id stay. Words are runs of anything but blanks and line breaks, compared exactly. NULL and
    blank texts have no words, no runs and an empty collapsed text. A document is handled whole by
    one task. An empty table gives no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, found, texts = [], [], []
            for text in batch["text"]:
                words = (text or "").encode("utf-8", "surrogatepass").split()
                runs = periodic_runs(_numbered(words), shortest) if len(words) >= shortest else []
                sizes.append(len(words))
                found.append([{"start": a, "length": b, "period": c} for a, b, c in runs])
                texts.append(_collapsed(words, runs).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "runs": found, "collapsed": texts})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """What ``find_runs`` finds in each document, in short: the number of runs, the longest one
    (of equally long ones the first, then that of the smaller period) and checksums."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = find_runs(docs).withColumn("longest", longest)
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
