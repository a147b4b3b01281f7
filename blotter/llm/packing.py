"""Packing token sequences into fixed windows with little padding.

Full windows are cut from long documents where they stand. For the rest, a plan is made from
the histogram of lengths alone, so it has the same size however many documents there are:

1. All sets of up to three rounded lengths that fill a window are candidate patterns.
   Non-negative least squares finds how often to use each so that the uses of every length
   match the histogram; the counts are rounded down.
2. What that leaves is packed greedily, longest first, with as many pieces as fit. Where more
   than ``SLACK`` tokens would stay empty, the next document is cut to fill them.

Documents of equal length are numbered across the cluster, and a number range of the plan tells
each one its sequence and offset.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.storage import read, stored

WINDOW, SLACK, UNIT = 4096, 32, 16
VOCABULARY, END = "word_bpe_49k.json", 2
# Words whose ids a Python worker remembers between tasks: some 20 MB.
_REMEMBERED = 100_000
_NUMBERED_AT_ONCE = 50_000


_SMALL_LETTERS = "a-z\xdf-\xf6\xf8-\xff"
_WORD = re.compile(f"[{_SMALL_LETTERS}]+")
_CLOSING_MARK = re.compile(f"(?<=[A-Z{_SMALL_LETTERS}])([.,])(?=[ \n])")
# Latin-1 and common punctuation: lower case changes each of these characters on its own.
_WESTERN = re.compile("[\0-\xff\u2010-\u2027]*")


def words_of(text: str) -> list[str]:
    """Pieces of ``text`` that the vocabulary encodes on their own, as few different ones as is
    safe: a full stop or comma that closes a word is apart, and so is the case of western texts,
    which the vocabulary ignores except in its special tokens."""
    if "<|" not in text and _WESTERN.fullmatch(text):
        text = text.lower()
    return _CLOSING_MARK.sub(r" \1", text).replace("\n", " ").split(" ")


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple[Tokenizer, dict[int, str], dict[str, bytes]]:
    """The tokenizer, how it spells small letters in its model, and the words remembered."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    letters = filter(_WORD.fullmatch, map(chr, range(256)))
    spelled = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
    return tokenizer, spelled, {}


def token_ids(text: str | None, path: str) -> bytes:
    """Ids of ``text`` as little-endian unsigned 32-bit numbers. The vocabulary never joins
    text across a blank, so each different piece is encoded once. The first ones, which are the
    frequent ones, are remembered. Words of small letters need no normalising or splitting and
    go straight to the tokenizer's model."""
    tokenizer, spelled, known = _tokenizer(path)
    words = words_of(text or "")
    new = [word for word in set(words) if word not in known]
    model, others = tokenizer.model, []
    for word in new:
        if _WORD.fullmatch(word):
            ids = [token.id for token in model.tokenize(word if word.isascii() else word.translate(spelled))]
            known[word] = struct.pack(f"<{len(ids)}I", *ids)
        else:
            others.append(word)
    for word, encoding in zip(others, tokenizer.encode_batch(others, add_special_tokens=False), strict=True):
        known[word] = np.array(encoding.ids, dtype="<u4").tobytes()
    ids = b"".join(map(known.__getitem__, words))
    if len(known) > _REMEMBERED:
        for word in new:
            del known[word]
    return ids


def _pieces(path: str, window: int, end: int):
    """One row per full window and one per remainder. A full window has its own sequence, with
    a number that no other task gives."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = token_ids(text, path) + end.to_bytes(4, "little")
                for start in range(0, len(ids), 4 * window):
                    part = ids[start : start + 4 * window]
                    rows.append((doc_id, start // 4, len(part) // 4, len(ids) // 4, number, part))
                    number += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "number", "ids"])

    return run


def filling_counts(histogram: np.ndarray, rounds: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows of three bins, 0 for none, that add up to the number of bins) and how
    often to use each: min |uses - histogram|, counts >= 0, by accelerated projected gradient.
    ``histogram[b]`` counts pieces of b units."""
    size = len(histogram) - 1
    patterns = np.array([(size - b - c, b, c) for c in range(size // 3 + 1) for b in range(c, (size - c) // 2 + 1)])
    share = histogram / max(1.0, histogram.sum())
    counts = ahead = np.zeros(len(patterns))
    momentum = 1.0
    step = 1 / (3 * size)  # no bin is in more than ``size`` patterns of three
    for _ in range(rounds):
        uses = np.bincount(patterns.ravel(), np.repeat(ahead, 3), size + 1)
        error = uses - share
        error[0] = 0
        new = np.maximum(0, ahead - step * error[patterns].sum(1))
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, counts, momentum = new + (momentum - 1) / faster * (new - counts), new, faster
    return patterns, np.floor(counts * histogram.sum()).astype(np.int64)


class _Plan:
    """Lots of pieces not placed yet, by size, and the rows that place the others: (length,
    first number, count, start, size, first sequence, offset)."""

    def __init__(self, histogram: dict[int, int]) -> None:
        self.lots = defaultdict(deque, {n: deque([(n, 0, count, 0)]) for n, count in histogram.items() if count})
        self.left = {n: count for n, count in histogram.items() if count}
        self.rows: list[tuple[int, ...]] = []
        self.sequences = 0

    def _take(self, size: int, count: int) -> list[tuple[int, ...]]:
        taken = []
        self.left[size] -= count
        while count:
            length, first, have, start = self.lots[size].popleft()
            used = min(have, count)
            taken.append((size, length, first, used, start))
            if have > used:
                self.lots[size].appendleft((length, first + used, have - used, start))
            count -= used
        if not self.left[size]:
            del self.left[size]
        return taken

    def place(self, slots: list[list[int]], count: int, cut: int = 0) -> None:
        """Fills ``count`` sequences with one piece for each slot, taken from the slot's sizes
        in turn. ``cut``: of the last slot only so many tokens go in, the rest stays a lot."""
        drawn = []
        for sizes in slots:
            need, rows = count, []
            for size in sizes:
                if need and self.left.get(size):
                    used = min(need, self.left[size])
                    rows += self._take(size, used)
                    need -= used
            drawn.append(deque(rows))
        while count:
            run = min(rows[0][3] for rows in drawn)
            offset = 0
            for k, rows in enumerate(drawn):
                size, length, first, have, start = rows.popleft()
                if have > run:
                    rows.appendleft((size, length, first + run, have - run, start))
                if cut and k == len(drawn) - 1:
                    self.lots[size - cut].append((length, first, run, start + cut))
                    self.left[size - cut] = self.left.get(size - cut, 0) + run
                    size = cut
                self.rows.append((length, first, run, start, size, self.sequences, offset))
                offset += size
            self.sequences += run
            count -= run


def packing_plan(histogram: dict[int, int], window: int = WINDOW) -> tuple[list[tuple[int, ...]], int]:
    """Rows that place every piece of every length below ``window``, and the sequences used."""
    plan, bins = _Plan(histogram), window // UNIT
    rounded = np.zeros(bins + 1)
    for size, count in histogram.items():
        rounded[-(-size // UNIT)] += count
    sizes = [range(max(1, (b - 1) * UNIT + 1), min(window, b * UNIT + 1)) for b in range(bins + 1)]
    patterns, counts = filling_counts(rounded)
    for k in np.argsort(-counts, kind="stable"):
        used = [int(b) for b in patterns[k] if b]
        free = min(sum(plan.left.get(n, 0) for n in sizes[b]) // used.count(b) for b in used)
        if repeat := min(int(counts[k]), free):
            plan.place([list(sizes[b]) for b in used], repeat)
    while plan.left:
        room, uses = window, defaultdict(int)
        slots, cut = [], 0
        order = sorted(plan.left, reverse=True)
        for size in order:
            fit = min(room // size, plan.left[size])
            uses[size] += fit
            slots += [[size]] * fit
            room -= fit * size
        if room > SLACK:
            longer = next((size for size in order if size > room and plan.left[size] > uses[size]), None)
            if longer:
                slots.append([longer])
                uses[longer] += 1
                cut = room
        plan.place(slots, min(plan.left[size] // n for size, n in uses.items() if n), cut)
    return plan.rows, plan.sequences


def _numbered(rest: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Numbers the pieces of each length from 0. Frequent lengths are dealt out over parts of
    bounded size, which are numbered side by side."""
    spark = rest.sparkSession
    parts = spark.createDataFrame([(n, -(-count // _NUMBERED_AT_ONCE)) for n, count in histogram.items()],
                                  "length int, parts int")
    dealt = rest.select("number", "length").join(F.broadcast(parts), "length").select(
        "number", "length", F.pmod(F.xxhash64("number"), "parts").alias("part"))
    sizes = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("number")
    return dealt.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "part"]).select(
        "number", "length", (F.col("base") + F.col("rank")).alias("rank"))


def packed(docs: DataFrame, vocabulary: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """One row per piece: doc_id, start (its document's tokens before it), length, doc_tokens,
    sequence_id, offset (in the sequence, without gaps from 0) and ids (little-endian unsigned
    32-bit numbers). Every token, ``end`` after each document included, is in one piece.

    ``docs`` needs doc_id and text; other columns are ignored and ids may repeat. A NULL text
    is empty: its document is the end token alone. An empty table gives no rows. ``vocabulary``
    is the path of a tokenizer file that every executor can read.
    """
    pieces = stored(docs.select("doc_id", "text").mapInPandas(
        _pieces(vocabulary, window, end),
        "doc_id long, start long, length int, doc_tokens long, number long, ids binary"), "packing_pieces")
    rest = pieces.where(F.col("length") < window)
    histogram = {r["length"]: r["count"] for r in rest.groupBy("length").count().collect()}
    rows, sequences = packing_plan(histogram, window)
    plan = docs.sparkSession.createDataFrame(
        pd.DataFrame(rows, columns=["length", "first", "count", "skip", "size", "sequence", "offset"], dtype="int64"),
        "length int, first long, count long, skip long, size long, sequence long, offset long")
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("count"))
    # The plan's size depends on the window only.
    placed = _numbered(rest, histogram).join(F.broadcast(plan), "length").where(inside).select(
        "number", "skip", "size", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
    cut = rest.join(placed.hint("shuffle_hash"), "number").select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("size").alias("length"), "doc_tokens",
        "sequence_id", "offset",
        F.substring("ids", (F.col("skip") * 4 + 1).cast("int"), (F.col("size") * 4).cast("int")).alias("ids"))
    full = pieces.where(F.col("length") == window).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "doc_tokens",
        (F.col("number") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids")
    return full.union(cut)


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens went, with a checksum of each piece."""
    return packed(read(spark, data_dir, "documents"), vocabulary_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
