"""Removal of long passages that occur more than once, by hashing ranges around anchors.

A byte goes if any string of ``length`` bytes that covers it starts at a second place too, in
the same document or another. Documents are UTF-8 bytes and no match crosses their ends.

This takes the place of prefix doubling, which ranks the strings that start at each position by
sorting pairs of ranks, and would move the corpus a dozen times if done for every byte. Here nothing
is sorted or ranked: hashes are grouped, for ranges of positions that the text itself lays out.

1. Anchors are the places where a hash of the next bytes is the smallest in some string of
   ``length`` bytes. Equal strings have equal anchors, so the ranges of starting positions around
   an anchor line up wherever a passage recurs.
2. For each range two names are compared across the corpus: that of its core, the bytes that all
   strings starting in the range share, and that of its hull, all bytes they cover. A unique core
   ends the search, and so does a repeated hull: the whole range is repeated.
3. Ranges in between are divided. Their cores grow from about half of ``length`` to the full
   length, where a range is one position and the answer exact to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.hashing import BYTES, MULTIPLIER, stir
from blotter.llm.storage import discard, read, stored

LENGTH = 400
#: Bytes in the hash that chooses anchors, the least ``length``, and the positions per range
#: after each division.
GRAM, SHORTEST, WIDTHS = 17, 64, (24, 1)
_CHUNK = 1 << 19
_ITEM = "doc_id long, size int, place int, shift int, width int, core long, hull long, wanted boolean"


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = int(MULTIPLIER)
    out = []
    for factor in (base, pow(base, -1, 2**64)):
        values = np.full(count, factor, dtype=np.uint64)
        values[0] = 1
        out.append(np.multiply.accumulate(values))
    return out[0], out[1]


class _Texts:
    """Several texts end to end, with the hash of any string in them at hand."""

    def __init__(self, texts: list[bytes]):
        self.raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.ends = np.cumsum([len(text) for text in texts])
        self.starts = np.concatenate(([0], self.ends[:-1]))
        powers, self.inverse = _powers(1 << len(self.raw).bit_length())
        self.sums = np.zeros(len(self.raw) + 1, dtype=np.uint64)
        np.cumsum(BYTES[self.raw] * powers[: len(self.raw)], out=self.sums[1:])

    def hashes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (self.sums[high] - self.sums[low]) * self.inverse[low]


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = pick(values[:-step], values[step:]), have + step
    return values


def _anchored(texts: _Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors and how far before them a range of strings starts that they were chosen in. The
    strings around an anchor start in two ranges of equal width."""
    width = (length - GRAM + 1) // 2
    count = len(texts.raw) - GRAM + 1
    grams = (texts.sums[GRAM:] - texts.sums[:-GRAM]) * texts.inverse[:count]
    order = (stir(grams) >> np.uint64(32)).astype(np.uint32)
    around = np.zeros(count + 4 * width, dtype=np.uint32)
    least = around[2 * width - 1 :][: len(texts.raw) - length + 1]
    least[:] = _extreme(order, 2 * width, np.minimum)
    for end in texts.ends[:-1]:
        least[max(0, end - length + 1) : end] = 0
    most = _extreme(around, width, np.maximum)
    near, far = np.flatnonzero(most[width:][:count] == order), np.flatnonzero(most[:count] == order)
    return np.concatenate((near, far)), np.repeat([width - 1, 2 * width - 1], [len(near), len(far)])


def _named(texts: _Texts, doc_ids: np.ndarray, which: np.ndarray, place: np.ndarray, shift: np.ndarray,
           width: np.ndarray, length: int, missing: np.ndarray | None = None) -> pa.RecordBatch:
    """Names of core and hull for ranges of ``width`` strings that start ``shift`` before an
    anchor. What the ends of a text cut off a hull is part of its name, and so is the shift: one
    string seen from two anchors isn't two strings. A range is wanted if not all of its hull is
    known to be repeated; ``missing`` counts the bytes before each place that aren't."""
    start, end = texts.starts[which], texts.ends[which]
    first = place - shift
    last = first + width - 1
    inside = np.maximum(first, start) <= np.minimum(last, end - length)
    which, place, shift, width, start, end, first, last = (
        x[inside] for x in (which, place, shift, width, start, end, first, last))
    low, high = np.maximum(first, start), np.minimum(last + length, end)
    cut = ((low - first) << 42) + ((last + length - high) << 21)
    core = stir(texts.hashes(last, first + length) + stir(shift.astype(np.uint64)))
    hull = stir(texts.hashes(low, high) + stir((cut + shift).astype(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids[which]), *(pa.array(x.astype(np.int32)) for x in (end - start, place - start, shift, width)),
         pa.array(core.view(np.int64)), pa.array(hull.view(np.int64)),
         pa.array(np.ones(len(low), bool) if missing is None else missing[high] > missing[low])],
        ["doc_id", "size", "place", "shift", "width", "core", "hull", "wanted"])


def _chunks(sizes: list[int]) -> Iterator[slice]:
    """Runs of texts with about _CHUNK bytes together."""
    low = total = 0
    for k, size in enumerate(sizes):
        total += size
        if total >= _CHUNK or k == len(sizes) - 1:
            yield slice(low, k + 1)
            low, total = k + 1, 0


def _first_ranges(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, every = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text"].to_pylist()
            for part in _chunks([len(text) for text in every]):
                texts = _Texts(every[part])
                place, shift = _anchored(texts, length)
                yield _named(texts, doc_ids[part], np.searchsorted(texts.ends, place, "right"), place, shift,
                             np.full(len(place), (length - GRAM + 1) // 2), length)

    return run


def _divided(length: int, step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, every = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text"].to_pylist()
            counts, ranges = batch["ranges"].value_lengths().to_numpy(), batch["ranges"].flatten()
            columns = [ranges.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(5)]
            edges = np.concatenate(([0], np.cumsum(counts)))
            for part in _chunks([len(text) + 64 * int(n) for text, n in zip(every, counts, strict=True)]):
                texts = _Texts(every[part])
                which = np.repeat(np.arange(part.stop - part.start), counts[part])
                place, shift, width, done, still = (x[edges[part.start] : edges[part.stop]] for x in columns)
                place = place + texts.starts[which]
                low = np.maximum(place - shift, texts.starts[which])[done == 1]
                high = np.minimum(place - shift + width - 1 + length, texts.ends[which])[done == 1]
                size = len(texts.raw) + 1
                known = np.cumsum(np.bincount(low, minlength=size) - np.bincount(high, minlength=size))
                missing = np.concatenate(([0], np.cumsum(known[:-1] == 0)))
                which, place, shift, width = (x[still == 1] for x in (which, place, shift, width))
                times = -(-width // step)
                moved = (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)) * step
                yield _named(texts, doc_ids[part], np.repeat(which, times), np.repeat(place, times),
                             np.repeat(shift, times) - moved,
                             np.minimum(step, np.repeat(width, times) - moved), length, missing)

    return run


_RANGE = ["doc_id", "size", "place", "shift", "width"]


def _settled(ranges: DataFrame) -> DataFrame:
    return ranges.select(*_RANGE, F.lit(True).alias("done"), F.lit(False).alias("open"))


def _repeated_cores(ranges: DataFrame, *more: Column) -> DataFrame:
    """Cores that occur more than once and in some wanted range. They are counted inside each task
    first, and stored: a join with a stored table can be broadcast when that is small, or split a
    frequent core over several tasks."""
    return stored(ranges.groupBy("core").agg(F.count("*").alias("times"), F.max("wanted").alias("wanted"), *more).where(
        "times > 1 and wanted").drop("times", "wanted"), "suffix_dedup_cores")


def _compared(ranges: DataFrame) -> DataFrame:
    """Ranges with a repeated core: ``done`` if the hull is repeated too, ``open`` if the core
    also stands in another hull. Of equal hulls only one range stays open, for the others to be
    compared with.

    A passage stands in the same surroundings nearly everywhere it was copied to. So each core
    names one of its ranges, picked by a hash, and all others with that range's hull are settled
    by the join on cores. Only those in rarer surroundings are joined by hull.
    """
    pick = F.xxhash64("doc_id", "place")
    cores = _repeated_cores(ranges, (F.min("hull") < F.max("hull")).alias("mixed"),
                            *[F.min_by(c, pick).alias(f"usual_{c}") for c in ("hull", "doc_id", "place")])
    usual = F.col("hull") == F.col("usual_hull")
    picked = usual & (F.col("doc_id") == F.col("usual_doc_id")) & (F.col("place") == F.col("usual_place"))
    twice = stored(ranges.join(cores, "core").select("*", usual.alias("usual"), picked.alias("picked")),
                   "suffix_dedup_repeated")
    here = F.struct((~F.col("picked")).alias("later"), "doc_id", "place", "size", "shift", "width")
    hulls = stored(twice.where("mixed").groupBy("hull").agg(F.count("*").alias("times"), F.min(here).alias("first")),
                   "suffix_dedup_hulls")
    again = hulls.where("times > 1").select("hull", F.col("first.doc_id").alias("first_id"),
                                            F.col("first.place").alias("first_place"))
    others = twice.where("mixed and not usual").join(again, "hull").where("doc_id != first_id or place != first_place")
    settled = [_settled(df) for df in (twice.where("not mixed or (usual and not picked)"), others)]
    judged = stored(reduce(DataFrame.union, settled).union(
        hulls.select(*[F.col(f"first.{c}") for c in _RANGE], (F.col("times") > 1).alias("done"),
                     F.lit(True).alias("open"))), "suffix_dedup_judged")
    discard(cores, twice, hulls)
    return judged


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id and spans, the byte ranges [low, high) to remove, in order and apart, of each
    document that has any.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. NULL and texts shorter
    than ``length`` bytes have none, and documents without an id take no part. ``length`` must be even and ``SHORTEST`` at least.
    """
    if length < SHORTEST or length % 2:
        raise ValueError(f"length must be even and at least {SHORTEST}")
    docs = docs.where("doc_id is not null").select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.octet_length("text").alias("size")).where(
        F.col("size") >= length)
    ranges = stored(docs.mapInArrow(_first_ranges(length), _ITEM), "suffix_dedup_ranges")
    found = [_compared(ranges)]
    discard(ranges)
    for step in WIDTHS:
        known = reduce(DataFrame.union, [*(f.withColumn("open", F.lit(False)) for f in found[:-1]), found[-1]])
        known = known.groupBy("doc_id", "size").agg(
            F.collect_list(F.struct("place", "shift", "width", "done", "open")).alias("ranges"),
            F.max("open").alias("open")).where("open").select("doc_id", "size", "ranges")
        ranges = docs.join(known, ["doc_id", "size"]).mapInArrow(_divided(length, step), _ITEM)
        if step > 1:
            ranges = stored(ranges, "suffix_dedup_ranges")
            found.append(_compared(ranges))
        else:  # one string each: core and hull are the same
            ranges = stored(ranges.drop("hull"), "suffix_dedup_strings")
            cores = _repeated_cores(ranges)
            found.append(stored(_settled(ranges.where("wanted").join(cores, "core")), "suffix_dedup_judged"))
            discard(cores)
        discard(ranges)

    @F.pandas_udf("array<struct<low:int,high:int>>")
    def merged(lows: pd.Series, highs: pd.Series) -> pd.Series:
        out = []
        for low, high in zip(lows, highs, strict=True):
            order = np.argsort(low, kind="stable")
            low, reach = low[order], np.maximum.accumulate(high[order])
            new = np.flatnonzero(np.concatenate(([True], low[1:] > reach[:-1])))
            ends = reach[np.concatenate((new[1:], [len(low)])) - 1]
            out.append([{"low": int(a), "high": int(b)} for a, b in zip(low[new], ends, strict=True)])
        return pd.Series(out, dtype=object)

    first = F.col("place") - F.col("shift")
    spans = stored(reduce(DataFrame.union, found).where("done").select(
        "doc_id", F.greatest(first, F.lit(0)).alias("low"),
        F.least(first + F.col("width") - 1 + length, "size").alias("high")).groupBy("doc_id").agg(
        F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs")).select(
        "doc_id", merged("lows", "highs").alias("spans")), "suffix_dedup_spans")
    discard(*found)
    return spans


def _kept(text: str | None, spans) -> bytes:
    raw = (text or "").encode("utf-8", "surrogatepass")
    if spans is None or not len(spans):
        return raw
    edges = [0, *(edge for s in spans for edge in (s["low"], s["high"])), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and, where there is such a column,
    ``n_chars`` brought up to date; other columns as they came. Texts without repeats stay as
    they are, NULL included; characters that a cut divides are left out."""

    @F.pandas_udf("string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_kept(t, s).decode("utf-8", "ignore") for t, s in zip(texts, spans, strict=True)],
                         dtype=object)

    spans = repeated_spans(docs, length).select(F.col("doc_id").alias("__doc_id"), F.col("spans").alias("__spans"))
    joined = docs.join(spans, docs["doc_id"] == F.col("__doc_id"), "left")
    cut = joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(
        rest("text", "__spans")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice: sizes, the hash
    of the bytes that stay, and these as ``text``, as ``remove_repeats`` gives it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    spans = repeated_spans(docs)

    @F.pandas_udf("raw binary, text string")
    def rest(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        raw = [_kept(t, s) for t, s in zip(texts, cuts, strict=True)]
        return pd.DataFrame({"raw": raw, "text": [r.decode("utf-8", "ignore") for r in raw]}, dtype=object)

    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    whole = F.coalesce("text", F.lit("")).cast("binary")
    left, uncut = rest("text", "spans"), F.col("spans").isNull()
    return docs.join(spans, "doc_id", "left").select(
        "doc_id", F.length(whole).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(F.when(uncut, whole).otherwise(left["raw"]), 256).alias("kept_sha256"),
        F.when(uncut, F.col("text")).otherwise(left["text"]).alias("text"))
