"""Near-duplicate documents by fast similarity sketching.

Two documents are linked when their sets of word shingles have a Jaccard similarity of at
least ``percent`` hundredths. Sketches only propose pairs; every link is confirmed on the full
sets.

1. Each document's shingles are thrown into the coordinates of a sketch, round after round:
   in the first rounds a hash picks the coordinate, later each round serves one coordinate, so
   all of them fill. A coordinate keeps the smallest (round, value) it has seen.
2. Documents with equal sets are represented by the smallest id. Representatives that agree in
   all coordinates of a band share a bucket.
3. Every member of a bucket is compared with the bucket's smallest member. Links make groups.
4. Buckets that still hold several groups are compared member by member, in blocks of bounded
   size, leaving out pairs that links already connect.

No step lists all pairs of a bucket, and none caps one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.hashing import MULTIPLIER, shingles, stir
from blotter.llm.storage import read, stored
from blotter.operators.graph import connected_components

#: A pair of similarity 0.8 shares none of 42 bands of 6 coordinates once in 350,000 times.
COORDINATES, BANDS, ROWS = 256, 42, 6
SHINGLE_WORDS, PERCENT = 5, 80
_BLOCK = 256
_VALUE_BITS, _ROUND_BITS = np.uint64(47), np.uint64(9)


def sketch(elements: np.ndarray) -> np.ndarray:
    """``COORDINATES`` values from distinct 64-bit ``elements`` (one at least). Rounds are
    worked off in blocks: a later round never changes a filled coordinate."""
    found = np.empty(0, dtype=np.uint64)
    first, at_once = 0, -(-8 * COORDINATES // len(elements))
    while True:
        rounds = np.arange(first, min(2 * COORDINATES, first + at_once), dtype=np.uint64)[:, None]
        hashes = stir(elements[None, :] ^ stir((rounds + np.uint64(1)) * MULTIPLIER))
        place = np.where(rounds < COORDINATES, hashes >> np.uint64(56), rounds - np.uint64(COORDINATES))
        value = (hashes & np.uint64(2**56 - 1)) >> np.uint64(9)
        keys = (place << np.uint64(56)) | (rounds << _VALUE_BITS) | value
        keys = np.sort(np.concatenate((found, keys.ravel())))
        lead = keys >> np.uint64(56)
        found = keys[np.concatenate(([True], lead[1:] != lead[:-1]))]
        if len(found) == COORDINATES:
            return found
        first += at_once


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One bucket key for each band; keys of different bands never mean the same bucket."""
    table = coordinates[: BANDS * ROWS].reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * MULTIPLIER
    for column in range(ROWS):
        keys = stir(keys * MULTIPLIER + table[:, column])
    return keys.view(np.int64)


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal sets have equal keys) and the band keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bands": [band_keys(sketch(s)) if len(s) else [] for s in sets],
            })

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (sorted 64-bit hashes) of the documents named in ``ids``."""

    @F.pandas_udf("binary")
    def full(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, words).tobytes() for text in texts], dtype=object)

    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select(
        "doc_id", full("text").alias("shingles"))


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted distinct hashes."""
    small, large = sorted((len(left), len(right)))
    if 100 * small < percent * large:
        return False
    both = np.sort(np.concatenate((left, right)))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (small + large - shared)


def _confirmed(percent: int) -> Column:
    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([alike(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
                          for a, b in zip(left, right, strict=True)], dtype=bool)

    return check("left_set", "right_set")


def _links_within(percent: int):
    """Links between members of a block of rows (doc_id, part, label, shingles) that no other
    link connects: between its two parts or, if it has one, inside it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                rows = sorted(members, key=lambda m: m["doc_id"])
                group = {m["label"]: m["label"] for m in rows}

                def root(label: int, group: dict[int, int] = group) -> int:
                    while group[label] != label:
                        group[label] = label = group[group[label]]
                    return label

                sets = [np.frombuffer(m["shingles"], np.uint64) for m in rows]
                split = len({m["part"] for m in rows}) > 1
                for i, a in enumerate(rows):
                    for j in range(i):
                        b = rows[j]
                        if split and a["part"] == b["part"] or root(a["label"]) == root(b["label"]):
                            continue
                        if alike(sets[i], sets[j], percent):
                            group[root(a["label"])] = root(b["label"])
                            found.append((a["doc_id"], b["doc_id"]))
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id that links lead
    to, its own included) and kept (whether that is its own).

    ``docs`` needs doc_id (unique) and text; other columns are ignored. Words are runs of
    non-blanks with A-Z in lower case. NULL texts and texts without words have an empty set and
    no links; a text of fewer than ``words`` words is one shingle. An empty table gives none.
    """
    sketched = stored(_sketched(docs, words), "near_dedup_sketches")
    # Only sets that occur again are joined, from a stored table: a small one is broadcast, and a
    # set that fills a third of a large one can be split over several tasks.
    again = stored(sketched.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("times")).where("times > 1").drop("times"), "near_dedup_equal")
    named = sketched.join(again, "set_key", "left").withColumn("rep", F.coalesce("rep", "doc_id"))
    members = stored(named.select("doc_id", "n_shingles", "rep"), "near_dedup_members")
    buckets = named.where("doc_id = rep").select(F.explode("bands").alias("bucket"), "doc_id")
    sizes = stored(buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("size")).where("size > 1"), "near_dedup_sizes")
    shared = stored(buckets.join(sizes, "bucket"), "near_dedup_buckets")

    candidates = shared.select(F.explode(F.array("doc_id", "hub")).alias("doc_id")).distinct()
    sets = stored(_shingle_sets(docs, candidates, words), "near_dedup_sets")
    left = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("right_set"))
    links = stored(
        shared.where("doc_id != hub").select(F.col("hub").alias("src"), F.col("doc_id").alias("dst")).distinct()
        .join(left, "src").join(right, "dst").where(_confirmed(percent)).select("src", "dst"), "near_dedup_links")
    labels = connected_components(links)

    # A bucket of two is settled by its one comparison, a bucket within one group needs none.
    labelled = shared.where("size > 2").join(labels.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select(
        "bucket", "size", "doc_id", F.coalesce("component", "doc_id").alias("label"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    blocks = F.ceil(F.col("size") / _BLOCK).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    open_rows = stored(
        labelled.join(mixed, "bucket", "left_semi").withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                "doc_id", "part", "label"), "near_dedup_open")
    if not open_rows.isEmpty():
        within = (open_rows.join(sets, "doc_id").groupBy("bucket", "low", "high")
                  .agg(F.collect_list(F.struct("doc_id", "part", "label", "shingles")).alias("members"))
                  .select("members").mapInPandas(_links_within(percent), "src long, dst long"))
        more = stored(within.distinct(), "near_dedup_links")
        if not more.isEmpty():
            labels = connected_components(links.union(more))
    component = F.coalesce("component", "rep")
    return members.join(labels.withColumnRenamed("vertex", "rep"), "rep", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_first(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without those that a smaller id represents; columns as they came. Documents
    without an id take no part and stay."""
    again = near_duplicates(docs.where("doc_id is not null"), words, percent).where("not kept").select("doc_id")
    return docs.join(again, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), words=4)
