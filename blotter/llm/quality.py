"""Quality scores from pairwise preferences (Bradley-Terry).

A document's strength is linear in features of its text. The weights maximise the likelihood
that, in pairs of one good and one poor labelled document, the good one wins: a logistic loss
on the difference of their features. A quantile of the labelled strengths then becomes the
cut between good and poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.storage import read

#: Labelled documents that a model is fitted on at most, taken in the order of a hash of
#: their id, and the score from which a document counts as good.
MAX_LABELLED = 20_000
ACCEPTED = 0.3
_PAIRS_PER_DOCUMENT = 8

# Byte classes: 0 other, 1 a-z, 2 A-Z, 3 digit, 4 blank, 5 line break, 6 comma or full stop,
# 7 part of a non-ASCII character, 8 sentence and quotation marks, 9 remaining ASCII marks.
_CLASS = np.zeros(256, dtype=np.intp)
_CLASS[33:127] = 9
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 7
_CLASS[[32, 9]], _CLASS[[10, 13]], _CLASS[[44, 46]] = 4, 5, 6
_CLASS[[ord(c) for c in "'\"-:;?()"]] = 8
WIDTH = 31


def features(text: str | None) -> np.ndarray:
    """Shares of character classes, repetition of words and lines, word length and size.
    NULL counts as an empty text."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    shares = np.bincount(_CLASS[raw], minlength=10) / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    count = len(words)
    letters = shares[1] + shares[2] + shares[7]
    values = np.array([
        *np.sqrt(shares),
        len(set(words)) / max(1, count) ** 0.9,
        sum(map(str.__eq__, words, words[1:])) / max(1, count),
        len(set(lines)) / len(lines),
        min(30.0, len(text) / max(1, count)) / 10,
        shares[2] / max(1e-9, letters),
    ])
    return np.concatenate((values, values**2, [float(count == 0)]))


@dataclass(frozen=True)
class QualityModel:
    """Strength = ``weights`` . (features - ``centre``) / ``scale``; ``cut`` is the strength
    that separates good from poor and ``slope`` turns distances from it into log-odds."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def scores(self, table: np.ndarray) -> np.ndarray:
        strength = (table - self.centre) / self.scale @ self.weights
        odds = self.slope * (strength - self.cut) + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit(table: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fits the weights on feature rows and their labels. With only one kind of label there
    are no pairs: every document then scores above the cut."""
    width = table.shape[1] if table.ndim == 2 and len(table) else WIDTH
    if not good.any() or good.all():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0, 1.0)
    centre, scale = table.mean(0), table.std(0) + 1e-3
    rows = (table - centre) / scale
    random = np.random.Generator(np.random.PCG64(7))
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    pairs = _PAIRS_PER_DOCUMENT * max(len(best), len(worst))
    wins = rows[random.choice(best, pairs)] - rows[random.choice(worst, pairs)]
    weights, ridge = np.zeros(width), 1e-3
    for _ in range(25):  # Newton's method on the mean logistic loss of the differences
        chance = _sigmoid(wins @ weights)
        slope = wins.T @ (chance - 1) / pairs + ridge * weights
        bend = (wins * (chance * (1 - chance))[:, None]).T @ wins / pairs + ridge * np.eye(width)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    strength = rows @ weights
    return QualityModel(centre, scale, weights, _cut(strength, good), 1.0)


def _cut(strength: np.ndarray, good: np.ndarray) -> float:
    """The quantile of the strengths that misplaces the fewest labelled documents; halfway
    between its neighbours."""
    order = np.argsort(strength, kind="stable")
    s, g = strength[order], good[order]
    wrong = np.concatenate(([0], np.cumsum(g))) + np.concatenate((np.cumsum(~g[::-1])[::-1], [0]))
    k = int(np.argmin(wrong))
    low, high = s[max(0, k - 1)], s[min(len(s) - 1, k)]
    return float((low + high) / 2)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Texts and labels of at most ``limit`` labelled documents. The ids are few by
    construction, so the documents are filtered where they are read."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> QualityModel:
    """A model from ``labels`` (doc_id, quality: 1 good, 0 poor) of ``docs`` (doc_id, text)."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["quality"] == 1,
                                "row": [features(t).tolist() for t in batch["text"]]})

    rows = (labelled_sample(docs, labels, limit)
            .mapInPandas(measured, "good boolean, row array<double>").toPandas())
    if not len(rows):
        return fit(np.empty((0, WIDTH)), np.empty(0, dtype=bool))
    order = np.lexsort(np.stack(rows["row"].to_list()).T)  # the same model however rows arrive
    return fit(np.stack(rows["row"].to_list())[order], rows["good"].to_numpy(dtype=bool)[order])


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Score of a text column, 0 to 1; from ``ACCEPTED`` on a document counts as good."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype="float64")
        return pd.Series(model.scores(np.stack([features(t) for t in texts])))

    return score(F.col(text))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches ``ACCEPTED``, all columns as they came."""
    return docs.where(quality_score(train(docs, labels)) >= ACCEPTED)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document by a model that never sees the labels of the held-out fifth
    (ids whose checksum is divisible by five)."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))
