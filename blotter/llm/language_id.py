"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of three characters. All models share sorted
arrays of packed characters, so a text is scored by binary search: one search for the trigrams
that some language knows, two more for the rest. The language with the lowest cross-entropy per
character wins. A text that fits even its best language worse than nearly all texts of that
language did is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.storage import read

#: Documents that each language's model learns from, about; a hash of their id picks them.
PER_LANGUAGE = 3000
#: Share of a language's own texts that the acceptance limit may turn away.
REJECTED = 0.001
UNKNOWN = "und"
_SURE_AFTER = 40  # characters: longer texts do not make the score more certain
_BITS = np.uint64(21)
_AT_ONCE = 1_000_000


def packed_trigrams(text: str | None) -> np.ndarray:
    """Every three neighbouring characters of the lower-case text, framed by blanks, as one
    number of 63 bits each."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    codes = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    return (((codes[:-2] << _BITS) | codes[1:-1]) << _BITS) | codes[2:]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


@dataclass(frozen=True)
class LanguageModels:
    """Per language (column): log-probabilities of known trigrams, probabilities of known
    pairs' last character, of unknown ones, and the weight that a known context leaves for
    shorter ones."""

    languages: list[str]
    trigrams: np.ndarray
    trigram_logs: np.ndarray
    pairs: np.ndarray
    pair_chances: np.ndarray
    pair_backoff: np.ndarray
    singles: np.ndarray
    single_chances: np.ndarray
    unseen: np.ndarray
    limits: np.ndarray

    def _shorter(self, last: np.ndarray) -> np.ndarray:
        """Chance of the last character of pairs given the one before, for any pair."""
        place, known = _find(self.pairs, last)
        chances = self.pair_chances[place]
        odd = np.flatnonzero(~known)
        if len(odd):
            single, seen = _find(self.singles, last[odd] & np.uint64(2**21 - 1))
            chances[odd] = np.where(seen[:, None], self.single_chances[single], self.unseen)
        return chances

    def logs(self, grams: np.ndarray) -> np.ndarray:
        place, known = _find(self.trigrams, grams)
        out = self.trigram_logs[place]
        odd = np.flatnonzero(~known)
        if len(odd):
            before, seen = _find(self.pairs, grams[odd] >> _BITS)
            weight = np.where(seen[:, None], self.pair_backoff[before], 1.0)
            out[odd] = np.log(weight * self._shorter(grams[odd] & np.uint64(2**42 - 1)))
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in every language, and the characters, of each text."""
        totals, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for k, text in enumerate(texts):
            grams = packed_trigrams(text)
            counts[k] = len(grams)
            for start in range(0, len(grams), _AT_ONCE):
                totals[k] -= self.logs(grams[start : start + _AT_ONCE]).sum(0)
        return totals / np.maximum(1, counts)[:, None], counts


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of each column of values."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.stack([np.bincount(place, column, len(distinct)) for column in values.T], axis=1)


def kneser_ney(languages: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from distinct sorted trigrams and their counts (row) in each language (column)."""
    low, high = np.uint64(2**21 - 1), np.uint64(2**42 - 1)
    seen = (counts > 0).astype(float)

    def discount(values: np.ndarray) -> np.ndarray:
        once, twice = (values == 1).sum(0), (values == 2).sum(0)
        return np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.9)

    # Shorter contexts use in how many different contexts a character was seen.
    pairs, pair_counts = _sums(grams & high, seen)
    singles, single_counts = _sums(pairs & low, (pair_counts > 0).astype(float))
    letters = len(singles) + 1
    spread = single_counts.sum(0)
    loss = discount(single_counts)
    rest = (loss * (single_counts > 0).sum(0) + 1) / (spread + 1)
    single_chances = np.maximum(0, single_counts - loss) / (spread + 1) + rest / letters
    unseen = rest / letters

    middles, middle_totals = _sums(pairs >> _BITS, pair_counts)
    _, middle_kinds = _sums(pairs >> _BITS, (pair_counts > 0).astype(float))
    place, loss = np.searchsorted(middles, pairs >> _BITS), discount(pair_counts)
    total = middle_totals[place]
    shorter = single_chances[np.searchsorted(singles, pairs & low)]
    pair_chances = np.where(total > 0, (np.maximum(0, pair_counts - loss) + loss * middle_kinds[place] * shorter)
                            / np.maximum(1, total), shorter)

    contexts, context_totals = _sums(grams >> _BITS, counts)
    _, context_kinds = _sums(grams >> _BITS, seen)
    loss = discount(counts)
    backoff = np.where(context_totals > 0, loss * context_kinds / np.maximum(1, context_totals), 1.0)
    place = np.searchsorted(contexts, grams >> _BITS)
    total = context_totals[place]
    chances = np.maximum(0, counts - loss) / np.maximum(1, total) + backoff[place] * pair_chances[
        np.searchsorted(pairs, grams & high)]
    found, known = _find(contexts, pairs)
    return LanguageModels(languages, grams, np.log(chances).astype(np.float32), pairs, pair_chances,
                          np.where(known[:, None], backoff[found], 1.0), singles, single_chances, unseen,
                          np.full(len(languages), np.inf))


def _sample(docs: DataFrame, per_language: int) -> DataFrame:
    sizes = docs.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return docs.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < per_language).drop("count")


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModels | None:
    """Models from docs (doc_id, text, lang) with a language; None if there are none."""
    sample = _sample(docs.where("lang IS NOT NULL AND text != ''").select("doc_id", "text", "lang"), per_language)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, rows in batch.groupby("lang"):
                grams, times = np.unique(np.concatenate([packed_trigrams(t) for t in rows["text"]]), return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64), "times": times})

    table = sample.mapInPandas(counted, "lang string, gram long, times long").groupBy("lang", "gram").agg(
        F.sum("times").alias("times")).toPandas()
    if not len(table):
        return None
    languages = sorted(table["lang"].unique())
    grams, place = np.unique(table["gram"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[place, np.searchsorted(languages, table["lang"].to_numpy(dtype=str))] = table["times"]
    models = kneser_ney(languages, grams, counts)
    return _calibrated(models, sample)


def _calibrated(models: LanguageModels, sample: DataFrame) -> LanguageModels:
    """Sets each language's limit to the cross-entropy that all but REJECTED of its texts keep."""
    limits = dict(sample.select("lang", _scored(models)(F.col("text"))["entropy"].alias("entropy")).groupBy("lang").agg(
        F.percentile_approx("entropy", 1 - REJECTED)).collect())
    return LanguageModels(**{**vars(models), "limits": np.array([limits[name] for name in models.languages])})


def _scored(models: LanguageModels):
    shared = {name: value for name, value in vars(models).items()}

    @F.pandas_udf("lang string, score double, entropy double, accepted boolean")
    def apply(texts: pd.Series) -> pd.DataFrame:
        known = LanguageModels(**shared)
        entropies, counts = known.entropies(list(texts))
        best = entropies.argmin(1)
        lowest = entropies.min(1)
        weight = np.minimum(counts, _SURE_AFTER)[:, None]
        score = 1 / np.exp((lowest[:, None] - entropies) * weight).sum(1)
        return pd.DataFrame({"lang": np.array(known.languages, dtype=object)[best], "score": score,
                             "entropy": lowest, "accepted": lowest <= known.limits[best]})

    return apply


def language(models: LanguageModels | None, text: Column) -> Column:
    """(lang, score, entropy, accepted) of a text column. NULL, texts without a letter and any
    text where no language was learned are ``UNKNOWN`` with score 0 and not accepted."""
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("entropy"),
                    F.lit(False).alias("accepted"))
    if models is None:
        return none
    return F.when(text.rlike(r"\p{L}"), _scored(models)(text)).otherwise(none)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of those that name theirs."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language(train(docs.where(~held_out)), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
