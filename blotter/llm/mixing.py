"""Mixing documents to target weights of domains, with DataFrame operations only.

Which domain a document belongs to is soft: a naive Bayes classifier, learned from documents
whose domain is known, gives each one a chance for every domain. Projected gradient descent then
finds how often each document should appear, never less than zero times, so that the expected
tokens of every domain match the targets in least squares.

The descent needs only the domain totals of each step. The driver keeps those few numbers, and
every task derives a document's rate from them, so there is no state to lose.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.storage import read, stored

#: Labelled documents that the classifier learns from at most, taken by a hash of their id.
MAX_LABELLED = 20_000
FEATURES = 4096
#: Words after which a longer text does not make its domain more certain.
EVIDENCE = 12
ROUNDS, CLOSE = 60, 1e-4
log = logging.getLogger(__name__)
#: Shares of the corpus that its languages should have.
LANGUAGE_TARGETS = {"en": 0.5, "fr": 0.18, "de": 0.18, "es": 0.14}


def _words(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word, as one of FEATURES numbers."""
    word = F.explode(F.split(F.lower("text"), r"\s+"))
    return docs.select(*keep, word.alias("word")).where("word != ''").select(
        *keep, F.pmod(F.xxhash64("word"), F.lit(FEATURES)).cast("int").alias("feature"))


def word_weights(docs: DataFrame, domains: list[str], limit: int = MAX_LABELLED) -> DataFrame:
    """feature and one logarithmic weight per domain (w0, w1, ...), from docs with a domain."""
    chosen = docs.where(F.col("domain").isin(domains)).select("doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(limit)
    # ``chosen`` has ``limit`` short rows at most.
    counts = _words(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), "domain").groupBy("feature").pivot(
        "domain", domains).count().na.fill(0)
    totals = counts.agg(*[F.sum(F.col(f"`{d}`")).alias(f"t{k}") for k, d in enumerate(domains)]).first()
    every = docs.sparkSession.range(FEATURES).select(F.col("id").cast("int").alias("feature"))
    return every.join(counts, "feature", "left").select("feature", *[
        F.log((F.coalesce(F.col(f"`{d}`"), F.lit(0)) + 0.5) / ((totals[k] or 0) + 0.5 * FEATURES)).alias(f"w{k}")
        for k, d in enumerate(domains)])


def memberships(docs: DataFrame, domains: list[str]) -> DataFrame:
    """doc_id, tokens (words of the text) and chances, one per domain, that add up to 1."""
    # FEATURES rows: small whatever the corpus.
    weighed = _words(docs, "doc_id").join(F.broadcast(word_weights(docs, domains)), "feature").groupBy("doc_id").agg(
        F.count("*").alias("tokens"), *[F.avg(f"w{k}").alias(f"w{k}") for k in range(len(domains))])
    evidence = F.least("tokens", F.lit(EVIDENCE))
    best = F.greatest(*[F.col(f"w{k}") for k in range(len(domains))], F.lit(float("-inf")))
    odds = F.array(*[F.exp((F.col(f"w{k}") - best) * evidence) for k in range(len(domains))])
    return weighed.select("doc_id", "tokens", odds.alias("odds")).select(
        "doc_id", "tokens", F.transform("odds", lambda x: x / F.aggregate("odds", F.lit(0.0), lambda s, y: s + y)
                                        ).alias("chances"))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after these steps, each projected to zero or more."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])

    def moved(rate: Column, step: Column) -> Column:
        along = F.aggregate(F.zip_with("chances", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), rate + along)

    return F.aggregate(moves, F.lit(1.0), moved)


def mixing_rates(docs: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """doc_id, tokens, chances (by domain name, sorted) and rate of every document with words.

    ``docs`` needs doc_id (unique), text and domain, which may be NULL; other columns are
    ignored. ``targets`` gives domains their shares of all tokens; those that no document names
    are left out and the others share what is theirs. NULL and blank texts have no row, nor has
    any document if no domain is left.
    """
    found = {row[0] for row in docs.where(F.col("domain").isin(list(targets))).select("domain").distinct().collect()}
    domains = sorted(found)
    if not domains or not (asked := sum(targets[d] for d in domains)):
        return docs.select("doc_id", F.lit(0).cast("long").alias("tokens"), F.array(F.lit(0.0)).alias("chances"),
                           F.lit(1.0).alias("rate")).limit(0)
    members = stored(memberships(docs, domains), "mixing_memberships")

    def totals(steps: list[list[float]]) -> list[float]:
        weight = _rate(steps) * F.col("tokens")
        row = members.select(weight.alias("weight"), "chances").agg(
            *[F.sum(F.col("weight") * F.col("chances")[k]) for k in range(len(domains))]).first()
        return [value or 0.0 for value in row]

    steps: list[list[float]] = []
    start = now = totals(steps)
    goal = [sum(start) * targets[d] / asked for d in domains]
    while len(steps) < ROUNDS and max(abs(g - n) for g, n in zip(goal, now, strict=True)) > CLOSE * sum(start):
        # Dividing by a domain's own tokens keeps every step within the stable length.
        steps.append([(g - n) / s if s else 0.0 for g, n, s in zip(goal, now, start, strict=True)])
        now = totals(steps)
    if max(abs(g - n) for g, n in zip(goal, now, strict=True)) > CLOSE * sum(start):
        log.warning("targets not reached after %d rounds; shares are now %s", ROUNDS,
                    {d: round(n / sum(now), 4) for d, n in zip(domains, now, strict=True)})
    return members.withColumn("rate", _rate(steps))


def mixed(docs: DataFrame, targets: Mapping[str, float], domain: str = "lang") -> DataFrame:
    """``docs`` with documents of wanted domains repeated. Columns as they came.

    The domain that needs the fewest repeats, of those with a target above 0, appears once, and
    the others as much more often as their targets ask, so copies are bounded by how far targets
    and present shares lie apart; a hash of the id settles fractions. A document whose likeliest
    domain has a target above 0 stays at least once. One of a domain with target 0 goes, unless
    its rate says otherwise. Documents without words stay as they are.
    """
    rates = stored(mixing_rates(docs.withColumn("domain", F.col(domain)), targets), "mixing_rates")
    size = rates.agg(F.max(F.size("chances"))).first()[0]
    if size is None:
        return docs
    found = docs.where(F.col(domain).isin(list(targets))).select(domain).distinct().collect()
    wanted = [targets[name] > 0 for name in sorted(row[0] for row in found)]
    sums = rates.agg(*[F.sum(F.col("tokens") * F.col("chances")[k] * weight)
                       for k in range(size) for weight in (F.col("rate"), F.lit(1.0))]).first()
    once = min(sums[2 * k] / sums[2 * k + 1] for k in range(size) if wanted[k] and sums[2 * k])
    likeliest = F.array_position("chances", F.array_max("chances"))
    least = F.element_at(F.array(*[F.lit(int(w)) for w in wanted]), likeliest.cast("int"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    times = rates.select(F.col("doc_id").alias("__doc_id"), F.greatest(
        least, F.floor(F.col("rate") / once + draw)).cast("int").alias("__times"))
    repeated = docs.join(times, docs["doc_id"] == F.col("__doc_id"), "left").withColumn(
        "__copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("__times", F.lit(1)))))
    return repeated.select(*docs.columns)


def language_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should appear for languages to have their target shares."""
    docs = read(spark, data_dir, "documents")
    return mixing_rates(docs.withColumn("domain", F.col("lang")), LANGUAGE_TARGETS)
