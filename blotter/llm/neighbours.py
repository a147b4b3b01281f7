"""Vectors with the largest inner product, by multiprobe p-stable hashing.

Vectors are lifted to the unit sphere so that a larger inner product is a smaller distance.
Each table cuts the sphere into buckets by Gaussian projections. The difference of a query and
its neighbour at distance r projects to a normal value of deviation r, which gives the chance
that the neighbour lies in a bucket. A query visits buckets from the likeliest on until the
chances add up to its target, and compares exactly with all members.

Buckets are compared in blocks: members and queries of a bucket are both split into parts of
bounded size, and each pair of parts returns only the best ``k`` of every query. The more blocks
a query visits, the more of these are far from its nearest, so a sample of the vectors first
tells each query a product that more than ``k`` vectors should reach, and blocks return only
what reaches it. Queries that are left with fewer than ``k`` vectors are compared with all there
are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.storage import read, stored

TABLES, FOUND = 2, 0.97
BUCKET, PART = 2_000, 4_000
#: Queries that the distance of the k-th neighbour is measured on.
MEASURED = 64
#: The sample that bounds products: this share of the vectors, up to so many components in all.
SHARE, SAMPLED = 0.25, 1_500_000
_AT_ONCE = 200
_WIDTH, _CELLS = 0.7, 4


@dataclass(frozen=True)
class Hashing:
    """``projections`` (tables, functions, dimensions + 1) and ``offsets``; ``longest`` is the
    largest norm and ``reach`` the distance within which neighbours are expected."""

    projections: np.ndarray
    offsets: np.ndarray
    longest: float
    reach: float

    def _values(self, rows: np.ndarray, table: int) -> np.ndarray:
        return rows @ self.projections[table].T + self.offsets[table]

    def buckets(self, rows: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector."""
        scaled = rows / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        cells = np.floor(self._values(np.column_stack((scaled, rest)), table) / _WIDTH).astype(np.int64)
        cells = np.clip(cells + _CELLS // 2, 0, _CELLS - 1)
        return cells @ _CELLS ** np.arange(cells.shape[1])

    def probes(self, query: np.ndarray, table: int, target: float) -> np.ndarray:
        """Buckets in the order of their chances, until those add up to ``target``."""
        unit = np.append(query / np.linalg.norm(query), 0.0)
        edges = (np.arange(1, _CELLS) - _CELLS // 2) * _WIDTH
        buckets, chances = np.zeros(1, dtype=np.int64), np.ones(1)
        values = self._values(unit[None, :], table)[0]
        for k, value in enumerate(values):
            below = [0.0, *(0.5 + 0.5 * math.erf((e - value) / self.reach / math.sqrt(2)) for e in edges), 1.0]
            chances = np.outer(chances, np.diff(below)).ravel()
            buckets = (buckets[:, None] + np.arange(_CELLS) * _CELLS**k).ravel()
            order = np.argsort(-chances, kind="stable")
            enough = target + (1 - target) * (1 - (k + 1) / len(values))  # what is dropped adds up
            last = int(np.searchsorted(np.cumsum(chances[order]), enough)) + 1
            buckets, chances = buckets[order[:last]], chances[order[:last]]
        return buckets


def best(queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` members of the largest inner product for each query, itself left out; equal
    products go by vec_id. Products are summed in one order, so equal vectors have equal ones.
    Where ``queries`` has a column ``least``, smaller products are left out."""
    members = members.sort_values("vec_id")
    ids, table = members["vec_id"].to_numpy(), np.stack(members["vector"].to_list())
    least = queries["least"] if "least" in queries else np.full(len(queries), -np.inf)
    found, scores = [], []
    rough = np.stack(queries["vector"].to_list()) @ table.T
    for query, vector, edge, row in zip(queries["vec_id"], queries["vector"], least, rough, strict=True):
        row[ids == query] = -np.inf
        if len(row) > k:
            edge = max(edge, np.partition(row, -k)[-k])
        near = np.flatnonzero((row >= edge - 1e-9 * max(1.0, abs(edge))) & (row > -np.inf) if edge > -np.inf
                              else row > -np.inf)
        exact = (table[near] * vector).sum(1)
        order = np.argsort(-exact, kind="stable")[:k]
        found.append(ids[near][order])
        scores.append(exact[order])
    return pd.DataFrame({"query_id": np.repeat(queries["vec_id"].to_numpy(), [len(x) for x in found]),
                         "vec_id": np.concatenate(found), "score": np.concatenate(scores)})


def least_products(queries: pd.DataFrame, sample: pd.DataFrame, share: float, k: int) -> np.ndarray:
    """For each query a product that at least ``k`` vectors reach, but for about one query in a
    thousand, judged by a ``sample`` that holds ``share`` of the vectors."""
    expected = k * share  # of the k nearest, in the sample
    place = math.ceil(expected + 3.3 * math.sqrt(expected) + 1)
    if len(sample) <= place:
        return np.full(len(queries), -np.inf)
    ids, table = sample["vec_id"].to_numpy(), np.stack(sample["vector"].to_list())
    least = []
    for low in range(0, len(queries), _AT_ONCE):
        some = queries.iloc[low : low + _AT_ONCE]
        products = np.stack(some["vector"].to_list()) @ table.T
        products[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
        least.append(np.partition(products, -place, axis=1)[:, -place])
    return np.concatenate(least)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the vectors that take part: not NULL or zero, without
    NULL or non-finite components, of the most frequent length."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.exists(value, lambda x: x != 0)).select("vec_id", value.alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes["n"] if sizes else 0))


def _hashing(rows: DataFrame, queries: DataFrame, k: int) -> Hashing | None:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, longest, size = rows.agg(F.count("*"), F.max(norm), F.max(F.size("vector"))).first()
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED).toPandas()
    if not len(sample):
        return None

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield best(sample, batch, k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    last = rows.mapInPandas(compared, "query_id long, vec_id long, score double").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("query_id").agg(F.min("score")).toPandas()
    lengths = {q: float(np.linalg.norm(v)) for q, v in zip(sample["vec_id"], sample["vector"], strict=True)}
    products = [score / lengths[q] / longest for q, score in last.itertuples(index=False)]
    reach = math.sqrt(max(1e-6, 2 - 2 * float(np.quantile(products, 0.25)))) if products else 1.0
    functions = max(1, round(math.log(max(1, count / BUCKET), _CELLS)))
    random = np.random.Generator(np.random.PCG64(11))
    return Hashing(random.standard_normal((TABLES, functions, size + 1)),
                   random.uniform(-_WIDTH / 2, _WIDTH / 2, (TABLES, functions)), float(longest), reach)


def _compared(members: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each block for every query in it: ``probes`` and ``members`` meet where
    table and bucket are equal."""
    place = ["table", "bucket"]
    sizes = members.groupBy(place).count().select(*place, F.ceil(F.col("count") / PART).alias("parts")).join(
        probes.groupBy(place).count().select(*place, F.ceil(F.col("count") / PART).alias("query_parts")), place)
    sizes = stored(sizes, "neighbours_buckets")

    def part(count: str):
        return F.pmod(F.xxhash64("vec_id"), F.col(count))

    def each_part(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    key = [*place, "part", "query_part"]
    left = probes.join(sizes, place).withColumn("query_part", part("query_parts")).withColumn("part", each_part("parts"))
    right = members.join(sizes, place).withColumn("part", part("parts")).withColumn("query_part", each_part("query_parts"))

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return best(some, others, k)

    return left.select(*key, "vec_id", "vector", "least").groupBy(key).cogroup(
        right.select(*key, "vec_id", "vector").groupBy(key)).applyInPandas(compare, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest found to each vector of
    ``queries``, a part of ``vectors``; both need vec_id (unique) and embedding. Vectors that
    ``usable`` leaves out take no part; without any there are no rows."""
    rows = stored(usable(vectors), "neighbours_vectors")
    asked = rows.join(queries.select("vec_id"), "vec_id", "left_semi")
    hashing = _hashing(rows, asked, k)
    if hashing is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    each = 1 - (1 - FOUND) ** (1 / TABLES)
    count, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    share = min(SHARE, SAMPLED / size / count)
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))).toPandas()

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.stack(batch["vector"].to_list())
            for k in range(TABLES):
                yield batch.assign(table=k, bucket=hashing.buckets(table, k))

    def probing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(least=least_products(batch, sample, share, k))
            for table in range(TABLES):
                yield batch.assign(table=table, bucket=[hashing.probes(v, table, each) for v in batch["vector"]])

    columns = "vec_id long, vector array<double>, table int, bucket "
    members = rows.mapInPandas(placed, columns + "long")
    probes = asked.mapInPandas(probing, columns + "array<long>, least double").withColumn("bucket", F.explode("bucket"))
    found = stored(_ranked(_compared(members, probes, k), k), "neighbours_found")
    short = asked.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    short = stored(short, "neighbours_short")
    if short.isEmpty():
        return found
    one = {"table": F.lit(0), "bucket": F.lit(0).cast("long")}
    all_of_them = short.withColumns({**one, "least": F.lit(float("-inf"))})
    rest = _ranked(_compared(rows.withColumns(one), all_of_them, k), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(rest)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
