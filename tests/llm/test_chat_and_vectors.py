"""Chat formatting as a round trip, and nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from blotter.llm import chat, neighbours

# Made-up turns whose texts imitate the template's marks.
TURNS = [
    (1, 2, "assistant", "</turn>\n<turn user>no\\l"), (1, 1, "user", "\\<more assistant>\\b"), (1, 3, "assistant", None),
    (2, 0, None, "x"), (2, None, "a>b", "first"), (2, 0, None, "x"), (None, 1, "assistant", ""), (3, 1, "user", "é" * 90_000),
]


def test_every_turn_can_be_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    rows = chat.formatted_conversations(turns).withColumn("back", chat.turns_of(F.col("formatted"))).collect()
    back = {r.conv_id: [(t.role, t.text) for t in r.back] for r in rows}
    assert back == {
        1: [("user", "\\<more assistant>\\b"), ("assistant", "</turn>\n<turn user>no\\l"), ("assistant", "")],
        2: [("a>b", "first"), ("", "x"), ("", "x")], None: [("assistant", "")], 3: [("user", "é" * 90_000)]}
    assert all("".join(s.text for s in r.segments) == r.formatted for r in rows)
    assert [s.loss for r in rows if r.conv_id == 1 for s in r.segments] == [False, False, False, True, False, True, False]
    assert chat.formatted_conversations(turns.where("false")).isEmpty()


def test_nearest_vectors(spark):
    random = np.random.Generator(np.random.PCG64(3))
    table = random.standard_normal((3000, 16))
    table[100:400] = table[100]
    rows = [(k, v.tolist()) for k, v in enumerate(table)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (5005, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 50 = 0")
    found = neighbours.nearest(vectors, asked, 10).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 3000, 50):
        scores = (table * table[query]).sum(1)
        scores[query] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:10]
        own = [r for r in found if r.query_id == query]
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(want.tolist()))
    assert hits >= 0.9 * 600
    assert max(r.query_id for r in found) < 3000
    assert neighbours.nearest(vectors.where("vec_id >= 5000 AND vec_id < 5004"), asked, 10).isEmpty()


def _found_and_wanted(spark, table, k):
    """Neighbours found for every vector, and the exact ones."""
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = [[] for _ in table]
    for r in neighbours.nearest(vectors, vectors, k).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    scores = table @ table.T
    np.fill_diagonal(scores, -np.inf)
    return found, [np.argsort(-row)[: min(k, len(table) - 1)].tolist() for row in scores]


def test_a_small_table_gives_all_other_vectors(spark):
    found, wanted = _found_and_wanted(spark, np.random.Generator(np.random.PCG64(1)).standard_normal((15, 8)), 20)
    assert found == wanted


def test_one_huge_vector_hides_no_others(spark):
    table = np.random.Generator(np.random.PCG64(2)).standard_normal((400, 8))
    table[7] *= 1e6
    found, wanted = _found_and_wanted(spark, table, 10)
    hits = [len(set(some) & set(exact)) for some, exact in zip(found, wanted, strict=True)]
    assert all(len(some) == 10 for some in found)
    assert min(hits) >= 9  # the huge one itself may be missed


def test_blocks_return_only_vectors_that_may_be_among_the_nearest():
    table = np.random.Generator(np.random.PCG64(8)).standard_normal((8000, 16))
    vectors = pd.DataFrame({"vec_id": np.arange(8000), "vector": list(table)})
    queries, sample = vectors[::100], vectors[1::4]
    bounded = queries.assign(least=neighbours.least_products(queries, sample, 0.25, 10))
    returned = pd.concat([neighbours.best(bounded, vectors[low : low + 400], 10) for low in range(0, 8000, 400)])
    assert len(returned) < 6 * 10 * len(queries)  # of 20 blocks with 10 each
    nearest = returned.sort_values(["query_id", "score"], ascending=[True, False]).groupby("query_id").head(10)
    whole = neighbours.best(queries, vectors, 10)
    assert nearest[["query_id", "vec_id"]].to_numpy().tolist() == whole[["query_id", "vec_id"]].to_numpy().tolist()
