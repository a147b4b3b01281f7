"""Reusable operators on small inputs built here (made up for the tests)."""

from pyspark.sql import functions as F

from blotter.operators.joins import lookup_default, small_side
from blotter.operators.ranking import top_k_exact, top_k_with_ties
from blotter.operators.tokens import token_pairs
from blotter.sources.tables import schema_comparison, union_by_position
from tests.test_plans import plan


def test_small_side_broadcasts_only_below_the_limit(spark):
    facts = spark.range(1000).withColumn("k", F.col("id") % 10)
    dim = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan(facts.join(small_side(dim, row_limit=100), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(facts.join(small_side(dim, row_limit=5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_default_never_drops_or_multiplies(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,), (9,)], "area int")
    dim = spark.createDataFrame([(1, "B"), (1, "A"), (2, "C")], "prec int, division string")
    got = lookup_default(facts, dim, facts["area"], "prec", "division", "name", "Unknown")
    assert sorted((r.area or 0, r.name) for r in got.collect()) == [(0, "Unknown"), (1, "A"), (2, "C"), (9, "Unknown")]


def test_top_k_forms(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 4), ("a", 3), ("b", 1)], "g string, v int")
    ties = top_k_with_ties(df, ["g"], [F.desc("v")], 2).collect()
    assert sorted((r.g, r.v, r.ranking) for r in ties) == [("a", 5, 1), ("a", 5, 1), ("b", 1, 1)]
    exact = top_k_exact(df, ["g"], [F.desc("v")], 3).collect()
    assert sorted((r.g, r.ranking) for r in exact) == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]


def test_pairs_use_distinct_tokens_in_text_order(spark):
    df = spark.createDataFrame([("0200 0100 0100",), ("0100",), (None,), ("0300  0200\t0100",)], "mocodes string")
    got = sorted(tuple(r) for r in token_pairs(df).collect())
    assert got == [("0100", "0200", 2), ("0100", "0300", 1), ("0200", "0300", 1)]


def test_positional_union_refuses_drifted_schemas(spark):
    a = spark.createDataFrame([(1, "x")], "area int, name string")
    b = spark.createDataFrame([(1, "x")], "`area ` int, name string")
    rows = schema_comparison(a, b)
    assert rows[0][5] is False and rows[1][5] is True
    try:
        union_by_position(a, b)
        raise AssertionError("expected a refusal")
    except ValueError:
        pass
    assert union_by_position(a, a).count() == 2


def test_scale_settings_grow_with_the_input():
    from blotter.session import scale_conf

    small, big = scale_conf(10 * 2**20), scale_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (512 * 2**20)
