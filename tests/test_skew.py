"""Inputs where one key or one group of copies holds a third of all rows (made up for the
tests): results stay exact and copies are collapsed before the shuffle."""

import datetime as dt

from pyspark.sql import functions as F
from blotter.plans import mo_codes, quality
from blotter.sources.tables import read_crimes
from tests.test_plans import plan


def _with_hot_copies(spark, data):
    base = read_crimes(spark, data)
    n = base.count()
    hot = base.where(F.col("dr_no") == base.agg(F.min("dr_no")).first()[0]).limit(1)
    copies = hot.crossJoin(spark.range(n // 2).select()).select(*base.columns)
    return base.unionByName(copies), n


def test_hot_copies_collapse_before_the_shuffle(spark, sf001):
    df, n = _with_hot_copies(spark, sf001)
    audit = quality.version_audit(df)
    hot = audit.orderBy(F.desc("rows")).first()
    assert hot.rows >= n // 2 and hot.versions <= 3
    p = plan(quality.status_changes(df))
    first_exchange = p.split("Exchange")[0]
    assert "Aggregate" in p and "partial" in p.lower()
    assert first_exchange.count("Window") <= 1
    assert quality.status_changes(df).agg(F.sum("transitions")).first()[0] == quality.status_changes(
        read_crimes(spark, sf001)).agg(F.sum("transitions")).first()[0]


def test_hot_mo_code(spark):
    rows = [("0100 0200",)] * 300 + [("0100",)] * 300 + [("0300 0100 0100",)] * 10
    df = spark.createDataFrame(rows, "mocodes string").withColumn("loaded_at", F.lit(dt.datetime(2020, 1, 1)))
    got = {r.code: (r.occurrences, r.reports) for r in mo_codes.token_occurrences(df).collect()}
    assert got == {"0100": (620, 610), "0200": (300, 300), "0300": (10, 10)}
