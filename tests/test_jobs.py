"""Jobs that write datasets, merge versions, sample, estimate or learn."""

import datetime as dt
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F
from blotter.functions.text import collapse_spaces
from blotter.plans import  mo_codes, places, quality
from blotter.session import shared_dir
from blotter.sources import files
from blotter.sources.tables import read_crimes
from tests import duckdb_check
from tests.util import crimes


def fresh(spark, name):
    return f"{shared_dir(spark)}/test-{name}-{uuid.uuid4().hex}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_validation_without_failing_or_passing_rows(spark, odd):
    crimes, stations = read_crimes(spark, odd), spark.read.parquet(f"{odd}/police_stations.parquet")
    clean, bad = quality.validate(crimes, stations, fresh(spark, "validate-all"))
    passing, failing = spark.read.parquet(clean), spark.read.parquet(bad).select(*crimes.columns)
    assert passing.columns == crimes.columns
    for rows, sizes in ((passing, (passing.count(), 0)), (failing, (0, failing.count()))):
        folders = quality.validate(rows, stations, fresh(spark, "validate-part"))
        assert tuple(spark.read.parquet(f).count() for f in folders) == sizes


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    first = quality.sample_reports_by_area(spark, sf001).collect()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        second = quality.sample_reports_by_area(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert first and sorted(map(str, first)) == sorted(map(str, second))


def test_validation_splits_every_row(spark, odd):
    out = fresh(spark, "validate")
    clean, quarantine = quality.validate(read_crimes(spark, odd), spark.read.parquet(f"{odd}/police_stations.parquet"), out)
    total = read_crimes(spark, odd).count()
    assert spark.read.parquet(clean).count() + spark.read.parquet(quarantine).count() == total
    bad = spark.read.parquet(quarantine)
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_year_partitions_hold_every_row(spark, odd):
    out = fresh(spark, "years")
    got = quality.partition_reports_by_year(spark, odd, out)
    assert got.agg(F.sum("rows")).first()[0] == read_crimes(spark, odd).count()
    assert got.where(F.col("occ_year").isNull()).count() == 1
    assert spark.read.parquet(out).where("occ_year = 2015").count() == got.where("occ_year = 2015").first().rows


def test_sample_is_repeatable_and_sized(spark, sf01):
    a = quality.sample_reports_by_area(spark, sf01)
    assert rows(a) == rows(quality.sample_reports_by_area(spark, sf01))
    n = read_crimes(spark, sf01).groupBy("area").count().collect()
    k = dict((r.area, r["count"]) for r in a.groupBy("area").count().collect())
    for r in n:
        size = k.get(r.area, 0)
        assert abs(size - 0.01 * r["count"]) <= 4 * math.sqrt(0.0099 * r["count"]) + 2
    assert a.subtract(read_crimes(spark, sf01)).count() == 0


def test_age_quantiles_within_tolerance(spark, odd):
    got = {r.crm_cd: r for r in quality.approx_age_quantiles_by_crime_type(spark, odd).collect()}
    ages = read_crimes(spark, odd, False).where("vict_age > 0").groupBy("crm_cd").agg(
        F.sort_array(F.collect_list("vict_age")).alias("a")).collect()
    for r in ages:
        a, n = r.a, len(r.a)
        g = got[r.crm_cd]
        assert g.victims == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            pos = math.ceil(q * n)
            window = a[max(0, pos - 1 - slack): pos + slack]
            assert v in window


def test_delay_quantiles_within_tolerance(spark, odd):
    from blotter.functions.dates import report_date as rd
    from blotter.plans import trends

    got = {r.crm_cd: r for r in trends.report_delay_quantiles_by_crime_type(spark, odd).collect()}
    delays = read_crimes(spark, odd, False).select(
        "crm_cd", F.datediff(rd("date_rptd"), rd("date_occ")).alias("d")).where("d IS NOT NULL")
    for r in delays.groupBy("crm_cd").agg(F.sort_array(F.collect_list("d")).alias("a")).collect():
        a, n = r.a, len(r.a)
        g = got[r.crm_cd]
        assert g.reports == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, g.p50_delay_days), (0.9, g.p90_delay_days)):
            pos = math.ceil(q * n)
            assert v in a[max(0, pos - 1 - slack): pos + slack]


def test_distinct_locations_within_five_percent(spark, odd):
    got = {r.area: r.approx_locations for r in places.approx_distinct_locations_by_area(spark, odd).collect()}
    exact = read_crimes(spark, odd, False).where("area IS NOT NULL").groupBy("area").agg(
        F.count_distinct(collapse_spaces("location")).alias("n")).collect()
    for r in exact:
        assert abs(got[r.area] - r.n) <= 0.05 * r.n


def test_components_match_union_find(spark, sf01):
    got = {r.code: r.component for r in mo_codes.mo_code_components(spark, sf01).collect()}
    pairs = duckdb_check.duck(sf01, mo_codes.MO_CODE_PAIRS_SQL)
    links = pairs[pairs.reports >= 50]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in zip(links.code_a, links.code_b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in parent}


def test_components_join_chains_transitively(spark):
    from blotter.operators.graph import connected_components

    edges = spark.createDataFrame([("a", "b"), ("c", "d"), ("b", "c"), ("x", "y"), ("e", "d")], "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x"}


def test_schema_check_compares_every_position(spark, odd):
    rows = quality.extract_schema_check(spark, odd).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 25))
    assert all(r.matches for r in rows)
    assert rows[0].first_name == "dr_no" and rows[0].first_type == "bigint"


def rows_of_all(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])
