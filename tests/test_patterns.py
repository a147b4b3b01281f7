"""Joins on nearness in space, time and modus operandi against all-pairs comparison. All rows
are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from blotter.operators.nearest import with_nearest
from blotter.plans import distance, patterns
from tests.util import crimes, stations


def day(n):
    return (dt.date(2021, 1, 1) + dt.timedelta(n)).strftime("%m/%d/%Y 12:00:00 AM")


def test_no_site_or_no_point(spark):
    points = spark.createDataFrame([(1, 34.0, -118.0)], "id int, lat double, lon double")
    none = spark.createDataFrame([], "objectid int, y double, x double")
    assert with_nearest(points, none, "near").first().near is None
    assert with_nearest(points.limit(0), none, "near").count() == 0


def test_station_workload_counts_each_report_once(spark):
    st = stations(spark, [(3, "MAIN", 7, -118.0, 34.0), (2, "ANNEX", 7, -118.5, 34.0), (9, "MAIN", 1, -118.0, 34.0)])
    rows = [(7, 34.0, -118.1, 0), (7, 34.0, -118.4, 0), (7, 34.0, -118.3, 0), (7, 0.0, -118.0, 0), (7, None, None, 400),
            (1, 34.0, -118.5, 0), (5, 34.0, -118.0, 0), (None, 34.0, -118.0, 0)]
    df = crimes(spark, [{"area": a, "lat": y, "lon": x, "date_occ": day(d)} for a, y, x, d in rows]
                + [{"area": 7, "lat": 34.0, "lon": -118.0, "date_occ": "2021-01-01"}])
    got = sorted(tuple(r) for r in distance.station_workload(df, st).collect())
    # unknown places belong to the smaller objectid
    assert got == [(2, "ANNEX", 2021, 3), (2, "ANNEX", 2022, 1), (3, "MAIN", 2021, 1), (9, "MAIN", 2021, 1)]


def _linked(rows, similarity):
    for i, c, s, d, codes in rows:
        for j, c2, s2, d2, codes2 in rows:
            if s == "UNK" and s2 != "UNK" and c == c2 and abs(d - d2) <= 30:
                a, b = set((codes or "").split()), set((codes2 or "").split())
                if len(a & b) >= 2 and len(a & b) >= similarity * len(a | b):
                    yield i, j, len(a & b), len(a & b) / len(a | b)


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8])
def test_case_links_equal_all_pairs(spark, similarity):
    rng = random.Random(4)
    # code 0344 is in nearly every report
    rows = [(i, rng.choice([1, 2]), rng.choice(["UNK", "Arrest Made", None]), rng.randrange(120),
             " ".join(rng.choice(["0344", "0344", *[f"{k:04}" for k in range(12)]]) for _ in range(rng.randrange(9))))
            for i in range(500)]
    rows += [(1000, 3, "UNK", 0, " 0344  0100 0344"), (1001, 3, None, 30, "0100 0344"), (1002, 3, None, 31, "0100 0344"),
             (1003, 3, "Arrest Made", 0, "0344"), (1004, 3, "Arrest Made", 0, None)]
    df = crimes(spark, [{"dr_no": i, "crm_cd": c, "status_desc": s, "date_occ": day(d), "mocodes": m}
                        for i, c, s, d, m in rows])
    got = sorted(tuple(r) for r in patterns.case_links(df, similarity=similarity).collect())
    assert got == sorted(_linked(rows, similarity)) and (1000, 1001, 2, 1.0) in got and len(got) > 10


def test_a_common_code_alone_brings_no_reports_together(spark):
    # 2,000 reports share code 0344 and nothing else: all pairs would be a million
    rows = [{"dr_no": i, "crm_cd": 1, "status_desc": "UNK" if i % 2 else "Arrest Made", "date_occ": day(0),
             "mocodes": f"0344 x{i} y{i}"} for i in range(2000)]
    df = crimes(spark, rows)
    links = patterns.case_links(df)
    assert links.count() == 0
    joined = links._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in joined and "NestedLoop" not in joined
    assert df.where(F.col("mocodes").contains("0344")).count() == 2000
