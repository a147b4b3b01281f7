"""Worked examples of clearance times, area figures and lookup tables. All rows are made up."""

import datetime as dt

import pytest

from blotter.plans import income, warehouse
from blotter.session import run_folder
from tests.util import crimes


def _filed(day):
    return day.strftime("%m/%d/%Y 12:00:00 AM")


def test_zip_figures_are_shared_out_by_hand(spark):
    areas = spark.createDataFrame([(1, 1, 0.5), (1, 2, 0.25), (2, 2, 1.0), (3, 2, 1.0), (9, 3, 1.0)],
                                  "zip_code long, area int, resident_share double")
    census = spark.createDataFrame([(1, 1000, 400), (1, 1000, None), (2, 200, 100), (3, 100, 50), (None, 9999, 9)],
                                   "zip_code int, total_population int, total_households int")
    earned = spark.createDataFrame([(1, "$50,000"), (1, "-"), (2, "$100,000"), (3, "N/A")],
                                   "zip_code int, estimated_median_income string")
    figures = income.area_residents(areas, census, earned)
    # area 2: ZIP 3 has residents but no known income
    assert sorted(tuple(r) for r in figures.collect()) == [
        (1, 500.0, 20000.0), (2, 550.0, pytest.approx((50000 * 100 + 100000 * 100) / 450)), (3, 0.0, None)]
    df = crimes(spark, [{"area": a, "date_occ": "01/08/2020 12:00:00 AM"} for a in (1, 1, 3, 4, None)])
    got = sorted(tuple(r) for r in income.crime_rates_beside_income(df, figures).collect())
    assert got == [(2020, 1, 2, 500.0, 4.0, 20000.0), (2020, 3, 1, 0.0, None, None)]


def test_star_schema_by_hand(spark):
    rows = [(1, "THEFT"), (1, "THEFT"), (1, "Theft"), (2, "B"), (2, "A"), (2, None), (3, None), (None, "LOST")]
    df = crimes(spark, [{"dr_no": i, "crm_cd": c, "crm_cd_desc": t, "status": "OP"} for i, (c, t) in enumerate(rows)])
    out = run_folder(spark, "star-test")
    for _ in range(2):  # a second run replaces the first
        codes = warehouse.write_star_schema(spark, df, out)
        assert sorted(tuple(r) for r in codes.collect()) == [
            ("crime", "1", "THEFT", 3), ("crime", "2", "A", 3), ("crime", "3", None, 1), ("status", "OP", None, 8)]
    facts, lookup = spark.read.parquet(f"{out}/facts"), spark.read.parquet(f"{out}/crime")
    assert facts.count() == len(rows) and "crm_cd_desc" not in facts.columns
    assert facts.join(lookup, "crm_cd").count() == 7
    with pytest.raises(ValueError, match="crm_cd"):
        warehouse.check_references(facts, lookup.union(lookup.where("crm_cd = 2")), "crm_cd")
    with pytest.raises(ValueError, match="crm_cd"):
        warehouse.check_references(facts, lookup.where("crm_cd <> 2"), "crm_cd")
