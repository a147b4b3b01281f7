"""Laws the results must obey, on the sf0.01 tables and the odd rows."""

import pytest
from pyspark.sql import functions as F

from blotter.plans import age, mo_codes, places, profiles, quality, trends
from blotter.plans.age import assault_victims
from blotter.sources.tables import read_crimes


@pytest.fixture(params=["sf01", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_band_counts_add_up(spark, data):
    crimes = read_crimes(spark, data, False)
    total = sum(r.incident_count for r in age.count_age_bands(crimes).collect())
    assert total == assault_victims(crimes).count()
    by_year = sum(r.incident_count for r in age.count_age_bands_by_year(crimes).collect())
    assert by_year <= total


def test_pivot_columns_add_to_total(spark, data):
    df = profiles.crime_type_pivot_by_area(spark, data)
    parts = F.col("vehicle_theft") + F.col("battery") + F.col("vehicle_burglary") + F.col("aggravated_assault") + F.col("other")
    assert df.where(parts != F.col("total")).count() == 0


def test_shares_and_running_totals(spark, data):
    shares = profiles.hour_of_day_profile(spark, data).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)
    run = trends.running_monthly_total_by_area(spark, data)
    last = run.groupBy("area").agg(F.max("cumulative_reports").alias("c"), F.sum("reports").alias("t"))
    assert last.where(F.col("c") != F.col("t")).count() == 0
    roll = trends.rolling_7day_counts_by_area(spark, data)
    assert roll.where(F.col("reports") > F.col("reports_7d")).count() == 0


def test_token_and_version_laws(spark, data):
    assert mo_codes.mo_code_frequency(spark, data).where(F.col("reports") > F.col("occurrences")).count() == 0
    audit = quality.duplicate_report_audit(spark, data)
    assert audit.where(F.col("versions") > F.col("rows")).count() == 0
    profile = quality.data_quality_profile(spark, data)
    assert profile.where((F.col("nulls") + F.col("blanks") > F.col("rows")) | (F.col("nulls") + F.col("zeros") > F.col("rows"))).count() == 0


def test_results_survive_repartitioning(spark, sf01):
    crimes = read_crimes(spark, sf01, False)
    a = sorted(tuple(r) for r in places.repeat_locations(crimes).collect())
    b = sorted(tuple(r) for r in places.repeat_locations(crimes.repartition(13)).collect())
    assert a == b
