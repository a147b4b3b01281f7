"""Aggravated-assault reports per victim age band."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.rules import AGGRAVATED_ASSAULT, AGE_BANDS, age_band, age_band_rule
from blotter.plans.common import DUCKDB_CRIMES, dated, duckdb_report_date
from blotter.sources.tables import read_crimes


def assault_victims(crimes: DataFrame, phrase: str = AGGRAVATED_ASSAULT) -> DataFrame:
    """Rows whose description holds ``phrase`` (case-sensitive) and whose victim age is
    positive. NULL in either column drops the row; both tests reach the Parquet scan."""
    return crimes.where(F.col("crm_cd_desc").contains(phrase) & (F.col("vict_age") > 0))


def count_age_bands(crimes: DataFrame, phrase: str = AGGRAVATED_ASSAULT,
                    bands=AGE_BANDS) -> DataFrame:
    """``age_group, incident_count``, largest count first, then label."""
    kept = assault_victims(crimes, phrase)
    return (
        kept.groupBy(age_band(F.col("vict_age"), bands).alias("age_group"))
        .agg(F.count("*").alias("incident_count"))
        .orderBy(F.desc("incident_count"), "age_group")
    )


def count_age_bands_with_rule(crimes: DataFrame, rule: Callable[[object], str] | None = None,
                              phrase: str = AGGRAVATED_ASSAULT) -> DataFrame:
    """Same result as ``count_age_bands`` with the banding given as a Python function.

    Rows are first counted per distinct age inside the JVM; the Python rule then runs once
    per distinct age (a bounded set), not once per report, and the bands are summed.
    """
    classify = F.udf(rule or age_band_rule(), "string", useArrow=True)
    per_age = assault_victims(crimes, phrase).groupBy("vict_age").agg(F.count("*").alias("n"))
    return (
        per_age.groupBy(classify(F.col("vict_age")).alias("age_group"))
        .agg(F.sum("n").cast("bigint").alias("incident_count"))
        .orderBy(F.desc("incident_count"), "age_group")
    )


def count_age_bands_by_year(crimes: DataFrame, phrase: str = AGGRAVATED_ASSAULT) -> DataFrame:
    """``year, age_group, incident_count`` over rows with an occurrence date."""
    kept = assault_victims(dated(crimes), phrase)
    return (
        kept.groupBy("year", age_band(F.col("vict_age")).alias("age_group"))
        .agg(F.count("*").alias("incident_count"))
        .orderBy("year", F.desc("incident_count"), "age_group")
    )


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_age_bands(read_crimes(spark, data_dir, with_period=False))


def age_band_counts_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_age_bands_with_rule(read_crimes(spark, data_dir, with_period=False))


def age_band_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_age_bands_by_year(read_crimes(spark, data_dir, with_period=False))


_BAND_SQL = """CASE WHEN vict_age < 18 THEN 'Kids' WHEN vict_age <= 24 THEN 'Young Adults'
                    WHEN vict_age <= 64 THEN 'Adults' ELSE 'Elderly' END"""

AGE_BAND_COUNTS_SQL = f"""
SELECT {_BAND_SQL} AS age_group, count(*) AS incident_count
FROM {DUCKDB_CRIMES} c
WHERE contains(crm_cd_desc, 'AGGRAVATED ASSAULT') AND vict_age > 0
GROUP BY 1 ORDER BY incident_count DESC, age_group
"""

AGE_BAND_COUNTS_BY_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, age_group, count(*) AS incident_count
FROM (SELECT {duckdb_report_date('date_occ')} AS d, {_BAND_SQL} AS age_group
      FROM {DUCKDB_CRIMES} c
      WHERE contains(crm_cd_desc, 'AGGRAVATED ASSAULT') AND vict_age > 0)
WHERE d IS NOT NULL
GROUP BY 1, 2 ORDER BY year, incident_count DESC, age_group
"""
