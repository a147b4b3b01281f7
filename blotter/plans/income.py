"""Estimated income per person per ZIP code, from census and income tables.

The estimate treats a median household income as a mean: income * households / population.
Census and income are ZIP-level dimensions; the join is an ordinary equi-join that Spark
broadcasts or shuffles from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import parse_money
from blotter.operators.joins import small_side
from blotter.operators.ranking import top_k_with_ties
from blotter.plans.common import DUCKDB_CRIMES, dated, duckdb_report_date
from blotter.sources.tables import read_census, read_crimes, read_income, read_zip_areas

TOP_ZIPS = 10


def per_capita(amount: Column, units: Column, population: Column, missing: str = "null") -> Column:
    """``amount * units / population`` when population > 0, else 0.0.

    With ``missing='null'`` a NULL amount or unit count gives NULL; with ``'zero'`` it gives 0.0.
    """
    value = amount * units / population
    if missing == "zero":
        value = F.coalesce(value, F.lit(0.0))
    return F.when(population > 0, value).otherwise(F.lit(0.0))


def joined_zip_rows(census: DataFrame, income: DataFrame) -> DataFrame:
    """Inner join on equal zip_code (NULL matches nothing, repeats multiply)."""
    c = census.select("zip_code", "total_population", "total_households")
    i = income.select("zip_code", parse_money("estimated_median_income").alias("median_income"))
    return c.join(i, "zip_code")


def income_per_capita_rows(census: DataFrame, income: DataFrame, missing: str = "null") -> DataFrame:
    j = joined_zip_rows(census, income)
    return j.select(
        "zip_code",
        per_capita(F.col("median_income"), F.col("total_households"),
                   F.col("total_population"), missing).alias("income_per_capita"),
    )


def top_income_zips(census: DataFrame, income: DataFrame, k: int = TOP_ZIPS) -> DataFrame:
    values = income_per_capita_rows(census, income).where(F.col("income_per_capita").isNotNull())
    ranked = top_k_with_ties(values.distinct(), [], [F.desc("income_per_capita")], k)
    return ranked.select("zip_code", "income_per_capita", F.col("ranking").cast("int").alias("ranking"))


def null_safe_zip_pairs(census: DataFrame, income: DataFrame) -> DataFrame:
    """Census and income rows paired where zip_code is equal or both NULL."""
    c = census.select(F.col("zip_code").alias("c_zip"), "total_population", "total_households")
    i = income.select(F.col("zip_code").alias("i_zip"), "estimated_median_income")
    return c.join(i, c["c_zip"].eqNullSafe(i["i_zip"])).select(
        F.col("c_zip").alias("zip_code"), "total_population", "total_households",
        "estimated_median_income",
    )


def zips_on_one_side(census: DataFrame, income: DataFrame) -> DataFrame:
    """ZIPs present in only one table; ``missing_from`` names the table that lacks it.

    One shuffle: the distinct ZIPs of both sides are tagged, unioned and grouped.
    """
    tagged = census.select("zip_code", F.lit(1).alias("c"), F.lit(0).alias("i")).unionByName(
        income.select("zip_code", F.lit(0).alias("c"), F.lit(1).alias("i"))
    )
    per_zip = tagged.where(F.col("zip_code").isNotNull()).groupBy("zip_code").agg(
        F.max("c").alias("c"), F.max("i").alias("i")
    )
    return per_zip.where(F.col("c") + F.col("i") == 1).select(
        "zip_code", F.when(F.col("c") == 1, "income").otherwise("census").alias("missing_from")
    )


def area_residents(zip_areas: DataFrame, census: DataFrame, income: DataFrame) -> DataFrame:
    """``area, residents, income_per_person``: the figures of each ZIP shared out over the areas it
    reaches into by ``resident_share``. A ZIP listed more than once in a source counts once, with
    its greatest known figures; income counts where population, income and households are known.
    """
    people = census.groupBy("zip_code").agg(F.max("total_population").alias("people"),
                                            F.max("total_households").alias("households"))
    earned = income.groupBy("zip_code").agg(F.max(parse_money("estimated_median_income")).alias("median_income"))
    rows = zip_areas.join(people, "zip_code", "left").join(earned, "zip_code", "left")
    share = F.col("resident_share")
    total = F.when(F.col("people") > 0, F.col("median_income") * F.col("households") * share)
    counted = F.when(total.isNotNull(), F.col("people") * share)
    return rows.groupBy("area").agg(
        F.sum(F.coalesce("people", F.lit(0)) * share).alias("residents"),
        F.when(F.sum(counted) > 0, F.sum(total) / F.sum(counted)).alias("income_per_person"))


def crime_rates_beside_income(crimes: DataFrame, areas: DataFrame) -> DataFrame:
    """Dated reports per year and area, per thousand of the area's residents."""
    reports = dated(crimes).groupBy("year", "area").agg(F.count("*").alias("reports"))
    rate = F.when(F.col("residents") > 0, F.col("reports") / F.col("residents") * 1000)
    return reports.join(small_side(areas), "area").select(
        "year", "area", "reports", "residents", rate.alias("reports_per_1000"), "income_per_person")


def crime_rate_and_income_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = area_residents(read_zip_areas(spark, data_dir), read_census(spark, data_dir), read_income(spark, data_dir))
    crimes = read_crimes(spark, data_dir, False)
    areas = areas.withColumn("area", F.col("area").cast(crimes.schema["area"].dataType))
    return crime_rates_beside_income(crimes, areas)


def income_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_per_capita_rows(read_census(spark, data_dir), read_income(spark, data_dir))


def income_per_capita_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_per_capita_rows(
        read_census(spark, data_dir), read_income(spark, data_dir), missing="zero"
    ).orderBy("zip_code")


def income_per_capita_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_income_zips(read_census(spark, data_dir), read_income(spark, data_dir))


def zip_null_safe_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_safe_zip_pairs(read_census(spark, data_dir), read_income(spark, data_dir))


def census_income_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return zips_on_one_side(read_census(spark, data_dir), read_income(spark, data_dir))


_MONEY = ("TRY_CAST(trim(regexp_replace(estimated_median_income, '[$,]', '', 'g'), ' \t\n\r') "
          "AS DOUBLE)")

INCOME_PER_CAPITA_SQL = f"""
SELECT c.zip_code,
       CASE WHEN c.total_population > 0
            THEN {_MONEY} * c.total_households / c.total_population ELSE 0.0 END AS income_per_capita
FROM zip_census c JOIN zip_income i ON c.zip_code = i.zip_code
"""

INCOME_PER_CAPITA_ZERO_FILL_SQL = f"""
SELECT c.zip_code,
       CASE WHEN c.total_population > 0
            THEN coalesce({_MONEY} * c.total_households / c.total_population, 0.0)
            ELSE 0.0 END AS income_per_capita
FROM zip_census c JOIN zip_income i ON c.zip_code = i.zip_code
ORDER BY c.zip_code
"""

INCOME_PER_CAPITA_TOP10_SQL = f"""
SELECT zip_code, income_per_capita, ranking FROM (
  SELECT zip_code, income_per_capita,
         CAST(rank() OVER (ORDER BY income_per_capita DESC) AS INTEGER) AS ranking
  FROM (SELECT DISTINCT * FROM ({INCOME_PER_CAPITA_SQL}) WHERE income_per_capita IS NOT NULL))
WHERE ranking <= 10
"""

ZIP_NULL_SAFE_JOIN_SQL = """
SELECT c.zip_code, c.total_population, c.total_households, i.estimated_median_income
FROM zip_census c JOIN zip_income i ON c.zip_code IS NOT DISTINCT FROM i.zip_code
"""

CENSUS_INCOME_COVERAGE_SQL = """
SELECT zip_code, 'income' AS missing_from FROM
  (SELECT zip_code FROM zip_census WHERE zip_code IS NOT NULL
   EXCEPT SELECT zip_code FROM zip_income)
UNION ALL
SELECT zip_code, 'census' FROM
  (SELECT zip_code FROM zip_income WHERE zip_code IS NOT NULL
   EXCEPT SELECT zip_code FROM zip_census)
"""

CRIME_RATE_AND_INCOME_BY_AREA_SQL = f"""
WITH c AS (SELECT zip_code, max(total_population) AS p, max(total_households) AS h FROM zip_census GROUP BY 1),
i AS (SELECT zip_code, max({_MONEY}) AS m FROM zip_income GROUP BY 1),
z AS (SELECT area, sum(coalesce(p, 0) * resident_share) AS residents,
             sum(m * h * resident_share) FILTER (p > 0) AS earned,
             sum(p * resident_share) FILTER (p > 0 AND m IS NOT NULL AND h IS NOT NULL) AS earners
      FROM zip_area LEFT JOIN c USING (zip_code) LEFT JOIN i USING (zip_code) GROUP BY area),
r AS (SELECT CAST(year({duckdb_report_date('date_occ')}) AS INTEGER) AS year, area, count(*) AS reports
      FROM {DUCKDB_CRIMES} c WHERE {duckdb_report_date('date_occ')} IS NOT NULL GROUP BY 1, 2)
SELECT year, r.area, reports, residents, CASE WHEN residents > 0 THEN reports / residents * 1000 END AS reports_per_1000,
       CASE WHEN earners > 0 THEN earned / earners END AS income_per_person
FROM r JOIN z ON r.area = z.area
"""
