"""Report volumes and profiles by area, crime code, premise, hour, victim and weapon.

Each profile is a single aggregation with map-side combine over the combined extracts;
rankings run on the aggregate, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.ranking import top_k_with_ties
from blotter.plans.common import DUCKDB_CRIMES, dated, duckdb_report_date
from blotter.sources.tables import read_crimes

# Crime codes shown side by side by the area pivot: (output column, crm_cd).
MAIN_CRIME_CODES = (
    ("vehicle_theft", 705),
    ("battery", 612),
    ("vehicle_burglary", 318),
    ("aggravated_assault", 241),
)
TOP_CRIME_TYPES = 5
TOP_PREMISES = 10


def counts_by_year_area(crimes: DataFrame) -> DataFrame:
    return dated(crimes).groupBy("year", "area").agg(F.count("*").alias("reports"))


def top_crime_types(crimes: DataFrame, k: int = TOP_CRIME_TYPES) -> DataFrame:
    per = crimes.where(F.col("area").isNotNull()).groupBy("area", "crm_cd").agg(
        F.count("*").alias("reports")
    )
    top = top_k_with_ties(per, ["area"], [F.desc("reports")], k)
    return top.select("area", "crm_cd", "reports", F.col("ranking").cast("int").alias("ranking"))


def top_premises(crimes: DataFrame, k: int = TOP_PREMISES) -> DataFrame:
    per = crimes.groupBy("premis_cd").agg(F.count("*").alias("reports"))
    top = top_k_with_ties(per, [], [F.desc("reports")], k)
    return top.select("premis_cd", "reports", F.col("ranking").cast("int").alias("ranking"))


def hour_profile(crimes: DataFrame) -> DataFrame:
    per = crimes.where(F.col("time_occ").isNotNull()).groupBy(
        F.floor(F.col("time_occ") / 100).cast("int").alias("hour")
    ).agg(F.count("*").alias("reports"))
    return per.withColumn("share", F.col("reports") / F.sum("reports").over(Window.partitionBy()))


def victim_profile(crimes: DataFrame) -> DataFrame:
    victim = F.col("vict_age") > 0
    sex = F.col("vict_sex")
    return crimes.groupBy("crm_cd").agg(
        F.count("*").alias("reports"),
        F.count_if(victim).alias("victims"),
        F.avg(F.when(victim, F.col("vict_age"))).alias("avg_victim_age"),
        (F.count_if(sex == "F") / F.nullif(F.count_if(sex.isin("F", "M")), F.lit(0))).alias("female_share"),
    )


def crime_type_pivot(crimes: DataFrame, codes=MAIN_CRIME_CODES) -> DataFrame:
    """One row per area with a count per main crime code, ``other`` and ``total``; a
    conditional count per column in one aggregation (no pivot discovery pass)."""
    main = [c for _, c in codes]
    cd = F.col("crm_cd")
    aggs = [F.count_if(cd == c).alias(name) for name, c in codes]
    aggs.append(F.count_if(cd.isNull() | ~cd.isin(*main)).alias("other"))
    aggs.append(F.count("*").alias("total"))
    return crimes.where(F.col("area").isNotNull()).groupBy("area").agg(*aggs)


def weapon_usage(crimes: DataFrame) -> DataFrame:
    """Reports per (year, weapon code) with the share of all dated reports of that year."""
    per = dated(crimes).groupBy("year", "weapon_used_cd").agg(F.count("*").alias("reports"))
    share = F.col("reports") / F.sum("reports").over(Window.partitionBy("year"))
    return per.withColumn("share_of_year", share).where(F.col("weapon_used_cd").isNotNull())


def descent_mix(crimes: DataFrame) -> DataFrame:
    """Reports per (area, victim descent code), NULL descent as its own group, with the share
    of the area's reports."""
    per = crimes.where(F.col("area").isNotNull()).groupBy("area", "vict_descent").agg(
        F.count("*").alias("reports")
    )
    return per.withColumn("share", F.col("reports") / F.sum("reports").over(Window.partitionBy("area")))


def victim_descent_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return descent_mix(read_crimes(spark, data_dir, False))


def crime_counts_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_by_year_area(read_crimes(spark, data_dir, False))


def top_crime_types_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_crime_types(read_crimes(spark, data_dir, False))


def premise_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_premises(read_crimes(spark, data_dir, False))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_profile(read_crimes(spark, data_dir, False))


def victim_profile_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return victim_profile(read_crimes(spark, data_dir, False))


def crime_type_pivot_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return crime_type_pivot(read_crimes(spark, data_dir, False))


def weapon_usage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return weapon_usage(read_crimes(spark, data_dir, False))


_D = duckdb_report_date("date_occ")

CRIME_COUNTS_BY_AREA_YEAR_SQL = f"""
SELECT CAST(year({_D}) AS INTEGER) AS year, area, count(*) AS reports
FROM {DUCKDB_CRIMES} c WHERE {_D} IS NOT NULL GROUP BY 1, 2
"""

TOP_CRIME_TYPES_BY_AREA_SQL = f"""
SELECT * FROM (
  SELECT area, crm_cd, count(*) AS reports,
         CAST(rank() OVER (PARTITION BY area ORDER BY count(*) DESC) AS INTEGER) AS ranking
  FROM {DUCKDB_CRIMES} c WHERE area IS NOT NULL GROUP BY area, crm_cd)
WHERE ranking <= 5
"""

PREMISE_TOP10_SQL = f"""
SELECT * FROM (
  SELECT premis_cd, count(*) AS reports,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS ranking
  FROM {DUCKDB_CRIMES} c GROUP BY premis_cd)
WHERE ranking <= 10
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT CAST(floor(time_occ / 100) AS INTEGER) AS hour, count(*) AS reports,
       count(*) / sum(count(*)) OVER () AS share
FROM {DUCKDB_CRIMES} c WHERE time_occ IS NOT NULL GROUP BY 1
"""

VICTIM_PROFILE_BY_CRIME_TYPE_SQL = f"""
SELECT crm_cd, count(*) AS reports, count(*) FILTER (WHERE vict_age > 0) AS victims,
       avg(vict_age) FILTER (WHERE vict_age > 0) AS avg_victim_age,
       count(*) FILTER (WHERE vict_sex = 'F')
         / nullif(count(*) FILTER (WHERE vict_sex IN ('F', 'M')), 0) AS female_share
FROM {DUCKDB_CRIMES} c GROUP BY crm_cd
"""

CRIME_TYPE_PIVOT_BY_AREA_SQL = f"""
SELECT area,
       count(*) FILTER (WHERE crm_cd = 705) AS vehicle_theft,
       count(*) FILTER (WHERE crm_cd = 612) AS battery,
       count(*) FILTER (WHERE crm_cd = 318) AS vehicle_burglary,
       count(*) FILTER (WHERE crm_cd = 241) AS aggravated_assault,
       count(*) FILTER (WHERE crm_cd IS NULL OR crm_cd NOT IN (705, 612, 318, 241)) AS other,
       count(*) AS total
FROM {DUCKDB_CRIMES} c WHERE area IS NOT NULL GROUP BY area
"""

WEAPON_USAGE_BY_YEAR_SQL = f"""
SELECT * FROM (
  SELECT CAST(year({_D}) AS INTEGER) AS year, weapon_used_cd, count(*) AS reports,
         count(*) / sum(count(*)) OVER (PARTITION BY CAST(year({_D}) AS INTEGER)) AS share_of_year
  FROM {DUCKDB_CRIMES} c WHERE {_D} IS NOT NULL GROUP BY 1, 2)
WHERE weapon_used_cd IS NOT NULL
"""

VICTIM_DESCENT_BY_AREA_SQL = f"""
SELECT area, vict_descent, count(*) AS reports, count(*) / sum(count(*)) OVER (PARTITION BY area) AS share
FROM {DUCKDB_CRIMES} c WHERE area IS NOT NULL GROUP BY area, vict_descent
"""
