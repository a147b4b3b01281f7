"""Where crimes happen: grid hotspots, repeat street locations, area names and areas that
match no station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import located
from blotter.functions.text import canonical_name, collapse_spaces
from blotter.operators.joins import small_side
from blotter.operators.ranking import top_k_with_ties
from blotter.plans.common import DUCKDB_CRIMES, dated, duckdb_report_date
from blotter.sources.tables import read_crimes, read_stations

GRID_CELLS_PER_DEGREE = 100
TOP_CELLS = 10
TOP_LOCATIONS = 10
# Relative standard deviation of the distinct-location sketch (HyperLogLog++).
LOCATION_SKETCH_RSD = 0.01


def grid_hotspots(crimes: DataFrame, k: int = TOP_CELLS, per_degree: int = GRID_CELLS_PER_DEGREE) -> DataFrame:
    d = dated(crimes).where(located(F.col("lat"), F.col("lon")))
    per = d.groupBy(
        "year",
        F.floor(F.col("lat") * per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col("lon") * per_degree).cast("int").alias("cell_lon"),
    ).agg(F.count("*").alias("reports"))
    top = top_k_with_ties(per, ["year"], [F.desc("reports")], k)
    return top.select("year", "cell_lat", "cell_lon", "reports", F.col("ranking").cast("int").alias("ranking"))


def repeat_locations(crimes: DataFrame, k: int = TOP_LOCATIONS) -> DataFrame:
    d = crimes.where(F.col("area").isNotNull() & F.col("location").isNotNull())
    per = d.groupBy("area", collapse_spaces("location").alias("location")).agg(
        F.count("*").alias("reports")
    )
    top = top_k_with_ties(per, ["area"], [F.desc("reports")], k)
    return top.select("area", "location", "reports", F.col("ranking").cast("int").alias("ranking"))


def area_name_variants(crimes: DataFrame) -> DataFrame:
    """Per area: rows, distinct raw spellings, and the normalised name held by most rows
    (ties to the smallest). Rows are first counted per (area, raw name), map-side combined,
    so later steps only see the few spellings per area."""
    per_name = crimes.where(F.col("area").isNotNull()).groupBy("area", "area_name").agg(
        F.count("*").alias("n")
    )
    per_norm = (
        per_name.where(F.col("area_name").isNotNull())
        .groupBy("area", canonical_name("area_name").alias("name"))
        .agg(F.sum("n").alias("n"))
        .groupBy("area")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("name"))).alias("best"))
    )
    totals = per_name.groupBy("area").agg(
        F.sum("n").cast("bigint").alias("reports"), F.count("area_name").alias("variants")
    )
    return totals.join(per_norm, "area", "left").select(
        "area", "reports", "variants", F.col("best.name").alias("canonical_name")
    )


def unmatched_areas(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Area values (NULL included) that equal no station prec, with their row counts.
    Rows are counted per area first; only the small aggregate meets the station list."""
    per = crimes.groupBy("area").agg(F.count("*").alias("reports"))
    precs = small_side(stations.select(F.col("prec")).distinct())
    return per.join(precs, per["area"] == precs["prec"], "left_anti")


def distinct_locations_estimate(crimes: DataFrame, rsd: float = LOCATION_SKETCH_RSD) -> DataFrame:
    """Per area: exact rows and a HyperLogLog++ estimate of distinct normalised locations.
    Sketches merge map-side, so no task holds the set of locations of a hot area."""
    return crimes.where(F.col("area").isNotNull()).groupBy("area").agg(
        F.count("*").alias("reports"),
        F.approx_count_distinct(collapse_spaces("location"), rsd).cast("double").alias("approx_locations"),
    )


def hotspot_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_hotspots(read_crimes(spark, data_dir, False))


def repeat_locations_top10_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_locations(read_crimes(spark, data_dir, False))


def division_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_name_variants(read_crimes(spark, data_dir, False))


def areas_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_areas(read_crimes(spark, data_dir, False), read_stations(spark, data_dir))


def approx_distinct_locations_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_locations_estimate(read_crimes(spark, data_dir, False))


_D = duckdb_report_date("date_occ")
_LOC = "regexp_replace(regexp_replace(location, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"

HOTSPOT_GRID_CELLS_SQL = f"""
SELECT * FROM (
  SELECT CAST(year({_D}) AS INTEGER) AS year, CAST(floor(lat * 100) AS INTEGER) AS cell_lat,
         CAST(floor(lon * 100) AS INTEGER) AS cell_lon, count(*) AS reports,
         CAST(rank() OVER (PARTITION BY CAST(year({_D}) AS INTEGER) ORDER BY count(*) DESC) AS INTEGER) AS ranking
  FROM {DUCKDB_CRIMES} c
  WHERE {_D} IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
  GROUP BY 1, 2, 3)
WHERE ranking <= 10
"""

REPEAT_LOCATIONS_TOP10_BY_AREA_SQL = f"""
SELECT * FROM (
  SELECT area, {_LOC} AS location, count(*) AS reports,
         CAST(rank() OVER (PARTITION BY area ORDER BY count(*) DESC) AS INTEGER) AS ranking
  FROM {DUCKDB_CRIMES} c WHERE area IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2)
WHERE ranking <= 10
"""

DIVISION_NAME_VARIANTS_SQL = f"""
WITH n AS (SELECT area, upper(regexp_replace(area_name, '^\\s+|\\s+$', '', 'g')) AS name, count(*) AS k
           FROM {DUCKDB_CRIMES} c WHERE area IS NOT NULL AND area_name IS NOT NULL GROUP BY 1, 2),
b AS (SELECT area, arg_min(name, (-k, name)) AS canonical_name FROM n GROUP BY area)
SELECT t.area, t.reports, t.variants, b.canonical_name
FROM (SELECT area, count(*) AS reports, count(DISTINCT area_name) AS variants
      FROM {DUCKDB_CRIMES} c WHERE area IS NOT NULL GROUP BY area) t
LEFT JOIN b USING (area)
"""

AREAS_WITHOUT_STATION_SQL = f"""
SELECT area, count(*) AS reports FROM {DUCKDB_CRIMES} c
WHERE area IS NULL OR area NOT IN (SELECT prec FROM police_stations)
GROUP BY area
"""
