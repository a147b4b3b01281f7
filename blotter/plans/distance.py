"""Distances between crime reports and police stations.

Stations are a small dimension: joins to them are broadcast behind a row-count check.
The weapon analyses filter the MO code list and the reports before exploding codes, so
only located reports with a code list reach the explode and the joins.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import h_to_km, haversine_km, located
from blotter.functions.text import code_of_line, description_of_line, mo_pieces, mo_tokens
from blotter.operators.joins import BROADCAST_ROW_LIMIT, require_bounded, small_side
from blotter.operators.nearest import stored_sites_by_cell, with_nearest
from blotter.plans.common import DUCKDB_CRIMES, dated, duckdb_report_date
from blotter.sources.tables import read_crimes, read_mo_code_lines, read_stations

# Pattern a lower-cased code description must contain to mark a weapon-related code.
WEAPON_PATTERN = "gun|weapon"
# Distance bands in km: (label, lower bound inclusive); each band ends at the next bound.
DISTANCE_BANDS = (("0-1", 0.0), ("1-2", 1.0), ("2-5", 2.0), ("5+", 5.0))


def parse_code_lines(lines: DataFrame) -> DataFrame:
    """One ``code, description`` row per code-list line, cut at the first space."""
    return lines.select(
        code_of_line("value").alias("code"), description_of_line("value").alias("description")
    )


def weapon_codes(codes: DataFrame, pattern: str = WEAPON_PATTERN) -> DataFrame:
    """Codes whose lower-cased description matches ``pattern`` anywhere (no word boundary)."""
    return codes.where(F.lower("description").rlike(pattern)).select("code")


def with_weapon_hits(df: DataFrame, codes: DataFrame, pattern: str = WEAPON_PATTERN,
                     out: str = "weapon_codes") -> DataFrame:
    """Adds ``out``: the distinct MO tokens of each row (split at runs of white space) that
    are weapon codes, in ascending order (empty when none). The weapon code set (size-
    checked) is gathered into one array by a scalar subquery that runs once, so each row is
    matched by an array intersection inside the JVM, with no join."""
    bounded = require_bounded(weapon_codes(codes, pattern), BROADCAST_ROW_LIMIT, "the weapon code list")
    weapon_set = bounded.agg(F.collect_set("code")).scalar()
    toks = F.coalesce(mo_tokens("mocodes"), F.array().cast("array<string>"))
    hits = F.sort_array(F.array_intersect(toks, F.coalesce(weapon_set, F.array().cast("array<string>"))))
    return df.withColumn(out, hits)


def weapon_agreement(crimes: DataFrame, codes: DataFrame) -> DataFrame:
    """Reports by whether a weapon is recorded and whether an MO code names a weapon."""
    hits = with_weapon_hits(crimes.select("weapon_used_cd", "mocodes"), codes)
    return hits.groupBy(
        F.col("weapon_used_cd").isNotNull().alias("weapon_recorded"),
        (F.size("weapon_codes") > 0).alias("weapon_mo_code"),
    ).agg(F.count("*").alias("reports"))


def station_distance(df: DataFrame) -> DataFrame:
    return df.withColumn("distance", haversine_km(F.col("lat"), F.col("lon"), F.col("y"), F.col("x")))


def weapon_matches(crimes: DataFrame, codes: DataFrame, stations: DataFrame,
                   pattern: str = WEAPON_PATTERN, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (report, code piece matching a weapon code, station of the report's area),
    with ``division`` and ``distance``. Pieces come from splitting at every single space, so
    a report counts once per matching piece and a code listed twice joins twice."""
    reports = crimes.where(F.col("mocodes").isNotNull() & located(F.col("lat"), F.col("lon")))
    pieces = reports.select(
        F.explode(mo_pieces("mocodes")).alias("code"), "area", "lat", "lon", *keep
    )
    matched = pieces.join(small_side(weapon_codes(codes, pattern)), "code")
    st = small_side(stations.select("prec", "division", "x", "y"))
    return station_distance(matched.join(st, matched["area"] == st["prec"]))


def weapon_distance(crimes: DataFrame, codes: DataFrame, stations: DataFrame,
                    pattern: str = WEAPON_PATTERN) -> DataFrame:
    """``division, incidents_total, average_distance`` (mean rounded half up to 3 places)."""
    m = weapon_matches(crimes, codes, stations, pattern)
    return (
        m.groupBy("division")
        .agg(F.count("*").alias("incidents_total"), F.round(F.avg("distance"), 3).alias("average_distance"))
        .orderBy(F.desc("incidents_total"), "division")
    )


def weapon_distance_per_year(crimes: DataFrame, codes: DataFrame, stations: DataFrame,
                             pattern: str = WEAPON_PATTERN) -> DataFrame:
    m = weapon_matches(dated(crimes), codes, stations, pattern, keep=("year",))
    return m.groupBy("division", "year").agg(
        F.count("*").alias("incidents_total"), F.round(F.avg("distance"), 3).alias("average_distance")
    )


def distance_band(distance) -> F.Column:
    expr = None
    for label, lower in reversed(DISTANCE_BANDS):
        expr = F.when(distance >= lower, label) if expr is None else expr.when(distance >= lower, label)
    return expr


def distance_band_counts(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    reports = crimes.where(located(F.col("lat"), F.col("lon"))).select("area", "lat", "lon")
    st = small_side(stations.select("prec", "division", "x", "y"))
    j = station_distance(reports.join(st, reports["area"] == st["prec"]))
    return j.groupBy("division", distance_band(F.col("distance")).alias("band")).agg(
        F.count("*").alias("reports")
    )


def nearest_stations(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Per located report: the nearest station row (ties to the smallest objectid) and the
    distance to the nearest station of the report's own area (NULL when it has none)."""
    reports = crimes.where(located(F.col("lat"), F.col("lon"))).select("dr_no", "loaded_at", "area", "lat", "lon")
    sites = stations.select("objectid", "prec", "division", "y", "x")
    own = sites.select("objectid", F.col("prec").alias("area"), "y", "x")
    with ThreadPoolExecutor(max_workers=2) as pool:
        all_cells, own_cells = pool.map(stored_sites_by_cell, [reports] * 2, [sites, own], [[], ["area"]])
    found = with_nearest(reports, sites, "nearest", by_cell=all_cells)
    found = with_nearest(found, own, "own", within=["area"], by_cell=own_cells)
    return found.select(
        "dr_no", "loaded_at", "area",
        F.col("nearest.prec").alias("nearest_prec"),
        F.col("nearest.division").alias("nearest_division"),
        h_to_km(F.col("nearest.h")).alias("nearest_km"),
        h_to_km(F.col("own.h")).alias("own_km"),
    )


def station_workload(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """``objectid, division, year, reports``: dated reports per station. A report belongs to one
    station of its area: the nearest, or the one with the smallest objectid when its place is
    unknown. Reports of areas without a station don't count."""
    known = located(F.col("lat"), F.col("lon"))
    reports = dated(crimes).select("area", "year", *[F.when(known, F.col(c)).alias(c) for c in ("lat", "lon")])
    sites = stations.select("objectid", F.col("prec").alias("area"), "y", "x")
    first = small_side(sites.groupBy("area").agg(F.min("objectid").alias("first_id")))
    chosen = with_nearest(reports, sites, "own", within=["area"]).join(first, "area")
    counts = chosen.groupBy(F.coalesce("own.objectid", "first_id").alias("objectid"), "year").agg(
        F.count("*").alias("reports"))
    return counts.join(stations, "objectid").select("objectid", "division", "year", "reports")


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_code_lines(read_mo_code_lines(spark, data_dir))


def weapon_distance_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    return weapon_distance(
        read_crimes(spark, data_dir, False), _codes(spark, data_dir), read_stations(spark, data_dir)
    )


def weapon_distance_by_division_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return weapon_distance_per_year(
        read_crimes(spark, data_dir, False), _codes(spark, data_dir), read_stations(spark, data_dir)
    )


def distance_bands_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_band_counts(read_crimes(spark, data_dir, False), read_stations(spark, data_dir))


def weapon_mo_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return weapon_agreement(read_crimes(spark, data_dir, False), _codes(spark, data_dir))


def nearest_station_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_stations(read_crimes(spark, data_dir, False), read_stations(spark, data_dir))


def station_workload_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_workload(read_crimes(spark, data_dir, False), read_stations(spark, data_dir))


def duckdb_haversine(lat1, lon1, lat2, lon2):
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    hc = f"(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return f"(6371.0 * 2 * atan2(sqrt({hc}), sqrt(1 - {hc})))"


_CODES_SQL = """(SELECT CASE WHEN strpos(value, ' ') > 0 THEN value[1:strpos(value, ' ') - 1] ELSE value END AS code,
                        CASE WHEN strpos(value, ' ') > 0 THEN value[strpos(value, ' ') + 1:] END AS description
                 FROM mo_code_lines)"""
_DIST = duckdb_haversine("c.lat", "c.lon", "s.y", "s.x")
_LOCATED = "c.lat IS NOT NULL AND c.lon IS NOT NULL AND c.lat <> 0 AND c.lon <> 0"

WEAPON_DISTANCE_BY_DIVISION_SQL = f"""
WITH w AS (SELECT code FROM {_CODES_SQL} WHERE regexp_matches(lower(description), 'gun|weapon')),
p AS (SELECT unnest(string_split(mocodes, ' ')) AS code, area, lat, lon
      FROM {DUCKDB_CRIMES} c WHERE mocodes IS NOT NULL AND {_LOCATED})
SELECT s.division, count(*) AS incidents_total, round(avg({_DIST}), 3) AS average_distance
FROM p c JOIN w USING (code) JOIN police_stations s ON c.area = s.prec
GROUP BY s.division ORDER BY incidents_total DESC, s.division
"""

WEAPON_DISTANCE_BY_DIVISION_YEAR_SQL = f"""
WITH w AS (SELECT code FROM {_CODES_SQL} WHERE regexp_matches(lower(description), 'gun|weapon')),
p AS (SELECT unnest(string_split(mocodes, ' ')) AS code, area, lat, lon,
             CAST(year({duckdb_report_date('date_occ')}) AS INTEGER) AS year
      FROM {DUCKDB_CRIMES} c
      WHERE mocodes IS NOT NULL AND {_LOCATED} AND {duckdb_report_date('date_occ')} IS NOT NULL)
SELECT s.division, c.year, count(*) AS incidents_total, round(avg({_DIST}), 3) AS average_distance
FROM p c JOIN w USING (code) JOIN police_stations s ON c.area = s.prec
GROUP BY s.division, c.year
"""

DISTANCE_BANDS_BY_DIVISION_SQL = f"""
SELECT division, band, count(*) AS reports FROM (
  SELECT s.division, CASE WHEN {_DIST} >= 5 THEN '5+' WHEN {_DIST} >= 2 THEN '2-5'
                          WHEN {_DIST} >= 1 THEN '1-2' ELSE '0-1' END AS band
  FROM {DUCKDB_CRIMES} c JOIN police_stations s ON c.area = s.prec WHERE {_LOCATED})
GROUP BY division, band
"""

NEAREST_STATION_PER_INCIDENT_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, * FROM {DUCKDB_CRIMES} c WHERE {_LOCATED}),
d AS (SELECT c.rid, c.dr_no, c.loaded_at, c.area, s.prec, s.division, s.objectid, {_DIST} AS km
      FROM c, police_stations s),
n AS (SELECT rid, arg_min(prec, (km, objectid)) AS nearest_prec,
             arg_min(division, (km, objectid)) AS nearest_division, min(km) AS nearest_km,
             min(CASE WHEN prec = area THEN km END) AS own_km,
             any_value(dr_no) AS dr_no, any_value(loaded_at) AS loaded_at, any_value(area) AS area
      FROM d GROUP BY rid)
SELECT dr_no, loaded_at, area, nearest_prec, nearest_division, nearest_km, own_km FROM n
"""

STATION_WORKLOAD_BY_YEAR_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, area, lat, lon,
                  CAST(year({duckdb_report_date('date_occ')}) AS INTEGER) AS year FROM {DUCKDB_CRIMES} c),
n AS (SELECT rid, any_value(c.year) AS year,
             arg_min(s.objectid, (CASE WHEN {_LOCATED} THEN {_DIST} ELSE 0 END, s.objectid)) AS objectid
      FROM c JOIN police_stations s ON s.prec = c.area WHERE c.year IS NOT NULL GROUP BY rid)
SELECT objectid, division, year, count(*) AS reports FROM n JOIN police_stations USING (objectid) GROUP BY ALL
"""

WEAPON_MO_AGREEMENT_SQL = f"""
WITH w AS (SELECT DISTINCT code FROM {_CODES_SQL} WHERE regexp_matches(lower(description), 'gun|weapon')),
r AS (SELECT row_number() OVER () AS rid, weapon_used_cd,
             list_filter(regexp_split_to_array(coalesce(mocodes, ''), '\\s+'), lambda x: x <> '') AS toks
      FROM {DUCKDB_CRIMES} c),
h AS (SELECT DISTINCT rid FROM (SELECT rid, unnest(toks) AS code FROM r) JOIN w USING (code))
SELECT r.weapon_used_cd IS NOT NULL AS weapon_recorded, h.rid IS NOT NULL AS weapon_mo_code, count(*) AS reports
FROM r LEFT JOIN h USING (rid) GROUP BY 1, 2
"""
