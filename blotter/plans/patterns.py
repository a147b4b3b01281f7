"""Crimes that belong together: repeats of a crime nearby within days, and open cases whose
modus operandi resembles that of closed ones.

Both are joins on nearness. Rows meet by equal keys (a grid cell and a span of days, or a rare
code) that every true pair shares; the exact distance or similarity is tested on those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import grid_index, haversine_km, located, reach_degrees
from blotter.functions.rules import OPEN_STATUSES
from blotter.functions.text import mo_tokens
from blotter.operators.tokens import token_occurrences
from blotter.operators.versions import latest_per_key
from blotter.plans.common import DUCKDB_CRIMES, dated, duckdb_report_date
from blotter.plans.distance import duckdb_haversine
from blotter.sources.tables import read_crimes

REPEAT_KM = 0.4
REPEAT_DAYS = 14
LINK_DAYS = 30
LINK_SIMILARITY = 0.5
LINK_SHARED_CODES = 2
# Codes whose frequency decides which codes of a report are compared first.
RANKED_CODES = 200


def _spans(day: Column, first: int, last: int, length: int) -> Column:
    """Numbers of the spans of ``length`` days that hold a day from ``first`` to ``last`` days
    after ``day``."""
    return F.sequence(F.floor((day + first) / length), F.floor((day + last) / length))


def near_repeats(reports: DataFrame, km: float = REPEAT_KM, days: int = REPEAT_DAYS) -> DataFrame:
    """``crm_cd, reports, near_repeats, near_repeat_share``. A report is a near repeat when
    another of its crime code occurred 1 to ``days`` days earlier within ``km``. Only reports with
    a place and a date take part.

    Reports of one code, day and place are one row with a count. Earlier reports are offered to
    every grid cell and span of days that they can reach, about three on average; a later one
    looks into its own and stops at the first match, so a crowded cell doesn't list its pairs.
    """
    per_degree = max(1, int(25 / km))  # cells some four times as wide as the reach
    length = 2 * days
    rows = dated(reports.where(located(F.col("lat"), F.col("lon"))))
    places = rows.groupBy("crm_cd", F.unix_date("occ_date").alias("day"), "lat", "lon").agg(F.count("*").alias("n"))
    later = places.select("*", grid_index(F.col("lat"), per_degree).alias("row"),
                          grid_index(F.col("lon"), per_degree).alias("col"), F.floor(F.col("day") / length).alias("span"))
    height, width = reach_degrees(F.col("lat"), km)

    def cells(c: str, half: Column) -> Column:
        return F.explode(F.sequence(*[grid_index(F.col(c) + s * half, per_degree) for s in (-1, 1)]))

    earlier = places.select(F.col("crm_cd").alias("e_crm_cd"), F.col("day").alias("e_day"), F.col("lat").alias("e_lat"),
                            F.col("lon").alias("e_lon"), cells("lat", height).alias("row"), width.alias("width"))
    earlier = earlier.select("*", cells("e_lon", F.col("width")).alias("col"))
    earlier = earlier.select("*", F.explode(_spans(F.col("e_day"), 1, days, length)).alias("span"))
    match = [later["crm_cd"] == earlier["e_crm_cd"], *[later[k] == earlier[k] for k in ("row", "col", "span")]] + [
        earlier["e_day"].between(later["day"] - days, later["day"] - 1),
        haversine_km(later["lat"], later["lon"], earlier["e_lat"], earlier["e_lon"]) <= km]
    followed = later.join(earlier, match, "left_semi").groupBy("crm_cd").agg(F.sum("n").alias("near_repeats"))
    totals = places.groupBy("crm_cd").agg(F.sum("n").alias("reports"))
    found = F.coalesce("near_repeats", F.lit(0).cast("long"))
    return totals.join(followed, "crm_cd", "left").select(
        "crm_cd", "reports", found.alias("near_repeats"), (found / F.col("reports")).alias("near_repeat_share"))


def case_links(reports: DataFrame, days: int = LINK_DAYS, similarity: float = LINK_SIMILARITY,
               shared: int = LINK_SHARED_CODES) -> DataFrame:
    """``open_dr_no, closed_dr_no, shared_codes, similarity``: every open and closed report of one
    crime code at most ``days`` days apart with at least ``shared`` MO codes in common and at
    least ``similarity`` (codes in common over codes in either).

    Each report sorts its codes from rare to common. Two reports as similar as that share one of
    their first few, so only those are joined on; a code found in most reports comes last and
    brings reports together only if they hold nothing rarer. Of several such codes the first
    makes the pair, which keeps it single without a second shuffle.
    """
    counts = token_occurrences(reports).orderBy(F.desc("reports"), "code").limit(RANKED_CODES)
    common = counts.agg(F.map_from_entries(F.collect_list(F.struct("code", "reports")))).scalar()
    rows = dated(reports).select("dr_no", "crm_cd", "status_desc", F.unix_date("occ_date").alias("day"),
                                 F.array_distinct(mo_tokens("mocodes")).alias("found"), common.alias("common"))
    by_rarity = F.array_sort(F.transform("found", lambda c: F.struct(
        F.coalesce(F.element_at("common", c), F.lit(0).cast("long")).alias("reports"), c.alias("code"))))
    n = F.size("codes")
    least = F.greatest(F.lit(shared), F.ceil(n * similarity - 1e-9))
    rows = rows.where(F.size("found") >= shared).select(
        "dr_no", "crm_cd", "status_desc", "day", F.transform(by_rarity, lambda s: s["code"]).alias("codes"))
    rows = rows.withColumn("first", F.slice("codes", F.lit(1), (n - least + 1).cast("int")))

    length = 2 * days + 1
    is_open = F.coalesce(F.col("status_desc").isin(*OPEN_STATUSES), F.lit(False))
    a = rows.where(is_open).select(F.col("dr_no").alias("open_dr_no"), "crm_cd", F.col("day").alias("a_day"),
                                   F.col("codes").alias("a_codes"), F.col("first").alias("a_first"),
                                   F.floor(F.col("day") / length).alias("span"), F.explode("first").alias("code"))
    b = rows.where(~is_open).select(F.col("dr_no").alias("closed_dr_no"), "crm_cd", F.col("day").alias("b_day"),
                                    F.col("codes").alias("b_codes"), F.col("first").alias("b_first"),
                                    F.explode("first").alias("code"))
    b = b.select("*", F.explode(_spans(F.col("b_day"), -days, days, length)).alias("span"))
    pairs = a.join(b, ["crm_cd", "span", "code"]).where(
        (F.abs(F.col("a_day") - F.col("b_day")) <= days)
        & (F.size("a_codes") >= F.size("b_codes") * similarity) & (F.size("b_codes") >= F.size("a_codes") * similarity)
        & (F.array_intersect("a_first", "b_first")[0] == F.col("code")))
    pairs = pairs.withColumn("shared_codes", F.size(F.array_intersect("a_codes", "b_codes")))
    either = F.size("a_codes") + F.size("b_codes") - F.col("shared_codes")
    return pairs.select("open_dr_no", "closed_dr_no", "shared_codes", (F.col("shared_codes") / either).alias("similarity")
                        ).where((F.col("shared_codes") >= shared) & (F.col("similarity") >= similarity))


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return latest_per_key(read_crimes(spark, data_dir, False).select("dr_no", "loaded_at", *columns))


def near_repeats_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_repeats(_current(spark, data_dir, "crm_cd", "date_occ", "lat", "lon"))


def similar_case_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_links(_current(spark, data_dir, "crm_cd", "date_occ", "status_desc", "mocodes"))


_CURRENT = f"""(SELECT *, {duckdb_report_date('date_occ')} AS occ FROM
  (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY loaded_at DESC) AS rn FROM {DUCKDB_CRIMES} c)
  WHERE rn = 1 AND {duckdb_report_date('date_occ')} IS NOT NULL)"""

NEAR_REPEATS_BY_CRIME_TYPE_SQL = f"""
WITH r AS (SELECT dr_no, crm_cd, occ, lat, lon FROM {_CURRENT} WHERE lat <> 0 AND lon <> 0),
f AS (SELECT DISTINCT b.dr_no FROM r a JOIN r b ON a.crm_cd = b.crm_cd AND b.occ - a.occ BETWEEN 1 AND {REPEAT_DAYS}
      WHERE {duckdb_haversine('b.lat', 'b.lon', 'a.lat', 'a.lon')} <= {REPEAT_KM})
SELECT crm_cd, count(*) AS reports, count(f.dr_no) AS near_repeats, count(f.dr_no) / count(*) AS near_repeat_share
FROM r LEFT JOIN f USING (dr_no) GROUP BY crm_cd
"""

SIMILAR_CASE_LINKS_SQL = f"""
WITH r AS (SELECT dr_no, crm_cd, occ, coalesce(status_desc IN ('UNK', 'Invest Cont'), false) AS is_open,
                  list_distinct(list_filter(regexp_split_to_array(mocodes, '\\s+'), lambda x: x <> '')) AS codes
           FROM {_CURRENT}),
p AS (SELECT a.dr_no AS open_dr_no, b.dr_no AS closed_dr_no, len(list_intersect(a.codes, b.codes)) AS s,
             len(a.codes) + len(b.codes) AS n
      FROM r a JOIN r b ON a.crm_cd = b.crm_cd AND a.is_open AND NOT b.is_open AND abs(a.occ - b.occ) <= {LINK_DAYS})
SELECT open_dr_no, closed_dr_no, CAST(s AS INTEGER) AS shared_codes, s / (n - s) AS similarity
FROM p WHERE s >= {LINK_SHARED_CODES} AND s / (n - s) >= {LINK_SIMILARITY}
"""
