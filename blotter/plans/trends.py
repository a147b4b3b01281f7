"""Report volumes over time: monthly and daily series per area, year-over-year change,
running and rolling totals, and reporting delays.

Raw rows are aggregated to (area, period) first; every window function then runs over that
small per-area series, partitioned by area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import month_start, report_date
from blotter.plans.common import DUCKDB_CRIMES, dated, duckdb_report_date
from blotter.sources.tables import PERIOD_FIRST_YEAR, read_crimes

ROLLING_DAYS = 7
LATE_REPORT_DAYS = 30
# Months of history behind each anomaly score, and the score that flags a month.
ANOMALY_HISTORY_MONTHS = 12
ANOMALY_Z = 3.0
# Decimals kept on reported standard deviations and scores.
STAT_DECIMALS = 6


def monthly_counts(crimes: DataFrame) -> DataFrame:
    d = dated(crimes).where(F.col("area").isNotNull())
    return d.groupBy("area", month_start(F.col("occ_date")).alias("month")).agg(
        F.count("*").alias("reports")
    )


def yearly_change(crimes: DataFrame) -> DataFrame:
    """Reports per (area, year) with the previous calendar year's count (NULL after a gap)."""
    per = dated(crimes).where(F.col("area").isNotNull()).groupBy("area", "year").agg(
        F.count("*").alias("reports")
    )
    w = Window.partitionBy("area").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("reports").over(w))
    out = per.withColumn("prev_reports", prev)
    return out.withColumn(
        "change_pct", (F.col("reports") - F.col("prev_reports")) / F.col("prev_reports") * 100
    )


def running_monthly_totals(crimes: DataFrame) -> DataFrame:
    w = Window.partitionBy("area").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_counts(crimes).withColumn("cumulative_reports", F.sum("reports").over(w))


def rolling_daily_counts(crimes: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Daily counts per area with the total over the trailing ``days`` calendar days; a
    RANGE frame over the day number skips days without rows."""
    d = dated(crimes).where(F.col("area").isNotNull())
    per = d.groupBy("area", F.col("occ_date").alias("day")).agg(F.count("*").alias("reports"))
    w = (
        Window.partitionBy("area")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return per.withColumn("reports_7d", F.sum("reports").over(w))


def _with_delay(crimes: DataFrame) -> DataFrame:
    return (
        crimes.withColumn("occ_date", report_date("date_occ"))
        .withColumn("rptd_date", report_date("date_rptd"))
        .withColumn("delay_days", F.datediff("rptd_date", "occ_date"))
    )


def reporting_delays(crimes: DataFrame, late_days: int = LATE_REPORT_DAYS) -> DataFrame:
    d = _with_delay(crimes).where(
        F.col("occ_date").isNotNull() & F.col("rptd_date").isNotNull() & F.col("area").isNotNull()
    )
    return d.groupBy("area", F.year("rptd_date").alias("rptd_year")).agg(
        F.count("*").alias("reports"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.count_if(F.col("delay_days") >= late_days).alias("late_reports"),
    )


def late_reports(crimes: DataFrame) -> DataFrame:
    """Rows occurring before their extract's first filing year, per (period, occ_year)."""
    first_year = None
    for period, year in PERIOD_FIRST_YEAR.items():
        cond = F.col("period") == period
        first_year = F.when(cond, year) if first_year is None else first_year.when(cond, year)
    d = _with_delay(crimes).where(F.col("occ_date").isNotNull())
    d = d.withColumn("occ_year", F.year("occ_date")).where(F.col("occ_year") < first_year)
    return d.groupBy("period", "occ_year").agg(
        F.count("*").alias("reports"), F.max("delay_days").alias("max_delay_days")
    )


def monthly_anomalies(crimes: DataFrame, history: int = ANOMALY_HISTORY_MONTHS,
                      threshold: float = ANOMALY_Z) -> DataFrame:
    """Area-months whose report count lies ``threshold`` or more standard deviations from the
    area's mean over the previous ``history`` calendar months, however few reports those hold.

    Months without reports count as 0: each area's months from its first to its last are
    generated with ``sequence`` and left-joined to the counts, so gaps are scored too. The
    window runs per area over that small dense series.
    """
    counts = monthly_counts(crimes)
    span = counts.groupBy("area").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    grid = span.select(
        "area", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    dense = grid.join(counts, ["area", "month"], "left").withColumn(
        "reports", F.coalesce(F.col("reports"), F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("area").orderBy("month").rowsBetween(-history, -1)
    scored = (
        dense.withColumn("trailing_mean", F.avg("reports").over(w))
        .withColumn("trailing_sd", F.stddev_samp("reports").over(w))
        .withColumn("n", F.count("reports").over(w))
        .where((F.col("n") == history) & (F.col("trailing_sd") > 0))
        .withColumn("z_score", (F.col("reports") - F.col("trailing_mean")) / F.col("trailing_sd"))
    )
    return scored.where(F.abs("z_score") >= threshold).select(
        "area", "month", "reports", "trailing_mean",
        F.round("trailing_sd", STAT_DECIMALS).alias("trailing_sd"),
        F.round("z_score", STAT_DECIMALS).alias("z_score"),
    )


def delay_quantiles(crimes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per crime code: dated reports, mean delay and approximate median and 90th percentile
    of the days from occurrence to filing (quantile sketches merge map-side)."""
    d = _with_delay(crimes).where(F.col("delay_days").isNotNull())
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    return d.groupBy("crm_cd").agg(
        F.count("*").alias("reports"), F.avg("delay_days").alias("avg_delay_days"), q.alias("q")
    ).select(
        "crm_cd", "reports", "avg_delay_days",
        F.col("q")[0].cast("int").alias("p50_delay_days"), F.col("q")[1].cast("int").alias("p90_delay_days"),
    )


def monthly_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_anomalies(read_crimes(spark, data_dir, False))


def report_delay_quantiles_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_quantiles(read_crimes(spark, data_dir, False))


def monthly_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(read_crimes(spark, data_dir, False))


def yoy_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_change(read_crimes(spark, data_dir, False))


def running_monthly_total_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_monthly_totals(read_crimes(spark, data_dir, False))


def rolling_7day_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_daily_counts(read_crimes(spark, data_dir, False))


def report_delay_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_delays(read_crimes(spark, data_dir, False))


def late_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_reports(read_crimes(spark, data_dir))


_D = duckdb_report_date("date_occ")
_R = duckdb_report_date("date_rptd")

MONTHLY_COUNTS_BY_AREA_SQL = f"""
SELECT area, CAST(date_trunc('month', {_D}) AS DATE) AS month, count(*) AS reports
FROM {DUCKDB_CRIMES} c WHERE {_D} IS NOT NULL AND area IS NOT NULL GROUP BY 1, 2
"""

YOY_CHANGE_BY_AREA_SQL = f"""
WITH y AS (SELECT area, CAST(year({_D}) AS INTEGER) AS year, count(*) AS reports
           FROM {DUCKDB_CRIMES} c WHERE {_D} IS NOT NULL AND area IS NOT NULL GROUP BY 1, 2)
SELECT a.area, a.year, a.reports, p.reports AS prev_reports,
       (a.reports - p.reports) / p.reports * 100 AS change_pct
FROM y a LEFT JOIN y p ON a.area = p.area AND p.year = a.year - 1
"""

RUNNING_MONTHLY_TOTAL_BY_AREA_SQL = f"""
SELECT area, month, reports,
       CAST(sum(reports) OVER (PARTITION BY area ORDER BY month) AS BIGINT) AS cumulative_reports
FROM ({MONTHLY_COUNTS_BY_AREA_SQL}) m
"""

ROLLING_7DAY_COUNTS_BY_AREA_SQL = f"""
WITH d AS (SELECT area, {_D} AS day, count(*) AS reports
           FROM {DUCKDB_CRIMES} c WHERE {_D} IS NOT NULL AND area IS NOT NULL GROUP BY 1, 2)
SELECT a.area, a.day, a.reports, CAST(sum(b.reports) AS BIGINT) AS reports_7d
FROM d a JOIN d b ON a.area = b.area AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.area, a.day, a.reports
"""

REPORT_DELAY_BY_AREA_YEAR_SQL = f"""
SELECT area, CAST(year(r) AS INTEGER) AS rptd_year, count(*) AS reports,
       avg(r - o) AS avg_delay_days, CAST(max(r - o) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE r - o >= 30) AS late_reports
FROM (SELECT area, {_D} AS o, {_R} AS r FROM {DUCKDB_CRIMES} c)
WHERE o IS NOT NULL AND r IS NOT NULL AND area IS NOT NULL
GROUP BY 1, 2
"""

LATE_REPORT_COUNTS_SQL = f"""
SELECT period, CAST(year(o) AS INTEGER) AS occ_year, count(*) AS reports,
       CAST(max(r - o) AS INTEGER) AS max_delay_days
FROM (SELECT period, {_D} AS o, {_R} AS r FROM {DUCKDB_CRIMES} c)
WHERE o IS NOT NULL AND year(o) < CASE period WHEN '2010_2019' THEN 2010 ELSE 2020 END
GROUP BY 1, 2
"""

MONTHLY_COUNT_ANOMALIES_SQL = f"""
WITH m AS ({MONTHLY_COUNTS_BY_AREA_SQL}),
span AS (SELECT area, min(month) AS lo, max(month) AS hi FROM m GROUP BY area),
grid AS (SELECT area, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
d AS (SELECT g.area, g.month, CAST(coalesce(m.reports, 0) AS BIGINT) AS reports
      FROM grid g LEFT JOIN m USING (area, month)),
s AS (SELECT *, avg(reports) OVER w AS trailing_mean, stddev_samp(reports) OVER w AS trailing_sd,
             count(reports) OVER w AS n
      FROM d WINDOW w AS (PARTITION BY area ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT area, month, reports, trailing_mean, round(trailing_sd, 6) AS trailing_sd,
       round((reports - trailing_mean) / trailing_sd, 6) AS z_score
FROM s WHERE n = 12 AND trailing_sd > 0 AND abs((reports - trailing_mean) / trailing_sd) >= 3
"""
