"""Data management for the crime extracts: schema check, profiling, de-duplication, report
versions, validation with quarantine, and year-partitioned storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import report_date
from blotter.functions.geo import located
from blotter.functions.text import is_blank
from blotter.operators.joins import small_side
from blotter.operators.versions import merge_latest, read_current
from blotter.plans.common import DUCKDB_CRIMES, duckdb_report_date, with_occurrence
from blotter.session import run_folder
from blotter.sources.tables import (
    CRIME_COLUMNS,
    CRIME_EXTRACTS,
    read_crimes,
    read_extract,
    read_stations,
    schema_comparison,
    union_by_position,
)

SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("first_type", T.StringType()),
        T.StructField("second_name", T.StringType()),
        T.StructField("second_type", T.StringType()),
        T.StructField("matches", T.BooleanType()),
    ]
)


def schema_check(spark: SparkSession, first: DataFrame, second: DataFrame) -> DataFrame:
    """Position-by-position comparison of the two extracts' schemas (footers only)."""
    return spark.createDataFrame(schema_comparison(first, second), SCHEMA_CHECK_SCHEMA)


def column_profile(df: DataFrame, period: str) -> DataFrame:
    """Missing, blank and zero values of every column in one scan of ``df``.

    One aggregation computes all counters; the single result row is turned into one row per
    column with ``explode`` over an array of structs.
    """
    aggs, cols = [F.count("*").alias("__rows")], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
        if isinstance(field.dataType, T.NumericType):
            aggs.append(F.count_if(c == 0).alias(f"z{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"z{i}"))
        cols.append(field.name)
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"b{i}").alias("blanks"),
                F.col(f"z{i}").alias("zeros"),
            )
            for i, name in enumerate(cols)
        ]
    )
    return one.select(F.lit(period).alias("period"), F.col("__rows").alias("rows"), F.explode(rows).alias("c")).select(
        "period", "c.column_name", "rows", "c.nulls", "c.blanks", "c.zeros"
    )


def deduplicate(crimes: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULL equal to NULL); later versions are kept."""
    return crimes.distinct()


def version_audit(crimes: DataFrame) -> DataFrame:
    """Report numbers on two or more rows with their version history.

    Rows are first aggregated per (dr_no, loaded_at) with a map-side partial step, so copies
    of one version collapse inside each task even when they are a large share of the input;
    only distinct versions reach the per-report aggregation.
    """
    per_version = crimes.groupBy("dr_no", "loaded_at").agg(
        F.count("*").alias("n"), F.min("status_desc").alias("lo"), F.max("status_desc").alias("hi")
    )
    return (
        per_version.groupBy("dr_no")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count("loaded_at").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.coalesce(F.min("lo") != F.max("hi"), F.lit(False)).alias("status_changed"),
        )
        .where(F.col("rows") >= 2)
    )


def status_changes(crimes: DataFrame) -> DataFrame:
    """Transitions between consecutive versions of each report, counted per status pair.

    Copies of a version collapse map-side in the (dr_no, loaded_at) aggregation; the window
    over each report's versions then sees distinct versions only.
    """
    versions = crimes.groupBy("dr_no", "loaded_at").agg(F.max("status_desc").alias("status_desc"))
    w = Window.partitionBy("dr_no").orderBy("loaded_at")
    pairs = versions.select(
        F.lag("status_desc").over(w).alias("from_status"),
        F.col("status_desc").alias("to_status"),
        F.row_number().over(w).alias("n"),
    ).where(F.col("n") > 1)
    return pairs.groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))


def failure_reasons(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds ``reasons``: the checks a row fails, sorted; empty when it passes them all."""
    precs = small_side(stations.select(F.col("prec").alias("__prec")).distinct())
    j = crimes.join(precs, crimes["area"] == precs["__prec"], "left")
    checks = [
        ("age", F.col("vict_age").isNull() | (F.col("vict_age") < 0)),
        ("area", F.col("__prec").isNull()),
        ("coords", ~located(F.col("lat"), F.col("lon"))),
        ("date", report_date("date_occ").isNull()),
        ("status", F.col("status_desc").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return j.withColumn("reasons", reasons).drop("__prec")


def validate(crimes: DataFrame, stations: DataFrame, out_dir: str) -> tuple[str, str]:
    """Writes passing rows, with the columns of ``crimes``, to ``<out_dir>/clean`` and failing
    rows, with their reasons, to ``<out_dir>/quarantine``; either may be empty. Returns the two
    folders."""
    checked = failure_reasons(crimes, stations)
    clean, quarantine = f"{out_dir}/clean", f"{out_dir}/quarantine"
    checked.where(F.size("reasons") == 0).select(*crimes.columns).write.parquet(clean)
    checked.where(F.size("reasons") > 0).write.parquet(quarantine)
    return clean, quarantine


def write_by_year(crimes: DataFrame, out_dir: str) -> None:
    """All rows plus ``occ_year`` as a dataset partitioned by occurrence year, replacing
    earlier contents; undated rows land in the NULL partition.

    Rows are brought together by year before they are written, so that a year has few files.
    Adaptive execution splits the large years over several tasks and joins the small ones.
    """
    d = with_occurrence(crimes).withColumn("occ_year", F.col("year")).drop("occ_date", "year")
    d.hint("rebalance", "occ_year").write.mode("overwrite").partitionBy("occ_year").parquet(out_dir)


def stratified_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42,
                      by: str = "area", fractions: dict | None = None) -> DataFrame:
    """Bernoulli sample of rows read straight from Parquet files: each row is kept independently
    with its stratum's probability (``fractions[value]``, else ``fraction``). The draw is a hash
    of the seed, the file's name and the row's place in it, so repeated rows are drawn apart and
    the same files and seed give the same sample however Spark splits them."""
    p = F.lit(fraction)
    if fractions:
        m = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(m[F.col(by)], p)
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return df.where(F.pmod(place, F.lit(2**40)) < p * 2**40)


def age_quantiles(crimes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per crime code: victims (exact) and approximate median and 90th percentile age.
    The quantile sketches merge map-side; no task sorts a whole group."""
    v = crimes.where(F.col("vict_age") > 0)
    q = F.percentile_approx("vict_age", [0.5, 0.9], accuracy)
    return v.groupBy("crm_cd").agg(F.count("*").alias("victims"), q.alias("q")).select(
        "crm_cd", "victims", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def extract_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    (a, _), (b, _) = CRIME_EXTRACTS
    return schema_check(spark, read_extract(spark, data_dir, a), read_extract(spark, data_dir, b))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [column_profile(read_extract(spark, data_dir, name), period) for name, period in CRIME_EXTRACTS]
    return parts[0].unionByName(parts[1])


def dedupe_crime_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "dedupe_crime_reports")
    deduplicate(read_crimes(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def latest_crime_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "latest_crime_reports")
    merge_latest(spark, read_crimes(spark, data_dir), target)
    return read_current(spark, target).select(*CRIME_COLUMNS, "period")


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_audit(read_crimes(spark, data_dir, False))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_changes(read_crimes(spark, data_dir, False))


def validate_crime_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "validate_crime_reports")
    _, quarantine = validate(read_crimes(spark, data_dir), read_stations(spark, data_dir), out)
    return spark.read.parquet(quarantine).select("dr_no", "loaded_at", "period", "reasons")


def partition_reports_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "partition_reports_by_year")
    write_by_year(read_crimes(spark, data_dir), out)
    written = spark.read.parquet(out)
    return written.groupBy(F.col("occ_year").cast("int").alias("occ_year")).agg(F.count("*").alias("rows"))


def sample_reports_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    first, second = (stratified_sample(read_extract(spark, data_dir, name)).withColumn("period", F.lit(period))
                     for name, period in CRIME_EXTRACTS)
    return union_by_position(first, second)


def approx_age_quantiles_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_quantiles(read_crimes(spark, data_dir, False))


_D = duckdb_report_date("date_occ")
_COLS = ", ".join(CRIME_COLUMNS)

DEDUPE_CRIME_REPORTS_SQL = f"SELECT DISTINCT {_COLS}, period FROM {DUCKDB_CRIMES} c"

LATEST_CRIME_REPORTS_SQL = f"""
SELECT {_COLS}, period FROM (
  SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY loaded_at DESC, period DESC) AS rn
  FROM {DUCKDB_CRIMES} c) WHERE rn = 1
"""

DUPLICATE_REPORT_AUDIT_SQL = f"""
SELECT dr_no, count(*) AS rows, count(DISTINCT loaded_at) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT status_desc) >= 2 AS status_changed
FROM {DUCKDB_CRIMES} c GROUP BY dr_no HAVING count(*) >= 2
"""

STATUS_TRANSITIONS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (dr_no, loaded_at) dr_no, loaded_at, status_desc FROM {DUCKDB_CRIMES} c),
p AS (SELECT lag(status_desc) OVER (PARTITION BY dr_no ORDER BY loaded_at) AS from_status,
             status_desc AS to_status,
             row_number() OVER (PARTITION BY dr_no ORDER BY loaded_at) AS n FROM v)
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE n > 1 GROUP BY 1, 2
"""

VALIDATE_CRIME_REPORTS_SQL = f"""
SELECT dr_no, loaded_at, period, reasons FROM (
  SELECT dr_no, loaded_at, period,
         list_filter([CASE WHEN vict_age IS NULL OR vict_age < 0 THEN 'age' END,
                      CASE WHEN area IS NULL OR area NOT IN (SELECT prec FROM police_stations) THEN 'area' END,
                      CASE WHEN lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0 THEN 'coords' END,
                      CASE WHEN {_D} IS NULL THEN 'date' END,
                      CASE WHEN status_desc IS NULL THEN 'status' END], lambda x: x IS NOT NULL) AS reasons
  FROM {DUCKDB_CRIMES} c)
WHERE len(reasons) > 0
"""

PARTITION_REPORTS_BY_YEAR_SQL = f"""
SELECT CAST(year({_D}) AS INTEGER) AS occ_year, count(*) AS rows FROM {DUCKDB_CRIMES} c GROUP BY 1
"""


def _profile_sql() -> str:
    from blotter.sources.tables import CRIME_SCHEMA

    parts = []
    for table, period in CRIME_EXTRACTS:
        for f in CRIME_SCHEMA.fields:
            c = f.name
            blanks = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_replace({c}, '\\s', '', 'g') = '')"
                      if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT)")
            zeros = (f"count(*) FILTER (WHERE {c} = 0)" if isinstance(f.dataType, T.NumericType)
                     else "CAST(0 AS BIGINT)")
            parts.append(
                f"SELECT '{period}' AS period, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {blanks} AS blanks, {zeros} AS zeros "
                f"FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


DATA_QUALITY_PROFILE_SQL = _profile_sql()
