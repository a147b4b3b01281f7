"""Current crime reports as a fact table with lookup tables for their codes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.quality import LATEST_CRIME_REPORTS_SQL, latest_crime_reports
from blotter.session import run_folder

# Lookup table: the fact table's code column and the column that describes it.
DIMENSIONS = {
    "crime": ("crm_cd", "crm_cd_desc"),
    "premise": ("premis_cd", "premis_desc"),
    "weapon": ("weapon_used_cd", "weapon_desc"),
    "status": ("status", "status_desc"),
}


def code_descriptions(reports: DataFrame) -> DataFrame:
    """``dimension, code, description, reports`` for every code in use: the description found on
    most of its reports (ties to the smallest text) and how many reports hold it. All codes are
    read in one pass; equal rows are counted before they are sent anywhere."""
    each = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(code).cast("string").alias("code"),
                              F.col(text).alias("text")) for name, (code, text) in DIMENSIONS.items()])
    texts = reports.select(F.inline(each)).where(F.col("code").isNotNull()).groupBy("dimension", "code", "text").agg(
        F.count("*").alias("n"))
    best = F.min(F.when(F.col("text").isNotNull(), F.struct(-F.col("n"), F.col("text").alias("text"))))
    return texts.groupBy("dimension", "code").agg(best["text"].alias("description"), F.sum("n").alias("reports"))


def check_references(facts: DataFrame, lookup: DataFrame, code: str) -> None:
    """Raises unless every code in ``facts`` has exactly one row in ``lookup``."""
    rows = lookup.groupBy(code).agg(F.count("*").alias("rows"))
    used = facts.where(F.col(code).isNotNull()).select(code).distinct()
    wrong = used.join(rows, code, "left").where(F.coalesce("rows", F.lit(0)) != 1).select(code).take(5)
    if wrong:
        raise ValueError(f"codes of {code} without exactly one lookup row, such as {[r[0] for r in wrong]}")


def write_star_schema(spark: SparkSession, reports: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``<out_dir>/facts`` (the reports without descriptions) and a lookup table
    ``<out_dir>/<dimension>`` per code, each replacing earlier output, and checks that they fit.
    Returns the lookup rows with the number of reports of each."""
    facts_path, all_path = f"{out_dir}/facts", f"{out_dir}/codes"
    reports.drop(*[text for _, text in DIMENSIONS.values()]).write.mode("overwrite").parquet(facts_path)
    code_descriptions(reports).write.mode("overwrite").parquet(all_path)
    facts, codes = spark.read.parquet(facts_path), spark.read.parquet(all_path)

    def write_lookup(name: str) -> None:
        code, text = DIMENSIONS[name]
        rows = codes.where(F.col("dimension") == name).select(
            F.col("code").cast(facts.schema[code].dataType).alias(code), F.col("description").alias(text))
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        check_references(facts, spark.read.parquet(f"{out_dir}/{name}"), code)

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        list(pool.map(write_lookup, DIMENSIONS))
    return codes


def crime_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, "crime_star_schema")
    return write_star_schema(spark, latest_crime_reports(spark, data_dir), out)


CRIME_STAR_SCHEMA_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS dimension, CAST(code AS VARCHAR) AS code, arg_min(text, (-n, text)) AS description,
       CAST(sum(n) AS BIGINT) AS reports
FROM (SELECT {code} AS code, {text} AS text, count(*) AS n FROM ({LATEST_CRIME_REPORTS_SQL}) GROUP BY 1, 2)
WHERE code IS NOT NULL GROUP BY code"""
    for name, (code, text) in DIMENSIONS.items())
