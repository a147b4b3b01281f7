"""Readers for the source tables.

Every reader takes the folder that holds one ``<table>.parquet`` dataset per source table.
Readers only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The two crime extracts and the period label each one carries through the analyses.
CRIME_EXTRACTS = (
    ("crimes_2010_2019", "2010_2019"),
    ("crimes_2020_2025", "2020_2025"),
)
# First filing year of each period.
PERIOD_FIRST_YEAR = {"2010_2019": 2010, "2020_2025": 2020}

STATIONS = "police_stations"
MO_CODE_LINES = "mo_code_lines"
ZIP_CENSUS = "zip_census"
ZIP_INCOME = "zip_income"
ZIP_AREA = "zip_area"
SOURCE_TABLES = (
    "crimes_2010_2019",
    "crimes_2020_2025",
    STATIONS,
    ZIP_INCOME,
    ZIP_CENSUS,
    MO_CODE_LINES,
)

# Declared schema of a crime extract; used wherever a reader must not infer types
# (CSV sources, streaming sources), so that codes such as mocodes '0344' stay text.
CRIME_SCHEMA = T.StructType(
    [
        T.StructField("dr_no", T.LongType()),
        T.StructField("date_rptd", T.StringType()),
        T.StructField("date_occ", T.StringType()),
        T.StructField("time_occ", T.IntegerType()),
        T.StructField("area", T.IntegerType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("rpt_dist_no", T.IntegerType()),
        T.StructField("crm_cd", T.IntegerType()),
        T.StructField("crm_cd_desc", T.StringType()),
        T.StructField("mocodes", T.StringType()),
        T.StructField("vict_age", T.IntegerType()),
        T.StructField("vict_sex", T.StringType()),
        T.StructField("vict_descent", T.StringType()),
        T.StructField("premis_cd", T.IntegerType()),
        T.StructField("premis_desc", T.StringType()),
        T.StructField("weapon_used_cd", T.IntegerType()),
        T.StructField("weapon_desc", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_desc", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("cross_street", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
CRIME_COLUMNS = tuple(f.name for f in CRIME_SCHEMA.fields)


def _schema(**columns: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in columns.items():
        schema.add(name, kind)
    return schema


# Declared schemas of all tables that are published as CSV files.
CSV_SCHEMAS = {
    **{name: CRIME_SCHEMA for name, _ in CRIME_EXTRACTS},
    STATIONS: _schema(objectid="integer", division="string", location="string", prec="integer", x="double",
                      y="double"),
    ZIP_INCOME: _schema(zip_code="integer", community="string", estimated_median_income="string"),
    ZIP_CENSUS: _schema(zip_code="integer", total_population="integer", median_age="double", total_males="integer",
                        total_females="integer", total_households="integer", average_household_size="double"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def schema_comparison(first: DataFrame, second: DataFrame) -> list[tuple]:
    """Position-by-position comparison of two schemas.

    Returns ``(position, first_name, first_type, second_name, second_type, matches)``
    for every position up to the longer schema. Reads footers only, no data.
    """
    a, b = first.schema.fields, second.schema.fields
    rows = []
    for i in range(max(len(a), len(b))):
        fa = a[i] if i < len(a) else None
        fb = b[i] if i < len(b) else None
        na, ta = (fa.name, fa.dataType.simpleString()) if fa else (None, None)
        nb, tb = (fb.name, fb.dataType.simpleString()) if fb else (None, None)
        rows.append((i + 1, na, ta, nb, tb, fa is not None and fb is not None and na == nb and ta == tb))
    return rows


def union_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """UNION ALL by position, refused unless names and types agree at every position.

    A positional union of extracts whose columns drifted apart would silently mix fields,
    so the check runs on the schemas before any data is combined.
    """
    bad = [r for r in schema_comparison(first, second) if not r[5]]
    if bad:
        raise ValueError(f"extracts differ by position, refusing to combine: {bad}")
    return first.union(second)


def read_crimes(spark: SparkSession, data_dir: str, with_period: bool = True) -> DataFrame:
    """Both crime extracts as one bag of rows, repeats and later versions included.

    ``period`` ('2010_2019' or '2020_2025') records the extract a row came from.
    """
    (first_name, first_period), (second_name, second_period) = CRIME_EXTRACTS
    first = read_extract(spark, data_dir, first_name)
    second = read_extract(spark, data_dir, second_name)
    if with_period:
        first = first.withColumn("period", F.lit(first_period))
        second = second.withColumn("period", F.lit(second_period))
    return union_by_position(first, second)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATIONS)


def read_mo_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MO_CODE_LINES)


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZIP_CENSUS)


def read_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZIP_INCOME)


def read_zip_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZIP_AREA)
