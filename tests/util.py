"""Small input tables built inside the tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.sources.tables import CRIME_SCHEMA

T0 = dt.datetime(2020, 1, 10, 12, 0, 0)


def crimes(spark: SparkSession, rows: list[dict], with_period: bool = False) -> DataFrame:
    """Crime rows with every column of the extracts; unspecified columns are NULL."""
    schema = CRIME_SCHEMA
    if with_period:
        schema = T.StructType(CRIME_SCHEMA.fields + [T.StructField("period", T.StringType())])
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def stations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(objectid, division, prec, x, y) rows."""
    return spark.createDataFrame(
        [(o, d, f"{o} MAIN ST", p, x, y) for o, d, p, x, y in rows],
        "objectid int, division string, location string, prec int, x double, y double",
    )


def code_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in lines], "value string")
