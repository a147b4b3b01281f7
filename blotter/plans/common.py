"""Column expressions and filters shared by the analyses, defined once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import report_date

# DuckDB spelling of the strict report-date parse, used by the SQL cross-checks.
DUCKDB_REPORT_DATE = (
    "CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} [AP]M') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') AS DATE) END"
)
# Both crime extracts with their period, in DuckDB.
DUCKDB_CRIMES = (
    "(SELECT *, '2010_2019' AS period FROM crimes_2010_2019 "
    "UNION ALL SELECT *, '2020_2025' AS period FROM crimes_2020_2025)"
)


def duckdb_report_date(column: str) -> str:
    return DUCKDB_REPORT_DATE.format(c=column)


def with_occurrence(crimes: DataFrame) -> DataFrame:
    """Adds ``occ_date`` and ``year`` from date_occ (NULL when not in the published form)."""
    return crimes.withColumn("occ_date", report_date("date_occ")).withColumn(
        "year", F.year("occ_date")
    )


def dated(crimes: DataFrame) -> DataFrame:
    """Rows with an occurrence date, with ``occ_date`` and ``year``."""
    return with_occurrence(crimes).where(F.col("occ_date").isNotNull())
