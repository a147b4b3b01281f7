"""The MO code list and how codes are used in crime reports: frequency, unknown codes,
co-occurring pairs, groups of codes that occur together, and the most frequent codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components
from blotter.operators.joins import small_side
from blotter.operators.tokens import token_occurrences, token_pairs
from blotter.plans.common import DUCKDB_CRIMES
from blotter.plans.distance import parse_code_lines
from blotter.sources.tables import read_crimes, read_mo_code_lines

# Rows that must hold both codes before two codes are linked into one group.
LINK_MIN_REPORTS = 50
TOP_CODES = 20


def code_frequency(crimes: DataFrame, codes: DataFrame) -> DataFrame:
    """Per token: occurrences, reports and the smallest description listed for it."""
    described = codes.groupBy("code").agg(F.min("description").alias("description"))
    return token_occurrences(crimes).join(small_side(described), "code", "left").select(
        "code", "occurrences", "reports", "description"
    )


def undefined_codes(crimes: DataFrame, codes: DataFrame) -> DataFrame:
    """Tokens that no code-list row defines (a code listed without description is known)."""
    known = small_side(codes.select("code").distinct())
    return token_occurrences(crimes).join(known, "code", "left_anti")


def code_groups(crimes: DataFrame, min_reports: int = LINK_MIN_REPORTS) -> DataFrame:
    links = token_pairs(crimes).where(F.col("reports") >= min_reports)
    comp = connected_components(links, "code_a", "code_b")
    return comp.select(F.col("vertex").alias("code"), "component")


def top_codes(crimes: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """The ``k`` most frequent tokens with their counts (count descending, then code).

    Counts are exact: the code vocabulary is combined map-side before the shuffle, and the
    cut is a per-partition top-k merged once, so exact counts cost no more than a sketch.
    """
    occ = token_occurrences(crimes)
    return occ.orderBy(F.desc("occurrences"), "code").limit(k).select(
        "code", F.col("occurrences").alias("approx_occurrences")
    )


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_code_lines(read_mo_code_lines(spark, data_dir))


def parse_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _codes(spark, data_dir)


def mo_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_frequency(read_crimes(spark, data_dir, False), _codes(spark, data_dir))


def unknown_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return undefined_codes(read_crimes(spark, data_dir, False), _codes(spark, data_dir))


def mo_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_pairs(read_crimes(spark, data_dir, False))


def mo_code_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_groups(read_crimes(spark, data_dir, False))


def approx_top_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_codes(read_crimes(spark, data_dir, False))


_TOKENS = f"""(SELECT row_number() OVER () AS rid,
        list_filter(regexp_split_to_array(mocodes, '\\s+'), lambda x: x <> '') AS toks
        FROM {DUCKDB_CRIMES} c WHERE mocodes IS NOT NULL)"""
_CODES = """(SELECT CASE WHEN strpos(value, ' ') > 0 THEN value[1:strpos(value, ' ') - 1] ELSE value END AS code,
                    CASE WHEN strpos(value, ' ') > 0 THEN value[strpos(value, ' ') + 1:] END AS description
             FROM mo_code_lines)"""
_OCC = f"""(SELECT code, count(*) AS occurrences, count(DISTINCT rid) AS reports
           FROM (SELECT rid, unnest(toks) AS code FROM {_TOKENS}) GROUP BY code)"""

PARSE_MO_CODES_SQL = f"SELECT code, description FROM {_CODES}"

MO_CODE_FREQUENCY_SQL = f"""
SELECT o.code, o.occurrences, o.reports, d.description
FROM {_OCC} o LEFT JOIN (SELECT code, min(description) AS description FROM {_CODES} GROUP BY code) d
USING (code)
"""

UNKNOWN_MO_CODES_SQL = f"""
SELECT code, occurrences, reports FROM {_OCC} o
WHERE code NOT IN (SELECT code FROM {_CODES})
"""

MO_CODE_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT rid, unnest(toks) AS code FROM {_TOKENS})
SELECT a.code AS code_a, b.code AS code_b, count(*) AS reports
FROM t a JOIN t b ON a.rid = b.rid AND a.code < b.code
GROUP BY 1, 2
"""

APPROX_TOP_MO_CODES_SQL = f"""
SELECT code, occurrences AS approx_occurrences FROM {_OCC} o
ORDER BY occurrences DESC, code LIMIT 20
"""
