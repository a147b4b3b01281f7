"""Joins against dimension tables with a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task. Beyond it the join is
# left to Spark (sort-merge or shuffled hash join, re-planned by adaptive execution).
BROADCAST_ROW_LIMIT = 200_000


def small_side(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``row_limit`` rows, else unchanged.

    The count runs one small job over the dimension only, so the broadcast decision rests on
    a measured size rather than a file-size estimate.
    """
    return F.broadcast(dim) if dim.limit(row_limit + 1).count() <= row_limit else dim


def require_bounded(dim: DataFrame, row_limit: int, what: str) -> DataFrame:
    """``dim`` unchanged after checking it has at most ``row_limit`` rows; raises otherwise.
    Used before a dimension is folded into one array row that every task receives."""
    if dim.limit(row_limit + 1).count() > row_limit:
        raise ValueError(f"{what} has more than {row_limit} rows; use a join instead of an array lookup")
    return dim


def lookup_default(df: DataFrame, dim: DataFrame, left_key: Column, dim_key: str, value: str,
                   out: str, default: str) -> DataFrame:
    """Attach ``dim[value]`` as ``out`` without dropping or multiplying rows.

    ``dim`` is reduced to one row per key (the smallest value), then left-joined; missing
    keys and NULL keys get ``default``.
    """
    one = dim.groupBy(dim_key).agg(F.min(value).alias("__value"))
    joined = df.join(small_side(one), left_key == one[dim_key], "left")
    return joined.withColumn(out, F.coalesce(F.col("__value"), F.lit(default))).drop(
        "__value", one[dim_key]
    )
