"""Per-group top-k.

Both forms filter on a literal bound right after the window, which lets Spark insert a
``WindowGroupLimit`` before the shuffle: each map task keeps only its local top rows per
group, so a hot group never ships all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "ranking") -> DataFrame:
    """Rows whose rank within ``by`` is at most ``k``; equal values share a rank and the
    next rank skips, so a group can return more than ``k`` rows. An empty ``by`` ranks the
    whole input (use only on an already aggregated, bounded input)."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_k_exact(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                position_col: str = "ranking") -> DataFrame:
    """Exactly ``k`` positions per group (fewer if the group is smaller); ``order`` must be a
    total order for the result to be repeatable."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)
