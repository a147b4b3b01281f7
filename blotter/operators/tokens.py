"""Statistics over the MO code tokens of crime reports.

A report's tokens live in an array column; statistics come from one ``posexplode`` and one
aggregation with map-side combine, so a code that occurs in a third of all reports is
pre-counted inside each task before anything is shuffled. Generators and the position
tests stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import mo_tokens


def token_occurrences(crimes: DataFrame, mocodes: str = "mocodes") -> DataFrame:
    """``code, occurrences, reports`` per distinct token text.

    occurrences counts every token; reports counts rows holding the token at least once,
    by counting only the token's first position in its row.
    """
    toks = crimes.select(mo_tokens(mocodes).alias("t")).where(F.size("t") > 0)
    each = toks.select("t", F.posexplode("t").alias("i", "code"))
    first = F.array_position("t", F.col("code")) == F.col("i") + 1
    return each.groupBy("code").agg(
        F.count("*").alias("occurrences"), F.count_if(first).alias("reports")
    )


def token_pairs(crimes: DataFrame, mocodes: str = "mocodes") -> DataFrame:
    """``code_a, code_b, reports``: rows holding both of two different tokens, code_a < code_b.

    Each row's distinct tokens are sorted; every token is paired with the tokens after it,
    so each pair is emitted once per row and the work per row is bounded by that row's own
    token count. Counts are combined map-side before the shuffle.
    """
    toks = crimes.select(F.array_sort(F.array_distinct(mo_tokens(mocodes))).alias("t")).where(
        F.size("t") > 1
    )
    firsts = toks.select("t", F.posexplode("t").alias("i", "code_a"))
    pairs = firsts.select("code_a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("reports"))
