"""Connected components of an undirected graph held as an edge DataFrame.

Minimum-label propagation with pointer jumping: every round each vertex takes the smallest
label among itself and its neighbours, then jumps to its label's label. Rounds run as
joins and aggregations; each round's labels are checkpointed to the shared checkpoint
folder so the lineage stays one round deep and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import use_shared_checkpoints


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` for every vertex on at least one edge; component is the
    smallest vertex value of the connected group (in the vertices' own ordering). Labels only
    ever fall, so the rounds end by themselves."""
    use_shared_checkpoints(edges.sparkSession)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).union(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).where(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("vertex")).agg(
        F.least(F.min("b"), F.first("a")).alias("label")
    ).checkpoint()
    changed = True
    while changed:
        offers = both.join(labels, both["a"] == labels["vertex"]).select(
            F.col("b").alias("vertex"), F.col("label")
        )
        merged = labels.union(offers).groupBy("vertex").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("vertex").alias("p_vertex"), F.col("label").alias("p_label"))
        hop = merged.join(parent, merged["label"] == parent["p_vertex"], "left").select(
            "vertex",
            F.least(F.col("label"), F.coalesce(F.col("p_label"), F.col("label"))).alias("label"),
        ).checkpoint()
        changed = not hop.join(labels, ["vertex", "label"], "left_anti").isEmpty()
        labels = hop
    return labels.select("vertex", F.col("label").alias("component"))
