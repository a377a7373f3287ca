"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to a representative node that identifies its ``component``.

    Each step merges every node into the neighbour with the lowest hash. This shrinks the graph by a
    constant factor regardless of topology, so even a long chain takes a logarithmic number of steps, each
    cheaper than the last.
    """
    edges = materialize(edges, "edges")
    mappings = [_select_merge_targets(edges, step=0)]
    while not (
        edges := materialize(_contract_edges(edges, mappings[-1]), "edges")
    ).isEmpty():
        mappings.append(_select_merge_targets(edges, step=len(mappings)))

    # Compose the mappings in reverse, smallest first, so the full node set is joined only once.
    resolved = mappings.pop()
    while mappings:
        final_labels = resolved.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        joined = mappings.pop().join(final_labels, "component", "left")
        resolved = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return resolved


def _select_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours.

    The result is materialized because high-degree nodes cause skew, and Spark splits a skewed join only if both
    sides come directly from a shuffle.
    """
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(step), column).alias("draw"), F.col(column).alias("end")
        )
        for column in "ab"
    )
    targets = (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min("candidate")["end"].alias("component"))
    )
    return materialize(targets, "merge-targets")


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for column in "ab":
        edges = edges.join(targets.toDF(column, f"new_{column}"), column)
    relabelled = edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    )
    return relabelled.filter(F.col("a") != F.col("b")).distinct()
