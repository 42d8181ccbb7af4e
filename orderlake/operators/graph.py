"""Connected components by iterative minimum-label propagation.

Each round, every vertex takes the smallest label among itself and its
neighbours, then labels are shortcut through the vertex they point to
(pointer jumping), which roughly halves path lengths per round.  Rounds stop
when no label changes; every round's labels are checkpointed to cut the
lineage.  Edge joins go through the skew-aware join, so a vertex with a huge
number of neighbours does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlake.operators.joins import find_hot_keys, skew_aware_left_join
from orderlake.session import checkpointed, release_finished


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` -> ``(id, component)``; the
    component is the smallest vertex id in it."""
    und = checkpointed(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst")).distinct())
    labels = checkpointed(vertices.select("id", F.col("id").alias("label")).distinct())
    hubs = find_hot_keys(und, "dst")  # the edges never change, nor do their hot vertices
    while True:
        from_neighbours = skew_aware_left_join(und, labels, "dst", "id", hot=hubs).select(
            F.col("src").alias("id"), "label")
        candidate = checkpointed(labels.unionByName(from_neighbours)
                                 .groupBy("id").agg(F.min("label").alias("label")))
        # pointer jumping: adopt the label of the vertex the label names
        jumped = skew_aware_left_join(
            candidate, candidate.select(F.col("id").alias("lid"), F.col("label").alias("l2")),
            "label", "lid")
        updated = jumped.select("id", F.least("label", F.coalesce("l2", "label")).alias("label"))
        updated = checkpointed(updated)
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        del from_neighbours, candidate, jumped, updated
        release_finished(und.sparkSession)
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))
