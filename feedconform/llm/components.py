"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedconform.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b`` (long). Each pass points every node
    at its smallest neighbour or itself and then merges the nodes so joined, so
    the edge table shrinks until none is left. A node with any number of
    neighbours is handled by partial aggregation; no neighbour list is built.
    Self-loops and repeated edges are allowed; an empty table gives no rows.
    """
    edges = staged(edges.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.selectExpr("b", "a"))
        hooks = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                       .select("node", F.least("node", "near").alias("component")), "hooks")
        to_a = hooks.select(F.col("node").alias("a"), F.col("component").alias("ca"))
        to_b = hooks.select(F.col("node").alias("b"), F.col("component").alias("cb"))
        edges = staged(edges.join(to_a, "a").join(to_b, "b").where("ca <> cb")
                       .selectExpr("least(ca, cb) AS a", "greatest(ca, cb) AS b").distinct(), "edges")
        if labels is None:
            labels = hooks
        else:
            step = hooks.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = staged(labels.join(step, "component", "left")
                            .select("node", F.coalesce("next", "component").alias("component")), "labels")
    return labels if labels is not None else edges.selectExpr("a AS node", "b AS component")
