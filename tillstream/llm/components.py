"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from tillstream.llm.staging import stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label the nodes in (``doc_id``, ``other_id``) pairs with their ``component_id``.

    The ``component_id`` is the smallest id in the component, and that node is omitted from the
    output. In each iteration, every node takes its smallest neighbour as its parent, the edge to
    that parent is redirected to the grandparent (pointer jumping), and all other edges are
    redirected to their endpoints' parents. Even long chains converge in O(log n) iterations.
    """
    edges = stage(_orient_edges(pairs, "doc_id", "other_id"), "edges")
    while True:
        neighbour_bounds = edges.groupBy("high").agg(
            F.min("low").alias("up"), F.max("low").alias("last")
        )
        parents = stage(neighbour_bounds, "parents")
        conflicting_parents = parents.filter("up != last").select("up")
        non_root_parents = parents.select("up").join(
            parents.select(col("high").alias("up")), "up", "semi"
        )
        if conflicting_parents.union(non_root_parents).isEmpty():
            return parents.select(
                col("high").alias("doc_id"), col("up").alias("component_id")
            )

        low_parents = parents.select(
            col("high").alias("low"), col("up").alias("above_low")
        )
        redirected_edges = (
            edges.join(parents, "high")
            .join(low_parents, "low", "left")
            .selectExpr(
                "if(low = up, high, up) AS one", "coalesce(above_low, low) AS other"
            )
        )
        edges = stage(
            _orient_edges(redirected_edges, "one", "other").distinct(), "edges"
        )


def _orient_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    edges = pairs.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return edges.filter("high > low")
