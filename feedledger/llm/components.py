"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.storage import saved


def connected_components(links: DataFrame, save: Callable[[DataFrame, str], DataFrame] = saved) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it reaches.

    Each pass moves every node to its smallest neighbour and rewrites the links
    between the moved nodes, so the graph shrinks by at least half and a long
    chain takes a logarithmic number of passes. ``save`` writes links and labels to tables.
    Nodes may be of any ordered type; self links keep a lone node in the result.
    Returns (node, component).
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = save(both.where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct(), "links")
    labels = None
    while True:
        moved = save(
            links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("to")), "moved"
        )
        if labels is None:
            labels = moved.withColumnRenamed("to", "component")
        else:
            labels = save(
                labels.join(moved.withColumnRenamed("node", "component"), "component", "left").select(
                    labels["node"], F.coalesce("to", "component").alias("component")
                ),
                "labels",
            )
        left, right = moved.toDF("a", "x"), moved.toDF("b", "y")
        links = save(
            links.join(left, "a").join(right, "b").where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(),
            "links",
        )
        if links.isEmpty():
            return labels
