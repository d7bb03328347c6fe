"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lanetrace.operators.joins import join_lookup
from lanetrace.session import checkpoint, checkpoint_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edge_list`` has two integer columns. Large-star and small-star steps (Kiveris et al. 2014)
    alternate until every component is a star, which takes few iterations even for a long chain.
    Each step is a min aggregation and a lookup join, so the neighbours of a high-degree node are
    never collected in a single task.
    """
    edges = edge_list.toDF("a", "b").where("a != b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while True:
        edges = checkpoint(edges.distinct())
        neighbours = edges.union(edges.select("root", "node")).groupBy("node")
        min_neighbours, metrics = checkpoint_with_metrics(
            neighbours.agg(F.min("root").alias("lowest"), count("*").alias("degree")),
            n_unsettled="count_if(lowest < node AND degree > 1)",
        )
        if not metrics["n_unsettled"]:
            return edges
        root_updates = min_neighbours.where("lowest < node").selectExpr(
            "node AS root", "lowest"
        )
        edges = join_lookup(edges, root_updates, "root").selectExpr(
            "node", "least(root, lowest) AS root"
        )
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        edges = join_lookup(edges, min_neighbours, "node").selectExpr(
            "IF(root = lowest, node, root) AS node", "lowest AS root"
        )
