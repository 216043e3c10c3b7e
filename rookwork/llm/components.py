"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, count

from rookwork.operators.joins import lookup_join
from rookwork.sources.storage import ScratchDir


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each `node` to the smallest node in its component (`root`), omitting the roots themselves.

    Each input edge must point from a `node` to a smaller `root`. Large-star and small-star steps (Kiveris et al. 2014)
    alternate until convergence, which in practice takes a number of iterations logarithmic in the component size. Each
    step is a min aggregation and a join, so adjacency lists are never collected. Each iteration is checkpointed to the
    scratch directory.
    """
    edges = scratch.keep(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    edges_with_min = lookup_join(
        edges,
        edges.groupBy("node").agg(F.min("root").alias("smallest")),
        ["node"],
        "inner",
    )
    return edges_with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, false, root, true) AS (vertex, is_root)"
    )
    vertex_stats = endpoints.groupBy("vertex").agg(
        count("*").alias("degree"), bool_and("is_root").alias("only_root")
    )
    return vertex_stats.where("degree > 1 AND NOT only_root").count() == 0
