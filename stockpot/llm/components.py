"""Connected components for distributed graphs and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from stockpot.runtime import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another with its `component`, identified by the smallest node in it.

    `edges` must have two long columns. Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until every component is a star centered on its smallest node. The
    iteration count is logarithmic in the size of the largest component. Neighbors are only aggregated to their
    minimum and joined back, never collected into lists.
    """
    current_edges = materialize(_canonicalize_edges(edges))
    while True:
        child_endpoints = current_edges.select(
            "node", col("parent").alias("lowest"), lit(True).alias("has_parent")
        )
        endpoints = child_endpoints.union(
            current_edges.select("parent", "parent", lit(False))
        )
        is_unconverged = F.max("has_parent") & (count("*") > 1)
        nodes = endpoints.groupBy("node").agg(
            F.min("lowest").alias("lowest"), is_unconverged.alias("is_tangled")
        )
        nodes, metrics = materialize_with_metrics(nodes, tangled=count_if("is_tangled"))
        if not metrics["tangled"]:
            release(current_edges)
            return nodes.select("node", col("lowest").alias("component"))
        large_star = current_edges.join(
            nodes.select(col("node").alias("parent"), "lowest"), "parent"
        )
        large_star = large_star.select("node", col("lowest").alias("parent"))
        min_parents = large_star.groupBy("node").agg(F.min("parent").alias("lowest"))
        small_star = materialize(
            _canonicalize_edges(
                large_star.join(min_parents, "node")
                .select("parent", "lowest")
                .union(min_parents)
            )
        )
        release(current_edges, nodes)
        current_edges = small_star


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    return non_loop_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    ).distinct()


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(adjacency)).min(axis=1)
        )
        if np.array_equal(min_roots, roots):
            return roots
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]
