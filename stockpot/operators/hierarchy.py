"""Flatten parent-child hierarchies, like Oracle's CONNECT BY."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
)

from stockpot.functions.columns import column
from stockpot.operators.ordering import asc, with_global_row_number
from stockpot.runtime import materialize_with_metrics


def flatten_hierarchy(
    df: DataFrame,
    key: str,
    parent: str,
    label: str,
    start_with: Column | None = None,
    separator: str = "/",
) -> DataFrame:
    """Return the rows reachable from a root, with their position in the hierarchy. `key` must be unique.

    Roots are the rows matching `start_with`, by default those with a null parent. Rows in or below a cycle, and
    orphaned subtrees, are dropped. Adds `depth` (1 for roots), `path` (labels from the root down, each prefixed with
    `separator`), `root_label`, `is_leaf` and `row_order` (depth-first, siblings by label with nulls last, then by key).
    """
    is_root = column(parent).isNull() if start_with is None else start_with
    segment = struct(
        column(label).isNull().alias("unnamed"),
        column(label).alias("label"),
        column(key).alias("key"),
    )
    edges = df.filter(is_root | column(parent).isNotNull()).select(
        column(key).alias("_node"),
        when(is_root, None).otherwise(column(parent)).alias("_above"),
        array(segment).alias("_trail"),
    )
    labels = col("_trail.label")
    paths = with_global_row_number(
        _build_root_paths(edges), [asc("_trail")], "row_order"
    ).select(
        "_node",
        size("_trail").alias("depth"),
        concat(
            lit(separator), array_join(labels.cast("array<string>"), separator, "")
        ).alias("path"),
        labels[0].alias("root_label"),
        "row_order",
    )
    parents = edges.select("_above").distinct()
    joined = df.join(paths, column(key) == col("_node")).join(
        parents, col("_node") == col("_above"), "left"
    )
    return joined.withColumn("is_leaf", col("_above").isNull()).drop("_node", "_above")


def _build_root_paths(edges: DataFrame) -> DataFrame:
    """Build the path from the root to each node using pointer jumping.

    Each iteration prepends the path of the next ancestor, doubling the path length, so a tree of depth d takes about
    log2(d) iterations. If an iteration completes no paths, the remaining ones must be stuck in cycles.
    """
    is_complete = col("_above").isNull()
    complete = edges.filter(is_complete)
    pending = edges.filter(~is_complete)
    while True:
        ancestor_paths = complete.union(pending).toDF(
            "_above", "_further_above", "_upper_trail"
        )
        extended = pending.join(ancestor_paths, "_above").select(
            "_node",
            col("_further_above").alias("_above"),
            concat("_upper_trail", "_trail").alias("_trail"),
        )
        extended, metrics = materialize_with_metrics(
            extended, trails=count("*"), completed=count_if(is_complete)
        )
        complete = complete.union(extended.filter(is_complete))
        pending = extended.filter(~is_complete)
        if metrics["completed"] in (0, metrics["trails"]):
            return complete.drop("_above")
