"""Resolve the recipes that each scenario must run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, inline, lit, substr

from stockpot.migration.assets import RECIPE_TYPES, Projects, has_type, read_assets
from stockpot.operators.graph import find_reachable_nodes


def _node(prefix: str, col_name: str) -> Column:
    """Build a node ID with a one-letter prefix, so recipe IDs and dataset names cannot collide in the graph."""
    return concat(lit(prefix), col_name)


def scenario_build_sets(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Return the recipes needed to build each scenario's datasets, with their minimum distance from any of them.

    Recursive builds follow recipe inputs transitively; other builds include only the dataset's direct producers.
    """
    assets = read_assets(spark, source_dir, projects).withColumnRenamed(
        "project_key", "graph"
    )
    recipes = assets.filter(has_type(*RECIPE_TYPES))
    recipe_node = _node("r", "asset_id")
    dataset_node = _node("d", "name")
    edge_cols = ("graph", "source", "target")
    producer_edges = (
        recipes.withColumn("name", explode("outputs"))
        .select("graph", dataset_node, recipe_node)
        .toDF(*edge_cols)
    )
    input_edges = (
        recipes.withColumn("name", explode("inputs"))
        .select("graph", recipe_node, dataset_node)
        .toDF(*edge_cols)
    )

    steps = assets.filter(has_type("scenario")).select(
        "graph", col("asset_id").alias("origin"), inline("steps")
    )
    builds = (
        steps.filter(col("type") == "build_flowitem")
        .withColumn("node", _node("d", "item"))
        .dropna(subset="node")
    )
    is_recursive = col("job_type").eqNullSafe("RECURSIVE_BUILD")
    # The traversal alternates between datasets and recipes, so recipes are at odd distances.
    recursive_recipes = find_reachable_nodes(
        producer_edges.union(input_edges).dropna(), builds.filter(is_recursive)
    ).filter(col("distance") % 2 == 1)
    direct_recipes = builds.filter(~is_recursive).join(
        producer_edges.withColumnRenamed("source", "node"), ["graph", "node"]
    )
    required_recipes = recursive_recipes.union(
        direct_recipes.select("graph", "origin", "target", lit(1))
    )
    min_distances = required_recipes.groupBy("graph", "origin", "node").agg(
        F.min("distance").alias("steps")
    )
    return min_distances.select(
        col("graph").alias("project_key"),
        col("origin").alias("scenario_id"),
        substr("node", lit(2)).alias("recipe_id"),
        ((col("steps") + 1) / 2).cast("int").alias("distance"),
    )
