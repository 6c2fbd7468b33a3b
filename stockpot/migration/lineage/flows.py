"""Parse raw flow definitions into graph nodes and edges."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    from_json,
    inline,
    lit,
    map_entries,
    sort_array,
    when,
)

from stockpot.functions.columns import alias_columns, array_or_empty
from stockpot.functions.json import parse_json_array, with_json_fields
from stockpot.migration.assets import Projects, open_output_catalog, read_exports
from stockpot.operators.ordering import desc, first_per_group
from stockpot.runtime import materialize


@dataclass(frozen=True)
class FlowGraphs:
    """Flow graphs keyed by `project_key`: `nodes` (`node_name`, `node_type`, `recipe_type`) and `edges` (`from`, `to`)."""

    nodes: DataFrame
    edges: DataFrame


def read_flow_graphs(flows: DataFrame) -> FlowGraphs:
    """Parse each project's flow `definition`. Nodes are read from `nodes`, falling back to `items`."""
    graph = from_json(
        "definition", "graph struct<nodes: string, items: string, edges: string>"
    )["graph"]
    parsed = materialize(
        flows.select("project_key", graph.alias("graph")).select(
            "project_key",
            map_entries(
                from_json(coalesce("graph.nodes", "graph.items"), "map<string, string>")
            ).alias("nodes"),
            parse_json_array("graph.edges", "from string, to string").alias("edges"),
        )
    )
    node = from_json("value", "type string, recipeType string")
    nodes = parsed.select("project_key", inline("nodes")).select(
        "project_key",
        *alias_columns(
            {
                "node_name": col("key"),
                "node_type": node["type"],
                "recipe_type": node["recipeType"],
            }
        )
    )
    edges = parsed.select("project_key", inline("edges")).filter(
        (col("from") != "") & (col("to") != "")
    )
    return FlowGraphs(nodes, edges)


def flow_dependency_check(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Return the dependencies and dangling references of every node in each project's latest parseable flow.

    A reference is dangling if the predecessor is not a node in the flow. Exports that cannot be parsed are written
    to `unreadable_flows`.
    """
    exports = read_exports(spark, source_dir, projects).filter(
        col("item_kind") == "flow"
    )
    parsed = with_json_fields(exports, col("definition"), {})
    malformed = parsed.filter(~col("is_object")).select(
        "project_key", "export_id", "fetched_at"
    )
    open_output_catalog(spark, output_dir).write("unreadable_flows", malformed)

    graphs = read_flow_graphs(
        first_per_group(
            parsed.filter("is_object"), ["project_key"], [desc("export_id")]
        )
    )
    known_nodes = graphs.nodes.select(
        "project_key", col("node_name").alias("from"), lit(True).alias("is_node")
    )
    # The collected arrays are bounded by the size of a single flow definition.
    predecessors = (
        graphs.edges.join(known_nodes, ["project_key", "from"], "left")
        .groupBy("project_key", "to")
        .agg(
            sort_array(collect_set(when(col("is_node"), col("from")))).alias(
                "depends_on"
            ),
            sort_array(collect_set(when(col("is_node").isNull(), col("from")))).alias(
                "dangling"
            ),
        )
    )
    dependencies = graphs.nodes.join(
        predecessors.withColumnRenamed("to", "node_name"),
        ["project_key", "node_name"],
        "left",
    )
    return dependencies.drop("recipe_type").withColumns(
        {name: array_or_empty(name) for name in ("depends_on", "dangling")}
    )
