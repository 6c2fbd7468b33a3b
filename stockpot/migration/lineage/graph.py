"""Build the lineage graph and analyze upstream and downstream dependencies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from stockpot.functions.columns import array_or_empty, nulls_to_zero, record
from stockpot.migration.assets import (
    ASSET_KEY,
    FAILED_STATES,
    RECIPE_TYPES,
    Projects,
    dataset_ids,
    has_type,
    in_state,
    open_output_catalog,
    read_assets,
)
from stockpot.operators.graph import (
    ancestor_counts,
    topological_levels,
    find_reachable_nodes,
)
from stockpot.operators.joins import with_group_aggregates
from stockpot.runtime import materialize


def extract_edges(assets: DataFrame) -> DataFrame:
    """Return one edge per dependency, input or output entry that links two assets in the same project."""

    def build_edges(ids: Column, edge_type: str, outgoing: bool = False) -> Column:
        return transform(
            array_or_empty(ids),
            lambda other_id: record(
                other_id=other_id, edge_type=edge_type, outgoing=outgoing
            ),
        )

    is_recipe = has_type(*RECIPE_TYPES)
    references = concat(
        build_edges(col("dependencies"), "depends_on"),
        build_edges(when(is_recipe, dataset_ids("inputs")), "data_flow"),
        build_edges(
            when(is_recipe, dataset_ids("outputs")), "data_flow", outgoing=True
        ),
    )
    asset_lookup = assets.select(
        "project_key",
        col("asset_id").alias("other_id"),
        col("asset_type").alias("other_type"),
    )
    edges = assets.select(*ASSET_KEY, "asset_type", inline(references)).join(
        asset_lookup, ["project_key", "other_id"]
    )

    def select_by_direction(outgoing_col: str, incoming_col: str) -> Column:
        return when(col("outgoing"), col(outgoing_col)).otherwise(col(incoming_col))

    return edges.select(
        "project_key",
        select_by_direction("asset_id", "other_id").alias("source_id"),
        select_by_direction("other_id", "asset_id").alias("target_id"),
        "edge_type",
        select_by_direction("asset_type", "other_type").alias("source_asset_type"),
        select_by_direction("other_type", "asset_type").alias("target_asset_type"),
    )


def _with_reversed_graph(df: DataFrame) -> DataFrame:
    """Duplicate each row for its project's forward and reversed graphs, so one traversal covers both directions."""
    graphs = (
        record(project_key=col("project_key"), is_reversed=is_reversed)
        for is_reversed in (False, True)
    )
    return df.withColumn("graph", explode(array(*graphs)))


def _bidirectional_edges(assets: DataFrame) -> DataFrame:
    is_reversed = col("graph.is_reversed")
    source_id = col("source_id")
    target_id = col("target_id")
    return _with_reversed_graph(extract_edges(assets)).select(
        "graph",
        when(is_reversed, target_id).otherwise(source_id).alias("source"),
        when(is_reversed, source_id).otherwise(target_id).alias("target"),
    )


def lineage_edges(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Write every project's lineage to a node table and an edge table, and return the edges."""
    assets = read_assets(spark, source_dir, projects)
    catalog = open_output_catalog(spark, output_dir)
    edges = extract_edges(assets)
    catalog.write_all(
        lineage_nodes=assets.select(*ASSET_KEY, "asset_name", "asset_type", "state"),
        lineage_edges=edges.groupBy(edges.columns).agg(count("*").alias("mentions")),
    )
    return catalog.read("lineage_edges")


def lineage_reach_counts(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Count the direct and transitive upstream and downstream assets of each asset."""
    assets = read_assets(spark, source_dir, projects)
    is_downstream = col("graph.is_reversed")
    counts = (
        ancestor_counts(_bidirectional_edges(assets))
        .groupBy("graph.project_key", col("node").alias("asset_id"))
        .agg(
            F.max(when(~is_downstream, col("parents"))).alias("direct_upstream"),
            F.max(when(is_downstream, col("parents"))).alias("direct_downstream"),
            F.max(when(~is_downstream, col("ancestors"))).alias("upstream_count"),
            F.max(when(is_downstream, col("ancestors"))).alias("downstream_count"),
        )
    )
    return (
        assets.select(ASSET_KEY)
        .join(counts, ASSET_KEY, "left")
        .withColumns(nulls_to_zero(*counts.columns[2:]))
    )


def impact(assets: DataFrame, seed_assets: DataFrame) -> DataFrame:
    """Return the sorted IDs of all upstream and downstream assets for each asset in `seed_assets`."""
    seeds = _with_reversed_graph(seed_assets).withColumns(
        {"origin": col("asset_id"), "node": col("asset_id")}
    )
    reachable_nodes = find_reachable_nodes(_bidirectional_edges(assets), seeds)
    is_upstream = col("graph.is_reversed")
    node = col("node")
    lineage_ids = reachable_nodes.groupBy(
        "graph.project_key", col("origin").alias("asset_id")
    ).agg(
        sort_array(collect_list(when(is_upstream, node))).alias("upstream_ids"),
        sort_array(collect_list(when(~is_upstream, node))).alias("downstream_ids"),
    )
    return (
        seed_assets.select(ASSET_KEY)
        .join(lineage_ids, ASSET_KEY, "left")
        .withColumns(
            {name: array_or_empty(name) for name in ("upstream_ids", "downstream_ids")}
        )
        .withColumn("total_impacted", size("downstream_ids").cast("bigint"))
    )


def failed_asset_impact(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Return the `impact` of every asset that failed conversion, deployment or validation."""
    assets = read_assets(spark, source_dir, projects)
    return impact(assets, assets.filter(in_state(*FAILED_STATES)))


def execution_waves(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Group each project's assets into topologically ordered waves whose assets can run in parallel.

    Assets in or downstream of a cycle are marked `blocked` and assigned to a separate final wave.
    """
    assets = read_assets(spark, source_dir, projects)
    edges = (
        extract_edges(assets)
        .select("project_key", "source_id", "target_id")
        .toDF("graph", "source", "target")
    )
    levels = (
        topological_levels(edges)
        .toDF(*ASSET_KEY, "level")
        .withColumn("blocked", col("level").isNull())
    )
    asset_levels = materialize(
        assets.select(ASSET_KEY)
        .join(levels, ASSET_KEY, "left")
        .fillna({"blocked": False})
    )
    unblocked_wave = when(~col("blocked"), coalesce("level", lit(1)))
    with_last_wave = with_group_aggregates(
        asset_levels,
        ["project_key"],
        last_wave=coalesce(F.max(unblocked_wave), lit(0)) + 1,
    )
    return with_last_wave.select(
        *ASSET_KEY, coalesce(unblocked_wave, "last_wave").alias("wave"), "blocked"
    )
