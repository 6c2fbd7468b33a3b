"""Query the registry and restore it from snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from stockpot.functions.columns import array_size_or_zero, array_or_empty
from stockpot.loading.merging import replace_into
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    in_state,
    open_output_catalog,
    read_assets,
    registry_table,
)
from stockpot.operators.sets import union_all


def problem_counts() -> list[Column]:
    """Return column expressions for an asset's `error_count` and `flag_count`."""
    return [
        array_size_or_zero("errors").alias("error_count"),
        array_size_or_zero("review_flags").alias("flag_count"),
    ]


def dangling_dependencies(assets: DataFrame) -> DataFrame:
    """Return each dependency that matches no asset in the same project, as `missing_id`."""
    dependencies = assets.select(
        *ASSET_KEY, explode("dependencies").alias("missing_id")
    ).dropna(subset="missing_id")
    known_ids = assets.select("project_key", col("asset_id").alias("missing_id"))
    return dependencies.join(known_ids, known_ids.columns, "left_anti").select(
        *dependencies.columns
    )


def registry_statistics(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Count each project's assets, errors and review flags: in total, by state and by type."""
    assets = read_assets(spark, source_dir, projects).select(
        "project_key", "state", "asset_type", *problem_counts()
    )
    dimensions = create_map(
        lit("total"), lit("all"), lit("state"), "state", lit("type"), "asset_type"
    )
    return (
        assets.select("*", explode(dimensions).alias("dimension", "dimension_value"))
        .groupBy("project_key", "dimension", "dimension_value")
        .agg(
            count("*").alias("asset_count"),
            *(F.sum(name).alias(name) for name in ("error_count", "flag_count")),
        )
    )


def registry_asset_lookup(
    spark: SparkSession,
    source_dir: str,
    projects: Projects = (),
    asset_type: str = "recipe.sql",
    state: str = "converted",
) -> DataFrame:
    """Look up assets by type and state, with their registered dependencies and dependency states in declared order."""
    assets = read_assets(spark, source_dir, projects)
    matching_assets = assets.filter(has_type(asset_type) & in_state(state))
    dependencies = matching_assets.select(
        *ASSET_KEY, posexplode("dependencies").alias("place", "dependency_id")
    )
    states = assets.select(
        "project_key", col("asset_id").alias("dependency_id"), "state"
    )
    # Each collected list is bounded by the size of the asset's original dependencies array.
    resolved_dependencies = (
        dependencies.join(states, ["project_key", "dependency_id"])
        .groupBy(ASSET_KEY)
        .agg(
            sort_array(collect_list(struct("place", "dependency_id", "state"))).alias(
                "found"
            )
        )
    )
    return matching_assets.join(resolved_dependencies, ASSET_KEY, "left").select(
        *ASSET_KEY,
        "asset_name",
        *problem_counts(),
        array_or_empty("found.dependency_id").alias("dependency_ids"),
        array_or_empty("found.state").alias("dependency_states"),
    )


def registry_checkpoint_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    snapshots: Sequence[str] = ("baseline", "current"),
) -> DataFrame:
    """Upsert the snapshots into the stored registry in order, matching on the asset key.

    Returns every stored asset with the snapshot it was `loaded_from`, and whether it `replaced` a row from an
    earlier snapshot.
    """
    registry = registry_table(open_output_catalog(spark, output_dir))
    snapshot_dfs = [
        read_assets(spark, source_dir, projects, name) for name in snapshots
    ]
    for snapshot_df in snapshot_dfs:
        replace_into(registry, snapshot_df, ASSET_KEY)
    replaced_flags = (
        union_all(snapshot_dfs)
        .groupBy(ASSET_KEY)
        .agg((count("*") > 1).alias("replaced"))
    )
    return (
        registry.read()
        .join(replaced_flags, ASSET_KEY, "left")
        .select(
            *ASSET_KEY,
            col("snapshot_id").alias("loaded_from"),
            coalesce("replaced", lit(False)).alias("replaced"),
            "state",
            "target_type",
            *problem_counts(),
            "updated_at",
        )
    )
