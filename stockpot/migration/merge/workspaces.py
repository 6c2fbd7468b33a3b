"""Assess and merge the projects in each workspace."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import (
    constant,
    lookup,
    nulls_to_zero,
    percentage,
    record,
)
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.merge.overlaps import (
    NAME_THRESHOLD,
    MATCH_RULES,
    find_overlaps,
    find_matching_groups,
    assign_match_groups,
    build_asset_profiles,
)
from stockpot.operators.joins import join_summary, salted_join
from stockpot.operators.sets import union_all
from stockpot.runtime import materialize
from stockpot.sources.catalog import Catalog

log = logging.getLogger(__name__)

# Action each conflict policy applies to an overlapping pair. Side a is the asset whose project key sorts first.
POLICY_ACTIONS = {
    "keep_first": "kept_a",
    "keep_latest": "kept_b",
    "rename": "renamed",
    "manual": "manual_review",
}


def assess_merge(assets: DataFrame, threshold: float = NAME_THRESHOLD) -> DataFrame:
    """Return each workspace's project-by-project content overlap matrix, with its totals and merge score.

    Pair counts are derived from the sizes of matched groups without enumerating the pairs, using
    inclusion-exclusion: content matches plus name matches, minus pairs that match on both.
    """
    profiles = build_asset_profiles(assets)
    rule = col("rule")
    pair_count = col("assets_a") * col("assets_b")
    pair_keys = ["workspace", "project_a", "project_b"]
    overlap_counts = materialize(
        find_matching_groups(assign_match_groups(profiles, *MATCH_RULES), threshold)
        .groupBy(pair_keys)
        .agg(
            F.sum(when(rule == "content", pair_count)).alias("content_overlaps"),
            F.sum(when(rule == "both", -pair_count).otherwise(pair_count)).alias(
                "overlaps"
            ),
        )
    )
    totals = (
        union_all([profiles, overlap_counts])
        .groupBy("workspace")
        .agg(
            count("asset_id").alias("total_assets"),
            count_distinct("fingerprint").alias("unique_assets"),
            coalesce(F.sum("overlaps"), lit(0)).alias("overlap_count"),
        )
    )
    merge_score = greatest(
        100 - percentage(col("overlap_count"), col("total_assets")), lit(0.0)
    )

    projects = profiles.select("workspace", "project_key").distinct()
    project_pairs = salted_join(
        projects.toDF("workspace", "project_a"),
        projects.toDF("workspace", "project_b"),
        ["workspace"],
    )
    upper_triangle = overlap_counts.select(*pair_keys, "content_overlaps")
    symmetric_counts = union_all(
        [
            upper_triangle,
            upper_triangle.toDF(
                "workspace", "project_b", "project_a", "content_overlaps"
            ),
        ]
    )
    overlap_matrix = project_pairs.join(
        symmetric_counts, pair_keys, "left"
    ).withColumns(nulls_to_zero("content_overlaps"))
    return join_summary(
        overlap_matrix, totals.withColumn("merge_score", merge_score), ["workspace"]
    )


def merge_projects(
    assets: DataFrame,
    catalog: Catalog,
    policies: Sequence[str] = ("rename",),
    threshold: float = NAME_THRESHOLD,
) -> DataFrame:
    """Merge each workspace's projects under every given policy, and return the retained assets.

    Writes the retained assets to `merged_assets` and the actions for each overlapping pair to `merge_actions`.
    """
    if not policies or not POLICY_ACTIONS.keys() >= set(policies):
        raise DefinitionError(
            f"expected policies out of {', '.join(POLICY_ACTIONS)}, not {list(policies)}"
        )
    actions = struct(
        *(lit(POLICY_ACTIONS[policy]).alias(policy) for policy in policies)
    )
    conflict_count = catalog.write(
        "merge_actions", find_overlaps(assets, threshold).withColumn("action", actions)
    )
    for policy in policies:
        pending_count = (
            conflict_count if POLICY_ACTIONS[policy] == "manual_review" else 0
        )
        log.info(
            "policy %s resolves %d conflicts and leaves %d pending",
            policy,
            conflict_count - pending_count,
            pending_count,
        )
    return catalog.store(
        "merged_assets",
        _get_retained_assets(assets, catalog.read("merge_actions"), policies),
    )


def _get_retained_assets(
    assets: DataFrame, pairs: DataFrame, policies: Sequence[str]
) -> DataFrame:
    sides = [
        record(
            project_key=col(f"project_{side}"), asset_id=col(f"asset_{side}"), side=side
        )
        for side in "ab"
    ]
    overlap_stats = (
        pairs.select(inline(array(*sides)))
        .groupBy(ASSET_KEY)
        .agg(
            count("*").alias("overlap_count"),
            bool_or(col("side") == "a").alias("is_a"),
            bool_or(col("side") == "b").alias("is_b"),
        )
    )
    candidates = (
        assets.join(overlap_stats, ASSET_KEY, "left")
        .fillna({"overlap_count": 0, "is_a": False, "is_b": False})
        .withColumn("conflict_policy", explode(constant(policies)))
    )
    action = lookup(col("conflict_policy"), POLICY_ACTIONS)
    is_dropped = ((action == "kept_a") & col("is_b")) | (
        (action == "kept_b") & col("is_a")
    )
    return candidates.filter(~is_dropped).select(
        "conflict_policy",
        *ASSET_KEY,
        "workspace",
        "asset_type",
        concat_ws("__", "project_key", "asset_name").alias("merged_name"),
        "overlap_count",
        ((action == "manual_review") & (col("overlap_count") > 0)).alias(
            "needs_review"
        ),
    )


def merge_assessment(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Write and return the merge assessment for each workspace; see `assess_merge`."""
    assessment = assess_merge(read_assets(spark, source_dir, projects))
    return open_output_catalog(spark, output_dir).store("merge_assessment", assessment)


def merge_deduplicate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    policies: Sequence[str] = tuple(POLICY_ACTIONS),
) -> DataFrame:
    """Merge under each policy (all by default) to compare the assets they retain; see `merge_projects`."""
    return merge_projects(
        read_assets(spark, source_dir, projects),
        open_output_catalog(spark, output_dir),
        policies,
    )
