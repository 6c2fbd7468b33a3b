"""Detect duplicate assets and similar names across all workspaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lower,
    nullif,
    struct,
    substring,
    when,
)

from stockpot.migration.assets import ASSET_KEY, Projects, read_assets
from stockpot.migration.merge.overlaps import NAME_THRESHOLD, fingerprint, has_content
from stockpot.migration.registry.snapshots import SHORT_HASH_DIGITS
from stockpot.operators.joins import join_summary
from stockpot.operators.similarity import character_set, nearest_sets
from stockpot.runtime import materialize


def duplicate_asset_groups(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Return assets whose schema or code is duplicated across projects, with each group's size and first member."""
    with_content = read_assets(spark, source_dir, projects).filter(has_content())
    fingerprints = materialize(
        with_content.select(*ASSET_KEY, fingerprint().alias("fingerprint"))
    )
    first_member = F.min(struct(*ASSET_KEY))
    groups = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("copies"),
        count_distinct("project_key").alias("projects"),
        first_member["project_key"].alias("first_project"),
        first_member["asset_id"].alias("first_asset"),
    )
    duplicates = join_summary(
        fingerprints, groups.filter(col("projects") > 1), ["fingerprint"], "inner"
    )
    return duplicates.withColumn(
        "fingerprint", substring("fingerprint", 1, SHORT_HASH_DIGITS)
    )


def approx_similar_names(
    spark: SparkSession,
    source_dir: str,
    projects: Projects = (),
    threshold: float = NAME_THRESHOLD,
) -> DataFrame:
    """Match each lowercased name to the most similar other name of the same asset type, omitting unmatched names.

    Names with the same character set share one search and are represented by the first name in sort order.
    Within such a group, the first name is matched to the last, and all others are matched to the first.
    """
    assets = read_assets(spark, source_dir, projects)
    group_keys = ["asset_type", "chars"]
    name_counts = assets.groupBy("asset_type", lower("asset_name").alias("name")).agg(
        count("*").alias("asset_count")
    )
    names = materialize(name_counts.withColumn("chars", character_set(col("name"))))
    name_groups = names.groupBy(group_keys).agg(
        F.min("name").alias("first"), F.max("name").alias("last")
    )

    nearest_neighbors = nearest_sets(names, ["asset_type"], threshold)
    representatives = name_groups.select(
        "asset_type", col("chars").alias("other_chars"), col("first").alias("nearest")
    )
    candidates = name_groups.join(
        join_summary(nearest_neighbors, representatives, ["asset_type", "other_chars"]),
        group_keys,
        "left",
    )
    same_group_match = coalesce(nullif("first", "name"), nullif("last", "name"))
    matches = join_summary(names, candidates, group_keys).select(
        *name_counts.columns,
        coalesce(same_group_match, "nearest").alias("similar_name"),
        when(same_group_match.isNotNull(), 1.0)
        .otherwise(col("similarity"))
        .alias("similarity"),
    )
    return matches.dropna(subset="similar_name")
