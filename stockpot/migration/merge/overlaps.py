"""Find assets in different projects that are exact duplicates, share a schema or have similar names.

Blocking avoids pairwise asset comparisons. Assets are grouped by content and by the character set of their name,
groups are matched across the projects of a workspace, and only matched groups are expanded to one row per asset pair.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, lower, struct, when

from stockpot.functions.columns import (
    content_hash,
    first_matching_label,
    array_size_or_zero,
    array_or_empty,
    record,
)
from stockpot.functions.text import or_blank
from stockpot.migration.assets import ASSET_KEY, Projects, read_assets
from stockpot.operators.joins import salted_join
from stockpot.operators.sets import union_all
from stockpot.operators.similarity import character_set, similar_sets
from stockpot.runtime import materialize

NAME_THRESHOLD = 0.85
SCHEMA_SIMILARITY = 0.9

# Grouping columns for each match rule: by equal content, by name, or by both.
MATCH_RULES = {
    "content": ("content",),
    "name": ("asset_type", "chars"),
    "both": ("content", "asset_type", "chars"),
}
_BLOCKING_KEYS = ["workspace", "rule", "content", "asset_type"]


def has_content() -> Column:
    """Return whether an asset has columns or code."""
    return (array_size_or_zero("source_columns") > 0) | (or_blank("payload") != "")


def fingerprint() -> Column:
    """Return a hash of an asset's type, columns and code."""
    return content_hash(
        type=col("asset_type"),
        columns=array_or_empty("source_columns"),
        code=or_blank("payload"),
    )


def build_asset_profiles(assets: DataFrame) -> DataFrame:
    """Materialize each asset's match attributes: `fingerprint`, `content` and its name's character set, `chars`.

    Two assets are duplicates or share a schema if and only if their `content` is equal. It is a hash of the columns
    if there are any, otherwise a hash of the type and code, and null if the asset has neither columns nor code.
    """
    schema_hash = when(
        array_size_or_zero("source_columns") > 0,
        content_hash(columns=col("source_columns")),
    )
    return materialize(
        assets.withColumn("fingerprint", fingerprint()).select(
            "workspace",
            *ASSET_KEY,
            "asset_type",
            "fingerprint",
            schema_hash.when(has_content(), col("fingerprint")).alias("content"),
            character_set(lower("asset_name")).alias("chars"),
        )
    )


def assign_match_groups(profiles: DataFrame, *rules: str) -> DataFrame:
    """Return one row per `asset` and applicable rule. Grouping columns unused by the rule are empty strings."""
    groups = [
        record(
            rule=rule,
            **{
                name: col(name) if name in MATCH_RULES[rule] else ""
                for name in MATCH_RULES["both"]
            },
        )
        for rule in rules
    ]
    asset = struct("asset_id", "fingerprint", "content").alias("asset")
    return profiles.select(
        "workspace", "project_key", asset, inline(array(*groups))
    ).dropna(subset="content")


def find_matching_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of groups whose assets all match each other, with `project_a` < `project_b`.

    Each row has the character set (`chars`) and asset count (`assets`) of both sides, and the sets' `similarity`.
    """
    groups = materialize(
        members.groupBy(*_BLOCKING_KEYS, "chars", "project_key").agg(
            count("*").alias("assets")
        )
    )
    similar_chars = similar_sets(
        groups.filter(col("rule") == "name"), ["workspace", "asset_type"], threshold
    )
    exact_candidates = groups.withColumns(
        {"other_chars": col("chars"), "similarity": lit(1.0)}
    )
    candidates = union_all(
        [
            exact_candidates,
            groups.join(similar_chars, ["workspace", "asset_type", "chars"]),
        ]
    )
    side_a = candidates.withColumnsRenamed(
        {**_side_column_mapping("a"), "other_chars": "chars_b"}
    )
    group_pairs = salted_join(
        side_a,
        groups.withColumnsRenamed(_side_column_mapping("b")),
        [*_BLOCKING_KEYS, "chars_b"],
    )
    return group_pairs.filter(col("project_a") < col("project_b"))


def _side_column_mapping(suffix: str) -> dict[str, str]:
    return {"project_key": f"project_{suffix}"} | {
        name: f"{name}_{suffix}" for name in ("chars", "assets", "asset")
    }


def find_overlaps(assets: DataFrame, threshold: float = NAME_THRESHOLD) -> DataFrame:
    """Return each workspace's overlapping cross-project asset pairs as 'exact', 'schema_match' or 'name_match'."""
    members = assign_match_groups(build_asset_profiles(assets), "content", "name")
    members_a, members_b = (
        members.withColumnsRenamed(_side_column_mapping(suffix)) for suffix in "ab"
    )
    with_members_a = find_matching_groups(members, threshold).join(
        members_a, [*_BLOCKING_KEYS, "chars_a", "project_a"]
    )
    pairs = salted_join(
        with_members_a, members_b, [*_BLOCKING_KEYS, "chars_b", "project_b"]
    )
    is_name_match = col("rule") == "name"
    is_duplicate = col("asset_a.fingerprint") == col("asset_b.fingerprint")
    has_same_content = (col("asset_a.content") == col("asset_b.content")).eqNullSafe(
        True
    )
    return pairs.filter(~(is_name_match & has_same_content)).select(
        "workspace",
        "project_a",
        col("asset_a.asset_id").alias("asset_a"),
        "project_b",
        col("asset_b.asset_id").alias("asset_b"),
        first_matching_label(
            {"name_match": is_name_match, "exact": is_duplicate},
            otherwise="schema_match",
        ).alias("overlap_type"),
        when(is_name_match | is_duplicate, col("similarity"))
        .otherwise(SCHEMA_SIMILARITY)
        .alias("similarity"),
    )


def merge_overlaps(
    spark: SparkSession,
    source_dir: str,
    projects: Projects = (),
    threshold: float = NAME_THRESHOLD,
) -> DataFrame:
    """Return the overlapping asset pairs in every workspace; see `find_overlaps`."""
    return find_overlaps(read_assets(spark, source_dir, projects), threshold)
