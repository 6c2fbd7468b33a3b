"""Point-in-time asset snapshots and regression checks against a saved baseline."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    map_entries,
    size,
    sort_array,
    substring,
    transform,
)

from stockpot.functions.columns import (
    all_matching_labels,
    content_hash,
    array_or_empty,
    percentage,
    record,
)
from stockpot.functions.text import or_blank
from stockpot.migration.assets import (
    ASSET_KEY,
    METADATA_COLUMNS,
    Projects,
    utc_now,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.registry.status import problem_counts
from stockpot.operators.joins import with_group_aggregates

SHORT_HASH_DIGITS = 16


def take_snapshot(assets: DataFrame) -> DataFrame:
    """Select each asset's type, state, `columns` (with defaults applied) and `metadata_hash` for drift detection."""

    def with_defaults(field: Column) -> Column:
        data_type = coalesce(field["type"], lit("unknown"))
        nullable = coalesce(field["nullable"], lit(True))
        return record(
            name=field["name"], type=data_type, nullable=nullable.cast("string")
        )

    metadata = {name: col(name) for name in METADATA_COLUMNS} | {
        "params": sort_array(map_entries("params"))
    }
    return assets.select(
        *ASSET_KEY,
        "asset_type",
        "state",
        array_or_empty(transform("source_columns", with_defaults)).alias("columns"),
        content_hash(**metadata).alias("metadata_hash"),
    )


def registry_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Write a timestamped snapshot of every asset under a new ID, and return a summary of each stored row."""
    snapshot_id = uuid.uuid4().hex
    snapshot = take_snapshot(read_assets(spark, source_dir, projects))
    timestamped = snapshot.withColumns(
        {"snapshot_id": lit(snapshot_id), "taken_at": utc_now()}
    )
    stored = open_output_catalog(spark, output_dir).store(
        f"snapshot_{snapshot_id}", timestamped
    )
    specs = transform(
        "columns",
        lambda field: concat_ws(
            ":", or_blank(field["name"]), field.type, field.nullable
        ),
    )
    short_hash = substring("metadata_hash", 1, SHORT_HASH_DIGITS).alias("metadata_hash")
    return stored.select(
        *ASSET_KEY, "asset_type", "state", specs.alias("column_specs"), short_hash
    )


def get_regression_metrics(assets: DataFrame) -> DataFrame:
    """Select each asset's state, target type, error count and flag count for regression checks."""
    return assets.select(*ASSET_KEY, "state", "target_type", *problem_counts())


def find_regressions(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return each baseline asset's `regressions`, whether it `passed`, and its project's `pass_rate`.

    Both inputs are results of `get_regression_metrics`.
    """
    regressions = all_matching_labels(
        {
            "missing": col("new.state").isNull(),
            "state_changed": col("new.state") != col("old.state"),
            "errors_increased": col("new.error_count") > col("old.error_count"),
            "flags_increased": col("new.flag_count") > col("old.flag_count"),
            "target_lost": expr(
                "new.state IS NOT NULL AND old.target_type IS NOT NULL AND new.target_type IS NULL"
            ),
        }
    )
    joined = baseline.alias("old").join(current.alias("new"), ASSET_KEY, "left")
    results = joined.select(*ASSET_KEY, regressions.alias("regressions"))
    results = results.withColumn("passed", size("regressions") == 0)
    return with_group_aggregates(
        results, ["project_key"], pass_rate=percentage(count_if("passed"), count("*"))
    )


def regression_check(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Save the baseline's regression metrics and check the current registry against them."""
    baseline = get_regression_metrics(
        read_assets(spark, source_dir, projects, "baseline")
    )
    stored_baseline = open_output_catalog(spark, output_dir).store(
        "regression_baseline", baseline
    )
    return find_regressions(
        stored_baseline,
        get_regression_metrics(read_assets(spark, source_dir, projects)),
    )
