"""Detect asset and schema drift against project baselines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from stockpot.functions.columns import array_or_empty, record
from stockpot.functions.schemas import align_columns
from stockpot.migration.assets import (
    ASSET_KEY,
    PROJECT_JOIN_KEYS,
    Projects,
    in_projects,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.registry.snapshots import take_snapshot
from stockpot.operators.joins import semi_join, anti_join
from stockpot.sources.tables import StoredTable

# Severity of each drift type.
SEVERITIES = {
    "asset_added": "info",
    "asset_removed": "warning",
    "state_changed": "info",
    "metadata_changed": "info",
    "column_added": "info",
    "column_removed": "breaking",
    "column_type_changed": "breaking",
    "column_nullable_changed": "warning",
}


def _drift_if(
    kind: str,
    condition: Column,
    name: Column | None = None,
    old: Column | None = None,
    new: Column | None = None,
) -> Column:
    drift = record(
        drift_type=kind,
        column_name=name,
        severity=SEVERITIES[kind],
        old_value=old,
        new_value=new,
    )
    return when(condition, drift)


def _change(
    kind: str, old: Column, new: Column, column_name: Column | None = None
) -> Column:
    return _drift_if(kind, old != new, column_name, old, new)


def _column_drifts(pair: Column) -> Column:
    name = pair["name"]
    old = pair["old"]
    new = pair["new"]
    return array(
        _drift_if("column_added", old.isNull(), name),
        _drift_if("column_removed", new.isNull(), name),
        _change("column_type_changed", old["type"], new["type"], name),
        _change("column_nullable_changed", old["nullable"], new["nullable"], name),
    )


def compare_snapshots(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per asset in either snapshot, with `in_baseline` and `in_current` flags and a `drifts` array."""
    tracked_fields = struct("state", "columns", "metadata_hash")
    before = baseline.select(*ASSET_KEY, tracked_fields.alias("old"))
    after = current.select(*ASSET_KEY, tracked_fields.alias("new"))
    old = col("old")
    new = col("new")
    asset_drifts = array(
        _drift_if("asset_added", old.isNull()),
        _drift_if("asset_removed", new.isNull()),
        _change("state_changed", old["state"], new["state"]),
        _drift_if("metadata_changed", old["metadata_hash"] != new["metadata_hash"]),
    )
    column_drifts = flatten(
        transform(align_columns(old["columns"], new["columns"]), _column_drifts)
    )
    drifts = array_compact(
        concat(
            asset_drifts,
            array_or_empty(when(old["columns"] != new["columns"], column_drifts)),
        )
    )
    return before.join(after, ASSET_KEY, "full").select(
        *ASSET_KEY,
        old.isNotNull().alias("in_baseline"),
        new.isNotNull().alias("in_current"),
        drifts.alias("drifts"),
    )


def check_drift(
    current: DataFrame, baselines: StoredTable, projects: Projects = ()
) -> DataFrame:
    """Compare a snapshot with the stored baselines and return one row per detected drift.

    A project that has no baseline yet reports no drift; its current state is saved as its baseline.
    """
    baseline = baselines.read().filter(in_projects(projects))
    baselines.append(anti_join(current, baseline, PROJECT_JOIN_KEYS))
    return compare_snapshots(
        baseline, semi_join(current, baseline, PROJECT_JOIN_KEYS)
    ).select(*ASSET_KEY, inline("drifts"))


def drift_check(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Write the drift report. The baselines in `baseline_dir` are seeded from the registry's 'baseline' snapshot."""
    catalog = open_output_catalog(spark, output_dir)
    seed = take_snapshot(read_assets(spark, source_dir, snapshot="baseline"))
    baselines = StoredTable(
        spark, baseline_dir or catalog.folder("baselines"), seed.schema
    ).starting_as(seed)
    current = take_snapshot(read_assets(spark, source_dir, projects))
    return catalog.store("drift_report", check_drift(current, baselines, projects))


def drift_summary(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Summarize each project with a baseline: asset counts, drift counts by severity and a breaking-change flag."""
    snapshots = (
        take_snapshot(read_assets(spark, source_dir, projects, name))
        for name in ("baseline", "current")
    )
    drifts = compare_snapshots(*snapshots).select(
        "project_key",
        "in_baseline",
        "in_current",
        posexplode_outer("drifts").alias("place", "drift"),
    )
    is_first_asset_row = coalesce("place", lit(0)) == 0
    severity = col("drift.severity")
    summary = drifts.groupBy("project_key").agg(
        count_if(is_first_asset_row & col("in_baseline")).alias("baseline_assets"),
        count_if(is_first_asset_row & col("in_current")).alias("current_assets"),
        count("drift").alias("drift_count"),
        *(
            count_if(severity == level).alias(f"{level}_count")
            for level in ("info", "warning", "breaking")
        ),
    )
    return summary.filter(col("baseline_assets") > 0).withColumn(
        "has_breaking_changes", col("breaking_count") > 0
    )
