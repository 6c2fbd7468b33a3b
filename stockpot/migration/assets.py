"""Asset registry schemas, asset types and states, plus input and output helpers for migration jobs."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    lit,
    localtimestamp,
    transform,
)
from pyspark.sql.types import StructType

from stockpot.loading.merging import hash_partitioned_layout, replace_into
from stockpot.operators.joins import anti_join
from stockpot.runtime import new_scratch_path
from stockpot.sources import filesystem
from stockpot.sources.catalog import Catalog
from stockpot.sources.datasets import Dataset
from stockpot.sources.tables import StoredTable

type Projects = Sequence[str]

ASSET_KEY = ["project_key", "asset_id"]
PROJECT_JOIN_KEYS = [("project_key", "project_key")]
RECIPE_TYPES = ("recipe.sql", "recipe.python", "recipe.visual")

FINISHED_STATES = ("converted", "deployed", "validated")
RUNNING_STATES = ("converting", "deploying", "validating")
FAILED_STATES = ("failed", "deploy_failed", "validation_failed")

# Asset metadata from the source platform, as opposed to migration status columns.
METADATA_COLUMNS = {
    "source_type": "string",
    "connection_name": "string",
    "dialect": "string",
    "storage_hint": "string",
    "payload": "string",
    "params": "map<string, string>",
    "source_columns": "array<struct<name: string, type: string, nullable: boolean, max_length: int>>",
    "partition_columns": "array<string>",
    "row_count": "bigint",
    "size_bytes": "bigint",
    "inputs": "array<string>",
    "outputs": "array<string>",
    "steps": "array<struct<type: string, job_type: string, item: string>>",
    "trigger_types": "array<string>",
}
ASSET_SCHEMA = f"""
    asset_id string, project_key string, snapshot_id string, workspace string, asset_type string, asset_name string,
    state string, {", ".join(f"{name} {data_type}" for name, data_type in METADATA_COLUMNS.items())},
    dependencies array<string>, target_type string, target_table string, target_row_count bigint,
    target_columns array<struct<name: string, type: string>>, errors array<string>, review_flags array<string>,
    updated_at timestamp_ntz, export_id bigint, definition string, script_dialect string,
    watermark_column string, watermark string, rows_copied bigint
"""
EXPORT_SCHEMA = "export_id bigint, project_key string, item_kind string, definition string, fetched_at timestamp_ntz"
TRIGGER_SETTINGS_SCHEMA = """
    setting_id bigint, project_key string, scenario_id string, trigger_no int,
    frequency string, repeat_every int, start_time timestamp_ntz, dataset_name string
"""


@cache
def asset_schema() -> StructType:
    """Return the registry schema as a `StructType`."""
    return StructType.fromDDL(ASSET_SCHEMA)


def in_projects(projects: Projects) -> Column:
    """Return a predicate matching rows in the given project or projects, or all rows if none are given."""
    project_keys = [projects] if isinstance(projects, str) else list(projects)
    return col("project_key").isin(project_keys) if project_keys else lit(True)


def registry_table(catalog: Catalog) -> StoredTable:
    """Return the registry table, hash-partitioned by project so updates rewrite only the affected files."""
    return catalog.table(
        "registry", asset_schema(), hash_partitioned_layout("project_key")
    )


def save_projects(catalog: Catalog, assets: DataFrame) -> None:
    """Atomically overwrite the registry rows of the projects in `assets`, leaving other projects unchanged."""
    registry = registry_table(catalog)
    replace_into(registry, assets.select(registry.schema.names), ["project_key"])


def read_assets(
    spark: SparkSession,
    source_dir: str,
    projects: Projects = (),
    snapshot: str = "current",
) -> DataFrame:
    """Read a registry snapshot. Projects in the registry table take precedence over those in the Parquet file."""
    predicate = (col("snapshot_id") == snapshot) & in_projects(projects)
    parquet_dataset = Dataset(f"{source_dir}/registry_assets.parquet", asset_schema())
    table = registry_table(Catalog(spark, source_dir))
    if not table.current().number:
        return parquet_dataset.read(spark).filter(predicate)
    registry_df = table.read().filter(predicate)
    if not filesystem.exists(spark, parquet_dataset.path):
        return registry_df
    return registry_df.union(
        anti_join(
            parquet_dataset.read(spark).filter(predicate),
            registry_df,
            PROJECT_JOIN_KEYS,
        )
    )


def read_exports(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Read the raw item definitions exported from the source platform."""
    exports = spark.read.schema(EXPORT_SCHEMA).parquet(
        f"{source_dir}/project_exports.parquet"
    )
    return exports.filter(in_projects(projects))


def read_trigger_settings(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """Read all saved versions of the scenario trigger settings, or return None if the file does not exist."""
    path = f"{source_dir}/trigger_settings.parquet"
    return (
        spark.read.schema(TRIGGER_SETTINGS_SCHEMA).parquet(path)
        if filesystem.exists(spark, path)
        else None
    )


def open_output_catalog(spark: SparkSession, output_dir: str | None = None) -> Catalog:
    """Open a job's output catalog, defaulting to a new scratch directory."""
    return Catalog(spark, output_dir or new_scratch_path(spark, "migration"))


def has_type(*asset_types: str) -> Column:
    """Return a predicate matching assets of any of the given types."""
    return col("asset_type").isin(*asset_types)


def in_state(*states: str) -> Column:
    """Return a predicate matching assets in any of the given states."""
    return col("state").isin(*states)


def dataset_ids(names: Column | str) -> Column:
    """Map an array of dataset names to asset IDs."""
    return transform(names, lambda name: concat(lit("dataset_"), name))


def utc_now() -> Column:
    """Return the current UTC time as `timestamp_ntz`, the type used by the registry."""
    return convert_timezone(None, lit("UTC"), localtimestamp())
