"""Copy registered datasets to their target tables and record the results in the registry.

A dataset's `params` specify its file `path` and `format` (Parquet by default). Its declared columns define its
schema. If it has both a `watermark_column` and a `watermark`, the load is incremental: only rows above the
watermark are appended.
"""

import logging
from itertools import batched
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, array_union, coalesce, col, when

from stockpot.errors import DefinitionError, StockpotError
from stockpot.functions.columns import first_matching_label, array_or_empty
from stockpot.loading.incremental import above_watermark, max_value_as_string
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    in_projects,
    utc_now,
    open_output_catalog,
    registry_table,
)
from stockpot.migration.conversion.datasets import with_placement
from stockpot.runtime import map_concurrently, materialize, release
from stockpot.sources.datasets import Dataset
from stockpot.sources.tables import StoredTable
from stockpot.sources.types import parse_declared_schema

log = logging.getLogger(__name__)

DATASETS_PER_BATCH = 100

_COPY_RESULT_SCHEMA = """
    project_key string, asset_id string,
    copy struct<
        rows_copied: long, source_rows: long, target_rows: long, watermark: string, target: string, error: string
    >
"""


def get_target_table(spark: SparkSession, dataset: Row, target_dir: str) -> StoredTable:
    """Return the table in `target_dir` for a registry row with `project_key`, `target_table` and `source_columns`."""
    if not dataset.source_columns or not all(
        field and field.name for field in dataset.source_columns
    ):
        raise DefinitionError("the dataset does not declare its columns")
    schema = parse_declared_schema([field.asDict() for field in dataset.source_columns])
    path_segments = (
        quote(name, safe="").replace(".", "%2E")
        for name in (dataset.project_key, dataset.target_table)
    )
    return StoredTable(spark, "/".join([target_dir, *path_segments]), schema)


def transfer_data(
    registry: StoredTable, target_dir: str, projects: Projects = ()
) -> DataFrame:
    """Copy the projects' datasets into tables under `target_dir`, concurrently within each batch.

    Updates the registry with each dataset's target, watermark, `rows_copied`, and total source and target row counts.
    A dataset is 'validated' if the counts match, otherwise 'validation_failed'. One that cannot be copied is marked
    'failed', with its error and null counts, without aborting the run. Returns the datasets' updated registry rows.
    """
    spark = registry.spark
    in_scope = has_type("dataset") & in_projects(projects)
    placements = with_placement(registry.read().filter(in_scope))
    target = coalesce("target_table", "target_path").alias("target_table")
    copy_specs = materialize(
        placements.select(
            *ASSET_KEY,
            "params",
            "source_columns",
            target,
            "watermark_column",
            "watermark",
        )
    )
    for batch in batched(copy_specs.toLocalIterator(), DATASETS_PER_BATCH):
        results = map_concurrently(
            spark, lambda dataset: _try_copy_dataset(spark, dataset, target_dir), batch
        )
        results_df = spark.createDataFrame(
            [(*dataset[:2], result) for dataset, result in zip(batch, results)],
            _COPY_RESULT_SCHEMA,
        )
        in_batch_projects = in_projects(
            sorted({dataset.project_key for dataset in batch})
        )
        registry.update(
            in_batch_projects, lambda assets: _apply_copy_results(assets, results_df)
        )
    return registry.read().filter(in_scope)


def data_transfer(
    spark: SparkSession, source_dir: str, output_dir: str, projects: Projects = ()
) -> DataFrame:
    """Copy the datasets listed in the registry stored in `source_dir`, and return each dataset's transfer result."""
    results = transfer_data(
        registry_table(open_output_catalog(spark, source_dir)), output_dir, projects
    )
    return results.select(
        *ASSET_KEY,
        "rows_copied",
        "row_count",
        "target_row_count",
        "watermark",
        "state",
        "errors",
    )


def _try_copy_dataset(spark: SparkSession, dataset: Row, target_dir: str) -> tuple:
    try:
        return *_copy_dataset(spark, dataset, target_dir), dataset.target_table, None
    except (StockpotError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "%s of %s was not copied: %s", dataset.asset_id, dataset.project_key, error
        )
        return None, None, None, dataset.watermark, None, str(error).partition("\n")[0]


def _copy_dataset(
    spark: SparkSession, dataset: Row, target_dir: str
) -> tuple[int, int, int, str | None]:
    """Copy one dataset and return the copied, source and target row counts and the new watermark."""
    params = dataset.params or {}
    watermark_col = dataset.watermark_column
    if not params.get("path"):
        raise DefinitionError("the dataset has no path")
    table = get_target_table(spark, dataset, target_dir)
    if watermark_col and watermark_col not in table.schema.names:
        raise DefinitionError(f"the watermark column {watermark_col!r} is not declared")
    source = new_rows = Dataset(
        params["path"], table.schema, params.get("format") or "parquet"
    ).read(spark)
    base_version = table.current()
    retained_parts = []
    watermark = None
    if watermark_col and dataset.watermark is not None:
        # The table's watermark is ahead of the registry's if a run was interrupted between the two commits.
        retained_parts = base_version.parts
        watermark = base_version.properties.get("watermark") or dataset.watermark
        new_rows = source.filter(
            above_watermark(table, watermark_col, dataset.watermark)
            & above_watermark(table, watermark_col, watermark)
        )
    materialized = materialize(new_rows)
    new_parts, rows_copied = table.stage(materialized)
    release(materialized)
    if watermark_col:
        watermark = (
            max_value_as_string(table.read_parts(new_parts), watermark_col) or watermark
        )
    table.commit(base_version, [*retained_parts, *new_parts], watermark=watermark)
    return rows_copied, source.count(), table.read().count(), watermark


def _apply_copy_results(assets: DataFrame, results_df: DataFrame) -> DataFrame:
    result = col("copy")
    has_failed = result["error"].isNotNull()
    state_conditions = {
        "failed": has_failed,
        "validated": result["source_rows"] == result["target_rows"],
    }
    new_values = {
        "state": first_matching_label(state_conditions, otherwise="validation_failed"),
        "target_type": when(has_failed, col("target_type")).otherwise("table"),
        "target_table": coalesce(result["target"], "target_table"),
        "rows_copied": result["rows_copied"],
        "row_count": result["source_rows"],
        "target_row_count": result["target_rows"],
        "watermark": result["watermark"],
        "errors": array_or_empty(
            when(
                has_failed,
                array_union(array_or_empty("errors"), array(result["error"])),
            )
        ),
        "updated_at": utc_now(),
    }
    updates = {
        name: when(result.isNull(), col(name)).otherwise(value)
        for name, value in new_values.items()
    }
    return assets.join(results_df, ASSET_KEY, "left").withColumns(updates)
