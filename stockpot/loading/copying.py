"""Full and partition-level dataset copies, with row count reconciliation."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from stockpot.errors import DefinitionError
from stockpot.functions.columns import column, columns
from stockpot.operators.joins import join_summary
from stockpot.runtime import map_concurrently, materialize
from stockpot.sources import filesystem
from stockpot.sources.catalog import Catalog
from stockpot.sources.datasets import Dataset
from stockpot.sources.types import conform_to_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopyResult:
    """The result of a copy. `loaded_rows` is the number of rows loaded, measured by reading the target back."""

    name: str
    target: Dataset
    source_rows: int
    loaded_rows: int

    @property
    def counts_match(self) -> bool:
        """Whether the loaded row count equals the source row count."""
        return self.source_rows == self.loaded_rows


def load_and_verify(
    name: str, df: DataFrame, source_rows: int, target: Dataset, mode: str = "overwrite"
) -> CopyResult:
    """Load `df` into a target with a declared schema, and log a warning if the row counts do not match."""
    if mode not in ("overwrite", "append"):
        raise DefinitionError(
            f"a copy's load mode is overwrite or append, not {mode!r}"
        )
    spark = df.sparkSession
    existing_rows = (
        target.read(spark).count()
        if mode == "append" and filesystem.exists(spark, target.path)
        else 0
    )
    target.write(conform_to_schema(df, target.schema), mode)
    result = CopyResult(
        name, target, source_rows, target.read(spark).count() - existing_rows
    )
    if not result.counts_match:
        log.warning(
            "%s has %d rows, but %d arrived in its copy",
            name,
            result.source_rows,
            result.loaded_rows,
        )
    return result


def copy_datasets(
    catalog: Catalog,
    names: Sequence[str],
    destination: str,
    mode: str = "overwrite",
    partitioning: Mapping[str, Sequence[str]] | None = None,
) -> list[CopyResult]:
    """Export each dataset to `destination/staging`, load it into `destination/tables`, and verify row counts."""

    def copy_dataset(name: str) -> CopyResult:
        source_df = catalog.read(name)
        staging = Dataset(f"{destination}/staging/{name}", source_df.schema)
        partition_by = tuple((partitioning or {}).get(name, ()))
        target = Dataset(
            f"{destination}/tables/{name}", source_df.schema, partition_by=partition_by
        )
        exported_rows = staging.write(source_df)
        return load_and_verify(
            name, staging.read(catalog.spark), exported_rows, target, mode
        )

    return map_concurrently(catalog.spark, copy_dataset, names)


def describe_copy(spark: SparkSession, result: CopyResult) -> DataFrame:
    """Profile the copy's target: one row per column with its ordinal, type, null count and the row counts."""
    target_df = result.target.read(spark)
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(result.source_rows).cast("bigint").alias("source_rows"),
            count("*").alias("target_rows"),
            count_if(column(field.name).isNull()).alias("null_count"),
        )
        for ordinal, field in enumerate(target_df.schema, start=1)
    ]
    return target_df.agg(array(*column_stats).alias("columns")).select(
        lit(result.name).alias("dataset"),
        inline("columns"),
        lit(result.counts_match).alias("counts_match"),
    )


def reload_partitions(
    source_df: DataFrame, target: Dataset, is_new: Column
) -> DataFrame:
    """Fully reload each partition that has a new source row, and return the affected partition values.

    Files in other partitions are left untouched, and the load is idempotent.
    """
    if not target.partition_by:
        raise DefinitionError(f"{target.path} is not partitioned")
    affected_partitions = materialize(
        source_df.filter(is_new).select(*columns(target.partition_by)).distinct()
    )
    target.write(
        join_summary(source_df, affected_partitions, target.partition_by, "left_semi"),
        "replace_partitions",
    )
    return affected_partitions
