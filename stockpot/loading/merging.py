"""Upserts into stored tables. Only files that contain an incoming key are rewritten."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from stockpot.functions.columns import column, columns
from stockpot.operators.joins import join_summary
from stockpot.operators.upsert import (
    ACTION_COLUMN,
    ACTIONS,
    ConflictRule,
    do_update,
    merge,
    replace_by_key,
)
from stockpot.runtime import materialize_with_metrics, release
from stockpot.sources.tables import Layout, StoredTable
from stockpot.sources.types import conform_to_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """The result of an upsert, like a RETURNING clause: every row of the updated table, with its `ACTION_COLUMN`."""

    rows: DataFrame

    def report(self) -> dict[str, int]:
        """Log and return the number of rows per action."""
        counts_df = self.rows.agg(
            *(
                count_if(col(ACTION_COLUMN) == action).alias(action)
                for action in ACTIONS
            )
        )
        counts_by_action = counts_df.first().asDict()
        log.info("rows per merge action: %s", counts_by_action)
        return counts_by_action


def range_partitioned_layout(*keys: str) -> Layout:
    """Return a layout of sorted, range-partitioned files, so that updates to nearby keys rewrite few files.

    Keys are salted with the input partition id, so a hot key is spread across several files.
    """

    def apply_layout(df: DataFrame) -> DataFrame:
        partitioned_df = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(*columns(keys), "_origin")
        return partitioned_df.sortWithinPartitions(*columns(keys)).drop("_origin")

    return apply_layout


def hash_partitioned_layout(*keys: str) -> Layout:
    """Return a layout that hash-partitions files by key and splits hot keys. It requires no sampling pass."""
    return lambda df: df.hint("rebalance", *columns(keys)).sortWithinPartitions(
        *columns(keys)
    )


def merge_into(
    table: StoredTable,
    source_df: DataFrame,
    keys: Sequence[str],
    on_conflict: ConflictRule = do_update,
    **properties: Any
) -> MergeResult:
    """Merge `source_df`, which must have one row per key, into the table; see `stockpot.operators.upsert.merge`."""
    return _rewrite_affected_files(
        table,
        source_df,
        keys,
        lambda target_df, _: merge(target_df, source_df, keys, on_conflict),
        properties,
    )


def replace_into(
    table: StoredTable, source_df: DataFrame, keys: Sequence[str], **properties: Any
) -> MergeResult:
    """Insert the source rows, replacing all target rows with matching keys."""
    return _rewrite_affected_files(
        table,
        source_df,
        keys,
        lambda target_df, source_keys: replace_by_key(
            target_df, source_df, source_keys
        ),
        properties,
    )


def _rewrite_affected_files(
    table: StoredTable,
    source_df: DataFrame,
    keys: Sequence[str],
    apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
    properties: dict[str, Any],
) -> MergeResult:
    """Apply changes to the files that contain a source key, and commit the result.

    The source keys are materialized first, so Spark knows their size and avoids shuffling the table if they are few.
    """
    snapshot = table.current()
    source_keys = conform_to_schema(
        source_df, StructType([table.schema[key] for key in keys])
    ).distinct()
    affected_parts, unaffected_parts = [], []
    if snapshot.parts:
        leading_key = column(keys[0])
        key_type = table.schema[keys[0]].dataType
        key_stats = {
            "low": F.min(leading_key),
            "high": F.max(leading_key),
            "nulls": count_if(leading_key.isNull()),
        }
        source_keys, metrics = materialize_with_metrics(
            source_keys,
            **{name: expr.cast("string") for name, expr in key_stats.items()}
        )
        in_range = lit(True)
        if metrics["nulls"] == "0" and isinstance(
            key_type, IntegralType | DecimalType | StringType | DateType
        ):
            # Parquet min/max statistics let the scan skip files outside this key range.
            in_range = leading_key.between(
                lit(metrics["low"]).cast(key_type), lit(metrics["high"]).cast(key_type)
            )

        def find_matching_keys(target_df: DataFrame) -> DataFrame:
            return join_summary(
                target_df.filter(in_range).select(*columns(keys), "_file").distinct(),
                source_keys,
                keys,
                "left_semi",
            )

        affected_parts, unaffected_parts = table.split_parts(
            snapshot.parts, find_matching_keys
        )
    schema_with_action = StructType(
        [*table.schema, StructField(ACTION_COLUMN, StringType())]
    )
    rewritten_parts, _ = table.stage(
        apply_changes(table.read_parts(affected_parts), source_keys), schema_with_action
    )
    table.commit(snapshot, [*unaffected_parts, *rewritten_parts], **properties)
    release(source_keys)
    unchanged_df = table.read_parts(unaffected_parts).withColumn(
        ACTION_COLUMN, lit("unchanged")
    )
    return MergeResult(
        unchanged_df.unionByName(table.read_parts(rewritten_parts, schema_with_action))
    )
