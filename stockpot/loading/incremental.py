"""Watermark-based incremental loads.

The watermark is a property of the target table. New rows are staged first and committed atomically with the
new watermark, so a run that fails at any point can be retried without losing or duplicating rows.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, lit
from pyspark.sql.types import TimestampType

from stockpot.functions.columns import column, get_column_type
from stockpot.loading.merging import MergeResult, replace_into
from stockpot.runtime import materialize_with_metrics
from stockpot.sources.tables import StoredTable
from stockpot.sources.types import conform_to_schema

log = logging.getLogger(__name__)


def get_watermark(table: StoredTable, watermark_column: str) -> Column:
    """Return the stored watermark as a literal of its column's type, or a null literal if there is none."""
    return _cast_watermark(
        table, watermark_column, table.current().properties.get("watermark")
    )


def above_watermark(
    table: StoredTable, watermark_column: str, watermark: str
) -> Column:
    """Build a predicate for rows strictly above a watermark given as a string."""
    return column(watermark_column) > _cast_watermark(
        table, watermark_column, watermark
    )


def append_new_rows(
    table: StoredTable, source_df: DataFrame, watermark_column: str
) -> DataFrame:
    """Append the source rows strictly above the watermark, and return a one-row report of the run.

    Late-arriving rows, and rows whose value is null or equal to the watermark, are missed. The report exposes this:
    it contains `rows_appended`, the new `watermark`, `source_rows`, `target_rows` and a `counts_match` flag.
    """
    snapshot = table.current()
    stored_watermark = snapshot.properties.get("watermark")
    if stored_watermark is not None:
        new_df = source_df.filter(
            above_watermark(table, watermark_column, stored_watermark)
        )
    elif snapshot.parts:
        new_df = conform_to_schema(source_df, table.schema).exceptAll(
            table.read_parts(snapshot.parts)
        )
    else:
        new_df = source_df
    new_parts, appended_count = table.stage(new_df)
    new_watermark = max_value_as_string(table.read_parts(new_parts), watermark_column)
    table.commit(
        snapshot,
        [*snapshot.parts, *new_parts],
        watermark=stored_watermark if new_watermark is None else new_watermark,
    )

    counts_match = col("source_rows") == col("target_rows")
    report_df = table.spark.range(1, numPartitions=1).select(
        lit(appended_count).cast("bigint").alias("rows_appended"),
        get_watermark(table, watermark_column).alias("watermark"),
        source_df.agg(count("*")).scalar().alias("source_rows"),
        table.read().agg(count("*")).scalar().alias("target_rows"),
    )
    count_diff = F.max(col("source_rows") - col("target_rows"))
    report_df, metrics = materialize_with_metrics(
        report_df.withColumn("counts_match", counts_match), missed=count_diff
    )
    if metrics["missed"]:
        log.warning(
            "the source has %+d rows compared with %s", metrics["missed"], table.path
        )
    return report_df


def upsert_changed_rows(
    table: StoredTable, source_df: DataFrame, keys: Sequence[str], watermark_column: str
) -> MergeResult:
    """Upsert the source rows at or above the watermark, replacing target rows with matching keys.

    Replacing by key makes it safe to reprocess rows equal to the watermark. A table with no stored watermark
    starts from its own maximum value of `watermark_column`.
    """
    watermark = table.current().properties.get("watermark")
    if watermark is None:
        watermark = max_value_as_string(table.read(), watermark_column)
    if watermark is not None:
        source_df = source_df.filter(
            column(watermark_column)
            >= _cast_watermark(table, watermark_column, watermark)
        )
    new_watermark = max_value_as_string(source_df, watermark_column)
    return replace_into(
        table,
        source_df,
        keys,
        watermark=watermark if new_watermark is None else new_watermark,
    )


def _cast_watermark(
    table: StoredTable, watermark_column: str, watermark: str | None
) -> Column:
    return lit(watermark).cast(table.schema[watermark_column].dataType)


def max_value_as_string(df: DataFrame, column_name: str) -> str | None:
    """Return a column's maximum as a string that parses to the same value in any session time zone."""
    max_value = F.max(column(column_name))
    if isinstance(get_column_type(df, column_name), TimestampType):
        max_value = date_format(max_value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    return df.agg(max_value.cast("string")).first()[0]
