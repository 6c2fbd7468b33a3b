"""Schema diffs and key-based row diffs between tables."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    try_subtract,
    when,
)

from stockpot.functions.columns import (
    all_matching_labels,
    column,
    columns,
    first_matching_label,
)
from stockpot.functions.schemas import schema_to_array, schema_differences
from stockpot.operators.joins import join_summary
from stockpot.operators.ordering import asc
from stockpot.operators.sets import union_all
from stockpot.operators.windows import WindowColumn, with_window_columns


def diff_schemas(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the `schema_differences` between two tables, one row per difference, without scanning either table."""
    differences = schema_differences(
        schema_to_array(source_df.schema), schema_to_array(target_df.schema)
    )
    return source_df.sparkSession.range(1, numPartitions=1).select(inline(differences))


def diff_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    tolerances: Mapping[str, Decimal] | None = None,
) -> DataFrame:
    """Return one row per key that differs between source and target. Source keys must be unique.

    `finding` is 'missing' (source only), 'extra' (target only), 'repeated' (duplicated in the target) or 'different'
    (see `changed_columns`). `target_rows` is the key's row count in the target. `tolerances` maps numeric columns to
    their maximum allowed absolute difference. Null equals only null, and NaN equals only NaN.
    """
    value_cols = [name for name in source_df.columns if name not in key_cols]

    def is_mismatch(col_name: str) -> Column:
        expected = col("_source")[col_name]
        actual = col("_target")[col_name]
        is_match = expected.eqNullSafe(actual)
        if col_name in (tolerances or {}):
            is_match |= (
                F.abs(try_subtract(expected, actual)) <= lit(tolerances[col_name])
            ).eqNullSafe(True)
        return ~is_match

    value_struct = struct(*columns(value_cols))
    input_dfs = [
        source_df.select(*columns(key_cols), value_struct.alias("_source")),
        target_df.select(*columns(key_cols), value_struct.alias("_target")),
    ]
    paired_df = (
        union_all(input_dfs)
        .groupBy(*columns(key_cols))
        .agg(
            any_value("_source", True).alias("_source"),
            any_value("_target", True).alias("_target"),
            count("_target").alias("target_rows"),
        )
    )
    is_one_to_one = col("_source").isNotNull() & (col("target_rows") == 1)
    compared_df = paired_df.withColumn(
        "changed_columns",
        all_matching_labels(
            {name: is_one_to_one & is_mismatch(name) for name in value_cols}
        ),
    )
    finding = first_matching_label(
        {
            "missing": col("target_rows") == 0,
            "extra": col("_source").isNull(),
            "repeated": col("target_rows") > 1,
            "different": size("changed_columns") > 0,
        }
    )
    findings_df = compared_df.select(
        *columns(key_cols), finding.alias("finding"), "target_rows", "changed_columns"
    )
    return findings_df.filter(col("finding").isNotNull())


def get_version_changes(
    df: DataFrame, version_col: str, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the keys 'inserted', 'deleted' or 'updated' (`change_type`) between consecutive table versions.

    Each row has the later version, plus the before and after `value_cols` as the structs `old` and `new`. Rows with a
    null version are ignored. Duplicate keys within a version resolve to the maximum value struct, nulls sorting first.
    """
    versioned_df = df.filter(column(version_col).isNotNull())
    window_cols = [
        WindowColumn("_previous", "lag", version_col),
        WindowColumn("_next", "lead", version_col),
    ]
    versions_df = with_window_columns(
        versioned_df.select(column(version_col)).distinct(),
        [],
        [asc(version_col)],
        window_cols,
    )

    # Emit each row as the new state of its version and the old state of the next, so the comparison needs one shuffle.
    state = struct(*columns(value_cols))
    null_state = lit(None)
    current_version = when(col("_previous").isNotNull(), column(version_col))
    state_entries = array(
        struct(
            current_version.alias(version_col),
            null_state.alias("old"),
            state.alias("new"),
        ),
        struct(
            col("_next").alias(version_col), state.alias("old"), null_state.alias("new")
        ),
    )
    states_df = join_summary(versioned_df, versions_df, [version_col]).select(
        *columns(key_cols), inline(state_entries)
    )
    compared_df = (
        states_df.filter(column(version_col).isNotNull())
        .groupBy(column(version_col), *columns(key_cols))
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    old = col("old")
    new = col("new")
    change_type = first_matching_label(
        {"inserted": old.isNull(), "deleted": new.isNull()}, otherwise="updated"
    )
    return compared_df.filter(~old.eqNullSafe(new)).withColumn(
        "change_type", change_type
    )
