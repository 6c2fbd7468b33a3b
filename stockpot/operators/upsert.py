"""MERGE and ON CONFLICT upserts between two DataFrames. `stockpot.loading.merging` applies them to stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_entries, sort_array, struct, when

from stockpot.functions.columns import any_of, column, columns, alias_columns
from stockpot.operators.joins import join_summary

ACTION_COLUMN = "_action"
ACTIONS = ("insert", "update", "unchanged")

# Takes the stored and incoming rows as structs and returns whether to update the stored row.
type ConflictRule = Callable[[Column, Column], Column]


def do_update(_stored: Column, _incoming: Column) -> Column:
    """Always update the stored row (ON CONFLICT DO UPDATE)."""
    return lit(True)


def do_nothing(_stored: Column, _incoming: Column) -> Column:
    """Never update the stored row (ON CONFLICT DO NOTHING)."""
    return lit(False)


def update_if_newer(*version_columns: str) -> ConflictRule:
    """Return a rule that updates only if the incoming row has a higher version. Nulls count as oldest."""

    def get_version(row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in version_columns))

    return lambda stored, incoming: get_version(incoming) > get_version(stored)


def _to_comparable(value: Column, type_name: str) -> Column:
    return sort_array(map_entries(value)) if type_name.startswith("map<") else value


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_conflict: ConflictRule = do_update,
) -> DataFrame:
    """Upsert `source` into `target` and return the result, with each row's action in `ACTION_COLUMN`.

    The source must have one row per key and some or all of the target's columns. Target rows with duplicate keys are
    each updated. A row counts as updated only if at least one value changes. Key matching is null-safe.
    """
    types = dict(target.dtypes)
    incoming = col("_incoming")
    value_columns = [name for name in source.columns if name not in keys]
    incoming_df = source.select(
        *columns(keys), struct(*columns(source.columns)).alias("_incoming")
    )
    has_changes = any_of(
        ~_to_comparable(column(name), types[name]).eqNullSafe(
            _to_comparable(incoming[name], types[name])
        )
        for name in value_columns
    )
    should_update = (
        incoming.isNotNull()
        & on_conflict(struct(*columns(target.columns)), incoming)
        & has_changes
    )
    joined_df = join_summary(target, incoming_df, keys).withColumn(
        ACTION_COLUMN, when(should_update, "update").otherwise("unchanged")
    )
    output_columns = {name: column(name) for name in target.columns}
    output_columns |= {
        name: when(col(ACTION_COLUMN) == "update", incoming[name]).otherwise(
            column(name)
        )
        for name in value_columns
    }
    unmatched_df = join_summary(
        source, target.select(*columns(keys)).distinct(), keys, "left_anti"
    )
    inserted_df = unmatched_df.withColumn(ACTION_COLUMN, lit("insert"))
    return joined_df.select(*alias_columns(output_columns), ACTION_COLUMN).unionByName(
        inserted_df, allowMissingColumns=True
    )


def replace_by_key(
    target: DataFrame, source: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Delete target rows matching the source's distinct keys (`keys_df`), then insert the source.

    `ACTION_COLUMN` marks each returned row as unchanged or inserted.
    """
    unchanged_df = join_summary(target, keys_df, keys_df.columns, "left_anti")
    return unchanged_df.withColumn(ACTION_COLUMN, lit("unchanged")).unionByName(
        source.withColumn(ACTION_COLUMN, lit("insert"))
    )
