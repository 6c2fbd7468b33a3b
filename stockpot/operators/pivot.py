"""Pivot and unpivot between long and wide formats."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from stockpot.errors import DefinitionError
from stockpot.functions.columns import column, columns, get_column_type
from stockpot.operators.aggregates import SIMPLE_FUNCTIONS
from stockpot.operators.filters import typed_literal

MAX_PIVOT_VALUES = 1000
# Column metadata key that stores the original pivot value of a pivoted column.
PIVOT_VALUE = "pivot_value"


def pivot_values(
    df: DataFrame, pivot_column: str, limit: int = MAX_PIVOT_VALUES
) -> list[str]:
    """Return a column's sorted, distinct non-null values as strings. Raise if there are more than `limit`."""
    distinct_values = (
        df.select(column(pivot_column).alias("value"))
        .filter(col("value").isNotNull())
        .distinct()
    )
    rows = (
        distinct_values.orderBy("value")
        .limit(limit + 1)
        .select(col("value").cast("string"))
        .collect()
    )
    if len(rows) > limit:
        raise DefinitionError(
            f"column {pivot_column!r} has more than {limit} values to pivot on"
        )
    return [row.value for row in rows]


def _unique_column_names(
    values: Sequence[Any], reserved_names: Sequence[str]
) -> list[str]:
    """Generate a column name for each value, adding a numeric suffix on case-insensitive collisions."""
    used_names = {name.lower() for name in reserved_names}
    names = []
    for value in values:
        name = base = str(value) or "empty"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    value_column: str,
    function: str = "sum",
    values: Sequence[Any] = (),
    limit: int = MAX_PIVOT_VALUES,
) -> DataFrame:
    """Pivot to one row per group and one column per pivot value, aggregating `value_column` with `function`.

    If `values` is empty, the pivot values are inferred from the data. If `keys` is empty, rows are grouped by all
    remaining columns and only the pivoted columns are returned, as in T-SQL.
    """
    if function not in SIMPLE_FUNCTIONS:
        raise DefinitionError(f"cannot pivot with the aggregation {function!r}")
    values = values or pivot_values(df, pivot_column, limit)
    pivot_type = get_column_type(df, pivot_column)
    excluded_names = {pivot_column.lower(), value_column.lower()}
    group_keys = keys or [
        name for name in df.columns if name.lower() not in excluded_names
    ]
    names = _unique_column_names(values, group_keys)

    # Pre-aggregate so that each input row costs one lookup, regardless of the number of pivoted columns.
    aggregated = df.groupBy(
        *columns(group_keys), column(pivot_column).alias("_pivot")
    ).agg(SIMPLE_FUNCTIONS[function](column(value_column)).alias("_cell"))
    pivot_exprs = []
    for name, value in zip(names, values):
        cell = F.max(
            when(col("_pivot") == typed_literal(value, pivot_type), col("_cell"))
        )
        pivot_expr = coalesce(cell, lit(0)) if "count" in function else cell
        pivot_exprs.append(pivot_expr.alias(name, metadata={PIVOT_VALUE: str(value)}))
    return (
        aggregated.groupBy(*columns(group_keys))
        .agg(count("*").alias("_cells"), *pivot_exprs)
        .select(*columns([*keys, *names]))
    )


def unpivot(
    df: DataFrame, keys: Sequence[str], name_column: str, value_column: str
) -> DataFrame:
    """Unpivot all columns except `keys` into name-value rows, including nulls.

    Columns created by `pivot` are labelled with their original pivot value, even after a Parquet round trip.
    """
    key_names = {key.lower() for key in keys}
    cells = [
        struct(
            lit(field.metadata.get(PIVOT_VALUE, field.name)).alias(name_column),
            column(field.name).alias(value_column, metadata={}),
        )
        for field in df.schema
        if field.name.lower() not in key_names
    ]
    if not cells:
        null_columns = [
            lit(None).cast("string").alias(name_column),
            lit(None).alias(value_column),
        ]
        return df.select(*columns(keys), *null_columns).limit(0)
    return df.select(*columns(keys), inline(array(*cells)))
