"""Generate integer series and fill date gaps in daily data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import column, columns
from stockpot.operators.joins import join_summary

_VALUES_PER_CHUNK = 10_000


def with_series(
    df: DataFrame, output_column: str, start: Column, stop: Column, step: int = 1
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `stop` inclusive, like PostgreSQL's GENERATE_SERIES.

    Rows with an empty series are dropped. Long series are generated in chunks, so they need not fit in one array.
    """
    if step == 0:
        raise DefinitionError("a series cannot have the step 0")
    start = start.cast("bigint")
    stop = stop.cast("bigint")
    stride = step * _VALUES_PER_CHUNK
    has_values, clamp = (
        (start <= stop, least) if step > 0 else (start >= stop, greatest)
    )
    chunks = df.withColumn(
        "_piece", explode(when(has_values, sequence(start, stop, lit(stride))))
    )
    values = sequence("_piece", clamp(col("_piece") + (stride - step), stop), lit(step))
    return chunks.withColumn(output_column, explode(values)).drop("_piece")


def fill_missing_dates(
    df: DataFrame, date_column: str, keys: Sequence[str]
) -> DataFrame:
    """Ensure every key has a row for each date in the table's date range. Added rows are null in all other columns.

    `df` must have at most one row per date and key, and no null dates.
    """
    date_range = df.agg(
        F.min(column(date_column)).alias("_first_day"),
        F.max(column(date_column)).alias("_last_day"),
    )
    keys_with_range = join_summary(df.select(*columns(keys)).distinct(), date_range, [])
    epoch_days = with_series(
        keys_with_range, "_day_number", unix_date("_first_day"), unix_date("_last_day")
    )
    date_spine = epoch_days.select(
        date_from_unix_date(col("_day_number").cast("int")).alias(date_column),
        *columns(keys),
    )
    return join_summary(date_spine, df, [date_column, *keys])
