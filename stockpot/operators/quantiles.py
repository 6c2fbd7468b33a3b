"""Assign rows to quantile buckets computed over the whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from stockpot.functions.columns import column, columns
from stockpot.operators.ordering import asc, number_rows
from stockpot.runtime import map_concurrently


def with_quantile_buckets(
    df: DataFrame, orderings: Mapping[str, Sequence[str]], num_buckets: int
) -> DataFrame:
    """Add a bucket column (1 to `num_buckets`) for each name in `orderings`, sorting ascending by its columns.

    Boundaries are exact, linearly interpolated quantiles, and a row on a boundary falls in the lower bucket. Ties
    therefore share a bucket; add a unique tiebreaker column to get equal-sized buckets. Rows whose first sort column
    is null are ignored and get a null bucket. Only the sort columns are sorted; the full rows are not shuffled.
    """
    bucket_exprs = map_concurrently(
        df.sparkSession,
        lambda order_by: _bucket(df, order_by, num_buckets),
        orderings.values(),
    )
    return df.withColumns(dict(zip(orderings, bucket_exprs)))


def _bucket(df: DataFrame, order_by: Sequence[str], num_buckets: int) -> Column:
    has_value = column(order_by[0]).isNotNull()
    sort_key = struct(*columns(order_by))
    keys_df = df.filter(has_value).select(*columns(order_by))
    numbered = number_rows(
        keys_df, [asc(name) for name in order_by], "_position", start=0
    )
    # A row exceeds an interpolated boundary if and only if it exceeds the last row at or before that boundary.
    boundary_positions = [
        index * (numbered.total - 1) // num_buckets for index in range(1, num_buckets)
    ]
    boundary_rows = numbered.rows.filter(col("_position").isin(boundary_positions))
    boundaries = boundary_rows.agg(
        array(
            *(
                F.max(when(col("_position") == pos, sort_key))
                for pos in boundary_positions
            )
        )
    ).scalar()
    bucket_index = sum(
        (boundaries[index] < sort_key).cast("int") for index in range(num_buckets - 1)
    )
    return when(has_value, lit(1) + bucket_index)
