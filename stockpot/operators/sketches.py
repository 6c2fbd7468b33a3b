"""Approximate aggregates for groups too large to count or sort exactly. Only small sketches are shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from stockpot.functions.columns import column, columns, alias_columns

# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def estimate_distinct(
    df: DataFrame, key: str, count_columns: Mapping[str, str]
) -> DataFrame:
    """Return `row_count` and approximate distinct non-null counts per `key` and for the whole table (`is_total`).

    `count_columns` maps output names to input columns. The total merges the group sketches, so the data is read once.
    """
    sketches = {
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise ignore.
        name: hll_sketch_agg(
            when(column(input_col).isNotNull(), xxhash64(column(input_col))),
            _SKETCH_BITS,
        )
        for name, input_col in count_columns.items()
    }
    grouped_df = df.groupBy(column(key)).agg(
        count("*").alias("row_count"), *alias_columns(sketches)
    )
    total_df = grouped_df.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *alias_columns({name: hll_union_agg(column(name)) for name in count_columns}),
    )
    combined_df = grouped_df.withColumn("is_total", lit(False)).unionByName(
        total_df.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    return combined_df.withColumns(
        {name: hll_sketch_estimate(column(name)) for name in count_columns}
    )


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.0001,
) -> DataFrame:
    """Return the exact `value_count` and an `approx_value` for each group and `percentile`.

    `approx_value` is a value from the group whose rank is off by at most `rank_error` times the count. Nulls are ignored.
    """
    estimates = percentile_approx(
        column(value_col),
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    non_null_df = df.filter(column(value_col).isNotNull())
    grouped_df = non_null_df.groupBy(*columns(keys)).agg(
        count("*").alias("value_count"), estimates.alias("approx_value")
    )
    percentile_pairs = arrays_zip(
        lit(list(percentiles)).alias("percentile"), "approx_value"
    )
    exploded_df = grouped_df.select(
        *columns(keys), "value_count", inline(percentile_pairs)
    )
    return exploded_df.select(
        *columns(keys), "percentile", "value_count", "approx_value"
    )
