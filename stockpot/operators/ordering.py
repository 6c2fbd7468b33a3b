"""Sorting, pagination, top-N per group and consecutive row numbering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from stockpot.functions.columns import column, columns, constant
from stockpot.operators.joins import join_summary
from stockpot.runtime import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class SortKey:
    """A sort column with its direction and null ordering."""

    name: str
    descending: bool = False
    nulls_last: bool = False

    def expression(self) -> Column:
        """Return the sort expression to pass to `orderBy`."""
        sort_col = column(self.name)
        if self.descending:
            return (
                sort_col.desc_nulls_last()
                if self.nulls_last
                else sort_col.desc_nulls_first()
            )
        return (
            sort_col.asc_nulls_last() if self.nulls_last else sort_col.asc_nulls_first()
        )


def asc(name: str, nulls_last: bool = False) -> SortKey:
    """Return an ascending sort key, with nulls first by default."""
    return SortKey(name, False, nulls_last)


def desc(name: str, nulls_last: bool = True) -> SortKey:
    """Return a descending sort key, with nulls last by default."""
    return SortKey(name, True, nulls_last)


def sort(df: DataFrame, order_by: Sequence[SortKey]) -> DataFrame:
    """Sort globally into range partitions, so that the output files are sorted when read in filename order."""
    return df.orderBy(*(key.expression() for key in order_by))


def page(
    df: DataFrame, order_by: Sequence[SortKey], limit: int, offset: int = 0
) -> DataFrame:
    """Return one page of sorted rows using LIMIT and OFFSET. Each task emits at most `offset + limit` rows."""
    sorted_df = sort(df, order_by)
    return (sorted_df.offset(offset) if offset else sorted_df).limit(limit)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered in `rank_column`, like a lateral subquery with a limit.

    Each task keeps only its local top rows before the shuffle, so a skewed group is never shuffled in full. Spark
    applies this optimization only up to a configured threshold. Above it, all rows are numbered in range partitions.
    """
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        numbered = with_row_number(df, keys, order_by, rank_column).filter(
            column(rank_column) <= n
        )
        return numbered.withColumn(rank_column, column(rank_column).cast("int"))
    window = Window.partitionBy(*columns(keys)).orderBy(
        *(key.expression() for key in order_by)
    )
    return df.withColumn(rank_column, row_number().over(window)).filter(
        column(rank_column) <= n
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[SortKey]
) -> DataFrame:
    """Return the first row of each group, like PostgreSQL's DISTINCT ON."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


@dataclass(frozen=True)
class NumberedRows:
    """Numbered rows with their total count and the number of range partitions produced by the sort."""

    rows: DataFrame
    total: int
    ranges: int


def number_rows(
    df: DataFrame, order_by: Sequence[SortKey], name: str, start: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers in sort order, beginning at `start`, in a new column `name`.

    Each task sorts and numbers one range partition. The partitions are materialized so that executor loss cannot
    change the numbering, then offset by the row counts of the preceding partitions. Ties are distributed by input
    partition ID so that a frequent value does not skew one partition; the order of tied rows is arbitrary.
    """
    sort_exprs = [key.expression() for key in order_by]
    partitioned = materialize(
        df.withColumn("_range", spark_partition_id())
        .repartitionByRange(*sort_exprs, "_range")
        .sortWithinPartitions(*sort_exprs)
        .withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(column(name)), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start + total - first_id
        total += row_count
    numbered = partitioned.withColumn(
        name, column(name) + constant(offsets)[col("_range")]
    ).drop("_range")
    return NumberedRows(numbered, total, len(offsets))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[SortKey], name: str
) -> DataFrame:
    """Add a 1-based row number in sort order, like ROWNUM, without moving all rows to a single partition."""
    return number_rows(df, order_by, name).rows


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[SortKey], name: str
) -> DataFrame:
    """Add a 1-based row number per group, computed from the global row number relative to the group's first row."""
    numbered = with_global_row_number(df, [*map(asc, keys), *order_by], name)
    # Materialize so that Spark knows the size and can use a broadcast join when there are few groups.
    offsets = materialize(
        numbered.groupBy(*columns(keys)).agg(F.min(column(name)).alias("_first"))
    )
    return (
        join_summary(numbered, offsets, keys)
        .withColumn(name, column(name) - col("_first") + 1)
        .drop("_first")
    )
