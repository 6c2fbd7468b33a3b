"""Set operations: union, deduplication and comparison of tables without a key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import column, columns

KEEP_POLICIES = {"keep_first": F.min, "keep_latest": F.max}


def union_all(dfs: Iterable[DataFrame], by_name: bool = True) -> DataFrame:
    """Union all inputs. By name, missing columns are null; by position, column names come from the first input."""
    if by_name:
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
    return reduce(lambda acc, df: acc.union(df), dfs)


def distinct(df: DataFrame) -> DataFrame:
    """Return the distinct rows. Unlike `DataFrame.distinct`, this supports map columns."""
    return (
        df.groupBy(*columns(df.columns))
        .agg(count("*").alias("_copies"))
        .drop("_copies")
    )


def deduplicate(
    df: DataFrame, order_column: str, policies: Sequence[str] = ("keep_first",)
) -> DataFrame:
    """Deduplicate on all columns except `order_column`, keeping one row per group and `keep_policy`.

    `copies` is the group's row count. Values are compared directly, so hash collisions cannot merge different rows.
    """
    if not policies or not KEEP_POLICIES.keys() >= set(policies):
        raise DefinitionError(
            f"expected policies out of {', '.join(KEEP_POLICIES)}, not {list(policies)}"
        )
    dedup_keys = [name for name in df.columns if name.lower() != order_column.lower()]
    policy_aggs = [
        struct(
            lit(policy).alias("keep_policy"),
            KEEP_POLICIES[policy](column(order_column)).alias(order_column),
        )
        for policy in policies
    ]
    grouped = df.groupBy(*columns(dedup_keys)).agg(
        array(*policy_aggs).alias("_kept"), count("*").alias("copies")
    )
    return grouped.select("*", inline("_kept")).select(
        "keep_policy", *columns(df.columns), "copies"
    )


def surplus_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows that occur more often in one table than in the other, matching columns by position.

    `side` is 'source' or 'target', `surplus` is the count difference, and `absent_in_other` flags the set difference.
    This computes EXCEPT and EXCEPT ALL in both directions with a single pre-aggregated shuffle.
    """
    is_source = col("_from_source")
    source_count = col("_in_source")
    target_count = col("_in_target")
    combined = source.withColumn("_from_source", lit(True)).union(
        target.withColumn("_from_source", lit(False))
    )
    counts = combined.groupBy(*columns(source.columns)).agg(
        count_if(is_source).alias("_in_source"),
        count_if(~is_source).alias("_in_target"),
    )
    return counts.filter(source_count != target_count).select(
        *columns(source.columns),
        when(source_count > target_count, "source").otherwise("target").alias("side"),
        F.abs(source_count - target_count).alias("surplus"),
        (least(source_count, target_count) == 0).alias("absent_in_other"),
    )


def minus(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows of `source` that are not in `target`, like Oracle's MINUS."""
    only_in_source = (col("side") == "source") & col("absent_in_other")
    return (
        surplus_rows(source, target)
        .filter(only_in_source)
        .select(*columns(source.columns))
    )
