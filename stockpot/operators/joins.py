"""Joins structured so that adaptive query execution (AQE) can handle skewed keys on either side.

Spark splits a skewed partition only if both sides of the join read directly from a shuffle, and never on the
nullable side of an outer join. These functions respect both constraints. None of them forces a broadcast:
Spark chooses one when runtime size statistics allow it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import all_of, column, columns, alias_columns
from stockpot.runtime import materialize_with_metrics

JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")
ROWS_PER_SHARD = 1000

type KeyPairs = Sequence[tuple[str, str]]


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a summary that has one row per key, using null-safe equality.

    The null-safe condition also gives the summary its own shuffle, which lets Spark split skewed keys in `df`.
    If `keys` is empty, the summary must be a single row, and its columns are added to every row.
    """
    if not keys:
        summary_struct = summary.select(struct(*columns(summary.columns))).scalar()
        return df.withColumn("_summary", summary_struct).select(
            *columns(df.columns), "_summary.*"
        )
    aliases = {key: f"_summary_key_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not need a whole group in one partition."""
    return join_summary(
        df, df.groupBy(*columns(keys)).agg(*alias_columns(aggregates)), keys
    )


def _filter_by_keys(
    left: DataFrame, right: DataFrame, on: KeyPairs, how: str
) -> DataFrame:
    aliases = [f"_other_key_{index}" for index in range(len(on))]
    right_keys = right.select(
        *(column(right_key).alias(alias) for (_, right_key), alias in zip(on, aliases))
    )
    distinct_keys = right_keys.filter(
        all_of(col(alias).isNotNull() for alias in aliases)
    ).distinct()
    join_condition = all_of(
        column(left_key).eqNullSafe(col(alias))
        for (left_key, _), alias in zip(on, aliases)
    )
    return left.join(distinct_keys, join_condition, how)


def semi_join(left: DataFrame, right: DataFrame, on: KeyPairs) -> DataFrame:
    """Return the rows of `left` whose join key exists in `right`. Only the distinct keys of `right` are shuffled."""
    return _filter_by_keys(left, right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: KeyPairs) -> DataFrame:
    """Return the rows of `left` whose join key is null or has no match in `right`."""
    return _filter_by_keys(left, right, on, "left_anti")


def join(
    left: DataFrame,
    right: DataFrame,
    on: KeyPairs,
    how: str = "inner",
    left_columns: Sequence[str] | None = None,
    right_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join on pairs of key columns, keeping the selected columns of each side (all by default).

    Right columns with conflicting names get the suffix `_right`. An outer join is computed as the union of the
    inner join and the unmatched rows, so that skewed keys can be split on either side.
    """
    if how not in JOIN_TYPES:
        raise DefinitionError(
            f"unknown join type {how!r}; expected one of {', '.join(JOIN_TYPES)}"
        )
    if not on:
        raise DefinitionError("a join needs at least one pair of key columns")
    left_names = list(left.columns if left_columns is None else left_columns)
    if how in ("semi", "anti"):
        return _filter_by_keys(left, right, on, f"left_{how}").select(
            *columns(left_names)
        )

    used_names = {name.lower() for name in left_names}
    right_exprs = {}
    for name in right.columns if right_columns is None else right_columns:
        output_name = name
        while output_name.lower() in used_names:
            output_name += "_right"
        used_names.add(output_name.lower())
        right_exprs[output_name] = column(name)

    keys = [f"_join_key_{index}" for index in range(len(on))]
    left_keyed = left.select(
        *columns(left_names),
        *(column(pair[0]).alias(key) for pair, key in zip(on, keys)),
    )
    right_keyed = right.select(
        *alias_columns(right_exprs),
        *(column(pair[1]).alias(key) for pair, key in zip(on, keys)),
    )
    joined = left_keyed.join(right_keyed, keys).drop(*keys)
    if how in ("left", "full"):
        unmatched = anti_join(left, right, on).select(*columns(left_names))
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    if how in ("right", "full"):
        unmatched = anti_join(
            right, left, [(right_key, left_key) for left_key, right_key in on]
        ).select(*alias_columns(right_exprs))
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than `threshold` rows and their row count (`_rows`), or None if there are none.

    The result is materialized so that Spark knows its size and can broadcast it instead of shuffling `df`.
    """
    key_counts = df.groupBy(*columns(keys)).agg(count("*").alias("_rows"))
    skewed_keys, metrics = materialize_with_metrics(
        key_counts.filter(col("_rows") > threshold), groups=count("*")
    )
    return skewed_keys if metrics["groups"] else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    shard_rows: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Inner join with salting, for many-to-many keys where a small input can produce huge output in one task.

    The right rows of a skewed key are hashed into shards of about `shard_rows` rows, and its left rows are
    replicated to every shard.
    """
    skewed_keys = find_skewed_keys(right, keys, shard_rows)
    if skewed_keys is None:
        return left.join(right, list(keys))
    num_shards = coalesce(ceil(col("_rows") / shard_rows), lit(1))
    salted_right = join_summary(right, skewed_keys, keys).withColumn(
        "_shard", pmod(xxhash64(*columns(right.columns)), num_shards)
    )
    replicated_left = join_summary(left, skewed_keys, keys).withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return (
        replicated_left.drop("_rows")
        .join(salted_right.drop("_rows"), [*keys, "_shard"])
        .drop("_shard")
    )
