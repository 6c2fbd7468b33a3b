"""Tests for join correctness and adaptive skew join handling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, xxhash64

from stockpot.errors import DefinitionError
from stockpot.operators.joins import (
    JOIN_TYPES,
    join_summary,
    join,
    semi_join,
    salted_join,
    with_group_aggregates,
)
from stockpot.operators.upsert import merge, replace_by_key
from tests.support import assert_rows, get_executed_plan, frame, settings

# Lower the AQE thresholds so a few thousand rows count as a skewed partition, and disable broadcast joins.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_matches_native_join(how):
    left = frame(
        "a int, b string, name string",
        [(1, "x", "l1"), (1, "x", "l1"), (2, None, "l2"), (3, "y", "l3")],
    )
    right = frame(
        "c int, d string, NAME string",
        [(1, "x", "r1"), (1, "x", "r2"), (2, None, "r3"), (4, "y", "r4")],
    )
    result = join(left, right, [("a", "c"), ("b", "d")], how)
    assert_rows(result, left.join(right, expr("a = c AND b = d"), how).collect())
    assert result.columns[3:] == (
        [] if how in ("semi", "anti") else ["c", "d", "NAME_right"]
    )


def test_join_supports_self_join():
    staff_df = frame("id int, boss int", [(1, None), (2, 1)])
    assert_rows(
        join(staff_df, staff_df, [("boss", "id")], "left", ["id"], ["id"]),
        [(1, None), (2, 1)],
    )


@pytest.mark.parametrize(("on", "how"), [([], "inner"), ([("id", "id")], "cross")])
def test_join_rejects_cross_joins(spark, on, how):
    with pytest.raises(DefinitionError):
        join(spark.range(1), spark.range(1), on, how)


def test_aggregates_join_back_with_null_keys_or_no_keys():
    df = frame("team string, points int", [("a", 1), (None, 2), (None, 3)])
    assert_rows(
        with_group_aggregates(df, ["team"], total=F.sum("points")),
        [("a", 1, 1), (None, 2, 5), (None, 3, 5)],
    )
    assert_rows(
        join_summary(df, df.agg(F.sum("points").alias("total")), []).select("total"),
        [(6,)] * 3,
    )


def test_salted_join_matches_native_join():
    left = frame("key int, a int", [(i % 3, i) for i in range(12)])
    right = frame(
        "key int, b int", [(0, i) for i in range(40)] + [(1, 7), (1, 7), (None, 0)]
    )
    assert_rows(
        salted_join(left, right, ["key"], shard_rows=6),
        left.join(right, "key").collect(),
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda skewed_df, keys_df: join(keys_df, skewed_df, [("key", "key")], "left"),
        lambda skewed_df, keys_df: with_group_aggregates(
            skewed_df, ["key"], rows=count("*")
        ),
        lambda skewed_df, keys_df: semi_join(skewed_df, keys_df, [("key", "key")]),
        lambda skewed_df, keys_df: merge(
            skewed_df, keys_df.withColumn("noise", lit(0)), ["key"]
        ),
        lambda skewed_df, keys_df: replace_by_key(
            skewed_df,
            skewed_df.filter("key % 2 = 1"),
            keys_df.filter("key % 2 = 1").distinct(),
        ),
    ],
    ids=[
        "hot key on the optional side",
        "group totals",
        "semi join",
        "merge",
        "replace by key",
    ],
)
def test_aqe_splits_skewed_partition(spark, operation):
    range_df = spark.range(0, 30_000, numPartitions=8)
    skewed_df = range_df.select(
        expr("if(id % 3 = 0, 0, id) AS key"), xxhash64("id").alias("noise")
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_executed_plan(
            operation(skewed_df, range_df.toDF("key"))
        )
