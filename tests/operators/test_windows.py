"""Tests for row numbering and block-based windows against native Spark windows, which run each group in one task."""

import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    desc_nulls_last,
    expr,
    lag,
    lead,
    lit,
    ntile,
    row_number,
)

from stockpot.errors import DefinitionError
from stockpot.operators.ordering import (
    asc,
    desc,
    first_per_group,
    number_rows,
    top_n_per_group,
)
from stockpot.operators.quantiles import with_quantile_buckets
from stockpot.operators.windows import (
    AGGREGATE_FUNCTIONS,
    RANKING_FUNCTIONS,
    WindowColumn,
    with_window_columns,
)
from tests.support import assert_rows, get_executed_plan, frame

SCHEMA = "id int, team string, score int, value int"


def generate_score_rows(count):
    rng = random.Random(count)
    teams = ["hot"] * 5 + [None, None, "a", "b"]
    return [
        (
            i,
            rng.choice([*teams, f"solo {i}"]),
            rng.choice([None, 0, 0, 1, i]),
            rng.choice([None, i]),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize(
    ("count", "keys"), [(300, ["team"]), (300, []), (3, ["team"]), (0, [])]
)
def test_ranking_and_offset_functions_match_native_windows(count, keys):
    df = frame(SCHEMA, generate_score_rows(count))
    score_window = Window.partitionBy(*keys).orderBy(desc_nulls_last("score"))
    tie_break_window = score_window.orderBy(desc_nulls_last("score"), "id")
    native_exprs = {
        **{
            WindowColumn(name, name): expr(f"{name}()").over(score_window)
            for name in RANKING_FUNCTIONS
        },
        WindowColumn("number", "row_number"): row_number().over(tie_break_window),
        WindowColumn("bucket", "ntile", buckets=7): ntile(7).over(tie_break_window),
        WindowColumn("before", "lag", "value"): lag("value").over(tie_break_window),
        WindowColumn("far_after", "lead", "value", offset=25): lead("value", 25).over(
            tie_break_window
        ),
    }
    result = with_window_columns(
        df, keys, [desc("score")], list(native_exprs), tie_break=[asc("id")]
    )
    assert_rows(result, df.select("*", *native_exprs.values()).collect())


@pytest.mark.parametrize(
    ("preceding", "following"),
    [(None, 0), (None, None), (2, 0), (13, 1), (None, 12), (11, None)],
)
def test_aggregates_match_native_windows_for_each_frame_type(preceding, following):
    df = frame(SCHEMA, generate_score_rows(200))
    window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(
            Window.unboundedPreceding if preceding is None else -preceding,
            Window.unboundedFollowing if following is None else following,
        )
    )
    window_columns = [
        WindowColumn(name, name, "value", preceding=preceding, following=following)
        for name in AGGREGATE_FUNCTIONS
    ]
    expected = df.select(
        "*", *(expr(f"{name}(value)").over(window) for name in AGGREGATE_FUNCTIONS)
    )
    assert_rows(
        with_window_columns(df, ["team"], [asc("id")], window_columns),
        expected.collect(),
    )


def test_running_sum_preserves_decimal_type():
    amounts_df = frame(
        "id int, `net.amount` decimal(4,2)", [(i, Decimal("99.99")) for i in range(50)]
    )
    result = with_window_columns(
        amounts_df, [], [asc("id")], [WindowColumn("total", "sum", "net.amount")]
    )
    assert dict(result.dtypes)["total"] == "decimal(14,2)"
    assert_rows(result.select("total"), [(Decimal("99.99") * i,) for i in range(1, 51)])


def test_number_rows_spreads_duplicates_across_ranges_without_gaps(spark):
    duplicates_df = spark.range(0, 800, numPartitions=8).select(
        lit("same").alias("text")
    )
    numbered = number_rows(duplicates_df, [asc("text")], "position", start=11)
    assert numbered.total == 800
    assert numbered.ranges > 4
    assert_rows(numbered.rows, [("same", position) for position in range(11, 811)])


def test_top_n_per_group_applies_limit_before_shuffle():
    df = frame(
        SCHEMA, [(1, "a", 5, 0), (2, "a", None, 0), (3, "a", 9, 0), (4, None, 1, 0)]
    )
    top_df = top_n_per_group(df, ["team"], [desc("score")], 2)
    assert_rows(top_df.select("id", "place"), [(3, 1), (1, 2), (4, 1)])
    assert "2, Partial" in get_executed_plan(top_df)
    assert_rows(
        first_per_group(df, ["team"], [asc("score")]).select("id"), [(2,), (4,)]
    )


def test_top_n_per_group_above_window_group_limit_threshold(spark):
    df = spark.range(3000).selectExpr("if(id < 2500, 'big', NULL) AS team", "id")
    expected = [("big", 2500 - rank, rank) for rank in range(1, 1002)]
    expected += [(None, 3000 - rank, rank) for rank in range(1, 501)]
    assert_rows(top_n_per_group(df, ["team"], [desc("id")], 1001), expected)


def test_quantile_buckets_match_pandas_qcut():
    values = pd.Series([i * i % 17 for i in range(43)])
    df = frame("id int, value int", [*enumerate(values), (99, None)])
    result = with_quantile_buckets(
        df, {"by_value": ["value"], "by_place": ["value", "id"]}, 5
    )
    by_value, by_rank = (
        pd.qcut(series, 5, labels=False) + 1
        for series in (values, values.rank(method="first"))
    )
    assert_rows(
        result, [*zip(range(43), values, by_value, by_rank), (99, None, None, None)]
    )


@pytest.mark.parametrize(
    "arguments",
    [{"function": "mode"}, {"function": "lag"}, {"function": "ntile", "buckets": 0}],
    ids=str,
)
def test_window_column_rejects_invalid_arguments(arguments):
    with pytest.raises(DefinitionError):
        WindowColumn("result", **arguments)
