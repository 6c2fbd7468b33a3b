"""Tests for aggregations, pivots, set operations, series generation and approximate distinct counts."""

import datetime
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stockpot.errors import DefinitionError
from stockpot.operators import aggregates
from stockpot.operators.aggregates import (
    Aggregation,
    aggregate,
    ordered_listagg,
    percentiles,
)
from stockpot.operators.chunks import map_chunks
from stockpot.operators.ordering import asc, desc
from stockpot.operators.pivot import pivot, unpivot
from stockpot.operators.series import fill_missing_dates, with_series
from stockpot.operators.sets import deduplicate, distinct, minus, surplus_rows
from stockpot.operators.sketches import estimate_distinct
from tests.support import assert_rows, frame


def test_percentiles_are_exact():
    rng = random.Random(3)
    groups = {"hot": [rng.randrange(40) for _ in range(250)], None: [5, 1], "one": [7]}
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    quantiles = {"least": 0, "low": 0.2, "median": 0.5, "greatest": 1}
    result = percentiles(
        frame("key string, value double", rows), ["key"], "value", quantiles
    )
    assert_rows(
        result,
        [
            (key, *np.quantile(values, list(quantiles.values())).tolist())
            for key, values in groups.items()
        ],
    )


def test_decimal_median_preserves_precision():
    df = frame(
        "amount decimal(22,2)",
        [(Decimal("10000000000000000.01"),), (Decimal("10000000000000000.02"),)],
    )
    assert_rows(
        percentiles(df, [], "amount", {"median": 0.5}),
        [(Decimal("10000000000000000.015"),)],
    )


def test_listagg_preserves_order_across_chunks(monkeypatch):
    monkeypatch.setattr(aggregates, "LIST_PIECE_ROWS", 7)
    rows = [("long", index, str(index)) for index in range(60)] + [
        (None, 1, ""),
        (None, 2, "x"),
        (None, 3, None),
    ]
    result = ordered_listagg(
        frame("key string, turn int, text string", rows),
        ["key"],
        "text",
        [desc("turn")],
        "all",
        "|",
    )
    assert_rows(
        result, [("long", "|".join(map(str, reversed(range(60))))), (None, "x|")]
    )


def test_first_and_last_values_may_be_null():
    df = frame("day int, status string", [(None, "undated"), (1, None), (2, "open")])
    aggregations = [
        Aggregation("first", "first", "status", (asc("day", nulls_last=True),)),
        Aggregation("last", "last", "status", (asc("day"),)),
    ]
    assert_rows(aggregate(df, [], aggregations), [(None, "open")])


def test_global_aggregation_of_empty_table_returns_one_row():
    aggregations = [
        Aggregation(name, name, "value")
        for name in ("count", "avg", "median", "listagg")
    ]
    assert_rows(
        aggregate(frame("value int", []), [], aggregations), [(0, None, None, None)]
    )


def test_pivot_with_colliding_column_names_round_trips_through_storage(catalog):
    labels = ["a", "A", "a ", "", "day", "x.`y`", "A_2"]
    rows = [(1, label, index) for index, label in enumerate(labels)] + [(None, None, 9)]
    wide_df = catalog.store(
        "wide",
        pivot(
            frame("day int, label string, views int", rows), ["day"], "label", "views"
        ),
    )
    assert_rows(
        unpivot(wide_df, ["day"], "label", "views"),
        rows[:-1] + [(None, label, None) for label in labels],
    )


def test_pivot_rejects_too_many_distinct_values(spark):
    with pytest.raises(DefinitionError, match="more than 3"):
        pivot(spark.range(4).withColumn("value", lit(1)), [], "id", "value", limit=3)


def test_set_differences_handle_duplicates_and_nulls():
    source = frame("value int", [(1,), (1,), (None,), (2,)])
    target = frame("other int", [(1,), (None,), (3,)])
    assert_rows(
        surplus_rows(source, target),
        [(1, "source", 1, False), (2, "source", 1, True), (3, "target", 1, True)],
    )
    assert_rows(minus(source, target), [(2,)])


def test_removes_duplicate_rows():
    assert (
        distinct(
            frame(
                "notes map<string,int>",
                [({"a": 1, "b": 2},), ({"b": 2, "a": 1},), (None,)],
            )
        ).count()
        == 2
    )
    df = frame("text string, arrived int", [("", 2), ("", 1), (None, 3)])
    assert_rows(
        deduplicate(df, "arrived", ["keep_latest"]).drop("keep_policy"),
        [("", 2, 2), (None, 3, 1)],
    )


def test_series_are_end_inclusive_and_may_be_empty():
    bounds_df = frame("low int, high int", [(1, 60_001), (5, 4), (None, 3)])
    ascending_df = with_series(bounds_df, "value", col("low"), col("high"), step=3)
    assert_rows(
        ascending_df.select("value"), [(value,) for value in range(1, 60_002, 3)]
    )
    assert_rows(
        with_series(bounds_df, "value", col("low"), col("high"), step=-1).select(
            "value"
        ),
        [(5,), (4,)],
    )


def test_fills_missing_dates_for_every_key():
    days = [
        datetime.date(2024, 2, 28),
        datetime.date(2024, 2, 29),
        datetime.date(2024, 3, 1),
    ]
    sales = {(days[0], "a"): 1, (days[2], None): 2}
    daily_df = frame(
        "day date, key string, sold int",
        [(*day_and_key, count) for day_and_key, count in sales.items()],
    )
    expected = [
        (day, key, sales.get((day, key))) for day in days for key in ("a", None)
    ]
    assert_rows(fill_missing_dates(daily_df, "day", ["key"]), expected)
    assert fill_missing_dates(daily_df.limit(0), "day", ["key"]).count() == 0


def test_distinct_estimates_ignore_nulls_but_count_empty_strings():
    df = frame(
        "day int, visitor string", [(1, ""), (1, "a"), (1, "a"), (2, "A"), (None, None)]
    )
    result = estimate_distinct(df, "day", {"visitors": "visitor"})
    assert_rows(
        result,
        [(1, 3, 2, False), (2, 1, 1, False), (None, 1, 0, False), (None, 5, 3, True)],
    )


def test_map_chunks_respects_chunk_size_and_preserves_bigint_precision():
    ids = [2**60 + offset for offset in range(20)] + [None]
    df = frame("id bigint, unused string", [(value, "x") for value in ids]).coalesce(1)
    result = map_chunks(
        df,
        ["id"],
        lambda chunk: chunk.assign(cells=chunk.size),
        "id bigint, cells int",
        3,
    )
    assert_rows(result, [(value, 3) for value in ids])
