"""Tests for the shop jobs' persisted outputs and for results that a single SQL query cannot verify."""

import datetime
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from stockpot.shop.customers import customer_360
from stockpot.shop.features import TRAINING_FOLDER
from stockpot.shop.loads import streams
from stockpot.shop.loads.files import (
    COPIED_TABLES,
    dataset_full_copy,
    folder_archive_listing,
)
from stockpot.shop.products import product_metrics
from stockpot.shop.project import STAGING_DATASET, run_named_scenario
from stockpot.shop.reports.inventory import inventory_row_ids
from stockpot.shop.reports.items import approx_line_percentiles
from stockpot.shop.reports.orders import orders_sample, orders_sorted_ranked
from stockpot.shop.reports.sessions import approx_daily_visitors
from stockpot.shop.sources import SCHEMAS, open_catalog, read_source
from tests.shop.samples import shop
from tests.support import assert_rows, query_tables, write_table

MAY_DAY = datetime.date(2024, 5, 1)


def read_column_in_file_order(location, column):
    files = sorted(Path(location).glob("*.parquet"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def test_customer_360_applies_lookback_window_and_writes_sorted_by_revenue(
    spark, tmp_path
):
    source_dir = shop(
        tmp_path,
        crm_customers=[{"customer_id": i, "status": "A"} for i in range(20)],
        erp_orders=[
            {
                "order_id": i,
                "customer_id": i,
                "order_date": MAY_DAY,
                "total_amount": Decimal(i),
            }
            for i in range(20)
        ],
    )
    output_dir = str(tmp_path / "out")
    assert (
        customer_360(spark, source_dir, output_dir, datetime.date(2025, 5, 2))
        .filter("total_orders > 0")
        .count()
        == 0
    )
    customer_360(spark, source_dir, output_dir, datetime.date(2025, 5, 1))
    location = open_catalog(spark, source_dir, output_dir).location("customer_360")
    assert read_column_in_file_order(location, "lifetime_revenue") == list(
        reversed(range(20))
    )


def test_product_metrics_rounds_amounts_half_away_from_zero(spark, tmp_path):
    line_item = {
        "order_date": datetime.datetime(2024, 10, 3),
        "unit_price": Decimal("0.01"),
    }
    source_dir = shop(
        tmp_path,
        products_catalog=[
            {"product_id": sign, "category": "ELECTRONICS"} for sign in (1, -1)
        ],
        order_items=[
            {"product_id": sign, "quantity": sign * units, **line_item}
            for sign in (1, -1)
            for units in (2, 3)
        ],
    )
    metrics_df = product_metrics(spark, source_dir).select(
        "product_id", "avg_order_value", "median_order_value"
    )
    assert_rows(
        metrics_df,
        [(sign, sign * Decimal("0.03"), sign * Decimal("0.03")) for sign in (1, -1)],
    )


def test_daily_scenario_exports_training_data_and_truncates_staging_table(
    spark, tmp_path
):
    catalog = open_catalog(
        spark, shop(tmp_path, crm_customers=[{"customer_id": 1, "status": "x"}])
    )
    catalog.write(STAGING_DATASET, catalog.read("crm_customers"))
    assert run_named_scenario(catalog, "daily_customer_refresh") == [
        "customer_360",
        "customer_features",
    ]
    assert catalog.read(STAGING_DATASET).count() == 0
    training_df = spark.read.parquet(
        catalog.folder(f"{TRAINING_FOLDER}/customer_features")
    )
    assert_rows(training_df, [(1, 0, 0.0, None, None, None, None, 1, 1, None, None)])


def test_full_copy_matches_source_tables(spark, tmp_path):
    session = {"session_id": "s", "session_date": MAY_DAY}
    source_dir = shop(
        tmp_path,
        crm_customers=[{"customer_id": 1, "first_name": "Zoë"}],
        products_catalog=[
            {"product_id": 1, "tags": [None, "a"], "attributes": {"colour": None}},
            {"product_id": 2},
        ],
        web_sessions=[session, session, {"session_id": "undated"}],
    )
    report_df = dataset_full_copy(spark, source_dir, str(tmp_path / "out"))
    expected = []
    for name in COPIED_TABLES:
        source_df = read_source(spark, source_dir, name)
        rows = source_df.collect()
        assert_rows(
            spark.read.parquet(f"{tmp_path}/out/folders/lake/tables/{name}").select(
                source_df.columns
            ),
            rows,
        )
        expected += [
            (
                name,
                column,
                ordinal,
                dtype,
                len(rows),
                len(rows),
                sum(row[column] is None for row in rows),
                True,
            )
            for ordinal, (column, dtype) in enumerate(source_df.dtypes, start=1)
        ]
    assert_rows(report_df, expected)


def test_archive_listing_reports_stats_of_written_files(spark, tmp_path):
    orders = [
        (1, MAY_DAY, Decimal("0.50")),
        (22, MAY_DAY, None),
        (3, None, Decimal(-12)),
        (4, None, Decimal(0)),
    ]
    source_dir = shop(
        tmp_path,
        erp_orders=[
            dict(zip(("order_id", "order_date", "total_amount"), row)) for row in orders
        ],
    )
    listing_df = folder_archive_listing(spark, source_dir).withColumn(
        "file_count", col("file_count") >= 1
    )
    assert_rows(
        listing_df,
        [
            ("2024-05", True, 2, len("1,0.50\n22,\n")),
            ("unknown", True, 2, len("3,-12.00\n4,0.00\n")),
        ],
    )


def test_orders_are_globally_sorted_across_files(spark, tables, tmp_path):
    ranked_rows = (
        orders_sorted_ranked(spark, tables, str(tmp_path)).orderBy("row_no").collect()
    )
    location = open_catalog(spark, tables, str(tmp_path)).location("sorted_orders")
    assert read_column_in_file_order(location, "order_id") == [
        row.order_id for row in ranked_rows
    ]


def test_duplicate_inventory_rows_are_numbered_in_row_id_order(spark, tmp_path):
    rows = (
        [(1, MAY_DAY, "a", 0, None)] * 30
        + [(1, MAY_DAY, "A", 0, None)]
        + [(None,) * 5] * 2
    )
    result = sorted(
        inventory_row_ids(spark, shop(tmp_path, inventory_snapshots=rows)).collect()
    )
    assert len({row.row_id for row in result}) == len(rows)
    occurrences = Counter()
    for row in result:
        occurrences[row[1:-1]] += 1
        assert row.copy_no == occurrences[row[1:-1]]
    assert occurrences == Counter(rows)


def test_samples_have_expected_size_and_are_independent_of_row_order(spark, tmp_path):
    orders = [{"order_id": i, "customer_id": i % 1000 or None} for i in range(4000)]
    sampled_rows = orders_sample(
        spark, shop(tmp_path / "forwards", erp_orders=orders)
    ).collect()
    assert_rows(
        orders_sample(spark, shop(tmp_path / "backwards", erp_orders=orders[::-1])),
        sampled_rows,
    )
    orders_per_customer = Counter(
        row.customer_id for row in sampled_rows if row.sample_kind == "customers"
    )
    assert set(orders_per_customer.values()) == {4}
    assert abs(len(orders_per_customer) - 100) <= 1.5 * math.sqrt(1000)
    assert abs(
        sum(row.sample_kind == "rows" for row in sampled_rows) - 400
    ) <= 1.5 * math.sqrt(4000)


def test_approx_visitor_counts_are_within_tolerance(spark, tables):
    _, exact_rows = query_tables(
        tables,
        """
        SELECT if(grouping(session_date) = 1, 'all', coalesce(session_date::VARCHAR, 'unknown')),
               count(*), count(DISTINCT user_id), count(DISTINCT session_id)
        FROM web_sessions GROUP BY ROLLUP (session_date)
        """,
    )
    for actual, expected in zip(
        sorted(approx_daily_visitors(spark, tables).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(3, 0.05 * count)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_approx_percentiles_are_within_rank_error_bound(spark, tmp_path):
    quantities = {
        "big": [i * 7919 % 30_011 - 50 for i in range(30_000)],
        None: [4, 4, 9],
    }
    line_items = [(1, quantity) for quantity in [*quantities["big"], None]] + list(
        zip([None, 2, 404], quantities[None])
    )
    source_dir = shop(
        tmp_path,
        products_catalog=[{"product_id": 1, "category": "big"}, {"product_id": 2}],
        order_items=[
            {
                "product_id": product_id,
                "quantity": quantity,
                "unit_price": Decimal("0.07"),
            }
            for product_id, quantity in line_items
        ],
    )
    estimates = approx_line_percentiles(spark, source_dir).collect()
    assert len(estimates) == 10
    for category, percentile, count, value in estimates:
        totals = [quantity * Decimal("0.07") for quantity in quantities[category]]
        rank = percentile / 100 * count
        tolerance = 0.001 * count + 1
        assert count == len(totals) and value in totals
        assert sum(total < value for total in totals) <= rank + tolerance
        assert sum(total <= value for total in totals) >= rank - tolerance


def test_streaming_jobs_populate_output_tables(spark, tmp_path):
    noon = datetime.datetime(2024, 5, 1, 12)
    catalog = open_catalog(
        spark, shop(tmp_path, crm_customers=[{"customer_id": 1, "country_code": "fr"}])
    )
    session = {"session_id": "s", "started_at": noon, "loaded_at": noon}
    sessions_dir = write_table(
        tmp_path / "sessions", "first", SCHEMAS["web_sessions"], [session, session]
    )
    records = [
        {"internal_id": 7, "customer_id": 2, "country_code": "de"},
        {"internal_id": 8},
    ]
    feed_dir = write_table(
        tmp_path / "feed", "first", SCHEMAS["raw_customer_import"], records
    )
    assert streams.ingest_sessions(catalog, sessions_dir).count() == 2
    assert_rows(
        streams.count_hourly_sessions(catalog, sessions_dir),
        [(noon, noon.replace(hour=13), None, 2)],
    )
    assert_rows(
        streams.upsert_contacts(catalog, feed_dir),
        [(1, None, None, "fr", None, None), (2, None, None, "de", None, 7)],
    )
