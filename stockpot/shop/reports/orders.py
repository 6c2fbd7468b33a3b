"""Reports that filter, rank and aggregate orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    date_add,
    datediff,
    lit,
    when,
)

from stockpot.functions.columns import nulls_to_zero
from stockpot.functions.dialect import (
    add_months_oracle,
    concat_oracle,
    decode,
    extract,
    to_char,
)
from stockpot.operators.aggregates import Aggregation, aggregate
from stockpot.operators.joins import with_group_aggregates
from stockpot.operators.ordering import asc, desc, page, with_global_row_number
from stockpot.operators.sampling import sample
from stockpot.operators.series import fill_missing_dates
from stockpot.operators.sets import union_all
from stockpot.operators.windows import WindowColumn, with_window_columns
from stockpot.plans.recipes import visual_recipe
from stockpot.plans.visual import parse_sort_keys
from stockpot.runtime import map_concurrently
from stockpot.shop.sources import open_catalog, read_source

PAYMENT_TERM_DAYS = 30

FILTER_RECIPE = visual_recipe(
    "filter_orders",
    "filter",
    {
        "input": "erp_orders",
        "conditions": [
            {"column": "order_date", "operator": ">=", "value": "2023-07-01"},
            {"column": "order_date", "operator": "<", "value": "2024-10-01"},
            {"column": "total_amount", "operator": ">", "value": "9.5"},
            {"column": "total_amount", "operator": "<=", "value": "2000"},
            {"column": "is_returned", "operator": "==", "value": "false"},
            {"column": "ship_date", "operator": "<>", "value": "2024-01-02"},
            {"column": "status", "operator": "IN", "value": ["DELIVERED", "OPEN"]},
            {"column": "payment_method", "operator": "LIKE", "value": "_a%"},
            {"column": "product_category", "operator": "ILIKE", "value": "%O%"},
        ],
    },
    "filtered_orders",
)

ORDER_BY_AMOUNT_DESC = [
    {"column": "total_amount", "direction": "DESC"},
    {"column": "order_date", "direction": "ASC", "nulls": "last"},
    {"column": "order_id", "direction": "ASC"},
]
SORT_RECIPE = visual_recipe(
    "sort_orders",
    "sort",
    {"input": "erp_orders", "orders": ORDER_BY_AMOUNT_DESC},
    "sorted_orders",
)

SPLIT_ROUTES = [
    {
        "output": "returned",
        "conditions": [{"column": "is_returned", "operator": "=", "value": "true"}],
    },
    {
        "output": "cancelled",
        "conditions": [{"column": "status", "operator": "=", "value": "CANCELLED"}],
    },
    {
        "output": "large",
        "conditions": [{"column": "total_amount", "operator": ">=", "value": "500"}],
    },
    {"output": "rest"},
]
SPLIT_RECIPE = visual_recipe(
    "split_orders",
    "split",
    {"input": "erp_orders", "routes": SPLIT_ROUTES},
    *(route["output"] for route in SPLIT_ROUTES)
)


def orders_typed_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter orders with a recipe whose date, numeric and boolean literals are given as strings."""
    return FILTER_RECIPE.evaluate(open_catalog(spark, source_dir)).select(
        "order_id",
        "order_date",
        "ship_date",
        "total_amount",
        "status",
        "product_category",
        "payment_method",
    )


def orders_sorted_ranked(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders sorted by descending amount, and return them with a global row number and a rank by amount only."""
    sorted_orders = SORT_RECIPE.build(
        open_catalog(spark, source_dir, output_dir)
    ).select("order_id", "order_date", "total_amount")
    numbered = with_global_row_number(
        sorted_orders, parse_sort_keys(ORDER_BY_AMOUNT_DESC), "row_no"
    )
    return with_group_aggregates(
        numbered, ["total_amount"], amount_rank=F.min("row_no")
    )


def orders_top_and_page(
    spark: SparkSession,
    source_dir: str,
    top: int = 10,
    page_size: int = 50,
    skip: int = 100,
) -> DataFrame:
    """Return the top orders by amount and the page at offset `skip` in the same sort order, with row numbers."""
    sort_keys = [desc("total_amount"), asc("order_id")]
    orders = read_source(spark, source_dir, "erp_orders").select(
        "order_id", "customer_id", "total_amount"
    )
    numbered = with_global_row_number(
        page(orders, sort_keys, max(top, skip + page_size)), sort_keys, "row_no"
    )
    selection = when(col("row_no") <= top, "top").when(col("row_no") > skip, "page")
    selected = numbered.select(selection.alias("selection"), "row_no", *orders.columns)
    return selected.filter(col("selection").isNotNull())


def order_window_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank orders by amount within their product category using each ranking window function."""
    orders = read_source(spark, source_dir, "erp_orders").select(
        "order_id", "product_category", "total_amount"
    )
    window_columns = [
        WindowColumn("row_no", "row_number"),
        WindowColumn("amount_rank", "rank"),
        WindowColumn("amount_dense_rank", "dense_rank"),
        WindowColumn("amount_percent_rank", "percent_rank"),
        WindowColumn("amount_cume_dist", "cume_dist"),
        WindowColumn("quartile", "ntile", buckets=4),
    ]
    ranked = with_window_columns(
        orders,
        ["product_category"],
        [asc("total_amount")],
        window_columns,
        [asc("order_id")],
    )
    return ranked.drop("total_amount")


def order_group_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts, exact median and spread of amounts, and first and last status, per payment method and overall."""
    orders = read_source(spark, source_dir, "erp_orders")
    sort_keys = (asc("order_date"), asc("order_id"))
    aggregations = [
        Aggregation("order_count", "count"),
        Aggregation("amount_count", "count", "total_amount"),
        Aggregation("customers", "count_distinct", "customer_id"),
        Aggregation("amount_median", "median", "total_amount"),
        Aggregation("amount_variance", "variance", "total_amount"),
        Aggregation("amount_stddev", "stddev", "total_amount"),
        Aggregation("first_status", "first", "status", sort_keys),
        Aggregation("last_status", "last", "status", sort_keys),
    ]
    group_keys_by_scope = {"group": ["payment_method"], "all": []}

    def aggregate_scope(scope: str) -> DataFrame:
        return aggregate(orders, group_keys_by_scope[scope], aggregations).select(
            lit(scope).alias("scope"), "*"
        )

    return union_all(map_concurrently(spark, aggregate_scope, group_keys_by_scope))


def daily_category_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily order count and revenue per category, filling dates without orders with zeros."""
    dated_orders = read_source(spark, source_dir, "erp_orders").filter(
        col("order_date").isNotNull()
    )
    daily = dated_orders.groupBy("order_date", "product_category").agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
    )
    return fill_missing_dates(daily, "order_date", ["product_category"]).withColumns(
        nulls_to_zero("order_count", "revenue")
    )


def orders_sample(
    spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return two deterministic samples: one of individual orders and one of customers with all their orders."""
    orders = read_source(spark, source_dir, "erp_orders")
    output_columns = ["order_id", "customer_id", "order_date", "total_amount"]
    return union_all(
        sample(orders, fraction, seed, [key]).select(
            lit(kind).alias("sample_kind"), *output_columns
        )
        for kind, key in (("rows", "order_id"), ("customers", "customer_id"))
    )


def orders_split(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order to exactly one of four datasets, and return their union labelled by output name."""
    catalog = open_catalog(spark, source_dir, output_dir)
    return union_all(
        catalog.read(name).select(
            "order_id",
            lit(name).alias("output_name"),
            "status",
            "total_amount",
            "is_returned",
        )
        for name in SPLIT_RECIPE.run(catalog)
    )


def order_dialect_expressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive date fields and labels for each order, matching the shop's Oracle and PostgreSQL reports."""
    order_date = col("order_date")
    label_parts = (col("status"), lit("/"), col("payment_method"))
    return read_source(spark, source_dir, "erp_orders").select(
        "order_id",
        to_char(order_date, "DD-MON-YYYY").alias("date_text"),
        extract("year", order_date).alias("order_year"),
        extract("quarter", order_date).alias("order_quarter"),
        extract("dow", order_date).alias("day_of_week"),
        date_add(order_date, PAYMENT_TERM_DAYS).alias("due_date"),
        add_months(order_date, 1).alias("next_month_postgres"),
        add_months_oracle(order_date, 1).alias("next_month_oracle"),
        datediff("ship_date", order_date).alias("days_to_ship"),
        decode(col("status"), "DELIVERED", "D", "CANCELLED", "C", None, "N", "O").alias(
            "status_code"
        ),
        concat(*label_parts).alias("label_postgres"),
        concat_oracle(*label_parts).alias("label_oracle"),
        col("is_returned").cast("int").alias("returned_bit"),
    )
