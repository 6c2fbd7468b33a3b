"""Product sales and inventory metrics, and transactions enriched with product details."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from stockpot.functions.columns import (
    first_matching_label,
    alias_columns,
    nulls_to_zero,
)
from stockpot.functions.dialect import append_to_array
from stockpot.operators.aggregates import percentiles
from stockpot.operators.ordering import asc, desc, first_per_group, sort
from stockpot.plans.recipes import RecipeContext, Recipe, sql_recipe
from stockpot.shop.sources import AS_OF, open_catalog

SALES_LOOKBACK = datetime.timedelta(days=90)
MONEY = "decimal(22,2)"


def with_line_total(items: DataFrame, output_col: str = "line_total") -> DataFrame:
    """Add the line total (quantity times unit price) to each order item as `output_col`."""
    return items.withColumn(
        output_col, (col("quantity") * col("unit_price")).cast(MONEY)
    )


def _aggregate_sales(items: DataFrame) -> DataFrame:
    revenue = F.sum("line_total").cast(MONEY)
    totals = items.groupBy("product_id").agg(
        count("*").alias("orders_90d"),
        F.sum("quantity").alias("units_sold_90d"),
        revenue.alias("revenue_90d"),
        try_divide(revenue, count("line_total")).cast(MONEY).alias("avg_order_value"),
    )
    medians = percentiles(items, ["product_id"], "line_total", {"median": 0.5})
    return totals.join(medians, "product_id", "left").withColumn(
        "median_order_value", col("median").cast(MONEY)
    )


def _compute_product_metrics(context: RecipeContext) -> DataFrame:
    as_of = lit(context.variable("AS_OF").isoformat()).cast("timestamp_ntz")
    is_active_widget = col("is_active") & col("product_name").ilike("%widget%")
    products = context.read("products_catalog").filter(
        is_active_widget | col("category").ilike("%electronics%")
    )
    recent_items = context.read("order_items").filter(
        col("order_date") >= as_of - lit(SALES_LOOKBACK)
    )
    sales = _aggregate_sales(
        with_line_total(recent_items.join(products, "product_id", "left_semi"))
    )

    tiebreakers = [
        asc(name, nulls_last=True)
        for name in ("warehouse_location", "quantity_on_hand", "reorder_point")
    ]
    stock = first_per_group(
        context.read("inventory_snapshots"),
        ["product_id"],
        [desc("snapshot_date"), *tiebreakers],
    )
    on_hand = col("quantity_on_hand")
    reorder_point = col("reorder_point").cast("bigint")
    stock_status = first_matching_label(
        {"REORDER": on_hand <= reorder_point, "LOW": on_hand <= 2 * reorder_point},
        otherwise="OK",
    )

    metrics = (
        products.join(sales, "product_id", "left")
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            "subcategory",
            "brand",
            "unit_cost",
            *alias_columns(
                nulls_to_zero(
                    "orders_90d",
                    "units_sold_90d",
                    "revenue_90d",
                    "avg_order_value",
                    "median_order_value",
                )
            ),
            coalesce(on_hand, lit(0)).alias("current_stock"),
            coalesce("reorder_point", lit(0)).alias("reorder_point"),
            "warehouse_location",
            stock_status.alias("stock_status"),
            append_to_array(col("tags"), "computed").alias("enriched_tags"),
            as_of.alias("computed_at"),
        )
    )
    return sort(metrics, [desc("revenue_90d"), asc("product_id")])


def _enrich_transactions(context: RecipeContext) -> DataFrame:
    details = context.read("products_catalog").select(
        "product_id", "product_name", "category", "brand"
    )
    rates = context.read("exchange_rates").filter(
        col("effective_date") == context.variable("AS_OF")
    )
    transactions = with_line_total(context.read("order_items"), "amount").join(
        details, "product_id", "left"
    )
    return transactions.join(
        rates, col("currency") == col("currency_code"), "left"
    ).select(
        "item_id",
        *details.columns,
        "currency",
        "amount",
        "rate_to_usd",
        (col("amount") * coalesce("rate_to_usd", lit(1).cast("decimal(1)")))
        .cast("double")
        .alias("amount_usd"),
    )


METRICS_RECIPE = Recipe(
    "compute_product_metrics",
    ("products_catalog", "order_items", "inventory_snapshots"),
    ("product_metrics",),
    _compute_product_metrics,
)

ENRICHMENT_RECIPE = Recipe(
    "enrich_transactions",
    ("order_items", "products_catalog", "exchange_rates"),
    ("enriched_transactions",),
    _enrich_transactions,
)

# Aggregate stock as a sum and a count so that each ratio is a single exact division, rounded once.
MONTHLY_SUMMARY_RECIPE = sql_recipe(
    "compute_monthly_summary",
    """
    CREATE TEMP TABLE sales AS
    SELECT trunc(order_date::DATE, 'MONTH') AS order_month,
           product_id,
           sum(quantity) AS total_qty,
           sum(quantity * unit_price)::DECIMAL(22, 2) AS total_revenue,
           count(DISTINCT customer_id) AS unique_customers
    FROM order_items
    WHERE order_date >= add_months(:AS_OF, -12)::TIMESTAMP_NTZ
    GROUP BY ALL;

    CREATE TEMP TABLE stock AS
    SELECT product_id, sum(quantity_on_hand) AS units, count(quantity_on_hand) AS counts, min(quantity_on_hand) AS low
    FROM inventory_snapshots
    WHERE snapshot_date >= add_months(:AS_OF, -12)
    GROUP BY product_id;

    SELECT sales.*,
           coalesce(try_divide(units::DECIMAL(20), counts), 0)::DECIMAL(12, 2) AS avg_stock,
           coalesce(low, 0) AS min_stock,
           CASE WHEN units > 0 THEN (total_qty::DECIMAL(19) * counts)::DECIMAL(22) / units END::DECIMAL(22, 2)
               AS stock_turnover_ratio
    FROM sales LEFT JOIN stock ON sales.product_id = stock.product_id
    ORDER BY order_month DESC, total_revenue DESC, product_id
    """,
    ["order_items", "inventory_snapshots"],
    "monthly_summary",
)


def product_metrics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Write 90-day sales metrics and the latest stock status for active widgets and all electronics."""
    return METRICS_RECIPE.build(
        open_catalog(spark, source_dir, output_dir), {"AS_OF": as_of}
    ).drop("computed_at")


def monthly_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Write a year of monthly sales per product, with turnover based on the product's average stock for that year."""
    return MONTHLY_SUMMARY_RECIPE.build(
        open_catalog(spark, source_dir, output_dir), {"AS_OF": as_of}
    )


def enriched_transactions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Write order items enriched with product details and USD amounts at the `as_of` exchange rate."""
    return ENRICHMENT_RECIPE.build(
        open_catalog(spark, source_dir, output_dir), {"AS_OF": as_of}
    )
