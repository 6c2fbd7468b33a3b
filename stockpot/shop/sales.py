"""Sales by customer, region and category."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stockpot.plans.flow import Flow
from stockpot.plans.recipes import sql_recipe, visual_recipe
from stockpot.plans.views import MaterializedView
from stockpot.shop.sources import AS_OF, open_catalog
from stockpot.sources.catalog import Catalog

JOIN = visual_recipe(
    "join_customer_orders",
    "join",
    {
        "joinType": "LEFT",
        "leftInput": "crm_customers",
        "rightInput": "erp_orders",
        "conditions": [{"leftColumn": "customer_id", "rightColumn": "customer_id"}],
        "selectedColumns": {
            "left": ["customer_id", "first_name", "last_name", "email", "region"],
            "right": ["order_id", "order_date", "total_amount", "product_category"],
        },
    },
    "customer_orders_joined",
)

REGIONAL_SUMMARY_RECIPE = visual_recipe(
    "aggregate_regional_sales",
    "group",
    {
        "input": "customer_orders_joined",
        "groupColumns": ["region", "product_category"],
        "aggregations": [
            {"column": "total_amount", "function": "SUM", "alias": "total_revenue"},
            {"column": "total_amount", "function": "AVG", "alias": "avg_order_value"},
            {"column": "order_id", "function": "COUNT", "alias": "order_count"},
            {"column": "total_amount", "function": "MAX", "alias": "max_order"},
            {"column": "total_amount", "function": "MIN", "alias": "min_order"},
        ],
    },
    "regional_sales_summary",
)

PIVOT = visual_recipe(
    "pivot_sales_by_category",
    "pivot",
    {
        "input": "regional_sales_summary",
        "pivotColumn": "product_category",
        "valueColumn": "total_revenue",
        "aggregation": "SUM",
        "pivotValues": ["Electronics", "Clothing", "Food", "Home"],
        "groupColumns": ["region"],
    },
    "sales_pivot_table",
)

RECENT_BUYERS_RECIPE = sql_recipe(
    "find_recent_buyers",
    """
    SELECT customer_id, region, order_count, revenue, last_order_date
    FROM crm_customers
    JOIN (
        SELECT customer_id, count(*) AS order_count, sum(total_amount) AS revenue, max(order_date) AS last_order_date
        FROM erp_orders
        WHERE order_date >= date_sub(:AS_OF, :LOOKBACK_DAYS) AND order_date < :AS_OF
        GROUP BY customer_id
    ) USING (customer_id)
    WHERE order_count >= :MIN_ORDERS
    """,
    ["erp_orders", "crm_customers"],
    "recent_buyers",
)


def customer_orders_joined(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customers left-joined to their orders; a customer without orders appears once."""
    return JOIN.build(open_catalog(spark, source_dir, output_dir))


def regional_sales_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order metrics per region and product category without materializing the intermediate join."""
    catalog = open_catalog(spark, source_dir, output_dir)
    return REGIONAL_SUMMARY_RECIPE.build(
        catalog.with_sources(customer_orders_joined=JOIN.evaluate(catalog))
    )


def sales_pivot_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the join, group and pivot flow; return revenue by region with a column per main category."""
    catalog = open_catalog(spark, source_dir, output_dir)
    Flow([JOIN, REGIONAL_SUMMARY_RECIPE, PIVOT]).build(catalog)
    table = catalog.read("sales_pivot_table")
    return table.toDF(*map(str.lower, table.columns))


def recent_buyers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
    lookback_days: int = 90,
    min_orders: int = 1,
) -> DataFrame:
    """Write customers with at least `min_orders` recent orders, using SQL parameterized by project variables."""
    variables = {
        "AS_OF": as_of,
        "LOOKBACK_DAYS": lookback_days,
        "MIN_ORDERS": min_orders,
    }
    return RECENT_BUYERS_RECIPE.build(
        open_catalog(spark, source_dir, output_dir), variables
    )


def warehouse_sales_view(
    catalog: Catalog, orders_dataset: str = "erp_orders"
) -> MaterializedView:
    """Return a materialized view of order count and revenue per day and warehouse over `orders_dataset`."""

    def aggregate_daily_sales() -> DataFrame:
        grouped = catalog.read(orders_dataset).groupBy("order_date", "warehouse_id")
        return grouped.agg(
            count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
        )

    return MaterializedView(
        catalog.folder("views/warehouse_sales"), aggregate_daily_sales
    )
