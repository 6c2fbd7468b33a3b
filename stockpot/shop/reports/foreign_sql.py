"""Oracle and PostgreSQL recipes that run from their original SQL."""

from pyspark.sql import DataFrame, SparkSession

from stockpot.plans.flow import Flow
from stockpot.plans.recipes import sql_recipe
from stockpot.shop.sources import open_catalog

STAGE_ORDERS_SQL = """
    SELECT order_id, order_date, total_amount, NVL2(ship_date,'shipped','open') AS stage,
           TO_NUMBER(TO_CHAR(order_date,'YYYYMM')) AS month_no,
           TO_DATE(TO_CHAR(updated_at,'YYYY-MM-DD HH24:MI:SS'),'YYYY-MM-DD HH24:MI:SS') AS changed_at,
           DECODE(status,'DELIVERED','D',NULL,'N') || '/' || TO_CHAR(order_date,'DD-MON-YYYY') || '/' || payment_method
               AS tag
    FROM erp_orders
"""
RANK_ORDERS_SQL = """
    SELECT order_id, stage, changed_at, tag, month_no::int/100 AS order_year, 'M' || month_no::int AS month_code,
           total_amount::bigint AS whole_amount, tag ILIKE '%card' AS by_card,
           ROW_NUMBER() OVER (PARTITION BY order_date ORDER BY total_amount DESC, order_id) AS day_rank
    FROM staged
"""
FLOW = Flow(
    [
        sql_recipe(
            "stage_orders", STAGE_ORDERS_SQL, ["erp_orders"], "staged", dialect="oracle"
        ),
        sql_recipe(
            "rank_orders",
            RANK_ORDERS_SQL,
            ["staged"],
            "orders_by_day",
            dialect="postgres",
        ),
    ]
)


def dialect_recipes_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tag orders with an Oracle recipe, then rank them within each order date with a PostgreSQL recipe."""
    catalog = open_catalog(spark, source_dir, output_dir)
    FLOW.build(catalog)
    return catalog.read("orders_by_day")
