"""Reports on customer purchases and contact details."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockpot.operators.aggregates import Aggregation, aggregate
from stockpot.operators.joins import semi_join, anti_join
from stockpot.operators.ordering import asc, desc, top_n_per_group
from stockpot.operators.sets import union_all
from stockpot.shop.sources import read_source


def visitors_without_orders(
    spark: SparkSession,
    source_dir: str,
    since: datetime.date = datetime.date(2024, 10, 1),
) -> DataFrame:
    """Return customers with a web session but no orders on or after `since`."""
    customers = read_source(spark, source_dir, "crm_customers").select(
        "customer_id", "email", "region"
    )
    sessions = read_source(spark, source_dir, "web_sessions").filter(
        col("session_date") >= since
    )
    orders = read_source(spark, source_dir, "erp_orders").filter(
        col("order_date") >= since
    )
    visitors = semi_join(customers, sessions, [("customer_id", "user_id")])
    return anti_join(visitors, orders, [("customer_id", "customer_id")])


def top_orders_per_customer(
    spark: SparkSession, source_dir: str, count: int = 3
) -> DataFrame:
    """Return each customer's top `count` orders by amount, with their rank."""
    orders = read_source(spark, source_dir, "erp_orders")
    top_orders = top_n_per_group(
        orders, ["customer_id"], [desc("total_amount"), asc("order_id")], count
    )
    regions = read_source(spark, source_dir, "crm_customers").select(
        "customer_id", "region"
    )
    return top_orders.join(regions, "customer_id").select(
        "customer_id", "place", "region", "order_id", "order_date", "total_amount"
    )


def customer_category_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's distinct order categories and chronological category history as delimited strings."""
    orders = read_source(spark, source_dir, "erp_orders").filter(
        col("customer_id").isNotNull()
    )
    sort_keys = (asc("order_date", nulls_last=True), asc("order_id"))
    aggregations = [
        Aggregation("categories", "listagg_distinct", "product_category"),
        Aggregation("category_history", "listagg", "product_category", sort_keys),
    ]
    return aggregate(orders, ["customer_id"], aggregations)


def contacts_stacked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the CRM and import feed contacts twice: once by column position and once by column name."""
    crm = read_source(spark, source_dir, "crm_customers")
    feed = read_source(spark, source_dir, "raw_customer_import")
    contacts = [
        crm.select(
            lit("crm").alias("origin"), "customer_id", "email", "phone", "country_code"
        ),
        feed.select(
            lit("import").alias("origin"),
            "customer_id",
            "eml_addr",
            "phone_number",
            "country_code",
        ),
    ]
    return union_all(
        union_all(contacts, by_name=mode == "name").select(
            lit(mode).alias("stack_mode"), "*"
        )
        for mode in ("position", "name")
    )
