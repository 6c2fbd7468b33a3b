"""Schemas and readers for the shop's source tables."""

import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit
from pyspark.sql.types import StructType

from stockpot.runtime import new_scratch_path
from stockpot.sources.catalog import Catalog
from stockpot.sources.datasets import Dataset

# Default logical run date for jobs.
AS_OF = datetime.date(2025, 1, 1)

_ORDERS_SCHEMA = """
    order_id bigint, customer_id bigint, order_date date, ship_date date, total_amount decimal(12,2),
    discount_pct float, status string, product_category string, payment_method string, shipping_address_id bigint,
    warehouse_id bigint, is_returned boolean, updated_at timestamp_ntz
"""
SCHEMAS = {
    "crm_customers": """
        customer_id bigint, first_name string, last_name string, email string, phone string, status string,
        region string, country_code string, created_date date, last_login timestamp_ntz, credit_limit decimal(12,2),
        is_vip boolean, loyalty_points int, churned boolean
    """,
    "erp_orders": _ORDERS_SCHEMA,
    "migrated_orders": _ORDERS_SCHEMA,
    "order_items": """
        item_id bigint, order_id bigint, product_id bigint, customer_id bigint, order_date timestamp_ntz,
        quantity int, unit_price decimal(10,2), discount_pct float, currency string, details string
    """,
    "products_catalog": """
        product_id bigint, product_name string, category string, subcategory string, brand string,
        unit_cost decimal(10,2), unit_price decimal(10,2), is_active boolean, tags array<string>,
        attributes map<string,string>, created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "inventory_snapshots": """
        product_id bigint, snapshot_date date, warehouse_location string, quantity_on_hand int, reorder_point int
    """,
    "web_sessions": """
        session_id string, user_id bigint, session_date date, page_views int, duration_seconds int,
        device_type string, browser string, referrer_url string, is_converted boolean, started_at timestamp_ntz,
        loaded_at timestamp_ntz
    """,
    "hr_employees": """
        employee_id bigint, first_name string, last_name string, manager_id bigint, department_name string
    """,
    "raw_customer_import": """
        internal_id bigint, customer_id bigint, cust_nm string, eml_addr string, country_code string,
        phone_number string, address_line_1 string, zip_code string, first_name string, last_name string,
        status string, full_address string, created_text string, credit_text string, vip_text string,
        points_text string, changed_at timestamp_ntz
    """,
    "exchange_rates": "currency_code string, effective_date date, rate_to_usd decimal(12,6)",
}


@cache
def schema_of(name: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS[name])


def source_dataset(source_dir: str, name: str) -> Dataset:
    """Return the dataset for a source table, backed by the file or directory `<name>.parquet`."""
    return Dataset(f"{source_dir}/{name}.parquet", schema_of(name))


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table into a DataFrame."""
    return source_dataset(source_dir, name).read(spark)


def open_catalog(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> Catalog:
    """Return a catalog of the source tables and the datasets built in `output_dir`."""
    sources = {name: source_dataset(source_dir, name) for name in SCHEMAS}
    return Catalog(spark, output_dir or new_scratch_path(spark, "shop"), sources)


def order_month() -> Column:
    """Return the order month as YYYY-MM, or 'unknown' if `order_date` is null."""
    return coalesce(date_format("order_date", "yyyy-MM"), lit("unknown"))
