"""The customer 360 dataset, its filtered and ranked outputs, and customer feed cleaning."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stockpot.functions.columns import nulls_to_zero
from stockpot.functions.dialect import add_months_oracle, concat_oracle, decode, to_char
from stockpot.operators.ordering import asc, desc, sort, with_row_number
from stockpot.plans.recipes import RecipeContext, Recipe, visual_recipe
from stockpot.runtime import materialize
from stockpot.shop.sources import AS_OF, open_catalog
from stockpot.sources.catalog import Catalog

ORDER_LOOKBACK_MONTHS = 12
SESSION_LOOKBACK_MONTHS = 3


def build_customer_activity(
    datasets: Catalog | RecipeContext, as_of: datetime.date
) -> DataFrame:
    """Return non-deleted customers, formatted for display, with their order totals for the last year."""
    start_date = add_months_oracle(lit(as_of), -ORDER_LOOKBACK_MONTHS)
    recent_orders = datasets.read("erp_orders").filter(col("order_date") >= start_date)
    totals = recent_orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.sum("total_amount").alias("lifetime_revenue"),
        F.max("product_category").alias("product_categories"),
    )
    customers = (
        datasets.read("crm_customers")
        .filter(col("status") != "D")
        .select(
            "customer_id",
            concat_oracle(col("first_name"), lit(" "), col("last_name")).alias(
                "full_name"
            ),
            coalesce("email", lit("unknown@company.com")).alias("email"),
            coalesce("phone", lit("N/A")).alias("phone"),
            "region",
            decode(
                col("status"),
                "A",
                "Active",
                "I",
                "Inactive",
                "S",
                "Suspended",
                "Unknown",
            ).alias("status_label"),
            to_char(col("created_date"), "YYYY-MM-DD").alias("created_date_str"),
            col("last_login").cast("date").alias("last_login_date"),
            lit(as_of).alias("snapshot_date"),
        )
    )
    return customers.join(totals, "customer_id", "left").withColumns(
        nulls_to_zero("total_orders", "lifetime_revenue")
    )


def _build_customer_360(context: RecipeContext) -> DataFrame:
    as_of = context.variable("AS_OF")
    start_date = add_months_oracle(lit(as_of), -SESSION_LOOKBACK_MONTHS)
    recent_sessions = context.read("web_sessions").filter(
        col("session_date") >= start_date
    )
    visits = recent_sessions.groupBy(col("user_id").alias("customer_id")).agg(
        count("*").alias("web_sessions")
    )
    activity = build_customer_activity(context, as_of)
    customers = activity.join(visits, "customer_id", "left").withColumns(
        nulls_to_zero("web_sessions")
    )
    customers = customers.select(
        *customers.drop("product_categories").columns, "product_categories"
    )
    sort_keys = [desc("lifetime_revenue"), asc("customer_id")]
    ranked = with_row_number(customers, ["region"], sort_keys, "region_rank")
    return sort(ranked, sort_keys)


CUSTOMER_360_RECIPE = Recipe(
    "compute_customer_360",
    ("crm_customers", "erp_orders", "web_sessions"),
    ("customer_360",),
    _build_customer_360,
)

HIGH_VALUE_RECIPE = visual_recipe(
    "filter_high_value_customers",
    "filter",
    {
        "input": "customer_360",
        "conditions": [
            {"column": "status_label", "operator": "=", "value": "Active"},
            {"column": "total_orders", "operator": ">=", "value": "5"},
            {"column": "lifetime_revenue", "operator": ">", "value": "1000"},
        ],
    },
    "high_value_customers",
)

RANKING_RECIPE = visual_recipe(
    "rank_customers_by_region",
    "window",
    {
        "input": "customer_360",
        "function": "RANK",
        "partitionColumns": ["region"],
        "orderColumns": ["lifetime_revenue"],
        "outputColumn": "revenue_rank",
    },
    "ranked_customers",
)

CLEANING_RECIPE = visual_recipe(
    "clean_customer_feed",
    "prepare",
    {
        "input": "raw_customer_import",
        "steps": [
            {"type": "delete_column", "column": "internal_id"},
            {"type": "rename", "column": "cust_nm", "newName": "customer_name"},
            {"type": "rename", "column": "eml_addr", "newName": "email_address"},
            {"type": "lowercase", "column": "email_address"},
            {"type": "uppercase", "column": "country_code"},
            {"type": "fill_empty", "column": "phone_number", "value": "N/A"},
            {
                "type": "find_replace",
                "column": "address_line_1",
                "find": "  ",
                "replace": " ",
            },
            {"type": "type_change", "column": "zip_code", "newType": "VARCHAR(10)"},
            {
                "type": "formula",
                "expression": "[first_name] || ' ' || [last_name]",
                "outputColumn": "full_name",
            },
            {
                "type": "filter_rows",
                "column": "status",
                "operator": "!=",
                "value": "DELETED",
            },
            {"type": "split_column", "column": "full_address", "delimiter": ","},
        ],
    },
    "cleaned_customers",
)


def customer_360(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Write the customer 360 dataset: customer details, recent order and session totals, and regional revenue rank."""
    return CUSTOMER_360_RECIPE.build(
        open_catalog(spark, source_dir, output_dir), {"AS_OF": as_of}
    )


def high_value_customers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Write active customers with high order counts and revenue, without building the full customer 360 dataset."""
    catalog = open_catalog(spark, source_dir, output_dir)
    customers = build_customer_activity(catalog, as_of).select(
        "customer_id",
        "full_name",
        "region",
        "status_label",
        "total_orders",
        "lifetime_revenue",
    )
    return HIGH_VALUE_RECIPE.build(catalog.with_sources(customer_360=customers))


def ranked_customers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Write each customer's rank by ascending revenue within their region; ties share a rank."""
    catalog = open_catalog(spark, source_dir, output_dir)
    customers = materialize(
        build_customer_activity(catalog, as_of).select(
            "customer_id", "region", "lifetime_revenue"
        )
    )
    return RANKING_RECIPE.build(catalog.with_sources(customer_360=customers))


def cleaned_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned customer feed, excluding deleted records, and return its contact columns."""
    return CLEANING_RECIPE.build(open_catalog(spark, source_dir, output_dir)).select(
        "customer_id",
        "customer_name",
        "email_address",
        "country_code",
        "phone_number",
        "address_line_1",
        "zip_code",
        "first_name",
        "last_name",
        "status",
        "full_name",
        "full_address_parts",
    )
