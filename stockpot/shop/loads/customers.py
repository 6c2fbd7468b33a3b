"""Load jobs for the customer feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, size

from stockpot.loading.merging import merge_into
from stockpot.loading.typed import load_typed
from stockpot.operators.ordering import desc, first_per_group
from stockpot.operators.sets import union_all
from stockpot.operators.upsert import ACTION_COLUMN, do_nothing, do_update
from stockpot.runtime import map_concurrently, materialize
from stockpot.shop.sources import open_catalog
from stockpot.sources.datasets import Dataset
from stockpot.sources.types import parse_declared_schema

ACCOUNT_COLUMNS = [
    {"name": "internal_id", "type": "bigint"},
    {"name": "customer_id", "type": "bigint", "nullable": False},
    {"name": "created_date", "type": "date"},
    {"name": "credit_limit", "type": "decimal(12,2)"},
    {"name": "is_vip", "type": "boolean"},
    {"name": "loyalty_points", "type": "int"},
]
# Maps each typed column to its source string column in the feed.
TEXT_COLUMNS = {
    "created_date": "created_text",
    "credit_limit": "credit_text",
    "is_vip": "vip_text",
    "loyalty_points": "points_text",
}
CONFLICT_POLICIES = {"update": do_update, "ignore": do_nothing}
# Feed columns used to determine each customer's latest record.
VERSION_COLUMNS = ("changed_at", "internal_id")


def extract_contact_changes(feed: DataFrame) -> DataFrame:
    """Return feed records with a non-null customer ID, renaming the contact columns to match the CRM schema."""
    valid_records = feed.filter(col("customer_id").isNotNull())
    return valid_records.withColumnsRenamed(
        {"eml_addr": "email", "phone_number": "phone"}
    )


def import_typed_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed's account data from CSV into a typed table and a reject table; return the rows of both."""
    catalog = open_catalog(spark, source_dir, output_dir)
    feed = catalog.read("raw_customer_import")
    string_schema = parse_declared_schema(
        [{"name": name, "type": "string"} for name in feed.columns]
    )
    staging = Dataset(catalog.folder("staging/customer_feed"), string_schema, "csv")
    input_row_count = staging.write(feed)
    schema = parse_declared_schema(ACCOUNT_COLUMNS)
    load_typed(
        staging.read(spark),
        schema,
        catalog,
        "accounts",
        "rejected_accounts",
        TEXT_COLUMNS,
        input_row_count,
    )
    accepted = catalog.read("accounts").withColumn(
        "bad_columns", array().cast("array<string>")
    )
    rejected = catalog.read("rejected_accounts").drop("raw")
    return union_all([accepted, rejected]).withColumn(
        "accepted", size("bad_columns") == 0
    )


def customers_upsert_on_conflict(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest record into one copy of the CRM table per conflict policy (update or ignore)."""
    catalog = open_catalog(spark, source_dir, output_dir)
    crm = catalog.read("crm_customers")
    changes = extract_contact_changes(catalog.read("raw_customer_import"))
    latest_changes = first_per_group(
        changes, ["customer_id"], [desc(name) for name in VERSION_COLUMNS]
    )
    updates = materialize(
        latest_changes.select(
            "customer_id", "first_name", "last_name", "email", "phone"
        )
    )

    def upsert(policy: str) -> DataFrame:
        table = catalog.table(f"customers_{policy}", crm.schema).starting_as(crm)
        merged_rows = merge_into(
            table, updates, ["customer_id"], CONFLICT_POLICIES[policy]
        ).rows
        action = col(ACTION_COLUMN).alias("upsert_action")
        return merged_rows.select(
            lit(policy).alias("conflict_policy"), *updates.columns, action
        )

    return union_all(map_concurrently(spark, upsert, CONFLICT_POLICIES))
