"""Single-table audits: row drift, deduplication and PII scanning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockpot.audit.differences import get_version_changes
from stockpot.audit.personal_data import scan_columns_for_pii
from stockpot.operators.sets import KEEP_POLICIES, deduplicate, union_all
from stockpot.shop.sources import read_source

PII_TABLES = ("crm_customers", "raw_customer_import", "web_sessions")


def inventory_row_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inventory rows added, removed or changed between consecutive monthly snapshots."""
    snapshots = read_source(spark, source_dir, "inventory_snapshots")
    key_columns = ["product_id", "warehouse_location"]
    return get_version_changes(
        snapshots, "snapshot_date", key_columns, ["quantity_on_hand", "reorder_point"]
    ).select(
        "snapshot_date",
        *key_columns,
        "change_type",
        col("old.quantity_on_hand").alias("old_quantity"),
        col("new.quantity_on_hand").alias("new_quantity"),
        col("old.reorder_point").alias("old_reorder_point"),
        col("new.reorder_point").alias("new_reorder_point"),
    )


def sessions_deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate redelivered sessions under both the keep-first and keep-latest policies."""
    deduped = deduplicate(
        read_source(spark, source_dir, "web_sessions"), "loaded_at", list(KEEP_POLICIES)
    )
    return deduped.select(
        "keep_policy",
        "session_id",
        "user_id",
        "page_views",
        "started_at",
        "loaded_at",
        "copies",
    )


def pii_value_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often each string column in `PII_TABLES` contains an email address or a phone number."""
    return union_all(
        scan_columns_for_pii(read_source(spark, source_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in PII_TABLES
    )
