"""Upsert and merge jobs that update the migrated orders from the ERP source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockpot.loading.incremental import upsert_changed_rows, get_watermark
from stockpot.loading.merging import range_partitioned_layout, merge_into
from stockpot.operators.upsert import ACTION_COLUMN
from stockpot.shop.sources import open_catalog
from stockpot.sources.catalog import Catalog
from stockpot.sources.tables import Layout, StoredTable


def _open_orders_table(catalog: Catalog, layout: Layout | None = None) -> StoredTable:
    migrated_orders = catalog.read("migrated_orders")
    return catalog.table("orders", migrated_orders.schema, layout).starting_as(
        migrated_orders
    )


def orders_incremental_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert orders changed since the target's watermark; return all rows, flagging those from the delta."""
    catalog = open_catalog(spark, source_dir, output_dir)
    table = _open_orders_table(catalog, range_partitioned_layout("order_id"))
    return upsert_changed_rows(
        table, catalog.read("erp_orders"), ["order_id"], "updated_at"
    ).rows.select(
        "order_id",
        "customer_id",
        "status",
        "total_amount",
        "updated_at",
        (col(ACTION_COLUMN) == "insert").alias("from_delta"),
        get_watermark(table, "updated_at").alias("new_watermark"),
    )


def orders_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all source orders into the target; return every row, marked as inserted, updated or unchanged."""
    catalog = open_catalog(spark, source_dir, output_dir)
    merge_result = merge_into(
        _open_orders_table(catalog), catalog.read("erp_orders"), ["order_id"]
    )
    merge_result.report()
    return merge_result.rows.select(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        "status",
        "product_category",
        "updated_at",
        col(ACTION_COLUMN).alias("merge_action"),
    )
