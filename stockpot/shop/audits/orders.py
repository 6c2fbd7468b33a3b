"""Reconciliation of the migrated orders against the ERP source."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from stockpot.audit.differences import diff_rows
from stockpot.audit.reconciliation import reconcile
from stockpot.operators.sets import surplus_rows
from stockpot.shop.sources import order_month, read_source


def _read_source_and_target(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "erp_orders"), read_source(
        spark, source_dir, "migrated_orders"
    )


def orders_value_diff(
    spark: SparkSession, source_dir: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders that are missing, extra, duplicated or mismatched in the target, with the columns that differ."""
    tolerances = {"total_amount": tolerance, "discount_pct": tolerance}
    return diff_rows(
        *_read_source_and_target(spark, source_dir), ["order_id"], tolerances
    )


def orders_reconciliation(
    spark: SparkSession, source_dir: str, tolerance_percent: float = 2
) -> DataFrame:
    """Reconcile source and target row counts, amounts and distinct customer counts, per order month and overall."""
    metrics = {
        "amount": F.sum("total_amount"),
        "customers": count_distinct("customer_id"),
    }
    return reconcile(
        *_read_source_and_target(spark, source_dir),
        order_month(),
        metrics,
        tolerance_percent
    )


def orders_set_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders that occur more often on one side than the other, compared by value rather than by order ID."""
    compare_columns = ["customer_id", "order_date", "total_amount", "product_category"]
    return surplus_rows(
        *(
            orders.select(compare_columns)
            for orders in _read_source_and_target(spark, source_dir)
        )
    )
