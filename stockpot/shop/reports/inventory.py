"""Reports on inventory snapshots."""

from pyspark.sql import DataFrame, SparkSession

from stockpot.operators.ordering import asc
from stockpot.operators.windows import WindowColumn, with_window_columns
from stockpot.plans.recipes import visual_recipe
from stockpot.shop.sources import open_catalog, read_source
from stockpot.sources.datasets import with_row_id

STOCK_BY_WAREHOUSE_RECIPE = visual_recipe(
    "pivot_stock_by_warehouse",
    "pivot",
    {
        "input": "inventory_snapshots",
        "pivotColumn": "warehouse_location",
        "valueColumn": "quantity_on_hand",
        "aggregation": "AVG",
        "pivotValues": ["DOCK-A", "DOCK-B", "HILL-1"],
    },
    "stock_by_warehouse",
)


def stock_pivot_implicit_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot average stock across the three main warehouses, grouped by product, snapshot date and reorder point."""
    return STOCK_BY_WAREHOUSE_RECIPE.evaluate(open_catalog(spark, source_dir)).toDF(
        "dock_a", "dock_b", "hill_1"
    )


def inventory_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each inventory row with a unique ID and its row number within its group of exact duplicates."""
    stock = read_source(spark, source_dir, "inventory_snapshots")
    stock_with_ids = with_row_id(stock).select("row_id", *stock.columns)
    return with_window_columns(
        stock_with_ids,
        stock.columns,
        [asc("row_id")],
        [WindowColumn("copy_no", "row_number")],
    )
