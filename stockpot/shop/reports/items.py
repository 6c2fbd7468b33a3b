"""Reports on order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    lit,
    try_element_at,
    when,
)

from stockpot.functions.json import (
    json_array_contains,
    json_extract_path,
    json_integer,
    json_string,
    with_json_fields,
)
from stockpot.operators.sketches import estimate_percentiles
from stockpot.plans.recipes import visual_recipe
from stockpot.shop.products import with_line_total
from stockpot.shop.sources import open_catalog, read_source

PERCENTILES = (20, 40, 50, 60, 80)

DISTINCT_ITEMS_RECIPE = visual_recipe(
    "remove_repeated_items",
    "distinct",
    {"input": "order_items"},
    "distinct_order_items",
)


def order_items_distinct(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order items with exact duplicates removed."""
    return DISTINCT_ITEMS_RECIPE.build(open_catalog(spark, source_dir, output_dir))


def approx_line_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the approximate median and quintile boundaries of line totals per product category."""
    items = with_line_total(read_source(spark, source_dir, "order_items"))
    categories = read_source(spark, source_dir, "products_catalog").select(
        "product_id", "category"
    )
    return estimate_percentiles(
        items.join(categories, "product_id", "left"),
        ["category"],
        "line_total",
        PERCENTILES,
    )


def item_json_and_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract channel, promotion and handling from each item's JSON details, and join product tag and colour fields."""
    items = read_source(spark, source_dir, "order_items")
    fields = dict.fromkeys(["channel", "promo", "labels"], "variant")
    details = with_json_fields(items, col("details"), fields).select(
        "item_id",
        "product_id",
        "is_object",
        json_string(col("channel")).alias("channel"),
        json_string(json_extract_path(col("promo"), "$.code")).alias("promo_code"),
        json_integer(json_extract_path(col("promo"), "$.pct")).alias("promo_pct"),
        when(col("is_object"), json_array_contains(col("labels"), "fragile")).alias(
            "is_fragile"
        ),
    )
    products = read_source(spark, source_dir, "products_catalog").select(
        "product_id",
        array_size("tags").alias("tag_count"),
        (array_position("tags", "sale") > 0).alias("on_sale"),
        try_element_at("attributes", lit("colour")).alias("colour"),
    )
    return details.join(products, "product_id", "left").drop("product_id")
