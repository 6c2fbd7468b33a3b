"""The shop's end-to-end flow and its scenarios."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stockpot.errors import DefinitionError
from stockpot.operators.sets import union_all
from stockpot.plans.flow import Flow
from stockpot.plans.scenario import Build, Truncate, run_scenario
from stockpot.runtime import new_scratch_path
from stockpot.shop import customers, features, products, sales, staff
from stockpot.shop.sources import AS_OF, SCHEMAS, open_catalog
from stockpot.sources.catalog import Catalog

FLOW = Flow(
    [
        customers.CLEANING_RECIPE,
        customers.CUSTOMER_360_RECIPE,
        customers.HIGH_VALUE_RECIPE,
        customers.RANKING_RECIPE,
        features.FEATURES_RECIPE,
        products.METRICS_RECIPE,
        products.MONTHLY_SUMMARY_RECIPE,
        products.ENRICHMENT_RECIPE,
        sales.JOIN,
        sales.REGIONAL_SUMMARY_RECIPE,
        sales.PIVOT,
        staff.HIERARCHY_RECIPE,
    ]
)

STAGING_DATASET = "staging_customer_cache"
MAIN_OUTPUTS = ("customer_features", "regional_sales_summary", "high_value_customers")

SCENARIOS = {
    "daily_customer_refresh": [
        Build(("customer_360",)),
        Build(("customer_features",), recursive=False),
        Truncate(STAGING_DATASET, SCHEMAS["crm_customers"]),
    ],
    "weekly_product_refresh": [
        Build(("product_metrics",)),
        Build(("regional_sales_summary",), recursive=False),
    ],
    "full_rebuild": [Build(MAIN_OUTPUTS)],
}


def run_named_scenario(
    catalog: Catalog, name: str, as_of: datetime.date = AS_OF
) -> list[str]:
    """Run one of the `SCENARIOS` and return the names of the datasets it built."""
    if name not in SCENARIOS:
        raise DefinitionError(
            f"unknown scenario {name!r}; expected one of {', '.join(SCENARIOS)}"
        )
    return run_scenario(SCENARIOS[name], FLOW, catalog, {"AS_OF": as_of})


def daily_customer_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
    days: int = 2,
) -> DataFrame:
    """Run the daily scenario for `days` consecutive days ending on `as_of`, then return totals per segment."""
    catalog = open_catalog(spark, source_dir, output_dir)
    for days_back in reversed(range(days)):
        run_named_scenario(
            catalog,
            "daily_customer_refresh",
            as_of - datetime.timedelta(days=days_back),
        )
    return (
        catalog.read("customer_features")
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            F.sum("total_orders").alias("total_orders"),
            # Sum as decimals (whole cents) so that the total does not depend on row order.
            F.sum(col("lifetime_revenue").cast(products.MONEY))
            .cast("double")
            .alias("lifetime_revenue"),
        )
    )


def full_project_rebuild(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
    pause_after_wave: int = 1,
) -> DataFrame:
    """Rebuild the main outputs and their upstream dependencies in two runs, the second resuming from a checkpoint.

    Returns one row per built dataset with its wave, the run that wrote it and its stored row count.
    """
    catalog = open_catalog(spark, source_dir, output_dir)
    checkpoint_path = new_scratch_path(spark, "progress")
    upstream_flow = FLOW.upstream_of(MAIN_OUTPUTS)
    variables = {"AS_OF": as_of}
    upstream_flow.build(
        catalog, variables, checkpoint_path, stop_after_wave=pause_after_wave
    )
    return union_all(
        catalog.read(result.dataset).agg(
            lit(result.dataset).alias("dataset"),
            lit(result.wave).alias("wave"),
            lit(result.run_no).alias("run_no"),
            count("*").alias("row_count"),
        )
        for result in upstream_flow.build(catalog, variables, checkpoint_path)
    )
