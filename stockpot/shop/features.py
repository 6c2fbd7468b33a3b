"""Recency, frequency and monetary (RFM) scoring and segmentation of customers."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, try_divide, when

from stockpot.functions.columns import first_matching_label
from stockpot.operators.quantiles import with_quantile_buckets
from stockpot.plans.recipes import RecipeContext, Recipe
from stockpot.runtime import materialize
from stockpot.shop.customers import build_customer_activity
from stockpot.shop.sources import AS_OF, open_catalog
from stockpot.sources.datasets import Dataset

log = logging.getLogger(__name__)

TRAINING_FOLDER = "model_training_data"
SCORE_LEVELS = 5
# Minimum RFM score per segment, in descending order. Lower scores default to 'Hibernating'.
SEGMENT_MIN_SCORES = {"Champion": 12, "Loyal": 9, "Potential": 6, "At Risk": 3}


def account_age_days(as_of: datetime.date) -> Column:
    """Return the account age in days for a customer 360 row."""
    return datediff(lit(as_of), col("created_date_str").cast("date")).alias(
        "account_age_days"
    )


def score_customers(customers: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute order ratios, RFM quintile scores and a segment for each customer.

    Newer accounts, more orders and higher revenue receive higher scores.
    """
    quintile_keys = {
        "age_quintile": ["account_age_days"],
        "frequency_score": ["total_orders", "customer_id"],
        "monetary_score": ["lifetime_revenue", "customer_id"],
    }
    metrics = customers.select(
        "customer_id", "total_orders", "lifetime_revenue", account_age_days(as_of)
    )
    revenue = col("lifetime_revenue").cast("double")
    scored = with_quantile_buckets(metrics, quintile_keys, SCORE_LEVELS).select(
        "customer_id",
        "total_orders",
        revenue.alias("lifetime_revenue"),
        "account_age_days",
        try_divide(revenue, "total_orders").alias("avg_order_value"),
        try_divide("total_orders", col("account_age_days") / 30).alias(
            "orders_per_month"
        ),
        (SCORE_LEVELS + 1 - col("age_quintile")).alias("recency_score"),
        "frequency_score",
        "monetary_score",
    )
    rfm_score = col("recency_score") + col("frequency_score") + col("monetary_score")
    segment = first_matching_label(
        {
            name: rfm_score >= min_score
            for name, min_score in SEGMENT_MIN_SCORES.items()
        },
        otherwise="Hibernating",
    )
    return scored.withColumns(
        {"rfm_score": rfm_score, "segment": when(rfm_score.isNotNull(), segment)}
    )


def _build_features(context: RecipeContext) -> DataFrame:
    scores = score_customers(context.read("customer_360"), context.variable("AS_OF"))
    training_data = Dataset(
        context.catalog.folder(f"{TRAINING_FOLDER}/customer_features"), scores.schema
    )
    training_data.write(scores)
    saved_scores = training_data.read(scores.sparkSession)
    log.info(
        "customers per segment: %s",
        dict(saved_scores.groupBy("segment").count().collect()),
    )
    return saved_scores


FEATURES_RECIPE = Recipe(
    "build_customer_features",
    ("customer_360", "product_metrics"),
    ("customer_features",),
    _build_features,
)


def customer_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Write each customer's RFM scores and segment to both the output dataset and the model training folder."""
    catalog = open_catalog(spark, source_dir, output_dir)
    activity = build_customer_activity(catalog, as_of)
    customers = materialize(
        activity.select(
            "customer_id", "created_date_str", "total_orders", "lifetime_revenue"
        )
    )
    return FEATURES_RECIPE.build(
        catalog.with_sources(customer_360=customers), {"AS_OF": as_of}
    )
