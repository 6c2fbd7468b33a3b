"""Reports on web sessions."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when

from stockpot.functions.columns import first_matching_label
from stockpot.operators.chunks import map_chunks
from stockpot.operators.ordering import asc
from stockpot.operators.pivot import unpivot
from stockpot.operators.sketches import estimate_distinct
from stockpot.operators.windows import WindowColumn, with_window_columns
from stockpot.plans.recipes import visual_recipe
from stockpot.runtime import register_pickle_by_value
from stockpot.shop.sources import open_catalog, read_source

register_pickle_by_value(__name__)

VIEWS_BY_DEVICE_RECIPE = visual_recipe(
    "pivot_views_by_device",
    "pivot",
    {
        "input": "web_sessions",
        "pivotColumn": "device_type",
        "valueColumn": "page_views",
        "aggregation": "SUM",
        "groupColumns": ["session_date"],
    },
    "views_by_device",
)


def session_window_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each user's sessions, adding lag/lead start times and a running total and moving average of page views."""
    sessions = read_source(spark, source_dir, "web_sessions").dropna(
        subset=["user_id", "started_at"]
    )
    window_columns = [
        WindowColumn("previous_start", "lag", "started_at"),
        WindowColumn("next_start", "lead", "started_at"),
        WindowColumn("running_views", "sum", "page_views"),
        WindowColumn("moving_avg_views", "avg", "page_views", preceding=2),
    ]
    sequenced = with_window_columns(
        sessions.select("user_id", "session_id", "started_at", "page_views"),
        keys=["user_id"],
        order=[asc("started_at"), asc("session_id"), asc("page_views")],
        wanted=[WindowColumn("visit_no", "row_number"), *window_columns],
    )
    return sequenced.select(
        "user_id",
        "visit_no",
        "session_id",
        "started_at",
        *(col.name for col in window_columns),
    )


def sessions_pivot_unpivot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily page views pivoted by observed device type, and return them unpivoted to long format."""
    pivoted = VIEWS_BY_DEVICE_RECIPE.build(open_catalog(spark, source_dir, output_dir))
    unpivoted = unpivot(pivoted, ["session_date"], "device_type", "page_views")
    return unpivoted.withColumn("page_views", F.col("page_views").cast("bigint"))


def orders_sessions_full_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full outer join of order and session totals on customer and date."""
    orders = (
        read_source(spark, source_dir, "erp_orders")
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
    )
    sessions = (
        read_source(spark, source_dir, "web_sessions")
        .groupBy("user_id", "session_date")
        .agg(count("*").alias("session_count"), F.sum("page_views").alias("page_views"))
    )
    join_condition = (F.col("customer_id") == F.col("user_id")) & (
        F.col("order_date") == F.col("session_date")
    )
    unmatched_conditions = {
        "orders": F.col("session_count").isNull(),
        "sessions": F.col("order_count").isNull(),
    }
    return orders.join(sessions, join_condition, "full").select(
        coalesce("customer_id", "user_id").alias("customer_id"),
        coalesce("order_date", "session_date").alias("activity_date"),
        first_matching_label(unmatched_conditions, otherwise="both").alias("found_in"),
        "order_count",
        "revenue",
        "session_count",
        "page_views",
    )


def approx_daily_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct user and session counts per day and overall."""
    date_label = coalesce(F.col("session_date").cast("string"), lit("unknown"))
    sessions = read_source(spark, source_dir, "web_sessions")
    columns_by_alias = {"approx_users": "user_id", "approx_sessions": "session_id"}
    estimates = estimate_distinct(sessions, "session_date", columns_by_alias)
    period = when(F.col("is_total"), "all").otherwise(date_label)
    return estimates.select(period.alias("period"), "row_count", *columns_by_alias)


def classify_referrers(chunk: pd.DataFrame) -> pd.DataFrame:
    """Extract the host from each `referrer_url` and classify the channel as 'direct', 'referral' or 'invalid'."""
    urls = chunk["referrer_url"].astype("string[python]")
    hosts = urls.str.extract(r"://([^/?#]*)", expand=False).str.lower()
    channels = pd.Series("referral", chunk.index).mask(
        hosts.fillna("") == "", "invalid"
    )
    return chunk.assign(
        referrer_host=hosts, channel=channels.mask(urls.fillna("") == "", "direct")
    )


def referrer_channels(
    spark: SparkSession, source_dir: str, chunk_size: int = 10_000
) -> DataFrame:
    """Return each session's referrer host and channel, computed in chunks by a pandas function."""
    return map_chunks(
        read_source(spark, source_dir, "web_sessions"),
        ["session_id", "user_id", "referrer_url"],
        classify_referrers,
        "session_id string, user_id bigint, referrer_host string, channel string",
        chunk_size,
    )
