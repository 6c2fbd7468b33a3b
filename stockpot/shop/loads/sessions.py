"""Load jobs for web sessions, which include late-arriving and duplicate records."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from stockpot.loading.copying import reload_partitions
from stockpot.loading.incremental import append_new_rows
from stockpot.loading.keys import assign_surrogate_keys
from stockpot.operators.joins import join_summary
from stockpot.operators.ordering import asc
from stockpot.operators.sets import union_all
from stockpot.shop.sources import open_catalog
from stockpot.sources.datasets import Dataset

# Run dates of the monthly load. Each run sees only the rows that arrived before 00:00 on its date.
LOAD_DAYS = (
    datetime.date(2024, 10, 1),
    datetime.date(2024, 11, 1),
    datetime.date(2024, 12, 1),
)
KEY_SCHEMA = (
    "session_id string, session_key bigint, load_no int, first_loaded_at timestamp_ntz"
)


def _arrived_before(cutoff_date: datetime.date) -> Column:
    return col("loaded_at") < lit(cutoff_date).cast("timestamp_ntz")


def sessions_partitioned_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_load: datetime.date = LOAD_DAYS[-1],
) -> DataFrame:
    """Load daily session partitions as of `first_load`, reload those with later arrivals, and summarize each day."""
    catalog = open_catalog(spark, source_dir, output_dir)
    sessions = catalog.read("web_sessions")
    table = Dataset(
        catalog.location("sessions_by_day"),
        sessions.schema,
        partition_by=("session_date",),
    )
    table.write(sessions.filter(_arrived_before(first_load)))
    reloaded = reload_partitions(sessions, table, is_new=~_arrived_before(first_load))
    daily_stats = (
        table.read(spark)
        .groupBy("session_date")
        .agg(count("*").alias("row_count"), F.sum("page_views").alias("page_views"))
    )
    return join_summary(
        daily_stats, reloaded.withColumn("reloaded", lit(True)), ["session_date"]
    ).fillna({"reloaded": False})


def sessions_incremental_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[datetime.date] = LOAD_DAYS,
) -> DataFrame:
    """Append sessions incrementally using a `started_at` watermark, and report what each run missed.

    Runs once as of each date in `load_days`, then once more on all current data.
    """
    catalog = open_catalog(spark, source_dir, output_dir)
    sessions = catalog.read("web_sessions")
    table = catalog.table("sessions", sessions.schema)
    source_snapshots = [
        *(sessions.filter(_arrived_before(day)) for day in load_days),
        sessions,
    ]
    return union_all(
        append_new_rows(table, snapshot, "started_at").select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, snapshot in enumerate(source_snapshots, start=1)
    )


def session_surrogate_keys(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_load: datetime.date = LOAD_DAYS[-1],
) -> DataFrame:
    """Assign surrogate keys to session IDs in arrival order, in one batch as of `first_load` and one for the rest."""
    catalog = open_catalog(spark, source_dir, output_dir)
    table = catalog.table("session_keys", StructType.fromDDL(KEY_SCHEMA))
    for batch_filter in (_arrived_before(first_load), ~_arrived_before(first_load)):
        batch = catalog.read("web_sessions").filter(batch_filter)
        candidates = batch.groupBy("session_id").agg(
            F.min("loaded_at").alias("first_loaded_at")
        )
        assign_surrogate_keys(
            table,
            candidates,
            ["session_id"],
            [asc("first_loaded_at"), asc("session_id")],
            "session_key",
        )
    return table.read()
