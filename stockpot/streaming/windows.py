"""Streaming event counts over tumbling windows."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stockpot.functions.columns import column, columns
from stockpot.loading.merging import replace_into
from stockpot.runtime import materialize_with_metrics
from stockpot.sources.tables import StoredTable
from stockpot.streaming.ingest import for_each_batch

# Custom epoch for event times. Spark's watermark starts at 1970, so with the Unix epoch earlier events would be late.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def count_in_windows(
    stream_df: DataFrame,
    table: StoredTable,
    checkpoint_dir: str,
    event_time: str,
    arrival_time: str,
    keys: Sequence[str],
    count_name: str = "event_count",
    window_duration: datetime.timedelta = datetime.timedelta(hours=1),
    allowed_lateness: datetime.timedelta = datetime.timedelta(hours=24),
) -> StreamingQuery:
    """Maintain event counts in `table` per `window_start`, `window_end` and `keys`. Times are TIMESTAMP_NTZ in UTC.

    An event is counted if its arrival delay is between zero and `allowed_lateness`, inclusive. This filter depends
    only on the row, so counts are independent of batch boundaries as long as batches are in arrival order. It also
    means no later event can fall in a window that ended `allowed_lateness` before the latest event, so Spark can
    evict that window's state. Open windows are also written, and are replaced as their counts grow.
    """
    event_ts = column(event_time)
    arrival_ts = column(arrival_time)
    on_time_df = stream_df.filter(
        (event_ts <= arrival_ts) & (event_ts >= arrival_ts - lit(allowed_lateness))
    )
    counts_df = (
        on_time_df.withColumn("_instant", _instant(event_ts))
        .withWatermark("_instant", _format_duration(allowed_lateness))
        .groupBy(window("_instant", _format_duration(window_duration)), *columns(keys))
        .agg(count("*").alias(count_name))
        .withColumns(
            {
                "window_start": _to_timestamp_ntz(col("window.start")),
                "window_end": _to_timestamp_ntz(col("window.end")),
            }
        )
        .drop("window")
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        updates_df, metrics = materialize_with_metrics(batch_df, rows=count("*"))
        if metrics["rows"]:
            replace_into(table, updates_df, ["window_start", *keys])

    return for_each_batch(counts_df, upsert_batch, checkpoint_dir)


def _format_duration(duration: datetime.timedelta) -> str:
    return f"{duration // datetime.timedelta(seconds=1)} seconds"


def _instant(timestamp_ntz: Column) -> Column:
    """Encode seconds since `_EPOCH` as a timestamp. A cast would use the session time zone, which may have DST gaps."""
    return timestamp_seconds(
        floor((timestamp_ntz - expr(_EPOCH)).cast("decimal(20, 6)"))
    )


def _to_timestamp_ntz(instant: Column) -> Column:
    return expr(_EPOCH) + unix_seconds(instant).cast("interval second")
