"""Streaming file ingestion with exactly-once appends."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory. By default, all new files are processed in one micro-batch.

    Spark writes one state file per shuffle partition in every batch. Streams with little state can set a lower
    `state_partitions`, in which case they run in a separate session.
    """
    if state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def ingest(
    stream_df: DataFrame, target_path: str, checkpoint_dir: str
) -> StreamingQuery:
    """Append the stream's new rows to the Parquet table at `target_path`.

    The file sink logs the files each batch wrote and Spark reads only those, so retrying a batch after a failure
    does not create duplicates.
    """
    return _process_available(
        stream_df.writeStream.format("parquet").option("path", target_path),
        checkpoint_dir,
    )


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], None], checkpoint_dir: str
) -> StreamingQuery:
    """Call `handler` with each micro-batch's new or updated rows. A batch may be replayed after a failure."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _batch_id: handler(batch_df)
    )
    return _process_available(writer, checkpoint_dir)


def _process_available(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
