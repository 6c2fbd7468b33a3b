"""Helpers for applying vectorized functions to a DataFrame's text column in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpot.functions.columns import column, columns
from stockpot.llm.arrays import split_by_weight
from stockpot.llm.corpus import text_or_empty

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, to cap the row count in chunks of very short texts.
_ROW_BYTES = 256
# Spark's default batches hold up to 64 MB, with several copies across the JVM and Python sides of each task.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "6m"

type Batches = Iterator[pa.RecordBatch]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to text rows while limiting executor memory usage.

    Sets the Arrow batch size to a few megabytes unless the session already configures it. Python workers are reused
    across tasks, so each task releases unused allocator memory when it finishes.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_SIZE)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about `chunk_bytes` of `text` each. Texts are never split, so a chunk may exceed that size."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for row_slice in split_by_weight(sizes + _ROW_BYTES, chunk_bytes):
            yield batch[row_slice]


def map_texts(
    documents: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    arguments: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk, returning the `keep` columns followed by the computed columns in `schema`.

    `func` receives the texts, with nulls as empty strings, followed by the `arguments` columns. No shuffle is needed.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(computed_schema).types
    computed_names = {name.lower() for name in computed_schema.names}
    passthrough_cols = [name for name in keep if name.lower() not in computed_names]
    output_schema = StructType(
        [*documents.select(*columns(passthrough_cols)).schema, *computed_schema]
    )
    output_names = output_schema.names
    # Alias columns by position to avoid name collisions. `text` is serialized only once, even if passed through.
    aliases = {
        name: "text" if name == "text" else str(i)
        for i, name in enumerate([*passthrough_cols, *arguments, "text"])
    }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            texts = chunk["text"].cast(pa.string()).fill_null("")
            values = func(texts, *(chunk[aliases[name]] for name in arguments))
            computed = [
                _to_arrow_array(value, data_type)
                for value, data_type in zip(values, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(chunk[aliases[name]] for name in passthrough_cols), *computed],
                output_names,
            )

    return map_batches(
        documents.select(
            *(column(name).alias(alias) for name, alias in aliases.items())
        ),
        process_partition,
        output_schema,
    )


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def count_text_events(
    documents: DataFrame,
    extract_events: Callable[..., np.ndarray],
    num_bins: int,
    arguments: Sequence[str] = (),
) -> np.ndarray:
    """Count the occurrences of each event id in `range(num_bins)` across all documents.

    `extract_events` returns the ids and is called like `func` in `map_texts`. Each task pre-aggregates its counts
    and Spark sums them, so at most `num_bins` rows are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(counts, extract_events(*chunk.columns), 1)
        event_ids = np.flatnonzero(counts)
        yield pa.record_batch({"event": event_ids, "times": counts[event_ids]})

    input_df = documents.select(text_or_empty().alias("text"), *columns(arguments))
    partial_counts = map_batches(input_df, count_partition, "event long, times long")
    sums = partial_counts.groupBy("event").agg(F.sum("times").alias("times")).toArrow()
    totals = np.zeros(num_bins, np.int64)
    totals[sums["event"].to_numpy()] = sums["times"].to_numpy()
    return totals
