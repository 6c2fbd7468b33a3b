"""Apply a user-supplied Python function to a large DataFrame in chunks of rows."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpot.errors import DefinitionError
from stockpot.functions.columns import columns


def map_chunks(
    frame: DataFrame,
    column_names: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    chunk_size: int = 10_000,
) -> DataFrame:
    """Apply `func` to the named columns in chunks of at most `chunk_size` rows, in parallel across partitions.

    `func` must return a pandas DataFrame matching `schema`. Chunks are backed by Arrow, so a 64-bit integer
    column with nulls keeps its exact values instead of being cast to float.
    """
    if chunk_size < 1:
        raise DefinitionError("a chunk holds at least one row")
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size).to_pandas(
                    types_mapper=pd.ArrowDtype
                )
                yield from pa.Table.from_pandas(
                    func(chunk), arrow_schema, preserve_index=False
                ).to_batches()

    return frame.select(*columns(column_names)).mapInArrow(
        process_batches, output_schema
    )
