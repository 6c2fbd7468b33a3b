"""Datasets stored as directories of Parquet, CSV, TSV or JSON files."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lpad, md5
from pyspark.sql.types import StructType

from stockpot.errors import DefinitionError
from stockpot.functions.columns import columns

# Load mode -> (save mode, partitionOverwriteMode). Dynamic overwrite preserves partitions that receive no rows.
LOAD_MODES = {
    "overwrite": ("overwrite", "static"),
    "append": ("append", "static"),
    "replace_partitions": ("overwrite", "dynamic"),
}

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Lossless RFC 4180 encoding. Null is written as an empty field and the empty string as a pair of quotes.
_DELIMITED_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# File format -> (Spark data source, options).
FORMATS = {
    "parquet": ("parquet", {"compression": "snappy"}),
    "csv": ("csv", _DELIMITED_OPTIONS),
    "tsv": ("csv", {**_DELIMITED_OPTIONS, "sep": "\t"}),
    "json": ("json", _TIMESTAMP_OPTIONS),
}


@dataclass(frozen=True)
class Dataset:
    """The location and format of a file-based dataset. If `schema` is omitted, it is inferred from the files.

    `multi_line` allows line breaks in CSV or TSV values, but each file must then be read by a single task.
    Disable it to let Spark split large files across tasks.
    """

    path: str
    schema: StructType | None = None
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    compression: str | None = None
    multi_line: bool = True

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise DefinitionError(
                f"unknown file format {self.file_format!r}; expected one of {', '.join(FORMATS)}"
            )

    def read(self, spark: SparkSession, column_names: Sequence[str] = ()) -> DataFrame:
        """Read the given columns, or by default all columns in their declared order."""
        source, options = FORMATS[self.file_format]
        reader = spark.read.format(source).options(**options)
        if source == "csv":
            # Spark maps empty fields to `nullValue` and then to null. A random sentinel cannot collide with real data.
            reader = reader.options(
                nullValue=uuid.uuid4().hex, multiLine=self.multi_line
            )
        df = reader.load(self.path, schema=self.schema)
        if column_names or (self.partition_by and self.schema):
            return df.select(*columns(column_names or self.schema.names))
        return df

    def write(self, df: DataFrame, mode: str = "overwrite") -> int:
        """Write `df` using one of the `LOAD_MODES` and return the number of rows written."""
        if mode not in LOAD_MODES:
            raise DefinitionError(
                f"unknown load mode {mode!r}; expected one of {', '.join(LOAD_MODES)}"
            )
        save_mode, overwrite_mode = LOAD_MODES[mode]
        source, options = FORMATS[self.file_format]
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *columns(self.partition_by))
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.options(
            **options
        )
        if self.compression:
            writer = writer.option("compression", self.compression)
        writer.save(
            self.path,
            source,
            save_mode,
            list(self.partition_by),
            partitionOverwriteMode=overwrite_mode,
        )
        return observation.get["rows"]


def with_row_id(df: DataFrame, column_name: str = "row_id") -> DataFrame:
    """Add an Oracle-style ROWID, built from the file path and row index, to a DataFrame read directly from Parquet.

    The ID requires no shuffle, is stable across reads, and distinguishes duplicate rows.
    """
    file_metadata = df.metadataColumn("_metadata")
    row_index_hex = lpad(F.hex(file_metadata["row_index"]), 10, "0")
    return df.withColumn(
        column_name, concat_ws(":", md5(file_metadata["file_path"]), row_index_hex)
    )
