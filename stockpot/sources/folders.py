"""Managed folders: storage for arbitrary files that are not datasets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockpot.errors import DefinitionError
from stockpot.functions.columns import columns
from stockpot.sources.connections import Connection


@dataclass(frozen=True)
class ManagedFolder:
    """A path within a connection. Listing and reading are recursive and skip marker and checksum files."""

    connection: Connection
    path: str

    def __post_init__(self) -> None:
        if self.location == self.connection.location():
            raise DefinitionError(
                "a managed folder needs a path of its own within its connection"
            )

    @property
    def location(self) -> str:
        """The folder's full URL."""
        return self.connection.location(self.path)

    def write_lines(
        self, df: DataFrame, line_column: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the folder with `line_column` as UTF-8 text, optionally in `column=value` partition directories."""
        lines_df = df.select(*columns([line_column, *partition_by]))
        if partition_by:
            lines_df = lines_df.hint("rebalance", *columns(partition_by))
        writer = (
            lines_df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_by)
        )
        writer.text(self.location, compression="none", lineSep="\n")

    def files(self, spark: SparkSession, pattern: str = "*") -> DataFrame:
        """Return one row per file, with its `path`, `length`, `modificationTime` and `content`.

        Files are opened only if `content` is selected.
        """
        return spark.read.load(
            self.location,
            "binaryFile",
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )

    def read_lines(self, spark: SparkSession, pattern: str = "*") -> DataFrame:
        """Return one row per `line` of text, with the `path` of its source file."""
        text_df = spark.read.text(
            self.location,
            lineSep="\n",
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )
        return text_df.select(
            col("_metadata.file_path").alias("path"), col("value").alias("line")
        )
