"""Versioned Parquet tables with atomic commits and snapshot reads.

Plain Parquet cannot be overwritten by a query that reads it, and an interrupted overwrite leaves partial data.
A stored table therefore only adds files, and commits each change by writing a small manifest of the active files.
State that must be updated atomically with the data, such as a watermark, is stored in the same manifest.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from stockpot.errors import ConcurrentWriteError
from stockpot.sources import filesystem
from stockpot.sources.datasets import Dataset
from stockpot.sources.types import conform_to_schema, create_empty_dataframe

type Layout = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `parts` lists directories or files relative to the table path. Version 0 is empty."""

    number: int = 0
    parts: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)


class StoredTable:
    """A single-writer table with a declared schema. `layout` controls how new rows are distributed across files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._layout = layout
        self._versions = f"{path}/versions"

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        manifests = filesystem.list_names(self.spark, self._versions)
        if not manifests:
            return TableVersion()
        return TableVersion(
            **json.loads(
                filesystem.read_text(self.spark, f"{self._versions}/{manifests[-1]}")
            )
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self.read_parts(self.current().parts)

    def read_parts(
        self, parts: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given directories or files using `schema`, which defaults to the table schema."""
        schema = schema or self.schema
        if not parts:
            return create_empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )

    def split_parts(
        self, parts: Sequence[str], filter_rows: Callable[[DataFrame], DataFrame]
    ) -> tuple[list[str], list[str]]:
        """Split `parts` into files with rows matching `filter_rows` and the rest. Only file names are collected."""
        if not parts:
            return [], []
        df = self.read_parts(parts).withColumn(
            "_file", substring_index("_metadata.file_path", "/", -3)
        )
        matched_files = {
            row["_file"] for row in filter_rows(df).select("_file").distinct().collect()
        }
        matched_dirs = {file.rpartition("/")[0] for file in matched_files}.intersection(
            parts
        )
        sibling_files = {
            f"{directory}/{name}"
            for directory in matched_dirs
            for name in filesystem.list_names(self.spark, f"{self.path}/{directory}")
        }
        return sorted(matched_files), sorted(
            sibling_files.union(parts) - matched_dirs - matched_files
        )

    def stage(
        self, df: DataFrame, schema: StructType | None = None
    ) -> tuple[list[str], int]:
        """Write data files that stay invisible to readers until committed. Return the new parts and the row count."""
        data_dir = f"data/{uuid.uuid4().hex}"
        df = conform_to_schema(df, schema or self.schema)
        row_count = Dataset(f"{self.path}/{data_dir}").write(
            self._layout(df) if self._layout else df, "append"
        )
        return [data_dir] if row_count else [], row_count

    def commit(
        self, base: TableVersion, parts: Sequence[str], **properties: Any
    ) -> TableVersion:
        """Commit a new version with `parts` and the updated properties. Fail if `base` is no longer current."""
        version = TableVersion(
            base.number + 1, list(parts), {**base.properties, **properties}
        )
        manifest = json.dumps(asdict(version))
        if not filesystem.write_text_atomically(
            self.spark, self._versions, f"{version.number:012}.json", manifest
        ):
            raise ConcurrentWriteError(
                f"version {version.number} of {self.path} has already been written"
            )
        return version

    def overwrite(self, df: DataFrame, **properties: Any) -> TableVersion:
        """Replace all rows. `df` may read from this table."""
        base = self.current()
        staged_parts, _ = self.stage(df)
        return self.commit(base, staged_parts, **properties)

    def update(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> TableVersion:
        """Rewrite the files with rows matching `condition`. `transform` is applied to all rows of those files."""
        base = self.current()
        matched_files, unchanged_parts = self.split_parts(
            base.parts, lambda df: df.filter(condition)
        )
        staged_parts, _ = self.stage(transform(self.read_parts(matched_files)))
        return self.commit(base, [*unchanged_parts, *staged_parts])

    def starting_as(self, df: DataFrame) -> "StoredTable":
        """Initialize the table with `df` if it has no commits yet, and return the table."""
        if not self.current().number:
            self.overwrite(df)
        return self

    def append(self, df: DataFrame, **properties: Any) -> TableVersion:
        """Append rows to the table."""
        base = self.current()
        staged_parts, _ = self.stage(df)
        return self.commit(base, [*base.parts, *staged_parts], **properties)
