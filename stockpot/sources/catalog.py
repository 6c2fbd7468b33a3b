"""Catalog for reading and writing datasets by name."""

import json
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if
from pyspark.sql.types import StructType

from stockpot.errors import DefinitionError
from stockpot.runtime import map_concurrently
from stockpot.sources import filesystem
from stockpot.sources.datasets import Dataset
from stockpot.sources.tables import Layout, StoredTable

log = logging.getLogger(__name__)

# Column holding the name of each row's target dataset.
ROUTE_COLUMN = "_route"

# Characters that Spark percent-encodes in partition directory names.
_UNSAFE_PATH_CHARS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_FOLDER_KEY = "dataset"
# Also a success marker: written after the data and deleted with it, so a partial write does not count as built.
_SCHEMA_FILE = "_schema.json"


class Catalog:
    """Registry of declared source datasets and of the datasets that jobs build under one root directory.

    Built datasets are stored at `root/dataset=NAME`. This matches the layout of a partitioned table, so several
    datasets can be written in a single pass over the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: Mapping[str, Dataset | DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._sources = dict(sources or {})

    def with_sources(self, **sources: Dataset | DataFrame) -> "Catalog":
        """Return a catalog with the same root and the given sources added or overridden."""
        return Catalog(self.spark, self.root, self._sources | sources)

    def location(self, name: str) -> str:
        """Return the directory of a built dataset."""
        escaped_name = _UNSAFE_PATH_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", name
        )
        return f"{self.root}/{_FOLDER_KEY}={escaped_name}"

    def folder(self, name: str) -> str:
        """Return a directory path under the root for files that are not datasets."""
        return f"{self.root}/folders/{name}"

    def table(
        self, name: str, schema: StructType, layout: Layout | None = None
    ) -> StoredTable:
        """Return a table under the root that is updated incrementally by appends and merges rather than rebuilt."""
        return StoredTable(self.spark, f"{self.root}/tables/{name}", schema, layout)

    def exists(self, name: str) -> bool:
        """Return whether `name` is a source or a fully built dataset."""
        return name in self._sources or filesystem.exists(
            self.spark, f"{self.location(name)}/{_SCHEMA_FILE}"
        )

    def read(self, name: str) -> DataFrame:
        """Read a source or built dataset."""
        if not self.exists(name):
            raise DefinitionError(
                f"dataset {name!r} is not a source and has not been built"
            )
        dataset = self._sources[name] if name in self._sources else self._built(name)
        return dataset.read(self.spark) if isinstance(dataset, Dataset) else dataset

    def write(self, name: str, df: DataFrame) -> int:
        """Overwrite a built dataset and return its row count."""
        self._refuse_sources([name])
        row_count = Dataset(self.location(name)).write(df)
        self._record(name, df.schema, row_count)
        return row_count

    def write_all(self, **dfs: DataFrame) -> list[int]:
        """Overwrite several built datasets concurrently and return their row counts."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, dfs[name]), dfs
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a built dataset and read it back."""
        self.write(name, df)
        return self.read(name)

    def write_routed(self, names: Sequence[str], df: DataFrame) -> dict[str, int]:
        """Overwrite several datasets in one pass, routing rows by `ROUTE_COLUMN`, and return their row counts."""
        self._refuse_sources(names)
        payload_df = df.drop(ROUTE_COLUMN)
        observation = Observation()
        if _FOLDER_KEY in map(str.lower, df.columns):
            return {
                name: self.write(
                    name, df.filter(col(ROUTE_COLUMN) == name).drop(ROUTE_COLUMN)
                )
                for name in names
            }
        counts = array(*(count_if(col(ROUTE_COLUMN) == name) for name in names)).alias(
            "counts"
        )
        routed_df = (
            df.filter(col(ROUTE_COLUMN).isin(*names))
            .observe(observation, counts)
            .withColumnRenamed(ROUTE_COLUMN, _FOLDER_KEY)
        )
        routed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.root, "overwrite", _FOLDER_KEY
        )
        row_counts = dict(zip(names, observation.get["counts"]))
        for name, row_count in row_counts.items():
            if row_count:
                self._record(name, payload_df.schema, row_count)
            else:
                self.write(name, payload_df.limit(0))
        return row_counts

    def _refuse_sources(self, names: Sequence[str]) -> None:
        for name in names:
            if name in self._sources:
                raise DefinitionError(
                    f"dataset {name!r} is a source and cannot be overwritten"
                )

    def _built(self, name: str) -> Dataset:
        schema = json.loads(
            filesystem.read_text(self.spark, f"{self.location(name)}/{_SCHEMA_FILE}")
        )
        return Dataset(self.location(name), StructType.fromJson(schema))

    def _record(self, name: str, schema: StructType, row_count: int) -> None:
        filesystem.write_text_atomically(
            self.spark, self.location(name), _SCHEMA_FILE, schema.json()
        )
        log.info("wrote %d rows to dataset %s", row_count, name)
