"""Copying database tables into the data lake using partitioned JDBC reads."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stockpot.errors import DefinitionError
from stockpot.loading.copying import CopyResult, load_and_verify
from stockpot.runtime import map_concurrently
from stockpot.sources.datasets import Dataset

ROWS_PER_CONNECTION = 1_000_000
# Caps the load on the source database. All rows are still read, in larger partitions.
MAX_CONNECTIONS = 64
JDBC_FETCH_SIZE = 10_000

# Opening and closing identifier quote characters for each SQL dialect.
_IDENTIFIER_QUOTES = {
    "oracle": '""',
    "postgresql": '""',
    "sqlserver": "[]",
    "mysql": "``",
}

type JdbcReader = Callable[[SparkSession, Mapping[str, str]], DataFrame]


@dataclass(frozen=True)
class DatabaseTable:
    """A table to copy. Each copy is written to a new directory in `target_path`, relative to the lake root.

    `split_column` is a numeric, date or timestamp column used to partition the table for parallel reads. `link`
    is the Oracle database link used to access the table.
    """

    jdbc_url: str
    table_name: str
    target_path: str
    split_column: str | None = None
    schema_name: str | None = None
    link: str | None = None

    def quoted(self, identifier: str) -> str:
        """Quote and escape an identifier for this database's SQL dialect."""
        dialect = self.jdbc_url.removeprefix("jdbc:").partition(":")[0]
        if dialect not in _IDENTIFIER_QUOTES:
            raise DefinitionError(f"unsupported kind of database {dialect!r}")
        open_quote, close_quote = _IDENTIFIER_QUOTES[dialect]
        return (
            open_quote + identifier.replace(close_quote, close_quote * 2) + close_quote
        )

    @property
    def sql_name(self) -> str:
        """The quoted, qualified table name for use in SQL queries."""
        name = ".".join(
            self.quoted(part) for part in (self.schema_name, self.table_name) if part
        )
        return f"{name}@{self.quoted(self.link)}" if self.link else name


def read_jdbc(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read from Spark's JDBC source. The database's JDBC driver must be on the cluster's classpath."""
    return spark.read.format("jdbc").options(**options).load()


def copy_tables(
    spark: SparkSession,
    tables: Sequence[DatabaseTable],
    lake_root: str,
    credentials: Mapping[str, Mapping[str, str]],
    reader: JdbcReader = read_jdbc,
) -> list[CopyResult]:
    """Copy the tables with bounded concurrency, and verify each against its row count in the source database.

    `credentials` maps each JDBC URL to its authentication options. It also acts as an allowlist: URLs without an
    entry are rejected, so an address from project metadata is never contacted unless the caller has listed it.
    """
    for table in tables:
        if table.jdbc_url not in credentials:
            raise DefinitionError(f"no credentials were given for {table.jdbc_url}")
        if {"", ".", ".."} & set(table.target_path.split("/")):
            raise DefinitionError(
                f"target path {table.target_path!r} does not name a folder inside the lake"
            )

    def copy_table(table: DatabaseTable) -> CopyResult:
        jdbc_options = {"url": table.jdbc_url, **credentials[table.jdbc_url]}
        source_rows, partition_options = _get_count_and_partition_options(
            table, lambda query: reader(spark, {**jdbc_options, "query": query})
        )
        source_df = reader(
            spark,
            {
                **jdbc_options,
                "dbtable": table.sql_name,
                "fetchsize": str(JDBC_FETCH_SIZE),
                **partition_options,
            },
        )
        target = Dataset(
            f"{lake_root}/{table.target_path}/{uuid.uuid4().hex}", source_df.schema
        )
        return load_and_verify(
            table.table_name, source_df, source_rows, target, "append"
        )

    return map_concurrently(spark, copy_table, tables)


def _get_count_and_partition_options(
    table: DatabaseTable, run_query: Callable[[str], DataFrame]
) -> tuple[int, dict[str, str]]:
    """Query the database for the table's row count, and return it with the options for a partitioned JDBC read."""
    partition_column = table.split_column and table.quoted(table.split_column)
    bounds_sql = (
        f", MIN({partition_column}) AS low, MAX({partition_column}) AS high"
        if partition_column
        else ""
    )
    row_count, *bounds = run_query(
        f"SELECT COUNT(*) AS total{bounds_sql} FROM {table.sql_name}"
    ).first()
    if not bounds or None in bounds:
        return int(row_count), {}
    # Spark requires numeric bounds to be integers. They only set partition boundaries, so rounding drops no rows.
    bounds = [
        math.floor(bound) if isinstance(bound, Decimal | float) else bound
        for bound in bounds
    ]
    return int(row_count), {
        "partitionColumn": partition_column,
        "lowerBound": str(bounds[0]),
        "upperBound": str(bounds[1]),
        "numPartitions": str(
            min(math.ceil(row_count / ROWS_PER_CONNECTION), MAX_CONNECTIONS)
        ),
    }
