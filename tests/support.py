"""Shared test helpers."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpot.runtime import build_session


def open_test_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local SparkSession where small shuffles span several partitions, as large ones do on a cluster."""
    spark_conf = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame in the active session. Columns missing from a dict row default to null."""
    parsed_schema = StructType.fromDDL(schema)
    return SparkSession.active().createDataFrame(
        _to_arrow_table(parsed_schema, rows), parsed_schema
    )


def write_table(
    source_dir: Path, name: str, schema: str, rows: Iterable[tuple | dict]
) -> str:
    """Write rows to the Parquet source table `name` and return the source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(StructType.fromDDL(schema), rows),
        source_dir / f"{name}.parquet",
    )
    return str(source_dir)


def query_tables(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `source_dir` and return the column names and rows."""
    # Some queries compare all row pairs. Disable spilling so they fail on oversized tables instead of filling the disk.
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "12GB"}
    ) as connection:
        for table_path in Path(source_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [
        item.normalize() if isinstance(item, Decimal) else item
        for item in row
        if not isinstance(item, float)
    ]
    return repr(exact_values), repr(
        [f"{value + 0:.7e}" if isinstance(value, float) else "" for value in row]
    )


def _values_equal(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{len(actual_rows)} rows, expected {len(expected_rows)}; first difference:\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that the columns and rows of `df` match a DuckDB query over the tables in `source_dir`."""
    expected_columns, expected_rows = query_tables(source_dir, sql)
    assert (
        df.columns == expected_columns
    ), f"columns {df.columns}, expected {expected_columns}"
    assert_rows(df, expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
