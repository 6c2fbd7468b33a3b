"""Conversion of declared column types to Spark types and schemas."""

import re
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import column

# Spark type -> corresponding type names in dataset definitions, Oracle, PostgreSQL and SQL Server.
# Unlisted names map to StringType.
TYPE_NAMES = {
    ByteType(): ("tinyint",),
    ShortType(): ("smallint",),
    IntegerType(): ("int", "integer", "serial"),
    LongType(): ("bigint", "bigserial"),
    FloatType(): ("float", "real"),
    DoubleType(): ("double", "double precision"),
    DecimalType(10, 0): ("decimal",),
    DecimalType(38, 10): ("number", "numeric"),
    BooleanType(): ("boolean", "bit"),
    DateType(): ("date",),
    TimestampNTZType(): ("timestamp", "datetime", "datetime2"),
    TimestampType(): ("timestamptz", "datetimeoffset"),
    DayTimeIntervalType(): ("interval",),
    BinaryType(): ("binary", "varbinary", "blob", "raw", "long raw", "bytea"),
    ArrayType(StringType()): ("array",),
    MapType(StringType(), StringType()): ("map",),
}
MAX_LENGTH_KEY = "max_length"

_TYPES_BY_NAME = {
    name: data_type for data_type, names in TYPE_NAMES.items() for name in names
}


class DeclaredType(NamedTuple):
    """A Spark type with an optional maximum length for strings."""

    data_type: DataType
    max_length: int | None = None


def parse_declared_type(
    declaration: str | None, dialect: str | None = None
) -> DeclaredType:
    """Read a declaration such as 'decimal(12,2)' or 'VARCHAR2(40)'. In the dialect 'oracle' a date has a time."""
    name, _, suffix = (declaration or "").lower().partition("(")
    data_type = _TYPES_BY_NAME.get(name.strip(), StringType())
    type_args = [int(arg) for arg in re.findall(r"-?\d+", suffix)]
    match data_type:
        case DateType() if dialect == "oracle":
            return DeclaredType(TimestampNTZType())
        case DecimalType() if type_args:
            precision, scale = [*type_args, 0][:2]
            if not 0 <= scale <= precision <= 38:
                raise DefinitionError(f"Spark has no decimal type for {declaration!r}")
            return DeclaredType(DecimalType(precision, scale))
        case StringType() if type_args:
            return DeclaredType(data_type, type_args[0])
    return DeclaredType(data_type)


def parse_declared_schema(
    declaration: Sequence[Mapping[str, Any]] | Mapping[str, Any],
    dialect: str | None = None,
) -> StructType:
    """Build a schema from a column list or a mapping with a `columns` key. Columns are nullable by default."""
    schema = StructType()
    for column_spec in (
        declaration["columns"] if isinstance(declaration, Mapping) else declaration
    ):
        data_type, max_length = parse_declared_type(column_spec.get("type"), dialect)
        attributes = {
            MAX_LENGTH_KEY: max_length or column_spec.get("maxLength"),
            "comment": column_spec.get("comment"),
        }
        metadata = {key: value for key, value in attributes.items() if value}
        schema.add(
            column_spec["name"],
            data_type,
            column_spec.get("nullable") is not False,
            metadata,
        )
    return schema


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. A null in a non-nullable column fails the job."""
    source_types = dict(df.dtypes)
    select_exprs = []
    for field in schema:
        expr = column(field.name)
        if not field.nullable:
            expr = coalesce(
                expr, raise_error(f"required column {field.name} holds a null")
            )
        conforms = (
            field.nullable
            and not field.metadata
            and source_types.get(field.name) == field.dataType.simpleString()
        )
        select_exprs.append(
            expr
            if conforms
            else expr.cast(field.dataType).alias(field.name, metadata=field.metadata)
        )
    return df.select(*select_exprs)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
