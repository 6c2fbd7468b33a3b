"""Type mappings from source databases to T-SQL and Spark SQL, and casts that preserve source semantics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    upper,
    when,
)

from stockpot.dialects.sealing import note
from stockpot.functions.columns import evaluate_once, lookup
from stockpot.functions.text import format_template

ORACLE_OR_POSTGRES = "source_dialect IN ('oracle', 'postgres')"

# Maps Oracle and PostgreSQL type names to T-SQL types.
TSQL_TYPES = {
    "NUMBER": "DECIMAL",
    "VARCHAR2": "NVARCHAR",
    "CLOB": "NVARCHAR(MAX)",
    "BLOB": "VARBINARY(MAX)",
    "DATE": "DATETIME2",
    "TIMESTAMP": "DATETIME2",
    "RAW": "VARBINARY",
    "LONG RAW": "VARBINARY(MAX)",
    "LONG": "NVARCHAR(MAX)",
    "SERIAL": "INT IDENTITY(1,1)",
    "BIGSERIAL": "BIGINT IDENTITY(1,1)",
    "BOOLEAN": "BIT",
    "TEXT": "NVARCHAR(MAX)",
    "JSON": "NVARCHAR(MAX)",
    "JSONB": "NVARCHAR(MAX)",
    "UUID": "UNIQUEIDENTIFIER",
    "BYTEA": "VARBINARY(MAX)",
    "TIMESTAMPTZ": "DATETIMEOFFSET",
    "INTERVAL": "NVARCHAR(100)",
}
# Numeric types shared by both targets. Precision and scale are defaults, used only if the source omits them.
_NUMBERS = {
    "NUMBER": "DECIMAL(38, 10)",
    "NUMERIC": "NUMERIC(38, 10)",
    "DECIMAL": "DECIMAL(38, 10)",
    "INT2": "SMALLINT",
    "INT4": "INT",
    "INT8": "BIGINT",
    "FLOAT4": "REAL",
}
TSQL_COLUMN_TYPES = {
    **TSQL_TYPES,
    **_NUMBERS,
    **dict.fromkeys(
        ["VARCHAR", "VARCHAR2", "CHARACTER VARYING", "STRING"], "NVARCHAR(MAX)"
    ),
    **dict.fromkeys(["DOUBLE", "DOUBLE PRECISION", "FLOAT8", "BINARY_DOUBLE"], "FLOAT"),
    "BOOL": "BIT",
    "TIMESTAMP WITH TIME ZONE": "DATETIMEOFFSET",
    "TIMESTAMP WITHOUT TIME ZONE": "DATETIME2",
}
SPARK_COLUMN_TYPES = {
    **_NUMBERS,
    **dict.fromkeys(["VARCHAR2", "CHARACTER VARYING"], "VARCHAR"),
    **dict.fromkeys(["CLOB", "TEXT", "JSON", "JSONB", "UUID"], "STRING"),
    **dict.fromkeys(["BLOB", "LONG RAW", "BYTEA"], "BINARY"),
    **dict.fromkeys(["FLOAT", "DOUBLE PRECISION", "FLOAT8", "BINARY_DOUBLE"], "DOUBLE"),
    **dict.fromkeys(["TIMESTAMP", "TIMESTAMP WITHOUT TIME ZONE"], "TIMESTAMP_NTZ"),
    **dict.fromkeys(["TIMESTAMPTZ", "TIMESTAMP WITH TIME ZONE"], "TIMESTAMP"),
    "BOOL": "BOOLEAN",
}

_SHARED_TYPES = "TINYINT SMALLINT INT INTEGER BIGINT CHAR DATE".split()
_TYPE_PARAMETERS = r"\s*\([^()]*\)"


def retyped(declared: Column, type_mapping: Mapping[str, str]) -> Column:
    """Map a declared type using `type_mapping`, preserving any type parameters. Unmapped types are unchanged."""
    params = regexp_extract(declared, _TYPE_PARAMETERS, 0)
    mapped = lookup(
        upper(
            regexp_replace(regexp_replace(declared, _TYPE_PARAMETERS, ""), r"\s+", " ")
        ),
        type_mapping,
    )
    target_type = when(params == "", mapped).otherwise(
        concat(regexp_replace(mapped, _TYPE_PARAMETERS, ""), params)
    )
    return coalesce(target_type, declared)


def tsql_cast(value: Column, declared: Column) -> Column:
    """Render a T-SQL cast. DATE is not remapped: Oracle DATE columns hold a time, but a cast to DATE should drop it."""
    type_mapping = {
        name: target_type
        for name, target_type in TSQL_COLUMN_TYPES.items()
        if name != "DATE"
    }
    return evaluate_once(
        retyped(declared, type_mapping),
        lambda target_type: _cast(value, target_type, type_mapping),
    )


def spark_cast(value: Column, declared: Column) -> Column:
    """Render a Spark SQL cast, truncating VARCHAR values to their declared length because Spark does not."""

    def render_cast(target_type: Column) -> Column:
        length = nullif(regexp_extract(target_type, r"\d+", 0), lit(""))
        string_cast = format_template("CAST({value} AS STRING)", value=value)
        truncated = coalesce(
            format_template("left({text}, {length})", text=string_cast, length=length),
            string_cast,
        )
        return when(target_type.rlike(r"(?i)\AVARCHAR"), truncated).otherwise(
            _cast(value, target_type, SPARK_COLUMN_TYPES)
        )

    return evaluate_once(retyped(declared, SPARK_COLUMN_TYPES), render_cast)


def _cast(
    value: Column, target_type: Column, type_mapping: Mapping[str, str]
) -> Column:
    """Render a CAST that preserves Oracle and PostgreSQL integer rounding, where both targets would truncate."""
    is_int_literal = value.rlike(r"\A[-+]?\d+\z")
    needs_rounding = (
        expr(ORACLE_OR_POSTGRES)
        & target_type.rlike(r"(?i)\A(SMALLINT|INT|INTEGER|BIGINT)\z")
        & ~is_int_literal
    )
    rounded = when(
        needs_rounding, format_template("CAST({value} AS DECIMAL(38, 0))", value=value)
    ).otherwise(value)
    known_types = sorted(
        {*_SHARED_TYPES, *(name.partition("(")[0] for name in type_mapping.values())}
    )
    warning = when(
        target_type.rlike(
            rf"(?i)\A(?:{'|'.join(known_types)})(?:{_TYPE_PARAMETERS})?\z"
        ),
        "",
    ).otherwise(note("unknown_type"))
    return format_template(
        "CAST({value} AS {kind}{doubt})", value=rounded, kind=target_type, doubt=warning
    )
