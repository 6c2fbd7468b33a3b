"""Strict JSON parsing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

from stockpot.functions.columns import quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"


def with_json_fields(
    df: DataFrame, text: Column, fields: Mapping[str, str], flag_col: str = "is_object"
) -> DataFrame:
    """Add the top-level fields of a JSON object as columns, parsing each document once.

    `flag_col` indicates whether the text is exactly one complete object; if not, the fields are null. Declare each
    field as `string`, which returns nested values as JSON text, or as `variant`. Both accept any value, so an
    unexpected type in one field cannot affect the others.
    """
    fields_ddl = ", ".join(
        f"{quoted(name)} {data_type}"
        for name, data_type in {**fields, _END_SENTINEL: "boolean"}.items()
    )
    # Spark's parser stops after the first value. Making it read through to a sentinel exposes trailing content.
    wrapped = concat(lit("["), text, lit(f', {{"{_END_SENTINEL}": true}}]'))
    parsed = from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)
    values = col("_json_values")
    is_complete = (
        (array_size(values) == 2)
        & get(values, 0).isNotNull()
        & get(values, 1)[_END_SENTINEL]
    )
    # The generator stops predicate pushdown from duplicating the parse in every downstream filter on these fields.
    return (
        df.withColumn("_json_values", explode_outer(array(parsed)))
        .withColumn(flag_col, coalesce(is_complete, lit(False)))
        .withColumns(
            {name: when(col(flag_col), get(values, 0)[name]) for name in fields}
        )
        .drop("_json_values")
    )


def parse_json_array(text: Column | str, element_schema: str) -> Column:
    """Parse a JSON array of objects into structs. Each is parsed separately, so a malformed one affects no others."""
    return transform(
        from_json(text, "array<string>"),
        lambda element: from_json(element, element_schema),
    )


def json_quoted(text: Column) -> Column:
    """Encode text as a JSON string, including the quotes. Nulls are preserved."""
    return when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))


def json_extract_path(value: Column, path: str) -> Column:
    """Return the variant at a path such as '$.promo.code', or null if missing, like PostgreSQL's `->` and `#>`."""
    return try_variant_get(value, path, "variant")


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def json_array_contains(value: Column, text: str) -> Column:
    """Check whether a variant is an array containing the given string, like PostgreSQL's `@>`."""
    elements = try_variant_get(value, "$", "array<variant>")
    return coalesce(
        exists(elements, lambda element: json_string(element) == text), lit(False)
    )
