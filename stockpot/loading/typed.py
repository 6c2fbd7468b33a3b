"""Loading untyped text into a table with a declared schema, quarantining invalid rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    nullif,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructType

from stockpot.errors import VerificationError
from stockpot.functions.columns import (
    all_matching_labels,
    column,
    columns,
    alias_columns,
)
from stockpot.functions.parsing import parse_text
from stockpot.runtime import materialize_with_metrics
from stockpot.sources.catalog import Catalog
from stockpot.sources.types import MAX_LENGTH_KEY, conform_to_schema


def parse_rows(
    raw_df: DataFrame,
    schema: StructType,
    source_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse text columns into `schema`, listing invalid columns in `bad_columns` and keeping the input row as `raw`.

    Each column is read from the raw column of the same name, unless `source_columns` maps it to another. Spaces are
    trimmed, and empty strings become null. A value that does not conform to the schema becomes null and is flagged
    as invalid, as is a missing value in a non-nullable column.
    """
    trimmed_columns = {
        field.name: nullif(
            trim(col("raw")[(source_columns or {}).get(field.name, field.name)]),
            lit(""),
        )
        for field in schema
    }
    trimmed_df = raw_df.select(
        struct(*columns(raw_df.columns)).alias("raw")
    ).withColumn("_texts", struct(*alias_columns(trimmed_columns)))
    parsed_columns = {}
    error_conditions = {}
    for field in schema:
        text = col("_texts")[field.name]
        parsed_columns[field.name] = parse_text(text, field.dataType)
        if isinstance(field.dataType, StringType) and MAX_LENGTH_KEY in field.metadata:
            parsed_columns[field.name] = when(
                length(text) <= field.metadata[MAX_LENGTH_KEY], text
            )
        error_conditions[field.name] = column(field.name).isNull() & (
            text.isNotNull() | lit(not field.nullable)
        )
    return trimmed_df.withColumns(parsed_columns).select(
        *columns(schema.names),
        all_matching_labels(error_conditions).alias("bad_columns"),
        "raw",
    )


def load_typed(
    raw_df: DataFrame,
    schema: StructType,
    catalog: Catalog,
    target: str,
    rejects: str,
    source_columns: Mapping[str, str] | None = None,
    expected_rows: int | None = None,
) -> tuple[int, int]:
    """Write valid rows to the `target` dataset, and invalid rows, with their raw values, to `rejects`.

    Return both row counts after verifying that they sum to `expected_rows`, which defaults to the input row count.
    """
    is_valid = size("bad_columns") == 0
    parsed_df = parse_rows(raw_df, schema, source_columns).withColumn(
        "raw", when(~is_valid, col("raw"))
    )
    parsed_df, metrics = materialize_with_metrics(parsed_df, rows=count("*"))
    outputs = {
        target: conform_to_schema(parsed_df.filter(is_valid), schema),
        rejects: parsed_df.filter(~is_valid),
    }
    accepted, rejected = catalog.write_all(**outputs)
    expected = metrics["rows"] if expected_rows is None else expected_rows
    if accepted + rejected != expected:
        raise VerificationError(
            f"{accepted} accepted and {rejected} rejected rows do not add up to {expected}"
        )
    return accepted, rejected
