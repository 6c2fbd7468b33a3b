"""Filter predicates whose values are given as strings and cast to the column's data type."""

import datetime
from collections.abc import Sequence
from decimal import Context, Decimal
from operator import eq, ge, gt, le, lt, ne
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import column, get_column_type
from stockpot.functions.parsing import BOOLEAN_LITERALS

COMPARISONS = {
    "=": eq,
    "==": eq,
    "!=": ne,
    "<>": ne,
    "<": lt,
    "<=": le,
    ">": gt,
    ">=": ge,
}
_NEGATIONS = {
    "NOT IN": "IN",
    "NOT LIKE": "LIKE",
    "NOT ILIKE": "ILIKE",
    "IS NOT NULL": "IS NULL",
}
_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}


def _canonical_text(text: str, data_type: DataType) -> str:
    """Normalize `text` so that Spark can cast it losslessly to `data_type`. Raise if that is not possible."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return str(BOOLEAN_LITERALS[text.lower()])
        case IntegralType():
            bound = 2 ** (_INTEGER_BITS[data_type] - 1)
            if -bound <= int(text) < bound:
                return str(int(text))
        case DecimalType(precision=precision, scale=scale):
            quantized = Decimal(text).quantize(
                Decimal(1).scaleb(-scale), context=Context(prec=precision)
            )
            if quantized == Decimal(text):
                return format(quantized, "f")
        case FloatType() | DoubleType():
            return str(float(text))
        case DateType():
            return datetime.date.fromisoformat(text).isoformat()
        case TimestampType() | TimestampNTZType():
            return datetime.datetime.fromisoformat(text).isoformat()
    raise ValueError(text)


def typed_literal(value: Any, data_type: DataType) -> Column:
    """Convert a recipe value to a literal of `data_type`. Invalid values are rejected before any data is read."""
    try:
        return lit(
            None if value is None else _canonical_text(str(value), data_type)
        ).cast(data_type)
    except (ValueError, KeyError, ArithmeticError) as error:
        raise DefinitionError(
            f"{value!r} does not fit the type {data_type.simpleString()}"
        ) from error


def build_predicate(
    df: DataFrame, column_name: str, operator: str, value: Any | Sequence[Any] = None
) -> Column:
    """Build the predicate `column_name operator value` in a form that Spark can push down to the scan.

    IN takes a list of values. In LIKE and ILIKE, `_` matches one character, `%` matches any sequence of
    characters, and there is no escape character.
    """
    filter_col = column(column_name)
    operator = " ".join(operator.upper().split())
    if operator in _NEGATIONS:
        return ~build_predicate(df, column_name, _NEGATIONS[operator], value)
    if operator in COMPARISONS:
        return COMPARISONS[operator](
            filter_col, typed_literal(value, get_column_type(df, column_name))
        )
    match operator:
        case "IN":
            data_type = get_column_type(df, column_name)
            values = value if isinstance(value, list | tuple) else [value]
            return filter_col.isin([typed_literal(item, data_type) for item in values])
        case "LIKE":
            return filter_col.like(str(value).replace("\\", "\\\\"))
        case "ILIKE":
            return filter_col.ilike(str(value).replace("\\", "\\\\"))
        case "IS NULL":
            return filter_col.isNull()
    raise DefinitionError(f"unknown operator {operator!r}")
