"""Building blocks for column expressions."""

import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply `column` to each name."""
    return [column(name) for name in names]


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def record(**fields: Any) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return a column's data type, using the session's name resolution rules."""
    return df.select(column(name)).schema[0].dataType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    conditions: Mapping[Any, Column], otherwise: Any = None
) -> Column:
    """Return the key of the first true condition. Null conditions are treated as false."""
    (label, condition), *remaining = conditions.items()
    result = when(condition, label)
    for label, condition in remaining:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the keys of all true conditions, in order."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return array_compact(labels.cast("array<string>"))


def constant(value: str | int | Sequence | Mapping) -> Column:
    """Build a literal from a string, integer, or nested list or dict. Unlike `lit`, it takes one JVM call at any size."""

    def to_sql_literal(item: str | int | Sequence | Mapping) -> str:
        match item:
            case str():
                return "'" + re.sub(r"['\\{]", r"\\\g<0>", item) + "'"
            case int():
                return str(item)
            case Mapping():
                return f"map({', '.join(to_sql_literal(part) for entry in item.items() for part in entry)})"
        return f"array({', '.join(map(to_sql_literal, item))})"

    return expr(to_sql_literal(value))


def lookup(key: Column, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Look up `key` in a small static mapping."""
    value = try_element_at(constant(mapping), key)
    return value if otherwise is None else coalesce(value, lit(otherwise))


def array_or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def array_size_or_zero(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0))


def nulls_to_zero(*names: str) -> dict[str, Column]:
    """Build a `withColumns` mapping that fills nulls in the named numeric columns with 0."""
    return {name: coalesce(column(name), lit(0)) for name in names}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive value only once however often `func` references it."""
    return transform(array(value), func)[0]


def content_hash(**parts: Column) -> Column:
    """Return the SHA-256 hex digest of the named values. Nulls, empty strings and empty arrays hash differently."""
    return sha2(
        to_json(struct(*alias_columns(parts)), {"ignoreNullFields": "true"}), 256
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if the total is 0."""
    return coalesce(try_divide(part * 100.0, total), lit(0.0))
