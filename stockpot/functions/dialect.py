"""Oracle- and PostgreSQL-compatible expressions for functions that Spark lacks or implements differently.

NVL, NVL2, COALESCE, ILIKE, `::`, `||`, intervals and DATE_TRUNC need no wrappers: Spark supports them natively.
"""

import re
from itertools import batched
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    concat,
    concat_ws,
    dayofweek,
    last_day,
    lit,
    lower,
    try_to_timestamp,
    upper,
    weekday,
    when,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import array_or_empty

# Maps database date format elements to Spark datetime patterns.
DATE_FORMAT_ELEMENTS = {
    "YYYY": "yyyy",
    "YY": "yy",
    "MONTH": "MMMM",
    "MON": "MMM",
    "MM": "MM",
    "DDD": "DDD",
    "DD": "dd",
    "DAY": "EEEE",
    "DY": "EEE",
    "HH24": "HH",
    "HH12": "hh",
    "HH": "hh",
    "MI": "mm",
    "SS": "ss",
    "AM": "a",
    "PM": "a",
}

_FORMAT_TOKEN = re.compile(
    "|".join(DATE_FORMAT_ELEMENTS) + r"|[-/:.,; ]+", re.IGNORECASE
)


def _tokenize_date_format(date_format: str) -> list[str]:
    tokens = _FORMAT_TOKEN.findall(date_format)
    if not tokens or "".join(tokens) != date_format:
        raise DefinitionError(f"unsupported date format {date_format!r}")
    return tokens


def spark_date_pattern(date_format: str) -> str:
    """Convert a database date format such as 'DD-MON-YYYY HH24:MI' to a Spark datetime pattern."""
    return "".join(
        DATE_FORMAT_ELEMENTS.get(token.upper(), token)
        for token in _tokenize_date_format(date_format)
    )


def to_char(timestamp: Column, date_format: str) -> Column:
    """Format a date or timestamp. Names are unpadded and follow the format's case: MON gives JAN and Mon gives Jan."""

    def render_token(token: str) -> Column:
        if token.upper() not in DATE_FORMAT_ELEMENTS:
            return lit(token)
        text = F.date_format(timestamp, DATE_FORMAT_ELEMENTS[token.upper()])
        if token.isupper():
            return upper(text)
        return lower(text) if token.islower() else text

    return concat(*map(render_token, _tokenize_date_format(date_format)))


def to_date(text: Column, date_format: str) -> Column:
    """Parse a date using a database date format, returning null if the text does not match."""
    return try_to_timestamp(text, lit(spark_date_pattern(date_format))).cast("date")


def to_number(text: Column) -> Column:
    """Parse text as a double, returning null if it is not numeric."""
    return text.try_cast("double")


def decode(value: Column, *searches_and_results: Any) -> Column:
    """Emulate Oracle's DECODE, given search/result pairs and an optional default. Comparisons are null-safe."""
    pairs = list(batched(searches_and_results, 2))
    case_expr = lit(pairs.pop()[0] if len(searches_and_results) % 2 else None)
    for search, result in reversed(pairs):
        case_expr = when(value.eqNullSafe(lit(search)), lit(result)).otherwise(
            case_expr
        )
    return case_expr


def concat_oracle(*parts: Column) -> Column:
    """Emulate Oracle's `||`, which treats null as an empty string. For PostgreSQL's `||`, use Spark's `concat`."""
    return concat_ws("", *parts)


def add_months_oracle(date: Column, months: int) -> Column:
    """Emulate Oracle's ADD_MONTHS, which maps month-end to month-end. For PostgreSQL, use Spark's `add_months`."""
    shifted = add_months(date, months)
    return when(date == last_day(date), last_day(shifted)).otherwise(shifted)


def extract(field: str, timestamp: Column) -> Column:
    """Emulate PostgreSQL's EXTRACT, where `dow` starts at Sunday = 0 and `isodow` at Monday = 1."""
    match field.lower():
        case "dow":
            return dayofweek(timestamp) - 1
        case "isodow":
            return weekday(timestamp) + 1
        case _:
            return F.extract(lit(field), timestamp)


def append_to_array(items: Column, value: Any) -> Column:
    """Emulate PostgreSQL's `array || value`, which treats a null array as empty."""
    return array_append(array_or_empty(items), value)
