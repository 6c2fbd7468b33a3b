"""Strict parsing of raw strings into typed values.

Spark's built-in casts are too lenient for ingestion, accepting values such as 'yes', '1e3' or a bare year.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    nullif,
    substring,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    StructType,
)

from stockpot.functions.columns import constant, lookup

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
# Accepted date formats. Field widths must match exactly.
DATE_FORMATS = ("YYYY-MM-DD", "DD-MON-YYYY", "MM/DD/YYYY", "YYYY/MM/DD")
BOOLEAN_LITERALS = {"true": True, "1": True, "false": False, "0": False}


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _parse_date(text: Column, date_format: str) -> Column:
    def extract_part(token: str) -> Column:
        return substring(text, date_format.index(token) + 1, len(token))

    year = nullif(extract_part("YYYY"), lit("0000"))
    month = (
        array_position(constant(MONTHS), upper(extract_part("MON")))
        if "MON" in date_format
        else extract_part("MM")
    )
    iso_text = concat(
        year, lit("-"), month.cast("string"), lit("-"), extract_part("DD")
    )
    pattern = re.sub("[YMD]", "[0-9]", date_format.replace("MON", "[A-Za-z]{3}"))
    return when(_is_full_match(text, pattern), iso_text.try_cast("date"))


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null if it is invalid or out of range.

    Decimals are rounded half away from zero to their scale. Arrays, maps and structs are parsed as JSON.
    """
    match data_type:
        case DateType():
            return coalesce(
                *(_parse_date(text, date_format) for date_format in DATE_FORMATS)
            )
        case BooleanType():
            return lookup(lower(text), BOOLEAN_LITERALS)
        case IntegralType():
            return when(_is_full_match(text, "[+-]?[0-9]+"), text.try_cast(data_type))
        case DecimalType():
            return when(
                _is_full_match(text, r"[+-]?[0-9]+(\.[0-9]+)?"),
                text.try_cast(data_type),
            )
        case ArrayType() | MapType() | StructType():
            return from_json(text, data_type)
        case _:
            return text.try_cast(data_type)
