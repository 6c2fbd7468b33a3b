"""Detect personally identifiable information (PII) from column values or column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    regexp_replace,
    struct,
    try_divide,
)
from pyspark.sql.types import StringType

from stockpot.functions.columns import column, first_matching_label
from stockpot.functions.text import unicode_pattern

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"[+(][0-9][0-9 ()-]{6,}[0-9]"

# Column name pattern for each PII category. The first match takes precedence.
NAME_PATTERNS = {
    "SSN": "ssn",
    "Social Security": "social.?security",
    "Email": "email",
    "Phone": "phone",
    "Address": "address",
    "Date of Birth": "date.?of.?birth|dob",
    "Credit Card": "credit.?card",
    "Passport": "passport",
    "Driver License": "driver.?licen[cs]e",
    "National ID": "national.?id",
    "Tax ID": "tax.?id",
    "IBAN": "iban",
}

_SCAN_SUMMARY_SCHEMA = """
    array<struct<column_name: string, value_count: bigint, email_hits: bigint, phone_hits: bigint, hit_rate: double>>
"""


def scan_columns_for_pii(df: DataFrame) -> DataFrame:
    """Return the non-null `value_count`, email and phone match counts, and combined hit rate for each string column.

    All columns are scanned in a single pass, and tasks emit only counts, never raw values.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    match_exprs = {}
    summaries = []
    for index, col_name in enumerate(string_cols):
        value = column(col_name)
        email_col = f"_email_{index}"
        phone_col = f"_phone_{index}"
        # Check for a required character first to skip the regex for most values.
        match_exprs[email_col] = value.contains("@") & value.rlike(EMAIL_PATTERN)
        match_exprs[phone_col] = (
            value.contains("+") | value.contains("(")
        ) & value.rlike(PHONE_PATTERN)
        hit_rate = try_divide(count_if(col(email_col) | col(phone_col)), count(value))
        summaries.append(
            struct(
                lit(col_name),
                count(value),
                count_if(email_col),
                count_if(phone_col),
                hit_rate,
            )
        )
    return (
        df.withColumns(match_exprs)
        .agg(array(*summaries).cast(_SCAN_SUMMARY_SCHEMA).alias("all"))
        .select(inline("all"))
    )


def is_pii_name_candidate(col_name: Column) -> Column:
    """Prefilter column names with one cheap regex that matches every classifiable name, with few false positives."""
    prefixes = [
        alternative.partition(".?")[0]
        for regex in NAME_PATTERNS.values()
        for alternative in regex.split("|")
    ]
    return col_name.rlike(unicode_pattern("|".join(prefixes), ignore_case=True))


def classify_column_name_strict(col_name: Column) -> Column:
    """Return a column name's PII category using whole-word matching. Underscores are not word boundaries."""
    patterns = [
        unicode_pattern(rf"\b(?s:{regex})\b", ignore_case=True)
        for regex in NAME_PATTERNS.values()
    ]
    return first_matching_label(dict(zip(NAME_PATTERNS, map(col_name.rlike, patterns))))


def classify_column_name(col_name: Column) -> Column:
    """Apply `classify_column_name_strict` after splitting snake_case and camelCase, so 'buyer_email' also matches."""
    return classify_column_name_strict(
        regexp_replace(col_name, "_|(?<=[a-z])(?=[A-Z])", " ")
    )
