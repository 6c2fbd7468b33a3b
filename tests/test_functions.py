"""Tests for column functions."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, inline, parse_json, upper
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType

from stockpot.errors import DefinitionError
from stockpot.functions import dialect
from stockpot.functions.columns import constant, content_hash
from stockpot.functions.json import (
    json_array_contains,
    json_extract_path,
    json_integer,
    json_quoted,
    json_string,
    with_json_fields,
)
from stockpot.functions.parsing import parse_text
from stockpot.functions.schemas import align_columns
from stockpot.functions.text import (
    literal_pattern,
    replace_each,
    strip,
    unicode_pattern,
)
from tests.support import assert_rows, frame

LEAP_DAY = datetime.date(2024, 2, 29)


def assert_column_function(input_type, function, expected):
    input_df = frame(f"value {input_type}", [(value,) for value in expected])
    assert_rows(input_df.select("value", function(col("value"))), expected.items())


def test_decode_matches_null_and_has_an_optional_default():
    assert_column_function(
        "string",
        lambda code: dialect.decode(code, "A", 1, None, 2, 0),
        {"A": 1, None: 2, "a": 0},
    )
    assert_column_function(
        "string", lambda code: dialect.decode(code, "A", 1, "A", 2), {"A": 1, "B": None}
    )


def test_add_months_oracle_preserves_month_end():
    expected = {
        LEAP_DAY: datetime.date(2024, 3, 31),
        datetime.date(2024, 1, 30): LEAP_DAY,
        None: None,
    }
    assert_column_function(
        "date", lambda date: dialect.add_months_oracle(date, 1), expected
    )


def test_date_formats_preserve_case_and_support_parsing():
    assert_column_function(
        "date",
        lambda date: dialect.to_char(date, "Dy DD-MON-YY month"),
        {LEAP_DAY: "Thu 29-FEB-24 february"},
    )
    assert_column_function(
        "string",
        lambda text: dialect.to_date(text, "DD-MON-YYYY"),
        {"29-FEB-2024": LEAP_DAY, "soon": None},
    )
    with pytest.raises(DefinitionError):
        dialect.spark_date_pattern("YYYY-IW")


def test_day_of_week_extraction_and_number_parsing():
    sunday = datetime.date(2024, 3, 3)
    assert_column_function(
        "date", lambda date: dialect.extract("dow", date), {sunday: 0, LEAP_DAY: 4}
    )
    assert_column_function(
        "date", lambda date: dialect.extract("ISODOW", date), {sunday: 7}
    )
    assert_column_function("string", dialect.to_number, {"1e3": 1000.0, "many": None})


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            DateType(),
            dict.fromkeys(
                ["2024-02-29", "29-fEb-2024", "02/29/2024", "2024/02/29"], LEAP_DAY
            ),
            [
                "2023-02-29",
                "2024-2-9",
                "0000-01-01",
                "29-XYZ-2024",
                "2024-02-29\n",
                "2024",
                "٢٠٢٤-02-29",
            ],
        ),
        (
            DecimalType(4, 2),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "+007": 7,
                "0." + "4" * 60: Decimal("0.44"),
            },
            ["99.995", "1e1", "1,5", ".5", "5.", "9" * 60],
        ),
        (
            IntegerType(),
            {"+5": 5, "-2147483648": -(2**31), "0" * 30 + "1": 1},
            ["2147483648", "5.0", "5\t", "-"],
        ),
        (BooleanType(), {"TRUE": True, "0": False}, ["yes", "t", "2"]),
    ],
    ids=["date", "decimal", "integer", "boolean"],
)
def test_text_is_parsed_strictly(data_type, accepted, refused):
    assert_column_function(
        "string",
        lambda text: parse_text(text, data_type),
        accepted | dict.fromkeys(refused),
    )


def test_with_json_fields_requires_a_single_complete_object():
    # Synthetic inputs, most of them intentionally malformed.
    valid_cases = {
        '{"a": "x"}': "x",
        ' {"a": {"b": [1]}} ': '{"b":[1]}',
        '{"a": 1, "a": "last"}': "last",
        "{}": None,
    }
    invalid_cases = [
        '{"a": "x"} more',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '{"a": "cut',
        "[]",
        "null",
        "",
        None,
    ]
    input_df = frame(
        "text string", [(text,) for text in [*valid_cases, *invalid_cases]]
    )
    expected = [(text, True, value) for text, value in valid_cases.items()] + [
        (text, False, None) for text in invalid_cases
    ]
    assert_rows(with_json_fields(input_df, col("text"), {"a": "string"}), expected)


def test_json_accessors_do_not_coerce_types():
    assert_column_function(
        "string",
        lambda text: json_string(parse_json(text)),
        {'"a\\n"': "a\n", "5": None, "null": None},
    )
    assert_column_function(
        "string",
        lambda text: json_integer(parse_json(text)),
        {"5": 5, "5.0": None, '"5"': None, "9" * 20: None},
    )
    assert_column_function(
        "string",
        lambda text: json_integer(json_extract_path(parse_json(text), "$.a")),
        {'{"a": 1}': 1, "[1]": None},
    )
    contains_cases = {
        '[1, null, "x"]': True,
        '["X", ["x"]]': False,
        '"x"': False,
        "[null]": False,
    }
    assert_column_function(
        "string",
        lambda text: json_array_contains(parse_json(text), "x"),
        contains_cases,
    )
    assert_column_function(
        "string", json_quoted, {'[a"\n]': '"[a\\"\\n]"', "": '""', None: None}
    )


def test_word_boundaries_are_unicode_aware():
    word_pattern = unicode_pattern(r"\bend\b", ignore_case=True)
    expected = {
        "the END.": True,
        "éend": False,
        "end_": False,
        "end٣": False,
        "end": True,
    }
    assert_column_function("string", lambda text: text.rlike(word_pattern), expected)


def test_text_helpers():
    assert_column_function(
        "string",
        lambda text: text.rlike(literal_pattern(r"a.\E(")),
        {r"a.\E(": True, r"ax\E(": False},
    )
    assert_column_function("string", strip, {"\t a  b\u00a0\n": "a  b", " ": ""})
    assert_column_function(
        "string",
        lambda text: replace_each(text, "[a-z]+", upper),
        {"a1bc": "A1BC", "": "", None: None},
    )


def test_constant_preserves_special_characters(spark):
    strings = ["it's", "back\\slash", "${spark.app.name}", "line\nbreak", "%_\\%"]
    assert_rows(
        spark.range(1).select(constant(strings), constant({"big": 2**40})["big"]),
        [(strings, 2**40)],
    )


def test_content_hash_distinguishes_null_from_empty():
    input_df = frame(
        "text string, items array<string>",
        [(None, None), ("", None), (None, []), (None, [None]), (None, [""])],
    )
    assert (
        input_df.select(content_hash(text=col("text"), items=col("items")))
        .distinct()
        .count()
        == 5
    )


def test_align_columns_keeps_last_entry_for_duplicate_names():
    old = [("a", "1"), ("gone", "2"), ("A", "3"), (None, "4"), None, ("gone", "5")]
    new = [("new", "6"), ("a", "7"), ("new", "8"), ("a", "9")]
    already_aligned = [
        ([("Y", "1")], [("Y", "2")]),
        ([("z", "1"), ("Z", "2")], [("z", "3"), ("Z", "4")]),
    ]
    array_type = "array<struct<name: string, type: string>>"
    input_df = frame(
        f"old {array_type}, new {array_type}",
        [(old, new), (None, [("x", "0")]), (None, None), *already_aligned],
    )
    pairs = input_df.select(
        inline(align_columns(col("old"), col("new"), ignore_case=True))
    )
    expected = [
        ("a", "3", "9"),
        ("gone", "5", None),
        ("new", None, "8"),
        ("x", None, "0"),
    ]
    expected += [("y", "1", "2"), ("z", "2", "4")]
    assert_rows(pairs.select("name", "old.type", "new.type"), expected)
