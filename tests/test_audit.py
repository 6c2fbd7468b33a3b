"""Tests for table comparison, reconciliation and PII detection."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockpot.audit.differences import diff_schemas, diff_rows, get_version_changes
from stockpot.audit.personal_data import (
    is_pii_name_candidate,
    classify_column_name,
    scan_columns_for_pii,
    classify_column_name_strict,
)
from stockpot.audit.reconciliation import row_count_severity, reconcile
from tests.support import assert_rows, frame


def test_diff_schemas_ignores_column_name_case():
    source = frame("ID int, gone string, amount int", [])
    target = frame("id int, amount bigint, new date", [])
    expected = [
        ("gone", "missing_column"),
        ("new", "extra_column"),
        ("amount", "type_mismatch"),
    ]
    assert_rows(diff_schemas(source, target), expected)


def test_diff_rows_compares_values_within_tolerance():
    nan = float("nan")
    schema = "id int, rate double, note string"
    source = [
        (1, 1.0, "a"),
        (2, nan, None),
        (3, nan, ""),
        (4, None, "a"),
        (5, 0.0, "a"),
        (6, 0.0, "a"),
    ]
    target = [
        (1, 1.25, "a"),
        (2, nan, None),
        (3, 1.0, None),
        (4, 0.0, "a"),
        *[(5, 0.0, "a"), (None, 0.0, "a")] * 2,
    ]
    expected = [
        (3, "different", 1, ["rate", "note"]),
        (4, "different", 1, ["rate"]),
        (5, "repeated", 2, []),
        (6, "missing", 0, []),
        (None, "extra", 2, []),
    ]
    assert_rows(
        diff_rows(
            frame(schema, source),
            frame(schema, target),
            ["id"],
            {"rate": Decimal("0.25")},
        ),
        expected,
    )


def test_detects_changes_between_consecutive_versions():
    rows = [
        (1, "a", 1),
        (1, None, 1),
        (5, None, 0),
        (5, None, 1),
        (9, "a", None),
        (9, None, 2),
        (None, "b", 1),
    ]
    changes = get_version_changes(
        frame("version int, key string, stock int", rows), "version", ["key"], ["stock"]
    )
    expected = [
        (5, "a", (1,), None, "deleted"),
        (9, "a", None, (None,), "inserted"),
        (9, None, (1,), (2,), "updated"),
    ]
    assert_rows(changes, expected)


def test_row_count_severity_respects_tolerance():
    cases = [
        (1000, 1000, "info"),
        (1000, 980, "warning"),
        (1000, 1021, "error"),
        (0, 0, "info"),
        (0, 1, "error"),
    ]
    counts = frame("source bigint, target bigint", [case[:2] for case in cases])
    assert_rows(
        counts.select("*", row_count_severity(col("source"), col("target"), 2)), cases
    )


def test_reconcile_handles_unmatched_periods_and_empty_tables():
    source = frame("month string, amount int", [("may", None)])
    aggregations = {"amount": F.sum("amount")}
    expected = [(period, 1, 0, 0, 0, "error", True) for period in ("may", "all")]
    assert_rows(
        reconcile(source, source.limit(0), col("month"), aggregations), expected
    )
    assert_rows(
        reconcile(source.limit(0), source.limit(0), col("month"), aggregations),
        [("all", 0, 0, 0, 0, "info", True)],
    )


def test_pii_scan_detects_emails_and_phone_numbers():
    # The email addresses and phone numbers are fictitious.
    notes = [
        "a@b.example or c@d.example, +1 555 010 0199",
        "(555) 010-0100",
        "a@b",
        "",
        None,
    ]
    result = scan_columns_for_pii(
        frame("id int, note string, unused string", [(1, note, None) for note in notes])
    )
    assert_rows(result, [("note", 4, 1, 2, 0.5), ("unused", 0, 0, 0, None)])


def test_classifies_column_names_by_pii_type():
    cases = [
        ("buyer_email", "Email", None),
        ("homePhone", "Phone", None),
        ("phone or EMAIL", "Email", "Email"),
        ("date_of_birth", "Date of Birth", "Date of Birth"),
        ("eMail", None, "Email"),
        ("adobe", None, None),
    ]
    names_df = frame("name string", [case[:1] for case in cases])
    name_col = col("name")
    assert_rows(
        names_df.filter(is_pii_name_candidate(name_col)).select(
            name_col,
            classify_column_name(name_col),
            classify_column_name_strict(name_col),
        ),
        cases,
    )
