"""Tests that compare reports with their DuckDB reference queries."""

import pytest

from stockpot.expectations import load_expected_sql
from stockpot.llm.reports import benchmark_overlap, repeated_passages
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job", [benchmark_overlap, repeated_passages], ids=lambda job: job.__name__
)
def test_report_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), tables, load_expected_sql(job.__name__))
