"""Check shop and migration job output against the reference DuckDB query stored alongside each job, if any."""

import importlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest

import stockpot
from stockpot.expectations import load_expected_sql
from tests.support import assert_matches_sql

PACKAGE_DIR = Path(stockpot.__file__).parent
SQL_FILES = {
    path.stem: path
    for subpackage in ("migration", "shop")
    for path in (PACKAGE_DIR / subpackage).rglob("*.sql")
}


def discover_jobs_with_sql() -> Iterator[Callable]:
    for name, sql_path in sorted(SQL_FILES.items()):
        for module_path in sql_path.parent.glob("[!_]*.py"):
            module = importlib.import_module(
                ".".join(
                    module_path.relative_to(PACKAGE_DIR.parent).with_suffix("").parts
                )
            )
            job = vars(module).get(name)
            if (
                job
                and job.__module__ == module.__name__
                and "source_dir" in job.__annotations__
            ):
                yield job


JOBS = list(discover_jobs_with_sql())


def test_every_sql_file_matches_a_job_or_is_used_as_cte():
    combined_sql = "".join(load_expected_sql(job.__name__) for job in JOBS)
    unmatched_names = SQL_FILES.keys() - {job.__name__ for job in JOBS}
    assert [
        name for name in unmatched_names if f"{name} AS (" not in combined_sql
    ] == []


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_output_matches_expected_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), tables, load_expected_sql(job.__name__))
