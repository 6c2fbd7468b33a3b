"""Shared pytest fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockpot.sources.catalog import Catalog
from tests.support import open_test_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = open_test_session(tmp_path_factory.mktemp("checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def catalog(spark: SparkSession, tmp_path: Path) -> Catalog:
    """Return an empty catalog."""
    return Catalog(spark, str(tmp_path / "catalog"))
