"""Small synthetic source tables for tests."""

from collections.abc import Iterable
from pathlib import Path

from stockpot.shop.sources import SCHEMAS
from tests.support import write_table


def shop(base_dir: Path, **rows_by_table: Iterable[tuple | dict]) -> str:
    """Write all source tables, leaving unspecified ones empty, and return the source directory."""
    for name, schema in SCHEMAS.items():
        write_table(base_dir / "sources", name, schema, rows_by_table.get(name, []))
    return str(base_dir / "sources")
