"""Materialized views."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stockpot.sources.tables import StoredTable


class MaterializedView:
    """A query result persisted as a table and refreshed on demand.

    `query` is called on every refresh, so it reads the current source data. The view is populated when it is first
    created at `path`; reopening an existing view does not refresh it.
    """

    def __init__(self, path: str, query: Callable[[], DataFrame]):
        result = query()
        self._query = query
        self._table = StoredTable(result.sparkSession, path, result.schema).starting_as(
            result
        )

    def read(self) -> DataFrame:
        """Return a snapshot as of the last refresh. Later refreshes do not affect the returned DataFrame."""
        return self._table.read()

    def refresh(self) -> None:
        """Rerun the query and atomically overwrite the view's contents."""
        self._table.overwrite(self._query())
