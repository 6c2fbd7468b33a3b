"""Streaming upserts of change records into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockpot.loading.merging import merge_into
from stockpot.operators.ordering import desc, first_per_group
from stockpot.operators.upsert import update_if_newer
from stockpot.runtime import materialize, release
from stockpot.sources.tables import StoredTable
from stockpot.streaming.ingest import for_each_batch


def apply_changes(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> None:
    """Upsert the latest change per key, ordered by `version_cols`, unless the existing row is at least as recent."""
    latest_df = materialize(
        first_per_group(changes_df, keys, [desc(name) for name in version_cols])
    )
    merge_into(table, latest_df, keys, update_if_newer(*version_cols))
    release(latest_df)


def upsert_stream(
    stream_df: DataFrame,
    table: StoredTable,
    checkpoint_dir: str,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> StreamingQuery:
    """Upsert the stream's new change records into the table.

    An older change never overwrites a newer row, so duplicates, replays and out-of-order records are safe.
    """
    return for_each_batch(
        stream_df,
        lambda df: apply_changes(table, df, keys, version_cols),
        checkpoint_dir,
    )
