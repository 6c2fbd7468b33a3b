"""Surrogate keys from a sequence that continues across loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stockpot.functions.columns import columns
from stockpot.operators.joins import join_summary
from stockpot.operators.ordering import SortKey, number_rows
from stockpot.sources.tables import StoredTable


def assign_surrogate_keys(
    table: StoredTable,
    source_df: DataFrame,
    natural_key: Sequence[str],
    order_by: Sequence[SortKey],
    key_column: str,
) -> int:
    """Assign sequential surrogate keys to new natural keys, sorted by `order_by`. Return the last sequence value.

    `source_df` must have one row per natural key. New rows are appended with their surrogate key in `key_column`
    and the load number in `load_no`, if the table has that column. The rows and the last sequence value are
    committed atomically, so failed or retried loads leave no gaps or duplicate keys.
    """
    snapshot = table.current()
    last_value = snapshot.properties.get("last_value", 0)
    existing_keys = table.read_parts(snapshot.parts).select(*columns(natural_key))
    numbered = number_rows(
        join_summary(source_df, existing_keys, natural_key, "left_anti"),
        order_by,
        key_column,
        start=last_value + 1,
    )
    new_parts, _ = table.stage(
        numbered.rows.withColumn("load_no", lit(snapshot.number + 1))
    )
    table.commit(
        snapshot, [*snapshot.parts, *new_parts], last_value=last_value + numbered.total
    )
    return last_value + numbered.total
