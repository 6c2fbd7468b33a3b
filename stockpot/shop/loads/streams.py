"""Streaming jobs for the shop. Each call processes the new files in `input_dir` and returns the updated table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stockpot.loading.merging import range_partitioned_layout
from stockpot.shop.loads.customers import VERSION_COLUMNS, extract_contact_changes
from stockpot.shop.sources import schema_of
from stockpot.sources.catalog import Catalog
from stockpot.sources.datasets import Dataset
from stockpot.streaming.ingest import read_file_stream, ingest
from stockpot.streaming.upsert import upsert_stream
from stockpot.streaming.windows import count_in_windows

HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, device_type string, session_count bigint"
CONTACT_SCHEMA = """
    customer_id bigint, email string, phone string, country_code string, changed_at timestamp_ntz, internal_id bigint
"""


def ingest_sessions(catalog: Catalog, input_dir: str) -> DataFrame:
    """Append new session files to the session log with exactly-once semantics."""
    session_log = Dataset(catalog.location("session_log"), schema_of("web_sessions"))
    sessions = read_file_stream(catalog.spark, input_dir, session_log.schema)
    ingest(sessions, session_log.path, catalog.folder("progress/session_log"))
    return session_log.read(catalog.spark)


def count_hourly_sessions(
    catalog: Catalog, input_dir: str, state_partitions: int = 4
) -> DataFrame:
    """Count incoming sessions by start hour and device type, dropping those that arrive more than a day late.

    State is one count per device type and open window regardless of input volume, so a few partitions are enough.
    """
    table = catalog.table("hourly_sessions", StructType.fromDDL(HOURLY_SCHEMA))
    sessions = read_file_stream(
        catalog.spark,
        input_dir,
        schema_of("web_sessions"),
        state_partitions=state_partitions,
    )
    checkpoint_dir = catalog.folder("progress/hourly_sessions")
    count_in_windows(
        sessions,
        table,
        checkpoint_dir,
        "started_at",
        "loaded_at",
        ["device_type"],
        "session_count",
    )
    return table.read()


def upsert_contacts(catalog: Catalog, input_dir: str) -> DataFrame:
    """Upsert each customer's latest contact record into the contacts table, which is seeded from the CRM."""
    table = catalog.table(
        "contacts",
        StructType.fromDDL(CONTACT_SCHEMA),
        range_partitioned_layout("customer_id"),
    )
    table.starting_as(
        catalog.read("crm_customers").withColumns(
            {name: lit(None) for name in VERSION_COLUMNS}
        )
    )
    feed = read_file_stream(catalog.spark, input_dir, schema_of("raw_customer_import"))
    changes = extract_contact_changes(feed).select(*table.schema.names)
    upsert_stream(
        changes,
        table,
        catalog.folder("progress/contacts"),
        ["customer_id"],
        VERSION_COLUMNS,
    )
    return table.read()
