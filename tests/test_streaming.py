"""Tests for streaming jobs that are restarted between input batches."""

import datetime

from pyspark.sql.types import StructType

from stockpot.streaming.ingest import read_file_stream, ingest
from stockpot.streaming.upsert import upsert_stream
from stockpot.streaming.windows import count_in_windows
from tests.support import assert_rows, frame, settings, write_table


def test_every_row_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    schema = "id int"
    for new_files in [{"a": [(1,), (1,)]}, {}, {"b": [(None,)], "c": [(1,)]}]:
        for name, rows in new_files.items():
            write_table(input_dir, name, schema, rows)
        stream = read_file_stream(
            spark, str(input_dir), StructType.fromDDL(schema), files_per_batch=1
        )
        ingest(stream, target_dir, str(tmp_path / "progress"))
    assert_rows(spark.read.parquet(target_dir), [(1,), (1,), (1,), (None,)])


def test_upsert_stream_ignores_stale_and_replayed_changes(spark, catalog, tmp_path):
    input_dir = tmp_path / "inbox"
    schema = "id int, text string, changed int, record int"
    table = catalog.table("texts", StructType.fromDDL(schema)).starting_as(
        frame(schema, [(1, "start", None, None)])
    )

    def run_upsert(checkpoint_name):
        stream = read_file_stream(spark, str(input_dir), table.schema)
        upsert_stream(
            stream,
            table,
            str(tmp_path / checkpoint_name),
            ["id"],
            ["changed", "record"],
        )

    write_table(
        input_dir,
        "a",
        schema,
        [(1, None, None, 1), (2, "newest", 9, 2), (2, "older", 8, 3)],
    )
    run_upsert("progress")
    write_table(
        input_dir,
        "b",
        schema,
        [(2, "undated", None, 4), (3, "tie", 1, 5), (3, "later tie", 1, 6)],
    )
    expected = [(1, None, None, 1), (2, "newest", 9, 2), (3, "later tie", 1, 6)]
    for checkpoint_name in ("progress", "replay from the start"):
        run_upsert(checkpoint_name)
        assert_rows(table.read(), expected)


def test_windows_count_on_time_events_and_evict_expired_state(spark, catalog, tmp_path):
    def make_timestamp(hours):
        # Offset from midnight on a DST transition date, when New York skips from 02:00 to 03:00.
        return (
            None
            if hours is None
            else datetime.datetime(2024, 3, 10) + datetime.timedelta(hours=hours)
        )

    input_dir = tmp_path / "inbox"
    schema = "happened timestamp_ntz, arrived timestamp_ntz, kind string"
    counts_schema = "window_start timestamp_ntz, window_end timestamp_ntz, kind string, event_count bigint"
    table = catalog.table("counts", StructType.fromDDL(counts_schema))
    batches = [
        [(2.5, 3), (26, 26), (90, 26), (None, 26)],
        [(2.25, 26.25), (2.2, 26.25), (80, 80)],
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for batch_index, events in enumerate(batches):
            write_table(
                input_dir,
                f"delivery{batch_index}",
                schema,
                [
                    (make_timestamp(event_hour), make_timestamp(arrival_hour), None)
                    for event_hour, arrival_hour in events
                ],
            )
            stream = read_file_stream(spark, str(input_dir), StructType.fromDDL(schema))
            query = count_in_windows(
                stream,
                table,
                str(tmp_path / "progress"),
                "happened",
                "arrived",
                ["kind"],
            )
    assert_rows(
        table.read(),
        [
            (make_timestamp(2), make_timestamp(3), None, 2),
            (make_timestamp(26), make_timestamp(27), None, 1),
            (make_timestamp(80), make_timestamp(81), None, 1),
        ],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
