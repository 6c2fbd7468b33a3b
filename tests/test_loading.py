"""Tests for dataset copies, merges, incremental and typed loads, and surrogate keys."""

import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name
from pyspark.sql.types import StructType

from stockpot.errors import DefinitionError, VerificationError
from stockpot.loading.copying import copy_datasets, reload_partitions
from stockpot.loading.database import DatabaseTable, copy_tables
from stockpot.loading.incremental import append_new_rows, upsert_changed_rows
from stockpot.loading.keys import assign_surrogate_keys
from stockpot.loading.merging import range_partitioned_layout, merge_into
from stockpot.loading.typed import load_typed
from stockpot.operators.ordering import asc
from stockpot.operators.upsert import do_nothing, merge
from stockpot.runtime import get_checkpoint_dir
from stockpot.sources.datasets import Dataset
from stockpot.sources.types import parse_declared_schema
from tests.support import assert_rows, frame, settings

ROWS = "id int, version int"


@pytest.fixture
def table(catalog):
    return catalog.table("rows", StructType.fromDDL(ROWS))


def test_copy_datasets_applies_write_mode_and_checks_row_counts(spark, catalog):
    sources = catalog.with_sources(rows=frame(ROWS, [(1, 5), (1, 5), (None, 6)]))
    for mode, expected_count in [("append", 3), ("append", 6), ("overwrite", 3)]:
        [result] = copy_datasets(
            sources, ["rows"], catalog.folder("lake"), mode, {"rows": ["id"]}
        )
        assert result.counts_match
        assert result.target.read(spark).count() == expected_count
    assert_rows(result.target.read(spark), sources.read("rows").collect())


def test_only_partitions_with_new_rows_are_rewritten(spark, tmp_path):
    source = frame(
        "day int, version int", [(1, 1), (2, 1), (2, 2), (None, 1), (None, 2)]
    )
    target = Dataset(str(tmp_path / "days"), source.schema, partition_by=("day",))
    target.write(source.filter("version = 1"))
    unchanged_files = sorted(Path(target.path).glob("day=1/*"))
    for _ in range(2):
        assert_rows(
            reload_partitions(source, target, col("version") == 2), [(2,), (None,)]
        )
    assert_rows(target.read(spark), source.collect())
    assert sorted(Path(target.path).glob("day=1/*")) == unchanged_files


def test_merge_distinguishes_changed_from_unchanged_rows():
    nan = float("nan")
    schema = "id int, rate double, notes map<string,int>"
    target = frame(
        f"{schema}, own string",
        [(1, nan, {"a": 1, "b": 2}, "x"), (2, 1.0, None, "y"), (2, None, None, "z")],
    )
    source = frame(
        schema, [(1, nan, {"b": 2, "a": 1}), (2, None, None), (3, 0.5, None)]
    )
    expected = [
        (1, nan, "x", "unchanged"),
        (2, None, "y", "update"),
        (2, None, "z", "unchanged"),
        (3, 0.5, None, "insert"),
    ]
    assert_rows(merge(target, source, ["id"]).drop("notes"), expected)
    assert_rows(
        merge(target, source, ["id"], do_nothing).filter("own = 'y'"),
        [(2, 1.0, None, "y", "unchanged")],
    )


def test_merge_rewrites_only_files_with_matching_keys(table):
    first_df = frame(ROWS, [(1, 1), (None, 1)]).coalesce(1)
    second_df = frame(ROWS, [(2, 1)])
    table.overwrite(first_df.union(second_df))
    unchanged_files = {
        row[0]
        for row in table.read().filter("id = 1").select(input_file_name()).collect()
    }
    changes = frame(ROWS, [(2, 2), (3, 2)])
    assert merge_into(table, changes, ["id"]).report() == {
        "insert": 1,
        "update": 1,
        "unchanged": 2,
    }
    assert merge_into(table, changes, ["id"]).report() == {
        "insert": 0,
        "update": 0,
        "unchanged": 4,
    }
    assert unchanged_files < set(table.read().inputFiles())
    assert_rows(table.read(), [(1, 1), (None, 1), (2, 2), (3, 2)])


def test_incremental_append_skips_late_rows_and_logs_count_mismatch(table, caplog):
    rows = []
    for batch, expected_report in [
        ([(1, None)], (1, None, 1, 1, True)),
        ([(1, None), (2, 5)], (2, 5, 3, 3, True)),
        ([], (0, 5, 3, 3, True)),
        ([(3, 4), (4, 5), (5, None), (6, 10)], (1, 10, 7, 4, False)),
    ]:
        rows += batch
        assert_rows(
            append_new_rows(table, frame(ROWS, rows), "version"), [expected_report]
        )
    assert "+3 rows" in caplog.text


def test_load_can_be_retried_after_failed_commit(table, monkeypatch):
    def fail_commit(*_args, **_kwargs):
        raise OSError("stopped")

    source = frame(ROWS, [(1, 1), (2, 2)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "commit", fail_commit)
        append_new_rows(table, source, "version")
    append_new_rows(table, source, "version")
    assert_rows(table.read(), source.collect())


def test_watermark_is_independent_of_session_time_zone(spark, catalog):
    source = frame(
        "seen timestamp",
        [(datetime.datetime(2024, 1, 1, 0, 0, 0, 7, tzinfo=datetime.UTC),)],
    )
    table = catalog.table("moments", source.schema)
    append_new_rows(table, source, "seen")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert append_new_rows(table, source, "seen").first().rows_appended == 0


def test_incremental_upsert_includes_rows_at_watermark_and_deduplicates(table):
    table.overwrite(frame(ROWS, [(1, 1), (2, 4), (2, 5), (None, None)]))
    for _ in range(2):
        upsert_changed_rows(
            table, frame(ROWS, [(1, 2), (2, 5), (3, 6), (4, None)]), ["id"], "version"
        )
        assert_rows(table.read(), [(1, 1), (2, 5), (3, 6), (None, None)])
    assert table.current().properties == {"watermark": "6"}


def test_small_upsert_into_skewed_table_rewrites_one_file(spark, catalog):
    table = catalog.table(
        "ranged", StructType.fromDDL(ROWS), range_partitioned_layout("id")
    )
    ids_df = spark.range(0, 9000, numPartitions=8)
    table.overwrite(
        ids_df.selectExpr(
            "if(id % 3 = 0, 0, id) AS id", "-pmod(hash(id), 1000000000) AS version"
        )
    )
    before_df = table.read()
    assert (
        before_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 2000
    )
    checkpoint_paths = set(Path(get_checkpoint_dir(spark)).glob("stockpot/*"))
    upsert_changed_rows(table, frame(ROWS, [(8999, 2), (9001, 2)]), ["id"], "version")
    assert len(set(before_df.inputFiles()) - set(table.read().inputFiles())) == 1
    assert_rows(
        table.read().groupBy(col("version") > 0).count(), [(False, 8999), (True, 2)]
    )
    assert set(Path(get_checkpoint_dir(spark)).glob("stockpot/*")) == checkpoint_paths


def test_rejected_rows_keep_their_raw_values(catalog):
    schema = parse_declared_schema(
        [
            {"name": "id", "type": "int", "nullable": False},
            {"name": "code", "type": "string(2)"},
        ]
    )
    raw = frame("id_text string, code string", [(" 1 ", ""), ("", "abc"), ("x", "ab")])
    assert load_typed(raw, schema, catalog, "good", "bad", {"id": "id_text"}) == (1, 2)
    assert_rows(catalog.read("good"), [(1, None)])
    assert_rows(
        catalog.read("bad"),
        [(None, None, ["id", "code"], ("", "abc")), (None, "ab", ["id"], ("x", "ab"))],
    )
    with pytest.raises(VerificationError):
        load_typed(
            raw, schema, catalog, "good", "bad", {"id": "id_text"}, expected_rows=4
        )


def test_surrogate_keys_are_sequential_and_unique_across_loads(catalog):
    table = catalog.table("keys", StructType.fromDDL("name string, key bigint"))
    for names, expected_max_key in [("db", 2), ("cab", 4), ("cab", 4)]:
        candidates = frame("name string", [(name,) for name in names])
        assert (
            assign_surrogate_keys(table, candidates, ["name"], [asc("name")], "key")
            == expected_max_key
        )
    assert_rows(table.read(), [("b", 1), ("d", 2), ("a", 3), ("c", 4)])


def test_copy_tables_partitions_jdbc_read_and_checks_row_count(spark, tmp_path):
    # The JDBC URL and credentials are fictitious; the stub below replaces the database read.
    url = "jdbc:oracle:thin:@//db.example:1521/shop"
    read_calls = []

    def fake_read_jdbc(_spark, options):
        read_calls.append(options)
        stats_df = frame(
            "total int, low decimal(9, 2), high int", [(2_500_000, Decimal("7.50"), 90)]
        )
        return stats_df if "query" in options else spark.range(3)

    table = DatabaseTable(url, 'odd"name', "shop/odd", split_column="ID", link="FAR")
    [result] = copy_tables(
        spark, [table], str(tmp_path), {url: {"user": "reader"}}, fake_read_jdbc
    )
    assert (
        read_calls[0]["query"]
        == 'SELECT COUNT(*) AS total, MIN("ID") AS low, MAX("ID") AS high FROM "odd""name"@"FAR"'
    )
    expected_options = {
        "user": "reader",
        "partitionColumn": '"ID"',
        "lowerBound": "7",
        "upperBound": "90",
        "numPartitions": "3",
    }
    assert read_calls[1].items() >= expected_options.items()
    assert (result.source_rows, result.loaded_rows, result.counts_match) == (
        2_500_000,
        3,
        False,
    )

    with pytest.raises(DefinitionError, match="no credentials"):
        copy_tables(spark, [table], str(tmp_path), {}, fake_read_jdbc)
    with pytest.raises(DefinitionError, match="inside the lake"):
        copy_tables(
            spark,
            [DatabaseTable(url, "t", "../t")],
            str(tmp_path),
            {url: {}},
            fake_read_jdbc,
        )
