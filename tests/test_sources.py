"""Tests for declared types, datasets, managed folders, connections, stored tables and checkpoint directories."""

import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from stockpot.errors import ConcurrentWriteError, DefinitionError
from stockpot.runtime import materialize, get_checkpoint_dir
from stockpot.sources.connections import Connection
from stockpot.sources.datasets import FORMATS, Dataset, with_row_id
from stockpot.sources.folders import ManagedFolder
from stockpot.sources.types import (
    conform_to_schema,
    parse_declared_schema,
    parse_declared_type,
)
from tests.support import assert_rows, frame, settings


@pytest.mark.parametrize(
    ("declaration", "spark_type", "max_length"),
    [
        ("decimal(12, 2)", "decimal(12,2)", None),
        ("NUMBER(10)", "decimal(10,0)", None),
        (" VARCHAR2(40 CHAR)", "string", 40),
        ("VARCHAR(MAX)", "string", None),
        ("LONG RAW", "binary", None),
        ("map", "map<string,string>", None),
        ("geometry", "string", None),
        (None, "string", None),
    ],
)
def test_declared_types_map_to_spark_types(declaration, spark_type, max_length):
    parsed_type = parse_declared_type(declaration)
    assert (parsed_type.data_type.simpleString(), parsed_type.max_length) == (
        spark_type,
        max_length,
    )


def test_list_and_dict_declarations_produce_same_schema():
    columns = [
        {"name": "id", "type": "int", "nullable": False},
        {"name": "seen", "type": "DATE", "comment": "last"},
    ]
    schema = parse_declared_schema(columns, "oracle")
    assert schema == parse_declared_schema({"columns": columns}, "oracle")
    assert schema.toDDL() == "id INT NOT NULL,seen TIMESTAMP_NTZ COMMENT 'last'"
    with pytest.raises(PySparkException, match="required column id"):
        conform_to_schema(frame("id int, seen date", [(None, None)]), schema).collect()


@pytest.mark.parametrize(
    ("file_format", "compression"), [*product(FORMATS, [None]), ("csv", "gzip")]
)
def test_dataset_round_trip_is_lossless(spark, tmp_path, file_format, compression):
    # Synthetic strings covering the characters that can break delimited file parsing.
    special_chars = ["", " ", ",", "\t", '"', "\\", "\n", "\r", "#", "a", "😀"]
    strings = [
        None,
        "NULL",
        "\\N",
        "007",
        *map("".join, product(special_chars, repeat=3)),
    ]
    timestamps = [
        None,
        datetime.datetime(2024, 3, 10, 2, 30, 0, 123456),
        datetime.datetime(1999, 1, 1),
    ]
    rows = [(text, timestamps[index % 3], text) for index, text in enumerate(strings)]
    input_df = frame("first string, moment timestamp_ntz, last string", rows)
    dataset = Dataset(
        str(tmp_path / "files"), input_df.schema, file_format, compression=compression
    )
    assert dataset.write(input_df) == len(rows)
    assert_rows(dataset.read(spark), rows)


def test_row_ids_are_unique_for_duplicates_and_stable_across_reads(spark, tmp_path):
    duplicates_df = spark.range(40, numPartitions=2).select(
        lit(1).alias("value"), (col("id") % 2).alias("part")
    )
    dataset = Dataset(
        str(tmp_path / "copies"), duplicates_df.schema, partition_by=("part",)
    )
    dataset.write(duplicates_df)
    first_ids, second_ids = (
        {row.row_id for row in with_row_id(dataset.read(spark)).collect()}
        for _ in range(2)
    )
    assert len(first_ids) == 40
    assert first_ids == second_ids


def test_managed_folder_overwrites_lists_and_reads_files(spark, tmp_path):
    folder = ManagedFolder(
        Connection("Filesystem", {"root": str(tmp_path)}), "/archive/"
    )
    folder.write_lines(
        frame("line string, month string", [("old", "may")]), "line", ["month"]
    )
    folder.write_lines(
        frame("line string, month string", [("é", "june")]), "line", ["month"]
    )
    assert_rows(folder.files(spark).select("length", "content"), [(3, "é\n".encode())])
    assert_rows(
        folder.read_lines(spark).select(col("path").contains("month=june"), "line"),
        [(True, "é")],
    )
    with pytest.raises(DefinitionError, match="path of its own"):
        ManagedFolder(folder.connection, "/")


def test_connection_builds_storage_uris_and_jdbc_urls():
    # The hosts and buckets are fictitious.
    assert (
        Connection("S3", {"bucket": "lake", "path": "/raw/"}).location("a/b")
        == "s3a://lake/raw/a/b"
    )
    assert (
        Connection("hdfs", {"host": "names.example"}).location("/x")
        == "hdfs://names.example:8020/x"
    )
    db_config = {"host": "db.example", "port": None, "database": "shop"}
    assert (
        Connection("PostgreSQL", db_config).jdbc_url()
        == "jdbc:postgresql://db.example:5432/shop"
    )
    for invalid_call in (
        Connection("ftp").location,
        Connection("oracle").jdbc_url,
        Connection("s3", db_config).jdbc_url,
    ):
        with pytest.raises(DefinitionError):
            invalid_call()
    with pytest.raises(DefinitionError, match="leaves"):
        Connection("s3", {"bucket": "lake"}).location("../other")


def test_table_writes_are_atomic_and_isolated(spark, catalog):
    table = catalog.table("numbers", StructType.fromDDL("id bigint"))
    assert table.read().count() == 0
    table.overwrite(spark.range(2), mark="kept")
    base_snapshot = table.current()
    before_df = table.read()
    staged, _ = table.stage(spark.range(50))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.overwrite(spark.range(5).filter(assert_true(col("id") < 4).isNull()))
    assert table.current() == base_snapshot

    table.overwrite(table.read().withColumn("id", col("id") + 10))
    table.append(spark.range(1))
    assert_rows(table.read(), [(10,), (11,), (0,)])
    assert_rows(before_df, [(0,), (1,)])
    assert table.current().properties == {"mark": "kept"}
    with pytest.raises(ConcurrentWriteError):
        table.commit(base_snapshot, staged)


def test_partially_written_dataset_cannot_be_read(spark, catalog):
    catalog.write("numbers", spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        catalog.write(
            "numbers", spark.range(5).filter(assert_true(col("id") < 4).isNull())
        )
    with pytest.raises(DefinitionError, match="has not been built"):
        catalog.read("numbers")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_is_splittable_when_multi_line_is_disabled(spark, tmp_path):
    input_df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "if(id % 2 = 0, 'a,\"b', NULL) AS text"
    )
    dataset = Dataset(str(tmp_path / "rows"), input_df.schema, "csv", multi_line=False)
    dataset.write(input_df)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert (
            dataset.read(spark).selectExpr("spark_partition_id()").distinct().count()
            > 1
        )
        assert_rows(dataset.read(spark), input_df.collect())
