"""Discover the database tables that projects read and ingest them into the data lake."""

import dataclasses
from collections.abc import Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    trim,
    upper,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from stockpot.dialects.patterns import COMMENT, STRING_LITERAL
from stockpot.functions.columns import first_matching_label, lookup
from stockpot.functions.text import format_template, find_all, unicode_pattern
from stockpot.loading.database import DatabaseTable, JdbcReader, copy_tables, read_jdbc
from stockpot.loading.merging import replace_into
from stockpot.migration.assets import (
    Projects,
    has_type,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.conversion.connections import parameter
from stockpot.runtime import materialize
from stockpot.sources.catalog import Catalog
from stockpot.sources.connections import DEFAULT_PORTS, JDBC_URLS

# Column types that support range partitioning for parallel JDBC reads.
SPLIT_COLUMN_TYPES = "smallint int integer bigint serial bigserial number numeric decimal date timestamp".split()
TABLES_PER_BATCH = 100

_COPY_LOG_SCHEMA = (
    "target_path string, source_rows bigint, target_rows bigint, location string"
)
_DB_LINK_PATTERN = unicode_pattern(r"\b(?:(\w+)\.)?(\w+)@(\w+)")


def _jdbc_url() -> Column:
    source_type = lower("source_type")
    port = coalesce(
        parameter("port"), lookup(source_type, DEFAULT_PORTS).cast("string")
    )
    params = {
        "host": parameter("host"),
        "port": port,
        "database": parameter("database"),
    }
    return coalesce(
        *(
            when(source_type == name, format_template(template, **params))
            for name, template in JDBC_URLS.items()
        )
    )


def _encode_folder_name(name: Column | str) -> Column:
    return replace(
        replace(url_encode(name), lit("."), lit("%2E")), lit("*"), lit("%2A")
    )


def _is_splittable_column(entry: Column) -> Column:
    return lower(trim(substring_index(entry["type"], "(", 1))).isin(SPLIT_COLUMN_TYPES)


def plan_ingest(assets: DataFrame) -> DataFrame:
    """Build an ingestion plan with one row per source table, holding the `DatabaseTable` fields and `expected_rows`.

    Includes datasets on database connections and tables that Oracle SQL references via database links (`table@link`).
    """
    databases = assets.filter(
        has_type("connection") & lower("source_type").isin(*JDBC_URLS)
    ).select(
        "project_key",
        regexp_replace("asset_id", "^connection_", "").alias("connection_name"),
        lower("source_type").alias("database_type"),
        _jdbc_url().alias("jdbc_url"),
    )
    database_assets = assets.join(databases, ["project_key", "connection_name"])
    splittable_columns = F.filter("source_columns", _is_splittable_column)
    datasets = database_assets.filter(has_type("dataset")).select(
        *databases.columns,
        col("asset_name").alias("table_name"),
        get(array_compact(splittable_columns["name"]), 0).alias("split_column"),
        concat_ws(
            "/", _encode_folder_name("project_key"), _encode_folder_name("asset_id")
        ).alias("target_path"),
        col("row_count").alias("expected_rows"),
    )
    # Oracle stores unquoted identifiers in uppercase.
    normalized_sql = upper(
        regexp_replace("payload", f"{STRING_LITERAL}|{COMMENT}", " ")
    )
    link_references = database_assets.filter(
        has_type("recipe.sql") & (col("database_type") == "oracle")
    ).select(
        *databases.columns,
        explode(find_all(normalized_sql, _DB_LINK_PATTERN)).alias("mention"),
    )
    schema, table, link = (
        nullif(regexp_extract("mention", _DB_LINK_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    path_segments = [
        _encode_folder_name("project_key"),
        lit("links"),
        _encode_folder_name("connection_name"),
        _encode_folder_name("mention"),
    ]
    linked_tables = link_references.distinct().withColumns(
        {
            "schema_name": schema,
            "table_name": table,
            "link": link,
            "target_path": concat_ws("/", *path_segments),
        }
    )
    return datasets.unionByName(linked_tables.drop("mention"), allowMissingColumns=True)


def _ingest_status() -> Column:
    return first_matching_label(
        {
            "verified": col("source_rows") == col("target_rows"),
            "incomplete_connection": col("jdbc_url").isNull(),
            "count_mismatch": col("source_rows") != col("target_rows"),
        },
        otherwise="pending",
    )


def ingest_tables(
    plan: DataFrame,
    catalog: Catalog,
    credentials: Mapping[str, Mapping[str, str]],
    reader: JdbcReader = read_jdbc,
) -> DataFrame:
    """Copy the plan's unverified tables whose JDBC URL has an entry in `credentials`.

    Returns the plan with the row counts, `location` and `status` of each table's latest copy. A copy is 'verified'
    only if its source and target row counts match. The copy log is upserted after each batch, so an interrupted
    run can resume with the remaining tables.
    """
    spark = catalog.spark
    copy_log = catalog.table("database_copies", StructType.fromDDL(_COPY_LOG_SCHEMA))

    def get_plan_status() -> DataFrame:
        joined_df = plan.join(copy_log.read(), "target_path", "left")
        return joined_df.select(
            *plan.columns,
            "source_rows",
            "target_rows",
            "location",
            _ingest_status().alias("status"),
        )

    if credentials:
        unverified_df = get_plan_status().filter(
            (col("status") != "verified") & col("jdbc_url").isin(*credentials)
        )
        tables_to_copy = materialize(
            unverified_df.select(
                *(field.name for field in dataclasses.fields(DatabaseTable))
            )
        )
        for batch in batched(tables_to_copy.toLocalIterator(), TABLES_PER_BATCH):
            tables = [DatabaseTable(*row) for row in batch]
            copy_results = copy_tables(
                spark, tables, catalog.folder("lake"), credentials, reader
            )
            log_rows = [
                (
                    table.target_path,
                    result.source_rows,
                    result.loaded_rows,
                    result.target.path,
                )
                for table, result in zip(tables, copy_results)
            ]
            replace_into(
                copy_log,
                spark.createDataFrame(log_rows, _COPY_LOG_SCHEMA),
                ["target_path"],
            )
    return get_plan_status()


def database_table_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    credentials: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Ingest the projects' database tables where credentials are available, and return every table's URL and status.

    Without `credentials`, no database connections are opened and tables not yet copied remain 'pending'.
    """
    plan = plan_ingest(read_assets(spark, source_dir, projects))
    return ingest_tables(
        plan, open_output_catalog(spark, output_dir), credentials or {}
    )
