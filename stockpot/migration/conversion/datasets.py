"""Choose each dataset's target storage and generate its table DDL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    size,
    substring_index,
    transform,
    when,
)

from stockpot.functions.columns import (
    all_matching_labels,
    constant,
    first_matching_label,
    array_size_or_zero,
    lookup,
    array_or_empty,
    record,
)
from stockpot.functions.text import (
    format_template,
    find_all,
    in_backticks,
    in_brackets,
    strip,
)
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    open_output_catalog,
    read_assets,
)

# Source type groups and the large-dataset threshold used to choose or recommend target storage.
DATABASE_TYPES = ("oracle", "postgresql", "sqlserver", "mysql")
WAREHOUSE_SOURCE_TYPES = ("sql_table", "sqlserver", "oracle", "postgresql")
FILE_TYPES = ("csv", "parquet", "json", "filesystem")
LARGE_ROW_COUNT = 1_000_000

# Source data type -> (lakehouse type, warehouse type). Unknown types fall back to unbounded strings.
TARGET_TYPES = {
    "string": ("STRING", "NVARCHAR"),
    "tinyint": ("TINYINT", "TINYINT"),
    "smallint": ("SMALLINT", "SMALLINT"),
    "int": ("INT", "INT"),
    "bigint": ("BIGINT", "BIGINT"),
    "float": ("FLOAT", "FLOAT"),
    "double": ("DOUBLE", "FLOAT"),
    "decimal": ("DECIMAL", "DECIMAL"),
    "boolean": ("BOOLEAN", "BIT"),
    "date": ("DATE", "DATE"),
    "timestamp": ("TIMESTAMP", "DATETIME2"),
    "binary": ("BINARY", "VARBINARY(MAX)"),
    "array": ("ARRAY<STRING>", "NVARCHAR(MAX)"),
    "map": ("MAP<STRING,STRING>", "NVARCHAR(MAX)"),
}
FALLBACK_TYPES = ("STRING", "NVARCHAR(MAX)")


def mapped_column(entry: Column) -> Column:
    """Map a source column to a struct of `column_name`, `lakehouse_type`, `warehouse_type` and `not_null`."""
    declared_type = strip(lower(coalesce(entry["type"], lit("string"))))
    base_type = strip(substring_index(declared_type, "(", 1))
    type_params = regexp_extract(declared_type, r"(?s)\(.*", 0)
    max_length = format_template(
        "({length})", length=nullif(entry["max_length"], lit(0)).cast("string")
    )
    length = when(
        base_type == "string",
        coalesce(nullif(type_params, lit("")), max_length, lit("(MAX)")),
    )
    precision_scale = when(base_type == "decimal", type_params)
    target_types = lookup(base_type, TARGET_TYPES, otherwise=constant(FALLBACK_TYPES))
    return record(
        column_name=entry["name"],
        lakehouse_type=concat_ws("", target_types[0], precision_scale),
        warehouse_type=concat_ws("", target_types[1], precision_scale, length),
        not_null=entry["nullable"].eqNullSafe(False),
    )


def with_placement(datasets: DataFrame) -> DataFrame:
    """Add `storage`, `target_path` and `partition_by`. A valid `storage_hint` overrides the inferred storage."""
    hint = col("storage_hint")
    is_lakehouse = col("storage") == "lakehouse"
    is_relational = lower("source_type").isin(*WAREHOUSE_SOURCE_TYPES) | lower(
        "connection_name"
    ).isin(*DATABASE_TYPES)
    storage = (
        when(hint.isin("lakehouse", "warehouse"), hint)
        .when(is_relational, "warehouse")
        .otherwise("lakehouse")
    )
    return datasets.withColumn("storage", storage).withColumns(
        {
            "target_path": concat_ws("", when(is_lakehouse, "Tables/"), "asset_name"),
            "partition_by": array_or_empty(
                when(is_lakehouse, col("partition_columns"))
            ),
        }
    )


def is_valid_table_ddl(ddl: Column) -> Column:
    """Check that `ddl` is a CREATE TABLE statement in the `convert_datasets` format with no duplicate columns."""
    column_name_pattern = r"(?:\(|,)\n  (`(?:[^`]|``)*+`|\[(?:[^\]]|\]\])*+\])"
    column_names = find_all(lower(ddl), column_name_pattern, 1)
    return (
        ddl.startswith("CREATE TABLE ")
        & (size(column_names) > 0)
        & ~_has_duplicates(column_names)
    ).eqNullSafe(True)


def _has_duplicates(names: Column) -> Column:
    return size(array_distinct(names)) < size(names)


def convert_datasets(datasets: DataFrame) -> DataFrame:
    """Convert datasets to CREATE TABLE artifacts: Spark SQL for the lakehouse, T-SQL for the warehouse.

    Also sets `target_table` and `target_columns`. Datasets with no columns or with duplicate column names
    (case-insensitive) are flagged because their tables cannot be created.
    """
    is_lakehouse = col("storage") == "lakehouse"

    def build_target_column(mapping: Column) -> Column:
        data_type = when(is_lakehouse, mapping["lakehouse_type"]).otherwise(
            mapping["warehouse_type"]
        )
        return record(name=mapping["column_name"], type=data_type)

    def build_column_ddl(mapping: Column) -> Column:
        column_name = coalesce(mapping["column_name"], lit("unknown"))
        lakehouse_column = concat_ws(
            " ", in_backticks(column_name), mapping["lakehouse_type"]
        )
        warehouse_column = concat_ws(
            " ", in_brackets(column_name), mapping["warehouse_type"]
        )
        nullability = when(mapping["not_null"], "NOT NULL").when(~is_lakehouse, "NULL")
        return concat_ws(
            " ",
            when(is_lakehouse, lakehouse_column).otherwise(warehouse_column),
            nullability,
        )

    table_name = col("asset_name")
    mapped_columns = transform("source_columns", mapped_column)
    column_names = transform(
        "source_columns.name", lambda name: lower(coalesce(name, lit("unknown")))
    )
    columns_ddl = array_join(transform(mapped_columns, build_column_ddl), ",\n  ")
    partition_columns = nullif(
        array_join(transform("partition_by", in_backticks), ", "), lit("")
    )
    ddl = concat_ws(
        "\n",
        when(
            is_lakehouse,
            format_template(
                "CREATE TABLE IF NOT EXISTS {name} (", name=in_backticks(table_name)
            ),
        ),
        when(
            ~is_lakehouse,
            format_template("CREATE TABLE {name} (", name=in_brackets(table_name)),
        ),
        format_template("  {columns}\n)", columns=columns_ddl),
        when(is_lakehouse, "USING DELTA"),
        format_template("PARTITIONED BY ({names})", names=partition_columns),
    )
    flag_conditions = {
        "no_columns": array_size_or_zero("source_columns") == 0,
        "repeated_column": _has_duplicates(column_names),
    }
    return with_placement(datasets).withColumns(
        {
            "artifact": when(array_size_or_zero("source_columns") > 0, ddl),
            "target_table": col("target_path"),
            "target_columns": array_or_empty(
                transform(mapped_columns, build_target_column)
            ),
            "flags": all_matching_labels(flag_conditions),
            "failure": lit(None).cast("string"),
        }
    )


def dataset_placement(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Return each dataset's selected and recommended storage, with a reason based on source type and size."""
    source_type = lower("source_type")
    reason_conditions = {
        "relational": source_type.isin(*DATABASE_TYPES),
        "large": col("row_count") > LARGE_ROW_COUNT,
        "file": source_type.isin(*FILE_TYPES),
    }
    return with_placement(
        read_assets(spark, source_dir, projects).filter(has_type("dataset"))
    ).select(
        *ASSET_KEY,
        "storage",
        "target_path",
        "partition_by",
        when(reason_conditions["relational"], "warehouse")
        .otherwise("lakehouse")
        .alias("advised_storage"),
        first_matching_label(reason_conditions, otherwise="default").alias(
            "advice_reason"
        ),
    )


def dataset_type_mapping(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Return each source column's target types, and write datasets with no columns to `dataset_review_flags`."""
    datasets = read_assets(spark, source_dir, projects).filter(has_type("dataset"))
    flags_df = datasets.filter(array_size_or_zero("source_columns") == 0).select(
        *ASSET_KEY, lit("no_columns").alias("flag")
    )
    open_output_catalog(spark, output_dir).write("dataset_review_flags", flags_df)
    columns_df = datasets.select(
        *ASSET_KEY, posexplode("source_columns").alias("place", "entry")
    )
    mapped_df = columns_df.withColumn("mapped", mapped_column(col("entry")))
    return mapped_df.select(*ASSET_KEY, (col("place") + 1).alias("ordinal"), "mapped.*")


def target_table_definitions(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Return the target table DDL for each dataset. The DDL is null for datasets with no columns."""
    converted_df = convert_datasets(
        read_assets(spark, source_dir, projects).filter(has_type("dataset"))
    )
    return converted_df.select(
        *ASSET_KEY,
        "storage",
        col("artifact").alias("ddl"),
        col("flags").alias("review_flags"),
    )
