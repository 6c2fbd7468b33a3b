"""Check whether migrated datasets are equivalent to their sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    transform,
    upper,
    when,
)

from stockpot.functions.columns import (
    first_matching_label,
    array_size_or_zero,
    lookup,
    percentage,
)
from stockpot.functions.schemas import align_columns
from stockpot.migration.assets import ASSET_KEY, Projects, has_type, read_assets
from stockpot.operators.joins import with_group_aggregates
from stockpot.runtime import materialize

# Compatible target types for each source type, in addition to the source type itself.
COMPATIBLE_TYPES = {
    "NUMBER": ["DECIMAL", "INT", "BIGINT", "FLOAT", "NUMERIC"],
    "VARCHAR2": ["NVARCHAR", "VARCHAR", "NVARCHAR(MAX)"],
    "CLOB": ["TEXT", "NVARCHAR(MAX)"],
    "DATE": ["DATETIME2", "DATETIME"],
    "TIMESTAMP": ["DATETIME2", "DATETIMEOFFSET"],
    "INTEGER": ["INT", "BIGINT"],
    "TEXT": ["VARCHAR(MAX)", "NVARCHAR(MAX)"],
    "BOOLEAN": ["BIT"],
    "SERIAL": ["INT", "INT IDENTITY(1,1)"],
    "BIGSERIAL": ["BIGINT", "BIGINT IDENTITY(1,1)"],
    "BYTEA": ["VARBINARY", "VARBINARY(MAX)"],
    "UUID": ["UNIQUEIDENTIFIER", "NVARCHAR(36)"],
    "JSON": ["NVARCHAR(MAX)"],
    "JSONB": ["NVARCHAR(MAX)"],
}


def types_compatible(source_type: Column, target_type: Column) -> Column:
    """Return whether the target type is compatible with the source type. Null types are treated as UNKNOWN."""
    source, target = (
        upper(coalesce(type_name, lit("UNKNOWN")))
        for type_name in (source_type, target_type)
    )
    return (source == target) | array_contains(
        lookup(source, COMPATIBLE_TYPES, otherwise=[]), target
    )


def equivalence_suite(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Classify each dataset's target as 'equivalent', 'different' or 'untestable', and add the project pass rate."""

    def count_columns(outcome: str) -> Column:
        return array_size(F.filter("outcomes", lambda x: x == outcome))

    def compare_columns(pair: Column) -> Column:
        source = pair["old"]
        target = pair["new"]
        is_mismatch = ~types_compatible(source["type"], target["type"])
        return first_matching_label(
            {
                "missing": target.isNull(),
                "extra": source.isNull(),
                "mismatched": is_mismatch,
            }
        )

    is_testable = col("target_type").isNotNull() & (
        array_size_or_zero("source_columns") + array_size_or_zero("target_columns") > 0
    )
    outcomes = transform(
        align_columns(col("source_columns"), col("target_columns")), compare_columns
    )
    counts = {
        "missing_columns": count_columns("missing"),
        "extra_columns": count_columns("extra"),
        "type_mismatches": count_columns("mismatched"),
    }
    is_different = expr(
        "missing_columns + type_mismatches > 0 OR row_count <> target_row_count"
    )
    status = first_matching_label(
        {"untestable": ~is_testable, "different": is_different}, otherwise="equivalent"
    )
    datasets = read_assets(spark, source_dir, projects).filter(has_type("dataset"))
    with_counts = datasets.withColumn(
        "outcomes", when(is_testable, outcomes)
    ).withColumns(counts)
    results = materialize(
        with_counts.select(*ASSET_KEY, status.alias("status"), *counts)
    )
    pass_rate = percentage(count_if(col("status") == "equivalent"), count("*"))
    return with_group_aggregates(results, ["project_key"], pass_rate=pass_rate)
