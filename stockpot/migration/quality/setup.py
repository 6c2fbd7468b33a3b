"""Check that converted connections and tables can be set up on the target, and report the remaining steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_size, col, from_json, size, when

from stockpot.functions.columns import (
    all_matching_labels,
    first_matching_label,
    array_size_or_zero,
)
from stockpot.migration.assets import (
    ASSET_KEY,
    FINISHED_STATES,
    Projects,
    has_type,
    in_state,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.conversion.connections import (
    SETUP_SCHEMA,
    connection_setup,
    convert_connections,
)
from stockpot.migration.conversion.datasets import convert_datasets, is_valid_table_ddl
from stockpot.operators.sets import union_all


def _parse_connection_setup() -> Column:
    return from_json("artifact", SETUP_SCHEMA)


def check_setup(assets: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Validate the stored `artifact` of each connection and dataset. Missing or malformed artifacts are errors.

    Returns each asset's `findings` and their `severity`. Connections also include their `route`, number of
    `manual_steps` and `required_secrets`.
    """
    is_connection = has_type("connection")
    has_target = col("target_type").isNotNull()
    setup = when(
        is_connection,
        when(has_target, _parse_connection_setup()).otherwise(connection_setup()),
    )
    num_source_cols = array_size_or_zero("source_columns")
    checks = {
        "no_route": is_connection & col("setup.route").isNull(),
        "manual_steps": col("setup.route").isNotNull(),
        "invalid_definition": ~is_connection & ~is_valid_table_ddl(col("artifact")),
        "column_count": ~is_connection
        & (num_source_cols > 0)
        & (num_source_cols != array_size("target_columns")),
    }
    findings = all_matching_labels(
        {
            "not_found": ~has_target,
            **{name: has_target & condition for name, condition in checks.items()},
        }
    )
    severities = {
        "info": size("findings") == 0,
        "warning": array_contains("findings", "manual_steps"),
    }
    return (
        assets.join(artifacts.select(*ASSET_KEY, "artifact"), ASSET_KEY, "left")
        .withColumn("setup", setup)
        .withColumn("findings", findings)
        .select(
            *ASSET_KEY,
            "setup.route",
            array_size("setup.manual_steps").alias("manual_steps"),
            "setup.required_secrets",
            "findings",
            first_matching_label(severities, otherwise="error").alias("severity"),
        )
    )


def target_setup_validation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Write the connection mappings and table DDL of finished assets, validate them as stored, and write the findings.

    No connection is opened.
    """
    catalog = open_output_catalog(spark, output_dir)
    converters = {"connection": convert_connections, "dataset": convert_datasets}
    assets = read_assets(spark, source_dir, projects).filter(
        has_type(*converters) & in_state(*FINISHED_STATES)
    )
    assets_with_target = assets.filter(col("target_type").isNotNull())
    converted_dfs = (
        convert(assets_with_target.filter(has_type(asset_type)))
        for asset_type, convert in converters.items()
    )
    artifact_dfs = (df.select(*ASSET_KEY, "artifact") for df in converted_dfs)
    return catalog.store(
        "setup_findings",
        check_setup(assets, catalog.store("setup_artifacts", union_all(artifact_dfs))),
    )
