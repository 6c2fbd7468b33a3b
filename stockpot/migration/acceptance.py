"""An end-to-end migration and its acceptance checks. Each step reads the previous step's persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, when

from stockpot.functions.columns import alias_columns, array_or_empty
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.quality.equivalence import equivalence_suite
from stockpot.migration.quality.suite import qa_suite
from stockpot.migration.quality.validation import (
    migration_validation,
    validation_report,
)
from stockpot.migration.runner import project_migration
from stockpot.runtime import run_concurrently


def migrate_validate_qa(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    workspace: str | None = None,
    target_dialect: str = "tsql",
) -> DataFrame:
    """Run the migration, validation, QA suite and equivalence test, and return each asset's final status.

    Writes the outputs of those jobs, plus the validation report, `qa_summary` and `equivalence`.
    """
    catalog = open_output_catalog(spark, output_dir)
    output_root = catalog.root
    project_migration(
        spark,
        source_dir,
        output_root,
        projects,
        workspace=workspace,
        target_dialect=target_dialect,
    )
    findings = migration_validation(spark, output_root, output_root, projects)
    run_concurrently(
        spark,
        lambda: catalog.write(
            "qa_summary", qa_suite(spark, output_root, output_root, projects)
        ),
        lambda: catalog.write(
            "equivalence", equivalence_suite(spark, output_root, projects)
        ),
        lambda: validation_report(spark, output_root, output_root, projects),
    )
    schema_findings = findings.filter(col("category") == "schema").groupBy(ASSET_KEY)
    cross_finding_counts = (
        catalog.read("qa_findings")
        .filter(col("stage") == "compare")
        .groupBy(ASSET_KEY)
        .count()
    )
    result_columns = {
        "schema_findings": when(has_type("dataset"), array_or_empty("found")),
        "equivalence": col("status"),
        "cross_findings": coalesce("count", lit(0)),
    }
    return (
        read_assets(spark, output_root, projects)
        .join(
            schema_findings.agg(sort_array(collect_list("finding")).alias("found")),
            ASSET_KEY,
            "left",
        )
        .join(catalog.read("equivalence"), ASSET_KEY, "left")
        .join(cross_finding_counts, ASSET_KEY, "left")
        .select(
            *ASSET_KEY,
            "state",
            "script_dialect",
            "target_table",
            "target_columns",
            *alias_columns(result_columns)
        )
    )
