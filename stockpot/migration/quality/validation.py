"""Validate converted assets against their targets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from stockpot.functions.columns import (
    evaluate_once,
    first_matching_label,
    array_size_or_zero,
    lookup,
    array_or_empty,
    percentage,
    record,
)
from stockpot.functions.schemas import schema_differences
from stockpot.migration.assets import (
    ASSET_KEY,
    FAILED_STATES,
    FINISHED_STATES,
    RUNNING_STATES,
    Projects,
    in_state,
    utc_now,
    open_output_catalog,
    read_assets,
    save_projects,
)
from stockpot.runtime import run_concurrently
from stockpot.sources.datasets import Dataset

# Maps each finding type to its category and severity.
FINDINGS = {
    "missing_column": ("schema", "error"),
    "extra_column": ("schema", "warning"),
    "type_mismatch": ("schema", "warning"),
    "schema_matches": ("schema", "info"),
    "rows_match": ("completeness", "info"),
    "rows_differ": ("completeness", "error"),
    "no_target": ("completeness", "error"),
    "flagged": ("review_flag", "warning"),
}
# Maps each report column to the severity it counts.
OUTCOMES = {"passed": "info", "warnings": "warning", "failed": "error"}


def _build_finding(finding_type: str | Column, subject: Column | None = None) -> Column:
    classification = lookup(lit(finding_type), FINDINGS)
    return record(
        category=classification[0],
        finding=finding_type,
        severity=classification[1],
        subject=lit(subject).cast("string"),
    )


def _schema_findings() -> Column:
    def to_findings(differences: Column) -> Column:
        findings = transform(
            differences,
            lambda difference: _build_finding(
                difference["finding"], difference["name"]
            ),
        )
        return when(size(differences) > 0, findings).otherwise(
            array(_build_finding("schema_matches"))
        )

    return evaluate_once(
        schema_differences(col("source_columns"), col("target_columns")), to_findings
    )


def with_findings(assets: DataFrame) -> DataFrame:
    """Add `findings` and `asset_passed` for converted, deployed or validated assets. Both are null for other assets."""
    has_schemas = (array_size_or_zero("source_columns") > 0) & (
        array_size_or_zero("target_columns") > 0
    )
    row_counts_match = col("row_count") == col("target_row_count")
    completeness_findings = array(
        when(row_counts_match, _build_finding("rows_match")).when(
            ~row_counts_match, _build_finding("rows_differ")
        ),
        when(col("target_type").isNull(), _build_finding("no_target")),
    )
    findings = concat(
        array_or_empty(when(has_schemas, _schema_findings())),
        array_compact(completeness_findings),
        transform(
            array_or_empty("review_flags"), lambda flag: _build_finding("flagged", flag)
        ),
    )
    checked_assets = assets.withColumn(
        "findings", when(in_state(*FINISHED_STATES), findings)
    )
    return checked_assets.withColumn(
        "asset_passed", ~array_contains("findings.severity", "error")
    )


def migration_validation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Write and return all findings, and save the registry with each checked asset's validation result as its state."""
    assets = read_assets(spark, source_dir, projects)
    catalog = open_output_catalog(spark, output_dir)
    checked_assets = with_findings(assets)
    passed = col("asset_passed")
    state_updates = {
        "state": first_matching_label(
            {"validated": passed, "validation_failed": ~passed}, otherwise=col("state")
        ),
        "updated_at": when(passed.isNull(), col("updated_at")).otherwise(utc_now()),
    }
    run_concurrently(
        spark,
        lambda: catalog.write(
            "validation_findings",
            checked_assets.select(*ASSET_KEY, inline("findings"), "asset_passed"),
        ),
        lambda: save_projects(catalog, checked_assets.withColumns(state_updates)),
    )
    return catalog.read("validation_findings")


def validation_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Write a JSON report of each project's findings by category and severity, success rate and unfinished assets."""
    findings = with_findings(read_assets(spark, source_dir, projects)).select(
        "project_key",
        "state",
        "asset_passed",
        posexplode_outer("findings").alias("place", "found"),
    )

    def count_assets(condition: Column) -> Column:
        return count_if(condition & (coalesce("place", lit(0)) == 0))

    def summarize_category(category: str) -> Column:
        severity = when(col("found.category") == category, col("found.severity"))
        outcome_counts = (
            count_if(severity == level).alias(name) for name, level in OUTCOMES.items()
        )
        return struct(
            lit(category).alias("category"),
            count(severity).alias("findings"),
            *outcome_counts
        )

    categories = dict.fromkeys(category for category, _ in FINDINGS.values())
    validated_count = count_assets(in_state(*FINISHED_STATES))
    project_summary = findings.groupBy("project_key").agg(
        array(*map(summarize_category, categories)).alias("categories"),
        validated_count.alias("assets_validated"),
        count_assets(~col("asset_passed")).alias("assets_failed"),
        percentage(count_assets(col("asset_passed")), validated_count).alias(
            "success_rate"
        ),
        count_assets(in_state("discovered")).alias("not_processed"),
        count_assets(in_state(*FAILED_STATES)).alias("prior_failures"),
        count_assets(in_state(*RUNNING_STATES)).alias("stuck"),
    )
    report = project_summary.select(
        "project_key", inline("categories"), *project_summary.columns[2:]
    )
    report_dataset = Dataset(
        open_output_catalog(spark, output_dir).folder("validation_report"),
        report.schema,
        "json",
    )
    report_dataset.write(report)
    return report_dataset.read(spark)
