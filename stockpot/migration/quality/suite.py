"""Cross-checks, fidelity scoring, and the QA suite that runs all checks on every project."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    when,
)

from stockpot.functions.columns import all_matching_labels, array_size_or_zero, record
from stockpot.functions.text import or_blank
from stockpot.migration.assets import (
    ASSET_KEY,
    RECIPE_TYPES,
    Projects,
    has_type,
    in_state,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.quality.governance import find_pii_columns
from stockpot.migration.registry.status import dangling_dependencies
from stockpot.operators.joins import with_group_aggregates
from stockpot.operators.sets import union_all

FINDING_STAGES = ("validate", "governance", "compare")
FIDELITY_THRESHOLD = 80


def _should_have_target() -> Column:
    return in_state("converted", "validated")


def _is_missing_target() -> Column:
    return _should_have_target() & col("target_type").isNull()


def fidelity() -> Column:
    """Return an asset's migration fidelity score, from 0 to 100."""
    penalty = (
        when(in_state("failed"), 50).otherwise(0)
        + least(10 * array_size_or_zero("errors"), lit(30))
        + least(10 * array_size_or_zero("review_flags"), lit(20))
        + when(_is_missing_target(), 20).otherwise(0)
    )
    return greatest(100 - penalty, lit(0))


def cross_findings(assets: DataFrame) -> DataFrame:
    """Find dangling dependencies, with their `missing_id`, and converted assets that lack target metadata."""
    lacks_target_schema = (array_size_or_zero("target_columns") == 0) & (
        or_blank("target_table") == ""
    )
    target_findings = all_matching_labels(
        {
            "recipe_without_target": has_type(*RECIPE_TYPES) & _is_missing_target(),
            "dataset_without_schema": has_type("dataset")
            & (_is_missing_target() | (_should_have_target() & lacks_target_schema)),
        }
    )
    dependency_findings = dangling_dependencies(assets).withColumn(
        "finding", lit("dangling_dependency")
    )
    return union_all(
        [
            assets.select(*ASSET_KEY, explode(target_findings).alias("finding")),
            dependency_findings,
        ]
    )


def suite_findings(assets: DataFrame) -> DataFrame:
    """Return every `finding` from the `FINDING_STAGES`, with its `stage` and optional `subject`."""
    validation_findings = all_matching_labels(
        {
            "failed": in_state("failed"),
            "has_errors": array_size_or_zero("errors") > 0,
            "has_review_flags": array_size_or_zero("review_flags") > 0,
            "no_target": _is_missing_target(),
        }
    )
    pii_columns = find_pii_columns(assets).dropna(subset="strict_label")
    stage_findings = [
        assets.select(*ASSET_KEY, explode(validation_findings).alias("finding")),
        pii_columns.select(
            *ASSET_KEY,
            lit("personal_data").alias("finding"),
            col("column_name").alias("subject"),
        ),
        cross_findings(assets).withColumnRenamed("missing_id", "subject"),
    ]
    return union_all(
        df.withColumn("stage", lit(stage))
        for stage, df in zip(FINDING_STAGES, stage_findings)
    )


def cross_checks(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Run the cross-checks on all assets; see `cross_findings`."""
    return cross_findings(read_assets(spark, source_dir, projects))


def fidelity_scores(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Return each asset's `fidelity` score and its project's mean score."""
    scores = read_assets(spark, source_dir, projects).select(
        *ASSET_KEY, fidelity().alias("score")
    )
    return with_group_aggregates(scores, ["project_key"], project_score=avg("score"))


def qa_suite(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Write all findings and return each project's status for every stage and for fidelity. Does not fail fast."""

    def build_stage_result(
        name: str, passed: Column, finding_count: Column, score: Column | None = None
    ) -> Column:
        status = when(passed, "passed").otherwise("warning")
        return record(stage=name, status=status, findings=finding_count, fidelity=score)

    assets = read_assets(spark, source_dir, projects)
    findings = open_output_catalog(spark, output_dir).store(
        "qa_findings", suite_findings(assets)
    )
    findings_and_scores = union_all(
        [
            findings.select("project_key", "stage"),
            assets.select("project_key", fidelity().alias("score")),
        ]
    )
    totals = findings_and_scores.groupBy("project_key").agg(
        *(count_if(col("stage") == name).alias(name) for name in FINDING_STAGES),
        count("stage").alias("total_findings"),
        avg("score").alias("fidelity"),
    )
    stage_results = [
        build_stage_result(name, col(name) == 0, col(name)) for name in FINDING_STAGES
    ]
    stage_results.append(
        build_stage_result(
            "report", col("fidelity") >= FIDELITY_THRESHOLD, lit(0), col("fidelity")
        )
    )
    return totals.select("project_key", inline(array(*stage_results)), "total_findings")
