"""Overall readiness grade, risks and recommended migration strategy for each project."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count

from stockpot.functions.columns import first_matching_label, lookup
from stockpot.migration.assessment.scores import (
    python_metrics,
    sql_metrics,
    structure_metrics,
)
from stockpot.migration.assets import Projects, open_output_catalog, read_assets


class MigrationRecommendation(NamedTuple):
    """The recommended strategy, asset batch size and parallelism for migrating a project."""

    strategy: str
    batch_size: int
    parallelism: int


# The weight of each category in the overall score.
CATEGORY_WEIGHTS = {
    "sql_complexity": 0.25,
    "python_sdk_usage": 0.20,
    "visual_recipes": 0.10,
    "data_volume": 0.10,
    "connections": 0.10,
    "dependencies": 0.10,
    "custom_plugins": 0.10,
    "scenarios": 0.05,
}
# The minimum score for each grade except F, and the category score below which each risk level applies.
GRADE_THRESHOLDS = {"A": 90, "B": 75, "C": 60, "D": 40}
RISK_THRESHOLDS = {"critical": 40, "high": 60, "medium": 75}
# The migration recommendation for each grade.
RECOMMENDATIONS_BY_GRADE = {
    "A": MigrationRecommendation("full_auto", 20, 4),
    "B": MigrationRecommendation("full_auto", 20, 4),
    "C": MigrationRecommendation("guided", 10, 2),
    "D": MigrationRecommendation("hybrid", 5, 1),
    "F": MigrationRecommendation("manual_review", 3, 1),
}


def _round_score(score_column: str) -> Column:
    """Round a score so that floating-point error cannot push it across a threshold."""
    return F.round(score_column, 6)


def _risk_label(category: str) -> Column:
    score = _round_score(category)
    return first_matching_label(
        {
            f"{category}:{level}": score < threshold
            for level, threshold in RISK_THRESHOLDS.items()
        }
    )


def assess(assets_df: DataFrame) -> DataFrame:
    """Return one row per project with its category scores, overall score, grade, risks and recommendation."""
    metrics = sql_metrics() | python_metrics() | structure_metrics()
    scores_df = assets_df.groupBy("project_key").agg(
        count("*").alias("total_assets"),
        *(metrics[category].alias(category) for category in CATEGORY_WEIGHTS),
    )
    grade_conditions = {
        grade: _round_score("overall_score") >= threshold
        for grade, threshold in GRADE_THRESHOLDS.items()
    }
    recommendation_columns = {
        field: lookup(
            col("grade"),
            {
                grade: getattr(recommendation, field)
                for grade, recommendation in RECOMMENDATIONS_BY_GRADE.items()
            },
        )
        for field in MigrationRecommendation._fields
    }
    return (
        scores_df.withColumn(
            "overall_score",
            sum(
                col(category) * weight for category, weight in CATEGORY_WEIGHTS.items()
            ),
        )
        .withColumn("grade", first_matching_label(grade_conditions, otherwise="F"))
        .withColumn(
            "risks", array_compact(array(*map(_risk_label, sorted(CATEGORY_WEIGHTS))))
        )
        .withColumns(recommendation_columns)
    )


def readiness_assessment(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Write each project's full assessment, and return it without the category scores."""
    assessment_df = assess(read_assets(spark, source_dir, projects))
    return (
        open_output_catalog(spark, output_dir)
        .store("readiness_assessment", assessment_df)
        .drop(*CATEGORY_WEIGHTS)
    )
