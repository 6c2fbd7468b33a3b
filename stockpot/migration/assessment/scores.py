"""Project scores from 0 to 100 in eight categories. All are aggregates, so any subset is computed in one pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from stockpot.functions.columns import (
    first_matching_label,
    array_size_or_zero,
    alias_columns,
)
from stockpot.functions.text import unicode_pattern
from stockpot.migration.assets import Projects, has_type, read_assets

CUSTOM_IMPORT = r"import\s+custom_"
BEGIN_END_BLOCK = r"(?s)\A(?>.*?(?:\bBEGIN\b)).*?(?:\bEND\b)"
OVER_200_LINES = r"\A(?:[^\n]*+\n){200}+"

# The penalty for each pattern, applied once per recipe regardless of the number of matches.
SQL_PENALTIES = {
    r"\bCONNECT\s+BY\b": 15,
    r"\bMERGE\s+INTO\b": 10,
    r"\bCURSOR\b": 20,
    BEGIN_END_BLOCK: 20,
    r"\bPIVOT\b": 5,
    r"\bUNPIVOT\b": 5,
    r"\bLATERAL\b": 10,
    r"\bFOR\s+XML\b": 10,
    r"\bXMLTABLE\b": 15,
    r"\bROWNUM\b": 5,
    r"\bCONNECT_BY_ROOT\b": 15,
    OVER_200_LINES: 10,
}
PYTHON_PENALTIES = {
    r"sdk\.Folder": 10,
    r"sdk\.api_client": 15,
    r"sdk\.(?:Model|saved_model)": 20,
    CUSTOM_IMPORT: 25,
    r"subprocess": 15,
}
# Connection types that the target platform supports fully, and those that need extra migration work.
SUPPORTED_CONNECTIONS = (
    "PostgreSQL",
    "Oracle",
    "SQLSERVER",
    "MySQL",
    "Azure",
    "Snowflake",
    "BigQuery",
)
PARTLY_SUPPORTED_CONNECTIONS = (
    "HDFS",
    "S3",
    "GCS",
    "MongoDB",
    "Elasticsearch",
    "Cassandra",
)
# The size thresholds above which a dataset is penalised.
LARGE_DATASET_ROWS = 10_000_000
LARGE_DATASET_BYTES = 2**30


def _penalty_if(penalty: int, condition: Column) -> Column:
    return when(condition, penalty).otherwise(0)


def _count(asset_type: str) -> Column:
    return count_if(has_type(asset_type))


def _sum_penalties(asset_type: str, penalty: Column) -> Column:
    return F.sum(when(has_type(asset_type), penalty).otherwise(0))


def _score_from_penalty(penalty: Column) -> Column:
    return greatest(100.0 - coalesce(penalty, lit(0)), lit(0.0))


def _code_penalty(penalties: Mapping[str, int], ignore_case: bool = False) -> Column:
    code = col("payload")
    return sum(
        _penalty_if(penalty, code.rlike(unicode_pattern(pattern, ignore_case)))
        for pattern, penalty in penalties.items()
    )


def sql_metrics() -> dict[str, Column]:
    """Return aggregate expressions that score a project's SQL recipes."""
    recipe_count = _count("recipe.sql")
    penalty = _sum_penalties(
        "recipe.sql", _code_penalty(SQL_PENALTIES, ignore_case=True)
    )
    return {
        "recipe_count": recipe_count,
        "total_penalty": penalty,
        "sql_complexity": _score_from_penalty(try_divide(penalty, recipe_count)),
    }


def python_metrics() -> dict[str, Column]:
    """Return aggregate expressions that score a project's use of the platform SDK and plugins."""
    recipe_count = _count("recipe.python")
    penalty = _sum_penalties("recipe.python", _code_penalty(PYTHON_PENALTIES))
    is_plugin = col("source_type").startswith("custom") | col("payload").rlike(
        unicode_pattern(CUSTOM_IMPORT)
    )
    return {
        "recipe_count": recipe_count,
        "python_sdk_usage": _score_from_penalty(try_divide(penalty, recipe_count)),
        "plugin_count": count_if(is_plugin),
        "custom_plugins": _score_from_penalty(20 * count_if(is_plugin)),
    }


def structure_metrics() -> dict[str, Column]:
    """Return aggregate expressions that score a project in the non-code categories."""
    source_type = col("source_type")
    dataset_count = _count("dataset")
    dependency_count = array_size_or_zero("dependencies")
    visual_penalty = _sum_penalties(
        "recipe.visual", _penalty_if(30, source_type.isin("split", "sample"))
    )
    size_penalty = _penalty_if(5, col("row_count") > LARGE_DATASET_ROWS) + _penalty_if(
        10, col("size_bytes") > LARGE_DATASET_BYTES
    )
    connection_penalty = first_matching_label(
        {
            0: source_type.isin(*SUPPORTED_CONNECTIONS),
            10: source_type.isin(*PARTLY_SUPPORTED_CONNECTIONS),
        },
        20,
    )
    self_reference_count = count_if(array_contains("dependencies", col("asset_id")))
    scenario_penalty = _penalty_if(10, array_size_or_zero("steps") > 10) + _penalty_if(
        15, array_contains("trigger_types", "custom")
    )
    return {
        "visual_recipes": _score_from_penalty(
            try_divide(visual_penalty, _count("recipe.visual"))
        ),
        "data_volume": _score_from_penalty(
            first_matching_label({30: dataset_count > 100, 15: dataset_count > 50}, 0)
            + _sum_penalties("dataset", size_penalty)
        ),
        "connections": _score_from_penalty(
            _sum_penalties("connection", connection_penalty)
        ),
        "dependencies": _score_from_penalty(
            _penalty_if(15, F.max(dependency_count) > 10)
            + _penalty_if(10, F.sum(dependency_count) > 100)
            + 25 * self_reference_count
        ),
        "scenarios": _score_from_penalty(_sum_penalties("scenario", scenario_penalty)),
    }


def sql_complexity_scores(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Score each project's SQL migration complexity from the mean penalty of its recipes."""
    return (
        read_assets(spark, source_dir, projects)
        .groupBy("project_key")
        .agg(*alias_columns(sql_metrics()))
    )


def python_plugin_scores(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Score how much each project's code depends on the source platform and on custom plugins."""
    return (
        read_assets(spark, source_dir, projects)
        .groupBy("project_key")
        .agg(*alias_columns(python_metrics()))
    )


def project_structure_scores(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Score each project's visual recipes, data volume, connections, dependencies and scenarios."""
    return (
        read_assets(spark, source_dir, projects)
        .groupBy("project_key")
        .agg(*alias_columns(structure_metrics()))
    )
