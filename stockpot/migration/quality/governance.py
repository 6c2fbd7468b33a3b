"""Check naming conventions, assign endorsements and detect likely PII columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lower, posexplode

from stockpot.audit.personal_data import (
    is_pii_name_candidate,
    classify_column_name,
    classify_column_name_strict,
)
from stockpot.functions.columns import (
    all_matching_labels,
    first_matching_label,
    array_size_or_zero,
)
from stockpot.migration.assets import ASSET_KEY, Projects, has_type, read_assets
from stockpot.operators.joins import with_group_aggregates


def find_pii_columns(assets: DataFrame) -> DataFrame:
    """Return dataset columns whose names suggest PII, with the PII category in `label` and `strict_label`."""
    name = col("column_name")
    column_names = assets.filter(has_type("dataset")).select(
        *ASSET_KEY, posexplode("source_columns.name").alias("ordinal", "column_name")
    )
    classified_columns = column_names.filter(is_pii_name_candidate(name)).withColumns(
        {
            "ordinal": col("ordinal") + 1,
            "label": classify_column_name(name),
            "strict_label": classify_column_name_strict(name),
        }
    )
    return classified_columns.dropna(how="all", subset=["label", "strict_label"])


def pii_column_names(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Return the likely PII columns of all datasets; see `find_pii_columns`."""
    return find_pii_columns(read_assets(spark, source_dir, projects))


def asset_governance(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Return each asset's naming violations and endorsement, with the asset count per project and endorsement."""
    name = col("asset_name")
    violations = all_matching_labels(
        {
            "spaces": name.contains(" "),
            "mixed_case": (name != lower(name)) & ~name.contains("_"),
            "special_characters": name.rlike("[^A-Za-z0-9_.-]"),
        }
    )
    endorsement = first_matching_label(
        {
            "warning": array_size_or_zero("errors") > 0,
            "promoted": array_size_or_zero("review_flags") > 0,
            "certified": col("target_type").isNotNull(),
        },
        otherwise="unendorsed",
    )
    classified_assets = read_assets(spark, source_dir, projects).select(
        *ASSET_KEY,
        violations.alias("naming_violations"),
        endorsement.alias("endorsement")
    )
    return with_group_aggregates(
        classified_assets, ["project_key", "endorsement"], endorsement_count=count("*")
    )
