"""Translate SQL recipes to the target dialect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from stockpot.dialects.translation import translate
from stockpot.functions.columns import all_matching_labels
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.conversion.sql_scan import DIALECTS, with_dialect


def convert_sql_recipes(recipes: DataFrame, target_dialect: str = "tsql") -> DataFrame:
    """Translate SQL recipes to `target_dialect` ('tsql' or 'spark'), returning each script in the `artifact` column."""
    has_code = col("payload").rlike(r"(?U)\S").eqNullSafe(True)
    scripts = with_dialect(recipes).withColumn(
        "artifact", when(has_code, col("payload"))
    )
    review_flags = all_matching_labels(
        {"unknown_dialect": has_code & ~col("source_dialect").isin(*DIALECTS.values())}
    )
    return translate(scripts, "artifact", target_dialect).withColumns(
        {
            "flags": concat(review_flags, "leftovers"),
            "failure": when(~has_code, "no_code"),
        }
    )


def sql_recipe_translation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    target_dialect: str = "tsql",
) -> DataFrame:
    """Save each SQL recipe's translated `script` and review flags. Recipes without code are recorded as failures."""
    recipes = read_assets(spark, source_dir, projects).filter(has_type("recipe.sql"))
    scripts = convert_sql_recipes(recipes, target_dialect).select(
        *ASSET_KEY,
        "source_dialect",
        lit(target_dialect).alias("target_dialect"),
        col("artifact").alias("script"),
        col("flags").alias("review_flags"),
        "failure",
    )
    return open_output_catalog(spark, output_dir).store("sql_scripts", scripts)
