"""Save the results of automatic fixes to recipe code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from stockpot.functions.text import or_blank
from stockpot.migration.assets import ASSET_KEY, has_type, save_projects
from stockpot.runtime import materialize, run_concurrently
from stockpot.sources.catalog import Catalog


def has_code(asset_type: str) -> Column:
    """Return a predicate matching recipes of the given type with a non-empty payload."""
    return has_type(asset_type) & (or_blank("payload") != "")


def save_fixes(
    fixed_recipes: DataFrame, other_assets: DataFrame, catalog: Catalog
) -> DataFrame:
    """Write each recipe's `fixed_payload` to the registry and its `changes` to `fix_log`, then return the recipes."""
    fixed_recipes = materialize(fixed_recipes)
    updated_recipes = fixed_recipes.withColumn("payload", col("fixed_payload")).select(
        other_assets.columns
    )
    run_concurrently(
        catalog.spark,
        lambda: catalog.write(
            "fix_log", fixed_recipes.select(*ASSET_KEY, inline("changes"))
        ),
        lambda: save_projects(catalog, other_assets.union(updated_recipes)),
    )
    return fixed_recipes
