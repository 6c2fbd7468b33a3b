"""The employee reporting hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stockpot.functions.columns import lookup
from stockpot.functions.dialect import concat_oracle
from stockpot.operators.hierarchy import flatten_hierarchy
from stockpot.plans.recipes import RecipeContext, Recipe
from stockpot.shop.sources import open_catalog

# Job title by hierarchy depth. Deeper levels default to 'Staff'.
TITLES = {1: "CEO", 2: "VP", 3: "Director", 4: "Manager"}


def _build_org_hierarchy(context: RecipeContext) -> DataFrame:
    hierarchy = flatten_hierarchy(
        context.read("hr_employees"),
        key="employee_id",
        parent="manager_id",
        label="last_name",
    )
    return hierarchy.select(
        "employee_id",
        concat_oracle(col("first_name"), lit(" "), col("last_name")).alias(
            "employee_name"
        ),
        "manager_id",
        "depth",
        col("path").alias("hierarchy_path"),
        col("root_label").alias("top_manager"),
        "is_leaf",
        lookup(col("depth"), TITLES, otherwise="Staff").alias("title_level"),
        coalesce("department_name", lit("Unassigned")).alias("department"),
        "row_order",
    )


HIERARCHY_RECIPE = Recipe(
    "compute_org_hierarchy",
    ("hr_employees",),
    ("org_hierarchy_flat",),
    _build_org_hierarchy,
)


def org_hierarchy_flat(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every employee reachable from a root manager, with their hierarchy depth, path and traversal order."""
    return HIERARCHY_RECIPE.build(open_catalog(spark, source_dir, output_dir))
