"""Detect and rewrite calls to the source platform's `sdk` module in Python recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, size, struct, when

from stockpot.functions.text import (
    count_matches,
    find_all,
    literal_pattern,
    unicode_pattern,
)
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.conversion.fixes import has_code, save_fixes
from stockpot.operators.rewriting import RewriteRule, rewrite_with_log

# Substrings to count in each recipe, grouped by category. A space matches any run of whitespace.
MARKERS = {
    "platform": (
        "sdk.Dataset(",
        "sdk.Folder(",
        "sdk.get_custom_variables(",
        "sdk.SQLExecutor2(",
        "sdk.Model(",
        "sdk.api_client(",
        "sdk.customrecipe.",
        "sdk.default_project_key(",
    ),
    "frame": (
        "pd.read_csv(",
        "pd.read_parquet(",
        "pd.read_json(",
        "pd.merge(",
        ".to_csv(",
        ".to_parquet(",
        ".groupby(",
        ".drop_duplicates(",
        "import pandas",
    ),
    "review": (
        "sdk.api_client",
        "sdk.customrecipe",
        "sdk.Model",
        "rpy2",
        "sklearn",
        "tensorflow",
        "torch",
    ),
}

FILES_ROOT = "/lakehouse/default/Files"
SPARK_IMPORTS = "from pyspark.sql import SparkSession, functions as F"
OPEN_SESSION = "spark = SparkSession.builder.getOrCreate()"

# Patterns for dataset and folder references (group 1 captures the name), and the equivalent Delta table read.
DATASET = r"""sdk\.Dataset\(\s*["'](\w+)["']\s*\)"""
FOLDER_PATTERN = r"""sdk\.Folder\(\s*["'](\w+)["']\s*\)"""
READ_TABLE = 'spark.read.format("delta").load("Tables/$1")'

_IMPORT_RULE = RewriteRule(
    "imports",
    unicode_pattern(r"(?md)^([^\S\n]*)import[^\S\n]+sdk(?=[^\S\n]*$)"),
    f"$1{SPARK_IMPORTS}",
)
DATASET_READ_RULE = RewriteRule(
    "dataset_read", unicode_pattern(rf"{DATASET}\.get_dataframe\(\)"), READ_TABLE
)
DATASET_WRITE_RULE = RewriteRule(
    "dataset_write",
    unicode_pattern(rf"{DATASET}\.write_dataframe\(\s*(\w+)\s*\)"),
    '$2.write.format("delta").mode("overwrite").save("Tables/$1")',
)
FOLDER_PATH_RULE = RewriteRule(
    "folder_path",
    unicode_pattern(rf"{FOLDER_PATTERN}\.get_path\(\)"),
    f'"{FILES_ROOT}/$1"',
)
_SESSION_RULE = RewriteRule(
    "session", r"\A", f"{SPARK_IMPORTS}; {OPEN_SESSION}\n", only_if="session_added"
)


def python_api_usage(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Count occurrences of each of the `MARKERS` per Python recipe, including those in strings and comments."""
    code = col("payload")
    marker_counts = []
    for group, markers in MARKERS.items():
        for marker in markers:
            tokens = marker.split()
            match_count = count_matches(
                code, r"(?U:\s+)".join(map(literal_pattern, tokens))
            )
            marker_counts.append(
                struct(
                    lit(marker),
                    lit(group),
                    when(code.contains(tokens[-1]), match_count),
                )
            )
    usage = array(*marker_counts).cast(
        "array<struct<marker: string, marker_group: string, hits: int>>"
    )
    recipes = read_assets(spark, source_dir, projects).where(has_code("recipe.python"))
    return recipes.select(*ASSET_KEY, inline(usage)).where(col("hits") > 0)


def fix_python(recipes: DataFrame) -> DataFrame:
    """Add each recipe's `fixed_payload`, its `changes` log, and columns describing its reads, writes and imports."""
    code = col("payload")
    annotated = recipes.withColumns(
        {
            "imports_fixed": count_matches(code, _IMPORT_RULE.pattern),
            "tables_read": find_all(code, DATASET_READ_RULE.pattern, 1),
            "tables_written": find_all(code, DATASET_WRITE_RULE.pattern, 1),
            "folders": find_all(code, FOLDER_PATH_RULE.pattern, 1),
        }
    ).withColumn(
        "session_added", (size("tables_read") > 0) & (col("imports_fixed") == 0)
    )
    return rewrite_with_log(
        annotated,
        "payload",
        "fixed_payload",
        [
            _IMPORT_RULE,
            DATASET_READ_RULE,
            DATASET_WRITE_RULE,
            FOLDER_PATH_RULE,
            _SESSION_RULE,
        ],
    )


def python_auto_fix(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Rewrite Python recipes' imports, dataset I/O and folder paths for the target; save the registry and change log."""
    assets = read_assets(spark, source_dir, projects)
    is_python_recipe = has_code("recipe.python")
    stored = save_fixes(
        fix_python(assets.where(is_python_recipe)),
        assets.where(~is_python_recipe),
        open_output_catalog(spark, output_dir),
    )
    return stored.select(
        *ASSET_KEY,
        "imports_fixed",
        "tables_read",
        "tables_written",
        "folders",
        "session_added",
        "fixed_payload",
    )
