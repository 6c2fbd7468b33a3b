"""Convert Python recipes to PySpark notebooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    when,
)

from stockpot.functions.columns import all_matching_labels, constant, array_or_empty
from stockpot.functions.json import json_quoted
from stockpot.functions.text import format_template, unicode_pattern
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.conversion import python_code
from stockpot.migration.conversion.python_code import (
    FILES_ROOT,
    FOLDER_PATTERN,
    READ_TABLE,
)
from stockpot.operators.rewriting import RewriteRule, rewrite_with_log

_STRING_LITERAL_PATTERN = r"""("[^"\n]*"|'[^'\n]*')"""
# Unlike the quick fixes, conversion also matches dataset names containing spaces, dots or hyphens.
_DATASET_PATTERN = r"""sdk\.Dataset\(\s*["']([^"'\\\n]+)["']\s*\)"""
_SDK_IMPORT_PATTERN = r"import[ \t]+sdk[ \t]*|from[ \t]+sdk\b[^(\\;\r\n]*"
_PANDAS_MERGE_PATTERN = rf"\bpd\.merge\(\s*(\w+)\s*,\s*(\w+)\s*,\s*(on\s*=\s*{_STRING_LITERAL_PATTERN}(?:\s*,\s*how\s*=\s*{_STRING_LITERAL_PATTERN})?)\s*\)"

# Rewrite rules for source platform SDK and pandas calls: rule name -> (pattern, PySpark replacement).
PLATFORM_CALLS = {
    "read": (rf"{_DATASET_PATTERN}\.get_dataframe\(\)", READ_TABLE),
    "read_columns": (
        rf"{_DATASET_PATTERN}\.get_dataframe\(\s*columns\s*=\s*(\[[^\]]*\])\s*\)",
        f"{READ_TABLE}.select($2)",
    ),
    "read_chunks": (
        rf"{_DATASET_PATTERN}\.iter_dataframes\((?:chunksize\s*=\s*\d+)?\)",
        f"[{READ_TABLE}]",
    ),
    "read_schema": (
        rf"{_DATASET_PATTERN}\.(?:read_schema|get_metadata)\(\)",
        f"{READ_TABLE}.schema",
    ),
    "write": (
        rf"{_DATASET_PATTERN}\.write_dataframe\(\s*(\w+)\s*\)",
        python_code.DATASET_WRITE_RULE.replacement,
    ),
    "folder_path": (rf"{FOLDER_PATTERN}\.get_path\(\)", f'"{FILES_ROOT}/$1"'),
    "folder_list": (
        rf"{FOLDER_PATTERN}\.list_paths_in_partition\(\)",
        f'os.listdir("{FILES_ROOT}/$1")',
    ),
    "download": (
        rf"{FOLDER_PATTERN}\.get_download_stream\(\s*{_STRING_LITERAL_PATTERN}\s*\)",
        f'open("{FILES_ROOT}/$1/" + $2, "rb")',
    ),
    "upload": (
        rf"{FOLDER_PATTERN}\.upload_stream\(\s*{_STRING_LITERAL_PATTERN}\s*,\s*(\w+)\s*\)",
        f'pathlib.Path("{FILES_ROOT}/$1/" + $2).write_bytes($3.read())',
    ),
    "variables": (r"\bsdk\.get_custom_variables\(\)", "PROJECT_VARIABLES"),
    "project_key": (r"\bsdk\.default_project_key\(\)", "PROJECT_KEY"),
    "sql_executor": (r"\bsdk\.SQLExecutor2\([^()]*\)", "spark"),
    "sql_query": (r"\.query_to_df\(", ".sql("),
    "import_among_others": (r"\bimport[ \t]+sdk[ \t]*,[ \t]*", "import "),
    "import": (rf"(?m)(?:\A[ \t]+|^)({_SDK_IMPORT_PATTERN})$", "# $1"),
    "import_in_block": (rf"(?m)^([ \t]+)({_SDK_IMPORT_PATTERN})$", "$1pass  # $2"),
}
PANDAS_CALLS = {
    "pandas_read_csv": (
        rf"\bpd\.read_csv\(\s*{_STRING_LITERAL_PATTERN}\s*\)",
        "spark.read.csv($1, header=True, inferSchema=True)",
    ),
    "pandas_read": (
        rf"\bpd\.read_(parquet|json)\(\s*{_STRING_LITERAL_PATTERN}\s*\)",
        "spark.read.$1($2)",
    ),
    "pandas_to_csv": (
        rf"\.to_csv\(\s*{_STRING_LITERAL_PATTERN}\s*(?:,\s*index\s*=\s*False\s*)?\)",
        '.write.csv($1, mode="overwrite", header=True)',
    ),
    "pandas_to_parquet": (
        rf"\.to_parquet\(\s*{_STRING_LITERAL_PATTERN}\s*\)",
        '.write.parquet($1, mode="overwrite")',
    ),
    "pandas_merge": (_PANDAS_MERGE_PATTERN, "$1.join($2, $3)"),
    "pandas_groupby": (r"\.groupby\(", ".groupBy("),
    "pandas_drop_duplicates": (r"\.drop_duplicates\(\)", ".dropDuplicates()"),
    "pandas_rename": (
        r"\.rename\(\s*columns\s*=\s*(\{[^}]*\})\s*\)",
        ".withColumnsRenamed($1)",
    ),
}
# Detect pandas-only usage: column assignment and the following attributes.
_PANDAS_ATTRIBUTES = """
    apply assign astype at copy dt empty groupby iat iloc isna isnull iterrows itertuples loc map melt merge notna
    notnull nunique pivot_table query rank rename reset_index rolling set_index shape sort_values str to_dict unique
    value_counts
"""
_PANDAS_USAGE_PATTERN = rf"(?m)^[^#\n]*?(?:\bpd\.|\]\s*[-+*/]?=(?!=)|\.(?:{'|'.join(_PANDAS_ATTRIBUTES.split())})\b)"

_RULES = [
    RewriteRule(name, unicode_pattern(pattern), replacement)
    for name, (pattern, replacement) in (PLATFORM_CALLS | PANDAS_CALLS).items()
]
_SETUP_CODE = f"""import json
import os
import pathlib

{python_code.SPARK_IMPORTS}

{python_code.OPEN_SESSION}
PROJECT_KEY = {{project}}
PROJECT_VARIABLES = json.loads(spark.conf.get("spark.project.variables", "{{}}"))"""


def _build_notebook(code: Column, flags: Column) -> Column:
    """Build Jupyter notebook JSON with cells for the recipe description, session setup and converted code."""

    def format_list(label: str, entries: Column | str) -> Column:
        return format_template(
            f"**{label}:** {{entries}}",
            entries=nullif(array_join(entries, ", "), lit("")),
        )

    def build_cell(cell_type: str, source: Column) -> Column:
        output_fields = (
            ', "execution_count": null, "outputs": []' if cell_type == "code" else ""
        )
        template = f'{{"cell_type": "{cell_type}", "metadata": {{}}, "source": {{source}}{output_fields}}}'
        return format_template(template, source=json_quoted(source))

    title = format_template(
        "# {recipe} ({project})", recipe=col("asset_name"), project=col("project_key")
    )
    summary_lines = [
        format_list("Reads", "inputs"),
        format_list("Writes", "outputs"),
        format_list("To review", flags),
    ]
    setup = format_template(_SETUP_CODE, project=json_quoted(col("project_key")))
    return format_template(
        '{"nbformat": 4, "nbformat_minor": 4, "cells": [{description}, {setup}, {code}], "metadata": '
        '{"kernelspec": {"name": "python3", "display_name": "PySpark", "language": "python"}}}',
        description=build_cell("markdown", concat_ws("\n\n", title, *summary_lines)),
        setup=build_cell("code", setup),
        code=build_cell("code", code),
    )


def convert_python_recipes(recipes: DataFrame) -> DataFrame:
    """Convert Python recipes to notebook artifacts and add a `replacements` count.

    Review flags cover rewritten pandas calls (Spark semantics differ slightly), libraries and platform calls that
    need manual migration, leftover pandas code where reads now return Spark DataFrames, and recipes written in R.
    """
    source_code = col("_source")
    converted_code = col("_code")
    source_df = recipes.withColumn("_source", nullif("payload", lit("")))
    rewritten_df = rewrite_with_log(source_df, "_source", "_code", _RULES)
    flag_conditions = {
        f"uses_{marker}": source_code.contains(marker)
        for marker in python_code.MARKERS["review"]
    }
    flag_conditions["platform_call_left"] = converted_code.rlike(
        unicode_pattern(r"(?m)^[^#\n]*(?:\bsdk\b)")
    )
    flag_conditions["pandas_code_left"] = converted_code.rlike(
        r"spark\.read\b|\.sql\("
    ) & converted_code.rlike(unicode_pattern(_PANDAS_USAGE_PATTERN))
    flag_conditions["written_in_r"] = source_code.isNotNull() & (
        lower("source_type") == "r"
    )
    applied_pandas_rules = array_intersect("changes.rule", constant(list(PANDAS_CALLS)))
    flagged_df = rewritten_df.withColumn(
        "flags",
        concat(
            array_or_empty(applied_pandas_rules), all_matching_labels(flag_conditions)
        ),
    )
    converted_df = flagged_df.withColumns(
        {
            "artifact": _build_notebook(converted_code, col("flags")),
            "replacements": aggregate(
                "changes.matches", lit(0), lambda total, matches: total + matches
            ),
            "failure": when(source_code.isNull(), "no_code"),
        }
    )
    return converted_df.drop("_source", "_code", "changes")


def python_notebook_conversion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Convert Python recipes and save each `notebook` with its replacement count, review flags and failure reason."""
    recipes = read_assets(spark, source_dir, projects).where(has_type("recipe.python"))
    notebooks = convert_python_recipes(recipes).select(
        *ASSET_KEY,
        col("artifact").alias("notebook"),
        "replacements",
        col("flags").alias("review_flags"),
        "failure",
    )
    return open_output_catalog(spark, output_dir).store("notebooks", notebooks)
