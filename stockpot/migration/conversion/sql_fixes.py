"""Regex-based fixes for leftover source-dialect SQL syntax. They also match inside comments and string literals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    upper,
)

from stockpot.dialects.types import TSQL_TYPES
from stockpot.functions.columns import lookup
from stockpot.functions.text import count_matches, replace_each, unicode_pattern
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    open_output_catalog,
    read_assets,
)
from stockpot.migration.conversion.fixes import has_code, save_fixes
from stockpot.operators.rewriting import RewriteRule, rewrite_with_log

# Capture a function argument, without surrounding whitespace, up to the next comma or the closing parenthesis.
_ARGUMENT = r"(?!,)\s*+([^,]*?)\s*,"
_LAST_ARGUMENT = r"(?!\))\s*+([^)]*?)\s*\)"


def _make_fix_rule(
    name: str, pattern: str, replacement: str, clue: str | None = None
) -> RewriteRule:
    return RewriteRule(
        name, unicode_pattern(pattern, ignore_case=True), replacement, clue=clue
    )


# Rewrite rules (name, pattern, replacement), applied in order.
SQL_FIXES = [
    _make_fix_rule("nvl", r"\bNVL\s*\(", "ISNULL("),
    _make_fix_rule("sysdate", r"\bSYSDATE\b", "GETDATE()"),
    _make_fix_rule(
        "decode",
        rf"\bDECODE\s*\({_ARGUMENT * 3}{_LAST_ARGUMENT}",
        "CASE $1 WHEN $2 THEN $3 ELSE $4 END",
    ),
    _make_fix_rule("cast", r"(\b\w++)::(\w+)", "CAST($1 AS $2)", clue="::"),
    _make_fix_rule(
        "ilike",
        r"(?<!\S)(\S++)\s+ILIKE\s+(\S+)",
        "LOWER($1) LIKE LOWER($2)",
        clue="(?i)ILIKE",
    ),
    _make_fix_rule(
        "concat", r"(?<!\S)(\S+)\s*\|\|\s*(\S+)", "CONCAT($1, $2)", clue=r"\|\|"
    ),
    _make_fix_rule(
        "rownum", r"\bROWNUM\b", "ROW_NUMBER() OVER (ORDER BY (SELECT NULL))"
    ),
    _make_fix_rule(
        "nvl2",
        rf"\bNVL2\s*\({_ARGUMENT * 2}{_LAST_ARGUMENT}",
        "CASE WHEN $1 IS NOT NULL THEN $2 ELSE $3 END",
    ),
]

_CREATE_TABLE_PATTERN = unicode_pattern(r"CREATE\s+TABLE[^;]*", ignore_case=True)
_SOURCE_TYPE_PATTERN = unicode_pattern(
    rf"\b(?:{'|'.join(TSQL_TYPES)})\b", ignore_case=True
)
# Matches a column definition line with no explicit nullability. Group 2 captures any trailing comma.
_IMPLICIT_NULLABILITY_PATTERN = unicode_pattern(
    r"(?md)^(?!.*NULL)([^\S\n]*+(?!CREATE|PRIMARY|CONSTRAINT)\w+[^\S\n]+\w.*?)(,[^\S\n]*)?$",
    ignore_case=True,
)


def sql_auto_fix(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Apply `SQL_FIXES` to every SQL recipe, save the registry and change log, and return the results."""
    assets = read_assets(spark, source_dir, projects)
    fixed = rewrite_with_log(
        assets.filter(has_code("recipe.sql")), "payload", "fixed_payload", SQL_FIXES
    )
    stored = save_fixes(
        fixed,
        assets.filter(~has_code("recipe.sql")),
        open_output_catalog(spark, output_dir),
    )
    return stored.select(
        *ASSET_KEY, "fixed_payload", col("changes.rule").alias("fixes_applied")
    )


def ddl_type_fix(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Return each SQL recipe's first CREATE TABLE statement with T-SQL types and explicit NULL on nullable columns."""
    recipes = read_assets(spark, source_dir, projects).filter(has_type("recipe.sql"))
    create_statement = replace(
        regexp_extract("payload", _CREATE_TABLE_PATTERN, 0), lit("\r")
    )
    ddl = col("ddl")
    converted_ddl = col("retyped")
    return (
        recipes.filter(col("payload").rlike(_CREATE_TABLE_PATTERN))
        .withColumn("ddl", create_statement)
        .withColumn(
            "retyped",
            replace_each(
                ddl,
                _SOURCE_TYPE_PATTERN,
                lambda name: lookup(upper(name), TSQL_TYPES, name),
            ),
        )
        .select(
            *ASSET_KEY,
            regexp_replace(
                converted_ddl, _IMPLICIT_NULLABILITY_PATTERN, "$1 NULL$2"
            ).alias("fixed_ddl"),
            count_matches(ddl, _SOURCE_TYPE_PATTERN).alias("types_replaced"),
            count_matches(converted_ddl, _IMPLICIT_NULLABILITY_PATTERN).alias(
                "nulls_added"
            ),
        )
    )
