"""Detect the dialect of SQL recipes and flag constructs that require manual migration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lower,
    map_from_arrays,
    when,
)

from stockpot.functions.columns import constant, first_matching_label, lookup
from stockpot.functions.text import count_matches, or_blank, unicode_pattern
from stockpot.migration.assets import ASSET_KEY, Projects, has_type, read_assets

# Maps each dialect name that a recipe may declare to its canonical name.
DIALECTS = {
    "oracle": "oracle",
    "postgresql": "postgres",
    "postgres": "postgres",
    "mysql": "mysql",
    "hive": "hive",
    "impala": "hive",
    "sqlserver": "tsql",
    "mssql": "tsql",
}
# Keywords used to infer the dialect from a connection name, in priority order.
CONNECTION_KEYWORDS = ("oracle", "postgres", "mysql", "hive", "mssql", "sqlserver")

# Patterns for constructs that cannot be translated automatically, by dialect.
CONSTRUCTS = {
    "oracle": {
        "outer_join": r"\(\+\)",
        "connect_by": r"\bCONNECT\s+BY\b",
        "merge": r"\bMERGE\s+INTO\b",
        "rowid": r"\bROWID\b",
        "plsql_block": r"\b(BEGIN|DECLARE|EXCEPTION)\b",
        "dbms_package": r"\bDBMS_\w+",
        "database_link": r"@\w+",
        "materialized_view": r"\bMATERIALIZED\s+VIEW\b",
        "hint": r"/\*\+\s*\w+",
    },
    "postgres": {
        "interval": r"\bINTERVAL\s+'[^']*'",
        "on_conflict": r"\bON\s+CONFLICT\b",
        "generate_series": r"\bGENERATE_SERIES\s*\(\s*\d+(\s*,\s*\d+){1,2}\s*\)",
        "json_operator": r"->>|->|#>>|@>",
        "array": r"\bARRAY\s*\[",
        "plpgsql": r"\b(DO\s*\$\$|CREATE\s+(OR\s+REPLACE\s+)?FUNCTION\b)",
        "extension": r"\b(pg_trgm|hstore|ltree|citext|pgcrypto|postgis|uuid-ossp)\b",
        "lateral": r"\bLATERAL\b",
    },
}


def with_dialect(recipes: DataFrame) -> DataFrame:
    """Add `source_dialect` and `detected_by`, trying the declared dialect, then connection name, then recipe type."""
    declared_dialect = lower("dialect")
    connection = lower("connection_name")
    candidates = {
        "explicit": when(declared_dialect.isin(*DIALECTS), declared_dialect),
        "connection": first_matching_label(
            {keyword: connection.contains(keyword) for keyword in CONNECTION_KEYWORDS}
        ),
        "recipe_type": lower(or_blank("source_type")),
    }
    dialect = coalesce(*candidates.values())
    detected_by = first_matching_label(
        {source: candidate.isNotNull() for source, candidate in candidates.items()}
    )
    return recipes.withColumns(
        {
            "source_dialect": lookup(dialect, DIALECTS, otherwise=dialect),
            "detected_by": detected_by,
        }
    )


def sql_dialect_detection(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Detect the dialect of every SQL recipe using only its metadata."""
    recipes = with_dialect(
        read_assets(spark, source_dir, projects).filter(has_type("recipe.sql"))
    )
    return recipes.select(*ASSET_KEY, "source_dialect", "detected_by")


def sql_construct_flags(
    spark: SparkSession, source_dir: str, projects: Projects = ()
) -> DataFrame:
    """Count the dialect-specific `CONSTRUCTS` in each Oracle or PostgreSQL recipe, including matches in comments."""

    def count_constructs(constructs: dict[str, str]) -> Column:
        patterns = [
            unicode_pattern(regex, ignore_case=True) for regex in constructs.values()
        ]
        match_counts = array(
            *(count_matches(col("payload"), pattern) for pattern in patterns)
        )
        return map_from_arrays(constant(list(constructs)), match_counts)

    recipes = with_dialect(
        read_assets(spark, source_dir, projects).filter(has_type("recipe.sql"))
    )
    construct_counts = coalesce(
        *(
            when(
                col("source_dialect") == dialect, count_constructs(CONSTRUCTS[dialect])
            )
            for dialect in CONSTRUCTS
        )
    )
    detected_recipes = recipes.filter(col("detected_by") != "recipe_type")
    return detected_recipes.select(
        *ASSET_KEY,
        "source_dialect",
        explode(construct_counts).alias("construct", "hits")
    ).filter("hits > 0")
