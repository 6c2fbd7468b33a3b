"""Tests for recipe code scans and auto-fixes, using Python's `re` module as the reference."""

import random
import re

import pytest

from stockpot.dialects.types import TSQL_TYPES
from stockpot.migration.assets import open_output_catalog, read_assets
from stockpot.migration.conversion.python_code import python_auto_fix
from stockpot.migration.conversion.sql_fixes import ddl_type_fix, sql_auto_fix
from stockpot.migration.conversion.sql_scan import CONSTRUCTS, sql_construct_flags
from tests.migration.samples import recipes
from tests.support import assert_rows

FIXES = {
    "nvl": (r"\bNVL\s*\(", "ISNULL("),
    "sysdate": (r"\bSYSDATE\b", "GETDATE()"),
    "decode": (
        r"\bDECODE\s*\(([^,]+),([^,]+),([^,]+),([^)]+)\)",
        "CASE {} WHEN {} THEN {} ELSE {} END",
    ),
    "cast": (r"(\b\w+)::(\w+)", "CAST({} AS {})"),
    "ilike": (r"(\S+)\s+ILIKE\s+(\S+)", "LOWER({}) LIKE LOWER({})"),
    "concat": (r"(\S+)\s*\|\|\s*(\S+)", "CONCAT({}, {})"),
    "rownum": (r"\bROWNUM\b", "ROW_NUMBER() OVER (ORDER BY (SELECT NULL))"),
    "nvl2": (
        r"\bNVL2\s*\(([^,]+),([^,]+),([^)]+)\)",
        "CASE WHEN {} IS NOT NULL THEN {} ELSE {} END",
    ),
}


@pytest.fixture(scope="module")
def scripts(spark, tables):
    """Return the sample registry's SQL plus fuzzed scripts built from the tokens that the patterns match."""
    fragments = "NVL( nvl2( Decode( sysdate rownum ilike || :: , , ) é x $1 \\ @ -> BEGIN DO$$ lateral NULL ; date"
    tokens = [
        *fragments.split(),
        "long",
        "raw",
        "create\ntable",
        "primary",
        *[" "] * 12,
        "\u00a0",
        "\n",
        "\r\n",
    ]
    rng = random.Random(5)
    fuzzed_scripts = ["".join(rng.choices(tokens, k=60)) for _ in range(500)]
    samples = (
        read_assets(spark, tables)
        .filter("asset_type = 'recipe.sql' AND payload <> ''")
        .select("payload")
    )
    return [row.payload for row in samples.collect()] + fuzzed_scripts


def test_sql_fixes_apply_in_order_and_are_logged(spark, scripts, tmp_path):
    expected, expected_log = [], []
    for i, text in enumerate(scripts):
        applied = []
        for name, (pattern, template) in FIXES.items():
            fixed = re.sub(
                pattern,
                lambda match: template.format(*map(str.strip, match.groups())),
                text,
                flags=re.I,
            )
            if fixed != text:
                applied.append(name)
                expected_log.append((f"recipe_{i}", name, text, fixed))
            text = fixed
        expected.append(("P", f"recipe_{i}", text, applied))

    catalog = open_output_catalog(spark)
    assert_rows(
        sql_auto_fix(
            spark, recipes(tmp_path, "recipe.sql", [*scripts, "", None]), catalog.root
        ),
        expected,
    )
    assert_rows(
        catalog.read("fix_log").select("asset_id", "rule", "before", "after"),
        expected_log,
    )
    assert_rows(
        read_assets(spark, catalog.root).select("payload"),
        [*(row[2:3] for row in expected), ("",), (None,)],
    )


def test_ddl_fix_converts_types_and_adds_explicit_nullability(spark, scripts, tmp_path):
    expected = []
    for i, text in enumerate(scripts):
        if ddl_match := re.search(r"CREATE\s+TABLE[^;]*", text, re.I):
            type_pattern = (
                rf"\b({'|'.join(sorted(TSQL_TYPES, key=len, reverse=True))})\b"
            )
            ddl, types_replaced = re.subn(
                type_pattern,
                lambda match: TSQL_TYPES[match[0].upper()],
                ddl_match[0].replace("\r", ""),
                flags=re.I,
            )
            lines, nulls_added = ddl.split("\n"), 0
            for line_index, line in enumerate(lines):
                normalized = line.strip().upper()
                is_column = re.match(
                    r"\w+\s+\w", normalized
                ) and not normalized.startswith(("CREATE", "PRIMARY", "CONSTRAINT"))
                if is_column and "NULL" not in normalized:
                    end = line.rindex(",") if normalized.endswith(",") else len(line)
                    lines[line_index], nulls_added = (
                        f"{line[:end]} NULL{line[end:]}",
                        nulls_added + 1,
                    )
            expected.append(
                ("P", f"recipe_{i}", "\n".join(lines), types_replaced, nulls_added)
            )
    assert_rows(ddl_type_fix(spark, recipes(tmp_path, "recipe.sql", scripts)), expected)


@pytest.mark.parametrize(
    ("metadata", "dialect"),
    [
        ({"dialect": "plsql", "connection_name": "postgres_to_Oracle"}, "oracle"),
        ({"dialect": "PostgreSQL", "connection_name": "oracle"}, "postgres"),
        ({"dialect": "mysql", "connection_name": "oracle"}, None),
        ({"source_type": "oracle"}, None),
    ],
)
def test_counts_constructs_for_recipe_dialect(
    spark, scripts, tmp_path, metadata, dialect
):
    expected = [
        ("P", f"recipe_{i}", dialect, construct, match_count)
        for i, text in enumerate(scripts)
        for construct, pattern in CONSTRUCTS.get(dialect, {}).items()
        if (match_count := len(re.findall(pattern, text, re.I)))
    ]
    assert_rows(
        sql_construct_flags(
            spark, recipes(tmp_path, "recipe.sql", [*scripts, None], **metadata)
        ),
        expected,
    )


def test_python_fixes_rewrite_only_platform_calls_and_are_idempotent(spark, tmp_path):
    imports = "from pyspark.sql import SparkSession, functions as F"
    read_call = 'spark.read.format("delta").load("Tables/été")'
    unchanged = (
        "import sdk, os\nsdk.Dataset('two words').get_dataframe()\n# import sdk\n"
    )
    payloads = [
        "if True:\r\n  import sdk \r\nx = sdk.Dataset( 'été' ).get_dataframe()",
        f'{unchanged}sdk.Dataset("été").get_dataframe()\n'
        'sdk.Dataset("b").write_dataframe( x )\nsdk.Folder("f").get_path()',
    ]
    fixed = [
        f"if True:\r\n  {imports} \r\nx = {read_call}",
        f"{imports}; spark = SparkSession.builder.getOrCreate()\n{unchanged}{read_call}\n"
        'x.write.format("delta").mode("overwrite").save("Tables/b")\n"/lakehouse/default/Files/f"',
    ]
    first_pass = python_auto_fix(
        spark, recipes(tmp_path / "once", "recipe.python", [*payloads, ""])
    )
    expected = [
        (1, ["été"], [], [], False, fixed[0]),
        (0, ["été"], ["b"], ["f"], True, fixed[1]),
    ]
    assert_rows(first_pass.drop("project_key", "asset_id"), expected)
    second_pass = python_auto_fix(
        spark, recipes(tmp_path / "twice", "recipe.python", fixed)
    )
    assert_rows(
        second_pass.drop("project_key", "asset_id"),
        [(0, [], [], [], False, code) for code in fixed],
    )
