"""Tests for SQL recipe translation. Generated Spark SQL is executed and checked against source database semantics."""

import datetime

import pytest

from stockpot.dialects.translation import translate_to_spark_sql
from stockpot.errors import DefinitionError
from stockpot.migration.conversion.sql_translation import sql_recipe_translation
from tests.migration.samples import asset, recipes, registry
from tests.support import assert_rows


def nest_expression(template: str, base_expr: str, depth: int = 20) -> str:
    return (
        template.format(nest_expression(template, base_expr, depth - 1))
        if depth
        else base_expr
    )


ORACLE_TO_TSQL = {
    nest_expression("NVL2(a, 'x' || {}, 0)", "b"): nest_expression(
        "IIF(a IS NOT NULL, CONCAT('x', {}), 0)", "b"
    ),
    "CASE WHEN a THEN b END || c": "CONCAT(CASE WHEN a THEN b END, c)",
    "2 * 3 || '4', 7 / 2": "CONCAT(2 * 3, '4'), 7 * 1.0 / 2",
    "CAST(p AS NUMBER), SUBSTR(a, 2, 3), INSTR(a, 'b'), LENGTH(a)": (
        "CAST(p AS DECIMAL(38, 10)), SUBSTRING(a, 2, 3), CHARINDEX('b', a), LEN(REPLACE(a, ' ', '.'))"
    ),
    "TO_CHAR(d, 'DD-MON')": "UPPER(FORMAT(d, 'dd-MMM'))",
    "RANK() OVER (PARTITION BY k, l ORDER BY a DESC, b NULLS FIRST)": (
        "RANK() OVER (PARTITION BY k, l ORDER BY CASE WHEN a IS NULL THEN 1 ELSE 0 END DESC, a DESC, b)"
    ),
    "SELECT nvl (a, 0), SYSDATE FROM dual": "SELECT COALESCE(a, 0), GETDATE()",
    "DECODE(NULLIF(a, b), 1, 'x,)', NULL, DECODE(c, 2, 3), 0)": (
        "CASE WHEN NULLIF(a, b) = 1 THEN 'x,)' WHEN NULLIF(a, b) IS NULL THEN CASE WHEN c = 2 THEN 3 END ELSE 0 END"
    ),
    "NVL2(a, NVL2(b, 1, 2), 3)": "IIF(a IS NOT NULL, IIF(b IS NOT NULL, 1, 2), 3)",
    "c.a || 'it''s' || UPPER(b || d)": "CONCAT(c.a, 'it''s', UPPER(CONCAT(b, d)))",
    "TO_CHAR(TO_DATE(a, 'dd-mon-yyyy'), 'YYYY-MM HH24:MI')": "FORMAT(CONVERT(DATE, a, 106), 'yyyy-MM HH:mm')",
    "ADD_MONTHS(SYSDATE, -3), ids.NEXTVAL": (
        "GREATEST(DATEADD(month, -3, GETDATE()), DATEADD(day, -1, DATEADD(month, -3, DATEADD(day, 1, GETDATE())))), "
        "NEXT VALUE FOR ids"
    ),
    "CREATE TABLE t (date DATE, -- note\n raw LONG RAW)": (
        "CREATE TABLE t (date DATETIME2, -- note\n raw VARBINARY(MAX))"
    ),
    "'SYSDATE' /* NVL(a) */ \"MINUS\" 0 -- it's ROWNUM": None,
}
POSTGRES_TO_TSQL = {
    "(a + b)::NUMERIC(5,2)::text, t.day::date": (
        "CAST(CAST((a + b) AS NUMERIC(5,2)) AS NVARCHAR(MAX)), CAST(t.day AS date)"
    ),
    "a NOT ILIKE '%x y%' AND b = TRUE": "LOWER(a) NOT LIKE LOWER('%x y%') AND b = 1",
    "NOW() - INTERVAL '90 days', 'n' || 5": "DATEADD(day, -90, GETDATE()), 'n' + CAST(5 AS NVARCHAR(MAX))",
    "x::double precision, x::int": "CAST(x AS FLOAT), CAST(CAST(x AS DECIMAL(38, 0)) AS int)",
    "INSERT INTO t (a) VALUES (1) RETURNING id, a; DELETE FROM t RETURNING *": (
        "INSERT INTO t (a) OUTPUT INSERTED.id, INSERTED.a VALUES (1); DELETE FROM t OUTPUT DELETED.*"
    ),
    "UPDATE t SET a = (SELECT 1 FROM u) WHERE b RETURNING a": (
        "UPDATE t SET a = (SELECT 1 FROM u) OUTPUT INSERTED.a WHERE b"
    ),
    "doc ->> 'kind', EXTRACT(YEAR FROM MAX(a))": "JSON_VALUE(doc, '$.kind'), DATEPART(YEAR, MAX(a))",
    "SELECT DISTINCT a FROM (SELECT no_limit LIMIT 2) t ORDER BY a NULLS FIRST LIMIT 1": (
        "SELECT DISTINCT TOP 1 a FROM (SELECT TOP 2 no_limit) t ORDER BY a"
    ),
    "FROM t, LATERAL (SELECT text) m": "FROM t CROSS APPLY (SELECT text) m",
}


@pytest.mark.parametrize(
    ("dialect", "cases"), [("oracle", ORACLE_TO_TSQL), ("postgresql", POSTGRES_TO_TSQL)]
)
def test_translates_sql_and_preserves_literals_and_comments(
    spark, tmp_path, dialect, cases
):
    scripts = sql_recipe_translation(
        spark, recipes(tmp_path, "recipe.sql", cases, dialect=dialect)
    )
    expected = [
        (f"recipe_{index}", tsql or source_sql, [])
        for index, (source_sql, tsql) in enumerate(cases.items())
    ]
    assert_rows(scripts.select("asset_id", "script", "review_flags"), expected)


def test_flags_untranslatable_sql(spark, tmp_path):
    cases = {
        "TO_DATE(a, 'IW') CONNECT BY ROWNUM": (
            ["connect_by", "pseudo_column", "untranslated_function"],
            None,
        ),
        "a || b + 1": (["untranslated_operator"], None),
        "SELECT /*+ FULL(t) */ TRUNC(a), SUBSTR(a, -1)": (
            ["untranslated_function", "optimizer_hint"],
            None,
        ),
        "SELECT DISTINCT ON (a) a FROM t JOIN u USING (a)": (
            ["distinct_on", "join_by_name"],
            None,
        ),
        "CREATE TEMP TABLE t AS SELECT 1": (
            ["table_from_query", "temporary_table"],
            None,
        ),
        "DELETE FROM t RETURNING a INTO :gone": (["returning"], None),
        "a) + (b": (["unreadable"], None),
        "(CASE a)": (["unreadable"], None),
        "SELECT '"
        + "x''" * 50_000
        + "', DECODE("
        + "(" * 5_000: (["unreadable", "untranslated_function"], None),
        " \n": ([], "no_code"),
        None: ([], "no_code"),
    }
    scripts = sql_recipe_translation(
        spark, recipes(tmp_path, "recipe.sql", cases, dialect="oracle")
    )
    expected = [
        (None if failure else code, flags, failure)
        for code, (flags, failure) in cases.items()
    ]
    assert_rows(scripts.select("script", "review_flags", "failure"), expected)


def test_flags_translations_with_semantic_differences(spark, tmp_path):
    scripts = [
        "SELECT a ORDER BY a LIMIT 1",
        "SELECT a ORDER BY a NULLS LAST",
        "s.CURRVAL",
        "CAST(a AS XMLTYPE)",
    ]
    sources = recipes(tmp_path, "recipe.sql", scripts, dialect="oracle")
    currval_sql = "(SELECT CAST(current_value AS BIGINT) FROM sys.sequences WHERE object_id = OBJECT_ID('s'))"
    expected = [
        ("SELECT TOP 1 a ORDER BY a /* review: null_order */", ["null_order"]),
        ("SELECT a ORDER BY a /* review: null_order */", ["null_order"]),
        ("CAST(a AS XMLTYPE/* review: unknown_type */)", ["unknown_type"]),
        (currval_sql, ["sequence_shared_by_sessions"]),
    ]
    assert_rows(
        sql_recipe_translation(spark, sources).select("script", "review_flags"),
        expected,
    )


def test_limit_after_union_applies_to_combined_result(spark, tmp_path):
    sources = recipes(
        tmp_path,
        "recipe.sql",
        ["SELECT a UNION ALL\n SELECT b ORDER BY 1 LIMIT 3"],
        dialect="mysql",
    )
    expected = (
        "SELECT a UNION ALL\n SELECT b ORDER BY 1 OFFSET 0 ROWS FETCH NEXT 3 ROWS ONLY"
    )
    assert sql_recipe_translation(spark, sources).first().script == expected


def test_translated_spark_sql_executes(spark, tmp_path):
    query = """
        SELECT 'a' || NULL || 'b', TO_CHAR(TO_DATE('29-FEB-2024', 'DD-MON-YYYY'), 'MM/DD'), TO_NUMBER('1.5'),
               DECODE(NULL, NULL, 'none', 'some'), CAST(7 AS VARCHAR2(3))
        FROM DUAL
    """
    sources = recipes(tmp_path, "recipe.sql", [query], dialect="oracle")
    translated = sql_recipe_translation(spark, sources, target_dialect="spark").first()
    assert translated.review_flags == []
    assert_rows(spark.sql(translated.script), [("ab", "02/29", 1.5, "none", "7")])


def test_translated_spark_sql_preserves_semantics(spark, tmp_path):
    subquery = "(SELECT 1 AS x UNION ALL SELECT NULL) t"
    cases_by_dialect = {
        "oracle": {
            nest_expression("'a' || upper({})", "'b' || NULL"): "a" + "A" * 19 + "B",
            nest_expression("upper({})", "'a'") + " || NULL": "A",
            nest_expression("CASE WHEN 1 = 1 THEN {} END || NULL", "'x'"): "x",
            "2 * 3 || '4'": "64",
            "1 + 2 || -- it's (odd\n 3 || 'a\\b'": "33a\\b",
            "TO_CHAR(DATE '2024-01-05', 'DD-MON-YYYY') || TO_CHAR(DATE '2024-01-05', ' Mon')": "05-JAN-2024 Jan",
            "TO_DATE('2024-01-05 13:14:15', 'YYYY-MM-DD HH24:MI:SS')": datetime.datetime(
                2024, 1, 5, 13, 14, 15
            ),
            "ADD_MONTHS(DATE '2024-04-30', 1)": datetime.date(2024, 5, 31),
            "ADD_MONTHS(DATE '2024-01-30', 2 - 1)": datetime.date(2024, 2, 29),
            "/*+ FULL(t 4) */ NVL2(NULL, 1, TO_NUMBER('7') / 2)": 3.5,
            f"first_value(x) OVER (ORDER BY x ROWS 1 PRECEDING) || '!' FROM {subquery} LIMIT 1": "1!",
        },
        "postgresql": {
            "7/2": 3,
            "-7 / 2 * 3 / 2": -4,
            "7 / 2::double precision": 3.5,
            "2.7::int + CAST(-2.5 AS bigint)": 0,
            "1" + "::int::text" * 10: "1",
            "'abcd'::character varying(2)": "ab",
            "'n' || 1 + 2": "n3",
            "'n' || NULL": None,
            "concat('n', NULL)": "n",
            f"x FROM {subquery} ORDER BY x LIMIT 1": 1,
            f"x FROM {subquery} ORDER BY 1 DESC -- greatest\nLIMIT 1": None,
            f"x FROM {subquery} ORDER BY x NULLS FIRST LIMIT 1": None,
            f"string_agg(coalesce(x, 0)::text, ',' ORDER BY x) FROM {subquery}": "1,0",
        },
    }
    cases = [
        (dialect, *case)
        for dialect, dialect_cases in cases_by_dialect.items()
        for case in dialect_cases.items()
    ]
    assets = [
        asset("recipe.sql", f"{index:02}", dialect=dialect, payload=f"SELECT {query}")
        for index, (dialect, query, _) in enumerate(cases)
    ]
    scripts = sql_recipe_translation(
        spark, registry(tmp_path, assets), target_dialect="spark"
    )
    for translated, (_, query, expected) in zip(
        sorted(scripts.collect()), cases, strict=True
    ):
        assert (translated.review_flags, spark.sql(translated.script).first()[0]) == (
            [],
            expected,
        ), query


def test_unsafe_translation_raises_error_listing_constructs(spark):
    constructs = (
        "distinct_on, untranslated_function, integer_division, text_position, age"
    )
    with pytest.raises(DefinitionError, match=constructs):
        translate_to_spark_sql(
            spark,
            "SELECT DISTINCT ON (a) a / b, age(c), substr(d, -1) FROM t",
            "postgres",
        )
