"""SQL recipes: Spark SQL over named datasets, with project variables bound as query parameters."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockpot.errors import DefinitionError
from stockpot.functions.columns import quoted

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_WHITESPACE_OR_COMMENT_PATTERN = rf"(?:\s|{_COMMENT_PATTERN})*+"
_STATEMENT_PATTERN = re.compile(
    rf"""(?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|{_COMMENT_PATTERN}|[^;])+""",
    re.DOTALL,
)
_CREATE_TEMP_TABLE_PATTERN = re.compile(
    rf"{_WHITESPACE_OR_COMMENT_PATTERN}CREATE\s+(?:OR\s+REPLACE\s+)?TEMP(?:ORARY)?\s+(?:TABLE|VIEW)\s+(\w+)\s+AS\b(.*)",
    re.DOTALL | re.IGNORECASE,
)


def run_sql(
    spark: SparkSession,
    script: str,
    inputs: Mapping[str, DataFrame],
    variables: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL script and return the result of its last statement, which must be a query.

    Earlier statements must be `CREATE TEMP TABLE name AS query`; later statements can reference them by name.
    Inputs and temp tables become common table expressions (CTEs) of a single query, so Spark optimizes the script
    as a whole, scripts can run concurrently, and no temp views remain in the session.

    `:name` references a variable. Spark binds it as a parameter, which prevents SQL injection.
    """
    # Escape literal braces for Spark's formatter; the single braces added below are placeholders for the inputs.
    escaped = script.replace("{", "{{").replace("}", "}}")
    statements = [
        text
        for text in _STATEMENT_PATTERN.findall(escaped)
        if not re.fullmatch(_WHITESPACE_OR_COMMENT_PATTERN, text, re.DOTALL)
    ]
    if not statements:
        raise DefinitionError("the SQL recipe has no statement")

    input_dfs = {f"input_{index}": df for index, df in enumerate(inputs.values())}
    ctes = [
        f"{quoted(name)} AS (SELECT * FROM {{{key}}})"
        for name, key in zip(inputs, input_dfs)
    ]
    for number, statement in enumerate(statements[:-1], start=1):
        temp_table_match = _CREATE_TEMP_TABLE_PATTERN.match(statement)
        if not temp_table_match:
            raise DefinitionError(
                f"statement {number} is neither the last nor a CREATE TEMP TABLE ... AS"
            )
        ctes.append(f"{quoted(temp_table_match[1])} AS ({temp_table_match[2]}\n)")
    with_clause = f"WITH {', '.join(ctes)} " if ctes else ""
    try:
        return spark.sql(
            f"{with_clause}({statements[-1]}\n)",
            dict(variables or {}),
            **(input_dfs or {"no_input": ""}),
        )
    except AnalysisException as error:
        raise DefinitionError(
            f"the SQL recipe cannot run: {error.getMessage()}"
        ) from error
