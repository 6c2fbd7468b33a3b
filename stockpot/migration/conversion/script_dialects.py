"""Spark SQL and T-SQL templates for generating scripts from visual recipes.

Templates use named placeholders in braces. `UNSUPPORTED_SENTINEL` marks a feature that the dialect does not support.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace

from stockpot.functions.text import format_template, in_backticks, in_brackets
from stockpot.migration.conversion.datasets import TARGET_TYPES
from stockpot.operators.filters import COMPARISONS
from stockpot.operators.windows import RANKING_FUNCTIONS
from stockpot.sources.types import TYPE_NAMES

# Unicode noncharacters used as sentinels. A script containing either is flagged instead of emitted.
INCOMPLETE_SENTINEL = chr(0xFDD0)
UNSUPPORTED_SENTINEL = chr(0xFDD1)


@dataclass(frozen=True)
class ScriptDialect:
    """A SQL dialect's quoting rules and templates. Templates are keyed by the lowercase keywords used in recipes."""

    name: Callable[[Column], Column]
    text: Callable[[Column], Column]
    like_escape: tuple[str, str]
    tests: Mapping[str, str]
    orders: Mapping[str, str]
    aggregations: Mapping[str, str]
    window_functions: Mapping[str, str]
    types: Mapping[str, str]
    page: str
    implicit_pivots: Mapping[str, str]
    split: str
    has_pipes: bool


_PREDICATE_TEMPLATES = {
    **{op: f"{{name}} {op.replace('==', '=')} {{value}}" for op in COMPARISONS},
    **{op: f"{{name}} {op.upper()} ({{values}})" for op in ("in", "not in")},
    **{op: f"{{name}} {op.upper()} {{pattern}}" for op in ("like", "not like")},
    "ilike": "LOWER({name}) LIKE LOWER({pattern})",
    "not ilike": "LOWER({name}) NOT LIKE LOWER({pattern})",
    "is null": "{name} IS NULL",
    "is not null": "{name} IS NOT NULL",
}
_SORT_TEMPLATES = {"asc first": "{name} ASC", "desc last": "{name} DESC"}
_BASIC_AGGREGATIONS = {
    function: f"{function.upper()}({{value}})"
    for function in ("count", "sum", "min", "max")
}
_AGGREGATIONS = {
    **_BASIC_AGGREGATIONS,
    "count_distinct": "COUNT(DISTINCT {value})",
    "approx_count_distinct": "APPROX_COUNT_DISTINCT({value})",
}
_DECLARED_TYPES = {
    name: data_type.simpleString()
    for data_type, names in TYPE_NAMES.items()
    for name in names
}
_TSQL_TYPES = {
    name: warehouse_type for name, (_, warehouse_type) in TARGET_TYPES.items()
} | {
    "float": "REAL",
    "decimal(10,0)": "DECIMAL(10,0)",
    "decimal(38,10)": "DECIMAL(38,10)",
    "timestamp_ntz": "DATETIME2",
    "timestamp": "DATETIMEOFFSET",
}


def _window_functions(avg_template: str) -> dict[str, str]:
    framed = _BASIC_AGGREGATIONS | {
        "avg": avg_template,
        "first_value": "FIRST_VALUE({value})",
        "last_value": "LAST_VALUE({value})",
    }
    unframed = {
        function: f"{function.upper()}()"
        for function in ("row_number", *RANKING_FUNCTIONS)
    }
    unframed |= {
        "ntile": "NTILE({buckets})",
        "lag": "LAG({value}, {offset})",
        "lead": "LEAD({value}, {offset})",
    }
    return {
        **{
            function: f"{call} OVER ({{window}})" for function, call in unframed.items()
        },
        **{
            function: f"{call} OVER ({{window}} {{frame}})"
            for function, call in framed.items()
        },
    }


_SPARK_MEAN = "AVG(CAST({value} AS DOUBLE))"
_SPARK_AGGREGATIONS = _AGGREGATIONS | {
    "avg": _SPARK_MEAN,
    "stddev": "STDDEV({value})",
    "variance": "VARIANCE({value})",
}
_TSQL_MEAN = "AVG(CAST({value} AS FLOAT))"

SCRIPT_DIALECTS = {
    "spark": ScriptDialect(
        name=in_backticks,
        text=lambda value: format_template(
            "'{text}'", text=regexp_replace(value, r"['\\{]", r"\\$0")
        ),
        like_escape=("\\", "\\\\"),
        tests=_PREDICATE_TEMPLATES,
        orders=_SORT_TEMPLATES
        | {
            "asc last": "{name} ASC NULLS LAST",
            "desc first": "{name} DESC NULLS FIRST",
        },
        aggregations={
            **_SPARK_AGGREGATIONS,
            "median": "PERCENTILE({value}, 0.5)",
            "percentile": "PERCENTILE({value}, {fraction})",
            "first": "MIN_BY({value}, STRUCT({rank}))",
            "last": "MAX_BY({value}, STRUCT({rank}))",
            "listagg": "LISTAGG({value}, {separator}) WITHIN GROUP (ORDER BY {order})",
            "listagg_distinct": (
                "IF(COUNT({value}) > 0, ARRAY_JOIN(SORT_ARRAY(COLLECT_SET({value}))::ARRAY<STRING>, {separator}), NULL)"
            ),
        },
        window_functions=_window_functions(_SPARK_MEAN),
        types={
            "": "STRING",
            **{
                name: spark_type.upper() for name, spark_type in _DECLARED_TYPES.items()
            },
        },
        implicit_pivots={
            function: f"PIVOT ({call} FOR {{pivot}} IN ({{named_values}}))"
            for function, call in _SPARK_AGGREGATIONS.items()
        },
        page="LIMIT {count} OFFSET {skip}",
        split="split({name}, {delimiter})",
        has_pipes=True,
    ),
    "tsql": ScriptDialect(
        name=in_brackets,
        text=lambda value: format_template(
            "N'{text}'", text=replace(value, lit("'"), lit("''"))
        ),
        like_escape=("[", "[[]"),
        tests=_PREDICATE_TEMPLATES,
        orders={
            **_SORT_TEMPLATES,
            "asc last": "IIF({name} IS NULL, 1, 0), {name} ASC",
            "desc first": "IIF({name} IS NULL, 0, 1), {name} DESC",
        },
        aggregations={
            **_AGGREGATIONS,
            "avg": _TSQL_MEAN,
            "stddev": "STDEV({value})",
            "variance": "VAR({value})",
            "listagg": "STRING_AGG(CAST({value} AS NVARCHAR(MAX)), {separator}) WITHIN GROUP (ORDER BY {order})",
            **dict.fromkeys(
                ["median", "percentile", "first", "last", "listagg_distinct"],
                UNSUPPORTED_SENTINEL,
            ),
        },
        window_functions=_window_functions(_TSQL_MEAN),
        types={
            "": "NVARCHAR(MAX)",
            **{
                name: _TSQL_TYPES.get(spark_type, UNSUPPORTED_SENTINEL)
                for name, spark_type in _DECLARED_TYPES.items()
            },
        },
        page="OFFSET {skip} ROWS FETCH NEXT {count} ROWS ONLY",
        implicit_pivots={
            **dict.fromkeys(_SPARK_AGGREGATIONS, UNSUPPORTED_SENTINEL),
            **{
                function: f"PIVOT ({call} FOR {{pivot}} IN ({{names}})) AS spread"
                for function, call in _BASIC_AGGREGATIONS.items()
            },
        },
        split=UNSUPPORTED_SENTINEL,
        has_pipes=False,
    ),
}
