"""Rewrite rules for translating Oracle, PostgreSQL, MySQL and Hive SQL to T-SQL."""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    upper,
    when,
)

from stockpot.dialects import rules
from stockpot.dialects.patterns import ARGUMENT, NAME_PART, PRODUCT, SEALED, SUM, call
from stockpot.dialects.rules import (
    TargetDialect,
    computed_rule,
    expression_rule,
    pattern,
    rule,
)
from stockpot.dialects.sealing import note, mask_constant, unmask_sql
from stockpot.dialects.types import TSQL_COLUMN_TYPES, tsql_cast
from stockpot.functions.columns import lookup
from stockpot.functions.text import format_template, in_brackets
from stockpot.operators.rewriting import RewriteRule

# Maps each date format to the T-SQL type and CONVERT style used to parse it.
DATE_STYLES = {
    "'YYYY-MM-DD'": ("DATE", "23"),
    "'DD-MON-YYYY'": ("DATE", "106"),
    "'MM/DD/YYYY'": ("DATE", "101"),
    "'YYYY/MM/DD'": ("DATE", "111"),
    "'YYYY-MM-DD HH24:MI:SS'": ("DATETIME2", "120"),
}
# Functions that have a different name in T-SQL.
_FUNCTION_RENAMES = {
    "NVL": "COALESCE",
    "IFNULL": "COALESCE",
    "LISTAGG": "STRING_AGG",
    "CEIL": "CEILING",
    "LN": "LOG",
}
# T-SQL functions and parameterized types that the rules emit, or whose semantics match the source dialects.
_FUNCTIONS = """
    CHARINDEX CONVERT DATEADD DATEPART DATETIME2 DATETIMEOFFSET DATETRUNC FORMAT GETDATE GREATEST IDENTITY IIF
    JSON_VALUE LEAST LEN LOG LTRIM NVARCHAR OBJECT_ID RTRIM VARBINARY
"""

_WINDOW = r"\A\(\s*(?:PARTITION|ORDER)\s+BY"
# Matches a single SELECT through its LIMIT. After a set operator, the limit would apply to the combined result.
_LIMITED_SELECT = (
    r"\bSELECT(?<!(?:UNION|ALL|EXCEPT|INTERSECT)\s{1,200}SELECT)\s++((?:DISTINCT\s++)?+)"
    r"((?:(?!\s*+(?:SELECT|UNION|EXCEPT|INTERSECT|LIMIT)\b)(?:\w++|\s++|[^;()]))*+)\s*LIMIT\s+(\d++)(?!\s*,)"
)
_INTERVAL_ARITHMETIC = rf"({PRODUCT})\s*+(?:\+|(-))\s*+INTERVAL\s*+({SEALED})"
_ILIKE = rf"({SUM})\s*+(NOT\s++)?ILIKE\s*+({SUM})"
_CAST_CHAIN, _CAST = rules.cast_rules(tsql_cast)


def _concat_as_strings(parts: Column) -> Column:
    """Concatenate with `+`, casting operands to strings so that numbers are not added."""

    def cast_to_string(part: Column) -> Column:
        is_literal = unmask_sql(part).rlike(r"\A'(?:[^']|'')*+'\z")
        return when(is_literal, part).otherwise(
            format_template("CAST({part} AS NVARCHAR(MAX))", part=part)
        )

    return array_join(transform(parts, cast_to_string), " + ")


def _interval_to_dateadd(expression: Column) -> Column:
    timestamp, sign, interval = (
        regexp_extract(expression, pattern(_INTERVAL_ARITHMETIC), group)
        for group in (1, 2, 3)
    )
    interval_pattern = r"(?i)\A'(\d+)\s*(second|minute|hour|day|week|month|year)s?'\z"
    count, unit = (
        nullif(regexp_extract(unmask_sql(interval), interval_pattern, group), lit(""))
        for group in (1, 2)
    )
    return format_template(
        "DATEADD({unit}, {sign}{count}, {moment})",
        unit=unit,
        sign=sign,
        count=count,
        moment=timestamp,
    )


def _rewrite_ilike(test: Column) -> Column:
    return regexp_replace(test, pattern(_ILIKE), "LOWER($1) $2LIKE LOWER($3)")


def _to_date(value: Column, date_format: Column) -> Column:
    style = lookup(upper(date_format), DATE_STYLES)
    return format_template(
        "CONVERT({kind}, {value}, {style})", kind=style[0], value=value, style=style[1]
    )


def _to_datetrunc(unit: Column, moment: Column) -> Column:
    units = {
        f"'{name}'": name
        for name in ("year", "quarter", "month", "day", "hour", "minute", "second")
    }
    return format_template(
        "DATETRUNC({unit}, {at})",
        unit=lookup(lower(unit), units | {"'week'": "iso_week"}),
        at=moment,
    )


def _decode_as_case(group: Column) -> Column:
    """Rewrite DECODE with any number of arguments as CASE. A NULL search value matches null, as in Oracle."""
    arguments = split(regexp_extract(group, r"(?s)\(\s*(.*?)\s*\)\z", 1), r"\s*,\s*")

    def to_case_clause(argument: Column, index: Column) -> Column:
        predicate = when(upper(argument) == "NULL", "IS NULL").otherwise(
            concat(lit("= "), argument)
        )
        return (
            when(index == 0, "CASE")
            .when(index % 2 == 0, concat(lit("THEN "), argument))
            .when(index == size(arguments) - 1, concat(lit("ELSE "), argument))
            .otherwise(concat_ws(" ", lit("WHEN"), arguments[0], predicate))
        )

    return concat_ws(" ", transform(arguments, to_case_clause), lit("END"))


def _sequence_current_value(sequence: Column) -> Column:
    query = "(SELECT CAST(current_value AS BIGINT) FROM sys.sequences WHERE object_id = OBJECT_ID('{sequence}'))"
    return format_template(query, sequence=sequence)


def _output_rule() -> RewriteRule:
    """Build the rule that rewrites RETURNING of plain columns as OUTPUT, placed before VALUES, SELECT, FROM or WHERE."""
    column_pattern = rf"(?:\*|{NAME_PART})"
    dml_pattern = (
        r"\b((?:INSERT|UPDATE|DELETE\s+FROM)\s[^;]*?)((?:\s++(?:VALUES|SELECT|FROM|WHERE)\b[^;]*?)?)"
        rf"\s++RETURNING\s++({column_pattern}(?:\s*+,\s*+{column_pattern})*+)(?=\s*+(?:[;)]|\z))"
    )

    def rewrite_returning(statement: Column) -> Column:
        head, tail, returning_list = (
            regexp_extract(statement, pattern(dml_pattern), group)
            for group in (1, 2, 3)
        )
        replacement = when(head.rlike(r"(?i)\ADELETE"), "DELETED.$0").otherwise(
            "INSERTED.$0"
        )
        columns = regexp_replace(
            returning_list, lit(pattern(column_pattern)), replacement
        )
        return format_template(
            "{head} OUTPUT {columns}{rest}", head=head, columns=columns, rest=tail
        )

    return rule("RETURNING", dml_pattern, rewrite_returning)


def _convert_quoting(piece: Column) -> Column:
    return when(piece.startswith("`"), in_brackets(btrim(piece, lit("`")))).otherwise(
        piece
    )


_OPERATOR_RULES = [
    rule("SYSDATE", r"\bSYSDATE\b", mask_constant("GETDATE()")),
    rule("TRUE", r"\b(?<!IS\s|NOT\s)TRUE\b", "1"),
    rule("FALSE", r"\b(?<!IS\s|NOT\s)FALSE\b", "0"),
    computed_rule(
        "NEXTVAL",
        r"\b([\w.]+)\.NEXTVAL\b",
        1,
        lambda name: format_template("NEXT VALUE FOR {name}", name=name),
    ),
    computed_rule("CURRVAL", r"\b([\w.]+)\.CURRVAL\b", 1, _sequence_current_value),
    _CAST_CHAIN,
    rules.json_field_rule("JSON_VALUE({document}, '$.{key}')"),
    rule(
        "/",
        r"/(?!\s*+(?:[;)]|\z))",
        "* 1.0 /",
        "source_dialect IN ('oracle', 'mysql', 'hive')",
    ),
    expression_rule("INTERVAL", _INTERVAL_ARITHMETIC, _interval_to_dateadd),
    *rules.concat_rules("CONCAT({parts})", _concat_as_strings),
    expression_rule("ILIKE", _ILIKE, _rewrite_ilike),
]
_CLAUSE_RULES = [
    # Null ordering only affects results in a window or with a row limit. T-SQL sorts nulls first.
    rules.null_order_rule(f"{_WINDOW}|LIMIT|OFFSET|FETCH"),
    rule("NULLS", r"(?<=DESC)\s++NULLS\s+LAST\b|(?<!DESC|\s)\s++NULLS\s+FIRST\b", ""),
    replace(
        rule(
            "NULLS",
            r"(ORDER\s+BY\s++|,\s*+(?![^;]*ORDER\s+BY))([^,]+?)(\s+(?:ASC|DESC))?\s+NULLS\s+\w+",
            "$1CASE WHEN $2 IS NULL THEN 1 ELSE 0 END$3, $2$3",
        ),
        clue=f"(?i){_WINDOW}",
    ),
    rule("NULLS", r"\bNULLS\s+(?:FIRST|LAST)\b", note("null_order")),
    rule("MINUS", r"\bMINUS\b", "EXCEPT"),
    rule(
        "OFFSET",
        r"\bLIMIT\s+(\d+)\s+OFFSET\s+(\d+)",
        "OFFSET $2 ROWS FETCH NEXT $1 ROWS ONLY",
    ),
    rule("LIMIT", _LIMITED_SELECT, "SELECT $1TOP $3 $2"),
    rule("LIMIT", r"\bLIMIT\s+(\d++)(?!\s*,)", "OFFSET 0 ROWS FETCH NEXT $1 ROWS ONLY"),
    rule("LATERAL", rf"(?:,|\sCROSS\s+JOIN)\s*LATERAL\s*(?={SEALED})", " CROSS APPLY "),
    rules.FROM_DUAL,
    _output_rule(),
]
_GROUP_RULES = [
    _CAST,
    rules.column_type_rule(TSQL_COLUMN_TYPES),
    rules.POSTGRES_LOG,
    rules.ORDERED_STRING_AGG,
    *(
        rule(name, rf"\A{name}\s*+\(", f"{tsql_name}(")
        for name, tsql_name in _FUNCTION_RENAMES.items()
    ),
    *rules.ORACLE_GREATEST_LEAST_RULES,
    rule("DECODE", r"\ADECODE\s*+\([^,]++(?:,[^,]++){2,}+", _decode_as_case),
    rule("NVL2", call("NVL2", *[ARGUMENT] * 3), "IIF($1 IS NOT NULL, $2, $3)"),
    rule("NOW", call("NOW"), "GETDATE()"),
    # Shifting from the next day and then subtracting a day maps month-end to month-end, as in Oracle.
    rule(
        "ADD_MONTHS",
        call("ADD_MONTHS", ARGUMENT, ARGUMENT),
        "GREATEST(DATEADD(month, $2, $1), DATEADD(day, -1, DATEADD(month, $2, DATEADD(day, 1, $1))))",
    ),
    rule(
        "EXTRACT",
        r"\AEXTRACT\s*\(\s*(YEAR|QUARTER|MONTH|DAY|HOUR|MINUTE|SECOND)\s+FROM\s+",
        "DATEPART($1, ",
    ),
    rule("TO_NUMBER", call("TO_NUMBER", ARGUMENT), "CAST($1 AS FLOAT)"),
    computed_rule("TO_DATE", call("TO_DATE", ARGUMENT, SEALED), 2, _to_date),
    rules.to_char_rule("FORMAT({value}, {format})"),
    computed_rule("DATE_TRUNC", call("DATE_TRUNC", SEALED, ARGUMENT), 2, _to_datetrunc),
    rule(
        "SUBSTR",
        call("SUBSTR(?:ING)?", ARGUMENT, r"[1-9]\d*"),
        "SUBSTRING($1, $2, 2147483647)",
    ),
    rule(
        "SUBSTR",
        call("SUBSTR", ARGUMENT, r"[1-9]\d*", ARGUMENT),
        "SUBSTRING($1, $2, $3)",
    ),
    # LEN ignores trailing spaces.
    rule(
        "LENGTH",
        call("LENGTH", ARGUMENT),
        "LEN(REPLACE($1, ' ', '.'))",
        "source_dialect <> 'mysql'",
    ),
    rule("INSTR", call("INSTR", ARGUMENT, ARGUMENT), "CHARINDEX($2, $1)"),
    rule("ROUND", call("ROUND", ARGUMENT), "ROUND($1, 0)"),
    rule(
        "AVG",
        call("AVG", rf"(?!DISTINCT\s){ARGUMENT}"),
        "AVG(1.0 * ($1))",
        "source_dialect <> 'tsql'",
    ),
]

TSQL = TargetDialect(
    rules=[*_OPERATOR_RULES, *_CLAUSE_RULES, *_GROUP_RULES],
    leftovers={
        "untranslated_function": rules.unknown_function_pattern(_FUNCTIONS),
        "untranslated_operator": r"::|\|\||[~^]|\b(?:ILIKE|RLIKE|REGEXP|SIMILAR|TRUE|FALSE)\b",
        "aggregate_clause": r"\)\s*(?:FILTER|KEEP)\s*\(",
        "interval": r"\bINTERVAL\b",
        "typed_literal": r"\b(?:DATE|TIMESTAMP)\s*'",
        "array": r"\[",
        "lateral": r"\bLATERAL\b",
        "pivot": r"\b(?:UN)?PIVOT\b",
        "paging_needs_order": r"\b(?:LIMIT|OFFSET\s+\d+|FETCH\s+(?:NEXT|FIRST))\b",
        "clock_value": r"\b(?:SYSTIMESTAMP|LOCALTIMESTAMP|CURRENT_DATE)\b",
        "conditional_create": r"\bCREATE\s+(?:OR\s+REPLACE|\w+\s+IF\s+NOT)\b",
        "join_by_name": r"\b(?:USING\s*\(|NATURAL\s)",
        "table_from_query": r"\bCREATE\s+(?:\w+\s+){0,2}TABLE\s+[^;(]*?\sAS\b",
        "temporary_table": r"\bTEMP(?:ORARY)?\s+(?:TABLE|VIEW)\b",
        "group_by_position": r"\bGROUP\s+BY\s+\d",
    },
    native=["tsql"],
    notes={
        "optimizer_hint": r"/\*\+",
        "sequence_shared_by_sessions": r"FROM sys\.sequences",
    },
    requote=_convert_quoting,
)
