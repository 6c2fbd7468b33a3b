"""Rewrite rules and rule builders shared by the T-SQL and Spark SQL translations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    lit,
    nullif,
    printf,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    upper,
    when,
)

from stockpot.dialects import patterns
from stockpot.dialects.patterns import (
    ARGUMENT,
    WHITESPACE_OR_COMMENTS,
    OPERAND,
    PRODUCT,
    SEALED,
    SUM,
    TYPE,
    call,
)
from stockpot.dialects.sealing import note, mask_sql, unmask_sql
from stockpot.dialects.types import ORACLE_OR_POSTGRES, retyped
from stockpot.functions.columns import lookup
from stockpot.functions.dialect import DATE_FORMAT_ELEMENTS
from stockpot.functions.text import (
    format_template,
    literal_pattern,
    replace_each,
    unicode_pattern,
)
from stockpot.operators.rewriting import RewriteRule

IS_ORACLE = "source_dialect = 'oracle'"
IS_POSTGRES = "source_dialect = 'postgres'"

# Constructs that neither target dialect supports, keyed by review flag.
COMMON_UNSUPPORTED_PATTERNS = {
    "outer_join": r"\(\+\)",
    "connect_by": r"\bCONNECT\s+BY\b",
    "merge": r"\bMERGE\s+INTO\b",
    "pseudo_column": r"\b(?:ROWID|ROWNUM|CURRVAL|NEXTVAL)\b",
    "procedural_code": r"\b(?:BEGIN|DECLARE|EXCEPTION|FUNCTION|DBMS_\w+)\b",
    "database_link": r"\w@\w",
    "materialized_view": r"\bMATERIALIZED\s+VIEW\b",
    "on_conflict": r"\bON\s+CONFLICT\b",
    "returning": r"\bRETURNING\b",
    "generate_series": r"\bGENERATE_SERIES\b",
    "json_operator": r"->|#>|@>",
    "xml": r"\bXMLTABLE\b",
    "extension": r"\b(?:pg_trgm|hstore|ltree|citext|pgcrypto|postgis)\b",
    "distinct_on": r"\bDISTINCT\s+ON\b",
}
# Functions and parameterized types with the same semantics in the source dialects and both targets.
_SHARED_FUNCTIONS = """
    ABS AVG CAST CEILING CHAR COALESCE CONCAT CONCAT_WS COUNT CUBE CUME_DIST DAY DECIMAL DENSE_RANK EXP FIRST_VALUE
    FLOOR GROUPING LAG LAST_VALUE LEAD LEFT LOG10 LOWER MAX MIN MONTH NTILE NULLIF NUMERIC PERCENT_RANK POWER RANK
    REPLACE REVERSE RIGHT ROLLUP ROUND ROW_NUMBER SIGN SQRT STRING_AGG SUBSTRING SUM TRIM UPPER YEAR
"""
_FORMAT_ELEMENT = "YYYY|YY|MON(?!TH)|MM|DD|HH24|HH12|HH|MI|SS"

type Replacement = str | Callable[[Column], Column]


@dataclass(frozen=True)
class TargetDialect:
    """Translation configuration for a target dialect.

    `rules` are applied in order to each flat group. A rule must mask any output containing parentheses or commas,
    unless it replaces the entire group. `leftovers` holds patterns for unsupported constructs in addition to
    `COMMON_UNSUPPORTED_PATTERNS`; these extra checks are skipped for scripts in the `native` dialects. `notes` holds
    patterns for comments that need review. `requote` converts a literal, quoted identifier or comment to target syntax.
    """

    rules: Sequence[RewriteRule]
    leftovers: Mapping[str, str]
    native: Sequence[str]
    notes: Mapping[str, str]
    requote: Callable[[Column], Column]


def pattern(regex: str) -> str:
    """Build a case-insensitive, Unicode-aware pattern for matching SQL."""
    return unicode_pattern(regex, ignore_case=True)


def rule(
    construct: str, regex: str, replacement: Replacement, only_if: str = ""
) -> RewriteRule:
    """Build a rule named after `construct`, a case-insensitive substring that must be present for it to apply."""
    return RewriteRule(
        construct,
        pattern(regex),
        replacement,
        only_if,
        clue=f"(?i){literal_pattern(construct)}",
    )


def computed_rule(
    construct: str,
    regex: str,
    num_groups: int,
    build_sql: Callable[..., Column],
    only_if: str = "",
) -> RewriteRule:
    """Build a rule that calls `build_sql` on the unmasked capture groups and masks the result.

    A null result leaves the match unchanged.
    """

    def rewrite_match(match: Column) -> Column:
        captures = (
            unmask_sql(regexp_extract(match, pattern(regex), index + 1))
            for index in range(num_groups)
        )
        return coalesce(mask_sql(build_sql(*captures)), match)

    return rule(construct, regex, rewrite_match, only_if)


def expression_rule(
    construct: str, regex: str, build_sql: Callable[[Column], Column], only_if: str = ""
) -> RewriteRule:
    """Build an operator rule that matches only complete expressions, so adjacent operators keep their operands."""
    expression_pattern = (
        f"({patterns.BEFORE_EXPRESSION})({regex}){patterns.EXPRESSION_END}"
    )
    prefix_pattern = pattern(rf"\A{patterns.BEFORE_EXPRESSION}")

    def rewrite_match(match: Column) -> Column:
        replacement = mask_sql(build_sql(regexp_replace(match, prefix_pattern, "")))
        return coalesce(
            concat(regexp_extract(match, prefix_pattern, 0), replacement), match
        )

    return rule(construct, expression_pattern, rewrite_match, only_if)


def unknown_function_pattern(known_functions: str) -> str:
    """Build a regex matching calls to functions that are neither in `known_functions` nor shared by all dialects."""
    known_pattern = "|".join((known_functions + _SHARED_FUNCTIONS).split())
    not_table_name = r"(?<!(?:INTO|TABLE|EXISTS|VIEW|WITH|REFERENCES)\s{1,20})"
    return rf"(?<![\w.])(?=[\w.]++\s*+\((?!\+\))){not_table_name}(?!\d|{patterns.KEYWORD}|(?:{known_pattern})\s*\()"


def cast_rules(
    build_cast: Callable[[Column, Column], Column],
) -> tuple[RewriteRule, RewriteRule]:
    """Return one rule for chained `::` casts, which have the highest precedence, and one for CAST expressions."""

    def rewrite_cast_chain(match: Column) -> Column:
        value = substring_index(match, "::", 1)
        sql_types = split(regexp_replace(match, r"\A.+?::", ""), "::")
        return mask_sql(
            aggregate(
                sql_types,
                value,
                lambda acc, sql_type: build_cast(acc, unmask_sql(sql_type)),
            )
        )

    return (
        rule(
            "::", rf"(?<![\w.:]){OPERAND}(?:::{TYPE})++(?!{SEALED})", rewrite_cast_chain
        ),
        computed_rule(
            "CAST",
            rf"\ACAST\s*+\(\s*+({ARGUMENT})\s*+(?<!\w)AS\s++({TYPE})\s*+\)\z",
            2,
            build_cast,
        ),
    )


def column_type_rule(type_mapping: Mapping[str, str]) -> RewriteRule:
    """Rename types only where a table's definition has them, since the same words also serve as column names."""
    column_def_pattern = pattern(
        rf"([(,]{WHITESPACE_OR_COMMENTS}{patterns.NAME_PART}\s++)({TYPE})"
    )

    def convert_column_type(column_def: Column) -> Column:
        name_prefix, sql_type = (
            regexp_extract(column_def, column_def_pattern, index) for index in (1, 2)
        )
        return concat(name_prefix, retyped(unmask_sql(sql_type), type_mapping))

    return rule(
        "TABLE",
        r"(?s)\ACREATE\s.*",
        lambda ddl: replace_each(ddl, column_def_pattern, convert_column_type),
    )


def concat_rules(
    null_skipping_template: str, null_propagating_concat: Callable[[Column], Column]
) -> list[RewriteRule]:
    """Build the rules for `||` concatenation.

    In Oracle, `||` skips nulls and has the same precedence as `+`. Elsewhere it propagates nulls and has lower precedence.
    """

    def split_operands(expr: Column) -> Column:
        return split(expr, r"\s*\|\|\s*")

    def build_concat_call(expr: Column) -> Column:
        return format_template(
            null_skipping_template, parts=array_join(split_operands(expr), ", ")
        )

    is_other_dialect = "source_dialect NOT IN ('oracle', 'mysql')"
    return [
        expression_rule(
            "||",
            rf"{SUM}(?:{WHITESPACE_OR_COMMENTS}\|\|{WHITESPACE_OR_COMMENTS}{PRODUCT})++",
            build_concat_call,
            IS_ORACLE,
        ),
        expression_rule(
            "||",
            rf"{SUM}(?:{WHITESPACE_OR_COMMENTS}\|\|{WHITESPACE_OR_COMMENTS}{SUM})++",
            lambda expr: null_propagating_concat(split_operands(expr)),
            is_other_dialect,
        ),
    ]


def json_field_rule(template: str) -> RewriteRule:
    """Build a rule for `document ->> 'key'`, where the key contains only word characters."""

    def build_sql(document: Column, key: Column) -> Column:
        return format_template(
            template,
            document=document,
            key=nullif(regexp_extract(key, r"\A'(\w+)'\z", 1), lit("")),
        )

    return computed_rule(
        "->>", rf"(?<![\w.:])({OPERAND})\s*+->>\s*+({SEALED})", 2, build_sql
    )


def date_pattern(date_format: Column) -> Column:
    """Convert a quoted date format to a Spark and T-SQL pattern, or return null if it has an unsupported element."""
    converted_format = replace_each(
        upper(date_format),
        _FORMAT_ELEMENT,
        lambda element: lookup(element, DATE_FORMAT_ELEMENTS),
    )
    return when(
        date_format.rlike(rf"(?i)\A'(?:{_FORMAT_ELEMENT}|[-/:., ])++'\z"),
        converted_format,
    )


def to_char_rule(template: str) -> RewriteRule:
    """Build a rule for TO_CHAR on dates. Month names follow the format's case: MON -> JAN, Mon -> Jan, mon -> jan."""

    def build_sql(value: Column, date_format: Column) -> Column:
        case_template = when(date_format.contains("MO"), "UPPER(%s)").when(
            date_format.contains("mo"), "LOWER(%s)"
        )
        sql = format_template(template, value=value, format=date_pattern(date_format))
        return when(sql.isNotNull(), printf(case_template.otherwise("%s"), sql))

    return computed_rule("TO_CHAR", call("TO_CHAR", ARGUMENT, SEALED), 2, build_sql)


def null_order_rule(prefilter_pattern: str) -> RewriteRule:
    """Build a rule that adds NULLS FIRST or NULLS LAST to sort keys in groups matching `prefilter_pattern`.

    This preserves the Oracle and PostgreSQL default of sorting null as the largest value.
    """
    clause_end = r"\s*+(?:[;)]|(?<![\w.])(?:LIMIT|OFFSET|FETCH|ROWS|RANGE|GROUPS|FOR)\s++(?!ASC|DESC|NULLS)[^,;)])"

    def add_null_ordering(sort_key: Column) -> Column:
        replacement = when(
            sort_key.rlike(pattern(rf"\bDESC{WHITESPACE_OR_COMMENTS}\z")),
            "$1 NULLS FIRST$2",
        ).otherwise("$1 NULLS LAST$2")
        rewritten_key = regexp_replace(
            sort_key, lit(rf"(?s)\A(.+?)({WHITESPACE_OR_COMMENTS})\z"), replacement
        )
        return when(
            sort_key.rlike(pattern(r"\bNULLS\s+(?:FIRST|LAST)\b")), sort_key
        ).otherwise(rewritten_key)

    order_by_pattern = rf"\bORDER\s+BY(?!\w)[^;()]+?(?={clause_end})"
    order_by_rule = rule(
        "ORDER",
        order_by_pattern,
        lambda clause: replace_each(clause, "[^,]+", add_null_ordering),
    )
    return replace(
        order_by_rule, only_if=ORACLE_OR_POSTGRES, clue=f"(?i){prefilter_pattern}"
    )


FROM_DUAL = rule("DUAL", r"\s+FROM\s+DUAL\b", "")
POSTGRES_LOG = rule("LOG", call("LOG", ARGUMENT), "LOG10($1)", IS_POSTGRES)
# Oracle returns null if any argument is null, whereas both targets ignore null arguments.
ORACLE_GREATEST_LEAST_RULES = [
    rule(name, rf"\A{name}\s*+\(", f"$0{note('null_argument')}", IS_ORACLE)
    for name in ("GREATEST", "LEAST")
]
ORDERED_STRING_AGG = rule(
    "STRING_AGG",
    r"(?s)\A(STRING_AGG\s*+\(.*?)\s++(ORDER\s+BY\s.*)\)\z",
    "$1) WITHIN GROUP ($2)",
)
