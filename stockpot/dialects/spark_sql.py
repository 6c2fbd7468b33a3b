"""Rules for translating Oracle, PostgreSQL and MySQL scripts to Spark SQL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    expr,
    greatest,
    lit,
    regexp_replace,
    replace,
    substr,
    when,
)

from stockpot.dialects import rules
from stockpot.dialects.patterns import (
    ARGUMENT,
    FACTOR,
    WHITESPACE_OR_COMMENTS,
    OPERAND,
    NAME_PART,
    SEALED,
    call,
)
from stockpot.dialects.rules import (
    IS_ORACLE,
    IS_POSTGRES,
    TargetDialect,
    computed_rule,
    rule,
)
from stockpot.dialects.sealing import note, mask_sql, mask_constant, unmask_sql
from stockpot.dialects.types import ORACLE_OR_POSTGRES, SPARK_COLUMN_TYPES, spark_cast
from stockpot.functions.columns import first_matching_label, record
from stockpot.functions.text import format_template, find_all, in_backticks

# Spark functions and parameterized types that the rules emit or that have the same semantics in the source dialects.
_FUNCTIONS = """
    ARRAY ASCII BOOL_AND BOOL_OR BTRIM CEIL CHR CORR CURRENT_TIMESTAMP DATE_FORMAT DATE_TRUNC DAYOFWEEK DECODE EXTRACT
    GET_JSON_OBJECT GREATEST INSTR LAST_DAY LEAST LENGTH LISTAGG LN LOG LPAD MD5 MEDIAN MOD NOW NTH_VALUE NVL NVL2
    PERCENTILE_CONT PERCENTILE_DISC POSITION RPAD SPLIT_PART STDDEV STDDEV_POP STDDEV_SAMP SUBSTR TO_TIMESTAMP_NTZ
    TRANSLATE VARCHAR VARIANCE VAR_POP VAR_SAMP
"""
# Numeric types inferred from SQL text, in promotion order. A product takes the highest type among its factors.
_INT, _BIGINT, _UNKNOWN, _FRACTIONAL = range(4)
_CAST_CHAIN, _CAST = rules.cast_rules(spark_cast)


def _infer_numeric_type(factor: Column) -> Column:
    type_patterns = {
        _INT: r"\d{1,9}|CAST\(.* AS (?:SMALLINT|INT|INTEGER)\)|LENGTH\s*\(.*\)",
        _BIGINT: r"\d{10,18}|CAST\(.* AS BIGINT\)|COUNT\s*\(.*\)",
        _FRACTIONAL: r"\d+\.\d+|CAST\(.* AS (?:DECIMAL|NUMERIC|DOUBLE|REAL)[\d\s,()]*\)|(?:AVG|SQRT|LN|EXP)\s*\(.*\)",
    }
    sql = unmask_sql(factor)
    conditions = {
        numeric_type: sql.rlike(rf"(?is)\A[-+*/%\s]*(?:{regex})\s*\z")
        for numeric_type, regex in type_patterns.items()
    }
    return first_matching_label(conditions, _UNKNOWN)


def _rewrite_integer_division(product: Column) -> Column:
    """Preserve PostgreSQL's truncating integer division, adding a review comment where types cannot be inferred."""

    def append_factor(acc: Column, factor: Column) -> Column:
        result_type = greatest(acc["kind"], _infer_numeric_type(factor))
        integer_division = format_template(
            "CAST({dividend} DIV {divisor} AS {size})",
            dividend=acc["text"],
            divisor=substr(factor, lit(2)),
            size=when(result_type == _INT, "INT").when(
                result_type == _BIGINT, "BIGINT"
            ),
        )
        is_division = factor.startswith("/")
        review_comment = when(
            is_division & (result_type == _UNKNOWN), f" {note('integer_division')}"
        )
        return record(
            text=coalesce(
                when(is_division, integer_division),
                concat_ws("", acc["text"], factor, review_comment),
            ),
            kind=result_type,
        )

    return mask_sql(
        aggregate(
            find_all(product, "[*/%]?[^*/%]+"),
            record(text="", kind=_INT),
            append_factor,
        )["text"]
    )


def _cast_rank_to_bigint(window_function: Column) -> Column:
    is_rank = window_function.rlike(r"(?i)\A(?:ROW_NUMBER|RANK|DENSE_RANK)\s*\(")
    return when(
        is_rank, format_template("CAST({rank} AS BIGINT)", rank=window_function)
    )


def _to_date(value: Column, date_format: Column) -> Column:
    timestamp_sql = format_template(
        "to_timestamp_ntz({value}, {format})",
        value=value,
        format=rules.date_pattern(date_format),
    )
    preserves_time = expr(IS_ORACLE) & date_format.rlike("(?i)HH|MI|SS")
    return when(preserves_time, timestamp_sql).otherwise(
        format_template("CAST({moment} AS DATE)", moment=timestamp_sql)
    )


def _convert_quoting(piece: Column) -> Column:
    """Convert quoting for Spark, which treats double-quoted text as a string and backslash as an escape character.

    Optimizer hints from the source dialect become regular comments.
    """
    return (
        when(~expr(ORACLE_OR_POSTGRES), piece)
        .when(piece.startswith('"'), in_backticks(btrim(piece, lit('"'))))
        .when(piece.startswith("'"), replace(piece, lit("\\"), lit("\\\\")))
        .otherwise(regexp_replace(piece, r"\A/\*\+", "/* "))
    )


_OPERATOR_RULES = [
    rule("SYS", r"\b(?:SYSDATE|SYSTIMESTAMP)\b", mask_constant("current_timestamp()")),
    computed_rule(
        "OVER",
        rf"({SEALED}\s*+OVER\s*+{NAME_PART})",
        1,
        _cast_rank_to_bigint,
        IS_POSTGRES,
    ),
    _CAST_CHAIN,
    rules.json_field_rule("get_json_object({document}, '$.{key}')"),
    rule(
        "/",
        rf"(?<![\w.:]){OPERAND}(?:{WHITESPACE_OR_COMMENTS}[*/%]{WHITESPACE_OR_COMMENTS}{FACTOR})++",
        _rewrite_integer_division,
        IS_POSTGRES,
    ),
    rule("/", "/", f"/ {note('integer_division')}", IS_POSTGRES),
    *rules.concat_rules(
        "concat_ws('', {parts})",
        lambda operands: format_template(
            "concat({all})", all=array_join(operands, ", ")
        ),
    ),
    rules.null_order_rule("ORDER"),
    rules.FROM_DUAL,
]
_GROUP_RULES = [
    _CAST,
    rules.column_type_rule(SPARK_COLUMN_TYPES),
    rules.POSTGRES_LOG,
    rules.ORDERED_STRING_AGG,
    rule("ARRAY", r"(?s)\AARRAY\s*\[(.*)\]\z", "array($1)"),
    rule("CONCAT", r"\ACONCAT\s*\(", "concat_ws('', ", ORACLE_OR_POSTGRES),
    rule("IFNULL", r"\AIFNULL\s*\(", "coalesce("),
    rule("TRIM", call("LTRIM", ARGUMENT), "trim(LEADING ' ' FROM $1)"),
    rule("TRIM", call("RTRIM", ARGUMENT), "trim(TRAILING ' ' FROM $1)"),
    *rules.ORACLE_GREATEST_LEAST_RULES,
    # PostgreSQL treats positions below 1 as before the first character; Spark counts negative positions from the end.
    rule(
        "SUBSTR",
        r"\ASUBSTR(?:ING)?\s*\([^,]*?(?:,|\sFROM\s)\s*+(?=[-0])",
        f"$0{note('text_position')}",
        IS_POSTGRES,
    ),
    rule("DOW", call("EXTRACT", rf"DOW\s+FROM\s+({ARGUMENT})"), "(dayofweek($2) - 1)"),
    rule("TO_NUMBER", call("TO_NUMBER", ARGUMENT), "CAST($1 AS DOUBLE)"),
    computed_rule(
        "TO_DATE",
        call("TO_DATE", ARGUMENT, SEALED),
        2,
        _to_date,
        "source_dialect <> 'hive'",
    ),
    rules.to_char_rule("date_format({value}, {format})"),
    # Shifting by one day maps a month-end date to the end of the resulting month, matching Oracle.
    rule(
        "ADD_MONTHS",
        call("ADD_MONTHS", ARGUMENT, ARGUMENT),
        "greatest($1 + INTERVAL 1 MONTH * ($2), $1 + INTERVAL 1 DAY + INTERVAL 1 MONTH * ($2) - INTERVAL 1 DAY)",
        IS_ORACLE,
    ),
]

SPARK_SQL = TargetDialect(
    rules=[*_OPERATOR_RULES, *_GROUP_RULES],
    leftovers={
        "untranslated_function": rules.unknown_function_pattern(_FUNCTIONS),
        "untranslated_operator": r"::|\|\||[~^]|\bSIMILAR\b",
        "date_field": r"\bEXTRACT\s*\(\s*+(?!(?:YEAR|QUARTER|MONTH|WEEK|DAY|DOY|HOUR|MINUTE|SECOND)\s)",
        "aggregate_clause": r"\)\s*KEEP\s*\(",
        "array": r"\[",
        "identity": r"\b(?:BIG)?SERIAL\b",
        "paging": r"\b(?:FETCH\s+(?:NEXT|FIRST)|TOP\s+\d+)\b",
        "for_xml": r"\bFOR\s+XML\b",
    },
    native=["hive"],
    notes={},
    requote=_convert_quoting,
)
