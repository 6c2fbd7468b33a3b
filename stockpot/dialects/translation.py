"""Translate a column of SQL scripts between dialects.

Translation uses regex rules instead of a parser, so it also handles scripts that a parser would reject. The innermost
groups are repeatedly rewritten and masked until the entire script is masked, so nesting depth is unlimited.
Untranslated constructs are flagged, as are functions not known to have the same semantics in the target dialect.
Behavior that depends on column types cannot be checked, so an unflagged script is not guaranteed to be correct.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    elt,
    explode,
    lit,
    regexp_replace,
    sequence,
    when,
)

from stockpot.dialects.patterns import (
    COMMENT,
    FLAT_GROUP,
    QUOTED_IDENTIFIER,
    SEALED,
    STRING_LITERAL,
)
from stockpot.dialects.rules import COMMON_UNSUPPORTED_PATTERNS, TargetDialect, pattern
from stockpot.dialects.sealing import (
    COMMENT_DELIMITERS,
    RESERVED_CHARACTER,
    mask_sql,
    unmask_sql,
)
from stockpot.dialects.spark_sql import SPARK_SQL
from stockpot.dialects.tsql import TSQL
from stockpot.errors import DefinitionError
from stockpot.functions.columns import all_matching_labels, array_or_empty
from stockpot.functions.text import (
    count_matches,
    format_template,
    find_all,
    replace_each,
)

TARGETS = {"tsql": TSQL, "spark": SPARK_SQL}

# Match line comments with their trailing newline so that a rewrite cannot accidentally comment out code.
_QUOTED_OR_COMMENT = rf"{STRING_LITERAL}|{QUOTED_IDENTIFIER}|--[^\n]*+\n|{COMMENT}"


def validate_dialect(target_dialect: str) -> None:
    """Raise `DefinitionError` if the dialect is not in `TARGETS`."""
    if target_dialect not in TARGETS:
        raise DefinitionError(
            f"unknown target dialect {target_dialect!r}; expected one of {', '.join(TARGETS)}"
        )


def translate(scripts_df: DataFrame, script_col: str, target_dialect: str) -> DataFrame:
    """Translate `script_col` from each row's `source_dialect` to 'tsql' or 'spark', adding review flags as `leftovers`.

    Text in literals, quoted identifiers and comments is not treated as code. Scripts with unbalanced parentheses or
    CASE blocks, or with characters reserved for masking, are left untranslated and flagged 'unreadable'.
    """
    validate_dialect(target_dialect)
    target = TARGETS[target_dialect]
    script, code = col(script_col), col("_code")
    # Use a generator so the rewrite is evaluated once per row, however often downstream expressions reference it.
    masked_df = scripts_df.withColumn(
        "_sealed", explode(array(_rewrite_nested_groups(script, target)))
    )
    is_fully_masked = col("_sealed").rlike(rf"\A{SEALED}\z")
    unmasked_sql = regexp_replace(unmask_sql(col("_sealed")), r"\A\(|\n\)\z", "")
    translated_df = masked_df.withColumn(
        script_col, when(is_fully_masked, unmasked_sql).otherwise(script)
    )
    is_non_native = ~col("source_dialect").isin(*target.native)
    flags = {
        "unreadable": script.isNotNull() & ~is_fully_masked.eqNullSafe(True),
        **{
            flag: code.rlike(pattern(regex))
            for flag, regex in COMMON_UNSUPPORTED_PATTERNS.items()
        },
        **{
            flag: is_non_native & code.rlike(pattern(regex))
            for flag, regex in target.leftovers.items()
        },
        **{flag: script.rlike(regex) for flag, regex in target.notes.items()},
    }
    inline_flags = array_distinct(
        array_or_empty(find_all(script, r"/\* review: (\w+) \*/", 1))
    )
    stripped_sql = replace_each(
        script,
        _QUOTED_OR_COMMENT,
        lambda token: when(_is_comment(token), " ").otherwise("''"),
    )
    output_exprs = {
        script_col: replace_each(script, _QUOTED_OR_COMMENT, target.requote),
        "leftovers": concat(all_matching_labels(flags), inline_flags),
    }
    return (
        translated_df.withColumn("_code", stripped_sql)
        .withColumns(output_exprs)
        .drop("_sealed", "_code")
    )


def translate_to_spark_sql(spark: SparkSession, script: str, dialect: str) -> str:
    """Translate one 'oracle' or 'postgres' script to Spark SQL, raising `DefinitionError` if it has review flags."""
    script_df = spark.range(1, numPartitions=1).withColumns(
        {"script": lit(script), "source_dialect": lit(dialect)}
    )
    translated_df = translate(script_df, "script", "spark")
    unknown_call_pattern = pattern(
        rf"{SPARK_SQL.leftovers['untranslated_function']}[\w.]+"
    )
    result = translated_df.withColumn(
        "calls",
        find_all(
            regexp_replace("script", _QUOTED_OR_COMMENT, " "), unknown_call_pattern
        ),
    ).first()
    if result.leftovers:
        constructs = ", ".join(dict.fromkeys([*result.leftovers, *result.calls]))
        raise DefinitionError(
            f"the {dialect} script has to be rewritten by hand: {constructs}"
        )
    return result.script


def _is_comment(token: Column) -> Column:
    return token.rlike(r"\A[-/]")


def _rewrite_nested_groups(script: Column, target: TargetDialect) -> Column:
    """Wrap the script in parentheses, then rewrite and mask each balanced group, innermost first.

    Returns null if the opening and closing parenthesis counts differ or the script contains reserved characters.
    """

    def mask_token(token: Column) -> Column:
        return when(_is_comment(token), mask_sql(token, COMMENT_DELIMITERS)).otherwise(
            mask_sql(token)
        )

    def apply_rule(group: Column, rule_index: Column) -> Column:
        return elt(rule_index, *(rule.apply(group) for rule in target.rules))

    def rewrite_group(group: Column) -> Column:
        return mask_sql(
            aggregate(sequence(lit(1), lit(len(target.rules))), group, apply_rule)
        )

    def rewrite_innermost_groups(sql: Column, _level: Column) -> Column:
        return when(
            sql.startswith("("), replace_each(sql, pattern(FLAT_GROUP), rewrite_group)
        ).otherwise(sql)

    masked_sql = replace_each(
        format_template("({script}\n)", script=script), _QUOTED_OR_COMMENT, mask_token
    )
    # The number of groups is an upper bound on the nesting depth.
    levels = sequence(lit(0), count_matches(script, r"(?i)[(\[]|CASE"))
    is_translatable = (
        count_matches(masked_sql, r"\(") == count_matches(masked_sql, r"\)")
    ) & ~script.rlike(RESERVED_CHARACTER)
    return when(
        is_translatable, aggregate(levels, masked_sql, rewrite_innermost_groups)
    )
