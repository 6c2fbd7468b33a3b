"""Clean data with an ordered list of steps. Spark collapses all steps into a single pass without a shuffle."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    replace,
    split,
    substring,
    upper,
)
from pyspark.sql.types import StringType

from stockpot.errors import DefinitionError
from stockpot.functions.columns import column, quoted, get_column_type
from stockpot.functions.text import literal_pattern
from stockpot.operators.filters import build_predicate, typed_literal
from stockpot.sources.types import parse_declared_type

log = logging.getLogger(__name__)

type Step = Mapping[str, Any]

# Matches a string literal or [column] reference in a formula. Brackets directly after a value are a subscript.
_OPERAND = re.compile(r"'(?:[^']|'')*'|(?<![\w\])`])\[([^\]]+)\]")


def _transform_column(
    frame: DataFrame, step: Step, transform: Callable[[Column], Column]
) -> DataFrame:
    return frame.withColumn(step["column"], transform(column(step["column"])))


def _rename(frame: DataFrame, step: Step) -> DataFrame:
    return frame.withColumnRenamed(step["column"], step["newName"])


def _delete_column(frame: DataFrame, step: Step) -> DataFrame:
    return frame.drop(step["column"])


def _filter(frame: DataFrame, step: Step) -> DataFrame:
    """Keep rows matching the predicate or, with `invert`, rows where it is false or null."""
    predicate = build_predicate(
        frame, step["column"], step.get("operator", "="), step.get("value", "")
    )
    return frame.filter(
        ~predicate.eqNullSafe(True) if step.get("invert") else predicate
    )


def _fill_empty(frame: DataFrame, step: Step) -> DataFrame:
    fill_value = typed_literal(
        step.get("value", ""), get_column_type(frame, step["column"])
    )
    return _transform_column(frame, step, lambda value: coalesce(value, fill_value))


def _uppercase(frame: DataFrame, step: Step) -> DataFrame:
    return _transform_column(frame, step, upper)


def _lowercase(frame: DataFrame, step: Step) -> DataFrame:
    return _transform_column(frame, step, lower)


def _find_replace(frame: DataFrame, step: Step) -> DataFrame:
    search = lit(step.get("find", ""))
    replacement = lit(step.get("replace", ""))
    return _transform_column(
        frame, step, lambda text: replace(text, search, replacement)
    )


def _cast_column(frame: DataFrame, step: Step) -> DataFrame:
    """Cast a column. Values that cannot be cast become null, and strings are truncated to the declared length."""
    data_type, max_length = parse_declared_type(step.get("newType"))
    converted = _transform_column(frame, step, lambda value: value.try_cast(data_type))
    return (
        _transform_column(converted, step, lambda text: substring(text, 1, max_length))
        if max_length
        else converted
    )


def _split_column(frame: DataFrame, step: Step) -> DataFrame:
    parts = split(column(step["column"]), literal_pattern(step.get("delimiter", ",")))
    return frame.withColumn(step.get("outputColumn", f"{step['column']}_parts"), parts)


def _apply_formula(frame: DataFrame, step: Step) -> DataFrame:
    """Evaluate a Spark SQL expression in which `[name]` references a column.

    A formula consisting only of string operands joined by `+` is treated as concatenation.
    """
    formula = step["expression"]
    operands = list(_OPERAND.finditer(formula))

    def to_sql(operand: re.Match) -> str:
        return quoted(operand[1]) if operand[1] else operand[0]

    def is_string(operand: re.Match) -> bool:
        return not operand[1] or isinstance(
            get_column_type(frame, operand[1]), StringType
        )

    if re.fullmatch(r"(\s*\+)+\s*", _OPERAND.sub("", formula)) and all(
        map(is_string, operands)
    ):
        sql = " || ".join(map(to_sql, operands))
    else:
        sql = _OPERAND.sub(to_sql, formula)
    return frame.withColumn(
        step.get("outputColumn", step.get("column", "computed")), expr(sql)
    )


STEP_HANDLERS: dict[str, Callable[[DataFrame, Step], DataFrame]] = {
    "rename": _rename,
    "delete_column": _delete_column,
    "remove_column": _delete_column,
    "filter": _filter,
    "filter_rows": _filter,
    "remove_rows": _filter,
    "fill_empty": _fill_empty,
    "fill_na": _fill_empty,
    "uppercase": _uppercase,
    "lowercase": _lowercase,
    "find_replace": _find_replace,
    "type_change": _cast_column,
    "split_column": _split_column,
    "formula": _apply_formula,
}


def prepare(
    frame: DataFrame, steps: Sequence[Step], skip_unknown: bool = False
) -> DataFrame:
    """Apply the steps in order, each to the output of the previous step.

    An unknown step type raises `DefinitionError` or, with `skip_unknown`, is logged and skipped.
    """
    for step_number, step in enumerate(steps, start=1):
        step_type = step.get("type", "").lower()
        if step_type in STEP_HANDLERS:
            frame = STEP_HANDLERS[step_type](frame, step)
        elif skip_unknown:
            log.warning(
                "skipping step %d, whose type %r is unknown", step_number, step_type
            )
        else:
            raise DefinitionError(
                f"step {step_number} has the unknown type {step_type!r}"
            )
    return frame
