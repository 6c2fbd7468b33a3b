"""Spark expressions for text spans. `start` and `end` are zero-based code point offsets, with `end` exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from stockpot.functions.columns import evaluate_once, record


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(get(acc, index - stride), value)
            ).otherwise(value),
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(steps, items, scan_step)

    return evaluate_once(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a `value`. Matches must not be empty.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda acc, length: acc + length)
        spans = zip_with(
            matches,
            ends,
            lambda value, end: record(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), build_spans)


def redact(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each span with `marker`, merging overlapping or adjacent spans. Null text stays null.

    The spans must be sorted by `start`.
    """

    def replace_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            gap = substring(text, prev_end + 1, span["start"] - prev_end)
            return when(
                (index == 0) | (span["start"] > prev_end), concat(gap, lit(marker))
            )

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_fragment), ""), suffix)

    def apply_redactions(sorted_spans: Column) -> Column:
        redacted = evaluate_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: replace_spans(sorted_spans, max_ends),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return evaluate_once(spans, apply_redactions)
