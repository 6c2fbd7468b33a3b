"""Aggregations, including exact percentiles and ordered lists, which Spark would compute in one task per group."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    floor,
    lit,
    max_by,
    min_by,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import column, columns, alias_columns
from stockpot.operators.joins import join_summary
from stockpot.operators.ordering import SortKey, asc, with_global_row_number
from stockpot.operators.windows import WindowColumn, with_window_columns

LIST_PIECE_ROWS = 10_000


def _mean(value: Column) -> Column:
    """Return the mean as a double. Spark's built-in `avg` rounds the mean of decimals to a limited scale."""
    return try_divide(F.sum(value).cast("double"), count(value))


# Functions that Spark partially aggregates before the shuffle, using a fixed-size buffer.
SIMPLE_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "count": count,
    "count_distinct": count_distinct,
    "approx_count_distinct": approx_count_distinct,
    "sum": F.sum,
    "avg": _mean,
    "min": F.min,
    "max": F.max,
    "stddev": stddev_samp,
    "variance": var_samp,
}
_FIRST_LAST_FUNCTIONS = {"first": min_by, "last": max_by}
_PERCENTILE_FUNCTIONS = ("median", "percentile")
_LISTAGG_FUNCTIONS = ("listagg", "listagg_distinct")


@dataclass(frozen=True)
class Aggregation:
    """An aggregation spec: apply `function` to the column `value` (or count rows if unset) and alias it as `name`.

    `order` applies to first, last and listagg, `fraction` to percentile, and `separator` to both listagg functions.
    """

    name: str
    function: str
    value: str | None = None
    order: tuple[SortKey, ...] = ()
    fraction: float = 0.5
    separator: str = ", "

    def __post_init__(self) -> None:
        if self.function not in (
            *SIMPLE_FUNCTIONS,
            *_FIRST_LAST_FUNCTIONS,
            *_PERCENTILE_FUNCTIONS,
            *_LISTAGG_FUNCTIONS,
        ):
            raise DefinitionError(f"unknown aggregation {self.function!r}")
        if self.value is None and self.function != "count":
            raise DefinitionError(f"aggregation {self.function!r} needs a column")
        if self.function in _FIRST_LAST_FUNCTIONS and (
            not self.order or any(key.descending for key in self.order)
        ):
            raise DefinitionError(
                f"aggregation {self.function!r} needs ascending order columns"
            )


def aggregate(
    frame: DataFrame, keys: Sequence[str], aggregations: Sequence[Aggregation]
) -> DataFrame:
    """Aggregate to one row per group, or to a single row if `keys` is empty. Groups with null keys are retained."""
    if not keys and not aggregations:
        raise DefinitionError("grouping needs group columns or aggregations")
    agg_exprs = {"_rows": count("*")}
    fractions_by_column = {}
    summaries = []
    for spec in aggregations:
        if spec.function in SIMPLE_FUNCTIONS:
            agg_exprs[spec.name] = SIMPLE_FUNCTIONS[spec.function](
                column(spec.value) if spec.value else lit(1)
            )
        elif spec.function in _FIRST_LAST_FUNCTIONS:
            agg_exprs[spec.name] = _FIRST_LAST_FUNCTIONS[spec.function](
                column(spec.value), _ascending_key(spec.order)
            )
        elif spec.function in _PERCENTILE_FUNCTIONS:
            fractions_by_column.setdefault(spec.value, {})[spec.name] = (
                spec.fraction if spec.function == "percentile" else 0.5
            )
        elif spec.function == "listagg_distinct":
            agg_exprs[spec.name] = _listagg_distinct(column(spec.value), spec.separator)
        else:
            order = spec.order or [asc(spec.value)]
            summaries.append(
                ordered_listagg(
                    frame, keys, spec.value, order, spec.name, spec.separator
                )
            )
    for value, fractions in fractions_by_column.items():
        percentiles_df = percentiles(frame, keys, value, fractions)
        summaries.append(
            percentiles_df.withColumns(
                {name: column(name).cast("double") for name in fractions}
            )
        )

    result = frame.groupBy(*columns(keys)).agg(*alias_columns(agg_exprs))
    for summary in summaries:
        result = join_summary(result, summary, keys)
    return result.select(*columns([*keys, *(spec.name for spec in aggregations)]))


def _ascending_key(order: Sequence[SortKey]) -> Column:
    sort_exprs = []
    for key in order:
        sort_exprs += (
            [column(key.name).isNull(), column(key.name)]
            if key.nulls_last
            else [column(key.name)]
        )
    return struct(*sort_exprs)


def _listagg_distinct(value: Column, separator: str) -> Column:
    """Concatenate sorted distinct values. Deduplicating before the shuffle bounds each buffer by the result size."""
    values = sort_array(collect_set(value)).cast("array<string>")
    return when(count(value) > 0, array_join(values, separator))


def percentiles(
    frame: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles (PERCENTILE_CONT) for groups with non-null values.

    A distributed cumulative sum of the counts per distinct value locates the values on either side of each
    percentile position. Decimal inputs produce decimal results.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise DefinitionError("a percentile is a fraction between 0 and 1")
    non_null = frame.filter(column(value).isNotNull())
    counts = non_null.groupBy(*columns(keys), column(value).alias("_value")).agg(
        count("*").alias("_ties")
    )
    totals = [
        WindowColumn("_through", "sum", "_ties"),
        WindowColumn("_size", "sum", "_ties", following=None),
    ]
    cumulative_counts = with_window_columns(counts, keys, [asc("_value")], totals)

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("_through") > index, col("_value")))

    def interpolate(fraction: float) -> Column:
        index = (col("_size") - 1) * lit(Decimal(str(fraction)))
        lower = get_value_at(floor(index))
        upper = get_value_at(ceil(index))
        return lower + (upper - lower) * F.max(index % 1)

    agg_exprs = {name: interpolate(fraction) for name, fraction in fractions.items()}
    return cumulative_counts.groupBy(*columns(keys)).agg(*alias_columns(agg_exprs))


def ordered_listagg(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    order: Sequence[SortKey],
    name: str,
    separator: str = ", ",
) -> DataFrame:
    """Concatenate each group's non-null values in order (LISTAGG), omitting groups that have none.

    Large groups are sorted and concatenated in chunks across many tasks. Only the concatenated chunks are
    collected into the group's output row.
    """

    def concat_ordered(sort_col: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(sort_col, "_text")))["_text"], separator
        )

    required_columns = dict.fromkeys([*keys, *(key.name for key in order)])
    strings = frame.filter(column(value).isNotNull()).select(
        *columns(required_columns), column(value).cast("string").alias("_text")
    )
    numbered = with_global_row_number(strings, [*map(asc, keys), *order], "_position")
    chunk_id = floor(col("_position") / LIST_PIECE_ROWS).alias("_piece")
    chunks = numbered.groupBy(*columns(keys), chunk_id).agg(
        concat_ordered("_position").alias("_text")
    )
    return chunks.groupBy(*columns(keys)).agg(
        when(count("*") > 0, concat_ordered("_piece")).alias(name)
    )
