"""Window functions that scale to groups of any size.

Spark's built-in windows process each group in a single task. This module numbers rows in window order, splits them
into equal-sized blocks regardless of group, and evaluates the window within each block. Neighbouring rows needed by
an offset or sliding frame are replicated into the block. For a group that spans block boundaries, the result is
combined with partial aggregates from its other blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import column, columns, alias_columns
from stockpot.operators.joins import join_summary
from stockpot.operators.ordering import SortKey, asc, number_rows

RANKING_FUNCTIONS = ("rank", "dense_rank", "percent_rank", "cume_dist")
NUMBERING_FUNCTIONS = ("row_number", "ntile")
OFFSET_FUNCTIONS = ("lag", "lead")
AGGREGATE_FUNCTIONS = ("count", "sum", "avg", "min", "max", "first_value", "last_value")

# Blocks are hash-partitioned across tasks; using several per task reduces skew from collisions.
_BLOCKS_PER_TASK = 4
# Maps each aggregate to its (partial aggregation, merge) functions.
_PARTIAL_AGGREGATES = {
    "count": (count, F.sum),
    "sum": (F.sum, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
}


@dataclass(frozen=True)
class WindowColumn:
    """Specification of an output column `name` that applies `function` to the column `value`.

    `offset` is the lag or lead offset, and `buckets` is the ntile bucket count. An aggregate's window frame runs
    from `preceding` rows before to `following` rows after the current row; None means unbounded.
    """

    name: str
    function: str
    value: str | None = None
    offset: int = 1
    buckets: int = 4
    preceding: int | None = None
    following: int | None = 0

    def __post_init__(self) -> None:
        if self.function not in (
            *RANKING_FUNCTIONS,
            *NUMBERING_FUNCTIONS,
            *OFFSET_FUNCTIONS,
            *AGGREGATE_FUNCTIONS,
        ):
            raise DefinitionError(f"unknown window function {self.function!r}")
        if self.value is None and self.function not in (
            *RANKING_FUNCTIONS,
            *NUMBERING_FUNCTIONS,
            "count",
        ):
            raise DefinitionError(f"window function {self.function!r} needs a column")
        if (
            self.buckets < 1
            or min(self.offset, self.preceding or 0, self.following or 0) < 0
        ):
            raise DefinitionError(
                f"window column {self.name!r} has a negative distance or no buckets"
            )

    @property
    def reach(self) -> int:
        """The largest bounded row offset that the function reads in either direction."""
        if self.function in OFFSET_FUNCTIONS:
            return self.offset
        return max(self.preceding or 0, self.following or 0)


def with_window_columns(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    wanted: Sequence[WindowColumn],
    tie_break: Sequence[SortKey] = (),
) -> DataFrame:
    """Add window columns partitioned by `keys` and sorted by `order`. With no keys, the window covers all rows.

    Rows that tie on `order` get the same rank. All other functions resolve ties with `tie_break`.
    """
    if not order:
        raise DefinitionError("a window needs at least one order column")
    conflicting_names = {name.lower() for name in frame.columns} & {
        spec.name.lower() for spec in wanted
    }
    if conflicting_names:
        raise DefinitionError(
            f"the input already has a column {min(conflicting_names)!r}"
        )
    ranking_specs = [spec for spec in wanted if spec.function in RANKING_FUNCTIONS]
    other_specs = [spec for spec in wanted if spec.function not in RANKING_FUNCTIONS]
    result = (
        _BlockedWindow(frame, keys, [*order, *tie_break]).compute(other_specs)
        if other_specs
        else frame
    )
    if ranking_specs:
        join_keys = list(dict.fromkeys([*keys, *(key.name for key in order)]))
        tie_counts = frame.groupBy(*columns(join_keys)).agg(count("*").alias("_ties"))
        result = join_summary(
            result, _compute_rankings(tie_counts, keys, order, ranking_specs), join_keys
        )
    return result.select(*columns([*frame.columns, *(spec.name for spec in wanted)]))


def _compute_rankings(
    tie_counts: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    wanted: Sequence[WindowColumn],
) -> DataFrame:
    """Compute rankings from the row count of each distinct sort value, since tied rows share a rank."""
    cumulative_df = _BlockedWindow(tie_counts, keys, order).compute(
        [
            WindowColumn("_distinct", "row_number"),
            WindowColumn("_through", "sum", "_ties"),
            WindowColumn("_size", "sum", "_ties", following=None),
        ]
    )
    preceding_count = col("_through") - col("_ties")
    group_size = col("_size")
    expressions = {
        "rank": preceding_count + 1,
        "dense_rank": col("_distinct"),
        "percent_rank": preceding_count / greatest(group_size - 1, lit(1)),
        "cume_dist": col("_through") / group_size,
    }
    return cumulative_df.withColumns(
        {spec.name: expressions[spec.function] for spec in wanted}
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ntile(row_number: Column, group_size: Column, num_buckets: int) -> Column:
    """Return the ntile bucket for `row_number`. The first `group_size % num_buckets` buckets get one extra row."""
    base_size = _integer_divide(group_size, num_buckets)
    num_large_buckets = group_size % num_buckets
    in_large_bucket = row_number <= num_large_buckets * (base_size + 1)
    small_bucket_index = _integer_divide(
        row_number - 1 - num_large_buckets, greatest(base_size, lit(1))
    )
    return (
        when(in_large_bucket, _integer_divide(row_number - 1, base_size + 1)).otherwise(
            small_bucket_index
        )
        + 1
    ).cast("int")


class _BlockedWindow:
    """A window evaluated in blocks. Each row belongs to block `_home` and may be replicated to another `_block`."""

    def __init__(
        self, frame: DataFrame, keys: Sequence[str], order: Sequence[SortKey]
    ) -> None:
        self._input_columns = frame.columns
        self._keys = list(keys) or ["_everything"]
        keyed_df = frame if keys else frame.withColumn("_everything", lit(True))
        numbered = number_rows(
            keyed_df, [*map(asc, keys), *order], "_position", start=0
        )
        self._block_size = max(
            1, math.ceil(numbered.total / (numbered.ranges * _BLOCKS_PER_TASK))
        )
        self._rows = numbered.rows.withColumn("_home", self._block_of(col("_position")))
        self._window = Window.partitionBy("_block", *columns(self._keys)).orderBy(
            "_position"
        )
        self._carried: list[tuple[str, Column]] = []

    def compute(self, wanted: Sequence[WindowColumn]) -> DataFrame:
        """Return the input rows with the requested window columns added."""
        expressions = {spec.name: self._expression(spec) for spec in wanted}
        overlap = max(spec.reach for spec in wanted)
        position = col("_position")
        blocks = sequence(
            self._block_of(greatest(position - overlap, lit(0))),
            self._block_of(position + overlap),
        )
        df = self._rows.withColumn(
            "_block", explode(blocks) if overlap else col("_home")
        )
        if self._carried:
            df = join_summary(
                df, broadcast(self._carried_totals()), ["_home", *self._keys]
            )
        result = df.withColumns(expressions).filter(col("_block") == col("_home"))
        return result.select(*columns([*self._input_columns, *expressions]))

    def _block_of(self, position: Column) -> Column:
        return _integer_divide(position, self._block_size)

    def _expression(self, spec: WindowColumn) -> Column:
        value = column(spec.value) if spec.value else lit(1)
        bounds = (spec.preceding, spec.following)
        match spec.function:
            case "row_number":
                return self._aggregate("count", lit(1), None, 0)
            case "ntile":
                row_number = self._aggregate("count", lit(1), None, 0)
                return _ntile(
                    row_number,
                    self._aggregate("count", lit(1), None, None),
                    spec.buckets,
                )
            case "lag":
                return lag(value, spec.offset).over(self._window)
            case "lead":
                return lead(value, spec.offset).over(self._window)
            case "sum":
                sum_type = self._rows.select(F.sum(value)).schema[0].dataType
                return self._aggregate("sum", value, *bounds).cast(sum_type)
            case "avg":
                total = self._aggregate("sum", value, *bounds).cast("double")
                return try_divide(total, self._aggregate("count", value, *bounds))
            case "first_value" | "last_value":
                indexed_value = struct("_position", value.alias("value"))
                return self._aggregate(
                    "min" if spec.function == "first_value" else "max",
                    indexed_value,
                    *bounds,
                )["value"]
            case _:
                return self._aggregate(spec.function, value, *bounds)

    def _aggregate(
        self, function: str, value: Column, preceding: int | None, following: int | None
    ) -> Column:
        """Build an aggregate expression over a window frame.

        An unbounded side uses the totals of other blocks, so rows replicated from them are masked to avoid double counting.
        """
        masked_value = value
        unbounded_sides = []
        if preceding is None:
            masked_value = when(col("_home") >= col("_block"), masked_value)
            unbounded_sides.append("before")
        if following is None:
            masked_value = when(col("_home") <= col("_block"), masked_value)
            unbounded_sides.append("after")
        window_frame = self._window.rowsBetween(
            Window.unboundedPreceding if preceding is None else -preceding,
            Window.unboundedFollowing if following is None else following,
        )
        partials = [_PARTIAL_AGGREGATES[function][0](masked_value).over(window_frame)]
        if not unbounded_sides:
            return partials[0]
        partials += [col(f"_{side}_{len(self._carried)}") for side in unbounded_sides]
        self._carried.append((function, value))
        if function in ("min", "max"):
            return least(*partials) if function == "min" else greatest(*partials)
        return when(
            coalesce(*partials).isNotNull(),
            sum(coalesce(partial, lit(0)) for partial in partials),
        )

    def _carried_totals(self) -> DataFrame:
        """Return totals over preceding and following blocks for each group that contains a block's first row.

        Only these groups can span a block boundary, so the result has at most two rows per block for any input size.
        """
        boundary_keys = self._rows.filter(
            col("_position") % self._block_size == 0
        ).select(*columns(self._keys))
        boundary_groups = join_summary(
            self._rows, broadcast(boundary_keys), self._keys, "left_semi"
        )
        ascending_window = Window.partitionBy(*columns(self._keys)).orderBy("_home")
        descending_window = Window.partitionBy(*columns(self._keys)).orderBy(
            desc("_home")
        )
        partials = {}
        totals = {}
        for index, (function, value) in enumerate(self._carried):
            partial_agg, merge_agg = _PARTIAL_AGGREGATES[function]
            partials[f"_partial_{index}"] = partial_agg(value)
            for side, window in (
                ("before", ascending_window),
                ("after", descending_window),
            ):
                window_frame = window.rowsBetween(Window.unboundedPreceding, -1)
                totals[f"_{side}_{index}"] = merge_agg(f"_partial_{index}").over(
                    window_frame
                )
        partials_df = boundary_groups.groupBy("_home", *columns(self._keys)).agg(
            *alias_columns(partials)
        )
        return partials_df.select("_home", *columns(self._keys), *alias_columns(totals))
