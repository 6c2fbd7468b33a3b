"""Visual recipes: each recipe type maps its JSON parameters to a single operator call."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame

from stockpot.errors import DefinitionError
from stockpot.functions.columns import all_of, first_matching_label
from stockpot.operators.aggregates import Aggregation, aggregate
from stockpot.operators.filters import build_predicate
from stockpot.operators.joins import join
from stockpot.operators.ordering import SortKey, page, sort
from stockpot.operators.pivot import MAX_PIVOT_VALUES, pivot
from stockpot.operators.prepare import prepare
from stockpot.operators.sampling import sample
from stockpot.operators.sets import distinct, union_all
from stockpot.operators.windows import WindowColumn, with_window_columns
from stockpot.sources.catalog import ROUTE_COLUMN

type Params = Mapping[str, Any]
type Reader = Callable[[str], DataFrame]


def parse_sort_keys(entries: Sequence[str | Params]) -> tuple[SortKey, ...]:
    """Parse column names or `{column, direction, nulls}` specs into sort keys. Nulls sort lowest by default."""
    keys = []
    for entry in entries:
        spec = {"column": entry} if isinstance(entry, str) else entry
        direction = spec.get("direction", "asc").lower()
        nulls = spec.get("nulls", "last" if direction == "desc" else "first").lower()
        if direction not in ("asc", "desc") or nulls not in ("first", "last"):
            raise DefinitionError(f"cannot sort by {dict(spec)}")
        keys.append(SortKey(spec["column"], direction == "desc", nulls == "last"))
    return tuple(keys)


def _extract_options(params: Params, *names: str) -> dict[str, Any]:
    return {name: params[name] for name in names if name in params}


def _build_filter_condition(df: DataFrame, params: Params) -> Column:
    conditions = params.get("conditions", [])
    return all_of(
        build_predicate(
            df, spec["column"], spec.get("operator", "="), spec.get("value", "")
        )
        for spec in conditions
    )


def _filter(read: Reader, params: Params) -> DataFrame:
    df = read(params["input"])
    return df.filter(_build_filter_condition(df, params))


def _prepare(read: Reader, params: Params) -> DataFrame:
    return prepare(
        read(params["input"]),
        params.get("steps", []),
        params.get("skipUnknownSteps", False),
    )


def _join(read: Reader, params: Params) -> DataFrame:
    selected_columns = params.get("selectedColumns", {})
    return join(
        read(params["leftInput"]),
        read(params["rightInput"]),
        on=[
            (pair["leftColumn"], pair["rightColumn"])
            for pair in params.get("conditions", [])
        ],
        how=params.get("joinType", "inner").lower().removesuffix(" outer"),
        left_columns=selected_columns.get("left"),
        right_columns=selected_columns.get("right"),
    )


def _parse_aggregation(spec: Params) -> Aggregation:
    function = spec.get("function", "count")
    column = spec.get("column", "*")
    return Aggregation(
        name=spec.get("alias", f"{function.upper()}_{column}"),
        function=function.lower(),
        value=None if column == "*" else column,
        order=parse_sort_keys(spec.get("orderColumns", [])),
        **_extract_options(spec, "fraction", "separator"),
    )


def _group(read: Reader, params: Params) -> DataFrame:
    aggregations = [_parse_aggregation(spec) for spec in params.get("aggregations", [])]
    return aggregate(
        read(params["input"]), params.get("groupColumns", []), aggregations
    )


def _parse_window_column(spec: Params) -> WindowColumn:
    return WindowColumn(
        name=spec.get("outputColumn", "window_result"),
        function=spec.get("function", "row_number").lower(),
        value=spec.get("column"),
        **_extract_options(spec, "offset", "buckets", "preceding", "following"),
    )


def _window(read: Reader, params: Params) -> DataFrame:
    window_columns = [
        _parse_window_column(spec) for spec in params.get("functions", [params])
    ]
    sort_keys = parse_sort_keys(params.get("orderColumns", []))
    return with_window_columns(
        read(params["input"]),
        params.get("partitionColumns", []),
        sort_keys,
        window_columns,
    )


def _pivot(read: Reader, params: Params) -> DataFrame:
    return pivot(
        read(params["input"]),
        keys=params.get("groupColumns", []),
        pivot_column=params.get("pivotColumn", "category"),
        value_column=params.get("valueColumn", "amount"),
        function=params.get("aggregation", "sum").lower(),
        values=params.get("pivotValues", []),
        limit=params.get("maxValues", MAX_PIVOT_VALUES),
    )


def _sort(read: Reader, params: Params) -> DataFrame:
    df = read(params["input"])
    return sort(df, parse_sort_keys(params.get("orders") or df.columns[:1]))


def _top_n(read: Reader, params: Params) -> DataFrame:
    default_key = {
        "column": params.get("orderColumn", "id"),
        "direction": params.get("direction", "desc"),
    }
    sort_keys = parse_sort_keys(params.get("orders", [default_key]))
    return page(
        read(params["input"]),
        sort_keys,
        int(params.get("n", 10)),
        int(params.get("offset", 0)),
    )


def _distinct(read: Reader, params: Params) -> DataFrame:
    return distinct(read(params["input"]))


def _stack(read: Reader, params: Params) -> DataFrame:
    input_names = params.get("inputs") or [params["input1"], params["input2"]]
    return union_all(map(read, input_names), by_name=params.get("byName", False))


def _sample(read: Reader, params: Params) -> DataFrame:
    return sample(
        read(params["input"]),
        params["fraction"],
        params.get("seed", 0),
        params.get("keyColumns", []),
    )


def _split(read: Reader, params: Params) -> DataFrame:
    """Route each row to the first matching output. An output without conditions receives all remaining rows."""
    df = read(params["input"])
    routes = {}
    for rule in params["routes"]:
        if rule["output"] in routes:
            raise DefinitionError(f"output {rule['output']!r} has more than one route")
        routes[rule["output"]] = _build_filter_condition(df, rule)
    return df.withColumn(ROUTE_COLUMN, first_matching_label(routes))


RECIPE_HANDLERS: dict[str, Callable[[Reader, Params], DataFrame]] = {
    "filter": _filter,
    "prepare": _prepare,
    "join": _join,
    "group": _group,
    "window": _window,
    "pivot": _pivot,
    "sort": _sort,
    "topn": _top_n,
    "distinct": _distinct,
    "vstack": _stack,
    "sample": _sample,
    "split": _split,
}


def run_visual_recipe(recipe_type: str, params: Params, read: Reader) -> DataFrame:
    """Run a visual recipe and return its result. `read` resolves each dataset name in `params` to a DataFrame."""
    if recipe_type.lower() not in RECIPE_HANDLERS:
        raise DefinitionError(
            f"unknown recipe type {recipe_type!r}; expected one of {', '.join(RECIPE_HANDLERS)}"
        )
    try:
        return RECIPE_HANDLERS[recipe_type.lower()](read, params)
    except KeyError as exc:
        raise DefinitionError(f"a {recipe_type} recipe lacks {exc}") from exc
