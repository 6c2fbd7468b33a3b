"""Generate Spark SQL or T-SQL from visual recipe parameters, for platforms that run SQL scripts.

Scripts return the same results as `stockpot.plans.visual` for the same parameters. To prevent SQL injection,
identifiers and values are quoted, and keywords and numbers are validated. Only formulas are emitted as raw code,
and they are flagged for review.

Parameters are represented as a string-to-string map; nested arrays and objects remain JSON until needed.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    exists,
    explode,
    flatten,
    from_json,
    get_json_object,
    lit,
    lower,
    ltrim,
    map_contains_key,
    map_from_entries,
    map_keys,
    map_values,
    nullif,
    printf,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    to_json,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from stockpot.dialects.translation import validate_dialect
from stockpot.functions.columns import (
    all_matching_labels,
    array_size_or_zero,
    lookup,
    array_or_empty,
    record,
)
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    open_output_catalog,
    read_exports,
)
from stockpot.migration.conversion.script_dialects import (
    INCOMPLETE_SENTINEL,
    UNSUPPORTED_SENTINEL,
    SCRIPT_DIALECTS,
    ScriptDialect,
)
from stockpot.migration.registry.discovery import discover
from stockpot.runtime import materialize

# Supported recipe types and their parameters. Sample and split are excluded: neither is a single deterministic query.
SCRIPTED_KINDS = {
    "filter": "conditions column operator value",
    "prepare": "steps skipUnknownSteps type column newName operator value invert find replace newType delimiter "
    "expression outputColumn",
    "join": "leftInput rightInput joinType selectedColumns conditions leftColumn rightColumn",
    "group": "groupColumns aggregations function column alias orderColumns fraction separator",
    "window": "partitionColumns orderColumns functions function column outputColumn offset buckets preceding following "
    "direction nulls",
    "pivot": "groupColumns pivotColumn valueColumn aggregation pivotValues maxValues",
    "sort": "orders column direction nulls",
    "topn": "n offset orderColumn orders column direction nulls",
    "distinct": "",
    "vstack": "input1 input2 inputs byName",
}

_SPEC_SCHEMA = "map<string, string>"
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")


def _render(
    template: str | Mapping[str, str],
    key: Column | None = None,
    /,
    **substitutions: Column,
) -> Column:
    """Render a template, selecting it by `key` if given a mapping.

    Null substitutions and unknown keys render as `INCOMPLETE_SENTINEL`.
    """

    def to_printf_format(text: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: f"%{list(substitutions).index(match[1]) + 1}$s", text
        )

    if isinstance(template, str):
        format_string = lit(to_printf_format(template))
    else:
        format_string = lookup(
            lower(key),
            {name: to_printf_format(text) for name, text in template.items()},
            INCOMPLETE_SENTINEL,
        )
    missing = lit(INCOMPLETE_SENTINEL)
    return printf(
        format_string, *(coalesce(value, missing) for value in substitutions.values())
    )


def _get_or_default(spec: Column, name: str, default: str | Column) -> Column:
    return coalesce(spec[name], lit(default))


def _non_negative_literal(value: Column, data_type: str = "int") -> Column:
    return when(
        value.try_cast(data_type) >= 0, value.try_cast(data_type).cast("string")
    )


def _texts(json_array: Column) -> Column:
    return from_json(json_array, "array<string>")


def _parse_specs(json_array: Column) -> Column:
    return from_json(json_array, f"array<{_SPEC_SCHEMA}>")


def _render_list(
    items: Column, render: Callable[[Column], Column], separator: str = ", "
) -> Column:
    """Render each item and join the results with `separator`. Return null if there are no items."""
    joined = array_join(
        transform(items, lambda item: render(item)), separator, INCOMPLETE_SENTINEL
    )
    return when(array_size_or_zero(items) > 0, joined)


def _optional_clause(keyword: str, content: Column) -> Column:
    return coalesce(concat(lit(keyword), content), lit(""))


def _contains_ignore_case(names: Column, name: Column) -> Column:
    return exists(names, lambda candidate: lower(candidate) == lower(name))


def _declared_columns(dataset: Column) -> Column:
    """Return the column names of an input dataset, or null if the project declares no schema for it."""
    return try_element_at("_declared", dataset)


def _union_inputs(params: Column) -> Column:
    inputs = _texts(params["inputs"])
    return when(array_size_or_zero(inputs) > 0, inputs).otherwise(
        array(params["input1"], params["input2"])
    )


class _ScriptGenerator:
    """SQL generator for a single dialect, with one method per recipe type in `SCRIPTED_KINDS`."""

    def __init__(self, dialect: ScriptDialect, params: Column) -> None:
        self._dialect, self._params = dialect, params
        self._name = dialect.name
        self._text = dialect.text
        self._input = self._name(params["input"])

    def filter(self) -> Column:
        where_clause = _optional_clause(
            "\nWHERE ",
            _render_list(_parse_specs(self._params["conditions"]), self._test, " AND "),
        )
        return _render(
            "SELECT *\nFROM {input}{tests}", input=self._input, tests=where_clause
        )

    def distinct(self) -> Column:
        return _render("SELECT DISTINCT *\nFROM {input}", input=self._input)

    def sort(self) -> Column:
        order = coalesce(self._order(self._params["orders"]), lit("1"))
        return _render(
            "SELECT *\nFROM {input}\nORDER BY {order}", input=self._input, order=order
        )

    def topn(self) -> Column:
        params = self._params
        default_order = record(
            column=_get_or_default(params, "orderColumn", "id"),
            direction=_get_or_default(params, "direction", "desc"),
        )
        return _render(
            "SELECT *\nFROM {input}\nORDER BY {order}\n" + self._dialect.page,
            input=self._input,
            order=self._order(
                _get_or_default(params, "orders", to_json(array(default_order)))
            ),
            count=_non_negative_literal(_get_or_default(params, "n", "10")),
            skip=_non_negative_literal(_get_or_default(params, "offset", "0")),
        )

    def vstack(self) -> Column:
        def append_if_missing(names: Column, name: Column) -> Column:
            return when(_contains_ignore_case(names, name), names).otherwise(
                array_append(names, name)
            )

        def render_select(dataset: Column) -> Column:
            def render_column(name: Column) -> Column:
                return concat_ws(
                    "",
                    when(
                        ~_contains_ignore_case(_declared_columns(dataset), name),
                        "NULL AS ",
                    ),
                    self._name(name),
                )

            aligned_columns = coalesce(
                _render_list(all_names, render_column), lit(UNSUPPORTED_SENTINEL)
            )
            columns = when(self._params["byName"] == "true", aligned_columns).otherwise(
                "*"
            )
            return _render(
                "SELECT {columns} FROM {input}",
                columns=columns,
                input=self._name(dataset),
            )

        inputs = _union_inputs(self._params)
        declared_names = flatten(
            transform(inputs, lambda dataset: _declared_columns(dataset))
        )
        all_names = aggregate(
            declared_names, array().cast("array<string>"), append_if_missing
        )
        return _render_list(inputs, render_select, "\nUNION ALL\n")

    def join(self) -> Column:
        params = self._params

        def get_selected_columns(side: str) -> Column:
            selected = _texts(get_json_object(params["selectedColumns"], f"$.{side}"))
            return coalesce(selected, _declared_columns(params[f"{side}Input"]))

        def render_right_column(name: Column) -> Column:
            alias = when(
                _contains_ignore_case(get_selected_columns("left"), name),
                self._name(concat(name, lit("_right"))),
            )
            return _render(
                "r.{name}{alias}",
                name=self._name(name),
                alias=_optional_clause(" AS ", alias),
            )

        def render_join_condition(condition: Column) -> Column:
            left_key = self._name(condition["leftColumn"])
            right_key = self._name(condition["rightColumn"])
            return _render("l.{one} = r.{other}", one=left_key, other=right_key)

        exists_operators = {"semi": "EXISTS", "anti": "NOT EXISTS"}
        templates = {
            how: f"SELECT {{own}}\nFROM {{left}} AS l\nWHERE {op} (SELECT 1 FROM {{right}} AS r WHERE {{keys}})"
            for how, op in exists_operators.items()
        }
        for how in ("inner", "left", "right", "full"):
            templates[how] = (
                f"SELECT {{both}}\nFROM {{left}} AS l\n{how.upper()} JOIN {{right}} AS r ON {{keys}}"
            )
        left_columns = _render_list(
            get_selected_columns("left"),
            lambda name: concat(lit("l."), self._name(name)),
        )
        left_columns = when(get_selected_columns("left").isNull(), "l.*").otherwise(
            left_columns
        )
        right_columns = when(get_selected_columns("right").isNull(), "r.*").otherwise(
            _render_list(get_selected_columns("right"), render_right_column)
        )
        return _render(
            templates,
            regexp_replace(
                _get_or_default(params, "joinType", "inner"), r"(?i) outer\z", ""
            ),
            own=left_columns,
            both=concat_ws(", ", left_columns, right_columns),
            left=self._name(params["leftInput"]),
            right=self._name(params["rightInput"]),
            keys=_render_list(
                _parse_specs(params["conditions"]), render_join_condition, " AND "
            ),
        )

    def group(self) -> Column:
        def render_aggregation(spec: Column) -> Column:
            function = _get_or_default(spec, "function", "count")
            column = _get_or_default(spec, "column", "*")
            rank_templates = {
                "asc first": "{name}",
                "asc last": "{name} IS NULL, {name}",
            }
            call = _render(
                self._dialect.aggregations,
                function,
                value=self._argument(function, column),
                fraction=_non_negative_literal(
                    _get_or_default(spec, "fraction", "0.5"), "double"
                ),
                separator=self._text(_get_or_default(spec, "separator", ", ")),
                order=coalesce(self._order(spec["orderColumns"]), self._name(column)),
                rank=self._order(spec["orderColumns"], rank_templates),
            )
            alias = _get_or_default(
                spec, "alias", concat_ws("_", upper(function), column)
            )
            return concat(call, lit(" AS "), self._name(alias))

        group_keys = _render_list(_texts(self._params["groupColumns"]), self._name)
        select_list = concat_ws(
            ", ",
            group_keys,
            _render_list(
                _parse_specs(self._params["aggregations"]), render_aggregation
            ),
        )
        substitutions = {
            "results": regexp_replace(select_list, r"\A\z", INCOMPLETE_SENTINEL),
            "grouping": _optional_clause("\nGROUP BY ", group_keys),
        }
        return _render(
            "SELECT {results}\nFROM {input}{grouping}",
            input=self._input,
            **substitutions,
        )

    def window(self) -> Column:
        params = self._params

        def render_window_column(spec: Column) -> Column:
            def render_frame_bound(offset: Column) -> Column:
                return when(offset.isNull(), "UNBOUNDED").otherwise(
                    _non_negative_literal(offset)
                )

            function = _get_or_default(spec, "function", "row_number")
            following = when(
                map_contains_key(spec, "following"), spec["following"]
            ).otherwise("0")
            frame_bounds = {
                "before": render_frame_bound(spec["preceding"]),
                "after": render_frame_bound(following),
            }
            call = _render(
                self._dialect.window_functions,
                function,
                value=self._argument(function, _get_or_default(spec, "column", "*")),
                offset=_non_negative_literal(_get_or_default(spec, "offset", "1")),
                buckets=_non_negative_literal(_get_or_default(spec, "buckets", "4")),
                window=window_spec,
                frame=_render(
                    "ROWS BETWEEN {before} PRECEDING AND {after} FOLLOWING",
                    **frame_bounds,
                ),
            )
            return concat(
                call,
                lit(" AS "),
                self._name(_get_or_default(spec, "outputColumn", "window_result")),
            )

        partition_clause = _optional_clause(
            "PARTITION BY ",
            _render_list(_texts(params["partitionColumns"]), self._name),
        )
        window_spec = ltrim(
            _render(
                "{keys} ORDER BY {order}",
                keys=partition_clause,
                order=self._order(params["orderColumns"]),
            )
        )
        columns = _render_list(
            coalesce(_parse_specs(params["functions"]), array(params)),
            render_window_column,
        )
        return _render(
            "SELECT *{columns}\nFROM {input}",
            input=self._input,
            columns=_optional_clause(", ", columns),
        )

    def pivot(self) -> Column:
        params = self._params
        function = _get_or_default(params, "aggregation", "sum")
        pivot_values = _texts(params["pivotValues"])
        pivot_column = self._name(_get_or_default(params, "pivotColumn", "category"))
        value_column = self._name(_get_or_default(params, "valueColumn", "amount"))

        def render_conditional_aggregation(pivot_value: Column) -> Column:
            literal = self._text(pivot_value)
            case_expression = _render(
                "CASE WHEN {pivot} = {text} THEN {value} END",
                pivot=pivot_column,
                text=literal,
                value=value_column,
            )
            agg_templates = {
                name: self._dialect.aggregations[name] + " AS {name}"
                for name in self._dialect.implicit_pivots
            }
            return _render(
                agg_templates,
                function,
                value=case_expression,
                name=self._name(pivot_value),
            )

        def render_output_column(pivot_value: Column) -> Column:
            templates = {"true": "COALESCE({name}, 0) AS {name}", "false": "{name}"}
            return _render(
                templates,
                lower(function).contains("count").cast("string"),
                name=self._name(pivot_value),
            )

        group_keys = _render_list(_texts(params["groupColumns"]), self._name)
        aliased_values = _render_list(
            pivot_values,
            lambda value: concat(self._text(value), lit(" AS "), self._name(value)),
        )
        substitutions = {
            "pivot": pivot_column,
            "value": value_column,
            "names": _render_list(pivot_values, self._name),
            "named_values": aliased_values,
        }
        templates = {
            "true": "SELECT {keys}, {cells}\nFROM {input}\nGROUP BY {keys}",
            "false": "SELECT {shown}\nFROM {input}\n{spread}",
        }
        return _render(
            templates,
            group_keys.isNotNull().cast("string"),
            input=self._input,
            keys=group_keys,
            cells=_render_list(pivot_values, render_conditional_aggregation),
            shown=_render_list(pivot_values, render_output_column),
            spread=_render(self._dialect.implicit_pivots, function, **substitutions),
        )

    def prepare(self) -> Column:
        """Render the steps as pipe operators (Spark SQL) or nested subqueries (T-SQL).

        Pipe syntax can modify individual columns. T-SQL must list every column, so it requires a declared schema.
        """
        changes = transform(
            array_or_empty(_parse_specs(self._params["steps"])),
            lambda step: self._change(step),
        )
        if self._dialect.has_pipes:
            return concat_ws(
                "",
                _render("FROM {input}", input=self._input),
                transform(changes, self._piped),
            )
        initial_state = record(
            names=_declared_columns(self._params["input"]),
            query=_render("{input}", input=self._input),
        )
        return _render(
            "SELECT *\nFROM {rows}",
            rows=aggregate(changes, initial_state, self._nested)["query"],
        )

    def _change(self, step: Column) -> Column:
        """Parse a prepare step into a struct of its `action`, `old` and `new` column names, and SQL `expression`."""
        step_type = lower(step["type"])
        old_name = step["column"]
        step_definitions = {
            ("rename",): ("rename", "{name}"),
            ("delete_column", "remove_column"): ("drop", "{name}"),
            ("filter", "filter_rows", "remove_rows"): ("where", "{test}"),
            ("fill_empty", "fill_na"): ("put", "COALESCE({name}, {value})"),
            ("uppercase",): ("put", "UPPER({name})"),
            ("lowercase",): ("put", "LOWER({name})"),
            ("find_replace",): ("put", "REPLACE({name}, {find}, {replacement})"),
            ("type_change",): ("put", "{retyped}"),
            ("split_column",): ("put", self._dialect.split),
            ("formula",): ("put", "({formula})"),
        }
        actions = {
            name: action
            for names, (action, _) in step_definitions.items()
            for name in names
        }
        expression_templates = {
            name: template
            for names, (_, template) in step_definitions.items()
            for name in names
        }
        predicate_templates = {
            "true": "CASE WHEN {test} THEN 1 ELSE 0 END = 0",
            "false": "{test}",
        }
        formula = step["expression"]
        if self._dialect.has_pipes:
            formula = regexp_replace(formula, r"(?<![\w\])])\[([^\]`]+)\]", "`$1`")
        expression = _render(
            expression_templates,
            step_type,
            name=self._name(old_name),
            test=_render(
                predicate_templates,
                _get_or_default(step, "invert", "false"),
                test=self._test(step),
            ),
            value=self._text(_get_or_default(step, "value", "")),
            find=self._text(_get_or_default(step, "find", "")),
            replacement=self._text(_get_or_default(step, "replace", "")),
            retyped=self._retyped(step),
            delimiter=self._text(
                regexp_replace(
                    _get_or_default(step, "delimiter", ","), r"\p{Punct}", r"\\$0"
                )
            ),
            formula=formula,
        )
        new_name = (
            when(step_type == "rename", step["newName"])
            .when(
                step_type == "split_column",
                _get_or_default(step, "outputColumn", concat(old_name, lit("_parts"))),
            )
            .when(
                step_type == "formula",
                _get_or_default(
                    step, "outputColumn", _get_or_default(step, "column", "computed")
                ),
            )
            .otherwise(old_name)
        )
        action = lookup(
            step_type, actions, when(self._params["skipUnknownSteps"] == "true", "skip")
        )
        return record(action=action, old=old_name, new=new_name, expression=expression)

    def _piped(self, change: Column) -> Column:
        operators = {
            "rename": "\n|> EXTEND {old} AS {new}\n|> DROP {old}",
            "drop": "\n|> DROP {old}",
            "where": "\n|> WHERE {expression}",
            "put": "\n|> EXTEND {expression} AS {new}",
            "set": "\n|> SET {new} = {expression}",
            "skip": "",
        }
        column_exists = (change["old"] == change["new"]) | _contains_ignore_case(
            _declared_columns(self._params["input"]), change["new"]
        )
        action = when((change["action"] == "put") & column_exists, "set").otherwise(
            change["action"]
        )
        quoted_names = {field: self._name(change[field]) for field in ("old", "new")}
        return _render(
            operators, action, expression=change["expression"], **quoted_names
        )

    def _nested(self, state: Column, change: Column) -> Column:
        action = change["action"]
        old_name = change["old"]
        new_name = change["new"]
        input_names = state["names"]
        renamed = transform(
            input_names,
            lambda name: when(lower(name) == lower(old_name), new_name).otherwise(name),
        )
        output_names = (
            when(action == "rename", renamed)
            .when(
                action == "drop",
                F.filter(input_names, lambda name: lower(name) != lower(old_name)),
            )
            .when(
                (action == "put") & ~_contains_ignore_case(input_names, new_name),
                array_append(input_names, new_name),
            )
            .otherwise(input_names)
        )

        def render_column(name: Column) -> Column:
            return concat_ws(
                " AS ",
                when(lower(name) == lower(new_name), change["expression"]),
                self._name(name),
            )

        templates = dict.fromkeys(
            ["rename", "drop", "put"], "(SELECT {columns}\nFROM {rows}) AS step"
        )
        templates |= {
            "where": "(SELECT *\nFROM {rows}\nWHERE {expression}) AS step",
            "skip": "{rows}",
        }
        columns = when(
            new_name.isNotNull(),
            coalesce(
                _render_list(output_names, render_column), lit(UNSUPPORTED_SENTINEL)
            ),
        )
        query = _render(
            templates,
            action,
            columns=columns,
            rows=state["query"],
            expression=change["expression"],
        )
        return record(names=output_names, query=query)

    def _retyped(self, step: Column) -> Column:
        declared_type = _get_or_default(step, "newType", "")
        base_type = lower(trim(substring_index(declared_type, "(", 1)))
        target_type = lookup(base_type, self._dialect.types, self._dialect.types[""])
        size = nullif(
            regexp_extract(declared_type, r"\(\s*(\d+(\s*,\s*\d+)?)", 1), lit("")
        )
        cast_templates = {
            "cut": "LEFT(CAST({name} AS {kind}), {size})",
            "sized": "TRY_CAST({name} AS DECIMAL({size}))",
            "plain": "TRY_CAST({name} AS {kind})",
        }
        sized_template_key = when(target_type == self._dialect.types[""], "cut").when(
            target_type.startswith("DECIMAL"), "sized"
        )
        template_key = coalesce(
            when(size.isNotNull(), sized_template_key), lit("plain")
        )
        return _render(
            cast_templates,
            template_key,
            name=self._name(step["column"]),
            kind=target_type,
            size=size,
        )

    def _test(self, condition: Column) -> Column:
        value = when(
            map_contains_key(condition, "value"), condition["value"]
        ).otherwise("")

        def render_literal(text: Column) -> Column:
            return coalesce(self._text(text), lit("NULL"))

        return _render(
            self._dialect.tests,
            trim(
                regexp_replace(_get_or_default(condition, "operator", "="), r"\s+", " ")
            ),
            name=self._name(condition["column"]),
            value=render_literal(value),
            values=_render_list(coalesce(_texts(value), array(value)), render_literal),
            pattern=self._text(replace(value, *map(lit, self._dialect.like_escape))),
        )

    def _order(
        self, sort_keys_json: Column, templates: Mapping[str, str] | None = None
    ) -> Column:
        def render_sort_key(entry: Column) -> Column:
            spec = coalesce(
                from_json(entry, _SPEC_SCHEMA), create_map(lit("column"), entry)
            )
            direction = _get_or_default(spec, "direction", "asc")
            null_ordering = _get_or_default(
                spec,
                "nulls",
                when(lower(direction) == "desc", "last").otherwise("first"),
            )
            template_key = concat_ws(" ", direction, null_ordering)
            return _render(
                templates or self._dialect.orders,
                template_key,
                name=self._name(spec["column"]),
            )

        return _render_list(_texts(sort_keys_json), render_sort_key)

    def _argument(self, function: Column, column: Column) -> Column:
        return when(column != "*", self._name(column)).when(
            lower(function) == "count", "*"
        )


def _with_declared_columns(recipes: DataFrame, assets: DataFrame) -> DataFrame:
    """Add `_declared`, mapping each input dataset in `_params` that has a declared schema to its column names."""
    params = col("_params")
    input_names = array_union(
        _union_inputs(params),
        array(params["input"], params["leftInput"], params["rightInput"]),
    )
    datasets = assets.filter(
        has_type("dataset") & (array_size_or_zero("source_columns") > 0)
    )
    schemas = datasets.select(
        "project_key", "asset_name", col("source_columns.name").alias("names")
    )
    input_refs = recipes.select(*ASSET_KEY, explode(input_names).alias("asset_name"))
    input_schemas = input_refs.join(schemas, ["project_key", "asset_name"])
    columns_by_dataset = map_from_entries(collect_list(struct("asset_name", "names")))
    return recipes.join(
        input_schemas.groupBy(ASSET_KEY).agg(columns_by_dataset.alias("_declared")),
        ASSET_KEY,
        "left",
    )


def convert_visual_recipes(
    recipes: DataFrame, assets: DataFrame, target_dialect: str = "tsql"
) -> DataFrame:
    """Convert visual recipes to `target_dialect`, returning each query in the `artifact` column.

    `recipes` must include `definition`. The datasets in `assets` provide input schemas for scripts that need an
    explicit column list.
    """
    validate_dialect(target_dialect)
    recipe_type = col("source_type")
    params = col("_params")
    script = col("_script")
    generator = _ScriptGenerator(SCRIPT_DIALECTS[target_dialect], params)
    generated_sql = coalesce(
        *(
            when(recipe_type == name, getattr(generator, name)())
            for name in SCRIPTED_KINDS
        )
    )
    nested_specs = flatten(
        transform(map_values(params), lambda value: array_or_empty(_parse_specs(value)))
    )
    provided_keys = flatten(
        transform(
            array_append(nested_specs, params),
            lambda spec: array_or_empty(map_keys(spec)),
        )
    )
    supported_keys = lookup(
        recipe_type,
        {
            name: ["input", *param_names.split()]
            for name, param_names in SCRIPTED_KINDS.items()
        },
    )
    is_unsupported = ~recipe_type.isin(*SCRIPTED_KINDS)
    flag_conditions = {
        "unsupported_visual_type": is_unsupported,
        "incomplete_parameters": script.contains(INCOMPLETE_SENTINEL),
        "not_expressible": script.contains(UNSUPPORTED_SENTINEL),
        "unknown_parameter": F.size(array_except(provided_keys, supported_keys)) > 0,
        "columns_may_clash": script.rlike(r"(?s)\ASELECT[^\n]* [lr]\.\*.* JOIN ")
        & ~script.contains(INCOMPLETE_SENTINEL),
        "formula": exists(
            _parse_specs(params["steps"]), lambda step: lower(step["type"]) == "formula"
        ),
    }
    parsed = recipes.withColumn(
        "_params", from_json("definition", f"params {_SPEC_SCHEMA}")["params"]
    )
    result_columns = {
        "artifact": when(
            ~script.rlike(f"[{INCOMPLETE_SENTINEL}{UNSUPPORTED_SENTINEL}]"), script
        ),
        "flags": all_matching_labels(flag_conditions),
        "failure": when(is_unsupported, "unsupported_type"),
    }
    scripts = _with_declared_columns(parsed, assets).withColumn(
        "_script", generated_sql
    )
    return scripts.withColumns(result_columns).drop("_params", "_declared", "_script")


def visual_recipe_translation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    target_dialect: str = "tsql",
) -> DataFrame:
    """Save each visual recipe's generated `script` and review flags. Unsupported types are recorded as failures."""
    exports = read_exports(spark, source_dir, projects).filter(
        col("item_kind").isin("recipe", "dataset")
    )
    required_columns = [
        *ASSET_KEY,
        "asset_type",
        "asset_name",
        "source_type",
        "source_columns",
        "definition",
    ]
    assets = materialize(
        discover(exports)
        .filter(has_type("recipe.visual", "dataset"))
        .select(required_columns)
    )
    scripts = convert_visual_recipes(
        assets.filter(has_type("recipe.visual")), assets, target_dialect
    ).select(
        *ASSET_KEY,
        col("source_type").alias("recipe_type"),
        lit(target_dialect).alias("target_dialect"),
        col("artifact").alias("script"),
        col("flags").alias("review_flags"),
        "failure",
    )
    return open_output_catalog(spark, output_dir).store("visual_scripts", scripts)
