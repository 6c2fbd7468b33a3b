"""Tests for running visual and SQL recipes from their definitions."""

import datetime
from decimal import Decimal

import pytest

from stockpot.errors import DefinitionError
from stockpot.plans.recipes import recipe_from_definition, sql_recipe, visual_recipe
from stockpot.plans.sql import run_sql
from stockpot.plans.visual import run_visual_recipe
from tests.support import assert_rows, get_executed_plan, frame


@pytest.fixture
def orders():
    return frame(
        "id int, amount decimal(5,2), day date, note string",
        [
            (9, Decimal("9.50"), datetime.date(2024, 1, 2), "a\\b  c   d"),
            (10, Decimal("100.00"), None, "A,,b"),
            (11, None, datetime.date(2024, 3, 1), None),
        ],
    )


def run(kind, rows, **params):
    return run_visual_recipe(kind, {"input": "orders", **params}, lambda _name: rows)


@pytest.mark.parametrize(
    ("column", "operator", "value", "ids"),
    [
        ("ID", ">=", "10", [10, 11]),
        ("amount", "<>", "9.5", [10]),
        ("day", "==", "2024-01-02", [9]),
        ("id", "not in", ["9", 11], [10]),
        ("note", "LIKE", "a\\_%", [9]),
        ("note", "ILIKE", "a%", [9, 10]),
        ("note", "is null", None, [11]),
    ],
)
def test_filter_casts_value_to_column_type(orders, column, operator, value, ids):
    filtered_df = run(
        "filter",
        orders,
        conditions=[{"column": column, "operator": operator, "value": value}],
    )
    assert sorted(row.id for row in filtered_df.collect()) == ids


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("id", "1.5"),
        ("id", str(2**31)),
        ("amount", "9.555"),
        ("amount", "1000"),
        ("day", "2024-02-30"),
    ],
)
def test_filter_rejects_value_invalid_for_column_type(orders, column, value):
    with pytest.raises(DefinitionError, match="does not fit"):
        run("filter", orders, conditions=[{"column": column, "value": value}])


def test_filter_pushes_down_predicates_and_is_noop_without_conditions(orders, catalog):
    conditions = [{"column": "amount", "operator": ">", "value": "9.5"}]
    filtered_df = run("filter", catalog.store("orders", orders), conditions=conditions)
    assert "GreaterThan(amount,9.50)" in get_executed_plan(filtered_df)
    assert run("filter", orders).count() == 3


def test_prepare_applies_steps_sequentially(orders):
    steps = [
        {"type": "remove_column", "column": "day"},
        {"type": "rename", "column": "note", "newName": "the.text"},
        {"type": "fill_empty", "column": "the.text", "value": "ß"},
        {"type": "Uppercase", "column": "the.text"},
        {"type": "find_replace", "column": "the.text", "find": "  ", "replace": " "},
        {"type": "find_replace", "column": "the.text", "find": "", "replace": "!"},
        {"type": "fill_na", "column": "amount", "value": "0"},
        {"type": "formula", "column": "amount", "expression": "[amount] + [id]"},
        {"type": "type_change", "column": "amount", "newType": "VARCHAR(3)"},
        {"type": "formula", "expression": "[amount] + '[.]' + [the.text]"},
        {"type": "split_column", "column": "computed", "delimiter": "."},
    ]
    expected = [
        (["18", "[", "]A\\B C  D"],),
        (["110[", "]A,,B"],),
        (["11", "[", "]SS"],),
    ]
    result = run("prepare", orders, steps=steps)
    assert result.columns == ["id", "amount", "the.text", "computed", "computed_parts"]
    assert_rows(result.select("computed_parts"), expected)


def test_inverted_filter_step_keeps_nulls(orders):
    step = {
        "type": "remove_rows",
        "column": "amount",
        "operator": ">",
        "value": "50",
        "invert": True,
    }
    assert_rows(run("prepare", orders, steps=[step]).select("id"), [(9,), (11,)])


def test_unknown_step_raises_or_is_skipped_and_logged(orders, caplog):
    with pytest.raises(DefinitionError, match="geocode"):
        run("prepare", orders, steps=[{"type": "geocode"}])
    assert (
        run(
            "prepare", orders, steps=[{"type": "geocode"}], skipUnknownSteps=True
        ).columns
        == orders.columns
    )
    assert "geocode" in caplog.text


def test_recipes_apply_default_params(orders):
    totals_df = run(
        "group", orders, aggregations=[{}, {"function": "sum", "column": "amount"}]
    )
    assert totals_df.first().asDict() == {"COUNT_*": 3, "SUM_amount": Decimal("109.50")}
    assert [row.id for row in run("topn", orders, n=2).collect()] == [11, 10]
    assert [row.id for row in run("topn", orders, n=5, offset=2).collect()] == [9]
    assert run("topn", orders, n=0).count() == 0
    assert [
        row.id for row in run("sort", orders, orders=[{"column": "amount"}]).collect()
    ] == [11, 9, 10]
    assert_rows(
        run("window", orders, orderColumns=["day"]).select("id", "window_result"),
        [(10, 1), (9, 2), (11, 3)],
    )
    assert run("vstack", orders, input1="a", input2="b").count() == 6
    assert run("sample", orders, fraction=1).count() == 3


@pytest.mark.parametrize(
    ("kind", "params"),
    [
        ("geocode", {}),
        ("sample", {}),
        ("sample", {"fraction": 2}),
        ("window", {}),
        ("group", {"aggregations": [{"function": "mode", "column": "id"}]}),
        ("sort", {"orders": [{"column": "id", "direction": "up"}]}),
        ("filter", {"conditions": [{"column": "id", "operator": "~"}]}),
    ],
)
def test_rejects_invalid_definitions(orders, kind, params):
    with pytest.raises(DefinitionError):
        run(kind, orders, **params)


def test_split_overwrites_all_outputs_and_preserves_other_datasets(orders, catalog):
    def run_split(threshold):
        large_route = {
            "output": "large/5%",
            "conditions": [{"column": "amount", "operator": ">", "value": threshold}],
        }
        params = {"input": "orders", "routes": [large_route, {"output": "rest"}]}
        return visual_recipe("split", "split", params, "large/5%", "rest").run(
            catalog.with_sources(orders=orders)
        )

    catalog.write("bystander", orders)
    assert run_split("50") == {"large/5%": 1, "rest": 2}
    assert_rows(catalog.read("large/5%"), orders.filter("id = 10").collect())
    assert run_split("500") == {"large/5%": 0, "rest": 3}
    assert [
        catalog.read(name).count() for name in ("large/5%", "rest", "bystander")
    ] == [0, 3, 3]
    assert catalog.read("large/5%").columns == orders.columns


def test_exported_definitions_run(orders, catalog):
    roles = {
        "inputs": {"main": {"items": [{"ref": "orders"}]}},
        "outputs": {"main": {"items": [{"ref": "result"}]}},
    }
    sql_definition = {
        "name": "a",
        "type": "SQL",
        "payload": "SELECT * FROM orders ORDER BY id DESC LIMIT 1",
        **roles,
    }
    visual_definition = {
        "name": "b",
        "type": "topn",
        "params": {"input": "orders", "n": 1},
        **roles,
    }
    for definition in (sql_definition, visual_definition):
        assert_rows(
            recipe_from_definition(definition)
            .build(catalog.with_sources(orders=orders))
            .select("id"),
            [(11,)],
        )


def test_oracle_and_postgresql_scripts_preserve_dialect_semantics(orders, catalog):
    def run_script(engine, payload):
        inputs = {"main": {"items": [{"ref": "orders"}]}}
        definition = {
            "name": "r",
            "type": "sql",
            "params": {"engine": engine},
            "payload": payload,
            "inputs": inputs,
        }
        return recipe_from_definition(definition).evaluate(
            catalog.with_sources(orders=orders)
        )

    oracle_sql = r"""SELECT "NOTE" || 'it''s\n', ADD_MONTHS(day - 1, 1) FROM orders WHERE day < SYSDATE AND id = 11"""
    assert_rows(
        run_script("ORACLE", oracle_sql), [("it's\\n", datetime.date(2024, 3, 31))]
    )
    postgres_sql = """
        CREATE TEMP TABLE small AS SELECT * FROM orders WHERE note ILIKE 'A%' AND day < NOW() - INTERVAL '1 days';
        SELECT amount::NUMERIC, id::text, ARRAY[1] || ARRAY[2], '{"a": "b"}' ->> 'a' FROM small;
    """
    assert_rows(
        run_script("POSTGRESQL", postgres_sql), [(Decimal("9.5"), "9", [1, 2], "b")]
    )
    with pytest.raises(DefinitionError, match="connect_by"):
        run_script("ORACLE", "SELECT id FROM orders CONNECT BY PRIOR id = amount")


def test_run_sql_chains_statements_without_leaking_temp_views(spark, orders):
    script = """
        -- first; with a semicolon
        CREATE TEMP TABLE known AS SELECT id, '{;}' AS mark FROM orders WHERE amount IS NOT NULL;
        create or replace temporary view doubled as WITH twice AS (SELECT id * 2 AS id, mark FROM known) FROM twice;
        SELECT * FROM doubled /* ; */ ORDER BY id DESC; -- done
    """
    assert run_sql(spark, script, {"orders": orders}).collect() == [
        (20, "{;}"),
        (18, "{;}"),
    ]
    assert not any(
        spark.catalog.tableExists(name) for name in ("orders", "known", "doubled")
    )


@pytest.mark.parametrize(
    "value",
    ["x' OR '1'='1", "x\\' OR 1=1 --", "${spark.app.name}", "{input_0}", ":other"],
)
def test_run_sql_binds_variables_as_literals(spark, value):
    # The values are sample SQL injection payloads.
    assert run_sql(spark, "SELECT :value, '{}'", {}, {"value": value}).collect() == [
        (value, "{}")
    ]


@pytest.mark.parametrize(
    "script",
    [
        "SELECT :missing",
        "SELECT * FROM missing",
        "DROP TABLE x; SELECT 1",
        "DROP TABLE x",
        " ",
    ],
)
def test_run_sql_rejects_invalid_scripts(spark, orders, script):
    with pytest.raises(DefinitionError):
        run_sql(spark, script, {"orders": orders}, {"given": 1})


def test_sql_recipe_rejects_missing_input(catalog):
    with pytest.raises(DefinitionError, match="orders"):
        sql_recipe("count", "SELECT count(*) FROM orders", ["orders"], "result").run(
            catalog
        )
