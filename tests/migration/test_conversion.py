"""Tests for the asset converters. Generated code is executed where Spark can run it."""

import ast
import datetime
import json

from pyspark.sql.functions import count

from stockpot.migration.assets import TRIGGER_SETTINGS_SCHEMA, read_assets
from stockpot.migration.conversion.datasets import target_table_definitions
from stockpot.migration.conversion.ingest import (
    database_table_ingest,
    ingest_tables,
    plan_ingest,
)
from stockpot.migration.conversion.notebooks import python_notebook_conversion
from stockpot.migration.conversion.orchestration import flow_scenario_conversion
from stockpot.migration.conversion.visual_scripts import visual_recipe_translation
from stockpot.plans.sql import run_sql
from stockpot.plans.visual import run_visual_recipe
from tests.migration.samples import asset, exports, recipes, registry
from tests.support import assert_rows, frame, write_table


def test_notebooks_contain_valid_python_and_flag_unconverted_calls(spark, tmp_path):
    code = """import sdk
a = sdk.Dataset('my data').get_dataframe(columns=["x"])
for chunk in sdk.Dataset("b").iter_dataframes(chunksize=5):
    a = pd.merge(a, chunk, on="x").drop_duplicates()
print(sdk.default_project_key(), sdk.api_client())"""
    expected_code = """# import sdk
a = spark.read.format("delta").load("Tables/my data").select(["x"])
for chunk in [spark.read.format("delta").load("Tables/b")]:
    a = a.join(chunk, on="x").dropDuplicates()
print(PROJECT_KEY, sdk.api_client())"""
    result, empty_result = sorted(
        python_notebook_conversion(
            spark, recipes(tmp_path, "recipe.python", [code, ""])
        ).collect()
    )
    description, setup, body = json.loads(result.notebook)["cells"]
    assert body["source"] == expected_code
    assert ast.parse(setup["source"]) and 'PROJECT_KEY = "P"' in setup["source"]
    assert result.replacements == 6
    assert result.review_flags == [
        "pandas_merge",
        "pandas_drop_duplicates",
        "uses_sdk.api_client",
        "platform_call_left",
    ]
    assert "platform_call_left" in description["source"]
    assert empty_result[2:] == (None, 0, [], "no_code")


def test_flags_pandas_operations_on_spark_dataframes(spark, tmp_path):
    read_code = 'df = sdk.Dataset("a").get_dataframe()\n'
    pandas_ops = [
        'df["y"] = 1',
        "df.x.str.lower()",
        "df.sort_values('x')",
        "df.merge(df)",
    ]
    scripts = [
        *(read_code + op for op in pandas_ops),
        read_code + 'df.where(df["y"] == 1)  # df.loc',
        pandas_ops[0],
    ]
    notebooks = python_notebook_conversion(
        spark, recipes(tmp_path, "recipe.python", scripts)
    )
    assert [row.review_flags for row in sorted(notebooks.collect())] == [
        ["pandas_code_left"]
    ] * 4 + [[]] * 2


def test_sample_recipes_convert_to_valid_python(spark, tables):
    notebooks = (
        python_notebook_conversion(spark, tables).dropna(subset="notebook").collect()
    )
    assert notebooks
    for row in notebooks:
        ast.parse(json.loads(row.notebook)["cells"][-1]["source"])


NULLS_LAST = {"column": "k`", "nulls": "last"}
ID_JOIN_CONDITION = {"leftColumn": "id", "rightColumn": "id"}
# The first filter's last value simulates a SQL injection attempt.
VISUAL_RECIPES = [
    (
        "filter",
        {
            "conditions": [
                {"column": "id", "operator": "<", "value": 10},
                {"column": "k`", "value": "\\' OR '1"},
            ]
        },
    ),
    (
        "group",
        {
            "groupColumns": ["k`"],
            "aggregations": [{}, {"function": "sum", "column": "id", "alias": "total"}],
        },
    ),
    (
        "window",
        {"function": "rank", "partitionColumns": ["k`"], "orderColumns": ["id"]},
    ),
    ("sort", {"orders": [{"column": "day", "direction": "desc"}]}),
    ("topn", {"n": 2}),
    ("topn", {"n": 2, "offset": 1, "orders": [NULLS_LAST, "id"]}),
    ("vstack", {"inputs": ["my rows", "more"], "byName": True}),
    *(
        (
            "filter",
            {"conditions": [{"column": column, "operator": operator, "value": value}]},
        )
        for column, operator, value in [
            ("id", "IN", [1, "30"]),
            ("id", "not  in", 2),
            ("k`", "ILIKE", "\\' or%"),
            ("day", "is not null", None),
        ]
    ),
    (
        "prepare",
        {"steps": [{"type": "filter", "column": "k`", "value": "a.b", "invert": True}]},
    ),
    ("prepare", {"steps": [{"type": "geocode"}], "skipUnknownSteps": True}),
    (
        "prepare",
        {"steps": [{"type": "type_change", "column": "id", "newType": "number(3,1)"}]},
    ),
    (
        "pivot",
        {
            "pivotColumn": "k`",
            "valueColumn": "id",
            "pivotValues": ["a.b"],
            "aggregation": "count",
        },
    ),
    *(
        (
            "join",
            {
                "joinType": how,
                "leftInput": "my rows",
                "rightInput": "more",
                "conditions": [ID_JOIN_CONDITION],
            },
        )
        for how in ("FULL OUTER", "semi", "anti")
    ),
    (
        "group",
        {
            "aggregations": [
                {
                    "function": function,
                    "column": "id",
                    "orderColumns": [NULLS_LAST],
                    "fraction": 0.25,
                }
                for function in "count_distinct avg median percentile first last listagg listagg_distinct".split()
            ]
        },
    ),
    (
        "window",
        {
            "orderColumns": [{"column": "id", "direction": "desc"}],
            "functions": [
                {
                    "function": "lag",
                    "column": "id",
                    "offset": 2,
                    "outputColumn": "earlier",
                },
                {"function": "ntile", "buckets": 2, "outputColumn": "half"},
                {
                    "function": "sum",
                    "column": "id",
                    "preceding": 1,
                    "following": None,
                    "outputColumn": "rest",
                },
                {"function": "count"},
            ],
        },
    ),
    ("distinct", {}),
    ("vstack", {"input1": "my rows", "input2": "my rows"}),
    (
        "pivot",
        {
            "pivotColumn": "k`",
            "valueColumn": "id",
            "pivotValues": ["a.b", "z"],
            "groupColumns": ["day"],
        },
    ),
    (
        "pivot",
        {
            "pivotColumn": "k`",
            "valueColumn": "id",
            "pivotValues": ["a.b"],
            "aggregation": "max",
        },
    ),
    (
        "join",
        {
            "joinType": "left",
            "leftInput": "my rows",
            "rightInput": "my rows",
            "conditions": [{"leftColumn": "day", "rightColumn": "day"}],
            "selectedColumns": {"left": ["id"], "right": ["k`"]},
        },
    ),
    (
        "prepare",
        {
            "steps": [
                {"type": "rename", "column": "k`", "newName": "text"},
                {"type": "fill_empty", "column": "text", "value": "n.a"},
                {"type": "uppercase", "column": "text"},
                {"type": "find_replace", "column": "text", "find": "A", "replace": "$"},
                {"type": "formula", "column": "id", "expression": "[id] * 11"},
                {"type": "type_change", "column": "id", "newType": "varchar(2)"},
                {
                    "type": "filter_rows",
                    "column": "id",
                    "operator": "!=",
                    "value": "22",
                },
                {"type": "split_column", "column": "text", "delimiter": "."},
                {"type": "delete_column", "column": "day"},
            ]
        },
    ),
]


def make_visual_exports(directory, definitions):
    items = [
        (
            "recipe",
            {
                "name": f"{index:02}",
                "type": recipe_type,
                "params": {"input": "my rows", **params},
            },
        )
        for index, (recipe_type, params) in enumerate(definitions)
    ]
    schemas = {"my rows": ["id", "k`", "day"], "more": ["note", "id"]}
    datasets = [
        {"name": name, "schema": [{"name": column} for column in columns]}
        for name, columns in schemas.items()
    ]
    return exports(directory, [*items, *(("dataset", dataset) for dataset in datasets)])


def test_generated_sql_matches_visual_recipe_output(spark, tmp_path):
    day = datetime.date(2024, 1, 1)
    df = frame(
        "id int, `k``` string, day date",
        [(1, "a.b", day), (1, "a.b", day), (2, "\\' OR '1", None), (30, None, day)],
    )
    inputs = {
        "my rows": df,
        "more": frame("note string, id int", [("n", 2), (None, 7)]),
    }
    sources = make_visual_exports(tmp_path, VISUAL_RECIPES)
    scripts = sorted(
        visual_recipe_translation(spark, sources, target_dialect="spark").collect()
    )
    for (recipe_type, params), translated in zip(VISUAL_RECIPES, scripts, strict=True):
        expected = run_visual_recipe(
            recipe_type, {"input": "my rows", **params}, inputs.get
        )
        assert set(translated.review_flags) <= {"formula"}, params
        result = run_sql(spark, translated.script, inputs)
        assert result.columns == expected.columns, translated.script
        assert_rows(result, expected.collect())


def test_tsql_scripts_list_declared_columns_or_are_flagged(spark, tmp_path):
    steps = [
        {"type": "rename", "column": "note", "newName": "n]"},
        {"type": "fill_empty", "column": "n]", "value": "it's"},
    ]
    definitions = [
        ("prepare", {"input": "more", "steps": steps}),
        ("topn", {"n": 2, "orders": [{"column": "day", "nulls": "last"}]}),
        ("distinct", {"keepCounts": True}),
        (
            "join",
            {"leftInput": "a", "rightInput": "b", "conditions": [ID_JOIN_CONDITION]},
        ),
        ("prepare", {"input": "undeclared", "steps": steps}),
        ("group", {"aggregations": [{"function": "median", "column": "id"}]}),
    ]
    rename_subquery = "(SELECT [note] AS [n]]], [id]\nFROM [more]) AS step"
    order_by = "IIF([day] IS NULL, 1, 0), [day] ASC"
    expected = [
        (
            f"SELECT *\nFROM (SELECT COALESCE([n]]], N'it''s') AS [n]]], [id]\nFROM {rename_subquery}) AS step",
            [],
        ),
        (
            f"SELECT *\nFROM [my rows]\nORDER BY {order_by}\nOFFSET 0 ROWS FETCH NEXT 2 ROWS ONLY",
            [],
        ),
        ("SELECT DISTINCT *\nFROM [my rows]", ["unknown_parameter"]),
        (
            "SELECT l.*, r.*\nFROM [a] AS l\nINNER JOIN [b] AS r ON l.[id] = r.[id]",
            ["columns_may_clash"],
        ),
        *[(None, ["not_expressible"])] * 2,
    ]
    scripts = visual_recipe_translation(
        spark, make_visual_exports(tmp_path, definitions)
    )
    assert_rows(scripts.select("script", "review_flags"), expected)


def test_flags_untranslatable_visual_recipes(spark, tmp_path):
    invalid_recipes = [
        ("sample", {}),
        ("join", {"leftInput": "a", "rightInput": "b"}),
        ("pivot", {}),
        (
            "sort",
            {
                "orders": [
                    {"column": "a"},
                    {"column": "b", "direction": "; DROP TABLE b"},
                ]
            },
        ),
        ("prepare", {"steps": [{"type": "geocode"}]}),
    ]
    scripts = visual_recipe_translation(
        spark, make_visual_exports(tmp_path, invalid_recipes)
    )
    expected = [
        (None, ["unsupported_visual_type"], "unsupported_type"),
        *[(None, ["incomplete_parameters"], None)] * 4,
    ]
    assert_rows(scripts.select("script", "review_flags", "failure"), expected)


def test_converts_flows_and_scenarios_to_activities_triggers_and_steps(spark, tmp_path):
    recipe_types = {"load": "sql", "score": "python", "odd": "shell"}
    nodes = {
        name: {"type": "RECIPE", "recipeType": recipe_type}
        for name, recipe_type in recipe_types.items()
    }
    nodes["data"] = {"type": "DATASET"}
    edges = [
        ("load", "data"),
        ("data", "score"),
        ("data", "score"),
        ("odd", "score"),
        ("lost", "load"),
    ]
    triggers = [
        {"type": "temporal", "params": {"frequency": "Weekly", "hour": 2}},
        {"type": "custom_python"},
    ]
    steps = [
        {
            "type": "build_flowitem",
            "params": {"jobType": "RECURSIVE_BUILD", "builds": [{"itemId": "data"}]},
        }
    ]
    items = [
        (
            "flow",
            {
                "graph": {
                    "items": nodes,
                    "edges": [{"from": src, "to": dst} for src, dst in edges],
                }
            },
        ),
        ("scenario", {"id": "nightly", "triggers": triggers, "steps": steps}),
    ]
    elements = flow_scenario_conversion(spark, exports(tmp_path, items))
    expected = [
        ("run_load", "Script", None),
        ("run_score", "Notebook", None),
        ("run_odd", "Placeholder", "unsupported_recipe"),
        ("trigger_1_temporal", "ScheduleTrigger", None),
        ("trigger_2_custom_python", "Manual", "unsupported_trigger"),
        ("step_1", "Build", None),
    ]
    assert_rows(elements.select("name", "target_type", "review_flag"), expected)
    definitions = {row.name: json.loads(row.definition) for row in elements.collect()}
    assert [
        dependency["activity"] for dependency in definitions["run_score"]["dependsOn"]
    ] == ["run_load", "run_odd"]
    assert definitions["run_load"]["dependsOn"] == []
    assert definitions["trigger_1_temporal"]["recurrence"] == {
        "frequency": "Week",
        "interval": 1,
        "hour": 2,
    }
    assert (definitions["step_1"]["datasets"], definitions["step_1"]["recursive"]) == (
        ["data"],
        True,
    )


def test_latest_trigger_settings_override_exported_definition(spark, tmp_path):
    triggers = [{"type": "temporal", "frequency": "Weekly"}, {"type": "dataset_change"}]
    sources = exports(tmp_path, [("scenario", {"id": "s", "triggers": triggers})])
    saved_settings = [
        (1, "P", "s", 1, "Daily", 5, None, None),
        (2, "P", "s", 1, " hourly", 0, None, "x"),
        (3, "P", "s", 2, None, None, None, "d"),
    ]
    write_table(
        tmp_path / "sources",
        "trigger_settings",
        TRIGGER_SETTINGS_SCHEMA,
        saved_settings,
    )
    schedule_trigger, dataset_trigger = (
        json.loads(row.definition)
        for row in sorted(flow_scenario_conversion(spark, sources).collect())
    )
    assert schedule_trigger["recurrence"] == {"frequency": "Hour", "interval": 1}
    assert (schedule_trigger.get("dataset"), dataset_trigger["dataset"]) == (None, "d")


def test_table_ddl_uses_target_storage_dialect(spark, tmp_path):
    columns = [
        {"name": "a]`", "type": " Decimal (9,2)", "nullable": False},
        {"name": "day", "max_length": 8},
    ]
    table_spec = {"source_columns": columns, "partition_columns": ["day"]}
    assets = [
        asset("dataset", "l", **table_spec),
        asset("dataset", "w", source_type="Oracle", **table_spec),
        asset("dataset", "x"),
        asset(
            "dataset",
            "y",
            source_type="Oracle",
            source_columns=[{"name": name, "type": "int"} for name in "aA"],
        ),
    ]
    delta_ddl = "CREATE TABLE IF NOT EXISTS `l` (\n  `a]``` DECIMAL(9,2) NOT NULL,\n  `day` STRING\n)\nUSING DELTA"
    expected = [
        (f"{delta_ddl}\nPARTITIONED BY (`day`)", []),
        (
            "CREATE TABLE [w] (\n  [a]]`] DECIMAL(9,2) NOT NULL,\n  [day] NVARCHAR(8) NULL\n)",
            [],
        ),
        (None, ["no_columns"]),
        ("CREATE TABLE [y] (\n  [a] INT NULL,\n  [A] INT NULL\n)", ["repeated_column"]),
    ]
    assert_rows(
        target_table_definitions(spark, registry(tmp_path, assets)).select(
            "ddl", "review_flags"
        ),
        expected,
    )


def test_database_tables_are_discovered_ingested_once_and_verified(
    spark, tmp_path, catalog
):
    # The JDBC URL is fake; the stub reader below replaces the database.
    url = "jdbc:oracle:thin:@//db.example:1521/erp"
    tables_read = []

    def fake_read_jdbc(_spark, options):
        tables_read.extend([options["dbtable"]] if "dbtable" in options else [])
        return spark.range(4).agg(count("*")) if "query" in options else spark.range(4)

    id_col = {"name": "id", "type": "NUMBER(12)"}
    sources = registry(
        tmp_path,
        [
            asset(
                "connection",
                "erp",
                source_type="Oracle",
                params={"host": "db.example", "database": "erp"},
            ),
            asset("connection", "hostless", source_type="mysql"),
            asset("dataset", "../new", connection_name="erp"),
            asset(
                "dataset",
                "done",
                connection_name="erp",
                row_count=2,
                target_row_count=2,
                source_columns=[id_col],
            ),
            asset("dataset", "unreachable", connection_name="hostless"),
            asset("dataset", "on_disk"),
            asset(
                "recipe.sql",
                "r",
                connection_name="erp",
                payload="SELECT 'a@b' FROM hr.staff@far, HR.STAFF@FAR",
            ),
        ],
    )
    reachable = ["../new", "STAFF", "done"]
    statuses = dict.fromkeys(reachable, "pending") | {
        "unreachable": "incomplete_connection"
    }
    assert_rows(
        database_table_ingest(spark, sources).select("table_name", "status"),
        statuses.items(),
    )
    for _ in range(2):
        result = ingest_tables(
            plan_ingest(read_assets(spark, sources)), catalog, {url: {}}, fake_read_jdbc
        )
        assert_rows(
            result.select("table_name", "status"),
            (statuses | dict.fromkeys(reachable, "verified")).items(),
        )
    assert sorted(tables_read) == ['"../new"', '"HR"."STAFF"@"FAR"', '"done"']
    assert result.where("status = 'verified' AND location IS NULL").isEmpty()
    assert_rows(result.select("split_column").dropna(), [("id",)])
