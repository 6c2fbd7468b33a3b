"""Tests for structural validation of migration artifacts."""

import json

from stockpot.migration.assets import ASSET_SCHEMA
from stockpot.migration.quality.artifacts import artifact_validation, check_artifacts
from stockpot.migration.quality.setup import check_setup
from stockpot.migration.runner import ARTIFACT_SCHEMA
from tests.migration.samples import asset, exports
from tests.support import assert_rows, frame


def test_detects_malformed_artifacts():
    # These synthetic artifacts are deliberately malformed.
    activities = [
        {"name": "a", "type": "Placeholder"},
        {"name": "a", "dependsOn": [{"activity": "lost"}]},
    ]
    cases = {
        ("sql_script", "SELECT ('(', 'it''s') -- )'"): [],
        ("sql_script", "SELECT f('open"): ["unclosed_quote", "unbalanced_parentheses"],
        ("sql_script", None): ["empty_script"],
        ("notebook", '{"nbformat": 4'): ["unreadable_notebook"],
        ("notebook", '{"nbformat": 3}'): [
            "wrong_notebook_format",
            "no_cells",
            "no_kernel",
        ],
        (
            "notebook",
            '{"nbformat": 4, "cells": [{"source": []}], "metadata": {"kernelspec": {}}}',
        ): ["incomplete_cell"],
        ("table", "CREATE TABLE [t] (\n  [a] DECIMAL(9,2),\n  [b] INT\n)"): [],
        ("table", "CREATE TABLE [t] (\n  [a] INT,\n  [A] INT\n)"): [
            "invalid_definition"
        ],
        ("table", None): ["invalid_definition"],
        ("connection_mapping", '{"address": "<HOST>"}'): [
            "no_route",
            "incomplete_address",
        ],
        ("trigger", "[{"): ["unreadable_triggers"],
        (
            "trigger",
            '[{"name": "t", "type": "ScheduleTrigger"}, {"type": "TumblingWindowTrigger"}]',
        ): [
            "invalid_schedule",
            "incomplete_element",
            "nothing_to_watch",
        ],
        ("activity_graph", "[]"): ["no_activities"],
        ("activity_graph", json.dumps(activities)): [
            "placeholder_activity",
            "incomplete_activity",
            "duplicate_activity",
            "unknown_activity",
        ],
    }
    artifacts = frame(
        ARTIFACT_SCHEMA, [("P", str(i), *artifact) for i, artifact in enumerate(cases)]
    )
    expected = [
        (str(i), finding)
        for i, findings in enumerate(cases.values())
        for finding in findings
    ]
    assert_rows(check_artifacts(artifacts).select("asset_id", "finding"), expected)


def test_migrated_artifacts_are_valid_except_for_source_flow_cycle(spark, tmp_path):
    nodes = {name: {"type": "RECIPE", "recipeType": "sql"} for name in "abc"}
    items = [
        ("recipe", {"name": "a", "type": "sql", "payload": "SELECT NVL(x, ')')"}),
        ("recipe", {"name": "b", "type": "python", "payload": 'print("\\\\")'}),
        (
            "flow",
            {
                "graph": {
                    "nodes": nodes,
                    "edges": [{"from": "a", "to": "b"}, {"from": "b", "to": "a"}],
                }
            },
        ),
    ]
    expected = [
        ("P", "flow_P", "never_starts", activity, "error")
        for activity in ("run_a", "run_b")
    ]
    assert_rows(artifact_validation(spark, exports(tmp_path, items)), expected)


def test_missing_or_malformed_setup_artifact_is_an_error():
    converted_fields = {
        "target_type": "any",
        "source_type": "s3",
        "source_columns": [{"name": "a"}],
    }
    assets = frame(
        ASSET_SCHEMA,
        [
            asset("connection", "c", **converted_fields),
            asset("dataset", "d", **converted_fields),
        ],
    )
    result = check_setup(
        assets, frame(ARTIFACT_SCHEMA, [("P", "connection_c", None, '{"route": ')])
    )
    assert_rows(
        result.select("findings", "severity"),
        [(["no_route"], "error"), (["invalid_definition"], "error")],
    )
