"""Tests for running a project from its JSON definition."""

import json

import pytest

from stockpot.cli import main
from stockpot.errors import DefinitionError
from stockpot.plans.project import load_project
from stockpot.sources.catalog import Catalog
from tests.support import assert_rows


def make_main_role(*names):
    return {"main": {"items": [{"ref": name} for name in names]}}


BUILD_TOTALS_STEP = {
    "type": "build_flowitem",
    "params": {"jobType": "RECURSIVE_BUILD", "builds": [{"itemId": "totals"}]},
}
PROJECT_DEFINITION = {
    "variables": {"LEAST": 2},
    "datasets": [
        {
            "name": "sales",
            "params": {"format": "csv"},
            "schema": [{"name": "shop"}, {"name": "units", "type": "int"}],
        },
        {"name": "totals"},
    ],
    "recipes": [
        {
            "name": "add_up",
            "type": "group",
            "params": {
                "input": "large",
                "groupColumns": ["SHOP"],
                "aggregations": [{}],
            },
            "outputs": make_main_role("totals"),
        },
        {
            "name": "keep_large",
            "type": "sql",
            "payload": "SELECT * FROM sales WHERE units >= :LEAST",
            "inputs": make_main_role("sales"),
            "outputs": make_main_role("large"),
        },
    ],
    "scenarios": [
        {
            "id": "nightly",
            "steps": [
                BUILD_TOTALS_STEP,
                {"type": "exec_sql", "params": {"sql": "TRUNCATE TABLE large;"}},
            ],
        },
        {"id": "with_mail", "steps": [BUILD_TOTALS_STEP, {"type": "send_report"}]},
    ],
}


def test_cli_runs_scenario(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("shop,units\na,1\na,10\na,2\n,3\n")
    (tmp_path / "project.json").write_text(json.dumps(PROJECT_DEFINITION))
    options = ["--definition", f"{tmp_path}/project.json", "--scenario-id", "nightly"]
    main(["build", str(tmp_path), "--output-dir", f"{tmp_path}/out", *options])
    output_catalog = Catalog(spark, f"{tmp_path}/out")
    assert_rows(output_catalog.read("totals"), [("a", 2), (None, 1)])
    assert output_catalog.read("large").count() == 0


def test_scenario_with_unsupported_step_fails_before_running(catalog, tmp_path):
    project = load_project(PROJECT_DEFINITION, str(tmp_path))
    assert list(project.sources) == ["sales"]
    with pytest.raises(DefinitionError, match="send_report"):
        project.run(catalog.with_sources(**project.sources), "with_mail")
    assert not catalog.exists("large")
