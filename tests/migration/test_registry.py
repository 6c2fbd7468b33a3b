"""Tests for snapshots, drift, validation, lineage and merging, using small registries with edge-case rows."""

import re

import pytest
from pyspark.sql.functions import col

from stockpot.cli import COMMANDS, build_parser, main
from stockpot.errors import DefinitionError
from stockpot.expectations import load_expected_sql
from stockpot.migration.assessment.readiness import readiness_assessment
from stockpot.migration.assessment.scores import sql_complexity_scores
from stockpot.migration.assets import read_assets
from stockpot.migration.lineage.graph import execution_waves, failed_asset_impact
from stockpot.migration.merge.duplicates import (
    approx_similar_names,
    duplicate_asset_groups,
)
from stockpot.migration.merge.overlaps import merge_overlaps
from stockpot.migration.merge.workspaces import merge_assessment, merge_projects
from stockpot.migration.quality.validation import migration_validation
from stockpot.migration.registry.drift import drift_check
from stockpot.migration.registry.snapshots import registry_snapshot
from stockpot.migration.stages import migration_resume_rerun
from tests.migration.samples import asset, registry
from tests.support import assert_matches_sql, assert_rows

ID_COLUMN = [{"name": "id", "type": "int"}]


def test_snapshot_hash_ignores_map_order_but_detects_metadata_changes(spark, tmp_path):
    metadata = [
        {"params": [("a", "1"), ("b", None)]},
        {"params": [("b", None), ("a", "1")], "state": "failed"},
        {"params": [("a", "1")]},
        {"params": []},
        {},
        {"inputs": ["x", "y"]},
        {"inputs": ["y", "x"]},
        {"outputs": ["x", "y"]},
        {"source_columns": [{"nullable": False}, None, *ID_COLUMN]},
    ]
    sources = registry(
        tmp_path,
        [
            asset("dataset", str(index), **fields)
            for index, fields in enumerate(metadata)
        ],
    )
    first_snapshot = registry_snapshot(spark, sources, str(tmp_path / "out"))
    rows = sorted(registry_snapshot(spark, sources, str(tmp_path / "out")).collect())
    hashes = [row.metadata_hash for row in rows]
    assert all(re.fullmatch("[0-9a-f]{16}", digest) for digest in hashes)
    assert hashes[0] == hashes[1] and len(set(hashes)) == len(metadata) - 1
    assert rows[-1].column_specs == [":unknown:false", ":unknown:true", "id:int:true"]
    assert_rows(first_snapshot, rows)


def test_drift_check_creates_baseline_for_new_project(spark, tmp_path):
    baseline_dir = str(tmp_path / "baselines")
    initial_sources = registry(
        tmp_path / "first", [asset("dataset", "a", source_columns=ID_COLUMN)]
    )
    assert drift_check(spark, initial_sources, baseline_dir=baseline_dir).count() == 0
    updated_sources = registry(
        tmp_path / "later", [asset("dataset", "a"), asset("dataset", "b", "OTHER")]
    )
    drift = drift_check(spark, updated_sources, projects="P", baseline_dir=baseline_dir)
    expected = [
        ("metadata_changed", None, "info"),
        ("column_removed", "id", "breaking"),
    ]
    assert_rows(drift.select("drift_type", "column_name", "severity"), expected)


def test_validation_persists_results_to_registry(spark, tmp_path):
    assets = [
        asset("flow", "good", target_type="x"),
        asset("flow", "bad"),
        asset("flow", "early", state="discovered"),
    ]
    migration_validation(spark, registry(tmp_path, assets), str(tmp_path / "out"))
    stored_df = read_assets(spark, str(tmp_path / "out")).select("asset_name", "state")
    assert_rows(
        stored_df,
        [("good", "validated"), ("bad", "validation_failed"), ("early", "discovered")],
    )


def test_sequential_jobs_in_same_directory_preserve_other_projects(spark, tmp_path):
    work_dir = str(tmp_path / "work")
    migration_validation(
        spark,
        registry(tmp_path, [asset("flow", "a", project) for project in "PQ"]),
        work_dir,
    )
    migration_resume_rerun(spark, work_dir, work_dir, projects=["Q"])
    assert_rows(
        read_assets(spark, work_dir).select("project_key", "state"),
        [("P", "validation_failed"), ("Q", "discovered")],
    )


def test_in_place_update_preserves_other_projects_and_baseline(spark, tmp_path):
    assets = [
        asset("flow", "a"),
        asset("flow", "a", "Q"),
        asset("flow", "a", snapshot_id="baseline"),
    ]
    sources = registry(tmp_path, assets)
    migration_validation(spark, sources, sources, projects=["P"])
    states = read_assets(spark, sources).select("project_key", "state")
    assert_rows(states, [("P", "validation_failed"), ("Q", "converted")])
    assert read_assets(spark, sources, snapshot="baseline").count() == 1


def test_rerun_resets_only_affected_stages(spark, tmp_path):
    assets = [
        asset(kind, kind, errors=["x"], review_flags=["y"])
        for kind in ("recipe.python", "recipe.sql", "scenario")
    ]
    sources = registry(tmp_path, assets)
    migration_resume_rerun(spark, sources, str(tmp_path / "out"), rerun=["python"])
    stored_df = read_assets(spark, str(tmp_path / "out"))
    expected = [
        (kind, "discovered", [], ["y"]) for kind in ("recipe.python", "scenario")
    ]
    expected.append(("recipe.sql", "converted", ["x"], ["y"]))
    assert_rows(
        stored_df.select("asset_type", "state", "errors", "review_flags"), expected
    )
    with pytest.raises(DefinitionError):
        migration_resume_rerun(spark, sources, rerun=["cooking"])


def test_self_dependent_asset_forms_one_wave_and_impacts_itself(spark, tmp_path):
    sources = registry(
        tmp_path,
        [
            asset(
                "dataset", "a", dependencies=["dataset_a", None, "gone"], state="failed"
            )
        ],
    )
    assert_rows(execution_waves(spark, sources), [("P", "dataset_a", 1, True)])
    assert_rows(
        failed_asset_impact(spark, sources),
        [("P", "dataset_a", ["dataset_a"], ["dataset_a"], 1)],
    )


def test_complexity_scoring_does_not_truncate_long_sql(spark, tmp_path):
    payloads = {
        "long": "x\n" * 100_000 + "connect\tby",
        "open": "BEGIN " * 50_000,
        "words": "end; begin éCURSOR pivot_",
    }
    sources = registry(
        tmp_path,
        [
            asset("recipe.sql", "a", project, payload=code)
            for project, code in payloads.items()
        ],
    )
    penalties = sql_complexity_scores(spark, sources).select(
        "project_key", "total_penalty"
    )
    assert_rows(penalties, [("long", 25), ("open", 0), ("words", 0)])


def test_score_at_threshold_gets_higher_grade(spark, tmp_path):
    sources = registry(
        tmp_path, [asset("connection", str(index)) for index in range(5)]
    )
    expected = ("P", 5, 90.0, "A", ["connections:critical"], "full_auto", 20, 4)
    assert_rows(readiness_assessment(spark, sources), [expected])


@pytest.fixture
def overlapping(tmp_path):
    """Create three projects with every combination of content and name matches, plus one in another workspace."""
    contents = [
        {},
        {"payload": "x"},
        {"source_columns": ID_COLUMN},
        {"source_columns": ID_COLUMN, "payload": "x"},
    ]
    assets = [
        asset(kind, name, project, asset_id=f"{kind}_{name}_{index}", **content)
        for project in "PQR"
        for kind in ("dataset", "flow")
        for name in ("", "abcdefg", "ABCDEFGH", f"other{project}")
        for index, content in enumerate(contents)
    ]
    return registry(
        tmp_path,
        [
            *assets,
            asset("dataset", "abcdefg", "FAR", workspace="elsewhere", payload="x"),
        ],
    )


@pytest.mark.parametrize(
    "job", [merge_overlaps, merge_assessment], ids=lambda job: job.__name__
)
def test_pairs_matching_multiple_criteria_are_counted_once(spark, overlapping, job):
    assert_matches_sql(
        job(spark, overlapping), overlapping, load_expected_sql(job.__name__)
    )


def test_merge_records_action_for_each_pair(spark, tmp_path, catalog):
    assets = read_assets(
        spark, registry(tmp_path, [asset("flow", "same", project) for project in "PQ"])
    )
    assert_rows(
        merge_projects(assets, catalog, ["keep_latest"]).select("merged_name"),
        [("Q__same",)],
    )
    assert_rows(
        catalog.read("merge_actions").select("project_a", "project_b", "action.*"),
        [("P", "Q", "kept_b")],
    )


def test_groups_duplicate_assets_across_workspaces(spark, tmp_path):
    assets = [
        asset("dataset", "b", payload="x"),
        asset("dataset", "a", payload="x", source_columns=[]),
        asset("dataset", "A", "Q", payload="x", workspace="elsewhere"),
        asset("flow", "other_type", "Q", payload="x"),
        asset("dataset", "other_case", "Q", payload="X"),
        *(
            asset("dataset", name, source_columns=ID_COLUMN)
            for name in ("only", "here")
        ),
        *(asset("dataset", "empty", project, payload="") for project in "PQ"),
    ]
    groups = duplicate_asset_groups(spark, registry(tmp_path, assets))
    members = [("P", "dataset_a"), ("P", "dataset_b"), ("Q", "dataset_A")]
    result = groups.withColumn(
        "fingerprint", col("fingerprint").rlike("^[0-9a-f]{16}$")
    )
    assert_rows(result, [(*member, True, 3, 2, "P", "dataset_a") for member in members])


def test_similar_names_report_nearest_match(spark, tmp_path):
    names = [
        "stock",
        "STOCK",
        "stocks",
        "tocks",
        "abcdefg",
        "abcdefgh",
        "abcdefghi",
        "alone",
    ]
    sources = registry(
        tmp_path, [*(asset("dataset", name) for name in names), asset("flow", "alones")]
    )
    expected = [
        ("stock", 2, "tocks", 1.0),
        ("stocks", 1, "stock", 1.0),
        ("tocks", 1, "stock", 1.0),
        ("abcdefg", 1, "abcdefgh", 7 / 8),
        ("abcdefgh", 1, "abcdefghi", 8 / 9),
        ("abcdefghi", 1, "abcdefgh", 8 / 9),
    ]
    assert_rows(approx_similar_names(spark, sources).drop("asset_type"), expected)


def test_cli_command_runs_only_for_selected_projects(tmp_path, capsys):
    main(
        [
            "status",
            registry(
                tmp_path, [asset("flow", "a", "CHOSEN"), asset("flow", "a", "OTHER")]
            ),
            "--projects",
            "CHOSEN",
        ],
    )
    stdout = capsys.readouterr().out
    assert "CHOSEN" in stdout and "OTHER" not in stdout
    assert all(name in build_parser().format_help() for name in COMMANDS)
