"""Tests for asset discovery and end-to-end migration runs."""

import pytest
from pyspark.sql.functions import col

from stockpot.migration.acceptance import migrate_validate_qa
from stockpot.migration.assets import read_exports
from stockpot.migration.merge.overlaps import merge_overlaps
from stockpot.migration.registry.discovery import register_exports
from stockpot.migration.runner import artifact_table, migrate
from tests.migration.samples import exports
from tests.support import assert_rows

COLUMNS = [{"name": "id", "type": "string", "maxLength": 9}]


def test_discovery_preserves_metadata_and_reports_skipped_exports(
    spark, tmp_path, catalog
):
    steps = [
        {
            "type": "build_flowitem",
            "params": {"builds": [{"itemId": "a"}, {"itemId": "b"}]},
        },
        {"type": "mail"},
    ]
    # Synthetic definitions; some are intentionally malformed.
    items = [
        ("dataset", {"name": "a"}),
        ("dataset", {"name": "a", "schema": COLUMNS, "metrics": "none"}),
        ("dataset", '{"name": "a", "schema": ['),
        ("dataset", {"name": "b", "schema": {"columns": COLUMNS}}),
        (
            "recipe",
            {
                "name": "r",
                "type": "SQL",
                "inputs": {"main": {"items": [{"ref": "a"}, "no object"]}},
            },
        ),
        ("recipe", {"name": "r", "type": "shell"}),
        ("scenario", {"name": "no id"}),
        ("wiki", {"name": "home"}),
        ("scenario", {"id": "s", "steps": steps}),
    ]
    assets = register_exports(read_exports(spark, exports(tmp_path, items)), catalog)
    expected = [
        ("dataset_a", [("id", "string", None, 9)], [], None),
        ("dataset_b", [("id", "string", None, 9)], [], None),
        ("recipe_r", None, ["dataset_a", "dataset_"], None),
        ("scenario_s", None, [], ["a", "b", None]),
    ]
    assert_rows(
        assets.select("asset_id", "source_columns", "dependencies", "steps.item"),
        expected,
    )
    skip_reasons = {
        0: "superseded",
        2: "unreadable_definition",
        5: "unknown_recipe_type",
        6: "no_identifier",
        7: "unknown_kind",
    }
    assert_rows(
        catalog.read("skipped_exports").select("export_id", "reason"),
        skip_reasons.items(),
    )
    assert_rows(catalog.read("dangling_dependencies"), [("P", "recipe_r", "dataset_")])


@pytest.fixture
def two_projects(spark, tmp_path):
    items = [
        ("connection", {"name": "good", "type": "S3"}),
        ("connection", {"name": "bad", "type": "pigeon"}),
        ("folder", {"name": "files"}),
        ("flow", {"graph": {}}),
    ]
    return read_exports(spark, exports(tmp_path, items, projects="PQ"))


def get_asset_states(registry_df, project_key):
    return dict(
        registry_df.filter(col("project_key") == project_key)
        .select("asset_name", "state")
        .collect()
    )


def test_stopped_migration_resumes_after_last_completed_wave(two_projects, catalog):
    stopped_df = migrate(two_projects, catalog, stop_after_wave=2)
    assert get_asset_states(stopped_df, "P") == {
        "good": "converted",
        "bad": "failed",
        "files": "discovered",
        "P_flow": "discovered",
    }
    resumed_df = migrate(two_projects, catalog, resume=True)
    assert get_asset_states(resumed_df, "P")["P_flow"] == "converted"
    assert_rows(
        resumed_df.filter("asset_type = 'connection'"),
        stopped_df.filter("asset_type = 'connection'").collect(),
    )
    assert_rows(catalog.read("migration_report"), [("P", 2, 1, 1), ("Q", 2, 1, 1)])
    assert artifact_table(catalog).read().dropna(subset="artifact").count() == 4


def test_migration_supports_asset_filters_and_reruns(two_projects, catalog):
    initial_df = migrate(two_projects, catalog, asset_ids=["connection_bad"])
    assert {
        name
        for name, state in get_asset_states(initial_df, "Q").items()
        if state != "discovered"
    } == {"bad"}
    rerun_df = migrate(
        two_projects,
        catalog,
        ["Q"],
        ["connection_bad"],
        resume=True,
        rerun=["connections"],
    )
    changed_df = rerun_df.join(
        initial_df, ["project_key", "asset_id", "updated_at"], "left_anti"
    )
    assert_rows(
        changed_df.select("project_key", "errors", "review_flags"),
        [("Q", ["unsupported_type"], ["unsupported_connection"])],
    )


def test_migrating_one_project_preserves_other_projects(two_projects, catalog):
    migrate(two_projects, catalog, ["P"], stop_after_wave=2)
    registry_df = migrate(two_projects, catalog, ["Q"], stop_after_wave=1)
    assert (
        get_asset_states(registry_df, "P")["good"],
        get_asset_states(registry_df, "Q")["good"],
    ) == ("converted", "discovered")


def test_resume_discovers_new_project_without_rewriting_existing_files(
    spark, two_projects, catalog
):
    existing_files = migrate(
        two_projects, catalog, ["P"], stop_after_wave=2, workspace="W"
    ).inputFiles()
    registry_df = migrate(
        two_projects, catalog, ["Q"], resume=True, stop_after_wave=2, workspace="W"
    )
    assert (
        get_asset_states(registry_df, "P")["good"]
        == get_asset_states(registry_df, "Q")["good"]
        == "converted"
    )
    assert set(existing_files) < set(registry_df.inputFiles())
    assert not merge_overlaps(spark, catalog.root).isEmpty()


def test_end_to_end_migration_with_validation_and_qa(spark, tmp_path):
    items = [
        ("dataset", {"name": "lake", "schema": COLUMNS}),
        ("dataset", {"name": "house", "type": "Oracle", "schema": COLUMNS}),
        ("dataset", {"name": "bare"}),
        (
            "recipe",
            {
                "name": "v",
                "type": "distinct",
                "inputs": {"main": {"items": [{"ref": "lost"}]}},
            },
        ),
        ("folder", {"name": "files"}),
    ]
    expected = [
        (
            "dataset_lake",
            "validated",
            None,
            "Tables/lake",
            [("id", "STRING")],
            ["schema_matches"],
            "equivalent",
            0,
        ),
        (
            "dataset_house",
            "validated",
            None,
            "house",
            [("id", "NVARCHAR(9)")],
            ["type_mismatch"],
            "different",
            0,
        ),
        ("dataset_bare", "validated", None, "Tables/bare", [], [], "untestable", 0),
        ("recipe_v", "validated", "tsql", None, None, None, None, 1),
        ("folder_files", "discovered", None, None, None, None, None, 0),
    ]
    assert_rows(
        migrate_validate_qa(spark, exports(tmp_path, items)).drop("project_key"),
        expected,
    )
