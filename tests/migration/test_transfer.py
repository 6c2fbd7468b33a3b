"""Tests for transferring the data of registered datasets."""

import pytest

from stockpot.migration.assets import ASSET_SCHEMA, registry_table
from stockpot.migration.transfer import get_target_table, transfer_data
from tests.migration.samples import asset
from tests.support import assert_rows, frame, write_table


def test_transfer_resumes_idempotently_and_isolates_dataset_failures(
    spark, tmp_path, catalog, monkeypatch
):
    def write_source(*values):
        write_table(tmp_path, "rows", "n int", [(value,) for value in values])

    def raise_timeout(*_):
        raise TimeoutError

    metadata = {
        "params": {"path": f"{tmp_path}/rows.parquet"},
        "source_columns": [{"name": "n", "type": "int"}],
    }
    assets = [
        asset("dataset", "../rows", watermark_column="n", **metadata),
        asset("dataset", "undeclared", params=metadata["params"], row_count=5),
        asset("dataset", "elsewhere", "Q", **metadata),
    ]
    registry = registry_table(catalog)
    lake_dir = str(tmp_path / "lake")
    registry.overwrite(frame(ASSET_SCHEMA, assets))
    write_source(9, 9, None)
    transfer_data(registry, lake_dir, ["P"])
    write_source(9, 9, None, 10)
    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(registry, "update", raise_timeout)
        transfer_data(registry, lake_dir, ["P"])
    write_source(9, 9, None, 10, 11)
    transferred_asset = (
        transfer_data(registry, lake_dir, ["P"]).filter("state = 'validated'").first()
    )
    assert_rows(
        get_target_table(spark, transferred_asset, lake_dir).read(),
        [(9,), (9,), (None,), (10,), (11,)],
    )
    expected = [
        ("validated", 1, 5, 5, "11", []),
        (
            "failed",
            None,
            None,
            None,
            None,
            ["the dataset does not declare its columns"],
        ),
        ("converted", None, None, None, None, []),
    ]
    stored_df = registry.read().select(
        "state", "rows_copied", "row_count", "target_row_count", "watermark", "errors"
    )
    assert_rows(stored_df, expected)
