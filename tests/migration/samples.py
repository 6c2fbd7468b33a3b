"""Builders for small synthetic asset registries and project exports."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path
from typing import Any

from stockpot.migration.assets import ASSET_SCHEMA, EXPORT_SCHEMA
from tests.support import write_table


def asset(
    asset_type: str, name: str, project: str = "P", **fields: Any
) -> dict[str, Any]:
    """Build a current, converted asset with no errors or review flags. `fields` override the defaults."""
    return {
        "asset_id": f"{asset_type.partition('.')[0]}_{name}",
        "project_key": project,
        "snapshot_id": "current",
        "workspace": "W",
        "asset_type": asset_type,
        "asset_name": name,
        "state": "converted",
        "dependencies": [],
        "errors": [],
        "review_flags": [],
    } | fields


def registry(folder: Path, assets: Iterable[dict[str, Any]]) -> str:
    """Write `assets` to the registry table and return the source directory."""
    return write_table(folder / "sources", "registry_assets", ASSET_SCHEMA, assets)


def recipes(
    folder: Path, asset_type: str, payloads: Iterable[str | None], **fields: Any
) -> str:
    """Write one recipe per payload, with ID `recipe_<index>`, and return the source directory."""
    return registry(
        folder,
        (
            asset(asset_type, str(i), payload=code, **fields)
            for i, code in enumerate(payloads)
        ),
    )


def exports(folder: Path, items: Iterable[tuple[str, Any]], projects: str = "P") -> str:
    """Write the (kind, definition) pairs in `items` as exports for each project and return the source directory.

    Each character in `projects` is a project key.
    """
    serialized_items = [
        (kind, json.dumps(item) if isinstance(item, dict) else item)
        for kind, item in items
    ]
    records = enumerate(
        (project, *item) for project in projects for item in serialized_items
    )
    rows = [
        (export_id, *record, datetime.datetime(2024, 1, 1))
        for export_id, record in records
    ]
    return write_table(folder / "sources", "project_exports", EXPORT_SCHEMA, rows)
