"""Tests that lineage jobs return the same results when a graph exceeds the single-task size limit."""

import pytest

from stockpot.expectations import load_expected_sql
from stockpot.migration.lineage.graph import (
    execution_waves,
    failed_asset_impact,
    lineage_reach_counts,
)
from stockpot.migration.lineage.scenarios import scenario_build_sets
from stockpot.operators.graph import TASK_LIMIT_SETTING
from tests.migration.samples import asset, registry
from tests.support import assert_matches_sql, settings


def project(key: str, edges: list[tuple[int, int]]) -> list[dict]:
    build_step = {
        "type": "build_flowitem",
        "job_type": "RECURSIVE_BUILD",
        "item": str(edges[-1][1]),
    }
    return [
        *(
            asset(
                "dataset", str(index), key, state="converted" if index % 3 else "failed"
            )
            for index in range(5)
        ),
        *(
            asset(
                "recipe.sql", f"{src}_{dst}", key, inputs=[str(src)], outputs=[str(dst)]
            )
            for src, dst in edges
        ),
        asset("scenario", "nightly", key, steps=[build_step]),
    ]


@pytest.mark.parametrize(
    "job",
    [lineage_reach_counts, failed_asset_impact, scenario_build_sets, execution_waves],
)
def test_job_matches_expected_sql_with_join_based_traversal(spark, tmp_path, job):
    assets = project("deep", [(0, 1), (1, 2), (2, 3), (3, 4)]) + project(
        "looped", [(0, 1), (0, 2), (2, 1), (1, 2)]
    )
    sources = registry(tmp_path, assets)
    with settings(spark, {TASK_LIMIT_SETTING: "1"}):
        assert_matches_sql(
            job(spark, sources), sources, load_expected_sql(job.__name__)
        )
