"""Tests for building and resuming flows and running scenarios."""

import pytest

from stockpot.errors import DefinitionError
from stockpot.plans.flow import BuildRecord, Flow
from stockpot.plans.recipes import Recipe
from stockpot.plans.scenario import Build, Truncate, run_scenario
from stockpot.plans.views import MaterializedView
from tests.support import assert_rows


class FlowHarness:
    """Test flow (source -> a -> b -> c, source -> d) that records recipe runs and supports failure injection."""

    def __init__(self):
        self.ran, self.broken = [], set()
        self.flow = Flow(
            self.copy(*edge)
            for edge in [("b", "c"), ("a", "b"), ("source", "a"), ("source", "d")]
        )

    def copy(self, source, output):
        def compute(context):
            self.ran.append(output)
            if output in self.broken:
                context.catalog.write(output, context.read(source).limit(1))
                raise OSError("stopped halfway")
            return context.read(source)

        return Recipe(f"make_{output}", (source,), (output,), compute)


@pytest.fixture
def kitchen():
    return FlowHarness()


@pytest.fixture
def stocked(spark, catalog):
    return catalog.with_sources(source=spark.range(3, numPartitions=1))


def outputs(flow):
    return [sorted(recipe.outputs[0] for recipe in level) for level in flow.waves()]


def test_flow_and_subflows_are_topologically_ordered(kitchen):
    assert outputs(kitchen.flow) == [["a", "d"], ["b"], ["c"]]
    assert outputs(kitchen.flow.upstream_of(["b"])) == [["a"], ["b"]]
    assert outputs(kitchen.flow.downstream_of("make_b")) == [["b"], ["c"]]
    assert outputs(kitchen.flow.producing(["c"])) == [["c"]]


def test_rejects_invalid_flows(kitchen, stocked):
    with pytest.raises(DefinitionError, match="cycle"):
        Flow([kitchen.copy("x", "y"), kitchen.copy("y", "x")]).waves()
    with pytest.raises(DefinitionError, match="more than one recipe"):
        Flow([kitchen.copy("x", "y"), kitchen.copy("z", "y")])
    with pytest.raises(DefinitionError, match="no recipe"):
        kitchen.flow.upstream_of(["source"])
    with pytest.raises(DefinitionError, match="not among"):
        Recipe("sneaky", (), ("x",), lambda context: context.read("source")).run(
            stocked
        )
    with pytest.raises(DefinitionError, match="cannot be overwritten"):
        kitchen.copy("source", "source").run(stocked)


def test_resumed_build_skips_completed_datasets_and_rebuilds_partial_writes(
    kitchen, stocked, tmp_path
):
    upstream_flow = kitchen.flow.upstream_of(["c"])
    progress_path = str(tmp_path / "progress")
    kitchen.broken = {"b"}
    with pytest.raises(OSError):
        upstream_flow.build(stocked, progress=progress_path)
    kitchen.broken = set()
    assert upstream_flow.build(stocked, progress=progress_path) == [
        BuildRecord("a", 1, 1, 3),
        BuildRecord("b", 2, 2, 3),
        BuildRecord("c", 3, 2, 3),
    ]
    assert kitchen.ran == ["a", "b", "b", "c"]


def test_scenario_forces_rebuild_and_truncates_table(spark, kitchen, stocked):
    stocked.write_all(a=spark.range(1), b=spark.range(9), staging=spark.range(5))
    scenario = [Build(("b",), recursive=False), Truncate("staging", "id bigint")]
    assert run_scenario(scenario, kitchen.flow, stocked) == ["b"]
    assert [stocked.read(name).count() for name in ("b", "staging")] == [1, 0]


def test_scenario_stops_after_failed_step(kitchen, stocked):
    kitchen.broken = {"a"}
    with pytest.raises(OSError):
        run_scenario([Build(("b",)), Build(("d",))], kitchen.flow, stocked)
    assert kitchen.ran == ["a"]


def test_materialized_view_updates_only_on_refresh(spark, catalog):
    def open_view():
        return MaterializedView(
            catalog.folder("view"), lambda: catalog.read("numbers").groupBy().count()
        )

    catalog.write("numbers", spark.range(2))
    open_view()
    catalog.write("numbers", spark.range(5))
    view = open_view()
    stale_df = view.read()
    view.refresh()
    assert_rows(stale_df.union(view.read()), [(2,), (5,)])
