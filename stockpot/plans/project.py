"""Load a project from its JSON definition: datasets, connections, recipes, scenarios and variables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from stockpot.errors import DefinitionError
from stockpot.plans.flow import Flow
from stockpot.plans.recipes import Variables, recipe_from_definition
from stockpot.plans.scenario import Build, Truncate, run_scenario
from stockpot.sources.catalog import Catalog
from stockpot.sources.connections import Connection
from stockpot.sources.datasets import Dataset
from stockpot.sources.types import parse_declared_schema

type Definition = Mapping[str, Any]

_TRUNCATE_PATTERN = re.compile(
    r"\s*TRUNCATE\s+(?:TABLE\s+)?([\w.]+)\s*;?\s*", re.IGNORECASE
)


@dataclass(frozen=True)
class Project:
    """A flow with its source datasets, scenario definitions keyed by ID, and variables."""

    sources: Mapping[str, Dataset]
    flow: Flow
    scenarios: Mapping[str, Definition]
    variables: Variables

    def run(self, catalog: Catalog, scenario_id: str | None = None) -> list[str]:
        """Run a scenario, or the whole flow if none is given, and return the names of the datasets built.

        A scenario with an unsupported step is rejected before any step runs.
        """
        if scenario_id is None:
            return [
                record.dataset for record in self.flow.build(catalog, self.variables)
            ]
        if scenario_id not in self.scenarios:
            raise DefinitionError(f"the project has no scenario {scenario_id!r}")
        steps = [
            _parse_step(step) for step in self.scenarios[scenario_id].get("steps", [])
        ]
        return run_scenario(steps, self.flow, catalog, self.variables)


def load_project(definition: Definition, source_dir: str) -> Project:
    """Parse a project definition. Declared datasets that no recipe builds are treated as sources.

    A source's `params.path` is resolved against its `params.connection`; the default is `NAME.FORMAT` in `source_dir`.
    """
    try:
        flow = Flow(map(recipe_from_definition, definition.get("recipes", [])))
        connections = {
            item["name"]: Connection(item["type"], item.get("params", {}))
            for item in definition.get("connections", [])
        }
        output_datasets = {
            dataset for recipe in flow.recipes for dataset in recipe.outputs
        }
        sources = {
            item["name"]: _source(item, connections, source_dir)
            for item in definition.get("datasets", [])
            if item["name"] not in output_datasets
        }
        scenarios = {item["id"]: item for item in definition.get("scenarios", [])}
    except KeyError as missing_key:
        raise DefinitionError(f"the project's definition lacks {missing_key}") from None
    return Project(sources, flow, scenarios, definition.get("variables", {}))


def _source(
    dataset: Definition, connections: Mapping[str, Connection], source_dir: str
) -> Dataset:
    params = dataset.get("params", {})
    default_connection = Connection("filesystem", {"root": source_dir})
    connection = (
        connections[params["connection"]]
        if "connection" in params
        else default_connection
    )
    file_format = params.get("format", "parquet")
    return Dataset(
        connection.location(params.get("path", f"{dataset['name']}.{file_format}")),
        parse_declared_schema(dataset["schema"]) if "schema" in dataset else None,
        file_format,
        tuple(dataset.get("partitioning", {}).get("columns", [])),
        multi_line=params.get("multiLine", True),
    )


def _parse_step(step: Definition) -> Build | Truncate:
    step_type = step.get("type")
    params = step.get("params", {})
    if step_type == "build_flowitem":
        datasets = tuple(item.get("itemId") for item in params.get("builds", []))
        return Build(datasets, recursive=params.get("jobType") == "RECURSIVE_BUILD")
    if step_type == "exec_sql" and (
        truncate_match := _TRUNCATE_PATTERN.fullmatch(params.get("sql", ""))
    ):
        return Truncate(truncate_match[1])
    raise DefinitionError(
        f"a scenario can build and truncate datasets, but not run {step.get('name', step_type)!r}"
    )
