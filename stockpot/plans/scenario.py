"""Scenarios: the steps of a scheduled job, run in order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from stockpot.plans.flow import Flow
from stockpot.plans.recipes import Variables
from stockpot.sources.catalog import Catalog
from stockpot.sources.types import create_empty_dataframe


@dataclass(frozen=True)
class Build:
    """Rebuild datasets, even if they exist. If `recursive`, also rebuild upstream datasets; otherwise use stored inputs."""

    datasets: tuple[str, ...]
    recursive: bool = True

    def run(self, flow: Flow, catalog: Catalog, variables: Variables) -> list[str]:
        """Run the step and return the names of the datasets built."""
        subflow = (
            flow.upstream_of(self.datasets)
            if self.recursive
            else flow.producing(self.datasets)
        )
        return [record.dataset for record in subflow.build(catalog, variables)]


@dataclass(frozen=True)
class Truncate:
    """Remove all rows from a dataset. `schema` is a DDL string; if it is omitted, the dataset must already exist."""

    dataset: str
    schema: str | None = None

    def run(self, _flow: Flow, catalog: Catalog, _variables: Variables) -> list[str]:
        """Truncate the dataset and return an empty list, since no datasets are built."""
        schema = (
            StructType.fromDDL(self.schema)
            if self.schema
            else catalog.read(self.dataset).schema
        )
        catalog.write(self.dataset, create_empty_dataframe(catalog.spark, schema))
        return []


type Scenario = Sequence[Build | Truncate]


def run_scenario(
    scenario: Scenario, flow: Flow, catalog: Catalog, variables: Variables | None = None
) -> list[str]:
    """Run the steps in order and return the names of the datasets built. A failing step aborts the scenario."""
    return [
        dataset
        for step in scenario
        for dataset in step.run(flow, catalog, variables or {})
    ]
