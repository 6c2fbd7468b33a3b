"""Flows: DAGs of recipes connected by their datasets and built in dependency order."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from graphlib import CycleError, TopologicalSorter

from stockpot.errors import ConcurrentWriteError, DefinitionError
from stockpot.plans.recipes import Recipe, Variables
from stockpot.runtime import map_concurrently
from stockpot.sources import filesystem
from stockpot.sources.catalog import Catalog


@dataclass(frozen=True)
class BuildRecord:
    """Metadata for a completed dataset write."""

    dataset: str
    wave: int
    run_no: int
    row_count: int


class Flow:
    """A DAG of recipes. Select a subgraph with `upstream_of`, `producing` or `downstream_of`, then `build` it."""

    def __init__(self, recipes: Iterable[Recipe]):
        self.recipes = tuple(recipes)
        self._producers: dict[str, Recipe] = {}
        for recipe in self.recipes:
            for dataset in recipe.outputs:
                if self._producers.setdefault(dataset, recipe) is not recipe:
                    raise DefinitionError(
                        f"dataset {dataset!r} is the output of more than one recipe"
                    )

    def producing(self, datasets: Sequence[str]) -> "Flow":
        """Return a flow of only the recipes that write `datasets`."""
        for dataset in datasets:
            if dataset not in self._producers:
                raise DefinitionError(f"no recipe of the flow builds {dataset!r}")
        return Flow(
            recipe
            for recipe in self.recipes
            if not set(recipe.outputs).isdisjoint(datasets)
        )

    def upstream_of(self, datasets: Sequence[str]) -> "Flow":
        """Return a flow of the recipes that write `datasets` and all their upstream dependencies."""
        return self._closure(self.producing(datasets).recipes, self._parents)

    def downstream_of(self, recipe_name: str) -> "Flow":
        """Return a flow of the named recipe and all its downstream dependents."""
        matching_recipes = [
            recipe for recipe in self.recipes if recipe.name == recipe_name
        ]
        if not matching_recipes:
            raise DefinitionError(f"the flow has no recipe {recipe_name!r}")
        return self._closure(matching_recipes, self._children)

    def waves(self) -> list[list[Recipe]]:
        """Group recipes into waves. Recipes in a wave can run concurrently and depend only on earlier waves."""
        sorter = TopologicalSorter(
            {recipe: self._parents(recipe) for recipe in self.recipes}
        )
        try:
            sorter.prepare()
        except CycleError as error:
            cycle = " -> ".join(recipe.name for recipe in error.args[1])
            raise DefinitionError(f"the flow has a cycle: {cycle}") from None
        waves = []
        while ready := sorter.get_ready():
            waves.append(list(ready))
            sorter.done(*ready)
        return waves

    def build(
        self,
        catalog: Catalog,
        variables: Variables | None = None,
        progress: str | None = None,
        stop_after_wave: int | None = None,
    ) -> list[BuildRecord]:
        """Run the recipes wave by wave and return a build record for each dataset.

        If a `progress` directory is given, records are checkpointed there after each wave. A later call with the same
        directory resumes, skipping recipes whose outputs are all recorded. Partial writes are never recorded.
        """
        previous_records = _load_progress(catalog, progress) if progress else []
        run_no = 1 + max((record.run_no for record in previous_records), default=0)
        records = {
            record.dataset: record
            for record in previous_records
            if catalog.exists(record.dataset)
        }
        for wave, recipes in enumerate(self.waves()[:stop_after_wave], start=1):
            pending = [
                recipe
                for recipe in recipes
                if not records.keys() >= set(recipe.outputs)
            ]
            row_counts = map_concurrently(
                catalog.spark, lambda recipe: recipe.run(catalog, variables), pending
            )
            new_records = [
                BuildRecord(dataset, wave, run_no, count)
                for counts in row_counts
                for dataset, count in counts.items()
            ]
            if progress and new_records:
                checkpoint = json.dumps([asdict(record) for record in new_records])
                if not filesystem.write_text_atomically(
                    catalog.spark,
                    progress,
                    f"run-{run_no:06}-wave-{wave:06}.json",
                    checkpoint,
                ):
                    raise ConcurrentWriteError(
                        f"another build is recording its progress in {progress}"
                    )
            records |= {record.dataset: record for record in new_records}
        return list(records.values())

    def _parents(self, recipe: Recipe) -> list[Recipe]:
        return [
            self._producers[dataset]
            for dataset in recipe.inputs
            if dataset in self._producers
        ]

    def _children(self, recipe: Recipe) -> list[Recipe]:
        return [other for other in self.recipes if recipe in self._parents(other)]

    def _closure(
        self, start: Iterable[Recipe], get_neighbours: Callable[[Recipe], list[Recipe]]
    ) -> "Flow":
        visited = set()
        frontier = set(start)
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for recipe in frontier for neighbour in get_neighbours(recipe)
            } - visited
        return Flow(recipe for recipe in self.recipes if recipe in visited)


def _load_progress(catalog: Catalog, progress_dir: str) -> list[BuildRecord]:
    file_names = filesystem.list_names(catalog.spark, progress_dir)
    checkpoints = (
        json.loads(filesystem.read_text(catalog.spark, f"{progress_dir}/{name}"))
        for name in file_names
    )
    return [
        BuildRecord(**record) for checkpoint in checkpoints for record in checkpoint
    ]
