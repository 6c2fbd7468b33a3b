"""Recipes: named steps that build output datasets from input datasets."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from stockpot.dialects.translation import translate_to_spark_sql
from stockpot.errors import DefinitionError
from stockpot.plans.sql import run_sql
from stockpot.plans.visual import RECIPE_HANDLERS, Params, run_visual_recipe
from stockpot.sources.catalog import ROUTE_COLUMN, Catalog

SQL_KINDS = ("sql", "hive", "impala")

type Variables = Mapping[str, Any]

_FOREIGN_DIALECTS = {
    "oracle": "oracle",
    "postgresql": "postgres",
    "postgres": "postgres",
}
_INPUT_PARAMETERS = ("input", "leftInput", "rightInput", "input1", "input2")


@dataclass(frozen=True)
class RecipeContext:
    """Runtime access to a recipe's declared inputs, the catalog's folders and the project's variables."""

    catalog: Catalog
    inputs: Sequence[str]
    variables: Variables

    def read(self, name: str) -> DataFrame:
        """Read an input dataset. Undeclared inputs are rejected, since the flow would not know to build them first."""
        if name not in self.inputs:
            raise DefinitionError(f"dataset {name!r} is not among the recipe's inputs")
        return self.catalog.read(name)

    def variable(self, name: str) -> Any:
        """Return the value of a project variable."""
        if name not in self.variables:
            raise DefinitionError(f"variable {name!r} has no value")
        return self.variables[name]


@dataclass(frozen=True)
class Recipe:
    """A step in a flow. For a Python recipe, `compute` is any function from a `RecipeContext` to a DataFrame.

    With multiple outputs, the result must specify each row's target dataset in `ROUTE_COLUMN`.
    """

    name: str
    inputs: tuple[str, ...]
    outputs: tuple[str, ...]
    compute: Callable[[RecipeContext], DataFrame]

    def evaluate(
        self, catalog: Catalog, variables: Variables | None = None
    ) -> DataFrame:
        """Return the recipe's result without writing it."""
        return self.compute(RecipeContext(catalog, self.inputs, variables or {}))

    def run(
        self, catalog: Catalog, variables: Variables | None = None
    ) -> dict[str, int]:
        """Overwrite the output datasets and return the number of rows written to each."""
        result = self.evaluate(catalog, variables)
        if ROUTE_COLUMN in result.columns:
            return catalog.write_routed(self.outputs, result)
        if len(self.outputs) != 1:
            raise DefinitionError(
                f"recipe {self.name!r} has one result but {len(self.outputs)} outputs"
            )
        return {self.outputs[0]: catalog.write(self.outputs[0], result)}

    def build(self, catalog: Catalog, variables: Variables | None = None) -> DataFrame:
        """Run the recipe and read its first output back from the catalog."""
        self.run(catalog, variables)
        return catalog.read(self.outputs[0])


def visual_recipe(name: str, recipe_type: str, params: Params, *outputs: str) -> Recipe:
    """Create a visual recipe of a type listed in `RECIPE_HANDLERS`. Input datasets are taken from `params`."""
    if recipe_type.lower() not in RECIPE_HANDLERS:
        raise DefinitionError(
            f"recipe {name!r} has the unsupported type {recipe_type!r}"
        )
    inputs = [
        *(params[key] for key in _INPUT_PARAMETERS if key in params),
        *params.get("inputs", []),
    ]
    return Recipe(
        name,
        tuple(inputs),
        outputs,
        lambda context: run_visual_recipe(recipe_type, params, context.read),
    )


def sql_recipe(
    name: str,
    script: str,
    inputs: Sequence[str],
    *outputs: str,
    dialect: str | None = None,
) -> Recipe:
    """Create a SQL recipe; see `run_sql`. If `dialect` is set, the script is translated to Spark SQL first."""

    def compute(context: RecipeContext) -> DataFrame:
        input_dfs = {dataset: context.read(dataset) for dataset in inputs}
        spark = context.catalog.spark
        return run_sql(
            spark,
            translate_to_spark_sql(spark, script, dialect) if dialect else script,
            input_dfs,
            context.variables,
        )

    return Recipe(name, tuple(inputs), outputs, compute)


def recipe_from_definition(definition: Mapping[str, Any]) -> Recipe:
    """Create a visual or SQL recipe from its exported JSON definition."""

    def get_dataset_names(role: str) -> list[str]:
        return [
            item["ref"]
            for item in definition.get(role, {}).get("main", {}).get("items", [])
        ]

    try:
        name = definition["name"]
        recipe_type = definition["type"].lower()
        if recipe_type in SQL_KINDS:
            declared_dialect = definition.get("dialect") or definition.get(
                "params", {}
            ).get("engine", "")
            dialect = _FOREIGN_DIALECTS.get(declared_dialect.lower())
            return sql_recipe(
                name,
                definition["payload"],
                get_dataset_names("inputs"),
                *get_dataset_names("outputs"),
                dialect=dialect,
            )
        return visual_recipe(
            name, recipe_type, definition["params"], *get_dataset_names("outputs")
        )
    except KeyError as missing_key:
        raise DefinitionError(f"a recipe's definition lacks {missing_key}") from None
