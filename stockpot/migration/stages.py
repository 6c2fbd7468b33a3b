"""Define the migration stages and determine which to run when resuming a migration."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, when

from stockpot.errors import DefinitionError
from stockpot.functions.columns import array_size_or_zero, record
from stockpot.migration.assets import (
    Projects,
    has_type,
    in_state,
    open_output_catalog,
    read_assets,
    save_projects,
)
from stockpot.migration.conversion.connections import convert_connections
from stockpot.migration.conversion.datasets import convert_datasets
from stockpot.migration.conversion.notebooks import convert_python_recipes
from stockpot.migration.conversion.orchestration import convert_flows_and_scenarios
from stockpot.migration.conversion.sql_translation import convert_sql_recipes
from stockpot.migration.conversion.visual_scripts import convert_visual_recipes


@dataclass(frozen=True)
class ConversionContext:
    """Shared converter inputs: all registry `assets`, the target SQL dialect and the saved trigger settings."""

    assets: DataFrame
    dialect: str
    trigger_settings: DataFrame | None


@dataclass(frozen=True)
class Stage:
    """A conversion stage. `targets` maps its asset types to target types, and `after` names its upstream stages."""

    targets: dict[str, str]
    convert: Callable[[DataFrame, ConversionContext], DataFrame]
    after: tuple[str, ...] = ()


# In topological order: each stage is listed after its dependencies.
STAGES = {
    "connections": Stage(
        {"connection": "connection_mapping"},
        lambda assets, _: convert_connections(assets),
    ),
    "datasets": Stage({"dataset": "table"}, lambda assets, _: convert_datasets(assets)),
    "sql": Stage(
        {"recipe.sql": "sql_script"},
        lambda assets, context: convert_sql_recipes(assets, context.dialect),
    ),
    "python": Stage(
        {"recipe.python": "notebook"}, lambda assets, _: convert_python_recipes(assets)
    ),
    "visual": Stage(
        {"recipe.visual": "sql_script"},
        lambda assets, context: convert_visual_recipes(
            assets, context.assets, context.dialect
        ),
    ),
    "flows": Stage(
        {"flow": "activity_graph", "scenario": "trigger"},
        lambda assets, context: convert_flows_and_scenarios(
            assets, context.trigger_settings
        ),
        after=("sql", "python", "visual"),
    ),
}


def with_downstream(stage_names: Collection[str]) -> set[str]:
    """Return the names of the given stages and all their downstream stages."""
    if unknown_stages := set(stage_names) - STAGES.keys():
        raise DefinitionError(
            f"unknown stage {min(unknown_stages)!r}; expected one of {', '.join(STAGES)}"
        )
    selected_stages = set(stage_names)
    for name, stage in STAGES.items():
        if selected_stages.intersection(stage.after):
            selected_stages.add(name)
    return selected_stages


def belongs_to_stages(stage_names: Collection[str]) -> Column:
    """Return a predicate matching assets that belong to any of the given stages."""
    return has_type(
        *(asset_type for name in stage_names for asset_type in STAGES[name].targets)
    )


def reset_assets(assets: DataFrame, condition: Column) -> DataFrame:
    """Reset assets matching `condition` to 'discovered' and clear their errors, unless already in that state."""
    needs_reset = condition & ~in_state("discovered")
    return assets.withColumns(
        {
            "state": when(needs_reset, "discovered").otherwise(col("state")),
            "errors": when(needs_reset, array()).otherwise(col("errors")),
        }
    )


def migration_resume_rerun(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    rerun: Collection[str] = ("sql",),
) -> DataFrame:
    """Reset the `rerun` stages and their downstream stages, save the registry, and report which stages must run.

    Returns one row per project and stage, with counts of total, previously pending and reset assets, and of
    cleared errors.
    """
    assets = read_assets(spark, source_dir, projects)
    rerun_stages = with_downstream(rerun)
    save_projects(
        open_output_catalog(spark, output_dir),
        reset_assets(assets, belongs_to_stages(rerun_stages)),
    )

    def summarize_stage(name: str) -> Column:
        in_stage = belongs_to_stages([name])
        is_rerun = lit(name in rerun_stages)
        pending_count = count_if(in_stage & in_state("discovered"))
        needs_reset = in_stage & is_rerun & ~in_state("discovered")
        return record(
            stage=name,
            asset_count=count_if(in_stage),
            pending_count=pending_count,
            reset_count=count_if(needs_reset),
            errors_cleared=F.sum(
                when(needs_reset, array_size_or_zero("errors")).otherwise(0)
            ),
            decision=when(is_rerun | (pending_count > 0), "run").otherwise("skip"),
        )

    by_project = assets.groupBy("project_key").agg(
        array(*map(summarize_stage, STAGES)).alias("stages")
    )
    return by_project.select("project_key", inline("stages"))
