"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockpot.dialects.translation import TARGETS
from stockpot.errors import StockpotError
from stockpot.migration.acceptance import migrate_validate_qa
from stockpot.migration.assessment.readiness import readiness_assessment
from stockpot.migration.assets import Projects, open_output_catalog, read_assets
from stockpot.migration.conversion.python_code import python_auto_fix
from stockpot.migration.conversion.sql_fixes import sql_auto_fix
from stockpot.migration.lineage.graph import impact, lineage_edges
from stockpot.migration.merge.workspaces import (
    POLICY_ACTIONS,
    merge_assessment,
    merge_projects,
)
from stockpot.migration.quality.artifacts import artifact_validation
from stockpot.migration.quality.setup import target_setup_validation
from stockpot.migration.quality.suite import qa_suite
from stockpot.migration.quality.validation import (
    migration_validation,
    validation_report,
)
from stockpot.migration.registry.discovery import project_discovery
from stockpot.migration.registry.drift import drift_check
from stockpot.migration.registry.status import registry_statistics
from stockpot.migration.runner import project_migration
from stockpot.migration.stages import STAGES
from stockpot.migration.transfer import data_transfer
from stockpot.plans.project import load_project
from stockpot.runtime import build_session
from stockpot.shop.project import SCENARIOS, run_named_scenario
from stockpot.shop.sources import open_catalog
from stockpot.sources import filesystem
from stockpot.sources.catalog import Catalog


def _run_impact_analysis(
    spark: SparkSession,
    source_dir: str,
    asset_ids: Sequence[str],
    projects: Projects = (),
) -> DataFrame:
    """List everything upstream and downstream of the given assets."""
    assets_df = read_assets(spark, source_dir, projects)
    return impact(assets_df, assets_df.filter(col("asset_id").isin(*asset_ids)))


def _run_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    projects: Projects = (),
    policy: str = "rename",
) -> DataFrame:
    """Merge the projects in each workspace using the given conflict policy."""
    return merge_projects(
        read_assets(spark, source_dir, projects),
        open_output_catalog(spark, output_dir),
        [policy],
    )


def _count_dataset_rows(catalog: Catalog, datasets: Sequence[str]) -> DataFrame:
    counts = [(dataset, catalog.read(dataset).count()) for dataset in datasets]
    return catalog.spark.createDataFrame(counts, "dataset string, row_count bigint")


def _run_scenario(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    name: str,
    as_of: datetime.date,
) -> DataFrame:
    """Run a shop scenario and return the row count of each dataset built."""
    catalog = open_catalog(spark, source_dir, output_dir)
    return _count_dataset_rows(catalog, run_named_scenario(catalog, name, as_of))


def _run_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    definition: str,
    scenario_id: str | None = None,
) -> DataFrame:
    """Build a project from its JSON definition and return the row count of each dataset built."""
    project = load_project(
        json.loads(filesystem.read_text(spark, definition)), source_dir
    )
    catalog = Catalog(spark, output_dir, project.sources)
    return _count_dataset_rows(catalog, project.run(catalog, scenario_id))


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "discover": project_discovery,
    "assess": readiness_assessment,
    "migrate": project_migration,
    "migrate-and-check": migrate_validate_qa,
    "transfer": data_transfer,
    "status": registry_statistics,
    "validate": migration_validation,
    "check-artifacts": artifact_validation,
    "check-setup": target_setup_validation,
    "report": validation_report,
    "qa": qa_suite,
    "drift": drift_check,
    "lineage": lineage_edges,
    "impact": _run_impact_analysis,
    "assess-merge": merge_assessment,
    "merge": _run_merge,
    "fix-sql": sql_auto_fix,
    "fix-python": python_auto_fix,
    "scenario": _run_scenario,
    "build": _run_build,
}

# Each subcommand exposes the options that match its function's parameter names.
OPTIONS = {
    "output_dir": {"help": "folder for what the job stores", "required": True},
    "projects": {"help": "project keys; all by default", "nargs": "+"},
    "asset_ids": {"help": "ids of the assets to work on", "nargs": "+"},
    "resume": {
        "help": "go on from the registry in the output folder",
        "action": "store_true",
    },
    "rerun": {
        "help": "stages to run again, with their downstream",
        "nargs": "+",
        "choices": list(STAGES),
    },
    "workspace": {
        "help": "the workspace that the projects go to; by default each has its own"
    },
    "target_dialect": {"help": "the dialect of all scripts", "choices": list(TARGETS)},
    "baseline_dir": {"help": "folder of the saved baselines"},
    "policy": {
        "help": "what to do about overlapping assets",
        "choices": list(POLICY_ACTIONS),
    },
    "definition": {"help": "the project's JSON file"},
    "scenario_id": {"help": "the scenario to run; without it, the whole flow is built"},
    "name": {"help": "the scenario to run", "choices": list(SCENARIOS)},
    "as_of": {
        "help": "the day to run for, as YYYY-MM-DD",
        "type": datetime.date.fromisoformat,
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="stockpot", description="Run, check and migrate data projects on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("source_dir", help="folder of the source tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                option_kwargs = {
                    "required": parameter.default is parameter.empty,
                    **OPTIONS[parameter.name],
                }
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **option_kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and show the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockpot").setLevel(logging.INFO)
    try:
        COMMANDS[options.pop("command")](build_session(), **options).show(truncate=60)
    except StockpotError as error:
        parser.exit(1, f"stockpot: {error}\n")
