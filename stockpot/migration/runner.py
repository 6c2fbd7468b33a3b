"""Run a migration end to end: discover assets, then convert them in waves, checkpointing after each wave."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_compact, col, count_if, get, when
from pyspark.sql.types import StructType

from stockpot.dialects.translation import validate_dialect
from stockpot.functions.columns import all_of, lookup, alias_columns, record
from stockpot.loading.merging import hash_partitioned_layout, replace_into
from stockpot.migration.assets import (
    ASSET_KEY,
    PROJECT_JOIN_KEYS,
    Projects,
    in_projects,
    in_state,
    utc_now,
    open_output_catalog,
    read_exports,
    read_trigger_settings,
    registry_table,
)
from stockpot.migration.registry.discovery import register_exports
from stockpot.migration.stages import (
    STAGES,
    ConversionContext,
    belongs_to_stages,
    reset_assets,
    with_downstream,
)
from stockpot.operators.joins import anti_join
from stockpot.operators.sets import union_all
from stockpot.runtime import map_concurrently, materialize, release
from stockpot.sources.catalog import Catalog
from stockpot.sources.tables import StoredTable

log = logging.getLogger(__name__)

# Stage names by wave number. Wave 1 is discovery.
WAVES = {
    2: [name for name, stage in STAGES.items() if not stage.after],
    3: [name for name, stage in STAGES.items() if stage.after],
}
ARTIFACT_SCHEMA = (
    "project_key string, asset_id string, target_type string, artifact string"
)


def artifact_table(outputs: Catalog) -> StoredTable:
    """Return the table of generated scripts, notebooks and definitions, with one row per processed asset."""
    return outputs.table(
        "artifacts",
        StructType.fromDDL(ARTIFACT_SCHEMA),
        hash_partitioned_layout("project_key"),
    )


def migrate(
    exports: DataFrame,
    outputs: Catalog,
    projects: Projects = (),
    asset_ids: Sequence[str] = (),
    resume: bool = False,
    rerun: Collection[str] = (),
    stop_after_wave: int = max(WAVES),
    workspace: str | None = None,
    target_dialect: str = "tsql",
    trigger_settings: DataFrame | None = None,
) -> DataFrame:
    """Migrate the exported projects into `workspace` and return the updated registry.

    Conversion is limited to `projects` and `asset_ids` when they are given. All scripts are generated in
    `target_dialect`, 'tsql' or 'spark'. With `resume`, only projects missing from the stored registry are
    discovered, and stages with no pending assets are skipped. The `rerun` stages and their downstream stages
    reconvert their assets. An asset that cannot be converted is marked failed without aborting the run.
    Writes the registry, the artifacts, and a `migration_report` with per-project counts.
    """
    validate_dialect(target_dialect)
    registry = registry_table(outputs)
    rerun_stages = with_downstream(rerun)
    in_scope = all_of(
        [
            in_projects(projects),
            *([col("asset_id").isin(*asset_ids)] if asset_ids else []),
        ]
    )
    selected_exports = exports.filter(in_projects(projects))
    if resume and registry.current().number:
        if rerun_stages:
            registry.update(
                in_scope & belongs_to_stages(rerun_stages),
                lambda assets: reset_assets(
                    assets, in_scope & belongs_to_stages(rerun_stages)
                ),
            )
        if not (
            new_exports := anti_join(
                selected_exports, registry.read(), PROJECT_JOIN_KEYS
            )
        ).isEmpty():
            register_exports(new_exports, outputs, workspace)
    else:
        register_exports(selected_exports, outputs, workspace)

    is_pending = in_scope & in_state("discovered")
    pending_counts = (
        registry.read()
        .agg(
            *alias_columns(
                {
                    name: count_if(is_pending & belongs_to_stages([name]))
                    for name in STAGES
                }
            )
        )
        .first()
    )
    for wave, stage_names in WAVES.items():
        pending_stages = [name for name in stage_names if pending_counts[name]]
        if pending_stages and wave <= stop_after_wave:
            log.info(
                "wave %d converts %s",
                wave,
                {name: pending_counts[name] for name in pending_stages},
            )
            _run_wave(
                outputs,
                pending_stages,
                is_pending,
                ConversionContext(registry.read(), target_dialect, trigger_settings),
            )

    report_states = {
        "converted": "converted",
        "failed": "failed",
        "unprocessed": "discovered",
    }
    counts = alias_columns(
        {name: count_if(in_state(state)) for name, state in report_states.items()}
    )
    outputs.write(
        "migration_report", registry.read().groupBy("project_key").agg(*counts)
    )
    return registry.read()


def _run_wave(
    outputs: Catalog,
    stage_names: Sequence[str],
    is_pending: Column,
    context: ConversionContext,
) -> None:
    """Run stages concurrently. The registry is committed last, so an interrupted wave can safely be rerun."""
    is_converted = col("failure").isNull()

    def run_stage(name: str) -> DataFrame:
        stage = STAGES[name]
        target_type = when(is_converted, lookup(col("asset_type"), stage.targets))
        outcome = record(
            state=when(is_converted, "converted").otherwise("failed"),
            target_type=target_type,
            target_table=col("target_table"),
            target_columns=col("target_columns"),
            script_dialect=when(target_type == "sql_script", context.dialect),
            errors=array_compact(array_append("errors", col("failure"))),
            review_flags=col("flags"),
            updated_at=utc_now(),
        )
        results = stage.convert(
            context.assets.filter(is_pending & belongs_to_stages([name])), context
        )
        return materialize(
            results.select(*ASSET_KEY, outcome.alias("outcome"), "artifact")
        )

    def apply_outcomes(assets: DataFrame) -> DataFrame:
        outcome = col("outcome")
        update_columns = processed.select("outcome.*").columns
        updates = {
            name: when(outcome.isNull(), col(name)).otherwise(outcome[name])
            for name in update_columns
        }
        return assets.join(processed.drop("artifact"), ASSET_KEY, "left").withColumns(
            updates
        )

    stage_results = map_concurrently(outputs.spark, run_stage, stage_names)
    processed = union_all(stage_results)
    replace_into(
        artifact_table(outputs),
        processed.select(*ASSET_KEY, "outcome.target_type", "artifact"),
        ASSET_KEY,
    )
    registry_table(outputs).update(
        is_pending & belongs_to_stages(stage_names), apply_outcomes
    )
    release(*stage_results)


def project_migration(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    asset_ids: Sequence[str] = (),
    resume: bool = False,
    rerun: Collection[str] = (),
    workspace: str | None = None,
    target_dialect: str = "tsql",
) -> DataFrame:
    """Run a migration from raw definitions and return each asset's outcome; see `migrate`."""
    exports = read_exports(spark, source_dir)
    outputs = open_output_catalog(spark, output_dir)
    options = {"workspace": workspace, "target_dialect": target_dialect}
    settings = read_trigger_settings(spark, source_dir)
    registry = migrate(
        exports,
        outputs,
        projects,
        asset_ids,
        resume,
        rerun,
        trigger_settings=settings,
        **options,
    )
    outcome_columns = {"target_kind": col("target_type"), "failure": get("errors", 0)}
    return registry.select(
        *ASSET_KEY, "asset_type", "state", *alias_columns(outcome_columns)
    )
