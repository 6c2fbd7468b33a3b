"""Parse raw item definitions into registry assets."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    lit,
    lower,
    struct,
    transform,
    try_element_at,
    when,
)

from stockpot.functions.columns import first_matching_label, lookup, array_or_empty
from stockpot.functions.json import parse_json_array, with_json_fields
from stockpot.functions.text import format_template, or_blank
from stockpot.migration.assets import (
    ASSET_KEY,
    RECIPE_TYPES,
    Projects,
    asset_schema,
    dataset_ids,
    has_type,
    in_projects,
    open_output_catalog,
    read_exports,
    registry_table,
    save_projects,
)
from stockpot.migration.registry.status import dangling_dependencies
from stockpot.operators.ordering import desc, first_per_group
from stockpot.plans.recipes import SQL_KINDS
from stockpot.plans.visual import RECIPE_HANDLERS
from stockpot.sources.catalog import Catalog
from stockpot.sources.types import conform_to_schema

log = logging.getLogger(__name__)

PYTHON_KINDS = ("python", "pyspark", "r")

# Identifier fields for each item kind. The first non-null field is used.
IDENTIFIERS = {
    "recipe": ("name",),
    "dataset": ("name",),
    "folder": ("name",),
    "connection": ("name", "id"),
    "flow": ("project_key",),
    "scenario": ("id",),
    "model": ("id", "name"),
    "dashboard": ("id", "name"),
}
# Asset type mappings: by item kind where the names differ, and by recipe type for recipes.
RENAMED_KINDS = {"folder": "managed_folder", "model": "saved_model"}
RECIPE_ASSET_TYPES = {
    **dict.fromkeys(SQL_KINDS, "recipe.sql"),
    **dict.fromkeys(PYTHON_KINDS, "recipe.python"),
    **dict.fromkeys(RECIPE_HANDLERS, "recipe.visual"),
}

_COLUMN_LIST = (
    "array<struct<name: string, type: string, nullable: boolean, maxLength: int>>"
)
_DATASET_ROLES = "main struct<items: string>"
_TEXT_FIELDS = ("payload", "dialect", "storage", "schema")
_NESTED_FIELDS = {
    "params": "map<string, string>",
    "inputs": _DATASET_ROLES,
    "outputs": _DATASET_ROLES,
    "metrics": "records bigint, size bigint",
    "partitioning": "columns array<string>",
    "triggers": "array<struct<type: string>>",
    "steps": "array<struct<type: string, params: struct<jobType: string, builds: array<struct<itemId: string>>>>>",
}


def classify(exports: DataFrame) -> DataFrame:
    """Add `asset_id`, `asset_type`, `asset_name` and `source_type` to each export, and a `skip_reason` if invalid."""
    kind = col("item_kind")
    identifier = coalesce(
        *(when(kind == name, coalesce(*fields)) for name, fields in IDENTIFIERS.items())
    )
    recipe_type = lookup(lower("type"), RECIPE_ASSET_TYPES)
    flow_name = when(kind == "flow", concat("project_key", lit("_flow")))
    parsed = with_json_fields(
        exports, col("definition"), dict.fromkeys(["name", "id", "type"], "string")
    )
    classified = parsed.withColumns(
        {
            "asset_id": format_template(
                "{kind}_{identifier}", kind=kind, identifier=identifier
            ),
            "asset_type": when(kind == "recipe", recipe_type).otherwise(
                lookup(kind, RENAMED_KINDS, kind)
            ),
            "asset_name": coalesce(flow_name, "name", "id"),
            "source_type": when(kind == "recipe", lower("type")).otherwise(col("type")),
        }
    )
    skip_reason = first_matching_label(
        {
            "unreadable_definition": ~col("is_object"),
            "unknown_kind": ~kind.isin(*IDENTIFIERS),
            "no_identifier": col("asset_id").isNull(),
            "unknown_recipe_type": col("asset_type").isNull(),
        }
    )
    return classified.withColumn("skip_reason", skip_reason).drop(
        "name", "id", "type", "is_object"
    )


def latest_definitions(exports: DataFrame) -> DataFrame:
    """Classify the exports and return the latest valid export for each asset."""
    valid_exports = (
        classify(exports).filter(col("skip_reason").isNull()).drop("skip_reason")
    )
    return first_per_group(valid_exports, ASSET_KEY, [desc("export_id")])


def discover(exports: DataFrame, workspace: str | None = None) -> DataFrame:
    """Return the assets defined by the exports, with all registry columns and each asset's source definition.

    All assets target `workspace`, where they can be merged. If it is not set, each project gets its own workspace.
    """
    fields = dict.fromkeys([*_TEXT_FIELDS, *_NESTED_FIELDS], "string")
    extracted = with_json_fields(latest_definitions(exports), col("definition"), fields)
    parsed = extracted.withColumns(
        {name: from_json(name, schema) for name, schema in _NESTED_FIELDS.items()}
    )
    refs = {
        role: parse_json_array(f"{role}.main.items", "ref string")["ref"]
        for role in ("inputs", "outputs")
    }
    is_json_array = col("schema").startswith("[")
    nested_columns = from_json("schema", f"columns {_COLUMN_LIST}")["columns"]
    input_names = when(has_type(*RECIPE_TYPES), transform("inputs", or_blank))
    null_columns = "target_type target_table target_row_count target_columns script_dialect watermark rows_copied"
    assets = parsed.withColumns(refs).withColumns(
        {
            "snapshot_id": lit("current"),
            "workspace": lit(workspace) if workspace else col("project_key"),
            "state": lit("discovered"),
            "connection_name": try_element_at("params", lit("connection")),
            "storage_hint": col("storage"),
            "source_columns": when(
                is_json_array, from_json("schema", _COLUMN_LIST)
            ).otherwise(nested_columns),
            "partition_columns": col("partitioning.columns"),
            "row_count": col("metrics.records"),
            "size_bytes": col("metrics.size"),
            "dependencies": array_or_empty(dataset_ids(input_names)),
            "steps": flatten(transform("steps", _one_step_per_item)),
            "trigger_types": col("triggers.type"),
            "errors": array(),
            "review_flags": array(),
            "updated_at": col("fetched_at"),
            "watermark_column": try_element_at("params", lit("watermarkColumn")),
            **dict.fromkeys(null_columns.split(), lit(None)),
        }
    )
    return conform_to_schema(assets, asset_schema())


def _one_step_per_item(step: Column) -> Column:
    item_ids = step["params"]["builds"]["itemId"]
    padded_ids = when(array_size(item_ids) > 0, item_ids).otherwise(array(lit(None)))
    return transform(
        padded_ids,
        lambda item_id: struct(step["type"], step["params"]["jobType"], item_id),
    )


def register_exports(
    exports: DataFrame, catalog: Catalog, workspace: str | None = None
) -> DataFrame:
    """Overwrite the exported projects in the stored registry with their discovered assets, and return the registry.

    Also writes `skipped_exports`, with a reason for each, and `dangling_dependencies`, which reference missing assets.
    """
    save_projects(catalog, discover(exports, workspace))
    assets = registry_table(catalog).read()
    reason = coalesce("skip_reason", lit("superseded")).alias("reason")
    unused_exports = classify(exports.join(assets, "export_id", "left_anti"))
    skipped_count, dangling_count = catalog.write_all(
        skipped_exports=unused_exports.select(
            "export_id", "project_key", "item_kind", reason
        ),
        dangling_dependencies=dangling_dependencies(assets),
    )
    log.info(
        "discovery skipped %d exports and found %d dangling dependencies",
        skipped_count,
        dangling_count,
    )
    return assets


def project_discovery(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
    workspace: str | None = None,
) -> DataFrame:
    """Build the registry from raw definitions, and list its assets with their dependencies."""
    registry = register_exports(
        read_exports(spark, source_dir, projects),
        open_output_catalog(spark, output_dir),
        workspace,
    )
    assets = registry.filter(in_projects(projects))
    return assets.select(
        *ASSET_KEY, "asset_type", "asset_name", "state", "dependencies", "export_id"
    )
