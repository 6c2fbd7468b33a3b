"""Convert flows to activity dependency graphs, and scenarios to triggers and steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    from_json,
    lit,
    lower,
    nullif,
    posexplode,
    replace,
    sort_array,
    to_json,
    transform,
    trim,
    when,
)

from stockpot.functions.columns import (
    first_matching_label,
    lookup,
    alias_columns,
    array_or_empty,
    record,
)
from stockpot.functions.text import format_template, or_blank
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    has_type,
    open_output_catalog,
    read_exports,
    read_trigger_settings,
)
from stockpot.migration.conversion.visual_scripts import SCRIPTED_KINDS
from stockpot.migration.lineage.flows import FlowGraphs, read_flow_graphs
from stockpot.migration.registry.discovery import PYTHON_KINDS, latest_definitions
from stockpot.operators.ordering import desc, first_per_group
from stockpot.operators.sets import union_all
from stockpot.plans.recipes import SQL_KINDS

# Activity type for each recipe type. Unmapped types fall back to 'Placeholder'.
ACTIVITY_TYPES = {
    **dict.fromkeys(PYTHON_KINDS, "Notebook"),
    **dict.fromkeys((*SQL_KINDS, *SCRIPTED_KINDS), "Script"),
}
TIMEOUTS = {"Notebook": "01:00:00", "Script": "00:30:00", "Placeholder": "00:30:00"}
RETRY_INTERVAL_SECONDS = 30
# Nodes of these types hold data; all others are recipes.
DATA_NODE_TYPES = ("dataset", "folder", "managed_folder", "model", "saved_model")

# Source-to-target mappings for trigger types, frequencies and step types.
TRIGGER_TYPES = {
    "temporal": "ScheduleTrigger",
    "sql_query": "ScheduleTrigger",
    "dataset_change": "TumblingWindowTrigger",
    "manual": "Manual",
    "api": "Manual",
}
FREQUENCIES = {
    "minutely": "Minute",
    "hourly": "Hour",
    "daily": "Day",
    "weekly": "Week",
    "monthly": "Month",
}
STEP_TYPES = {"build_flowitem": "Build", "exec_sql": "Script"}

_TRIGGER_SETTINGS_FIELDS = """
    frequency: string, interval: int, startTime: string, hour: int, minute: int, timezone: string,
    daysOfWeek: array<string>, dataset: string, query: string
"""
_SCENARIO_SCHEMA = f"""
    triggers array<struct<type: string, {_TRIGGER_SETTINGS_FIELDS}, params: struct<{_TRIGGER_SETTINGS_FIELDS}>>>,
    steps array<struct<
        name: string, type: string, params: struct<jobType: string, sql: string, builds: array<struct<itemId: string>>>
    >>
"""


def _element_columns(
    element_type: str,
    name: Column,
    target_type: Column,
    review_flag: Column,
    **properties: Column,
) -> list[Column]:
    """Build the output columns for an activity, trigger or step. The `definition` JSON omits null fields."""
    definition = to_json(
        record(name=name, type=target_type, **properties), {"ignoreNullFields": "true"}
    )
    base_columns = {
        "element": lit(element_type),
        "name": name,
        "target_type": target_type,
    }
    return [
        *map(col, ASSET_KEY),
        *alias_columns(
            base_columns | {"definition": definition, "review_flag": review_flag}
        ),
    ]


def _is_recipe() -> Column:
    return ~lower(or_blank("node_type")).isin(*DATA_NODE_TYPES)


def _get_upstream_recipes(graphs: FlowGraphs) -> DataFrame:
    """Return each node's upstream recipes, connected either directly or through a single data node."""
    node_types = graphs.nodes.select(
        "project_key", col("node_name").alias("from"), _is_recipe().alias("is_recipe")
    )
    typed_edges = graphs.edges.join(node_types, ["project_key", "from"])
    recipe_edges = typed_edges.filter("is_recipe").select(
        "project_key", col("from").alias("awaited"), "to"
    )
    data_edges = typed_edges.filter(~col("is_recipe"))
    indirect_edges = recipe_edges.withColumnRenamed("to", "from").join(
        data_edges, ["project_key", "from"]
    )
    # Each collected array is bounded by the size of its flow definition.
    return (
        union_all([recipe_edges, indirect_edges])
        .groupBy("project_key", col("to").alias("node_name"))
        .agg(sort_array(collect_set("awaited")).alias("awaited"))
    )


def flow_activities(flows: DataFrame) -> DataFrame:
    """Build one activity per recipe in each flow, with dependencies on its upstream recipes."""
    graphs = read_flow_graphs(flows)

    def build_activity_name(recipe_name: Column) -> Column:
        return concat(lit("run_"), recipe_name)

    def build_dependency(recipe_name: Column) -> Column:
        return record(
            activity=build_activity_name(recipe_name),
            dependencyConditions=["Succeeded"],
        )

    recipe_name = col("node_name")
    recipe_type = lower(coalesce("recipe_type", "node_type"))
    activity_type = lookup(recipe_type, ACTIVITY_TYPES, otherwise="Placeholder")
    policy = {
        "timeout": lookup(activity_type, TIMEOUTS),
        "retry": (activity_type != "Placeholder").cast("int"),
        "retryIntervalInSeconds": lit(RETRY_INTERVAL_SECONDS),
    }
    flag_conditions = {
        "unsupported_recipe": activity_type == "Placeholder",
        "reads_own_output": array_contains("awaited", recipe_name),
    }
    recipes = graphs.nodes.filter(_is_recipe()).withColumn(
        "asset_id", concat(lit("flow_"), "project_key")
    )
    return recipes.join(
        _get_upstream_recipes(graphs), ["project_key", "node_name"], "left"
    ).select(
        _element_columns(
            "activity",
            build_activity_name(recipe_name),
            activity_type,
            first_matching_label(flag_conditions),
            artifact=concat(lit("recipe_"), recipe_name),
            recipeType=recipe_type,
            dependsOn=transform(
                array_remove(array_or_empty("awaited"), recipe_name), build_dependency
            ),
            policy=record(**policy),
        )
    )


def _explode_entries(scenarios: DataFrame, field: str) -> DataFrame:
    exploded_entries = posexplode(
        from_json("definition", _SCENARIO_SCHEMA)[field]
    ).alias("place", "entry")
    return scenarios.select(*ASSET_KEY, exploded_entries).withColumn(
        "number", (col("place") + 1).cast("string")
    )


def _with_saved_settings(triggers: DataFrame, settings: DataFrame) -> DataFrame:
    """Left join each trigger's latest saved settings, aliased to the field names used in scenario definitions."""
    latest_settings = first_per_group(
        settings, ["project_key", "scenario_id", "trigger_no"], [desc("setting_id")]
    )
    setting_columns = {
        "asset_id": concat(lit("scenario_"), "scenario_id"),
        "place": col("trigger_no") - 1,
        "frequency": nullif(trim("frequency"), lit("")),
        "interval": when(col("repeat_every") > 0, col("repeat_every")),
        "startTime": replace(col("start_time").cast("string"), lit(" "), lit("T")),
        "dataset": nullif("dataset_name", lit("")),
    }
    return triggers.join(
        latest_settings.select("project_key", *alias_columns(setting_columns)),
        [*ASSET_KEY, "place"],
        "left",
    )


def scenario_triggers(
    scenarios: DataFrame, settings: DataFrame | None = None
) -> DataFrame:
    """Convert each scenario trigger to a target trigger, falling back to manual if the target cannot automate it.

    A trigger's latest record in `settings` takes precedence over its scenario definition.
    """
    triggers = _explode_entries(scenarios, "triggers")
    if settings is not None:
        triggers = _with_saved_settings(triggers, settings)

    def get_setting(name: str) -> Column:
        return coalesce(
            *({name} & set(triggers.columns)), f"entry.{name}", f"entry.params.{name}"
        )

    source_type = lower(coalesce("entry.type", lit("unknown")))
    target_type = lookup(source_type, TRIGGER_TYPES)
    frequency = get_setting("frequency")
    default_frequency = when(source_type == "sql_query", "Hour").otherwise("Day")
    recurrence = {
        "frequency": lookup(
            lower(frequency),
            FREQUENCIES,
            otherwise=coalesce(frequency, default_frequency),
        ),
        "interval": coalesce(get_setting("interval"), lit(1)),
        **{
            name: get_setting(name)
            for name in ("startTime", "hour", "minute", "timezone", "daysOfWeek")
        },
    }
    flag_conditions = {
        "unsupported_trigger": target_type.isNull(),
        "query_check_needed": source_type == "sql_query",
        "assumed_frequency": (source_type == "temporal") & frequency.isNull(),
        "unknown_frequency": (source_type == "temporal")
        & ~lower(frequency).isin(*FREQUENCIES),
        "no_dataset_to_watch": (source_type == "dataset_change")
        & get_setting("dataset").isNull(),
    }
    return triggers.select(
        _element_columns(
            "trigger",
            format_template(
                "trigger_{number}_{kind}", number=col("number"), kind=source_type
            ),
            coalesce(target_type, lit("Manual")),
            first_matching_label(flag_conditions),
            recurrence=when(target_type == "ScheduleTrigger", record(**recurrence)),
            dataset=when(source_type == "dataset_change", get_setting("dataset")),
            query=get_setting("query"),
        )
    )


def scenario_steps(scenarios: DataFrame) -> DataFrame:
    """Convert each scenario step to a dataset build, script or placeholder step with its execution `order`."""
    target_type = lookup(col("entry.type"), STEP_TYPES, otherwise="Placeholder")
    datasets = col("entry.params.builds.itemId")
    sql = col("entry.params.sql")
    flag_conditions = {
        "unsupported_step": target_type == "Placeholder",
        "nothing_to_run": datasets.isNull() & sql.isNull(),
    }
    return _explode_entries(scenarios, "steps").select(
        _element_columns(
            "step",
            concat(lit("step_"), "number"),
            target_type,
            first_matching_label(flag_conditions),
            order=col("place") + 1,
            description=coalesce("entry.name", "entry.type"),
            datasets=datasets,
            recursive=when(
                target_type == "Build",
                col("entry.params.jobType").eqNullSafe("RECURSIVE_BUILD"),
            ),
            sql=sql,
        )
    )


def orchestration_elements(
    assets: DataFrame, trigger_settings: DataFrame | None = None
) -> DataFrame:
    """Return all flow activities, scenario triggers and scenario steps. `assets` must include `definition`."""
    flows = assets.filter(has_type("flow"))
    scenarios = assets.filter(has_type("scenario"))
    return union_all(
        [
            flow_activities(flows),
            scenario_triggers(scenarios, trigger_settings),
            scenario_steps(scenarios),
        ]
    )


def convert_flows_and_scenarios(
    assets: DataFrame, trigger_settings: DataFrame | None = None
) -> DataFrame:
    """Convert flow and scenario assets. Each artifact is a JSON array of the asset's element definitions."""
    artifacts = (
        orchestration_elements(assets, trigger_settings)
        .groupBy(ASSET_KEY)
        .agg(
            array_join(sort_array(collect_list("definition")), ",\n").alias("artifact"),
            sort_array(collect_set("review_flag")).alias("flags"),
        )
    )
    return assets.join(artifacts, ASSET_KEY, "left").withColumns(
        {
            "artifact": format_template("[{elements}]", elements=or_blank("artifact")),
            "flags": array_or_empty("flags"),
            "failure": lit(None).cast("string"),
        }
    )


def flow_scenario_conversion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Convert flows and scenarios, and save the resulting activity, trigger and step definitions."""
    exports = read_exports(spark, source_dir, projects).filter(
        col("item_kind").isin("flow", "scenario")
    )
    elements = orchestration_elements(
        latest_definitions(exports), read_trigger_settings(spark, source_dir)
    )
    return open_output_catalog(spark, output_dir).store("orchestration", elements)
