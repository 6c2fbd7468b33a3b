"""Validate the structure of each type of artifact generated by a migration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    from_json,
    get_json_object,
    inline,
    json_array_length,
    lit,
    regexp_replace,
    struct,
    when,
)

from stockpot.dialects.patterns import COMMENT, QUOTED_IDENTIFIER, STRING_LITERAL
from stockpot.functions.columns import all_matching_labels, array_size_or_zero
from stockpot.functions.json import parse_json_array, with_json_fields
from stockpot.functions.text import count_matches, or_blank
from stockpot.migration.assets import (
    ASSET_KEY,
    Projects,
    in_projects,
    open_output_catalog,
)
from stockpot.migration.conversion.connections import PLACEHOLDERS
from stockpot.migration.conversion.datasets import is_valid_table_ddl
from stockpot.migration.conversion.orchestration import FREQUENCIES
from stockpot.migration.runner import artifact_table, project_migration
from stockpot.operators.graph import topological_levels
from stockpot.operators.sets import union_all
from stockpot.runtime import materialize

# Findings that do not block deployment. All others are errors.
WARNINGS = (
    "no_cells",
    "no_kernel",
    "no_activities",
    "placeholder_activity",
    "placeholder_step",
)


def _build_findings(
    df: DataFrame, checks: dict[str, Column], subject: Column | None = None
) -> DataFrame:
    finding = explode(all_matching_labels(checks)).alias("finding")
    return df.select(*ASSET_KEY, finding, lit(subject).cast("string").alias("subject"))


def _script_findings(scripts: DataFrame) -> DataFrame:
    code = col("code")
    stripped_sql = regexp_replace(
        or_blank("artifact"), f"{STRING_LITERAL}|{QUOTED_IDENTIFIER}|{COMMENT}", " "
    )
    checks = {
        "empty_script": ~code.rlike(r"(?U)\S"),
        "unclosed_quote": code.rlike("['\"`]"),
        "unbalanced_parentheses": count_matches(code, r"\(")
        != count_matches(code, r"\)"),
    }
    return _build_findings(scripts.withColumn("code", stripped_sql), checks)


def _notebook_findings(notebooks: DataFrame) -> DataFrame:
    parsed = with_json_fields(
        notebooks,
        col("artifact"),
        dict.fromkeys(["nbformat", "cells", "metadata"], "string"),
    )
    is_json_object = col("is_object")
    checks = {
        "unreadable_notebook": ~is_json_object,
        "wrong_notebook_format": is_json_object & ~col("nbformat").eqNullSafe("4"),
        "no_cells": is_json_object & (array_size_or_zero("cells") == 0),
        "incomplete_cell": exists(
            "cells", lambda cell: cell["cell_type"].isNull() | cell["source"].isNull()
        ),
        "no_kernel": is_json_object
        & get_json_object("metadata", "$.kernelspec").isNull(),
    }
    return _build_findings(
        parsed.withColumn(
            "cells", parse_json_array("cells", "cell_type string, source string")
        ),
        checks,
    )


def _activity_findings(graphs: DataFrame) -> DataFrame:
    parsed_activities = parse_json_array(
        "artifact",
        "name string, type string, dependsOn array<struct<activity: string>>",
    )
    activities = materialize(graphs.select(*ASSET_KEY, inline(parsed_activities)))
    name = col("name")
    activity_checks = {
        "incomplete_activity": name.isNull() | col("type").isNull(),
        "placeholder_activity": col("type") == "Placeholder",
    }
    name_counts = activities.groupBy(*ASSET_KEY, name).agg(count(name).alias("uses"))
    dependencies = activities.select(
        *ASSET_KEY, explode("dependsOn.activity").alias("name"), name.alias("waiting")
    )
    edges = (
        dependencies.select(struct(*ASSET_KEY), name, "waiting")
        .toDF("graph", "source", "target")
        .dropna()
    )
    return union_all(
        [
            _build_findings(
                graphs.join(activities, ASSET_KEY, "left_anti"),
                {"no_activities": lit(True)},
            ),
            _build_findings(activities, activity_checks, name),
            _build_findings(name_counts, {"duplicate_activity": col("uses") > 1}, name),
            _build_findings(
                dependencies.join(name_counts, [*ASSET_KEY, "name"], "left_anti"),
                {"unknown_activity": lit(True)},
                name,
            ),
            _build_findings(
                topological_levels(edges).select("graph.*", "*"),
                {"never_starts": col("level").isNull()},
                col("node"),
            ),
        ]
    )


def _table_findings(tables: DataFrame) -> DataFrame:
    return _build_findings(
        tables, {"invalid_definition": ~is_valid_table_ddl(col("artifact"))}
    )


def _connection_findings(connections: DataFrame) -> DataFrame:
    mapping = from_json("artifact", "route string, address string")
    has_placeholder = mapping["address"].rlike("|".join(PLACEHOLDERS.values()))
    return _build_findings(
        connections,
        {"no_route": mapping["route"].isNull(), "incomplete_address": has_placeholder},
    )


def _trigger_findings(scenarios: DataFrame) -> DataFrame:
    element_schema = "name string, type string, dataset string, recurrence struct<frequency: string, interval: int>"
    elements = scenarios.select(
        *ASSET_KEY, inline(parse_json_array("artifact", element_schema))
    )
    element_type = col("type")
    has_valid_recurrence = col("recurrence.frequency").isin(*FREQUENCIES.values()) & (
        col("recurrence.interval") > 0
    )
    checks = {
        "incomplete_element": col("name").isNull() | element_type.isNull(),
        "invalid_schedule": (element_type == "ScheduleTrigger")
        & ~has_valid_recurrence.eqNullSafe(True),
        "nothing_to_watch": (element_type == "TumblingWindowTrigger")
        & col("dataset").isNull(),
        "placeholder_step": element_type == "Placeholder",
    }
    parse_errors = _build_findings(
        scenarios, {"unreadable_triggers": json_array_length("artifact").isNull()}
    )
    return union_all([parse_errors, _build_findings(elements, checks, col("name"))])


def check_artifacts(artifacts: DataFrame) -> DataFrame:
    """Validate artifacts and return one row per `finding`, with its `severity` and affected element (`subject`)."""
    validators = {
        "sql_script": _script_findings,
        "notebook": _notebook_findings,
        "activity_graph": _activity_findings,
        "table": _table_findings,
        "connection_mapping": _connection_findings,
        "trigger": _trigger_findings,
    }
    findings = union_all(
        validate(artifacts.filter(col("target_type") == target_type))
        for target_type, validate in validators.items()
    )
    return findings.withColumn(
        "severity", when(col("finding").isin(*WARNINGS), "warning").otherwise("error")
    )


def artifact_validation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    projects: Projects = (),
) -> DataFrame:
    """Run or resume the migration in the output directory, then validate its artifacts and write the findings."""
    catalog = open_output_catalog(spark, output_dir)
    project_migration(spark, source_dir, catalog.root, projects, resume=True)
    artifacts = artifact_table(catalog).read().filter(in_projects(projects))
    return catalog.store("artifact_findings", check_artifacts(artifacts))
