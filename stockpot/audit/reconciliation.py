"""Reconcile row counts and totals between source and target tables."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from stockpot.functions.columns import (
    all_of,
    column,
    first_matching_label,
    alias_columns,
    nulls_to_zero,
)
from stockpot.operators.sets import union_all


def row_count_severity(
    source_count: Column, target_count: Column, tolerance_percent: float = 0
) -> Column:
    """Return 'info' for equal counts, 'warning' for a difference within the tolerance, and 'error' otherwise."""
    within_tolerance = F.abs(source_count - target_count) * 100 <= source_count * lit(
        Decimal(str(tolerance_percent))
    )
    return first_matching_label(
        {"info": source_count == target_count, "warning": within_tolerance},
        otherwise="error",
    )


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    period: Column,
    aggregates: Mapping[str, Column],
    tolerance_percent: float = 0,
) -> DataFrame:
    """Reconcile two tables by `period`, a non-null string expression, with a grand total under the period 'all'.

    Returns `source_rows`, `target_rows` and their `severity`; `source_NAME` and `target_NAME` for each entry in
    `aggregates`, defaulting to 0; and `totals_match`, which is true when all of those aggregates match.
    """
    metrics = {"rows": count("*"), **aggregates}

    def aggregate_by_period(side: str, df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("period", explode(array(period, lit("all"))))
        return exploded_df.groupBy("period").agg(
            *alias_columns({f"{side}_{name}": expr for name, expr in metrics.items()})
        )

    metric_cols = [
        f"{side}_{name}" for name in metrics for side in ("source", "target")
    ]
    joined_df = aggregate_by_period("source", source_df).join(
        aggregate_by_period("target", target_df), "period", "full"
    )
    # Ensure the grand total row exists even when both tables are empty.
    grand_total_df = source_df.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("period")
    )
    periods_df = (
        union_all([joined_df, grand_total_df])
        .groupBy("period")
        .agg(*(F.max(column(name)).alias(name) for name in metric_cols))
    )
    return periods_df.withColumns(nulls_to_zero(*metric_cols)).withColumns(
        {
            "severity": row_count_severity(
                col("source_rows"), col("target_rows"), tolerance_percent
            ),
            "totals_match": all_of(
                column(f"source_{name}") == column(f"target_{name}")
                for name in aggregates
            ),
        }
    )
