"""Reachability and topological ordering over many directed graphs at once. Cycles and self-loops are allowed.

Edges have the columns `graph`, `source` and `target`; `graph` identifies the graph and may be a struct. The edge
count of each graph determines the strategy. Graphs with at most `task_limit` edges, typically millions of tiny
ones, need one shuffle: each is solved within a single task. Larger graphs stay distributed and are traversed with
one join per level, materializing each level. Both strategies produce the same exact results.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from stockpot.functions.columns import alias_columns
from stockpot.operators import small_graphs
from stockpot.operators.joins import join_summary, find_skewed_keys
from stockpot.operators.ordering import asc, with_global_row_number
from stockpot.operators.sets import union_all
from stockpot.runtime import (
    materialize,
    materialize_with_metrics,
    release,
    register_pickle_by_value,
)

# At this edge count, the ancestor bitsets of one graph take about 100 MB in the worst case.
TASK_LIMIT = 30_000
# Session config key that overrides the default for all jobs.
TASK_LIMIT_SETTING = "spark.stockpot.graph.taskLimit"

_MAX_HISTORY_PARTS = 6

register_pickle_by_value(small_graphs.__name__)


def find_reachable_nodes(
    edges: DataFrame, seeds: DataFrame, task_limit: int | None = None
) -> DataFrame:
    """Return each `node` reachable via one or more edges and its shortest `distance`, per `graph` and `origin`.

    `seeds` has the columns `graph`, `origin` and `node`, and lists the start nodes of each search (`origin`).
    """
    seed_edges = seeds.select(
        "graph", col("origin").alias("source"), col("node").alias("target")
    )
    all_edges = union_all(
        [
            edges.withColumn("is_seed", lit(False)),
            seed_edges.withColumn("is_seed", lit(True)),
        ]
    )

    def solve_distributed(df: DataFrame) -> DataFrame:
        start_nodes = df.where("is_seed").select(
            "graph",
            col("source").alias("lane"),
            col("target").alias("node"),
            lit(1).cast("bigint").alias("bits"),
        )
        return (
            _multi_source_bfs(df.where(~col("is_seed")), start_nodes)
            .withColumnRenamed("lane", "origin")
            .drop("bits")
        )

    output_template = {
        "origin": col("source"),
        "node": col("target"),
        "distance": lit(0),
    }
    return _dispatch_by_graph_size(
        all_edges,
        task_limit,
        small_graphs.reachable,
        solve_distributed,
        output_template,
    )


def ancestor_counts(edges: DataFrame, task_limit: int | None = None) -> DataFrame:
    """Count the direct `parents` and transitive `ancestors` of each `node` with incoming edges.

    Ancestor sets are stored as bitsets to avoid enumerating (node, ancestor) pairs.
    """

    def solve_distributed(df: DataFrame) -> DataFrame:
        sources = df.select("graph", col("source").alias("node")).distinct()
        start_nodes = with_global_row_number(
            sources, [asc("graph"), asc("node")], "number"
        ).select(
            "graph",
            expr("number div 64").alias("lane"),
            "node",
            expr("1L << int(number % 64)").alias("bits"),
        )
        ancestors = (
            _multi_source_bfs(df, start_nodes)
            .groupBy("graph", "node")
            .agg(F.sum(bit_count("bits")).alias("ancestors"))
        )
        parents = df.groupBy("graph", col("target").alias("node")).agg(
            F.count("*").alias("parents")
        )
        return parents.join(ancestors, ["graph", "node"])

    output_template = {
        "node": col("target"),
        "parents": lit(0).cast("bigint"),
        "ancestors": lit(0).cast("bigint"),
    }
    return _dispatch_by_graph_size(
        edges,
        task_limit,
        small_graphs.ancestor_counts,
        solve_distributed,
        output_template,
    )


def topological_levels(edges: DataFrame, task_limit: int | None = None) -> DataFrame:
    """Return the `level` of each `node` with incoming edges: the maximum level of its parents plus one.

    Nodes without incoming edges have level 1 and are omitted. Nodes in or downstream of a cycle have a null level.
    """
    return _dispatch_by_graph_size(
        edges,
        task_limit,
        small_graphs.levels,
        _peel,
        {"node": col("target"), "level": lit(0)},
    )


def _dispatch_by_graph_size(
    edges: DataFrame,
    task_limit: int | None,
    local_solver: Callable[..., Iterator[tuple]],
    distributed_solver: Callable[[DataFrame], DataFrame],
    output_template: dict[str, Column],
) -> DataFrame:
    """Route each graph to a solver by edge count. `output_template` defines the output column names and types."""
    if task_limit is None:
        task_limit = int(
            edges.sparkSession.conf.get(TASK_LIMIT_SETTING, str(TASK_LIMIT))
        )
    edges = materialize(edges)
    large_graphs = find_skewed_keys(edges, ["graph"], task_limit)
    small_graph_edges = (
        edges
        if large_graphs is None
        else join_summary(edges, large_graphs, ["graph"], "left_anti")
    )
    edge_sets = small_graph_edges.groupBy("graph").agg(
        collect_set(struct(*edges.drop("graph").columns)).alias("edges")
    )
    schema = edges.select("graph", *alias_columns(output_template)).schema.toNullable()
    results = edge_sets.mapInArrow(
        partial(small_graphs.solve_each, local_solver, to_arrow_schema(schema)), schema
    )
    if large_graphs is None:
        return results
    return results.unionByName(
        distributed_solver(
            materialize(
                join_summary(edges, large_graphs, ["graph"], "left_semi").distinct()
            )
        )
    )


def _multi_source_bfs(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a multi-source BFS and return the `bits` of each `lane` that first reach a `node` at each `distance`.

    Each materialized level holds its visited nodes and the next frontier, whose distance is still null. Only the
    earlier visits that match the frontier are re-aggregated.
    """
    visit_keys = ["graph", "lane", "node"]
    out_edges = edges.select("graph", col("source").alias("node"), "target")
    is_visited = col("distance").isNotNull()

    def expand_frontier(visits: DataFrame) -> DataFrame:
        by_target = visits.join(out_edges, ["graph", "node"]).groupBy(
            "graph", "lane", col("target").alias("node")
        )
        return by_target.agg(
            bit_or("bits").alias("bits"), lit(None).cast("int").alias("distance")
        )

    history = _TraversalHistory(["graph", "lane"], is_visited)
    frontier = history.add(expand_frontier(start_nodes))
    for distance in count(1):
        if frontier is None:
            return history.all_rows()
        prior_visits = history.open_rows().join(frontier, visit_keys, "left_semi")
        new_bits, seen_bits = (
            bit_or(when(cond, col("bits")).otherwise(0))
            for cond in (~is_visited, is_visited)
        )
        first_visits = (
            union_all([frontier, prior_visits])
            .groupBy(visit_keys)
            .agg(new_bits.bitwiseAND(bitwise_not(seen_bits)).alias("bits"))
        )
        visits = first_visits.where(col("bits") != 0).withColumn(
            "distance", lit(distance)
        )
        frontier = history.add(union_all([visits, expand_frontier(visits)]))


def _peel(edges: DataFrame) -> DataFrame:
    """Compute levels with Kahn's algorithm, counting processed parents per node. Each edge is traversed once."""
    node_keys = ["graph", "node"]
    in_degrees = materialize(
        edges.groupBy("graph", col("target").alias("node")).agg(
            F.count("*").alias("parents")
        )
    )
    out_edges = materialize(
        join_summary(
            edges, in_degrees.withColumnRenamed("node", "target"), ["graph", "target"]
        )
    )

    def count_processed_parents(traversed_edges: DataFrame, level: int) -> DataFrame:
        children = traversed_edges.groupBy(
            "graph", col("target").alias("node"), "parents"
        )
        return children.agg(F.count("*").alias("done"), lit(level).alias("level"))

    def get_resolved_nodes(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*node_keys, "parents").agg(
            F.sum("done").alias("done"), F.max("level").alias("level")
        )
        return totals.where(col("done") == col("parents"))

    def as_sources(nodes: DataFrame) -> DataFrame:
        return nodes.select("graph", col("node").alias("source"))

    history = _TraversalHistory(["graph"])
    frontier = history.add(
        count_processed_parents(
            join_summary(
                out_edges, as_sources(in_degrees), ["graph", "source"], "left_anti"
            ),
            2,
        )
    )
    for level in count(3):
        if frontier is None:
            release(out_edges)
            return in_degrees.join(
                get_resolved_nodes(history.all_rows()), node_keys, "left"
            ).select(*node_keys, "level")
        resolved = get_resolved_nodes(
            history.open_rows().join(frontier, node_keys, "left_semi")
        )
        frontier = history.add(
            count_processed_parents(
                join_summary(
                    out_edges, as_sources(resolved), ["graph", "source"], "left_semi"
                ),
                level,
            )
        )


class _TraversalHistory:
    """Materialized traversal levels, periodically compacted to keep query plans small at any graph depth.

    Rows matching `is_result` are results and the rest form the frontier; if it is omitted, every row is both.
    `search_keys` identify a search. Compaction archives the results of finished searches, which are not read again
    until the traversal ends.
    """

    def __init__(self, search_keys: list[str], is_result: Column | None = None) -> None:
        self._search = search_keys
        self._is_result, self._leads_on = (
            (lit(True),) * 2 if is_result is None else (is_result, ~is_result)
        )
        self._open: list[DataFrame] = []
        self._ended: list[DataFrame] = []

    def add(self, level_df: DataFrame) -> DataFrame | None:
        """Materialize a level and return its frontier, or None if the frontier is empty."""
        materialized, level_metrics = materialize_with_metrics(
            level_df, leading_on=count_if(self._leads_on)
        )
        frontier = materialized.where(self._leads_on)
        if level_metrics["leading_on"] and len(self._open) >= _MAX_HISTORY_PARTS:
            active_keys = frontier.select(self._search).distinct()
            active, finished = (
                join_summary(self.open_rows(), active_keys, self._search, how)
                for how in ("left_semi", "left_anti")
            )
            finished, finished_metrics = materialize_with_metrics(
                finished, rows=F.count("*")
            )
            self._ended += [finished] if finished_metrics["rows"] else []
            stale_parts, self._open = self._open, [materialize(active)]
            release(*stale_parts)
        self._open.append(materialized)
        return frontier if level_metrics["leading_on"] else None

    def open_rows(self) -> DataFrame:
        """Return the results of searches that may still be active."""
        return union_all(self._open).where(self._is_result)

    def all_rows(self) -> DataFrame:
        """Return the results of all searches."""
        return union_all([*self._ended, self.open_rows()])
