"""Tests for the hierarchy, graph and set similarity operators against brute-force results."""

import random
import string
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from stockpot.operators.graph import (
    ancestor_counts,
    topological_levels,
    find_reachable_nodes,
)
from stockpot.operators.hierarchy import flatten_hierarchy
from stockpot.operators.similarity import character_set, similar_sets
from tests.support import assert_rows, frame


def make_graphs():
    rng = random.Random(7)
    layers = [[f"{layer}.{i}" for i in range(45)] for layer in range(4)]
    wide = {
        (rng.choice(layers[rng.randrange(dst)]), rng.choice(layers[dst]))
        for dst in (1, 2, 3)
        for _ in range(90)
    }
    return {
        "wide": wide | {("1.0", "2.0"), ("2.0", "1.0")},
        "loops": {
            ("a", "a"),
            ("a", "b"),
            ("c", "d"),
            ("d", "e"),
            ("e", "c"),
            ("f", "g"),
            ("f", "h"),
            ("g", "h"),
        },
    }


GRAPHS = make_graphs()
# With the high limit each graph fits in a single task; the low limit forces the wide graph to use joins.
PARAMETRIZE_STRATEGIES = pytest.mark.parametrize(
    "task_limit", [10_000, 50], ids=["in tasks", "by joins"]
)


@pytest.fixture
def edges():
    return frame(
        "graph string, source string, target string",
        [(key, *edge) for key in GRAPHS for edge in GRAPHS[key]] * 2,
    )


def compute_distances(graph, start_nodes):
    distances, frontier = {}, set(start_nodes)
    for distance in range(1, 20):
        frontier = {target for source, target in graph if source in frontier}
        distances = dict.fromkeys(frontier, distance) | distances
    return distances


def get_parents(graph, node):
    return {source for source, target in graph if target == node}


def get_ancestors(graph, node):
    return set(
        compute_distances({(target, source) for source, target in graph}, [node])
    )


@PARAMETRIZE_STRATEGIES
def test_find_reachable_nodes_returns_shortest_distances(edges, task_limit):
    searches = {
        ("wide", "two"): ["0.1", "1.0"],
        ("wide", "none"): ["lost"],
        ("loops", "c"): ["c"],
        ("loops", "f"): ["f"],
    }
    seeds_df = frame(
        "graph string, origin string, node string",
        [(*key, node) for key in searches for node in searches[key]],
    )
    expected = [
        (*key, *item)
        for key, start_nodes in searches.items()
        for item in compute_distances(GRAPHS[key[0]], start_nodes).items()
    ]
    assert_rows(find_reachable_nodes(edges, seeds_df, task_limit), expected)


@PARAMETRIZE_STRATEGIES
def test_ancestor_counts_match_brute_force(edges, task_limit):
    expected = [
        (key, node, len(get_parents(graph, node)), len(get_ancestors(graph, node)))
        for key, graph in GRAPHS.items()
        for node in {target for _, target in graph}
    ]
    assert_rows(ancestor_counts(edges, task_limit), expected)


@PARAMETRIZE_STRATEGIES
def test_topological_levels_are_null_in_and_downstream_of_cycles(edges, task_limit):
    def compute_level(graph, node):
        return 1 + max(
            (compute_level(graph, parent) for parent in get_parents(graph, node)),
            default=0,
        )

    expected = []
    for key, graph in GRAPHS.items():
        ancestors = {node: get_ancestors(graph, node) for _, node in graph}
        cycle_nodes = {node for node in ancestors if node in ancestors[node]}
        expected += [
            (
                key,
                node,
                None if ancestors[node] & cycle_nodes else compute_level(graph, node),
            )
            for node in ancestors
        ]
    assert_rows(topological_levels(edges, task_limit), expected)


def test_join_strategy_traverses_long_chain():
    chain_df = frame(
        "graph int, source int, target int", [(0, node, node + 1) for node in range(8)]
    )
    assert_rows(
        topological_levels(chain_df, task_limit=0),
        [(0, node, node + 1) for node in range(1, 9)],
    )
    assert_rows(
        ancestor_counts(chain_df, task_limit=0),
        [(0, node, 1, node) for node in range(1, 9)],
    )


def test_flatten_hierarchy_orders_depth_first_and_drops_cycles_and_orphans():
    tree_rows = [
        (1, None, "M"),
        (2, 1, None),
        (3, 1, "a/b"),
        (4, 3, "Z"),
        (5, 1, "a/b"),
        (6, None, "A"),
    ]
    unreachable_rows = [
        (7, 8, "loop"),
        (8, 7, "loop"),
        (9, 8, "under a loop"),
        (10, 10, "own boss"),
        (11, 99, "boss has left"),
    ]
    result = flatten_hierarchy(
        frame("id int, boss int, name string", tree_rows + unreachable_rows),
        "id",
        "boss",
        "name",
    )
    expected = [
        (6, 1, "/A", "A", 1, True),
        (1, 1, "/M", "M", 2, False),
        (3, 2, "/M/a/b", "M", 3, False),
        (4, 3, "/M/a/b/Z", "M", 4, True),
        (5, 2, "/M/a/b", "M", 5, True),
        (2, 2, "/M/", "M", 6, True),
    ]
    assert_rows(result.drop("boss", "name"), expected)


def test_flatten_hierarchy_traverses_deep_chain_from_custom_root():
    chain_df = frame(
        "id int, boss int, name string", [(i, (i - 1) % 150, "x") for i in range(150)]
    )
    result = flatten_hierarchy(
        chain_df, "id", "boss", "name", start_with=col("id") == 0
    )
    assert_rows(
        result.select("id", "depth", "row_order"),
        [(i, i + 1, i + 1) for i in range(150)],
    )


@pytest.mark.parametrize(("threshold", "sets_per_shard"), [(0.85, 2), (0.6, 200)])
def test_similar_sets_matches_brute_force_jaccard(
    threshold, sets_per_shard, monkeypatch
):
    monkeypatch.setattr("stockpot.operators.similarity.SETS_PER_SHARD", sets_per_shard)
    rng = random.Random(1)
    alphabet = string.ascii_letters + "_é😀"
    names = {"", "a", string.ascii_lowercase[:17], string.ascii_lowercase[:20]}
    for size in range(3, 45, 2):
        base = rng.sample(alphabet, size)
        names |= {
            "".join(base[rng.randrange(4) :] + rng.sample(alphabet, rng.randrange(4)))
            for _ in range(10)
        }
    names_df = frame(
        "kind int, name string",
        [(1, name) for name in names] + [(2, string.ascii_lowercase[:19])],
    )
    result = similar_sets(
        names_df.withColumn("chars", character_set(col("name"))), ["kind"], threshold
    )

    pairs = permutations({"".join(sorted(set(name))) for name in names}, 2)
    scored_pairs = [
        (1, left, right, len(set(left) & set(right)) / len(set(left + right)))
        for left, right in pairs
    ]
    assert_rows(result, [pair for pair in scored_pairs if pair[-1] >= threshold])
