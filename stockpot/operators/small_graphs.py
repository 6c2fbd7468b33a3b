"""In-memory algorithms for graphs already checked to fit in one task. See `stockpot.operators.graph`."""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import batched

import pyarrow as pa

Node = Hashable

_ROWS_PER_BATCH = 50_000


def solve_each(
    solver: Callable[..., Iterator[tuple]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Call `solver` with each graph's edge columns and yield batches of result rows, prefixed with the graph key."""
    for batch in batches:
        rows = (
            (index, *row)
            for index, edges in enumerate(batch["edges"])
            for row in solver(
                **{
                    field.name: edges.values.field(field.name).to_pylist()
                    for field in edges.values.type
                }
            )
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            indices, *values = zip(*chunk)
            yield pa.record_batch(
                [batch["graph"].take(pa.array(indices)), *values], schema=schema
            )


def _build_adjacency_list(edges: Iterable[tuple[Node, Node]]) -> dict[Node, list[Node]]:
    successors = defaultdict(list)
    for node, successor in edges:
        successors[node].append(successor)
    return successors


def reachable(
    source: list[Node], target: list[Node], is_seed: list[bool]
) -> Iterator[tuple[Node, Node, int]]:
    """Yield (origin, node, distance) for each reachable node, using one breadth-first search per origin."""
    flagged_edges = list(zip(zip(source, target), is_seed))
    successors = _build_adjacency_list(edge for edge, seed in flagged_edges if not seed)
    for origin, frontier in _build_adjacency_list(
        edge for edge, seed in flagged_edges if seed
    ).items():
        visited = set()
        distance = 0
        while (
            frontier := {
                successor for node in frontier for successor in successors[node]
            }
            - visited
        ):
            visited |= frontier
            distance += 1
            yield from ((origin, node, distance) for node in frontier)


def levels(source: list[Node], target: list[Node]) -> Iterator[tuple[Node, int | None]]:
    """Yield (node, level) for each non-root node in topological order.

    Nodes in or downstream of a cycle come last, with a level of None.
    """
    successors = _build_adjacency_list(zip(source, target))
    in_degree = Counter(target)
    queue = deque((node, 1) for node in successors if node not in in_degree)
    while queue:
        node, level = queue.popleft()
        for successor in successors[node]:
            in_degree[successor] -= 1
            if not in_degree[successor]:
                queue.append((successor, level + 1))
                yield successor, level + 1
    yield from ((node, None) for node, degree in in_degree.items() if degree)


def ancestor_counts(
    source: list[Node], target: list[Node]
) -> Iterator[tuple[Node, int, int]]:
    """Yield (node, parent count, ancestor count) for each non-root node."""
    successors = _build_adjacency_list(zip(source, target))
    in_degree = Counter(target)
    bit_index = {node: index for index, node in enumerate(successors)}
    ancestor_masks = defaultdict(int)
    # In topological order, each node propagates its ancestors only once, unless a cycle adds more.
    queue = deque(
        [
            *(node for node in bit_index if node not in in_degree),
            *(node for node, _ in levels(source, target)),
        ]
    )
    queued = set(queue)
    while queue:
        node = queue.popleft()
        queued.remove(node)
        for successor in successors[node]:
            previous_mask = ancestor_masks[successor]
            ancestor_masks[successor] |= ancestor_masks[node] | 1 << bit_index[node]
            if ancestor_masks[successor] != previous_mask and successor not in queued:
                queue.append(successor)
                queued.add(successor)
    yield from (
        (node, count, ancestor_masks[node].bit_count())
        for node, count in in_degree.items()
    )
