"""Merkle tree fingerprints of documents: equal roots mean equal texts, and differing subtrees locate the edits.

The levels below the root are sections, paragraphs (lines) and sentences, so edits can be located even within a long
paragraph. Sections use content-defined chunking: one ends at an empty line, or at a paragraph whose digest meets a
boundary condition. Boundaries therefore do not depend on position, and an insertion leaves later sections unchanged.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from hashlib import blake2b
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockpot.functions.columns import column, quoted
from stockpot.llm.batches import map_texts

_DIGEST_BYTES = 16
_SENTENCE_PATTERN = re.compile(
    r"(?=.)[^\n.!?]*+(?:[.!?]++(?!\x20)[^\n.!?]*+)*+(?:[.!?]+\x20|\n)?", re.DOTALL
)
_PARAGRAPHS_PER_SECTION = 8

# One entry per level, root first: the concatenated node digests and each node's end offset in code points.
_TREE_SCHEMA = "array<struct<digests: binary, ends: array<int>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_COMPARISON_SCHEMA = f"struct<fingerprint: string, likeness: double, only_in_text: {_SPANS_SCHEMA}, only_in_version: {_SPANS_SCHEMA}>"


def fingerprint_documents(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each text's `fingerprint` (hex root hash) and Merkle `tree`. Null is treated as an empty string."""

    def fingerprint_chunk(texts: pa.Array) -> list:
        trees = [_build_merkle_tree(text) for text in texts.to_pylist()]
        return [list(map(_root_hash, trees)), trees]

    return map_texts(
        documents, fingerprint_chunk, f"fingerprint string, tree {_TREE_SCHEMA}", keep
    )


def compare_versions(
    documents: DataFrame, version_cols: Sequence[str], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the `fingerprint` of each `text` and diff the text against the other versions in the same row.

    A version column holds either texts or trees from `fingerprint_documents`, so changes can be detected without
    retaining the old text. Null is treated as an empty string. Each version becomes a struct of the same name with:

    - `fingerprint`: its root hash.
    - `likeness`: the fraction of both texts' characters in matching subtrees; 1 if both are empty. Subtrees match
      regardless of position, so texts whose parts are only reordered have likeness 1 but different root hashes.
    - `only_in_text` and `only_in_version`: the spans of each that are missing from the other, as end-exclusive code
      point offsets. For repeated parts, the earliest occurrences are matched.
    """

    def compare_chunk(texts: pa.Array, *versions: pa.Array) -> list:
        trees = [_build_merkle_tree(text) for text in texts.to_pylist()]
        comparisons = (
            [
                _diff_trees(*pair)
                for pair in zip(trees, map(_as_tree, version.to_pylist()))
            ]
            for version in versions
        )
        return [list(map(_root_hash, trees)), *comparisons]

    schema = ", ".join(
        [
            "fingerprint string",
            *(f"{quoted(name)} {_COMPARISON_SCHEMA}" for name in version_cols),
        ]
    )
    return map_texts(documents, compare_chunk, schema, keep, version_cols)


def find_changed_documents(documents: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find documents whose text differs from the version in `stored_df`, an output of `fingerprint_documents`.

    Returns `doc_id`, `fingerprint` and `stored`, the comparison struct from `compare_versions`. A document with no
    stored version is compared with the empty string, and one with multiple stored versions is compared with each.
    """
    trees = stored_df.select("doc_id", column("tree").alias("stored")).distinct()
    compared_df = compare_versions(
        documents.select("doc_id", "text").join(trees, "doc_id", "left"), ["stored"]
    )
    return compared_df.filter(col("fingerprint") != col("stored.fingerprint"))


def _build_merkle_tree(text: str) -> list[tuple[bytes, list[int]]]:
    sentences = _SENTENCE_PATTERN.findall(text)
    digests = b"".join(
        [
            blake2b(sentence.encode(), digest_size=_DIGEST_BYTES).digest()
            for sentence in sentences
        ]
    )
    leaves = digests, list(accumulate(map(len, sentences)))
    paragraphs = _parents(
        leaves,
        [
            position
            for position, sentence in enumerate(sentences, 1)
            if sentence[-1] == "\n"
        ],
        1,
    )
    boundary_candidates = enumerate(
        zip(paragraphs[0][::_DIGEST_BYTES], paragraphs[1]), 1
    )
    boundaries = [
        position
        for position, (first_byte, end) in boundary_candidates
        if first_byte % _PARAGRAPHS_PER_SECTION == 0
        or text.endswith(("\n\n", "\n\r\n"), 0, end)
    ]
    sections = _parents(paragraphs, boundaries, 2)
    root = blake2b(sections[0], digest_size=_DIGEST_BYTES, node_depth=3).digest(), [
        len(text)
    ]
    return [root, sections, paragraphs, leaves]


def _parents(
    children: tuple[bytes, list[int]], boundaries: list[int], height: int
) -> tuple[bytes, list[int]]:
    """Build the parent level, ending a node after each 1-based position in `boundaries` and after the last child."""
    digests, ends = children
    if ends and boundaries[-1:] != [len(ends)]:
        boundaries = [*boundaries, len(ends)]
    child_groups = (
        digests[start * _DIGEST_BYTES : end * _DIGEST_BYTES]
        for start, end in pairwise([0, *boundaries])
    )
    parents = [
        blake2b(group, digest_size=_DIGEST_BYTES, node_depth=height).digest()
        for group in child_groups
    ]
    return b"".join(parents), [ends[position - 1] for position in boundaries]


def _root_hash(tree: list) -> str:
    return tree[0][0].hex()


def _as_tree(version: str | list[dict] | None) -> list[tuple[bytes, list[int]]]:
    if isinstance(version, list):
        return [(level["digests"], level["ends"]) for level in version]
    return _build_merkle_tree(version or "")


def _diff_trees(tree: list, other_tree: list) -> tuple:
    """Diff two trees top-down, descending only into nodes that have no match in the other tree."""
    lengths = tree[0][1][0], other_tree[0][1][0]
    removed, added = ([(0, length)] for length in lengths)
    for level, other_level in zip(tree, other_tree):
        nodes, other_nodes = _nodes_within(level, removed), _nodes_within(
            other_level, added
        )
        if {digest for digest, _, _ in nodes}.isdisjoint(
            [digest for digest, _, _ in other_nodes]
        ):
            continue
        removed, added = _find_unmatched_spans(
            nodes, other_nodes
        ), _find_unmatched_spans(other_nodes, nodes)
    changed_chars = sum(end - start for start, end in removed + added)
    spans = ([span for span in side if span[0] < span[1]] for side in (removed, added))
    return _root_hash(other_tree), 1 - changed_chars / max(sum(lengths), 1), *spans


def _nodes_within(
    level: tuple[bytes, list[int]], spans: list[tuple[int, int]]
) -> list[tuple[bytes, int, int]]:
    digests, ends = level
    return [
        (
            digests[node * _DIGEST_BYTES : (node + 1) * _DIGEST_BYTES],
            ends[node - 1] if node else 0,
            ends[node],
        )
        for start, end in spans
        for node in range(bisect_right(ends, start), bisect_right(ends, end))
    ]


def _find_unmatched_spans(
    nodes: list[tuple[bytes, int, int]], other_nodes: list[tuple[bytes, int, int]]
) -> list[tuple[int, int]]:
    """Return the spans of `nodes` with no one-to-one digest match in `other_nodes`, merging adjacent spans."""
    remaining_counts = Counter([digest for digest, _, _ in other_nodes])
    spans: list[tuple[int, int]] = []
    for digest, start, end in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = spans[-1][0], end
        else:
            spans.append((start, end))
    return spans
