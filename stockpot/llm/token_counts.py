"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each text is split into segments at pre-token boundaries and stored with two sum trees over those segments, one of
character counts and one of token counts. The character tree locates the segments an edit affects. Only those are
re-encoded, and the delta propagates up the token tree to its root, which holds the document's token count.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from stockpot.llm.arrays import to_binary_array, sizes_to_group_ids, run_offsets
from stockpot.llm.batches import arrow_schema, iter_chunks, map_batches, map_texts
from stockpot.llm.corpus import prepare_texts, text_or_empty
from stockpot.llm.tokenization import ENCODING_CHUNK_BYTES, BroadcastTokenizer

SEGMENT_BYTES = 256

_TREES_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"
_EDITED_SCHEMA = f"doc_id long, text string, {_TREES_SCHEMA}, n_tokens_before long, n_edits long, n_chars_encoded long"
# Estimated overhead of a buffered document, excluding its text.
_DOCUMENT_BYTES = 1024


def index_tokens(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Count each document's tokens and build the sum trees required by `apply_edits`. The result can be persisted.

    Returns `doc_id`, `text`, `n_tokens`, `char_sums` and `token_sums`. Null text is treated as empty, with no tokens.
    IDs are handled as in `corpus.deduplicate_by_id`.
    """

    def build_index(texts: pa.Array) -> list:
        trees = [
            (_build_sum_tree(char_counts), _build_sum_tree(token_counts))
            for char_counts, token_counts in _iter_segment_sizes(
                texts, tokenizer, segment_bytes
            )
        ]
        return [[token_sums[1] for _, token_sums in trees], *zip(*trees)]

    return map_texts(
        prepare_texts(documents),
        build_index,
        _TREES_SCHEMA,
        ["doc_id", "text"],
        chunk_bytes=ENCODING_CHUNK_BYTES,
    )


def apply_edits(
    index: DataFrame,
    edits: DataFrame,
    tokenizer: BroadcastTokenizer,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Apply edits to the index, adding `n_tokens_before`, `n_edits` and `n_chars_encoded`. The result can be edited again.

    An edit (`doc_id`, `edit_no`, `start`, `deleted`, `inserted`) replaces `deleted` code points at zero-based offset
    `start` in the text produced by earlier edits. Edits are ordered by `edit_no`, nulls first, with ties broken by the
    other columns; duplicate rows apply once. Out-of-range offsets are clamped. A null `deleted` is treated as 0 and a
    null `inserted` as empty. Edits with a null `start` or no matching document are ignored.

    A document's edits are order-dependent, so a single task applies them as a sorted stream.
    """
    valid_edits = edits.filter(
        col("start").isNotNull() & col("doc_id").isNotNull()
    ).select(
        *(
            col(name).cast("long").alias(name)
            for name in ("doc_id", "edit_no", "start")
        ),
        greatest(col("deleted").cast("long"), lit(0)).alias("deleted"),
        text_or_empty("inserted").alias("text"),
    )
    combined = index.select("doc_id", "text", "char_sums", "token_sums").unionByName(
        valid_edits, allowMissingColumns=True
    )
    sort_cols = [
        "doc_id",
        col("start").isNotNull(),
        "edit_no",
        "start",
        "deleted",
        "text",
    ]
    schema = arrow_schema(_EDITED_SCHEMA)

    def apply_partition_edits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for documents in _iter_edited_documents(batches):
            stale_segments = [
                document.segments[leaf]
                for document in documents
                for leaf in sorted(document.stale)
            ]
            segment_sizes = _iter_segment_sizes(
                pa.array(stale_segments, pa.string()), tokenizer, segment_bytes
            )
            results = [document.recount(segment_sizes) for document in documents]
            yield pa.record_batch(list(map(list, zip(*results))), schema)

    return map_batches(
        combined.repartition("doc_id").sortWithinPartitions(*sort_cols),
        apply_partition_edits,
        _EDITED_SCHEMA,
    )


def _iter_segment_sizes(
    texts: pa.Array, tokenizer: BroadcastTokenizer, segment_bytes: int
) -> Iterator[tuple[list[int], list[int]]]:
    """Split each text into segments of about `segment_bytes` bytes and yield their character and token counts."""
    encoded = tokenizer.encode(texts)
    text_starts = encoded.cuts[encoded.bounds]
    segments_per_text = -(-np.diff(text_starts) // segment_bytes)
    text_indices = sizes_to_group_ids(segments_per_text)
    target_offsets = text_starts[text_indices] + segment_bytes * (
        np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    )
    boundary_indices = np.append(
        np.searchsorted(encoded.cuts, target_offsets), encoded.bounds[-1]
    )
    boundary_indices = boundary_indices[run_offsets(boundary_indices)[:-1]]
    char_counts = (
        pc.utf8_length(
            to_binary_array(encoded.data, encoded.cuts[boundary_indices]).view(
                pa.string()
            )
        )
        .to_numpy()
        .tolist()
    )
    token_counts = np.diff(encoded.by_piece()[1][boundary_indices]).tolist()
    offsets = np.searchsorted(boundary_indices, encoded.bounds).tolist()
    return (
        (char_counts[start:end], token_counts[start:end])
        for start, end in pairwise(offsets)
    )


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    """Build a sum tree as a list: node 1 is the root, node `n` sums `2n` and `2n + 1`, and leaves fill the second half."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * width + list(leaves) + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _get_leaves(tree: list[int]) -> list[int]:
    return tree[len(tree) // 2 :]


def _set_leaf(tree: list[int], leaf: int, value: int) -> None:
    node = len(tree) // 2 + leaf
    delta = value - tree[node]
    while node:
        tree[node] += delta
        node //= 2


def _find_leaf(tree: list[int], offset: int) -> tuple[int, int]:
    """Return the index of the leaf containing `offset` (clamped to range) and the sum of the preceding leaves."""
    offset = max(min(offset, tree[1] - 1), 0)
    node = 1
    prefix_sum = 0
    while node < len(tree) // 2:
        node *= 2
        if prefix_sum + tree[node] <= offset:
            prefix_sum += tree[node]
            node += 1
    return node - len(tree) // 2, prefix_sum


class _EditableDocument:
    """A mutable indexed document. `stale` tracks the segments whose token counts are out of date."""

    def __init__(
        self, doc_id: int, text: str, char_sums: list[int], token_sums: list[int]
    ) -> None:
        self.doc_id = doc_id
        self.char_sums = char_sums
        self.token_sums = token_sums
        self.segments = [
            text[start:end]
            for start, end in pairwise(accumulate(_get_leaves(char_sums), initial=0))
        ]
        self.stale: set[int] = set()
        self.edits = 0

    def replace(self, start: int, deleted: int, inserted: str) -> None:
        """Apply one edit. Boundaries depend on their adjacent characters, so segments merge when one of those changes."""
        start = max(min(start, self.char_sums[1]), 0)
        first_leaf, region_start = _find_leaf(self.char_sums, start - 1)
        last_leaf, _ = _find_leaf(self.char_sums, start + deleted)
        region = "".join(self.segments[first_leaf : last_leaf + 1])
        region = (
            region[: start - region_start]
            + inserted
            + region[start + deleted - region_start :]
        )
        self.segments[first_leaf : last_leaf + 1] = [region] + [""] * (
            last_leaf - first_leaf
        )
        for leaf in range(first_leaf, last_leaf + 1):
            _set_leaf(self.char_sums, leaf, len(self.segments[leaf]))
            self.stale.add(leaf)
        self.edits += 1

    def recount(self, segment_sizes: Iterator[tuple[list[int], list[int]]]) -> tuple:
        """Update token counts, consuming one `segment_sizes` item per stale segment in order, and return the output row."""
        tokens_before = self.token_sums[1]
        oversized_splits = {}
        for leaf, (char_counts, token_counts) in zip(sorted(self.stale), segment_sizes):
            _set_leaf(self.token_sums, leaf, sum(token_counts))
            if len(char_counts) > 3:
                oversized_splits[leaf] = list(zip(char_counts, token_counts))
        if oversized_splits:
            leaves = enumerate(
                zip(_get_leaves(self.char_sums), _get_leaves(self.token_sums))
            )
            new_leaves = [
                part
                for leaf, counts in leaves
                for part in oversized_splits.get(leaf, [counts])
                if part[0]
            ]
            self.char_sums, self.token_sums = map(_build_sum_tree, zip(*new_leaves))
        chars_encoded = sum(len(self.segments[leaf]) for leaf in self.stale)
        tree_fields = self.token_sums[1], self.char_sums, self.token_sums
        return (
            self.doc_id,
            "".join(self.segments),
            *tree_fields,
            tokens_before,
            self.edits,
            chars_encoded,
        )


def _iter_edited_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[_EditableDocument]]:
    """Read a stream of documents, each followed by its edits, and yield the edited documents in batches."""
    buffer, buffer_size = [], 0
    rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
    for doc_id, group in groupby(rows, itemgetter("doc_id")):
        index_row = next(group)
        if index_row["start"] is not None:
            continue
        document = _EditableDocument(
            doc_id, index_row["text"], index_row["char_sums"], index_row["token_sums"]
        )
        for edit, _ in groupby(row for row in group if row["start"] is not None):
            document.replace(edit["start"], edit["deleted"], edit["text"])
        buffer.append(document)
        buffer_size += document.char_sums[1] + _DOCUMENT_BYTES
        if buffer_size >= ENCODING_CHUNK_BYTES:
            yield buffer
            buffer, buffer_size = [], 0
    if buffer:
        yield buffer
