"""Cross-document passage deduplication using prefix doubling.

A window of words can occur in two documents only if all its subwindows do. Only the first level therefore scans the
texts, using windows of half the target length. Each later level combines pairs of repeated windows into windows
twice as long, identified by hashing the two hashes. Iteration stops when no repeated windows remain.

Each level shuffles windows by hash to find duplicates, then shuffles the duplicates by document to find adjacent
windows. Windows are packed into one row per chunk and bucket, and the bucket count scales with the window count.
To avoid skew, only one window per distinct hash in a chunk goes to that hash's bucket, so even a passage repeated
in a third of the corpus adds at most one window per chunk to that bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    md5,
    octet_length,
    unhex,
)

from stockpot.functions.columns import array_or_empty, nulls_to_zero, record
from stockpot.functions.text import count_matches
from stockpot.llm.arrays import (
    to_binary_array,
    to_list_array,
    span_coverage_mask,
    hash_pairs,
    get_bytes_and_offsets,
    run_offsets,
    mix64,
)
from stockpot.llm.batches import iter_chunks, map_batches, map_texts
from stockpot.llm.corpus import prepare_texts, join_on_doc_id, anti_join_on_doc_id
from stockpot.llm.words import split_words, ngram_hashes
from stockpot.operators.joins import with_group_aggregates
from stockpot.runtime import (
    materialize,
    materialize_with_metrics,
    prompt_shuffle_cleanup,
    release,
)

# Match status of a window, which can only increase. _ECHO has a duplicate in its own document and inherits its status.
# _SHARED also occurs in a later document, and _COPIED also occurs in an earlier document.
_ALONE, _ECHO, _SHARED, _COPIED = np.arange(4, dtype=np.uint8)

_FIELD_DTYPES = {"name": "<u8", "doc_id": "<i8", "start": "<i4", "finding": "u1"}
_PACKED_SCHEMA = "bucket long, windows long, copiers array<long>, name binary, doc_id binary, start binary, finding binary"
_PASSAGES_SCHEMA = "array<struct<start: int, end: int>>"
_BYTES_PER_WORD = 6


def find_repeats(
    documents: DataFrame,
    window_size: int = 13,
    num_passes: int = 2,
    bucket_windows: int = 1 << 19,
) -> DataFrame:
    """Find documents that share `window_size` consecutive words with a document that has a smaller ID.

    Returns `doc_id`; `passages`, the word-index spans covered by those windows; and `longest_repeat`, the largest
    of `window_size`, twice that, four times that and so on, for which the document still has a match.

    Words are split on ASCII whitespace and compared exactly. Windows are identified by 64-bit hashes.
    The first level, by far the largest, runs in `num_passes` passes: each costs a scan, and only one is on disk at a
    time. A task holds about `bucket_windows` windows. IDs are handled as in `corpus.deduplicate_by_id`.
    """
    return _find_repeats(
        prepare_texts(documents), window_size, num_passes, bucket_windows
    )


def remove_repeats(
    documents: DataFrame,
    window_size: int = 13,
    num_passes: int = 2,
    bucket_windows: int = 1 << 19,
) -> DataFrame:
    """Remove the passages found by `find_repeats`, keeping each in the first document that contains it.

    Returns one row per document: `doc_id`, `passages`, `longest_repeat` (0 if none), `n_words`, `n_removed` and `text`
    (the remaining words joined by single spaces). Passages are detected on the input, and repeats confined to one
    document are not removed. Null text is treated as empty. Texts under `window_size` words are always kept.
    """
    texts = prepare_texts(documents)
    with_repeats = texts.join(
        _find_repeats(texts, window_size, num_passes, bucket_windows), "doc_id", "left"
    )
    with_repeats = with_repeats.withColumns(
        {"passages": array_or_empty("passages"), **nulls_to_zero("longest_repeat")}
    )
    keep_cols = ["doc_id", "passages", "longest_repeat"]
    return map_texts(
        with_repeats,
        _remove_passages,
        "n_words long, n_removed long, text string",
        keep_cols,
        arguments=["passages"],
    )


def _find_repeats(
    texts: DataFrame, window_size: int, num_passes: int, bucket_windows: int
) -> DataFrame:
    """Find repeats. Exact duplicate texts are one passage and add no new matches, so they skip prefix doubling."""
    digests = texts.select(
        "doc_id",
        unhex(md5("text")).alias("digest"),
        octet_length("text").alias("bytes"),
    )
    digests, metrics = materialize_with_metrics(digests, bytes=F.sum("bytes"))
    with_first_id = with_group_aggregates(digests, ["digest"], first=F.min("doc_id"))
    duplicate_ids = materialize(
        with_first_id.where(col("doc_id") > col("first")).select("doc_id")
    )
    release(digests)
    length = col("length")
    word_counts = join_on_doc_id(texts, duplicate_ids).select(
        "doc_id", count_matches(col("text"), r"[^\x20\x09-\x0D]+").alias("length")
    )
    doublings = F.length(F.bin(floor(length / window_size))) - 1
    longest_repeat = call_function("shiftleft", lit(window_size), doublings)
    exact_duplicates = (
        materialize(word_counts)
        .where(length >= window_size)
        .select("doc_id", array(record(start=0, end=length)), longest_repeat)
    )
    estimated_words = (metrics["bytes"] or 0) // _BYTES_PER_WORD
    return _run_prefix_doubling(
        anti_join_on_doc_id(texts, duplicate_ids),
        estimated_words,
        window_size,
        num_passes,
        bucket_windows,
    ).union(exact_duplicates)


def _run_prefix_doubling(
    texts: DataFrame,
    estimated_words: int,
    window_size: int,
    num_passes: int,
    bucket_windows: int,
) -> DataFrame:
    spark = texts.sparkSession

    def get_num_buckets(num_windows: int) -> int:
        return max(
            2 * spark.sparkContext.defaultParallelism, 1 + num_windows // bucket_windows
        )

    passages = texts.limit(0).select(
        "doc_id", lit(None).cast(_PASSAGES_SCHEMA).alias("passages")
    )
    repeat_length_dfs = [texts.limit(0).select("doc_id", lit(0).alias("length"))]
    with prompt_shuffle_cleanup(spark):
        length = (window_size + 1) // 2
        chunk_bytes = num_passes * bucket_windows * _BYTES_PER_WORD
        num_hash_buckets = get_num_buckets(estimated_words // num_passes)
        initial_dfs = (
            _build_initial_windows(
                texts, length, pass_index, num_passes, num_hash_buckets, chunk_bytes
            )
            for pass_index in range(num_passes)
        )
        level_dfs, counts = zip(
            *(
                _materialize_repeated_windows(windows, get_num_buckets(estimated_words))
                for windows in initial_dfs
            )
        )
        num_repeated = sum(counts)
        while num_repeated:
            repeated = reduce(DataFrame.union, level_dfs)
            if length == window_size:
                passages = materialize(_merge_repeated_passages(repeated, window_size))
            if length >= window_size:
                repeat_doc_ids = repeated.groupBy("bucket").agg(
                    flatten(collect_list("copiers")).alias("ids")
                )
                repeat_length_dfs.append(
                    materialize(
                        repeat_doc_ids.select(
                            explode(array_distinct("ids")), lit(length)
                        )
                    )
                )
            # The two halves overlap by one word when needed to reach an odd `window_size`.
            step = min(length, window_size - length) if length < window_size else length
            num_buckets = get_num_buckets(num_repeated)
            extended, num_repeated = _materialize_repeated_windows(
                _extend_windows(repeated, step, num_buckets), num_buckets
            )
            release(*level_dfs)
            level_dfs, length = [extended], length + step
        release(*level_dfs)
    longest_repeats = (
        reduce(DataFrame.union, repeat_length_dfs)
        .groupBy("doc_id")
        .agg(F.max("length").alias("longest_repeat"))
    )
    return passages.join(longest_repeats, "doc_id")


def _build_initial_windows(
    texts: DataFrame,
    length: int,
    pass_index: int,
    num_passes: int,
    num_buckets: int,
    chunk_bytes: int,
) -> DataFrame:
    """Build the windows whose hashes are assigned to the given pass, bucketed by hash."""

    def extract_windows(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = split_words(chunk["text"])
        window_starts = words.window_starts(length)
        hashes = ngram_hashes(words.hashes(), length)[window_starts]
        selected = np.flatnonzero(
            (hashes >> np.uint64(40)) % np.uint64(num_passes) == pass_index
        )
        text_indices = words.text_of(window_starts[selected])
        relative_starts = (window_starts[selected] - words.bounds[text_indices]).astype(
            np.int32
        )
        return (
            hashes[selected],
            chunk["doc_id"].to_numpy()[text_indices],
            relative_starts,
            np.full(len(selected), _ALONE),
        )

    def generate_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            fields = zip(*map(extract_windows, iter_chunks([chunk])))
            yield from _Windows(*map(np.concatenate, fields)).packed_by_name(
                num_buckets
            ).to_batches()

    return map_batches(texts, generate_window_batches, _PACKED_SCHEMA)


def _materialize_repeated_windows(
    by_hash: DataFrame, num_buckets: int
) -> tuple[DataFrame, int]:
    """Materialize the non-unique windows, bucketed by document, and return them with their count."""

    def drop_unique_windows(bucket: pa.Table) -> pa.Table:
        windows, _ = _Windows.unpacked(bucket).compared()
        return windows.only(np.flatnonzero(windows.finding)).packed_by_document(
            num_buckets
        )

    repeated, metrics = materialize_with_metrics(
        by_hash.groupBy("bucket").applyInArrow(drop_unique_windows, _PACKED_SCHEMA),
        n=F.sum("windows"),
    )
    return repeated, metrics["n"] or 0


def _extend_windows(by_document: DataFrame, step: int, num_buckets: int) -> DataFrame:
    """Build windows `step` words longer that consist only of repeated windows, bucketed by hash."""

    def extend(bucket: pa.Table) -> pa.Table:
        windows = _Windows.unpacked(bucket).settled()
        left = windows.only(slice(None, -step))
        right = windows.only(slice(step, None))
        extended = replace(
            left,
            name=hash_pairs(left.name, right.name),
            finding=np.full(len(left.name), _ALONE),
        )
        contiguous = np.flatnonzero(
            (left.doc_id == right.doc_id) & (right.start - left.start == step)
        )
        return extended.only(contiguous).packed_by_name(num_buckets)

    return by_document.groupBy("bucket").applyInArrow(extend, _PACKED_SCHEMA)


def _merge_repeated_passages(by_document: DataFrame, length: int) -> DataFrame:
    def merge(bucket: pa.Table) -> pa.Table:
        windows = _Windows.unpacked(bucket).settled()
        copied = windows.only(np.flatnonzero(windows.finding == _COPIED))
        runs = run_offsets(
            copied.doc_id, np.cumsum(np.diff(copied.start, prepend=0) > length)
        )
        spans = [copied.start[runs[:-1]], copied.start[runs[1:] - 1] + length]
        doc_ids = copied.doc_id[runs[:-1]]
        offsets = run_offsets(doc_ids)
        passages = to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), offsets
        )
        return pa.table({"doc_id": doc_ids[offsets[:-1]], "passages": passages})

    return by_document.groupBy("bucket").applyInArrow(
        merge, f"doc_id long, passages {_PASSAGES_SCHEMA}"
    )


def _remove_passages(texts: pa.Array, passages: pa.ListArray) -> list:
    words = split_words(texts)
    text_starts = np.repeat(words.bounds[:-1], passages.value_lengths().to_numpy())
    starts, ends = (
        text_starts + positions.to_numpy() for positions in passages.flatten().flatten()
    )
    kept_indices = np.flatnonzero(~span_coverage_mask(len(words.starts), starts, ends))
    offsets = np.searchsorted(kept_indices, words.bounds)
    return [
        words.counts,
        words.counts - np.diff(offsets),
        pc.binary_join(to_list_array(words.strings(kept_indices), offsets), " "),
    ]


@dataclass(frozen=True)
class _Windows:
    """Equal-length windows as parallel arrays: hash (`name`), document, start index and match status (`finding`)."""

    name: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    finding: np.ndarray

    @classmethod
    def unpacked(cls, table: pa.Table) -> "_Windows":
        return cls(
            *(
                get_bytes_and_offsets(table[field])[0].view(dtype)
                for field, dtype in _FIELD_DTYPES.items()
            )
        )

    def only(self, indices: np.ndarray | slice) -> "_Windows":
        return _Windows(*(values[indices] for values in vars(self).values()))

    def compared(self) -> tuple["_Windows", np.ndarray]:
        """Return the windows with updated statuses, and one representative index per hash from its first document."""
        group_ids, unique_hashes = pd.factorize(self.name, size_hint=len(self.name))
        min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
        max_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).min)
        np.minimum.at(min_doc_ids, group_ids, self.doc_id)
        np.maximum.at(max_doc_ids, group_ids, self.doc_id)
        is_first = min_doc_ids[group_ids] == self.doc_id
        status = np.where(
            is_first,
            np.where(max_doc_ids[group_ids] > self.doc_id, _SHARED, _ALONE),
            _COPIED,
        )
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[group_ids[is_first]] = np.flatnonzero(is_first)
        return replace(self, finding=np.maximum(self.finding, status)), representatives

    def settled(self) -> "_Windows":
        """Keep windows repeated across documents, in text order. Requires all remaining windows of each document."""
        doc_codes = pd.factorize(self.doc_id)[0]
        group_ids, unique_hashes = pd.factorize(
            hash_pairs(self.name, doc_codes.view(np.uint64)), size_hint=len(doc_codes)
        )
        max_status = np.full(len(unique_hashes), _ALONE)
        np.maximum.at(max_status, group_ids, self.finding)
        status = max_status[group_ids]
        repeated = np.flatnonzero(status >= _SHARED)
        order = np.argsort((doc_codes[repeated] << 32) + self.start[repeated])
        return replace(self, finding=status).only(repeated[order])

    def packed_by_name(self, num_buckets: int) -> pa.Table:
        """Pack one window per hash into that hash's bucket. The rest need no comparison and are spread to avoid skew."""
        windows, representatives = self.compared()
        partition_keys = hash_pairs(
            windows.doc_id.view(np.uint64), windows.start.astype(np.uint64)
        )
        partition_keys[representatives] = windows.name[representatives]
        status = np.maximum(windows.finding, _ECHO)
        status[representatives] = windows.finding[representatives]
        return replace(windows, finding=status)._packed(
            partition_keys, num_buckets, listed=np.zeros(len(partition_keys), bool)
        )

    def packed_by_document(self, num_buckets: int) -> pa.Table:
        """Pack windows into buckets by document. `copiers` lists the documents with a `_COPIED` window in each row."""
        copied = np.flatnonzero(self.finding == _COPIED)
        is_first_copied = np.zeros(len(self.name), bool)
        is_first_copied[copied] = ~pd.Index(self.doc_id[copied]).duplicated()
        return self._packed(
            mix64(self.doc_id.view(np.uint64)), num_buckets, is_first_copied
        )

    def _packed(
        self, partition_keys: np.ndarray, num_buckets: int, listed: np.ndarray
    ) -> pa.Table:
        bucket_ids = (partition_keys % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order]
        windows = self.only(order)
        listed = np.flatnonzero(listed[order])
        offsets = run_offsets(bucket_ids)
        return pa.table(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int64),
                "windows": np.diff(offsets),
                "copiers": to_list_array(
                    windows.doc_id[listed], np.searchsorted(listed, offsets)
                ),
                **{
                    field: to_binary_array(
                        getattr(windows, field).astype(dtype), offsets
                    )
                    for field, dtype in _FIELD_DTYPES.items()
                },
            }
        )
