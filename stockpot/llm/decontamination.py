"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, each with its offset in the window. If `k` of its `n` shingles
must match, then at least one of any `n - k + 1` must match. Shingles are therefore sorted by ascending corpus
frequency, and only that prefix of each window is joined with the documents. Each match gives a candidate start
position; if the window fits in the document there, the candidate is verified by comparing the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from stockpot.errors import DefinitionError
from stockpot.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    span_coverage_mask,
    hash_pairs,
    sizes_to_group_ids,
    split_by_weight,
    ranges,
)
from stockpot.llm.batches import count_text_events, map_texts
from stockpot.llm.corpus import prepare_texts, text_or_empty
from stockpot.llm.sieve import build_bloom_filter, might_contain
from stockpot.llm.words import WordSpans, byte_class, split_words, ngram_hashes
from stockpot.runtime import materialize, release

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SHINGLE_WORDS = 3
_BYTES_PER_WORD = 6
# Number of candidates verified per batch.
_CANDIDATE_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class _Windows:
    """Distinct benchmark windows. Each spans `length` entries of `words` from `start` and belongs to one `item`."""

    words: pa.StringArray
    item_ids: pa.StringArray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    needed_shingles: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    containment: float = 1.0,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Find the windows of benchmark items (`item_id`, `text`) in the documents.

    Returns one row per document: `doc_id`, `n_words`, `hit_words` (sorted zero-based indices of the words covered
    by a match) and `item_ids` (ids of the matched items, as sorted strings).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    `window_size` consecutive words of an item, or all of a shorter item. It matches where the fraction of its
    three-word shingles found at their expected offsets is at least `containment`; 1 requires an exact match.

    A null text has no words. An item with a null id contributes to `hit_words` but not to `item_ids`, and a
    duplicate id is listed once. Document ids are handled as in `corpus.deduplicate_by_id`.

    The benchmark is indexed and broadcast in blocks, each checked to hold at most `block_bytes` or a single item.
    Each block takes two scans, one to count and one to join. With multiple blocks, an initial corpus scan filters
    out the documents that cannot contain any window, and the blocks read only the rest. Texts are never shuffled.
    """
    if not 0 < containment <= 1:
        raise DefinitionError("the containment must be above 0 and at most 1")
    texts = prepare_texts(documents)
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    num_rows, num_bytes = _count_rows_and_bytes(items)
    if num_rows <= 1 or num_bytes <= block_bytes:
        return _join_block(texts, items.toArrow(), window_size, containment)

    items = materialize(items)
    prefiltered_df = materialize(
        _prefilter_documents(
            texts, items, num_bytes // _BYTES_PER_WORD, window_size, containment
        )
    )
    candidates_df = materialize(prefiltered_df.where(col("text").isNotNull()))
    block_hits = [
        _join_block(candidates_df, block, window_size, containment)
        for block in _iter_benchmark_blocks(items, block_bytes)
    ]
    release(items)

    def merge_arrays(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_list(name)))).alias(name)

    hits = (
        reduce(DataFrame.union, block_hits)
        .groupBy("doc_id", "n_words")
        .agg(merge_arrays("hit_words"), merge_arrays("item_ids"))
    )
    return hits.union(
        prefiltered_df.where(col("text").isNull()).select(
            "doc_id", "n_words", array(), array()
        )
    )


def _count_rows_and_bytes(items: DataFrame) -> tuple[int, int | None]:
    return items.agg(
        F.count("*"), F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()


def _prefilter_documents(
    texts: DataFrame,
    items: DataFrame,
    estimated_words: int,
    window_size: int,
    containment: float,
) -> DataFrame:
    """Return each document's `n_words` and `text`, nulling the text unless a span has enough benchmark shingles.

    The Bloom filter is keyed by shingle and window length, so that short items do not make every text a candidate.
    It also stores the window lengths that occur.
    """

    def compute_bloom_keys(chunk: pa.RecordBatch) -> np.ndarray:
        windows, shingle_hashes = _build_windows(
            pa.table(chunk), window_size, containment
        )
        counts = _shingle_counts(windows.length)
        window_lengths = windows.length.astype(np.uint64)
        shingle_keys = hash_pairs(
            shingle_hashes[ranges(windows.start, counts)],
            np.repeat(window_lengths, counts),
        )
        return pd.unique(np.concatenate([shingle_keys, window_lengths]))

    bloom_filter = build_bloom_filter(items, compute_bloom_keys, estimated_words)
    lengths = 1 + np.flatnonzero(
        might_contain(bloom_filter, np.arange(1, window_size + 1, dtype=np.uint64))
    )
    bloom_filter_bc = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def prefilter_chunk(chunk: pa.Array) -> list:
        words = _tokenize(chunk)
        hashes = words.hashes()
        is_candidate = np.zeros(len(chunk), bool)
        for length, count, min_matches in zip(
            lengths,
            _shingle_counts(lengths),
            _min_matching_shingles(lengths, containment),
        ):
            shingle_keys = hash_pairs(
                ngram_hashes(hashes, min(length, _SHINGLE_WORDS)), np.uint64(length)
            )
            hit_cumsum = sizes_to_offsets(
                might_contain(bloom_filter_bc.value, shingle_keys)
            )
            start = words.window_starts(length)
            is_candidate[
                words.text_of(
                    start[hit_cumsum[start + count] - hit_cumsum[start] >= min_matches]
                )
            ] = True
        return [
            words.counts,
            chunk.take(pa.array(np.arange(len(chunk)), mask=~is_candidate)),
        ]

    return map_texts(texts, prefilter_chunk, "n_words long, text string")


def _iter_benchmark_blocks(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    num_rows, num_bytes = _count_rows_and_bytes(items)
    if num_rows <= 1 or num_bytes <= max_bytes:
        if num_rows:
            yield items.toArrow()
        return
    bucket = pmod(xxhash64(lit(depth), to_json(struct("item_id", "text"))), lit(2))
    for bucket_id in range(2):
        yield from _iter_benchmark_blocks(
            items.where(bucket == bucket_id), max_bytes, depth + 1
        )


def _join_block(
    texts: DataFrame, items: pa.Table, window_size: int, containment: float
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    windows, shingles = _build_windows(items, window_size, containment)
    shingle_sizes = np.unique(np.minimum(windows.length, _SHINGLE_WORDS)).tolist()
    shingles, unique_hashes = pd.factorize(shingles)
    vocabulary_bc = sc.broadcast(pd.Index(unique_hashes))

    def find_shingle_ids(chunk: pa.Array) -> np.ndarray:
        return _find_shingle_occurrences(
            _tokenize(chunk), vocabulary_bc.value, shingle_sizes
        )[1]

    frequencies = count_text_events(texts, find_shingle_ids, len(unique_hashes))
    index_bc = sc.broadcast(
        (vars(windows), *_build_prefix_index(windows, shingles, frequencies))
    )

    def join_chunk(chunk: pa.Array) -> list:
        fields, *prefix_index = index_bc.value
        words = _tokenize(chunk)
        return _collect_hits(
            words,
            _Windows(**fields),
            _iter_candidates(
                *_find_shingle_occurrences(words, vocabulary_bc.value, shingle_sizes),
                *prefix_index,
            ),
        )

    return map_texts(
        texts, join_chunk, "n_words long, hit_words array<int>, item_ids array<string>"
    )


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _shingle_counts(lengths: np.ndarray) -> np.ndarray:
    return np.maximum(lengths - _SHINGLE_WORDS, 0) + 1


def _min_matching_shingles(lengths: np.ndarray, containment: float) -> np.ndarray:
    return (
        np.ceil(np.round(containment * _shingle_counts(lengths), 9))
        .clip(1)
        .astype(np.int64)
    )


def _build_windows(
    items: pa.Table, window_size: int, containment: float
) -> tuple[_Windows, np.ndarray]:
    """Return the items' windows and the hash of the shingle starting at each word."""
    items = items.sort_by("item_id")
    words = _tokenize(items["text"])
    hashes = words.hashes()
    lengths = np.minimum(words.counts, window_size)
    shingle_hashes, window_hashes = np.zeros((2, len(hashes)), np.uint64)
    for length in np.unique(lengths):
        mask = np.repeat(lengths == length, words.counts)
        shingle_hashes[mask] = ngram_hashes(hashes[mask], min(length, _SHINGLE_WORDS))
        window_hashes[mask] = ngram_hashes(hashes[mask], length)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    start = ranges(words.bounds[:-1], counts)
    row_idx = sizes_to_group_ids(counts)
    ids = items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    item_idx = ids.indices.to_numpy()[row_idx]
    is_first = (
        ~pd.DataFrame({"item": item_idx, "words": window_hashes[start]})
        .duplicated()
        .to_numpy()
    )
    length = lengths[row_idx[is_first]]
    min_matches = _min_matching_shingles(length, containment)
    strings = words.strings(np.arange(len(hashes)))
    return (
        _Windows(
            strings,
            ids.dictionary,
            start[is_first],
            length,
            item_idx[is_first],
            min_matches,
        ),
        shingle_hashes,
    )


def _build_prefix_index(
    windows: _Windows, shingle_ids: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build an inverted index of each window's rarest shingles: posting list bounds, windows and in-window offsets."""
    counts = _shingle_counts(windows.length)
    offsets = np.arange(counts.max(initial=1))
    shingle_freqs = frequencies[shingle_ids].take(
        windows.start[:, None] + offsets, mode="clip"
    )
    shingle_freqs[offsets >= counts[:, None]] = np.iinfo(np.int64).max
    window_idx, rank = np.nonzero(
        offsets <= (counts - windows.needed_shingles)[:, None]
    )
    offset = np.argsort(shingle_freqs, axis=1, kind="stable")[window_idx, rank]
    prefix_shingles = shingle_ids[windows.start[window_idx] + offset]
    order = np.argsort(prefix_shingles)
    return (
        sizes_to_offsets(np.bincount(prefix_shingles, minlength=len(frequencies))),
        window_idx[order],
        offset[order],
    )


def _find_shingle_occurrences(
    words: WordSpans, vocabulary: pd.Index, shingle_sizes: list[int]
) -> np.ndarray:
    """Return a two-row array: the word indices where a vocabulary shingle starts, and the ids of those shingles."""
    hashes = words.hashes()
    occurrences = [np.empty((2, 0), np.int64)]
    for size in shingle_sizes:
        shingle_ids = vocabulary.get_indexer(ngram_hashes(hashes, size))
        word_idx = np.flatnonzero(shingle_ids >= 0)
        word_idx = word_idx[
            word_idx + size <= words.bounds[words.text_of(word_idx) + 1]
        ]
        occurrences.append(np.stack([word_idx, shingle_ids[word_idx]]))
    return np.hstack(occurrences)


def _iter_candidates(
    word_idx: np.ndarray,
    shingle_ids: np.ndarray,
    bounds: np.ndarray,
    window_idx: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join shingle occurrences with the prefix index, yielding batches of (matched word, window, candidate start)."""
    posting_counts = bounds[shingle_ids + 1] - bounds[shingle_ids]
    for batch in split_by_weight(posting_counts, _CANDIDATE_BATCH_SIZE):
        posting_idx = ranges(bounds[shingle_ids[batch]], posting_counts[batch])
        matched_words = np.repeat(word_idx[batch], posting_counts[batch])
        yield matched_words, window_idx[posting_idx], matched_words - offsets[
            posting_idx
        ]


def _collect_hits(
    words: WordSpans,
    windows: _Windows,
    candidates: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> list:
    is_hit = np.zeros(len(words.starts), bool)
    text_item_pairs = np.empty(0, np.int64)
    has_item_id = windows.item_ids.is_valid().to_numpy(zero_copy_only=False)
    for matched_words, window_idx, start in candidates:
        text_idx = words.text_of(matched_words)
        in_bounds = (start >= words.bounds[text_idx]) & (
            start + windows.length[window_idx] <= words.bounds[text_idx + 1]
        )
        verified = np.flatnonzero(in_bounds)[
            _is_contained(words, start[in_bounds], windows, window_idx[in_bounds])
        ]
        is_hit |= span_coverage_mask(
            len(is_hit),
            start[verified],
            start[verified] + windows.length[window_idx[verified]],
        )
        item_idx = windows.item[window_idx[verified]]
        text_item_pairs = np.union1d(
            text_item_pairs,
            ((text_idx[verified] << 32) + item_idx)[has_item_id[item_idx]],
        )
    hit_idx = np.flatnonzero(is_hit)
    text_idx, item_idx = np.divmod(text_item_pairs, 1 << 32)
    return [
        words.counts,
        to_list_array(
            hit_idx - words.bounds[words.text_of(hit_idx)],
            np.searchsorted(hit_idx, words.bounds),
        ),
        to_list_array(
            windows.item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(len(words.bounds))),
        ),
    ]


def _is_contained(
    words: WordSpans, start: np.ndarray, windows: _Windows, window_idx: np.ndarray
) -> np.ndarray:
    """Check whether enough shingles of each window match the document at `start`, comparing words, not hashes."""
    length = windows.length[window_idx]
    offsets = np.arange(length.max(initial=0))
    candidate_idx, offset = np.nonzero(offsets < length[:, None])
    expected_words = windows.words.take(
        windows.start[window_idx[candidate_idx]] + offset
    )
    match_cumsum = np.zeros((len(window_idx), len(offsets) + 1), np.int32)
    match_cumsum[candidate_idx, offset + 1] = pc.equal(
        words.strings(start[candidate_idx] + offset), expected_words
    )
    match_cumsum = match_cumsum.cumsum(axis=1)
    shingle_size = np.minimum(length, _SHINGLE_WORDS)[:, None]
    match_counts = (
        np.take_along_axis(
            match_cumsum, np.minimum(offsets + shingle_size, len(offsets)), axis=1
        )
        - match_cumsum[:, :-1]
    )
    return (match_counts == shingle_size).sum(axis=1) >= windows.needed_shingles[
        window_idx
    ]
