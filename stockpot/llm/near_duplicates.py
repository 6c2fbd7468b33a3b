"""Near-duplicate detection: a Chosen Path self-join of documents on the Jaccard similarity of their word shingles.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Each shingle set is summarised as a sketch of 128 MinHash values, and exact duplicates are collapsed into one set.
2. Buckets of sets are split recursively by sampling sketch positions and grouping on the MinHash values there.
   Similar sets tend to collide on some path. Independent runs are repeated until the target recall is guaranteed.
3. Small buckets are searched by comparing all sketches pairwise. A dense bucket (large, with high mean similarity)
   would not shrink, so all its members become candidates. The same applies to buckets still large after the last pass.
4. Candidates are grouped into clusters, and similarities are verified from the texts. A pair found by many runs is
   therefore verified once, and a text is shuffled once for its cluster instead of once per candidate pair.

Pairs are never materialized: tasks return link counts and one edge per set. In a large cluster, the core sets (those
close to its centre) are provably linked without being compared, so a dense group of near duplicates has linear cost.
Only the non-core (rim) sets are compared with all others, in tiles of bounded size that are distributed across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from stockpot.errors import DefinitionError
from stockpot.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    group_sums,
    sizes_to_group_ids,
    ranges,
    get_bytes_and_offsets,
    run_offsets,
    mix64,
)
from stockpot.llm.batches import map_texts
from stockpot.llm.components import connected_components, local_components
from stockpot.llm.corpus import prepare_texts, join_on_doc_id
from stockpot.llm.words import split_words, ngram_hashes
from stockpot.operators.joins import with_group_aggregates
from stockpot.runtime import (
    materialize,
    materialize_with_metrics,
    prompt_shuffle_cleanup,
    release,
)

_NUM_PERMUTATIONS = 128
_PERMUTATIONS = mix64(np.arange(1, _NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
# Bucket sizes are computed only after this many splits, since counting requires a shuffle and splitting does not.
_SPLITS_PER_PASS = 3
# A bucket's mean similarity is estimated from one bit of each of `_PROBE_BITS` MinHash values. The bucket is dense
# if the estimate is at least `_CROWD_SHARE` times the threshold.
_PROBE_BITS, _CROWD_SHARE = 32, 0.75
# Number of shingles per matrix multiplication.
_SLICE_SIZE = 2048


@dataclass(frozen=True)
class ChosenPaths:
    """Similarity and search parameters for the Chosen Path join.

    `recall` is the worst-case probability of finding a pair: one exactly at the threshold, whose buckets stay large
    through all `passes`, and which is not connected through a third document. It is far higher for nearly all pairs.
    A small bucket has at most `bucket_size` sets. A tile compares two blocks, each limited to about `tile_sets` sets
    or `tile_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    passes: int = 4
    bucket_size: int = 64
    tile_sets: int = 768
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise DefinitionError(
                "the threshold must be from 0.3 to 1, and the recall between 0 and 1"
            )

    def deep_enough_for(self, num_sets: int) -> "ChosenPaths":
        """Return a copy with `passes` raised if needed to reach `bucket_size`, assuming each split halves a bucket."""
        num_splits = math.log2(max(num_sets / self.bucket_size, 1))
        return replace(
            self, passes=max(self.passes, math.ceil(num_splits / _SPLITS_PER_PASS))
        )

    def agreements(self) -> np.ndarray:
        """Return the probability that a pair at the threshold has exactly n matching MinHash values, for n in 0-128."""
        p_match = self.threshold
        p_mismatch = 1.0 - self.threshold
        return np.array(
            [
                math.comb(_NUM_PERMUTATIONS, n)
                * p_match**n
                * p_mismatch ** (_NUM_PERMUTATIONS - n)
                for n in range(_NUM_PERMUTATIONS + 1)
            ]
        )

    def min_agreement(self) -> int:
        """Return how many MinHash values a candidate pair must share. This uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self.agreements()), (1 - self.recall) / 100)
        )

    def runs(self) -> int:
        """Return the number of independent runs needed to reach the target recall."""
        match_fraction = np.arange(_NUM_PERMUTATIONS + 1) / _NUM_PERMUTATIONS
        num_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_collision = (np.arange(_NUM_PERMUTATIONS + 1) >= self.min_agreement()).astype(
            float
        )
        for _ in range(self.passes * _SPLITS_PER_PASS):
            p_separated = 1 - match_fraction * p_collision
            p_collision = 1 - p_separated**num_branches * (
                1 - p_extra_branch + p_extra_branch * p_separated
            )
        agreement_probs, num_runs = self.agreements(), 1
        while agreement_probs @ (1 - p_collision) ** num_runs > 1 - self.recall:
            num_runs += 1
        return num_runs


def cluster_near_duplicates(
    documents: DataFrame, config: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Link documents with similar shingle sets and cluster them into connected components.

    Returns one row per document: `doc_id`; `class_id`, the smallest id in its cluster; and `n_links`, the number of
    other documents at or above the threshold, including exact duplicates. There are no false-positive links.

    Texts are lowercased and split on ASCII whitespace. A text shorter than one shingle is treated as a single shingle,
    so all texts without words, including nulls, are duplicates of each other. Shingles are compared by their
    64-bit hashes. Ids are handled as in `corpus.deduplicate_by_id`.
    """
    texts = prepare_texts(documents)
    with prompt_shuffle_cleanup(texts.sparkSession):
        sketches = materialize(_compute_minhash_sketches(texts, config.shingle_words))
        duplicate_groups = sketches.groupBy("digest", "shingles", "sketch", "probe")
        unique_sets = duplicate_groups.agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
        unique_sets, metrics = materialize_with_metrics(unique_sets, sets=count("*"))
        candidate_edges = _build_candidate_edges(
            unique_sets.select("node", "sketch", "probe"),
            config.deep_enough_for(metrics["sets"]),
        )
        candidate_clusters = connected_components(candidate_edges)
        members = materialize(
            unique_sets.select("node", "copies", "shingles").join(
                candidate_clusters, "node"
            )
        )
        members_with_text = materialize(
            join_on_doc_id(texts, members.withColumnRenamed("node", "doc_id"))
        )
        flagged_members = materialize(
            _with_core_flag(
                members_with_text.withColumnRenamed("doc_id", "node"), config
            )
        )
        verified_links = materialize(_verify_links(flagged_members, config))
        release(candidate_edges, members, members_with_text, flagged_members)
        clusters = connected_components(verified_links.select("node", "root"))
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    join_keys = ["digest", "shingles", xxhash64("sketch").alias("sketch")]
    clustered_sets = (
        unique_sets.select(*join_keys, "node", "copies")
        .join(clusters, "node", "left")
        .join(link_counts, "node", "left")
    )
    return (
        sketches.select("doc_id", *join_keys)
        .join(clustered_sets, ["digest", "shingles", "sketch"])
        .select(
            "doc_id",
            coalesce("component", "node").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )


def _hash_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and per-text offsets. Every text has at least one shingle."""
    words = split_words(pc.utf8_lower(texts))
    word_hashes = words.hashes()
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = words.counts - shingle_sizes + 1
    offsets = sizes_to_offsets(shingle_counts)
    shingles = np.zeros(offsets[-1], np.uint64)
    for size in np.unique(shingle_sizes[shingle_sizes > 0]):
        text_idx = np.flatnonzero(shingle_sizes == size)
        ngrams = ngram_hashes(word_hashes, size)
        shingles[ranges(offsets[text_idx], shingle_counts[text_idx])] = ngrams[
            ranges(words.bounds[text_idx], shingle_counts[text_idx])
        ]
    return shingles, offsets


def _compute_minhash_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's shingle `digest` and count, MinHash `sketch` (16 bits per value) and `probe` bits."""

    def compute_sketches(chunk: pa.Array) -> list:
        shingles, offsets = _hash_shingles(chunk, shingle_words)
        hashes32 = shingles.astype(np.uint32)
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                for multiplier in _PERMUTATIONS
            ]
        )
        sketches = to_binary_array(
            minhashes.astype("<u2").ravel(), _NUM_PERMUTATIONS * np.arange(len(offsets))
        )
        probes = np.packbits((minhashes[:, :_PROBE_BITS] >> 8) & 1).view("<i4")
        return [
            group_sums(shingles, offsets).view(np.int64),
            np.diff(offsets),
            sketches,
            probes,
        ]

    return map_texts(
        texts, compute_sketches, "digest long, shingles long, sketch binary, probe int"
    )


def _build_candidate_edges(unique_sets: DataFrame, config: ChosenPaths) -> DataFrame:
    """Return materialized edges that connect every candidate pair, directly or transitively."""
    is_large = col("size") > config.bucket_size
    active_sets = unique_sets.withColumn(
        "paths", sequence(lit(1).cast("long"), lit(config.runs()))
    )
    mean_similarity = (
        sum((1 - 2 * avg(getbit("probe", lit(bit)))) ** 2 for bit in range(_PROBE_BITS))
        / _PROBE_BITS
    )
    materialized_dfs = []
    small_bucket_dfs = []
    edge_dfs = []
    for passes_left in reversed(range(config.passes)):
        assignments = _split_buckets(active_sets, config.threshold)
        bucket_sizes = (
            assignments.groupBy("path")
            .agg(count("*").alias("size"))
            .where(col("size") > 1)
        )
        bucketed, metrics = materialize_with_metrics(
            assignments.join(bucket_sizes, "path"), large=count_if(is_large)
        )
        materialized_dfs.append(bucketed)
        small_bucket_dfs.append(bucketed.where(~is_large))
        if not metrics["large"]:
            break
        is_dense = mean_similarity >= (
            _CROWD_SHARE * config.threshold if passes_left else 0
        )
        roots = materialize(
            bucketed.where(is_large)
            .groupBy("path")
            .agg(when(is_dense, F.min("node")).alias("root"))
        )
        materialized_dfs.append(roots)
        large_buckets = bucketed.where(is_large).join(roots, "path")
        edge_dfs.append(large_buckets.select("node", "root").dropna())
        remaining_paths = (
            large_buckets.where(col("root").isNull())
            .groupBy("node")
            .agg(collect_list("path").alias("paths"))
        )
        active_sets = remaining_paths.join(unique_sets, "node")
    edge_dfs.append(
        _compare_within_buckets(
            reduce(DataFrame.union, small_bucket_dfs),
            unique_sets,
            config.min_agreement(),
        )
    )
    result = materialize(reduce(DataFrame.union, edge_dfs).distinct())
    release(*materialized_dfs)
    return result


def _split_buckets(active_sets: DataFrame, threshold: float) -> DataFrame:
    """Split the buckets in each set's `paths` `_SPLITS_PER_PASS` times. Returns one row per set and resulting `path`.

    A bucket samples `1 / threshold` sketch positions on average, so a pair at the threshold is expected to share one
    child bucket.
    """
    df = active_sets.select("node", "sketch", "probe", explode("paths").alias("path"))
    num_branches = floor(
        1 / threshold + pmod(xxhash64("path"), lit(1 << 20)) / (1 << 20)
    )
    position = pmod(xxhash64("path", "branch"), lit(_NUM_PERMUTATIONS)).cast("int")
    child_path = xxhash64("path", "branch", substring("sketch", 2 * position + 1, 2))
    for _ in range(_SPLITS_PER_PASS):
        df = df.withColumn(
            "branch", explode(lit(list(range(math.ceil(1 / threshold)))))
        )
        df = df.where(col("branch") < num_branches).select(
            "node", "sketch", "probe", child_path.alias("path")
        )
    return df.drop("sketch")


def _compare_within_buckets(
    bucketed: DataFrame, unique_sets: DataFrame, min_agreement: int
) -> DataFrame:
    """Compare sketches pairwise within each small bucket, after deduplicating buckets with identical members."""
    buckets = bucketed.groupBy("path").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    members = (
        buckets.groupBy("nodes")
        .agg(F.min("path").alias("path"))
        .select("path", explode("nodes").alias("node"))
    )
    bucket_sketches = (
        members.join(unique_sets, "node")
        .groupBy("path")
        .agg(sort_array(collect_list(struct("node", "sketch"))))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sketches = batch["members"].flatten().flatten()
            minhashes = (
                get_bytes_and_offsets(sketches)[0]
                .view("<u2")
                .reshape(-1, _NUM_PERMUTATIONS)
            )
            offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
            roots = np.empty(len(nodes), np.int64)
            for start, end in zip(offsets, offsets[1:]):
                agreement = (minhashes[start:end, None] == minhashes[start:end]).sum(
                    axis=2, dtype=np.uint8
                )
                roots[start:end] = start + local_components(agreement >= min_agreement)
            yield pa.record_batch({"node": nodes, "root": nodes.take(roots)}).filter(
                roots != np.arange(len(roots))
            )

    return bucket_sketches.toDF("path", "members").mapInArrow(
        find_edges, "node long, root long"
    )


def _num_blocks(condition: Column, config: ChosenPaths) -> Column:
    """Return an aggregate for the number of blocks needed to partition a cluster's sets that match `condition`."""
    num_sets = count_if(condition)
    num_shingles = F.sum(when(condition, col("shingles")))
    return least(
        ceil(
            greatest(num_sets / config.tile_sets, num_shingles / config.tile_shingles)
        ),
        num_sets,
    )


def _with_core_flag(members: DataFrame, config: ChosenPaths) -> DataFrame:
    """Add `is_core`, which flags sets so close to a large cluster's centre that they are all linked to each other.

    The centre consists of the `c` shingles found in the majority of one block's sets; the result is exact for any
    centre. Two sets that together lack `m` of these and have `e` extra shingles have a similarity of at least
    `(c - m) / (c + e)`. This reaches the threshold `t` if `m + t * e` is at most `(1 - t) * c / 2` for each set.
    """
    shingle_words = config.shingle_words
    threshold = config.threshold

    def get_shingle_sets(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        shingles, offsets = _hash_shingles(texts, shingle_words)
        return [
            pd.unique(shingles[start:end]) for start, end in zip(offsets, offsets[1:])
        ]

    def compute_centre(block: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            np.concatenate(get_shingle_sets(block["text"])), return_counts=True
        )
        return pa.table(
            {
                "component": block["component"][:1],
                "centre": [shingles[2 * doc_freqs > len(block)].tobytes()],
            }
        )

    def flag_core_sets(texts: pa.Array, centres: pa.Array) -> list[np.ndarray]:
        is_core = np.zeros(len(texts), bool)
        rows = np.flatnonzero(centres.is_valid())
        for row, shingle_set in zip(rows, get_shingle_sets(texts.take(rows))):
            centre = np.frombuffer(centres[row].as_py(), np.uint64)
            num_shared = len(np.intersect1d(shingle_set, centre, assume_unique=True))
            distance = (
                len(centre) - num_shared + threshold * (len(shingle_set) - num_shared)
            )
            is_core[row] = distance < (1 - threshold) * len(centre) / 2 - 1e-6
        return [is_core]

    block_counts = members.groupBy("component").agg(
        _num_blocks(lit(True), config).alias("blocks")
    )
    large_clusters, metrics = materialize_with_metrics(
        block_counts.where(col("blocks") > 1), clusters=count("*")
    )
    if not metrics["clusters"]:
        return members.withColumn("is_core", lit(False))
    first_blocks = members.join(large_clusters, "component").where(
        pmod(xxhash64("node"), "blocks") == 0
    )
    centres = materialize(
        first_blocks.groupBy("component").applyInArrow(
            compute_centre, "component long, centre binary"
        )
    )
    return map_texts(
        members.join(centres, "component", "left"),
        flag_core_sets,
        "is_core boolean",
        members.columns,
        ["centre"],
    )


def _verify_links(members: DataFrame, config: ChosenPaths) -> DataFrame:
    """Return, per core or tile, each linked set's count of linked documents (`links`) and its component `root`."""
    is_core = col("is_core")
    rim_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    members_with_stats = with_group_aggregates(
        members,
        ["component"],
        rim_blocks=_num_blocks(~is_core, config),
        core_blocks=_num_blocks(is_core, config),
        core_root=F.min(when(is_core, col("node"))),
        core_copies=F.sum(when(is_core, col("copies"))),
    )
    core_links = members_with_stats.where(is_core).select(
        "node", "core_root", col("core_copies") - col("copies")
    )
    node_hash = xxhash64("node")
    tiled = (
        members_with_stats.where(rim_blocks > 0)
        .withColumn(
            "block",
            when(is_core, rim_blocks + pmod(node_hash, core_blocks)).otherwise(
                pmod(node_hash, rim_blocks)
            ),
        )
        .withColumn(
            "facing",
            explode(
                sequence(
                    lit(0),
                    when(is_core, rim_blocks).otherwise(rim_blocks + core_blocks) - 1,
                )
            ),
        )
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .select("component", "low", "high", "block", "facing", "node", "copies", "text")
    )
    shingle_words = config.shingle_words
    threshold = config.threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, block, other_block = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "facing")
        )
        shared_counts = _count_shared_shingles(
            *_hash_shingles(tile["text"], shingle_words)
        )
        set_sizes = shared_counts.diagonal()
        adjacency = (
            shared_counts / (set_sizes[:, None] + set_sizes - shared_counts)
            >= threshold
        ) & (other_block[:, None] == block)
        np.fill_diagonal(adjacency, False)
        link_counts = adjacency @ copies
        return pa.table(
            {
                "node": nodes,
                "root": nodes[local_components(adjacency)],
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    tile_links = tiled.groupBy("component", "low", "high").applyInArrow(
        verify_tile, "node long, root long, links long"
    )
    return tile_links.union(core_links)


def _count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix with the number of distinct shingles shared by each pair of texts."""
    num_texts = len(offsets) - 1
    shingle_idx, text_idx = np.divmod(
        np.sort(
            pd.unique(
                pd.factorize(shingles)[0] * num_texts
                + sizes_to_group_ids(np.diff(offsets))
            )
        ),
        num_texts,
    )
    set_sizes = np.bincount(text_idx, minlength=num_texts)
    doc_freqs = np.diff(run_offsets(shingle_idx))
    text_idx = text_idx[np.repeat(doc_freqs > 1, doc_freqs)]
    shingle_idx = sizes_to_group_ids(doc_freqs[doc_freqs > 1])
    shared_counts = np.zeros((num_texts, num_texts), np.int32)
    slice_offsets = run_offsets(shingle_idx // _SLICE_SIZE)
    for start, end in zip(slice_offsets, slice_offsets[1:]):
        row_idx, slice_texts = pd.factorize(text_idx[start:end])
        incidence = np.zeros(
            (len(slice_texts), shingle_idx[end - 1] % _SLICE_SIZE + 1), np.float32
        )
        incidence[row_idx, shingle_idx[start:end] % _SLICE_SIZE] = 1
        shared_counts[np.ix_(slice_texts, slice_texts)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    np.fill_diagonal(shared_counts, set_sizes)
    return shared_counts
