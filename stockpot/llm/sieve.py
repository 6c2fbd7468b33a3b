"""A Bloom filter for 64-bit keys, built with Spark and queried in tasks. Its size is capped so it can be broadcast."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from stockpot.llm.arrays import hash_pairs
from stockpot.llm.batches import iter_chunks, map_batches

_NUM_HASHES = 8
# Each cell is 64 bits, so this caps the filter at 32 MB.
_MAX_CELLS = 1 << 22


def build_bloom_filter(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    expected_keys: int,
) -> np.ndarray:
    """Build a Bloom filter from the keys `extract_keys` returns for each chunk of a DataFrame with a `text` column.

    Allocates one cell per expected key, up to `_MAX_CELLS`. Additional keys raise the false positive rate.
    """
    num_cells = min(1 + expected_keys, _MAX_CELLS)

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_cells = np.zeros(num_cells, np.int64)
        for keys in map(extract_keys, iter_chunks(batches)):
            for seed in range(_NUM_HASHES):
                np.bitwise_or.at(
                    local_cells, *_cell_indices_and_masks(keys, seed, num_cells)
                )
        nonzero_indices = np.flatnonzero(local_cells)
        yield pa.record_batch(
            {"cell": nonzero_indices, "bits": local_cells[nonzero_indices]}
        )

    partial_filters = map_batches(texts, build_partial_filter, "cell long, bits long")
    merged = partial_filters.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(num_cells, np.int64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return cells


def might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not."""
    candidates = np.arange(len(keys))
    for seed in range(_NUM_HASHES):
        cell_indices, bit_masks = _cell_indices_and_masks(
            keys[candidates], seed, len(cells)
        )
        candidates = candidates[(cells[cell_indices] & bit_masks) != 0]
    maybe_present = np.zeros(len(keys), bool)
    maybe_present[candidates] = True
    return maybe_present


def _cell_indices_and_masks(
    keys: np.ndarray, seed: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_positions = (
        hash_pairs(keys, np.uint64(seed)) % np.uint64(64 * num_cells)
    ).view(np.int64)
    return bit_positions >> 6, 1 << (bit_positions & 63)
