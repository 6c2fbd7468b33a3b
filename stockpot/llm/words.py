"""Word splitting and hashing for batches of texts, operating on their UTF-8 bytes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stockpot.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_offsets,
    group_sums,
    ranges,
    get_bytes_and_offsets,
    mix64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table of the bytes that match a pattern, for use with `in_byte_class`."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")


def in_byte_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


@dataclass(frozen=True)
class WordSpans:
    """Words indexed across a batch of texts: their byte offsets in `data`, and per-text word offsets (`bounds`)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def strings(self, word_indices: np.ndarray) -> pa.StringArray:
        """Return the words at the given indices as strings."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return (
            to_binary_array(self.data, offsets)
            .take(2 * word_indices + 1)
            .view(pa.string())
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            masked = blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(masked + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = self.starts[word_indices] + 8 * ranges(
            np.ones_like(extra_blocks), extra_blocks
        )
        hashes[long_words] += group_sums(
            hash_blocks(offsets, self.ends[word_indices] - offsets),
            sizes_to_offsets(extra_blocks),
        )
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` consecutive words within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))


def split_words(
    texts: pa.Array | pa.ChunkedArray, word_bytes: bytes = NON_WHITESPACE
) -> WordSpans:
    """Split each text into words, defined as maximal runs of bytes in `word_bytes`. Nulls yield no words."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_word_byte = in_byte_class(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of `size` words starting at each word. Results are only valid at `WordSpans.window_starts`."""
    window_hashes = hashes.copy()
    for offset in range(1, size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-offset] += hashes[offset:]
    return mix64(window_hashes)
