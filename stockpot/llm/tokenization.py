"""Batch tokenization of texts, using a tokenizer file from the `tokenizers` library.

Texts are split into segments at pre-token boundaries. Each distinct segment is encoded once and cached by its
64-bit hash. This yields the same token ids as encoding each full text, at a fraction of the cost.
"""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stockpot.errors import DefinitionError
from stockpot.llm.arrays import to_binary_array, sizes_to_offsets, get_bytes_and_offsets
from stockpot.llm.words import WordSpans, byte_class, in_byte_class

# Storage type of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")
# New segments are merged into the cache once per chunk, so chunks are larger than elsewhere.
ENCODING_CHUNK_BYTES = 2 << 20

_MAX_REMEMBERED_BYTES = 40 << 20
_ENCODE_BATCH_SIZE = 256
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!#$%&)*,.:;?]")
_PROBE_TEXT = (
    "It's 2024: a  test, of  spaces;\n\n  lines!!! Ünïcödé (and) 漢字 too. Don't stop? "
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise DefinitionError(
            f"pass the path of a tokenizer file, or set TOKENIZER_DIR to the folder of {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that split UTF-8 texts into segments that can be encoded independently.

    Texts are split before a space that follows non-whitespace, and between a letter and punctuation, so each split
    depends only on the two adjacent characters.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    is_split[2:] &= data[:-1] != 0xC2
    is_split[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_split[1:-1] |= in_byte_class(data[:-1], _LETTER) & in_byte_class(
        data[1:], _PUNCTUATION
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


@dataclass(frozen=True)
class EncodedSegments:
    """Encoded text segments: their offsets in `data` (`cuts`), binary token `ids` and per-text offsets (`bounds`)."""

    data: np.ndarray
    cuts: np.ndarray
    ids: pa.BinaryArray
    bounds: np.ndarray

    def by_piece(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each segment's offsets into them."""
        ids, offsets = get_bytes_and_offsets(self.ids)
        return ids.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them."""
        ids, offsets = self.by_piece()
        return ids, offsets[self.bounds]


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded segments. Does not add special tokens.

    Rejects tokenizers whose tokens span the boundaries from `find_split_offsets`.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Sorted segment hashes, each with its row index in `_ids`, which is in insertion order.
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)
        self._ids = pa.array([], pa.binary())
        if not self._respects_cuts():
            raise ValueError("the tokenizer does not split at spaces and punctuation")

    def encode(self, texts: pa.Array) -> EncodedSegments:
        """Split the texts into segments and encode them. Nulls are treated as empty strings."""
        data, text_offsets = get_bytes_and_offsets(texts)
        split_offsets = find_split_offsets(data, text_offsets)
        segments = WordSpans(
            data,
            split_offsets[:-1],
            split_offsets[1:],
            np.searchsorted(split_offsets, text_offsets),
        )
        codes, hashes = pd.factorize(segments.hashes(), sort=True)
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        if (
            self._hashes.nbytes + self._rows.nbytes + self._ids.nbytes
            > _MAX_REMEMBERED_BYTES
        ):
            self._forget_later_half()
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == np.searchsorted(self._hashes, hashes, side="right")
        uncached = segments.strings(unique_indices[is_new]).view(pa.binary())
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._rows = np.insert(
            self._rows, positions[is_new], len(self._ids) + np.arange(len(uncached))
        )
        batches = (
            uncached[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(uncached), _ENCODE_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_pieces, batches)])
        cache_rows = self._rows[positions + sizes_to_offsets(is_new)[:-1]]
        return EncodedSegments(
            data, split_offsets, self._ids.take(cache_rows[codes]), segments.bounds
        )

    def _respects_cuts(self) -> bool:
        """Return whether a probe text, including all added tokens, gets the same ids with and without splitting."""
        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        segmented_ids, _ = self.encode(pa.array([probe])).by_text()
        return (
            segmented_ids.tolist()
            == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since the segments seen first tend to be the most frequent."""
        self._ids = self._ids[: len(self._ids) // 2]
        keep_mask = self._rows < len(self._ids)
        self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]

    def _encode_pieces(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        texts = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(segments)
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), sizes_to_offsets(token_counts)
        )


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer held in a broadcast variable, so executors do not need access to its file."""

    _shared: Broadcast

    def encode(self, texts: pa.Array) -> EncodedSegments:
        """Encode texts inside a task.

        Python workers reuse broadcast values across tasks. The encoder is stored in the broadcast value, so its
        cache is scoped to the lifetime of the job.
        """
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)


def broadcast_tokenizer(spark: SparkSession, path: str) -> BroadcastTokenizer:
    """Read a local tokenizer file and broadcast it. Tasks load and validate the tokenizer lazily, on first use."""
    return BroadcastTokenizer(
        spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
    )
