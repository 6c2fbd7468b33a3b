"""Pack training examples into sequences under several limits at once, using vector bin packing.

Each example consumes tokens, one segment, and loss tokens. A sequence is filled greedily by picking the example
whose demand vector has the largest dot product with the remaining capacity (Panigrahy et al., "Heuristics for
Vector Bin Packing", 2011). This pairs long prompts with long responses, so no single limit ends a sequence early.

Documents or conversations are chunked, then packed, then assembled. The intermediate rows have a `length`,
`loss_tokens`, and the binary columns `ids` (little-endian, 32 bits each) and `loss_mask` (one byte per token).
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    repeat,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockpot.errors import DefinitionError
from stockpot.functions.columns import columns, alias_columns
from stockpot.llm.arrays import to_binary_array, sizes_to_group_ids, ranges
from stockpot.llm.batches import iter_chunks, map_batches, map_texts
from stockpot.llm.corpus import text_or_empty
from stockpot.llm.tokenization import (
    ENCODING_CHUNK_BYTES,
    TOKEN_ID_DTYPE,
    BroadcastTokenizer,
)
from stockpot.operators.ordering import SortKey, number_rows
from stockpot.runtime import materialize_with_metrics, release


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise DefinitionError("every limit of a sequence must be at least 1")


def chunk_documents(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it only if it exceeds a limit. All tokens count towards the loss.

    Returns one row per chunk, with `doc_id`, `start` (its token offset in the document) and `doc_tokens`. A null or
    empty text yields just `eos_id`. Rows are not deduplicated, so duplicates are repeated in the training data.
    """
    max_length = min(limits.tokens, limits.loss_tokens)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, doc_offsets = _encode_with_eos(batch["text"], tokenizer, eos_id)
            doc_lengths = np.diff(doc_offsets)
            chunk_counts = -(-doc_lengths // max_length)
            doc_idx = sizes_to_group_ids(chunk_counts)
            starts = max_length * ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(doc_offsets[doc_idx] + starts, len(ids))
            values = [
                batch["doc_id"].take(doc_idx),
                starts,
                np.diff(chunk_offsets),
                doc_lengths[doc_idx],
                to_binary_array(ids, chunk_offsets),
            ]
            yield pa.record_batch(
                values, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    chunks = map_batches(
        texts,
        encode_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    return chunks.withColumns(
        {
            "loss_tokens": col("length"),
            "loss_mask": _build_loss_mask(lit(True), col("length")),
        }
    )


def chunk_instructions(
    examples: DataFrame,
    tokenizer: BroadcastTokenizer,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize rows of `example_id`, `prompt` and `response`, appending `eos_id` to both prompt and response.

    Returns one row per chunk, with `example_id` and `start`. An example is split only if it exceeds a limit by itself.
    Only response tokens count towards the loss. Null texts are treated as empty, and rows are not deduplicated.
    """

    def encode(prompts: pa.Array, responses: pa.Array) -> list[pa.Array]:
        return [
            to_binary_array(*_encode_with_eos(texts, tokenizer, eos_id))
            for texts in (prompts, responses)
        ]

    text_pairs = examples.select(
        "example_id",
        *alias_columns(
            {"text": text_or_empty("prompt"), "reply": text_or_empty("response")}
        ),
    )
    schema = "prompt binary, response binary"
    encoded = map_texts(
        text_pairs, encode, schema, ["example_id"], ["reply"], ENCODING_CHUNK_BYTES
    )
    prompt_length, response_length = (
        (F.length(name) / TOKEN_ID_DTYPE.itemsize).cast("long")
        for name in ("prompt", "response")
    )
    stride = when(
        response_length > limits.loss_tokens, min(limits.tokens, limits.loss_tokens)
    ).otherwise(limits.tokens)
    chunks = encoded.withColumn(
        "start", explode(sequence(lit(0), prompt_length + response_length - 1, stride))
    )
    start = col("start")
    length = least(stride, prompt_length + response_length - start)
    loss_tokens = greatest(least(start + length - prompt_length, length), lit(0))
    ids = substring(
        concat("prompt", "response"),
        TOKEN_ID_DTYPE.itemsize * start + 1,
        TOKEN_ID_DTYPE.itemsize * length,
    )
    return chunks.select(
        "example_id",
        "start",
        length.alias("length"),
        ids.alias("ids"),
        loss_tokens.alias("loss_tokens"),
        concat(
            _build_loss_mask(lit(False), length - loss_tokens),
            _build_loss_mask(lit(True), loss_tokens),
        ).alias("loss_mask"),
    )


def pack_chunks(
    chunks: DataFrame,
    keys: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 8192,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, leaving no gaps and exceeding no limit.

    Rows are ordered by a hash of `keys` and partitioned into pools of `pool_size`, each packed by one task. Pools are
    therefore evenly mixed and bounded in size regardless of key skew, and the result is deterministic for unique keys.
    Sequence ids are unique but not consecutive.

    All rows and columns are preserved, except that existing `sequence_id` and `offset` columns are replaced. A null
    `length` or `loss_tokens` is treated as 0. Raises `DefinitionError` if a chunk cannot fit in any sequence.
    """
    passthrough_cols = columns(
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    )
    demands = {
        name: coalesce(col(name).cast("long"), lit(0))
        for name in ("length", "loss_tokens")
    }
    prepared = chunks.select(
        struct(*passthrough_cols).alias("piece"),
        xxhash64(*columns(keys)).alias("draw"),
        *(demand.alias(name) for name, demand in demands.items()),
    )
    fits = col("length").between(0, limits.tokens) & col("loss_tokens").between(
        0, limits.loss_tokens
    )
    materialized, metrics = materialize_with_metrics(prepared, misfits=count_if(~fits))
    if metrics["misfits"]:
        raise DefinitionError(
            f"{metrics['misfits']} pieces fit no sequence of {limits}"
        )
    numbered = number_rows(materialized, [SortKey("draw")], "place", start=0).rows
    release(materialized)
    capacity = np.array(astuple(limits))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("place")
        lengths = pool["length"].to_numpy()
        loss_tokens = pool["loss_tokens"].to_numpy()
        sequence_ids, offsets = _bin_pack(
            np.stack([lengths, np.ones_like(lengths), loss_tokens]), capacity
        )
        return pa.table(
            {
                "piece": pool["piece"],
                "sequence_id": pool["place"][0].as_py() + sequence_ids,
                "offset": offsets,
            }
        )

    schema = StructType(
        [numbered.schema["piece"], *StructType.fromDDL("sequence_id long, offset long")]
    )
    pools = numbered.withColumn(
        "pool", col("place") - col("place") % pool_size
    ).groupBy("pool")
    return pools.applyInArrow(pack_pool, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`: `ids` and `loss_mask` padded to the token limit, and `segment_lengths`."""
    segments = sort_array(collect_list(struct("offset", "length", "ids", "loss_mask")))

    def concat_and_pad(name: str, pad_bytes: bytes) -> Column:
        concatenated = aggregate(
            col("parts")[name], lit(b""), lambda acc, segment: concat(acc, segment)
        )
        return rpad(concatenated, limits.tokens * len(pad_bytes), lit(pad_bytes)).alias(
            name
        )

    return (
        packed_chunks.groupBy("sequence_id")
        .agg(segments.alias("parts"))
        .select(
            "sequence_id",
            concat_and_pad("ids", np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
            concat_and_pad("loss_mask", b"\x00"),
            col("parts")["length"].alias("segment_lengths"),
        )
    )


def _encode_with_eos(
    texts: pa.Array, tokenizer: BroadcastTokenizer, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = tokenizer.encode(texts).by_text()
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


def _build_loss_mask(include_in_loss: Column, num_tokens: Column) -> Column:
    return repeat(char(include_in_loss.cast("int")), num_tokens.cast("int")).cast(
        "binary"
    )


def _bin_pack(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and offset. `demands` has shape (limits, chunks), with tokens in row 0."""
    unique_demands, group_ids, remaining_counts = np.unique(
        demands, axis=1, return_inverse=True, return_counts=True
    )
    chunks_by_group = np.argsort(group_ids.ravel(), kind="stable")
    group_ends = np.cumsum(remaining_counts)
    # Normalize demand and free capacity by each limit, and weight each limit by its mean normalized demand.
    weighted_demands = (
        unique_demands * (demands.mean(axis=1) / capacity.astype(float) ** 3)[:, None]
    )
    sequence_ids, offsets = np.empty((2, demands.shape[1]), np.int64)
    sequence_id, free_capacity = 0, capacity
    for _ in range(demands.shape[1]):
        fits = (
            (remaining_counts > 0)
            & (unique_demands[0] <= free_capacity[0])
            & (unique_demands[1] <= free_capacity[1])
            & (unique_demands[2] <= free_capacity[2])
        )
        if not fits.any():
            sequence_id = sequence_id + 1
            free_capacity = capacity
            fits = remaining_counts > 0
        best_group = np.where(fits, free_capacity @ weighted_demands, -1).argmax()
        chunk_idx = chunks_by_group[
            group_ends[best_group] - remaining_counts[best_group]
        ]
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            sequence_id,
            capacity[0] - free_capacity[0],
        )
        remaining_counts[best_group] -= 1
        free_capacity = free_capacity - unique_demands[:, best_group]
    return sequence_ids, offsets
