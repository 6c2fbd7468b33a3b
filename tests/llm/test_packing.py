"""Tests for sequence packing that reconstruct the inputs from the packed chunks."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockpot.errors import DefinitionError
from stockpot.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    chunk_instructions,
    pack_chunks,
)
from stockpot.llm.reports import PACKING_TOKENIZER, packed_sequences, packing_plan
from stockpot.llm.tokenization import broadcast_tokenizer, get_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, frame

PIECES_SCHEMA = "piece long, length long, loss_tokens long, offset string"


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def test_each_token_is_in_one_chunk_and_sequences_have_no_gaps(encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2047,
        "a " * 2048,
        *(generate_text(seed, 17 * seed) for seed in range(60)),
    ]
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in packing_plan(documents(texts)).collect():
        by_document[chunk.doc_id].append(
            (chunk.start, chunk.length, chunk.ids_crc32, chunk.doc_tokens)
        )
        by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    for doc_id, text in enumerate(texts):
        ids = np.array(encode(text), "<u4")
        parts = {start: ids[start : start + 2048] for start in range(0, len(ids), 2048)}
        expected = [
            (start, len(part), zlib.crc32(part), len(ids))
            for start, part in parts.items()
        ]
        assert sorted(by_document[doc_id]) == expected
    for chunks in by_sequence.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048


def test_sample_corpus_packs_with_minimal_padding(spark, tables):
    fill_rate = (
        packed_sequences(spark, tables)
        .selectExpr("sum(length) / count(DISTINCT sequence_id) / 2048")
        .first()[0]
    )
    assert fill_rate > 0.99


def test_complementary_chunks_share_a_sequence():
    rows = [
        (chunk_id, 50, 45 if chunk_id < 20 else 5, "clash") for chunk_id in range(40)
    ]
    packed = pack_chunks(
        frame(PIECES_SCHEMA, rows),
        ["piece"],
        SequenceLimits(tokens=100, segments=2, loss_tokens=50),
    )
    assert_rows(
        packed.groupBy("sequence_id").sum("length", "loss_tokens").drop("sequence_id"),
        [(100, 50)] * 20,
    )


def test_instructions_round_trip_within_sequence_limits(spark, encode):
    rng = random.Random(9)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    rows = [
        (
            n,
            generate_text(n, rng.choice([1, 8, 70])),
            generate_text(-n, rng.choice([1, 8, 30])),
        )
        for n in range(80)
    ]
    rows += [(80, None, None)]
    tokenizer = broadcast_tokenizer(spark, get_tokenizer_path(PACKING_TOKENIZER))
    chunks = chunk_instructions(
        frame("example_id long, prompt string, response string", rows),
        tokenizer,
        1,
        limits,
    )
    packed = pack_chunks(chunks, ["example_id", "start"], limits, pool_size=50)
    sequences = {}
    for sequence_id, ids, mask, lengths in assemble_sequences(packed, limits).collect():
        assert (
            len(ids) == 4 * len(mask) == 4 * 128
            and len(lengths) <= 4
            and sum(mask) <= 48
        )
        sequences[sequence_id] = list(zip(np.frombuffer(ids, "<u4").tolist(), mask))
    rebuilt = defaultdict(list)
    for chunk in packed.orderBy("start").collect():
        rebuilt[chunk.example_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    for example_id, prompt, response in rows:
        assert rebuilt[example_id] == [(token, 0) for token in encode(prompt)] + [
            (token, 1) for token in encode(response)
        ]


def test_handles_duplicate_null_oversized_and_empty_input():
    packed = pack_chunks(
        frame(PIECES_SCHEMA, [(7, 1, 1, None)] * 9 + [(None,) * 4]),
        ["piece"],
        pool_size=5,
    )
    assert_rows(packed.groupBy("sequence_id").count(), [(0, 5), (5, 5)])
    assert_rows(packing_plan(documents([])), [])
    with pytest.raises(DefinitionError):
        pack_chunks(frame(PIECES_SCHEMA, [(1, 2049, 0, None)]), ["piece"])
