"""Tests for cached encoding and incremental token counts against full-text tokenization."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from stockpot.llm import tokenization
from stockpot.llm.token_counts import apply_edits, index_tokens
from stockpot.llm.tokenization import (
    CachingEncoder,
    broadcast_tokenizer,
    get_tokenizer_path,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, frame

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDITS_SCHEMA = "doc_id long, edit_no long, start long, deleted long, inserted string"
# Non-ASCII whitespace, a separator that only some libraries treat as whitespace, and a combining accent.
INVISIBLE_CHARS = [chr(code) for code in (0x85, 0xA0, 0x2003, 0x3000, 0x1C, 0x301)]
FRAGMENTS = [
    *"   \n\t.,!'s1éΣİ東😀",
    *INVISIBLE_CHARS,
    "the",
    "Word",
    "'ll",
    "<|endoftext|>",
]


def generate_random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_caching_encoder_matches_reference_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_BYTES", 200_000)
    rng = random.Random(7)
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    for batch_size in (0, *[300] * 10):
        texts = [generate_random_text(rng, 60) for _ in range(batch_size)]
        ids, offsets = encoder.encode(pa.array(texts, pa.string())).by_text()
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_rejects_tokenizer_without_word_splitting():
    with pytest.raises(ValueError, match="does not split"):
        CachingEncoder(Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).to_str())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_stay_exact_across_two_edit_batches(spark, name):
    rng = random.Random(8)
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer = broadcast_tokenizer(spark, get_tokenizer_path(name))
    texts = [*(generate_random_text(rng, 120) for _ in range(150)), *EDGE_CASE_TEXTS]
    index = index_tokens(documents(texts, repeated=True), tokenizer, segment_bytes=8)
    for _ in range(2):
        before = texts = [text or "" for text in texts]
        texts, edits = list(texts), []
        for edit_no in range(600):
            doc_id = rng.randrange(len(texts)) if edit_no % 3 else 0
            start = rng.randint(0, len(texts[doc_id]))
            deleted = rng.choice([0, 0, 1, 2, 40])
            edits.append(
                (
                    doc_id,
                    edit_no,
                    start,
                    deleted,
                    generate_random_text(rng, rng.choice([1, 3, 40])),
                )
            )
            texts[doc_id] = (
                texts[doc_id][:start] + edits[-1][-1] + texts[doc_id][start + deleted :]
            )
        index = apply_edits(
            index,
            frame(EDITS_SCHEMA, rng.sample(edits, len(edits))),
            tokenizer,
            segment_bytes=8,
        )
    counts = [
        [len(reference.encode(text, add_special_tokens=False)) for text in version]
        for version in (before, texts)
    ]
    assert_rows(
        index.select("doc_id", "text", "n_tokens_before", "n_tokens"),
        zip(range(len(texts)), texts, *counts),
    )


def test_handles_edge_case_edits_and_reencodes_incrementally(spark):
    tokenizer = broadcast_tokenizer(spark, get_tokenizer_path(TOKENIZER_FILES[0]))
    index = index_tokens(
        documents(["abc", "untouched", generate_text(1, 20_000)]), tokenizer
    )
    edits = [
        (0, None, -5, None, "<"),
        (0, 1, 99, 9, ">"),
        (0, 1, 99, 9, ">"),
        (0, 1, 1, 1, None),
        (0, 2, None, 1, "?"),
    ]
    edits += [(2, 0, 50_000, 3, "new"), (9, 0, 0, 0, "lost"), (None, 0, 0, 0, "lost")]
    edge_case, unedited, long_doc = sorted(
        apply_edits(index, frame(EDITS_SCHEMA, edits), tokenizer).collect()
    )
    assert (
        edge_case.text,
        edge_case.n_edits,
        unedited.n_edits,
        unedited.n_chars_encoded,
    ) == ("<bc>", 3, 0, 0)
    assert 0 < long_doc.n_chars_encoded < 600
    assert_rows(
        apply_edits(
            index_tokens(documents([]), tokenizer), frame(EDITS_SCHEMA, []), tokenizer
        ),
        [],
    )
