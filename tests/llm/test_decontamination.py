"""Tests for benchmark contamination detection against a brute-force sliding-window reference."""

import math
import random
import re

import pytest

from stockpot.llm.batches import CHUNK_BYTES
from stockpot.llm.decontamination import find_contamination
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, frame

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None, items: list[tuple], containment: float) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        window_size, ngram_size = min(len(item_words), 10), min(len(item_words), 3)
        windows = [
            item_words[start : start + window_size]
            for start in range(len(item_words) - window_size + 1)
        ]
        for window in windows if set(item_words) & set(words) else []:
            for start in range(len(words) - window_size + 1):
                span = words[start : start + window_size]
                matches = [
                    window[i : i + ngram_size] == span[i : i + ngram_size]
                    for i in range(window_size - ngram_size + 1)
                ]
                if sum(matches) >= math.ceil(containment * len(matches)):
                    matched_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("containment", "block_bytes"),
    [(1.0, 1 << 20), (1.0, 200), (0.6, 1 << 20), (0.6, 200)],
)
def test_contamination_matches_brute_force(containment, block_bytes):
    rng = random.Random(4)

    def make_text(word_count: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(word_count)
        )

    items = [(item_id, make_text(rng.randint(8, 14))) for item_id in (9, 10, 100, 100)]
    items += [
        (1, "X!"),
        (2, "naïve café 東京"),
        (2, "É É"),
        (None, "b b b b b"),
        (3, None),
        (4, "?"),
        (5, "la " * 11),
    ]
    texts = [
        *(make_text(rng.randint(0, 80)) for _ in range(60)),
        "é é",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = frame(ITEMS_SCHEMA, items + items[:1])
    result_df = find_contamination(
        documents(texts, repeated=True), benchmark_df, 10, containment, block_bytes
    )
    assert_rows(
        result_df,
        [
            (doc_id, *brute_force(text, items, containment))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_multiple_blocks_with_no_matching_documents():
    benchmark_df = frame(ITEMS_SCHEMA, [(1, "one two three four"), (2, "five six")])
    result_df = find_contamination(
        documents(["one two three five", None]), benchmark_df, block_bytes=20
    )
    assert_rows(result_df, [(0, 4, [], []), (1, 0, [], [])])


def test_multiple_blocks_with_match_after_first_chunk():
    benchmark_df = frame(ITEMS_SCHEMA, [(1, "one two three four"), (2, "five six")])
    docs_df = documents(["a" * CHUNK_BYTES, "four five six", "six"]).coalesce(1)
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=20)
    assert_rows(result_df, [(0, 1, [], []), (1, 3, [1, 2], ["2"]), (2, 1, [], [])])


def test_handles_empty_benchmark_or_corpus():
    assert_rows(
        find_contamination(documents(["a b"]), frame(ITEMS_SCHEMA, [])),
        [(0, 2, [], [])],
    )
    assert_rows(
        find_contamination(documents([]), frame(ITEMS_SCHEMA, [(1, "a b")])), []
    )
