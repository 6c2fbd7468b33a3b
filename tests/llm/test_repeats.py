"""Tests for passage deduplication against a brute-force reference implementation."""

import random
import re

import pytest

from stockpot.llm.repeats import remove_repeats
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows


def find_duplicate_offsets(
    tokenized_docs: list[list[str]], window_size: int
) -> list[list[int]]:
    seen, offsets = set(), []
    for words in tokenized_docs:
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        offsets.append(
            [start for start, window in enumerate(windows) if window in seen]
        )
        seen.update(windows)
    return offsets


@pytest.mark.parametrize(("window", "bucket_windows"), [(13, 200), (4, 1 << 20)])
def test_removes_passages_duplicated_from_earlier_documents(window, bucket_windows):
    rng = random.Random(window)
    passage = " ".join(f"w{i}" for i in range(30))
    noise = [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(60)]
    texts = ["echo " * 40, *EDGE_CASE_TEXTS, "la\t" * 14, passage.upper()]
    texts += [
        f"{text}\n{passage}" if i % 3 == 0 else text for i, text in enumerate(noise)
    ]
    texts += texts[-9:]
    tokenized_docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    offsets_by_size = {
        window << step: find_duplicate_offsets(tokenized_docs, window << step)
        for step in range(5)
    }
    expected = []
    for doc_id, words in enumerate(tokenized_docs):
        removed_indices = {
            start + offset
            for start in offsets_by_size[window][doc_id]
            for offset in range(window)
        }
        longest_match = max(
            (size for size, starts in offsets_by_size.items() if starts[doc_id]),
            default=0,
        )
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected.append(
            (doc_id, longest_match, len(words), len(removed_indices), deduplicated_text)
        )
    result = remove_repeats(
        documents(texts, repeated=True), window, bucket_windows=bucket_windows
    )
    assert_rows(result.drop("passages"), expected)


def test_handles_no_duplicates_and_empty_input():
    assert_rows(
        remove_repeats(documents([" one  two ", None])),
        [(0, [], 0, 2, 0, "one two"), (1, [], 0, 0, 0, "")],
    )
    assert_rows(remove_repeats(documents([])), [])
