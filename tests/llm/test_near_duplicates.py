"""Tests for the Chosen Path similarity join against a brute-force all-pairs reference."""

import random
import re

import pytest

from stockpot.llm.near_duplicates import ChosenPaths, cluster_near_duplicates
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows


def brute_force(texts: list[str | None]) -> list[tuple[int, int, int]]:
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) for text in texts
    ]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    adjacency = [
        [i for i, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)]
        for a in shingle_sets
    ]
    cluster_ids = list(range(len(texts)))
    for _ in texts:
        cluster_ids = [
            min(cluster_ids[neighbour] for neighbour in neighbours)
            for neighbours in adjacency
        ]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbours) - 1)
        for doc_id, neighbours in enumerate(adjacency)
    ]


@pytest.mark.parametrize(
    "paths", [ChosenPaths(), ChosenPaths(passes=2, bucket_size=4, tile_sets=12)]
)
def test_clusters_and_link_counts_match_brute_force(paths):
    rng = random.Random(3)
    base_words = generate_text(0, 120).split()
    variants = [
        " ".join(f"typo{n}" if rng.random() < 0.012 else word for word in base_words)
        for n in range(50)
    ]
    unique_words = [f"w{i}" for i in range(200)]
    # Neighbours in this chain share 40 of 50 shingles, exactly the Jaccard similarity threshold.
    chain = [
        " ".join(unique_words[start : start + 49]) for start in (20, 0, 15, 5, 10, 26)
    ]
    texts = [
        *variants,
        *chain,
        *(generate_text(seed, 60) for seed in range(1, 40)),
        *EDGE_CASE_TEXTS,
        "LA la la la la la",
        "X",
    ]
    assert_rows(
        cluster_near_duplicates(documents(texts, repeated=True), paths),
        brute_force(texts),
    )


def test_run_count_increases_with_recall_and_set_count():
    assert 1 < ChosenPaths(recall=0.9).runs() < ChosenPaths().runs() < 40
    assert ChosenPaths().deep_enough_for(0) == ChosenPaths()
    assert ChosenPaths().deep_enough_for(10**10).runs() > ChosenPaths().runs()
    assert ChosenPaths(threshold=1).runs() == 1


def test_handles_empty_corpus():
    assert_rows(cluster_near_duplicates(documents([])), [])
