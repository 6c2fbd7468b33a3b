"""Tests for the Bloom filter against exact set membership."""

import numpy as np
import pyarrow as pa
import pytest

from stockpot.llm.sieve import build_bloom_filter, might_contain
from tests.llm.samples import documents


def build_test_sieve(keys: range, expected_keys: int) -> np.ndarray:
    texts = documents(map(str, keys)).select("text")
    return build_bloom_filter(
        texts, lambda batch: batch["text"].cast(pa.uint64()).to_numpy(), expected_keys
    )


@pytest.mark.parametrize("members", [range(0, 30_000, 7), range(0)])
def test_filter_within_capacity_matches_only_members(members):
    matches = might_contain(
        build_test_sieve(members, len(members)), np.arange(30_000, dtype=np.uint64)
    )
    assert np.flatnonzero(matches).tolist() == list(members)


def test_filter_over_capacity_has_no_false_negatives():
    assert might_contain(
        build_test_sieve(range(2000), 100), np.arange(2000, dtype=np.uint64)
    ).all()
