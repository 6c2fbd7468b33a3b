"""Tests for the array helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpot.llm.components import connected_components, local_components
from stockpot.llm.corpus import deduplicate_by_id
from stockpot.llm.words import split_words
from tests.support import assert_rows, frame


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\x00é😀", max_size=40)))
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \n]+", text or "") for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(all_words))).to_pylist() == all_words
    assert (
        len(set(words.hashes()))
        == len(set(all_words))
        == len(set(zip(all_words, words.hashes())))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_components_match_transitive_closure(edges):
    adjacency = np.zeros((20, 20), bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True
    closure = np.linalg.matrix_power(adjacency | np.eye(20, dtype=bool), 20)
    assert local_components(adjacency).tolist() == closure.argmax(axis=1).tolist()


def test_connected_components_follow_chains_and_ignore_self_loops_and_nulls():
    chain = [7, 3, 9, 1, 8, 2, 6]
    edges = frame(
        "one long, other long",
        [*zip(chain, chain[1:]), (21, 20), (20, 21), (30, 30), (40, None)],
    )
    assert_rows(
        connected_components(edges),
        [*((node, 1) for node in chain), (20, 20), (21, 20)],
    )


def test_deduplicate_by_id_keeps_row_with_max_text():
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (2, None, "n"),
        (2, None, "n"),
        (None, "c", "m"),
    ]
    assert_rows(
        deduplicate_by_id(frame("doc_id long, text string, chosen string", rows)),
        [rows[1], rows[3]],
    )


def test_deduplicate_by_id_breaks_ties_independently_of_input_order():
    rows = [("web", 1, "a"), ("book", 1, "a"), (None, 1, "a"), ("web", 2, "b")]
    schema = "source string, doc_id long, text string"
    deduplicated = deduplicate_by_id(frame(schema, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [1, 2]
    assert_rows(deduplicate_by_id(frame(schema, reversed(rows))), deduplicated)
