"""Tests for Merkle tree document fingerprints and diffs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from stockpot.llm import fingerprints
from stockpot.llm.fingerprints import (
    find_changed_documents,
    compare_versions,
    fingerprint_documents,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, frame

TEXTS = st.text("ab.! \n😀", max_size=30)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, TEXTS)
def test_characters_outside_diff_spans_match(old_text, new_text):
    root_hash, similarity, removed, added = fingerprints._diff_trees(
        fingerprints._build_merkle_tree(old_text),
        fingerprints._build_merkle_tree(new_text),
    )
    assert (
        root_hash == fingerprints._root_hash(fingerprints._build_merkle_tree(old_text))
    ) == (old_text == new_text)
    assert 0 <= similarity <= 1

    def get_unchanged_chars(text, spans):
        return sorted(
            char
            for i, char in enumerate(text)
            if not any(start <= i < end for start, end in spans)
        )

    assert get_unchanged_chars(old_text, removed) == get_unchanged_chars(
        new_text, added
    )


def test_fingerprints_are_equal_only_for_equal_texts():
    docs_df = documents(
        ["a\nb", "b\na", "a\nb\n", "a\n\nb", *EDGE_CASE_TEXTS], repeated=True
    )
    rows = fingerprint_documents(docs_df, keep=["text"]).collect()
    assert len(rows) == docs_df.count()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_stored_trees_locate_inserted_and_replaced_sentences():
    prefix = generate_text(1, 2000) + "\n"
    suffix = generate_text(2, 2000)
    stored_df = fingerprint_documents(
        documents([prefix + suffix, "Oné. Two. Three.", "same", None], repeated=True)
    )
    current_df = documents(
        [prefix + "New words. " + suffix, "Oné. 2. Three.", "same", "", "unseen"]
    )
    changes_df = find_changed_documents(current_df, stored_df).select(
        "doc_id", "stored.only_in_version", "stored.only_in_text"
    )
    assert_rows(
        changes_df,
        [
            (0, [], [(len(prefix), len(prefix) + 11)]),
            (1, [(5, 10)], [(5, 8)]),
            (4, [], [(0, 6)]),
        ],
    )


def test_similarity_is_fraction_of_matching_characters():
    rows = [
        ("a\nb\n", "a\nc\n", 0.5),
        ("a\na\na\n", "a\n", 0.5),
        ("a\nb\n", "b\na\n", 1.0),
    ]
    rows += [(None, "", 1.0), ("a", None, 0.0)]
    versions_df = frame("text string, draft string, likeness double", rows)
    result_df = compare_versions(versions_df, ["draft"], keep=["likeness"])
    assert_rows(
        result_df.select("likeness", "draft.likeness"),
        [(row[2], row[2]) for row in rows],
    )
    assert_rows(compare_versions(versions_df.limit(0), ["draft"], keep=[]), [])
