"""Tests for the quality classifier on held-out documents."""

import numpy as np
import pyarrow as pa

from stockpot.llm import quality
from stockpot.llm.corpus import read_table
from stockpot.llm.quality import fit_quality_model, score_quality
from stockpot.llm.reports import quality_scores
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, frame

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_match_labels(spark, tables):
    labels = read_table(spark, tables, "labels")
    predictions = (
        quality_scores(spark, tables)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.quality == label]
            )
            >= 0.9
        )


def test_scores_match_exact_weighted_knn():
    # Every third text is deliberately corrupted.
    texts = [
        (
            generate_text(seed, 30 + seed)
            if seed % 3
            else generate_text(seed, 30 + seed).upper()
        )
        for seed in range(60)
    ]
    labels = frame(
        LABELS_SCHEMA, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(50)]
    )
    model = fit_quality_model(documents(texts), labels, max_examples=40)
    assert len(model.labels) == 40
    scores = dict(score_quality(documents(texts), model, neighbours=20).collect())
    for doc_id, embedding in enumerate(
        quality._term_weights(pa.array(texts)) @ model.projection
    ):
        nearest = sorted(
            zip(model.vectors @ embedding / np.linalg.norm(embedding), model.labels)
        )[-20:]
        weights = [max(cosine, 0) ** 8 for cosine, _ in nearest]
        assert (
            abs(
                scores[doc_id]
                - np.average([label for _, label in nearest], weights=weights)
            )
            < 1e-4
        )
        assert (scores[doc_id] > 0.5) == (doc_id % 3 > 0)


def test_includes_all_tied_neighbours_and_ignores_invalid_labels():
    labels = frame(
        LABELS_SCHEMA,
        [(0, 1), (0, 1), (1, 0), (2, 0), (3, 0), (4, None), (None, 1), (99, 1)],
    )
    docs = documents(["the same words"] * 5 + EDGE_CASE_TEXTS, repeated=True)
    scores = score_quality(
        docs, fit_quality_model(docs, labels), neighbours=1, keep=["text", "score"]
    ).collect()
    assert len(scores) == docs.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert {round(score, 6) for text, score in scores if text == "the same words"} == {
        0.25
    }


def test_handles_empty_labels_and_documents():
    model = fit_quality_model(documents([]), frame(LABELS_SCHEMA, []))
    assert_rows(score_quality(documents(["a", None]), model), [(0, 0.5), (1, 0.5)])
    assert_rows(score_quality(documents([]), model), [])
