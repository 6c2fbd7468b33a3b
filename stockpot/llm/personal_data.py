"""Detect personal data (PII) using weak supervision, with no hand-labelled spans.

Regex, gazetteer and context labelers vote on every candidate in the corpus. Expectation-maximisation estimates each
labeler's accuracy from their agreement (Dawid and Skene, 1979), which turns the votes into soft labels. A logistic
regression classifier is trained on those labels, using the votes and each span's shape and context as features.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline, lit, pmod, xxhash64

from stockpot.llm.arrays import sizes_to_group_ids
from stockpot.llm.batches import map_texts
from stockpot.llm.labelers import KINDS, LABELERS, Candidate, find_candidates
from stockpot.operators.joins import with_group_aggregates
from stockpot.runtime import materialize, release

_NUM_FEATURES = 1 << 16
_EXAMPLES_PER_PATTERN = 200
# Prior on a labeler's accuracy, and its strength as a pseudo-count of votes.
_EXPECTED_ACCURACY, _BELIEF_VOTES = 0.8, 10
# Labelers are assumed to be better than chance. Accuracies and class priors are clipped to stay away from 0 and 1.
_ACCURACY_RANGE = (0.55, 0.95)
_SHARE_RANGE = (0.05, 0.95)
_ITERATIONS = 300
_WEIGHT_DECAY = 0.1

_SHAPE_RULES = [
    (regex.compile(r"\p{Lu}+"), "A"),
    (regex.compile(r"\p{Ll}+"), "a"),
    (regex.compile(r"\d"), "0"),
]


@dataclass(frozen=True)
class PersonalDataModel:
    """The estimated accuracy of each labeler and the classifier weight for each hashed feature."""

    accuracies: Mapping[str, float]
    weights: np.ndarray


def fit_personal_data_model(
    documents: DataFrame, max_examples: int = 20_000
) -> PersonalDataModel:
    """Fit a model on the candidates found in the `text` column. If there are none, the model accepts nothing.

    Spark counts vote patterns over the whole corpus; their cardinality is bounded by the labelers, not by the data
    size. The classifier is fitted on a sample of at most `max_examples` distinct candidates, stratified by pattern.
    """

    def featurize(texts: pa.Array) -> list:
        return [
            [
                list(map(_featurize_candidate, candidates))
                for candidates in find_candidates(texts)
            ]
        ]

    schema = "candidates array<struct<kind: int, votes: array<tinyint>, features: array<int>>>"
    candidates = materialize(
        map_texts(documents, featurize, schema, keep=()).select(inline("candidates"))
    )
    pattern_counts = sorted(candidates.groupBy("kind", "votes").count().collect())
    distinct_candidates = with_group_aggregates(
        candidates.distinct(), ["kind", "votes"], peers=count("*")
    )
    sample_rank = col("peers") * (pmod(xxhash64("features"), lit(1 << 52)) / (1 << 52))
    examples = (
        distinct_candidates.filter(sample_rank < _EXAMPLES_PER_PATTERN)
        .orderBy(sample_rank)
        .limit(max_examples)
        .collect()
    )
    release(candidates)

    def to_arrays(rows: Sequence) -> tuple[np.ndarray, np.ndarray]:
        votes = np.array([row["votes"] for row in rows]).reshape(-1, len(LABELERS))
        return np.array([row["kind"] for row in rows], int), votes

    accuracies, priors = fit_label_model(
        *to_arrays(pattern_counts), np.array([row["count"] for row in pattern_counts])
    )
    soft_labels = _posterior(*to_arrays(examples), accuracies, priors)
    weights = _fit_classifier([row["features"] for row in examples], soft_labels)
    return PersonalDataModel(dict(zip(LABELERS, accuracies.tolist())), weights)


def find_personal_data(
    documents: DataFrame,
    model: PersonalDataModel,
    min_score: float = 0.7,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the personal data in each text as `spans`, sorted by start and then in `labelers.KINDS` order.

    A span has a `kind`, a `start` and `end` in code points, the classifier's `score`, and `is_proven`, which flags an
    e-mail address, IP address, card number or international phone number that passes validation. Validated spans are
    always returned and may overlap. Other candidates scoring at least `min_score` are added in descending score order,
    unless they overlap an accepted span. Null or empty texts have no spans. The result can be passed to
    `spans.redact`. No shuffle is required.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)

    def detect_spans(texts: pa.Array) -> list:
        return [
            [
                _select_accepted_spans(candidates, broadcast_weights.value, min_score)
                for candidates in find_candidates(texts)
            ]
        ]

    schema = "spans array<struct<kind: string, start: int, end: int, score: double, is_proven: boolean>>"
    return map_texts(documents, detect_spans, schema, keep)


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each kind's prior (fraction of true candidates) from vote pattern counts."""
    accuracies = np.full(votes.shape[1], _EXPECTED_ACCURACY)
    priors = np.full(len(KINDS), 0.5)
    for _ in range(_ITERATIONS):
        expected_positives = counts * _posterior(kinds, votes, accuracies, priors)
        correct_votes = (
            expected_positives @ (votes > 0)
            + (counts - expected_positives) @ (votes < 0)
            + _EXPECTED_ACCURACY * _BELIEF_VOTES
        )
        accuracies = np.clip(
            correct_votes / (counts @ (votes != 0) + _BELIEF_VOTES), *_ACCURACY_RANGE
        )
        positive_rates = (np.bincount(kinds, expected_positives, len(KINDS)) + 1) / (
            np.bincount(kinds, counts, len(KINDS)) + 2
        )
        priors = np.clip(positive_rates, *_SHARE_RANGE)
    return accuracies, priors


def _posterior(
    kinds: np.ndarray, votes: np.ndarray, accuracies: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    return _sigmoid(
        np.log(priors / (1 - priors))[kinds]
        + votes @ np.log(accuracies / (1 - accuracies))
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_classifier(examples: list[list[int]], soft_labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on sparse features with AdaGrad and return its weights."""
    active_features, feature_idx = np.unique(
        np.array([index for row in examples for index in row], int), return_inverse=True
    )
    example_idx = sizes_to_group_ids(np.array(list(map(len, examples)), int))
    active_weights = np.zeros(len(active_features))
    squared_gradient_sum = np.full(len(active_features), 0.1)
    for _ in range(_ITERATIONS):
        errors = (
            _sigmoid(
                np.bincount(example_idx, active_weights[feature_idx], len(examples))
            )
            - soft_labels
        )
        gradient = (
            np.bincount(feature_idx, errors[example_idx], len(active_features))
            + _WEIGHT_DECAY * active_weights
        )
        squared_gradient_sum += gradient**2
        active_weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)
    weights = np.zeros(_NUM_FEATURES)
    weights[active_features] = active_weights
    return weights


def _featurize_candidate(candidate: Candidate) -> tuple[int, list[int], list[int]]:
    """Return a candidate's kind index, labeler votes and hashed features."""
    votes = [labeler(candidate) for labeler in LABELERS.values()]
    shape = candidate.value
    for pattern, replacement in _SHAPE_RULES:
        shape = pattern.sub(replacement, shape)
    span_features = [
        "",
        f"shape {shape}",
        *(f"word {word}" for word in sorted(set(candidate.words)) if word.isalpha()),
        *(f"before {word}" for word in candidate.before),
        *(f"after {word}" for word in candidate.after),
    ]
    features = [f"{candidate.kind} {feature}" for feature in span_features]
    features += [f"{name} {vote}" for name, vote in zip(LABELERS, votes) if vote]
    return (
        KINDS.index(candidate.kind),
        votes,
        [crc32(feature.encode()) % _NUM_FEATURES for feature in features],
    )


def _select_accepted_spans(
    candidates: list[Candidate], weights: np.ndarray, min_score: float
) -> list[tuple]:
    scored = [
        (candidate, float(_sigmoid(weights[_featurize_candidate(candidate)[2]].sum())))
        for candidate in candidates
    ]
    is_covered = bytearray(max((candidate.end for candidate in candidates), default=0))
    spans = []
    for span, score in sorted(
        scored, key=lambda pair: (not pair[0].is_proven, -pair[1])
    ):
        if span.is_proven or (
            score >= min_score and not any(is_covered[span.start : span.end])
        ):
            is_covered[span.start : span.end] = b"\x01" * (span.end - span.start)
            spans.append((span.kind, span.start, span.end, score, span.is_proven))
    return sorted(spans, key=lambda row: (row[1], KINDS.index(row[0])))
