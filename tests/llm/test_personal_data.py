"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql.functions import col

from stockpot.llm.personal_data import (
    fit_label_model,
    find_personal_data,
    fit_personal_data_model,
)
from stockpot.llm.reports import personal_data_findings
from stockpot.llm.spans import redact
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, write_table


def is_card(value: str) -> bool:
    digits = re.sub(r"\D", "", value)[::-1]
    doubled = "".join(str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits))
    return 14 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


PII_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(re.sub(r"\D", "", value)) <= 15,
    ),
]
FRAGMENTS = [
    "a",
    "@b.c",
    "_",
    "1.2.",
    "0025",
    ".3",
    "256",
    "4111 1111",
    "-",
    " ",
    "+1",
    "(555)",
    "😀",
    "٣",
    "000000",
]


def test_known_formats_match_reference_regexes(spark, tmp_path):
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300))]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rank, match.end(), kind)
            for rank, (kind, pattern, is_valid) in enumerate(PII_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [sum(span[1] == rank for span in spans) for rank in range(4)]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert all(
        any(row[column_index] for row in expected) for column_index in (1, 2, 3, 4)
    )
    source = write_table(
        tmp_path, "documents", "doc_id long, text string", enumerate(texts)
    )
    assert_rows(personal_data_findings(spark, source).drop("spans"), expected)


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.9, 0.85, 0.75, 0.6, 0.65])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracies, priors = fit_label_model(
        np.zeros(len(counts), int), patterns, counts
    )
    assert np.allclose(
        [*estimated_accuracies, priors[0]], [*accuracies, 0.3], atol=0.02
    )


def test_classifier_detects_pii_in_unseen_texts_without_false_positives():
    def build_redaction_cases(seed: int, person: str) -> dict[str, str]:
        phone = f"{212 + seed}-555-{4821 + seed}"
        filler = generate_text(seed, 5)
        return {
            f"Dear {person}, {filler}": f"Dear #, {filler}",
            f"please call {phone} or write to a{seed}@example.org": "please call # or write to #",
            f"she lives at {seed + 1} Maple Street, SSN {301 + seed}-45-6789": "she lives at #, SSN #",
            **{
                text: text
                for text in (
                    "under the Apache License",
                    filler.title(),
                    f"order 9{seed:02}-00-1234",
                )
            },
        }

    people = ["Maria Garcia", "John Smith", "Klaus Weber", "Claire Dubois"]
    train_texts = [
        text
        for seed in range(40)
        for text in build_redaction_cases(seed, people[seed % 4])
    ]
    model = fit_personal_data_model(documents(train_texts + EDGE_CASE_TEXTS))
    held_out = build_redaction_cases(77, "Laura Taylor") | {
        text: text for text in [*EDGE_CASE_TEXTS, "7" * 50_000, "a" * 50_000 + "@"]
    }
    findings = find_personal_data(
        documents(held_out, repeated=True), model, keep=["text", "spans"]
    )
    expected = list(held_out.items())
    assert_rows(
        findings.select("text", redact(col("text"), col("spans"), "#")),
        expected + 2 * expected[:1],
    )


def test_model_fit_on_empty_corpus_finds_only_validated_matches():
    model = fit_personal_data_model(documents([]))
    findings = find_personal_data(documents(["Dear John Smith at 10.0.0.1"]), model)
    assert_rows(findings, [(0, [("ip", 19, 27, 0.5, True)])])
    assert_rows(find_personal_data(documents([]), model), [])
