"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest

from stockpot.llm.reports import secret_findings
from stockpot.llm.secret_scan import (
    fit_randomness_model,
    generate_training_samples,
    redact_secrets,
    scan_secrets,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, get_executed_plan, frame, write_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Each entry is (kind, pattern, capture group to length-check, minimum length).
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    "token",
    "API_Key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀",
    "AKIA",
    "Q7Z2M4",
    "0123abcd" * 2,
    "e",
    "-",
]


@pytest.fixture(scope="module")
def model():
    return fit_randomness_model(
        generate_training_samples(
            documents(generate_text(seed, 100) for seed in range(20))
        )
    )


def test_known_formats_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=abcdefgh é " * 3000,
        *("".join(rng.choices(FRAGMENTS, k=80)) for _ in range(200)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rank, match.end(), kind)
            for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert all(any(row[column_index] for row in expected) for column_index in (1, 2, 3))
    source = write_table(
        tmp_path, "documents", "doc_id long, text string", enumerate(texts)
    )
    assert_rows(secret_findings(spark, source).drop("spans"), expected)


def test_distinguishes_unseen_random_tokens_from_identifiers(model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(40)
    ]
    identifiers = """getCustomerAccountById MAXIMUM_RETRY_ATTEMPTS internationalization shopping_cart_total_price
        /usr/local/share/fonts AbstractSingletonProxyFactoryBean release-candidate-2024 4111111111111111""".split()
    findings = dict(
        scan_secrets(
            documents(f"see {token} here" for token in keys + identifiers),
            model,
            keep=["text"],
        ).collect()
    )
    assert sum(
        findings[f"see {key} here"] == [("random", 4, 36)] for key in keys
    ) >= 0.95 * len(keys)
    assert [name for name in identifiers if findings[f"see {name} here"]] == []


def test_redaction_merges_overlapping_secrets_without_python_udfs_or_shuffles(model):
    cases = {
        f"😀 token = \"{'9f' * 20}\", then AKIA{'Q7' * 8}": '😀 [REDACTED]", then [REDACTED]',
        "passwd:hunter2hunter2 x8Kq2ZpW7vLm4RtY9bNc3HsD.": "[REDACTED] [REDACTED].",
        "token = short": "token = short",
        "": "",
        None: None,
    }
    docs = documents(cases, repeated=True)
    redacted = redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    expected = list(enumerate(cases.values()))
    assert_rows(
        redacted.select("doc_id", "text"),
        [*expected, expected[0], (None, expected[0][1])],
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(redacted))


def test_handles_no_valid_samples_and_empty_input():
    model = fit_randomness_model(
        frame(
            "sample string, is_random boolean",
            [(None, True), ("abc", None), ("", False)],
        )
    )
    assert not any(map(any, model.log_ratios))
    assert_rows(scan_secrets(documents([]), model), [])
