"""Tests for the corpus pipeline using injected bad records. The credential and low-quality texts are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from stockpot.runtime import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, write_table

QUESTION = "which of these twelve made up words is the one that you are looking for"


def write_corpus(folder, labels, benchmark_items):
    write_table(folder, "labels", "doc_id long, quality int", labels)
    return write_table(
        folder, "benchmark", "item_id long, text string", benchmark_items
    )


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    clean = [generate_text(seed, 150) for seed in range(30)]
    low_quality = [
        generate_text(seed, 150).replace(" ", "$$$ ") for seed in range(30, 40)
    ]
    injected = [
        clean[3],
        clean[4] + " coda",
        f"{generate_text(50, 150)} {QUESTION}",
        f"{generate_text(51, 150)} token=abcd1234efgh",
    ]
    source = write_corpus(
        tmp_path,
        [(doc_id, int(doc_id < 30)) for doc_id in range(5, 38)],
        [(1, QUESTION)],
    )
    docs = documents(clean + low_quality + injected, repeated=True)
    input_columns = docs.columns
    expected = {
        "quality": [None, 0, 40, 41, 42, 43],
        "near_duplicates": [42, 43],
        "decontamination": [43],
        "secrets": [43],
        "packing": [43],
    }
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        if name == "packing":
            assert_rows(
                docs.select("text"),
                [(text,) for text in [*clean, f"{generate_text(51, 150)} [REDACTED]"]],
            )
        docs = materialize(stage(spark, docs, source))
        assert_rows(
            docs.select("doc_id"),
            [(doc_id,) for doc_id in [*range(30), *expected[name]]],
        )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [None, 0, *range(8)]),
        ("near_duplicates", [0, 3, 4, 5, 6, 7]),
        ("decontamination", [0, 1, 2, 4, 5, 6, 7]),
        ("secrets", [None, 0, *range(8)]),
        ("packing", [None, 0, *range(8)]),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, tmp_path, name, kept
):
    source = write_corpus(
        tmp_path,
        [(None, 0), (1, None), (3, 1), (3, 1)],
        [(None, "X"), (1, None), (2, "")],
    )
    docs = documents(EDGE_CASE_TEXTS, repeated=True).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, source))
    if name == "packing":
        assert_rows(
            result.filter(col("start") == 0).select("doc_id"),
            [(doc_id,) for doc_id in kept],
        )
    else:
        # The long run of "a" characters matches the hex secret pattern.
        texts = (
            [*EDGE_CASE_TEXTS[:6], "[REDACTED]", EDGE_CASE_TEXTS[7]]
            if name == "secrets"
            else EDGE_CASE_TEXTS
        )
        assert result.columns == docs.columns
        assert_rows(
            result.select("doc_id", "text"),
            [(doc_id, texts[doc_id or 0]) for doc_id in kept],
        )


def test_empty_corpus_produces_empty_packing_plan(spark, tmp_path):
    write_table(tmp_path, "documents", "doc_id long, text string, n_chars long", [])
    assert_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])), [])
