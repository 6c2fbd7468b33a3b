"""Tests for language identification on held-out documents."""

import pytest

from stockpot.errors import DefinitionError
from stockpot.llm.corpus import read_table
from stockpot.llm.languages import fit_language_model, identify_languages
from stockpot.llm.reports import language_predictions
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, frame

# Syllables for each synthetic language.
SYLLABLES = {"aa": "ka lo mi ren", "bb": "sch ütz ge ber", "cc": "жи ра но ст"}
LABELLED_SCHEMA = "text string, lang string"


def test_accuracy_on_held_out_documents(spark, tables):
    held_out_df = (
        language_predictions(spark, tables)
        .filter("held_out")
        .join(read_table(spark, tables, "documents"), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_reports_language_proportions_and_ignores_single_foreign_word():
    rows = [
        (generate_text(0, 500, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    model = fit_language_model(
        frame(LABELLED_SCHEMA, [*rows, (None, "dd"), ("unlabelled", None)])
    )
    assert model.names == list(SYLLABLES)
    word_counts = [
        {"aa": 140, "cc": 60},
        {"bb": 100, "aa": 60, "cc": 40},
        {"cc": 300, "bb": 1},
    ]
    texts = [
        " ".join(generate_text(1, n, SYLLABLES[lang]) for lang, n in counts.items())
        for counts in word_counts
    ]
    rows = identify_languages(
        documents(texts + EDGE_CASE_TEXTS, repeated=True), model, keep=["text", "score"]
    ).collect()
    assert len(rows) == len(texts + EDGE_CASE_TEXTS) + 2
    rows_by_text = {row.text: row for row in rows}
    proportions = [
        [(lang, round(fraction, 2)) for lang, fraction in rows_by_text[text].languages]
        for text in texts
    ]
    assert proportions == [
        [("aa", 0.7), ("cc", 0.3)],
        [("bb", 0.5), ("aa", 0.3), ("cc", 0.2)],
        [("cc", 1.0)],
    ]
    assert {text for text, row in rows_by_text.items() if row.lang_pred == "und"} == {
        None,
        "",
        " \t\n",
        "...",
    }
    assert rows_by_text["x"].lang_pred == "aa"
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_empty_input_and_rejects_too_many_languages():
    model = fit_language_model(frame(LABELLED_SCHEMA, []))
    assert_rows(identify_languages(documents(["words"]), model), [(0, "und", 0.0, [])])
    assert_rows(identify_languages(documents([]), model), [])
    with pytest.raises(DefinitionError):
        fit_language_model(
            frame(LABELLED_SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1
        )
