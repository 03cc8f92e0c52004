"""Tests for language identification: held-out accuracy and rejection of unrecognised text."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_extra_columns
from tillstream.llm import plans
from tillstream.llm.language import fit_language_model, identify_languages

# One language uses two scripts, and a few training examples are mislabelled.
LABELS = {"aa": "first", "dd": "first", "bb": "second"}
EXAMPLES = [
    (n, prose(n, 5 + 3 * n, lang), LABELS[lang]) for lang in LABELS for n in range(60)
]
EXAMPLES += [(n, prose(n, 200, "bb"), "first") for n in range(100, 105)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, EXAMPLES))


def predict_languages(spark, model, texts):
    return identify_languages(documents(spark, enumerate(texts)), model).collect()


def test_identifies_unseen_texts_across_lengths_and_scripts(spark, model):
    cases = [(lang, length) for lang in LABELS for length in (4, 20, 200, 20_000)]
    rows = predict_languages(
        spark, model, [prose(999, length, lang) for lang, length in cases]
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (LABELS[lang], False) for lang, _ in cases
    ]
    # A single centroid for both scripts would give a cosine similarity of about 0.7.
    assert all(
        row.score > 0.9 for row, (_, length) in zip(rows, cases) if length == 200
    )


def test_unknown_languages_get_known_label_but_are_rejected(spark, model):
    rows = predict_languages(spark, model, [prose(1, 100, "cc"), "中文的句子 " * 20])
    assert all(row.rejected and row.lang_pred in LABELS.values() for row in rows)


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    text = prose(5, 3)
    rows = predict_languages(
        spark, model, [text, "", text, "sch", text, text, None, text]
    )
    assert len({row.score for row in rows if row.text == text}) == 1


def test_training_sample_ignores_row_order_and_duplicates(spark):
    shuffled_df = documents(spark, EXAMPLES[::-1] + EXAMPLES[:1] * 100).repartition(3)
    baseline_model, shuffled_model = (
        fit_language_model(docs, examples_per_language=30)
        for docs in (documents(spark, EXAMPLES), shuffled_df)
    )
    assert (
        np.array_equal(baseline_model.centroids, shuffled_model.centroids)
        and baseline_model.usual == shuffled_model.usual
    )


def test_handles_edge_case_rows(odd_docs):
    docs = with_extra_columns(odd_docs, "score", "_record", "draw", "features")
    rows = identify_languages(docs, fit_language_model(docs)).collect()
    for row, (_, text, label, _) in zip(rows, EDGE_CASE_ROWS, strict=True):
        if any(char.isalpha() for char in text or ""):
            assert row.lang_pred == label and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        assert row.draw == row["_record"] == "mine"


def test_empty_model_predicts_undetermined_for_all_texts(no_docs, odd_docs):
    empty_model = fit_language_model(no_docs)
    assert identify_languages(no_docs, empty_model).collect() == []
    for row in identify_languages(odd_docs, empty_model).collect():
        assert row.lang_pred == "und" and row.rejected != any(
            map(str.isalpha, row.text or "")
        )


def test_corpus_held_out_accuracy_meets_threshold(spark, corpus_dir, corpus):
    labels = {doc["doc_id"]: doc["lang"] for doc in corpus}
    rows = plans.predicted_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )
    assert np.mean([row.rejected for row in rows]) < 0.03
