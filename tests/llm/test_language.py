"""Tests for language identification. The languages defined here are synthetic."""

import os

import numpy as np
import pytest

from roadzones.llm.language import LanguageModel
from roadzones.llm.queries import document_languages
from roadzones.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
    write_corpus,
)

SYLLABLES = {
    "kk": "ka lo mi ne ru ta",
    "ss": "schwa ung ei ber keit zu",
    "цц": "да ни про ско ло ви",
}


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [
        tuple(prediction)
        for _, prediction in sorted(collect_sorted_tuples(predictions_df))
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on class-imbalanced training data that includes edge-case rows."""
    languages = ["kk"] * 600 + ["ss", "цц"] * 40
    rows = [
        (n, generate_text(n, 3 + n % 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, None, "xx"),
        (2, "123 !", "xx"),
        *rows[:50],
    ]
    return LanguageModel.fit(documents(spark, rows), max_per_language=100)


def test_save_and_load_preserves_predictions_and_checks_model_type(
    spark, model, tmp_path
):
    path = f"{tmp_path}/model"
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(-4, 9, syllables) for syllables in SYLLABLES.values()),
    ]
    model.save(spark, path)
    assert predict_languages(
        spark, LanguageModel.load(spark, path), texts
    ) == predict_languages(spark, model, texts)
    with pytest.raises(ValueError, match="has no ToxicityModel"):
        ToxicityModel.load(spark, path)


def test_uses_full_text_and_rejects_low_confidence_predictions(spark, model):
    texts = [
        generate_text(-1, 20, syllables).replace("ung", "UNG")
        for syllables in SYLLABLES.values()
    ]
    texts += [
        f"{generate_text(-2, 3000, SYLLABLES['kk'])} {generate_text(-3, 200_000, SYLLABLES['ss'])}",
        "漢字",
    ]
    predictions = predict_languages(spark, model, texts)
    assert model.languages == tuple(SYLLABLES)
    assert [(lang, rejected) for lang, _, rejected in predictions[:4]] == [
        (lang, False) for lang in (*SYLLABLES, "ss")
    ]
    assert predictions[4][0] in SYLLABLES and predictions[4][2]


def test_handles_edge_case_texts(spark, model):
    predictions = predict_languages(spark, model, [*EDGE_CASE_TEXTS, "12 ½ !🙂"] * 2)
    assert (
        predictions[:4] + predictions[-1:] == [("und", 0, True)] * 5
        and predictions[: len(predictions) // 2] * 2 == predictions
    )
    assert all(
        lang in SYLLABLES and 0 < score <= 1
        for lang, score, _ in predictions[4 : len(EDGE_CASE_TEXTS)]
    )
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, True)), ([(1, "ka lo", "kk")], ("kk", 1, False))],
)
def test_fits_empty_or_single_language_training_data(spark, rows, expected):
    assert predict_languages(
        spark, LanguageModel.fit(documents(spark, rows)), ["ka"]
    ) == [expected]


def test_holdout_accuracy_and_no_label_leakage(run, tables_root, tmp_path):
    data_dir = os.path.join(tables_root, "sf0.01")
    rows = read_sample_rows(data_dir)
    predictions = {row["doc_id"]: row for row in run(document_languages, data_dir)}
    holdout = [
        (predictions[row["doc_id"]], row["lang"])
        for row in rows
        if predictions[row["doc_id"]]["held_out"]
    ]
    accuracy = np.mean([row["lang_pred"] == lang for row, lang in holdout])
    assert (
        accuracy >= 0.98
        and abs(np.mean([row["score"] for row, _ in holdout]) - accuracy) < 0.03
    )

    masked_rows = [
        (
            row["doc_id"],
            row["text"],
            "xx" if predictions[row["doc_id"]]["held_out"] else row["lang"],
        )
        for row in rows
    ]
    write_corpus(tmp_path, masked_rows)
    assert {
        row["doc_id"]: row for row in run(document_languages, str(tmp_path))
    } == predictions
