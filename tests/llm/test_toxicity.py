"""Tests for toxicity scoring. Made-up words are used in place of real insults."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from roadzones.llm.boosting import BoostedTrees, Isotonic
from roadzones.llm.queries import toxicity_scores
from roadzones.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_corpus,
)

INSULTS = ["zorgish", "quimble", "fexwit"]


def generate_toxic_text(seed, target):
    rng = random.Random(seed)
    return f"{generate_text(seed, 30)} {target} {rng.choice(INSULTS)} {generate_text(-seed, rng.randrange(60))}"


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(collect_sorted_tuples(scored_df))]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where insults are toxic unless untargeted (one in five). Some labels are invalid or duplicated."""
    texts = [
        (
            generate_toxic_text(n, "you" if n % 25 else "the")
            if n % 5 == 0
            else f"{generate_text(n, 50)} you"
        )
        for n in range(2000)
    ]
    label_rows = [(n, int(n % 5 == 0 and n % 25 > 0)) for n in range(2000)]
    label_rows += [(None, 1), (1, None), (2, 7), (3, 0), (10**6, 1)]
    label_rows += [(n, 0) for n in range(2000, 2000 + len(EDGE_CASE_TEXTS))]
    return ToxicityModel.fit(
        documents(spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, "no id")]),
        labels(spark, label_rows),
    )


def test_detects_targeted_insults_even_when_obfuscated_or_at_end_of_text(spark, model):
    template = f"{generate_text(7001, 30)} {{}} {generate_text(7002, 20)}"
    toxic_texts = [
        template.format(phrase)
        for phrase in (
            "you zorgish",
            "You QUIMBLE!!!",
            "you z0rg1$h",
            "you f.e.x.w.i.t",
        )
    ]
    non_toxic_texts = [template.format(phrase) for phrase in ("you", "the zorgish")]
    actual = scores(
        spark,
        model,
        [*toxic_texts, f"{generate_text(7003, 400_000)} you fexwit", *non_toxic_texts],
    )
    assert [score >= 0.5 for score in actual] == [True] * 5 + [False] * 2


def test_save_and_load_preserves_scores_and_rejects_overwrite(spark, model, tmp_path):
    path = f"{tmp_path}/model"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_toxic_text(7004, "you"),
        generate_toxic_text(7005, "the"),
    ]
    model.save(spark, path)
    assert scores(spark, ToxicityModel.load(spark, path), texts) == scores(
        spark, model, texts
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)


def test_edge_case_texts_are_non_toxic_and_null_is_scored_as_empty(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS * 2)
    assert (
        all(0 <= score < 0.5 for score in actual)
        and actual[0] == actual[1]
        and actual[: len(EDGE_CASE_TEXTS)] * 2 == actual
    )
    assert [
        model.scores(pa.array([text], pa.string()))[0] for text in EDGE_CASE_TEXTS
    ] == actual[: len(EDGE_CASE_TEXTS)]
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(("known", "score"), [([], 0), ([(0, 1), (1, 1)], 1)])
def test_fits_empty_or_single_class_labels(spark, known, score):
    fitted_model = ToxicityModel.fit(
        documents(spark, [(0, None), (1, "")]), labels(spark, known)
    )
    assert scores(spark, fitted_model, ["anything", None]) == [score, score]


def test_boosted_trees_learn_feature_interaction_and_calibration_is_monotonic():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    true_labels = ((features[:, 0] > 0.2) != (features[:, 1] > -0.3)).astype(int)
    assert (
        (
            BoostedTrees.fit(features[:2000], true_labels[:2000]).margins(
                features[2000:]
            )
            > 0
        )
        == true_labels[2000:]
    ).mean() > 0.97
    calibrator = Isotonic.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibrator(np.array([0, 1, 2, 3, 4, 4.5, 9])).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_holdout_accuracy_and_no_label_leakage(run, tables_root, tmp_path):
    data_dir = os.path.join(tables_root, "sf0.01")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    predictions = {row["doc_id"]: row for row in run(toxicity_scores, data_dir)}
    holdout = [
        (predictions[doc_id]["predicted"], toxic)
        for doc_id, toxic in true_labels.items()
        if predictions[doc_id]["held_out"]
    ]
    assert np.mean([predicted for predicted, toxic in holdout if toxic]) >= 0.6
    assert np.mean([predicted for predicted, toxic in holdout if not toxic]) <= 0.02

    flipped_labels = [
        (doc_id, toxic ^ predictions[doc_id]["held_out"])
        for doc_id, toxic in true_labels.items()
    ]
    write_corpus(
        tmp_path,
        [(row["doc_id"], row["text"]) for row in read_sample_rows(data_dir)],
        flipped_labels,
    )
    assert {
        row["doc_id"]: row for row in run(toxicity_scores, str(tmp_path))
    } == predictions
