"""Toxicity classifier tests. The toxic terms are made-up nonsense words."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from pairstats.llm.text_cnn import TextCNNConfig, TextCNN
from pairstats.llm.toxicity import (
    ToxicityClassifier,
    drop_toxic,
    fit_classifier,
    classify_toxicity,
    calibrate_language_thresholds,
    score_toxicity,
    sample_training_data,
)
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, make_docs_df, random_text
from tests.support.frames import assert_same_rows, rows

SMALL_ARCHITECTURE = TextCNNConfig(slots=2**14, steps=300)


def generate_examples(seeds, toxic="zork", clean="fine"):
    """Return random texts and labels. Odd seeds get the toxic phrase, even seeds the clean one."""
    texts = [
        f"{random_text(n, 9, 50)} {toxic if n % 2 else clean} {random_text(-n, 9, 50)}"
        for n in seeds
    ]
    return pa.array(texts), np.array(seeds) % 2


def make_labels_df(spark, labels):
    return (
        spark.createDataFrame(labels, "doc_id bigint, toxic int")
        .coalesce(1)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def classifier():
    return ToxicityClassifier(
        TextCNN(*generate_examples(range(200)), SMALL_ARCHITECTURE)
    )


def test_wide_filters_learn_word_order():
    phrases = {"toxic": "grue you", "clean": "you grue"}
    model = TextCNN(
        *generate_examples(range(600), **phrases), TextCNNConfig(slots=2**14)
    )
    texts, labels = generate_examples(range(1000, 1200), **phrases)
    assert ((model.score(texts) >= 0.5) == labels).mean() > 0.95


def test_scores_match_naive_forward_pass(classifier, monkeypatch):
    monkeypatch.setattr("pairstats.llm.text_cnn._BLOCK_WORDS", 7)
    model, (texts, _) = classifier.network, generate_examples(range(500, 506))
    weights = model.weights
    for (words, stems), score in zip(model.encode(texts), model.score(texts)):
        vectors = [
            model.embeddings[a] + model.embeddings[b] for a, b in zip(words, stems)
        ]
        logit = weights["intercept"].item()
        for kernel, bias, output_weight in zip(
            weights["filters"], weights["biases"], weights["output"]
        ):
            starts = range(len(vectors) - len(kernel) + 1)
            max_pooled = max(
                sum(map(np.dot, kernel, vectors[start:])) for start in starts
            )
            logit += output_weight * max(max_pooled + bias, 0)
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-4)


def test_calibrated_threshold_minimizes_errors(spark):
    rng = np.random.default_rng(0)
    records = [
        (n, f"l{n % 5}", rng.beta(2 + n % 2 * 3, 2 + n % 5), n % 2) for n in range(400)
    ]
    scored_df = spark.createDataFrame(
        records, "doc_id bigint, lang string, score double, toxic int"
    )

    def count_errors(lang, threshold):
        return sum(
            (score >= threshold) != toxic
            for _, doc_lang, score, toxic in records
            if doc_lang == lang
        )

    for lang, best_threshold, _ in rows(
        calibrate_language_thresholds(scored_df.drop("toxic"), scored_df, 3, min_z=0)
    ):
        assert count_errors(lang, best_threshold) == min(
            count_errors(lang, step / 100) for step in range(100)
        )


def test_gradients_match_finite_differences():
    texts, labels = generate_examples(range(8))
    model = TextCNN(texts, labels, TextCNNConfig(slots=2**10, steps=3))
    dense_grads, embedding_indices, row_grads = model.gradients(
        list(model.encode(texts)), labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, embedding_indices, row_grads)

    def loss():
        return -np.log(np.abs(1 - labels - model.score(texts))).mean()

    params_and_grads = [
        (model.weights[name], gradient) for name, gradient in dense_grads.items()
    ]
    for param, gradient in [*params_and_grads, (model.embeddings, embedding_grads)]:
        step = 2e-4 * gradient / np.linalg.norm(gradient)
        param += step
        loss_plus = loss()
        param -= 2 * step
        assert (loss_plus - loss()) / 4e-4 == pytest.approx(
            np.linalg.norm(gradient), rel=0.1
        )
        param += step


def test_detects_single_toxic_word_in_long_text(classifier):
    texts = pa.array([LONG_TEXT, f"ZORK, {LONG_TEXT}", f"{LONG_TEXT} zork!", "", None])
    scores = classifier.network.score(texts)
    assert (scores >= 0.5).tolist() == [False, True, True, False, False]
    assert scores[3] == scores[4] == classifier.network.score(texts[3:4])[0]


def test_only_toxic_rows_are_dropped(spark, classifier, any_size):
    toxic_rows = [(7, "you zork"), (None, "zork"), (9, "zork"), (9, "zork")]
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS + toxic_rows)
    filtered_df = drop_toxic(
        docs_df,
        make_labels_df(spark, [(9, 1), (9, 0), (None, 1), (1, None)]),
        classifier,
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(rows(filtered_df, "doc_id", "text"), EDGE_CASE_ROWS)


def test_training_sample_respects_limits_without_truncating_texts(spark):
    docs = [(doc_id, f"{doc_id:0100}") for doc_id in range(100)]
    input_dfs = make_docs_df(spark, docs), make_labels_df(
        spark, [(n, int(n < 8)) for n in range(100)]
    )
    texts, labels, _ = (
        sample_training_data(*input_dfs, class_examples=10)
        .toArrow()
        .to_pydict()
        .values()
    )
    assert (len(texts), sum(labels)) == (18, 8)
    assert [int(text) < 8 for text in texts] == labels
    texts = (
        sample_training_data(*input_dfs, sample_bytes=550).toArrow()["text"].to_pylist()
    )
    assert list(map(len, texts)) == [100] * 5


def test_scores_are_zero_without_labels(spark, odd_docs, no_docs):
    untrained = fit_classifier(odd_docs, make_labels_df(spark, []))
    assert rows(score_toxicity(odd_docs, untrained), "score") == [(0.0,)] * len(
        EDGE_CASE_ROWS
    )
    assert rows(score_toxicity(no_docs, untrained)) == []


def test_out_of_fold_scores_do_not_leak_labels(spark):
    texts, labels = generate_examples(range(120), toxic="same", clean="same")
    docs_df = make_docs_df(spark, list(enumerate(texts.to_pylist())))
    input_dfs = docs_df, make_labels_df(spark, list(enumerate(labels.tolist())))
    fitted = fit_classifier(*input_dfs, shape=SMALL_ARCHITECTURE)
    sample = sample_training_data(*input_dfs).collect()
    assert ((fitted.network.score(texts) >= 0.5) == labels).mean() > 0.9
    is_correct = [
        (fitted.fold_scores[row["text_hash"]] >= 0.5) == row["toxic"] for row in sample
    ]
    assert len(is_correct) == 120 and np.mean(is_correct) < 0.7


def test_thresholds_use_out_of_fold_scores_and_predictions_use_model_scores(
    spark, classifier
):
    texts, labels = generate_examples(range(40))
    docs_df = make_docs_df(spark, list(enumerate(texts.to_pylist())))
    hashes = rows(docs_df, "doc_id", xxhash64("text"))
    stub_classifier = ToxicityClassifier(
        classifier.network, {key: (0.1, 0.305)[n % 2] for n, key in hashes}
    )
    classified_df = classify_toxicity(
        docs_df,
        make_labels_df(spark, list(enumerate(labels.tolist()))),
        stub_classifier,
    )
    predictions = sorted(
        rows(classified_df, "doc_id", "threshold", "rejected", col("score") > 0.5)
    )
    assert predictions == [(n, 0.3, n % 2 == 1, n % 2 == 1) for n in range(40)]


def test_keeps_default_threshold_when_gain_is_not_significant(spark):
    score_expr = (
        "CASE WHEN id < 50 THEN 0.99D WHEN id < 52 THEN 0.97D ELSE 0D END AS score"
    )
    scored_df = spark.range(100).selectExpr(
        "id doc_id", "'xx' lang", score_expr, "int(id < 50) toxic"
    )
    for min_z, threshold in ((0, 0.98), (1.645, 0.5)):
        thresholds_df = calibrate_language_thresholds(
            scored_df.drop("toxic"), scored_df, min_z=min_z
        )
        assert rows(thresholds_df, "threshold") == [(threshold,)]


def test_uninformative_scores_do_not_reject_entire_language(spark):
    scored_df = spark.range(100).selectExpr(
        "id doc_id", "'xx' lang", "0D score", "int(id < 30) toxic"
    )
    assert rows(
        calibrate_language_thresholds(scored_df.drop("toxic"), scored_df), "threshold"
    ) == [(0.5,)]


def test_calibrates_best_threshold_per_language(spark):
    cases = {
        "low": (0.1, 0.305),
        None: (0.705, 1.0),
        "even": (0.1, 0.9),
        "rare": (0.1, 0.2),
    }
    labeled_scores = [
        (lang, scores[label], label)
        for lang, scores in cases.items()
        for label in (0, 1) * (2 if lang == "rare" else 3)
    ]
    scored = [(doc_id, *row) for doc_id, row in enumerate(labeled_scores)] + [
        (99, "unlabelled", 0.4, None)
    ]
    scored = spark.createDataFrame(
        scored, "doc_id bigint, lang string, score double, toxic int"
    )
    thresholds_df = calibrate_language_thresholds(
        scored.drop("toxic"), scored, min_examples=3
    )
    expected = {"low": 0.3, None: 0.71, "even": 0.5, "rare": 0.5, "unlabelled": 0.5}
    assert dict(rows(thresholds_df, "lang", "threshold")) == expected
