"""Test the language, toxicity and quality models on held-out data and against reference implementations."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensefinder.llm import char_ngrams, language, queries
from sensefinder.llm.char_ngrams import CharNgrams
from sensefinder.llm.language import fit_language_model, identify_languages
from sensefinder.llm.quality import (
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    quality_score,
)
from sensefinder.llm.toxicity import ScaledNgrams, fit_toxicity, toxicity_score
from tests.llm.samples import documents, prose, sentences, with_conflicting_columns


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def build_count_matrix(ngrams: CharNgrams, texts: list[str]) -> np.ndarray:
    sparse_counts = ngrams.count(pa.array(texts))
    matrix = np.zeros((len(texts), ngrams.size))
    matrix[sparse_counts.rows, sparse_counts.features] = sparse_counts.counts
    return matrix


@pytest.mark.parametrize("step", [5, 1000])
def test_ngram_counts_match_substring_counts(monkeypatch, step):
    monkeypatch.setattr(char_ngrams, "_STEP", step)
    words_by_text = {
        "Banana-bänd 42 a": ["banana", "bänd", "a"],
        "": [],
        "?!": [],
        "ana ana": ["ana", "ana"],
    }
    sparse_counts = CharNgrams((1, 2, 4), bits=22).count(pa.array(list(words_by_text)))
    for row, words in enumerate(words_by_text.values()):
        padded = [f" {word} " for word in words]
        expected = Counter(
            word[i : i + n]
            for word in padded
            for n in (1, 2, 4)
            for i in range(len(word) - n + 1)
        )
        del expected[" "]
        assert sorted(sparse_counts.counts[sparse_counts.rows == row]) == sorted(
            expected.values()
        )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    true_langs = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_language_scores_match_dense_naive_bayes_with_duplicate_rows(spark):
    rng = random.Random(4)
    ngrams = CharNgrams((1, 2), bits=10)
    train_rows = [(prose(rng, 3), rng.choice("abc")) for _ in range(30)]
    train_rows += [train_rows[0]] * 5
    test_texts = [prose(rng, 1) for _ in range(20)] * 2
    model = fit_language_model(
        spark.createDataFrame(train_rows, "text string, lang string"),
        ngrams,
        smoothing=0.5,
    )
    actual = identify_languages(
        documents(spark, enumerate(test_texts)), model
    ).collect()

    class_masks = np.array([[lang == name for _, lang in train_rows] for name in "abc"])
    counts = (
        class_masks @ build_count_matrix(ngrams, [text for text, _ in train_rows]) + 0.5
    )
    likelihoods = np.exp(
        build_count_matrix(ngrams, test_texts)
        @ np.log(counts / counts.sum(axis=1, keepdims=True)).T
    )
    joint_probs = likelihoods * class_masks.mean(axis=1)
    assert [row.lang_pred for row in actual] == [
        "abc"[best] for best in joint_probs.argmax(axis=1)
    ]
    assert [row.score for row in actual] == pytest.approx(
        joint_probs.max(axis=1) / joint_probs.sum(axis=1), abs=1e-5
    )


def test_language_identification_handles_edge_cases(spark, monkeypatch):
    train_rows = [("the house", "en"), ("the house", "uk"), ("это дом", "ru")]
    train_rows += [(None, "de"), ("42", "de"), ("la casa", None)]
    train_df = spark.createDataFrame(train_rows, "text string, lang string")
    expected = {
        None: "und",
        "": "und",
        "1 + 2": "und",
        "House": "en",
        "the " * 100_000 + "дом " * 400_000: "ru",
    }
    test_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected])
    )
    actual = {
        row.text: row
        for row in identify_languages(test_df, fit_language_model(train_df)).collect()
    }
    assert {text: row.lang_pred for text, row in actual.items()} == expected
    assert (actual[""].score, actual["House"].score) == (0, pytest.approx(0.5))

    assert {
        row.lang_pred
        for row in identify_languages(
            test_df, fit_language_model(train_df.limit(0))
        ).collect()
    } == {"und"}
    assert (
        identify_languages(documents(spark, []), fit_language_model(train_df)).collect()
        == []
    )
    monkeypatch.setattr(language, "MAX_CELLS", 2 * language.DEFAULT_NGRAMS.size)
    with pytest.raises(ValueError, match="at most 2 languages"):
        fit_language_model(train_df)


@pytest.mark.parametrize(
    ("job", "column", "folds", "remainder", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.94),
        (queries.quality_scores, "quality", 5, 0, 0.97),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, medium_dir, job, column, folds, remainder, accuracy
):
    true_labels = dict(
        queries.read_table(spark, medium_dir, "labels")
        .select("doc_id", column)
        .collect()
    )
    rows = job(spark, medium_dir).collect()
    assert len(rows) == queries.read_table(spark, medium_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == remainder)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) >= accuracy
    train_labels = queries.read_training_labels(
        spark, medium_dir, column, queries.Holdout(folds, remainder)
    ).collect()
    assert {row.doc_id for row in train_labels} == true_labels.keys() - {
        row.doc_id for row in rows if row.held_out
    }


def test_detects_toxic_word_at_end_of_long_text(spark):
    # "fwyzzq" is an insult made up for this test.
    rng = random.Random(1)
    train_rows = [
        (doc_id, f"{prose(rng, 20)} {'fwyzzq' * (doc_id % 3 == 0)}")
        for doc_id in range(90)
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*train_rows, train_rows[0], (90, None), (None, "fwyzzq")])
    )
    labels_df = labels(
        spark,
        [
            *((doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)),
            (0, 0),
            (1, None),
            (None, 0),
            (90, 0),
        ],
    )
    texts = [
        None,
        "",
        prose(rng, 200_000),
        "You FWYZZQS!",
        f"{prose(rng, 200_000)} fwyzzq",
    ]
    scored_df = documents(spark, enumerate(texts)).select(
        toxicity_score(fit_toxicity(train_df, labels_df))
    )
    scores = [row[0] for row in scored_df.collect()]
    assert scores[0] == scores[1] and [score >= 0.3 for score in scores] == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_toxicity_scores_match_dense_logistic_regression_on_scaled_ngrams(spark):
    # "fwyzzq" and "jjov" are insults made up for this test.
    rng = random.Random(5)
    ngrams = CharNgrams((3, 4), bits=14)
    targets = np.arange(120) % 3 == 0
    texts = [
        f"{prose(rng, 12)} {rng.choice(['fwyzzq', 'jjov']) * bool(is_toxic)}"
        for is_toxic in targets
    ]
    train_df = documents(spark, enumerate(texts))
    model = fit_toxicity(
        train_df, labels(spark, enumerate(map(int, targets))), ngrams, penalty=20
    )

    present = build_count_matrix(ngrams, texts) > 0
    toxic_counts, clean_counts = (
        present[mask].sum(axis=0) for mask in (targets, ~targets)
    )
    toxic_fraction = toxic_counts.sum() / present.sum()
    log_ratios = np.log(
        (toxic_counts / toxic_fraction + 2) / (clean_counts / (1 - toxic_fraction) + 2)
    )
    features = np.column_stack(
        [(present * log_ratios)[:, model.scaled.features], np.ones(len(texts))]
    )
    weights = np.zeros(features.shape[1])
    penalties = np.diag([20] * len(model.weights) + [0])
    for _ in range(30):
        expected = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * expected * (1 - expected)) @ features + penalties
        weights -= np.linalg.pinv(hessian, hermitian=True) @ (
            features.T @ (expected - targets) + penalties @ weights
        )
    assert [
        row[0] for row in train_df.select(toxicity_score(model)).collect()
    ] == pytest.approx(expected, abs=5e-3)


def test_benign_text_does_not_dilute_toxicity_score(spark):
    # "fwyzzq" is an insult made up for this test.
    rng = random.Random(3)
    train_df = documents(
        spark,
        [
            (doc_id, f"{prose(rng, 20)} {'fwyzzq' * (doc_id % 3 == 0)}")
            for doc_id in range(90)
        ],
    )
    model = fit_toxicity(
        train_df,
        labels(spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)]),
    )
    benign_text = " ".join(
        "".join(rng.choices("abcdeghiklmnoprstu", k=7)) for _ in range(70_000)
    )
    offsets = [0, 296, 596, char_ngrams._STEP - 4, len(benign_text)]
    texts = [
        benign_text,
        "fwyzzq",
        *(
            f"{benign_text[:offset]} fwyzzq {benign_text[offset:]}"
            for offset in offsets
        ),
    ]
    scored_df = documents(spark, enumerate(texts)).select(toxicity_score(model))
    benign_score, toxic_score, *mixed_scores = (row[0] for row in scored_df.collect())
    assert benign_score < 0.3 < toxic_score and min(mixed_scores) >= toxic_score - 1e-9


def test_highest_scoring_window_matches_brute_force_scan():
    rng = random.Random(7)
    ngrams = CharNgrams((3, 4), bits=10)
    texts = ["", "?!", *(prose(rng, num_words) for num_words in (3, 120, 900)), ""]
    features = np.arange(0, ngrams.size, 5)
    ratios, weights = (
        np.array([rng.uniform(low, 2) for _ in features]) for low in (0.1, -2)
    )
    scaled = ScaledNgrams(ngrams, features, ratios)
    rows, columns, values = scaled.strongest_windows(pa.array(texts), weights)
    assert values.tolist() == ratios[columns].tolist()
    for row, text in enumerate(texts):
        _, offsets, matched_features = ngrams.find(pa.array([text]), features)
        window_masks = (
            (start <= offsets) & (offsets < start + 600)
            for start in range(-300, len(text) + 1, 300)
        )
        windows = [
            sorted(set(matched_features[mask] // 5))
            for mask in window_masks
            if mask.any()
        ]
        expected = max(
            windows, key=lambda window: ratios[window] @ weights[window], default=[]
        )
        assert columns[rows == row].tolist() == expected


def test_quality_weights_solve_normal_equations_over_all_rows(spark):
    # The all-caps and repetitive texts are synthetic low-quality examples.
    rng = random.Random(2)
    good = [" ".join(sentences(rng, rng.randint(3, 30))) for _ in range(61)]
    bad = [
        text.upper().replace(" ", "!! ") if i % 2 else text[:5] * 90
        for i, text in enumerate(good)
    ]
    texts = [*good[:60], *bad[:59], ""]
    targets = [1] * 60 + [0] * 60
    train_df = with_conflicting_columns(
        documents(spark, [*enumerate([*texts[:-1], None]), (None, good[0])])
    )
    model = fit_quality_model(
        train_df,
        labels(spark, [*enumerate(targets), (0, 1), (1, None), (None, 0)]),
        size=128,
        ridge=0.5,
    )

    features = model.features(np.array([document_statistics(text) for text in texts]))
    expected = (
        np.linalg.pinv(features.T @ features + 0.5 * np.eye(129), hermitian=True)
        @ features.T
        @ targets
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)
    test_df = documents(
        spark, enumerate([good[60], bad[59], bad[60], None, "", prose(rng, 200_000)])
    )
    scores = [row[0] for row in test_df.select(quality_score(model)).collect()]
    assert (
        scores[0] > 0.9
        and max(scores[1:3]) < 0.1
        and scores[3] == scores[4]
        and 0 <= scores[5] <= 1
    )


def test_quality_scores_match_leave_one_out_isotonic_calibration(spark):
    rng = random.Random(6)
    texts = [" ".join(sentences(rng, 1 + i // 3)) for i in range(60)]
    targets = np.array([int(rng.random() < i / 60) for i in range(60)])
    train_df = documents(spark, enumerate(texts))
    model = fit_quality_model(
        train_df, labels(spark, enumerate(targets.tolist())), size=16, ridge=0.5
    )
    features = model.features(np.array([document_statistics(text) for text in texts]))

    def fit_predict_ridge(train_idx: np.ndarray) -> np.ndarray:
        inverse = np.linalg.pinv(
            features[train_idx].T @ features[train_idx] + 0.5 * np.eye(17),
            hermitian=True,
        )
        return features @ inverse @ features[train_idx].T @ targets[train_idx]

    loo_scores = (
        np.round([fit_predict_ridge(np.arange(60) != i)[i] * 512 for i in range(60)])
        / 512
    )
    bins = np.unique(loo_scores)

    def pooled_mean(low: float, high: float) -> float:
        return targets[(loo_scores >= low) & (loo_scores <= high)].mean()

    curve = [
        max(
            min(pooled_mean(low, high) for high in bins[bins >= x])
            for low in bins[bins <= x]
        )
        for x in bins
    ]
    expected = np.interp(fit_predict_ridge(np.arange(60)), bins, curve)
    assert [
        row[0] for row in train_df.select(quality_score(model)).collect()
    ] == pytest.approx(expected)


def test_isotonic_calibration_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(0.3, 2, 0), (0.1, 4, 0), (0.2, 2, 2), (0.4, 1, 1)]
    )
    assert dict(zip(scores, probabilities)) == {0.1: 0, 0.2: 0.5, 0.3: 0.5, 0.4: 1}


@pytest.mark.parametrize(
    ("fit", "score", "verdicts", "expected"),
    [
        (fit_toxicity, toxicity_score, [], 0),
        (fit_toxicity, toxicity_score, [(1, 1)], 1),
        (fit_quality_model, quality_score, [], 0.5),
        (fit_quality_model, quality_score, [(1, 1)], 1),
    ],
)
def test_empty_or_single_class_labels_give_constant_score(
    spark, fit, score, verdicts, expected
):
    train_df = documents(spark, [(1, "some text"), (2, "other words here")])
    model = fit(train_df, labels(spark, verdicts))
    assert train_df.select(score(model)).collect() == [(expected,)] * 2
    assert documents(spark, []).select(score(model)).collect() == []
