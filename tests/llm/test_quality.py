"""Test quality metrics against brute force, and both quality filters on held-out labels."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from pricewright.llm import jobs, nbsvm
from pricewright.llm.isolation_forest import IsolationForest
from pricewright.llm.quality_classifier import (
    drop_low_quality,
    train_classifier,
    with_quality_score,
)
from pricewright.llm.quality_rules import DEFAULT_THRESHOLD, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    create_df,
    generate_overlapping_docs,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EDGE_CASE_LABELS = [
    (None, 1),
    (9001, None),
    (9002, 7),
    (9004, 0),
    (9004, 1),
    (123_456, 0),
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id="int64", label="int32")


def generate_mixed_quality_docs(n_docs=600):
    """Generate document rows and their quality labels, corrupting every tenth text."""
    rng = random.Random(0)
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(word for word in text.split() for _ in range(4)),
    ]
    texts = [generate_text(rng, rng.randrange(30, 300), 900) for _ in range(n_docs)]
    rows = [
        (i, text if i % 10 else corruptions[i % 3](text))
        for i, text in enumerate(texts)
    ]
    return rows, [(i, int(i % 10 > 0)) for i in range(n_docs)]


def test_metrics_match_brute_force_with_edge_cases_and_no_usable_labels(spark):
    rows = (
        generate_overlapping_docs(0, vocabulary=30)
        + EDGE_CASE_ROWS
        + [(1, generate_text(random.Random(1), 200_000, 4))]
    )
    rows += [(2, "a <b>\n\n \na <b>\na <b> \n \r\na <b>")]
    docs = with_conflicting_columns(
        documents(spark, rows), "n", "n_words", "label", "kept"
    )
    quality_df = evaluate_quality(docs, create_labels_df(spark, EDGE_CASE_LABELS))
    assert bag(quality_df, *BASE_COLUMNS) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )
    outcomes = set(bag(quality_df, "base_failed", "kept", "threshold"))
    assert {
        (True, False, DEFAULT_THRESHOLD),
        (False, True, DEFAULT_THRESHOLD),
    } <= outcomes
    assert (True, True, DEFAULT_THRESHOLD) not in outcomes


def test_isolation_forest_scores_outliers_highest():
    points = np.random.default_rng(0).normal(size=(500, 3))
    forest = IsolationForest.fit(points, n_trees=100, tree_rows=256, seed=0)
    centre, edge, outlier = forest.scores(np.array([[0, 0, 0], [2, 0, 0], [5, 5, -5]]))
    assert centre < 0.45 and centre < edge < outlier and outlier > 0.7


def test_calibrated_rules_classify_unlabelled_documents(spark):
    rows, labels = generate_mixed_quality_docs()
    quality_df = evaluate_quality(
        documents(spark, rows), create_labels_df(spark, labels[:300] + EDGE_CASE_LABELS)
    )
    predictions = dict(quality_df.select("doc_id", "kept").collect())
    assert sum(predictions[doc_id] != label for doc_id, label in labels[300:]) <= 3


def test_coordinate_descent_finds_maximum_margin():
    examples = [
        np.array(features) for features in ([0], [0], [0], [1], [1], [1], [0, 1, 2])
    ]
    model = nbsvm.fit(
        examples[:6], np.array([1, 1, 1, 0, 0, 0]), n_features=3, cost=100
    )
    margins = [
        model.margins(np.zeros_like(example), example, 1)[0] for example in examples
    ]
    assert margins == pytest.approx([1, 1, 1, -1, -1, -1, 0], abs=0.02)
    assert model.ratios == pytest.approx([np.log(4), -np.log(4), 0])


def test_classifier_scores_unlabelled_documents_and_edge_cases(spark):
    rows, labels = generate_mixed_quality_docs()
    rows += EDGE_CASE_ROWS + [(8000, generate_text(random.Random(1), 200_000, 900))]
    docs = with_conflicting_columns(documents(spark, rows), "score", "label", "rank")
    model = train_classifier(
        docs,
        create_labels_df(spark, labels[:300] + EDGE_CASE_LABELS),
        max_train_rows=200,
    )
    scored = with_quality_score(docs, model).select("doc_id", "score").collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert all(
        (scores[doc_id] >= 0.7) == label for doc_id, label in [*labels[300:], (8000, 1)]
    )
    assert scores[9001] == scores[9002]
    expected = Counter((doc_id, "mine") for doc_id, score in scored if score >= 0.7)
    assert bag(drop_low_quality(docs, model), "doc_id", "score") == expected


def test_empty_tables_and_single_class_labels(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "one"), (2, "two")])
    assert evaluate_quality(empty_df, create_labels_df(spark, [])).isEmpty()
    untrained_model = train_classifier(empty_df, create_labels_df(spark, []))
    assert with_quality_score(empty_df, untrained_model).isEmpty()
    assert with_quality_score(docs, untrained_model).first().score == 0.5
    positive_only_model = train_classifier(
        docs, create_labels_df(spark, [(1, 1), (2, 1)])
    )
    assert with_quality_score(docs, positive_only_model).first().score == pytest.approx(
        0.75
    )


def test_rules_job_matches_brute_force_metrics_and_labels(spark, sample_dir):
    quality_df = jobs.quality_rules(spark, sample_dir)
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert bag(quality_df, *BASE_COLUMNS) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    passing = [
        row
        for row in quality_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in passing]) > 0.97


def test_classifier_job_is_accurate_on_held_out_labels(spark, sample_dir):
    predictions = jobs.quality_classifier(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.97


def test_anomaly_scores_match_reference_tree_traversal():
    def average_path_length(n):
        return (
            2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def path_length(tree, point):
        node, node_points = 1, points
        while node < 64 and np.isfinite(threshold := forest.cuts[tree, node]):
            feature = forest.features[tree, node]
            node_points = node_points[
                (node_points[:, feature] > threshold) == (point[feature] > threshold)
            ]
            node = 2 * node + int(point[feature] > threshold)
        return node.bit_length() - 1 + average_path_length(len(node_points))

    points, test_points = np.random.default_rng(1).normal(size=(2, 64, 3)).round(1)
    forest = IsolationForest.fit(points, n_trees=10, tree_rows=64, seed=0)
    means = [
        np.mean([path_length(tree, point) for tree in range(10)])
        for point in test_points
    ]
    assert forest.scores(test_points) == pytest.approx(
        [2 ** (-mean / average_path_length(64)) for mean in means]
    )


def generate_noisy_examples():
    rng = np.random.default_rng(2)
    labels = (rng.random(60) < 0.35).astype(int)
    feature_matrix = rng.random((60, 12)) < np.where(
        labels[:, None] == np.arange(12) % 2, 0.6, 0.3
    )
    return feature_matrix, [np.flatnonzero(row) for row in feature_matrix], labels


def test_coordinate_descent_matches_reference_solver_loss():
    feature_matrix, examples, labels = generate_noisy_examples()
    neg_freq, pos_freq = (
        feature_matrix[labels == label].mean(axis=0) + 2 / 60 for label in (0, 1)
    )
    scaled = feature_matrix * np.log(pos_freq / neg_freq)
    rows = np.c_[
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1e-9), np.ones(60)
    ]
    signed = rows * (2 * labels - 1)[:, None]
    class_weights = (30 / np.bincount(labels))[labels]
    alphas = np.zeros(60)
    for _ in range(20_000):
        alphas = np.clip(
            alphas + (1 - signed @ (alphas @ signed)) / 120, 0, class_weights
        )

    def loss(weights):
        return weights @ weights / 2 + class_weights @ np.maximum(
            1 - signed @ weights, 0
        )

    model = nbsvm.fit(examples, labels, 12, cost=1)
    assert loss(np.r_[model.weights, model.bias]) == pytest.approx(
        loss(alphas @ signed), rel=0.005
    )


def test_fit_warns_when_not_converged(monkeypatch):
    monkeypatch.setattr(nbsvm, "_MAX_PASSES", 1)
    with pytest.warns(RuntimeWarning, match="not converged"):
        nbsvm.fit(*generate_noisy_examples()[1:], 12, cost=1)
