"""Test text statistics, the boosted trees trained on them, and accuracy on held-out documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm.histogram_trees import TreeSettings, fit_trees
from stationflow.llm.quality import fit_quality, score_quality
from stationflow.llm.text_statistics import statistics_matrix, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: f"{text[:30]}\n" * 20,
)


def make_labelled_texts(seed: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    clean = [generate_text(rng, rng.randint(20, 200)) for _ in range(150)]
    return (
        clean[:90] + [TEXT_CORRUPTIONS[n % 3](t) for n, t in enumerate(clean[90:])],
        [1] * 90 + [0] * 60,
    )


def test_statistics_match_hand_computed_values():
    texts = pa.array(["go go", "Go go é!\nx\nx", None])
    stats = text_statistics(texts)
    expected = {
        "n_chars": 12,
        "n_words": 5,
        "n_lines": 3,
        "upper_share": 1 / 12,
        "non_ascii_share": 1 / 12,
        "emphasis_share": 1 / 12,
        "mean_word_length": 9 / 5,
        "echoed_word_share": 2 / 5,
        "word_concentration": 9 / 25,
        "repeated_word_share": 2 / 5,
        "repeated_phrase_share": 0,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert not statistics_matrix(texts)[2].any()


def test_statistics_are_independent_of_batching():
    texts = pa.array(EDGE_CASE_TEXTS)
    per_row_stats = [statistics_matrix(texts[i : i + 1]) for i in range(len(texts))]
    assert (statistics_matrix(texts) == np.concatenate(per_row_stats)).all()


def test_split_scores_match_exhaustive_search():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 8, (2000, 4)).astype(float)
    y = x[:, 0] * x[:, 1] + rng.normal(0, 8, len(x)) > 3 * x[:, 2]
    trees = fit_trees(x, y, TreeSettings(trees=1, depth=3, feature_share=1))
    prior_prob = 1 / (1 + np.exp(-trees.prior))

    def score_split(node_mask, goes_right):
        child_labels = (y[node_mask & side] for side in (goes_right, ~goes_right))
        return sum(
            (labels - prior_prob).sum() ** 2
            / (len(labels) * prior_prob * (1 - prior_prob) + 1)
            for labels in child_labels
        )

    node_masks = [np.ones(len(x), bool)]
    for node_mask, feature, threshold in zip(
        node_masks, trees.features[0], trees.thresholds[0]
    ):
        goes_right = x[:, feature] > threshold
        best_score = max(
            score_split(node_mask, column > value)
            for column in x.T
            for value in range(8)
        )
        assert score_split(node_mask, goes_right) == pytest.approx(best_score)
        node_masks += [node_mask & ~goes_right, node_mask & goes_right]


def test_trees_match_reference_traversal_and_learn_feature_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    y = ((x[:, 0] > 0.2) ^ (x[:, 1] > 0)).astype(int)
    trees = fit_trees(x[:2000], y[:2000], TreeSettings())

    def reference_probability(row: np.ndarray) -> float:
        logit = trees.prior
        for features, thresholds, leaf_values in zip(*trees[1:], strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaf_values[node - len(features)]
        return 1 / (1 + math.exp(-logit))

    assert trees.probabilities(x[:50]) == pytest.approx(
        [reference_probability(row) for row in x[:50]]
    )
    assert np.mean((trees.probabilities(x[2000:]) > 0.5) == y[2000:]) > 0.97


@pytest.fixture(scope="module")
def training(spark):
    texts, label_values = make_labelled_texts(1)
    rows = [*enumerate(label_values), (0, 1), (1, None), (None, 0), (999, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    docs = with_conflicting_columns(
        make_documents(spark, texts), "quality", "statistics"
    )
    return docs, with_conflicting_columns(labels, "text")


@pytest.fixture(scope="module")
def model(training):
    return fit_quality(*training)


def test_classifies_held_out_documents_correctly(spark, model):
    texts, labels = make_labelled_texts(2)
    assert [
        row.predicted
        for row in collect_sorted_by_id(
            score_quality(make_documents(spark, texts), model)
        )
    ] == labels


def test_detects_corruption_at_end_of_long_text(spark, model):
    clean = generate_text(random.Random(3), 2000)
    docs = make_documents(spark, [clean + TEXT_CORRUPTIONS[1](clean.upper()) * 150])
    assert score_quality(docs, model).first().predicted == 0


def test_edge_case_rows_get_valid_scores(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "score", "predicted"
    )
    scored = collect_sorted_by_id(score_quality(docs.union(docs), model))
    assert scored[::2] == scored[1::2] and scored[0].score == scored[2].score
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert score_quality(docs.limit(0), model).collect() == []


def test_single_class_or_empty_training_set_gives_constant_score(training):
    docs, labels = training
    positive_only_model = fit_quality(
        docs, labels.filter("quality = 1"), max_examples=3
    )
    for model, expected_score in (
        (positive_only_model, 0.8),
        (fit_quality(docs.limit(0), labels), 0.5),
    ):
        assert {
            round(row.score, 9) for row in score_quality(docs, model).collect()
        } == {expected_score}
