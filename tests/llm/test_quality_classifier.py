"""Tests for SVM solver convergence and quality classifier accuracy on held-out labels."""

import zlib

import numpy as np
import pytest

from orderloom.llm.quality_classifier import (
    drop_rejected,
    score_documents,
    train_classifier,
)
from orderloom.llm.queries import quality_scores
from orderloom.llm.svm import dual_coordinate_descent, log_count_ratios
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    assert_columns_pass_through,
    documents,
    generate_text,
    read_column_by_doc_id,
    with_colliding_columns,
    write_corpus,
)
from tests.support import make_df, collect_rows

TRAINING_DOCS = [
    (n, generate_text(n) if n % 2 else generate_text(n).upper())
    for n in range(100, 160)
]
LABELS = [(n, n % 2, 0) for n, _ in TRAINING_DOCS]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def train(spark, rows, labels, **sample_limits):
    docs = documents(spark, rows)
    labels = make_df(spark, labels, SCHEMAS["labels"])
    return train_classifier(
        with_colliding_columns(docs), with_colliding_columns(labels), **sample_limits
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, TRAINING_DOCS, LABELS)


def test_coordinate_descent_matches_grid_search_optimum():
    rng = np.random.default_rng(0)
    signs = rng.choice([-1, 1], 60)
    values = (signs + rng.normal(0.5, 1, 60)).astype(np.float32)

    def objective(weight, bias):
        losses = 1 - signs * (
            np.multiply.outer(weight, values) + np.expand_dims(bias, -1)
        )
        return (weight**2 + bias**2) / 2 + losses.clip(min=0).sum(axis=-1)

    vectors = [(np.array([0]), np.array([value])) for value in values]
    weights, bias = dual_coordinate_descent(vectors, signs.tolist(), cost=1.0)
    grid_minimum = objective(*np.mgrid[-3:3:0.02, -3:3:0.02]).min()
    assert objective(weights[0], bias) == pytest.approx(grid_minimum, rel=0.01)


def test_log_count_ratio_sign_indicates_feature_class():
    ngrams = list(np.array([[0, 2], [0, 2], [0, 2], [1, 2]]))
    ratios = log_count_ratios(ngrams, np.array([True, True, True, False]))
    assert ratios[:4] == pytest.approx([np.log(3), -np.log(3), 0, 0])


def test_held_out_accuracy(spark, medium_data):
    rows = quality_scores(spark, medium_data).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    labels = read_column_by_doc_id(medium_data, "labels", "quality")
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    flipped_labels = [
        (n, 1 - quality if is_held_out(n) else quality, 0) for n, quality, _ in LABELS
    ]
    original_scores, flipped_scores = (
        sorted(
            collect_rows(
                quality_scores(
                    spark, write_corpus(tmp_path / name, TRAINING_DOCS, labels)
                )
            )
        )
        for name, labels in (("true", LABELS), ("flipped", flipped_labels))
    )
    assert flipped_labels != LABELS and original_scores == flipped_scores


def test_training_ignores_invalid_labels_and_duplicate_rows(spark, model):
    invalid_labels = [
        (None, 0, 0),
        (4, None, 0),
        (5, 0, 0),
        (5, 1, 0),
        (6, 2, 0),
        (999, 0, 0),
    ]
    retrained_model = train(
        spark,
        [*EDGE_CASE_ROWS, *TRAINING_DOCS[::-1], *TRAINING_DOCS[:9]],
        LABELS * 2 + invalid_labels,
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("bound", [{"max_docs": 10}, {"max_ngrams": 2500}])
def test_training_sample_respects_size_limits(spark, model, bound):
    n_features = np.count_nonzero(train(spark, TRAINING_DOCS, LABELS, **bound).ratios)
    assert 0 < n_features <= 2500 < np.count_nonzero(model.ratios)


def test_handles_edge_case_rows(spark, model):
    docs_df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = score_documents(docs_df, model)
    accepted_df = drop_rejected(docs_df, model)
    scores = collect_rows(scored_df.select("text", "score"))
    assert len(scores) == len(EDGE_CASE_ROWS) and len(set(scores)) == len(dict(scores))
    assert dict(scores)[None] == dict(scores)[""]
    assert sorted(row.doc_id for row in accepted_df.filter("doc_id > 5").collect()) == [
        6,
        7,
        7,
        8,
        8,
    ]
    assert_columns_pass_through(scored_df, "score predicted")
    assert_columns_pass_through(accepted_df)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(101, 1, 0), (103, 1, 0)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    scored_df = score_documents(
        documents(spark, TRAINING_DOCS[:2]), train(spark, TRAINING_DOCS, labels)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(score_documents(documents(spark, []), train(spark, [], []))) == []
    )
