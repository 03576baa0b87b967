"""Tests for quality scores on held-out documents and the gain from exchanging pseudo-labels between views."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_raw_rows,
    with_conflicting_columns,
)
from wickgrid.llm import queries
from wickgrid.llm.co_training import (
    CoTrainingSettings,
    apply_model,
    co_train,
    drop_low_quality,
    score_quality,
)
from wickgrid.llm.logistic import (
    QuadraticPenalty,
    fit_platt_scaling,
    fit_logistic,
    sigmoid,
)
from wickgrid.llm.quality_views import N_FEATURES
from wickgrid.sources.scratch import create_local_df


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, quality int")
    )


def test_held_out_accuracy_and_brier_score(spark, medium_tables):
    true_labels = dict(
        read_raw_rows(spark, medium_tables, "labels", "doc_id", "quality")
    )
    rows = queries.quality_scores(spark, medium_tables).filter("held_out").collect()
    scores, labels = np.array(
        [
            (row.score, true_labels[row.doc_id])
            for row in rows
            if row.doc_id in true_labels
        ]
    ).T
    assert ((scores >= 0.5) == labels).mean() > 0.97 > labels.mean()
    assert ((scores - labels) ** 2).mean() < 0.03


def test_co_training_generalizes_to_unlabeled_feature_variants(spark):
    """Each class has two feature variants per view; only documents with the first variant in both are labeled."""

    def encode_one_hot(n_features, is_good, variant):
        return bytes(
            255 * (index == 2 * is_good + variant) for index in range(n_features)
        )

    doc_specs = [(i % 2, i // 2 % 2, i // 4 % 2) for i in range(1_600)]
    rows = [
        (
            {"doc_id": doc_id},
            [],
            encode_one_hot(N_FEATURES[0] - 1, is_good, content),
            encode_one_hot(5, is_good, shape),
        )
        for doc_id, (is_good, content, shape) in enumerate(doc_specs)
    ]
    features_df = create_local_df(
        spark,
        rows,
        "identity struct<doc_id: long>, tags array<int>, content binary, shape binary",
    )
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, spec[0])
            for doc_id, spec in enumerate(doc_specs)
            if spec[1:] == (0, 0)
        ],
    )

    def max_error_on_unlabeled_variants(rounds):
        scored_rows = apply_model(
            features_df,
            co_train(features_df, labels_df, CoTrainingSettings(rounds=rounds)),
        ).collect()
        return max(
            abs(row.score - spec[0])
            for row in scored_rows
            if (spec := doc_specs[row.identity.doc_id])[1:] == (1, 1)
        )

    assert max_error_on_unlabeled_variants(0) == pytest.approx(0.5, abs=0.01)
    assert max_error_on_unlabeled_variants(3) < 0.1


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark):
    rng = random.Random(15)

    def generate_spam():
        return generate_text(rng, rng.randint(40, 300)).upper().replace(" ", "$$$ ")

    texts = [
        generate_spam() if i % 4 == 0 else generate_text(rng, rng.randint(40, 300))
        for i in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    labels_df = make_labels_df(
        spark,
        [*label_rows, (0, 0), (-1, None), (-3, 0), (-3, 1), (None, 0), (9_999, 1)],
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(texts),
                *make_edge_case_rows(),
                (None, generate_spam()),
                (-3, generate_spam()),
            ],
        )
    )

    scores = score_quality(docs, labels_df).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    filtered_df = drop_low_quality(docs, labels_df)
    assert filtered_df.columns == docs.columns
    expected = [
        row[:2]
        for row in [*enumerate(texts), *make_edge_case_rows()]
        if len(row[1] or "") > 100 and "$" not in row[1]
    ]
    assert_rows_equal(
        filtered_df.filter("n_chars > 100").select("doc_id", "text"), expected
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_keeps_all_documents_without_negative_labels(spark, labels):
    docs = documents(spark, ["some words", "more words", None])
    assert_rows_equal(
        score_quality(docs, make_labels_df(spark, labels)).select("kept"), [(True,)] * 3
    )


def test_empty_input(spark):
    assert_rows_equal(
        score_quality(documents(spark, []), make_labels_df(spark, [(1, 1)])), []
    )


def test_logistic_fit_and_platt_scaling_recover_known_coefficients():
    rng = np.random.default_rng(16)
    features = np.column_stack([rng.normal(size=20_000), np.ones(20_000)])
    labels = 1.0 * (rng.random(20_000) < sigmoid(features @ [2.0, -1.0]))
    np.testing.assert_allclose(
        fit_logistic(features, labels, QuadraticPenalty.ridge(2, 0.01)),
        [2, -1],
        atol=0.1,
    )
    np.testing.assert_allclose(
        fit_platt_scaling(10 * features[:, 0], labels), [0.2, -1], rtol=0.1
    )
