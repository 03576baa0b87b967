"""A quality classifier co-trained on two views (Blum and Mitchell, 1998).

In each round, both classifiers score all unlabelled documents, and each one's confident predictions become
pseudo-labels for the other. Unlabelled documents are never collected to the driver: tasks sum the gradient and Hessian
of their loss, and the next fit adds that quadratic approximation to the exact loss of the labelled sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickgrid.llm.documents import anti_join_documents
from wickgrid.llm.labels import sample_labels
from wickgrid.llm.logistic import (
    QuadraticPenalty,
    fit_platt_scaling,
    fit_logistic,
    sigmoid,
)
from wickgrid.llm.quality_views import (
    N_FEATURES,
    VIEWS,
    extract_document_features,
    build_view_matrices,
)
from wickgrid.sources.scratch import stage, workspace

_N_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are collected; the rest are treated as unlabelled. A view emits a
    pseudo-label if its calibrated probability is at least ``confidence``. The total weight of the pseudo-labels is
    capped at ``pseudo_weight`` times that of the labelled sample, so a large corpus cannot outweigh the true labels.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 10_000
    rounds: int = 3
    confidence: float = 0.95
    pseudo_weight: float = 0.25
    ridge: float = 0.02
    threshold: float = 0.5


@dataclass(frozen=True)
class ViewModel:
    """One view's logistic regression weights, its calibration, and the number of pseudo-labels used in its last fit."""

    weights: np.ndarray
    calibration: np.ndarray
    n_pseudo_labels: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of good quality."""
        slope, intercept = self.calibration
        return slope * (features @ self.weights) + intercept


@dataclass(frozen=True)
class QualityModel:
    """The two view models, and the weights and intercept that combine their log odds."""

    views: Sequence[ViewModel]
    blend: np.ndarray


def _fit_view(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: QuadraticPenalty,
    n_pseudo_labels: int = 0,
    initial_weights: np.ndarray | None = None,
) -> tuple[ViewModel, np.ndarray]:
    """Fit and calibrate one view. Return the model and the calibrated out-of-fold log odds for each row."""
    weights = fit_logistic(features, labels, penalty, initial_weights)
    folds = np.arange(len(labels)) % _N_FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in range(_N_FOLDS):
        train_mask = folds != fold
        oof_logits[~train_mask] = features[~train_mask] @ fit_logistic(
            features[train_mask], labels[train_mask], penalty, weights
        )
    slope, intercept = calibration = fit_platt_scaling(oof_logits, labels)
    return (
        ViewModel(weights, calibration, n_pseudo_labels),
        slope * oof_logits + intercept,
    )


def _exchange_pseudo_labels(
    unlabelled_df: DataFrame, views: Sequence[ViewModel], confidence: float
) -> list[np.ndarray]:
    """Return each view's row count, loss gradient and Hessian over the rows pseudo-labelled by the other view."""

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(1 + n_features + n_features**2) for n_features in N_FEATURES]
        for batch in batches:
            matrices = build_view_matrices(batch)
            for student, teacher in [(0, 1), (1, 0)]:
                teacher_probs = sigmoid(views[teacher].log_odds(matrices[teacher]))
                is_confident = (
                    np.maximum(teacher_probs, 1 - teacher_probs) >= confidence
                )
                features = matrices[student][is_confident]
                student_probs = sigmoid(features @ views[student].weights)
                scaled = (
                    features * np.sqrt(student_probs * (1 - student_probs))[:, None]
                )
                gradient = features.T @ (
                    student_probs - (teacher_probs[is_confident] > 0.5)
                )
                sums[student] += np.concatenate(
                    [[len(features)], gradient, (scaled.T @ scaled).ravel()]
                )
        values = np.concatenate(sums)
        yield pa.record_batch(
            {"slot": np.flatnonzero(values), "value": values[values != 0]}
        )

    totals = (
        unlabelled_df.mapInArrow(summarize_partition, "slot long, value double")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    sizes = [1 + n_features + n_features**2 for n_features in N_FEATURES]
    values = np.zeros(sum(sizes))
    values[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.split(values, sizes[:1])


def _summary_to_penalty(
    summary: np.ndarray,
    weights: np.ndarray,
    n_labelled: int,
    settings: CoTrainingSettings,
) -> QuadraticPenalty:
    n_features = len(weights)
    gradient = summary[1 : 1 + n_features]
    hessian = summary[1 + n_features :].reshape(n_features, n_features)
    scale = settings.pseudo_weight * min(1.0, n_labelled / max(summary[0], 1))
    return QuadraticPenalty(
        scale * hessian + settings.ridge * np.eye(n_features),
        scale * (hessian @ weights - gradient),
    )


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Train a model on the output of ``extract_document_features`` and ``labels`` with columns ``doc_id, quality``."""
    train_df = features_df.select("identity.doc_id", "content", "shape", "tags")
    with workspace():
        sample_df = F.broadcast(
            stage(sample_labels(labels, "quality", train_df, settings.max_labelled))
        )
        first_row = F.min(F.struct("label", "content", "shape", "tags")).alias("first")
        labelled_table = (
            train_df.join(sample_df, "doc_id")
            .groupBy("doc_id")
            .agg(first_row)
            .toArrow()
            .sort_by("doc_id")
        )
        labelled_batch = pa.RecordBatch.from_struct_array(
            labelled_table["first"].combine_chunks()
        )
        matrices = build_view_matrices(labelled_batch)
        y_true = labelled_batch["label"].to_numpy(zero_copy_only=False).astype(float)

        fits = [
            _fit_view(
                matrix, y_true, QuadraticPenalty.ridge(matrix.shape[1], settings.ridge)
            )
            for matrix in matrices
        ]
        for _ in range(settings.rounds):
            views = [view for view, _ in fits]
            summaries = _exchange_pseudo_labels(
                train_df.join(sample_df, "doc_id", "left_anti"),
                views,
                settings.confidence,
            )
            fits = []
            for matrix, view, summary in zip(matrices, views, summaries):
                penalty = _summary_to_penalty(
                    summary, view.weights, len(y_true), settings
                )
                fits.append(
                    _fit_view(matrix, y_true, penalty, round(summary[0]), view.weights)
                )
    views, oof_logits = zip(*fits)
    return QualityModel(views, fit_platt_scaling(np.column_stack(oof_logits), y_true))


def apply_model(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``identity``, each view's calibrated probability of good quality, and the combined ``score``."""
    score_cols = [*(f"{view}_score" for view in VIEWS), "score"]

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [
                view.log_odds(matrix)
                for view, matrix in zip(model.views, build_view_matrices(batch))
            ]
            logits.append(model.blend[:-1] @ logits + model.blend[-1])
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    **dict(zip(score_cols, map(sigmoid, logits))),
                }
            )

    score_schema = StructType.fromDDL(
        ", ".join(f"{name} double" for name in score_cols)
    )
    return features_df.mapInArrow(
        score_batches, StructType([features_df.schema["identity"], *score_schema])
    )


def _train_and_score(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> DataFrame:
    with workspace() as keep:
        features_df = extract_document_features(docs, settings.metadata)
        scored_df = apply_model(features_df, co_train(features_df, labels, settings))
        return keep(
            stage(scored_df.withColumn("kept", F.col("score") >= settings.threshold))
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of good quality), ``kept`` and per-view scores for each input row.

    Null text is treated as empty, and long texts are not truncated. Null metadata is a separate category. Null and
    conflicting labels are ignored; with no labels, every score is 0.5. A score equal to the threshold is kept.
    Every input row produces one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    return _train_and_score(docs, labels, settings).select(
        "identity.doc_id", "score", "kept", "content_score", "page_score"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return the documents that :func:`score_quality` marks as kept, preserving all columns."""
    return anti_join_documents(
        docs, _train_and_score(docs, labels, settings).filter("NOT kept")
    )
