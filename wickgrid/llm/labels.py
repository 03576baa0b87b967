"""Bounded, deterministic sampling of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. A null id yields false."""
    id_str = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(id_str.cast("binary")) % 5 == 0, F.lit(False))


def sample_labels(
    labels: DataFrame, label_col: str, docs: DataFrame, limit: int
) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for at most ``limit`` documents, sampled by a hash of their ids.

    Null labels and documents with conflicting labels are ignored.
    """
    non_null = labels.filter(F.col(label_col).isNotNull()).select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    )
    label_bounds = non_null.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    valid_labels = label_bounds.filter("label = highest").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return (
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .select("doc_id", "label")
    )
