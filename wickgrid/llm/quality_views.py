"""Extract two disjoint feature views of a document: its text content, and its page shape and crawl metadata."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.llm.batches import map_texts
from wickgrid.llm.documents import identity
from wickgrid.llm.shingles import build_shingle_set, hash_words

VIEWS = ("content", "page")

_WORD_BUCKETS = 64
# Added to the word count when computing word frequencies, so that a word in a very short text does not look like spam.
_SMOOTHING_WORDS = 20
_METADATA_BUCKETS = 64
_N_SHAPE_FEATURES = 5
# The page view is piecewise linear in each shape feature, with knots at these values.
_KNOTS = np.linspace(0, 1, 9)
# Bytes grouped by character class. All other bytes are treated as lowercase or non-ASCII letters.
_CHAR_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b" \t\r\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_N_CONTENT_FEATURES = _N_CHAR_CLASSES**2 + _WORD_BUCKETS + 3

N_FEATURES = (
    _N_CONTENT_FEATURES + 1,
    _N_SHAPE_FEATURES * len(_KNOTS) + _METADATA_BUCKETS + 1,
)


def _quantize_to_bytes(values: np.ndarray) -> bytes:
    return np.rint(255 * np.clip(values, 0, 1)).astype(np.uint8).tobytes()


def _extract_text_features(text: bytes) -> tuple[bytes, bytes]:
    """Return content features (character class bigrams, hashed words, repetition) and shape features, one byte each."""
    word_hashes = hash_words(text)
    n_bytes = max(len(text), 1)
    n_words = max(len(word_hashes), 1)
    n_lines = text.count(b"\n") + 1
    classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    bigram_freqs = (
        np.bincount(
            classes[:-1] * _N_CHAR_CLASSES + classes[1:], minlength=_N_CHAR_CLASSES**2
        )
        / n_bytes
    )
    word_freqs = np.bincount(
        (word_hashes % _WORD_BUCKETS).astype(np.intp), minlength=_WORD_BUCKETS
    ) / (n_words + _SMOOTHING_WORDS)
    repetition = [
        1 - len(build_shingle_set(word_hashes, 1)) / n_words,
        1 - len(build_shingle_set(word_hashes, 3)) / max(n_words - 2, 1),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
    ]
    shape_features = [
        np.log2(n_bytes) / 20,
        np.log2(n_lines) / 12,
        np.log2(n_bytes / n_lines + 1) / 14,
        np.log2(n_bytes / n_words) / 5,
        len(zlib.compress(text, 1)) / n_bytes,
    ]
    return _quantize_to_bytes(
        np.concatenate([np.sqrt(bigram_freqs), word_freqs, repetition])
    ), _quantize_to_bytes(np.array(shape_features))


def extract_document_features(
    docs: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return ``identity, content, shape, tags``, encoding both views of each full document in under 200 bytes.

    The page view covers size, line count, mean line length, bytes per word, compression ratio and the hashed values of
    ``metadata_cols``. Null is hashed like any other value.
    """
    metadata_buckets = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(_METADATA_BUCKETS))
        for name in metadata_cols
    ]
    tagged_docs = docs.select(
        identity(), F.array(*metadata_buckets).cast("array<int>").alias("tags"), "text"
    )
    return map_texts(
        tagged_docs, "text", _extract_text_features, "content binary, shape binary"
    )


def _decode_features(column: pa.Array, n_features: int) -> np.ndarray:
    return (
        np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, n_features)
        / 255
    )


def build_view_matrices(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Build the feature matrices of both views, each ending in an intercept column of ones."""
    n_rows = len(batch)
    knot_weights = (
        1
        - np.abs(
            _decode_features(batch["shape"], _N_SHAPE_FEATURES)[:, :, None] - _KNOTS
        )
        / _KNOTS[1]
    )
    shape_features = np.maximum(knot_weights, 0).reshape(
        n_rows, _N_SHAPE_FEATURES * len(_KNOTS)
    )
    metadata_features = np.zeros((n_rows, _METADATA_BUCKETS))
    row_indices = np.repeat(np.arange(n_rows), batch["tags"].value_lengths().to_numpy())
    # A small value makes the ridge penalty regularize the metadata features more strongly than the shape features.
    metadata_features[row_indices, batch["tags"].flatten().to_numpy()] = 0.1
    intercept = np.ones(n_rows)
    return np.column_stack(
        [_decode_features(batch["content"], _N_CONTENT_FEATURES), intercept]
    ), np.column_stack([shape_features, metadata_features, intercept])
