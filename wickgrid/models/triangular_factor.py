"""Tall-skinny QR (TSQR): compute the R factor by tree reduction (Demmel, Grigori, Hoemmen and Langou, 2012).

For a matrix with n columns, R is n x n and has the same singular values and right singular vectors. Unlike the Gram
matrix, it does not square the condition number, so nearly dependent columns remain distinguishable from dependent ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid import tuning

# Singular values below this fraction of the largest are rounding noise and indicate linearly dependent columns.
RANK_TOLERANCE = 1e-12
_MERGE_TASKS = 32
_CHUNK_ROWS = 4096


def collect_columns_if_narrow(cells: DataFrame) -> list[int] | None:
    """Return the sorted distinct column indices, or ``None`` if there are too many for a dense R factor."""
    limit = tuning.DENSE_COLUMNS.of(cells)
    index_rows = cells.select("j").distinct().orderBy("j").limit(limit + 1).collect()
    return [j for (j,) in index_rows] if len(index_rows) <= limit else None


def _incremental_qr(chunks: Iterable[np.ndarray], n_cols: int) -> np.ndarray:
    r_factor = np.zeros((n_cols, n_cols))
    for chunk in chunks:
        r_factor = np.linalg.qr(np.vstack([r_factor, chunk]), mode="r")
    return r_factor


def _tree_qr(
    df: DataFrame, n_cols: int, densify: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    def make_partition_factorizer(
        to_dense: Callable[[pa.RecordBatch], np.ndarray],
    ) -> Callable:
        def factorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(start, _CHUNK_ROWS)
                for batch in batches
                for start in range(0, len(batch), _CHUNK_ROWS)
            )
            r_factor = _incremental_qr(map(to_dense, chunks), n_cols)
            if r_factor.any():
                yield pa.record_batch({"values": [r_factor.ravel()]})

        return factorize

    def stack_factors(batch: pa.RecordBatch) -> np.ndarray:
        return batch["values"].flatten().to_numpy().reshape(-1, n_cols)

    partial_factors = df.mapInArrow(
        make_partition_factorizer(densify), "values array<double>"
    )
    repartitioned = partial_factors.withColumn(
        "task", F.spark_partition_id() % _MERGE_TASKS
    ).repartition("task")
    merged = repartitioned.mapInArrow(
        make_partition_factorizer(stack_factors), "values array<double>"
    )
    return _incremental_qr(map(stack_factors, merged.toArrow().to_batches()), n_cols)


def dense_r_factor(df: DataFrame) -> np.ndarray:
    """Compute the R factor of a DataFrame treated as a dense matrix. All columns must be non-null doubles."""
    return _tree_qr(
        df,
        len(df.columns),
        lambda batch: np.column_stack([c.to_numpy() for c in batch.columns]),
    )


def to_sparse_rows(cells: DataFrame) -> DataFrame:
    """Group cleaned cells into sparse rows of ``i, entries``. The matrix must be narrow."""
    return cells.groupBy("i").agg(F.collect_list(F.struct("j", "v")).alias("entries"))


def sparse_r_factor(
    df: DataFrame, columns: Sequence[int], leading_cols: Sequence[str] = ()
) -> np.ndarray:
    """Compute the R factor of the double columns ``leading_cols`` followed by the ``entries`` at ``columns``."""
    indices = np.array(columns, dtype=np.int64)
    n_cols = len(leading_cols) + len(columns)

    def densify(batch: pa.RecordBatch) -> np.ndarray:
        dense = np.zeros((len(batch), n_cols))
        for idx, name in enumerate(leading_cols):
            dense[:, idx] = batch[name].to_numpy()
        entries = batch["entries"].flatten()
        row_idx = np.repeat(
            np.arange(len(batch)),
            batch["entries"].value_lengths().fill_null(0).to_numpy(),
        )
        col_idx = len(leading_cols) + np.searchsorted(
            indices, entries.field("j").to_numpy()
        )
        dense[row_idx, col_idx] = entries.field("v").to_numpy()
        return dense

    return (
        _tree_qr(df.select(*leading_cols, "entries"), n_cols, densify)
        if n_cols
        else np.zeros((0, 0))
    )
