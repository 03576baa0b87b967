"""Truncated SVD of a sparse matrix: the largest singular values and their right singular vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.models.subspace import leading_singular_vectors
from wickgrid.models.triangular_factor import (
    RANK_TOLERANCE,
    sparse_r_factor,
    collect_columns_if_narrow,
    to_sparse_rows,
)
from wickgrid.operators.matrix import transpose
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.sources.scratch import create_local_df, stage


def truncated_svd(
    cells: DataFrame, rank: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Return ``component, j, sigma, loading`` for the ``rank`` largest nonzero singular values of cleaned cells.

    Narrow matrices are factorized exactly in a single pass. Wide ones use subspace iteration until the relative
    residual of each singular value is within ``tolerance``.
    """
    cells = stage(cells)
    columns = collect_columns_if_narrow(cells)
    return (
        _iterative_svd(cells, rank, tolerance)
        if columns is None
        else _exact_svd(cells, columns, rank)
    )


def _exact_svd(cells: DataFrame, columns: list[int], rank: int) -> DataFrame:
    _, sigmas, vectors = np.linalg.svd(sparse_r_factor(to_sparse_rows(cells), columns))
    loadings = [
        (component, j, sigma, loading)
        for component, (sigma, vector) in enumerate(
            zip(sigmas[:rank].tolist(), vectors), start=1
        )
        if sigma > RANK_TOLERANCE * sigmas[0]
        for j, loading in zip(columns, vector.tolist())
    ]
    return create_local_df(
        cells.sparkSession,
        loadings,
        "component int, j bigint, sigma double, loading double",
    )


def _iterative_svd(cells: DataFrame, rank: int, tolerance: float) -> DataFrame:
    columns = transpose(cells).select("i").distinct()
    with PreparedMatrix(cells) as matrix, PreparedMatrix(
        transpose(cells)
    ) as transposed:
        sigmas, vectors = leading_singular_vectors(
            matrix, transposed, columns, rank, tolerance
        )
    loading_array = F.array(*vectors.columns[1:]).cast("array<double>")
    sigma = F.get(F.lit(sigmas).cast("array<double>"), "n").alias("sigma")
    loadings = vectors.select(
        F.col("i").alias("j"), F.posexplode(loading_array).alias("n", "loading")
    )
    return loadings.select((F.col("n") + 1).alias("component"), "j", sigma, "loading")
