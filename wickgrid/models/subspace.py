"""Subspace iteration for the leading singular vectors of a matrix that is too wide for a dense R factor.

A *block* is a DataFrame with columns ``i, x0, x1, ...`` that stores a few vectors of any length, one per ``x`` column.
Blocks stay distributed. NumPy only handles small matrices whose dimensions depend on the number of vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.errors import NotConvergedError
from wickgrid.functions.numbers import hashed_uniform
from wickgrid.models.triangular_factor import RANK_TOLERANCE, dense_r_factor
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.sources.scratch import release, stage

# Extra vectors speed up convergence when the singular values are clustered.
_OVERSAMPLING = 11
# Round-off error keeps residuals from falling below this fraction of the largest singular value.
_ROUNDOFF_TOLERANCE = 1e-15
_MAX_ITERATIONS = 1_000


def _shift_and_multiply(
    block: DataFrame, weights: np.ndarray, shift: np.ndarray | None = None
) -> DataFrame:
    """Compute ``(block - shift) @ weights``, where ``shift`` is an optional row vector."""
    offsets = np.zeros(weights.shape[1]) if shift is None else -shift @ weights
    sum_exprs = [
        " + ".join(
            [
                *(f"x{n} * {weight!r}D" for n, weight in enumerate(column)),
                f"{offset!r}D",
            ]
        )
        for column, offset in zip(weights.T.tolist(), offsets.tolist())
    ]
    return block.selectExpr(
        "i", *(f"{expr} AS x{n}" for n, expr in enumerate(sum_exprs))
    )


def _orthonormalization_matrix(r_factor: np.ndarray) -> np.ndarray:
    """Return the matrix that orthonormalizes a block with this R factor, in Gram-Schmidt order."""
    norms = np.linalg.norm(r_factor, axis=0)
    return np.linalg.inv(np.linalg.qr(r_factor / norms, mode="r")) / norms[:, None]


def _center_factor(
    block: DataFrame, centered: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    if not centered:
        return dense_r_factor(block.drop("i")), None
    r_factor = dense_r_factor(block.withColumn("i", F.lit(1.0)))
    return r_factor[1:, 1:], r_factor[0, 1:] / r_factor[0, 0]


def leading_singular_vectors(
    matrix: PreparedMatrix,
    transposed: PreparedMatrix,
    columns: DataFrame,
    n_components: int,
    tolerance: float,
    centered: bool = False,
) -> tuple[list[float], DataFrame]:
    """Return up to ``n_components`` nonzero singular values, largest first, and a block of their right vectors.

    ``transposed`` is the transpose of ``matrix``, and ``columns`` lists its row indices as ``i``. If ``centered`` is
    set, column means are subtracted implicitly. The block is orthonormalized after each of the two multiplications,
    which avoids squaring the singular values and losing small ones next to much larger ones. Iteration stops when
    each residual is within ``tolerance`` times its singular value.
    """
    block_size = columns.limit(n_components + _OVERSAMPLING).count()
    right_block = stage(
        columns.select(
            "i",
            *(hashed_uniform(F.lit(n), "i").alias(f"x{n}") for n in range(block_size)),
        )
    )
    basis = _shift_and_multiply(
        right_block, _orthonormalization_matrix(dense_r_factor(right_block.drop("i")))
    )
    for _ in range(_MAX_ITERATIONS):
        left_block = stage(matrix.times(basis))
        left_factor, mean = _center_factor(left_block, centered)
        _, sigmas, rotation = np.linalg.svd(left_factor)
        rank = np.count_nonzero(sigmas > RANK_TOLERANCE * sigmas[0])
        if not rank:
            return [], columns
        sigmas = sigmas[:rank]
        rotation = rotation[:rank].T

        prev_right_block, right_block = right_block, stage(
            transposed.times(_shift_and_multiply(left_block, rotation / sigmas, mean))
        )
        renamed = right_block.toDF(
            "i", *(f"{name}_next" for name in right_block.columns[1:])
        )
        right_factor = dense_r_factor(basis.join(renamed, "i").drop("i"))[:, -rank:]
        # The last rows hold the residual: the component of the new vectors orthogonal to the current basis.
        residuals = np.linalg.norm(right_factor[-rank:], axis=0)
        if (residuals <= tolerance * sigmas + _ROUNDOFF_TOLERANCE * sigmas[0])[
            :n_components
        ].all():
            return sigmas[:n_components].tolist(), _shift_and_multiply(
                basis, rotation[:, :n_components]
            )
        release(prev_right_block, left_block)
        basis = _shift_and_multiply(
            right_block, _orthonormalization_matrix(right_factor)
        )
    raise NotConvergedError(
        f"the singular vectors still move after {_MAX_ITERATIONS} cycles"
    )
