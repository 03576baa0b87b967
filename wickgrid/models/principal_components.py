"""Principal component analysis (PCA) for sparse matrices with any number of rows. Missing cells are treated as 0."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.models.subspace import leading_singular_vectors
from wickgrid.models.triangular_factor import (
    RANK_TOLERANCE,
    sparse_r_factor,
    collect_columns_if_narrow,
    to_sparse_rows,
)
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.matrix import transpose
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.sources.scratch import create_local_df

_TOLERANCE = 1e-10


def fit_principal_components(cells: DataFrame, n_components: int = 3) -> DataFrame:
    """Fit PCA on cleaned cells and return the column means and loadings as ``j, mean, pc1, pc2, ...``.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Components beyond the rank of
    the centered matrix are 0. Narrow matrices are fitted in a single pass, and wide ones iteratively.
    """
    pc_names = [f"pc{n + 1}" for n in range(n_components)]
    columns = collect_columns_if_narrow(cells)
    model = (
        _fit_iteratively(cells, pc_names)
        if columns is None
        else _fit_single_pass(cells, columns, pc_names)
    )

    def largest_loading_sign(name: str) -> Column:
        return F.signum(F.min_by(name, F.struct(-F.round(F.abs(name), 12), "j")))

    signs = model.agg(*map(largest_loading_sign, pc_names)).first()
    return model.withColumns(
        {name: F.col(name) * F.lit(sign) for name, sign in zip(pc_names, signs)}
    )


def _fit_single_pass(
    cells: DataFrame, columns: list[int], pc_names: list[str]
) -> DataFrame:
    model_rows = []
    if columns:
        # With a leading column of ones, the first row of R gives the means and the rest is R for the centered data.
        r_factor = sparse_r_factor(
            to_sparse_rows(cells).withColumn("one", F.lit(1.0)), columns, ["one"]
        )
        _, sigmas, vectors = np.linalg.svd(r_factor[1:, 1:])
        loadings = np.vstack(
            [
                vectors[sigmas > RANK_TOLERANCE * sigmas[0]],
                np.zeros((len(pc_names), len(columns))),
            ]
        )
        model_rows = list(
            zip(
                columns,
                (r_factor[0, 1:] / r_factor[0, 0]).tolist(),
                *loadings[: len(pc_names)].tolist(),
            )
        )
    schema = ", ".join(
        ["j bigint", *(f"{name} double" for name in ["mean", *pc_names])]
    )
    return create_local_df(cells.sparkSession, model_rows, schema)


def _fit_iteratively(cells: DataFrame, pc_names: list[str]) -> DataFrame:
    (n_rows,) = cells.agg(F.count_distinct("i")).first()
    mean = F.sum("v") / n_rows
    # Only dense columns can have a mean far above their standard deviation. Centering them up front preserves sparsity.
    shift = F.when(F.count("*") == n_rows, mean).otherwise(0.0)
    means = SizedLookup(
        cells.groupBy("j").agg(mean.alias("mean"), shift.alias("shift")), ["j"]
    )
    shifted = means.join(cells).selectExpr("i", "j", "v - shift AS v")
    with PreparedMatrix(shifted) as matrix, PreparedMatrix(
        transpose(shifted)
    ) as transposed:
        columns = means.table.select(F.col("j").alias("i"))
        sigmas, vectors = leading_singular_vectors(
            matrix, transposed, columns, len(pc_names), _TOLERANCE, centered=True
        )
    loadings = vectors.toDF("j", *pc_names[: len(sigmas)]).withColumns(
        dict.fromkeys(pc_names[len(sigmas) :], F.lit(0.0))
    )
    return means.table.drop("shift").join(loadings, "j")


def project_rows(cells: DataFrame, model: DataFrame) -> DataFrame:
    """Return each row's PCA scores as ``i, pc1, pc2, ...``. Centering is applied as a constant offset per component."""
    pc_names = model.drop("j", "mean").columns
    offsets = model.agg(
        *(F.sum(F.col("mean") * F.col(name)) for name in pc_names)
    ).first()
    scores = [
        (F.sum(F.col("v") * F.col(name)) - F.lit(offset)).alias(name)
        for name, offset in zip(pc_names, offsets)
    ]
    return SizedLookup(model, ["j"]).join(cells).groupBy("i").agg(*scores)
