"""Linear regression on a matrix with any number of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.functions.numbers import hashed_uniform
from wickgrid.models.conjugate_gradients import solve_least_squares
from wickgrid.models.triangular_factor import (
    RANK_TOLERANCE,
    dense_r_factor,
    sparse_r_factor,
    collect_columns_if_narrow,
    to_sparse_rows,
)
from wickgrid.operators.joins import salted_lookup_join
from wickgrid.operators.matrix import transpose
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.sources.scratch import create_local_df, stage, workspace

INTERCEPT = "intercept"
_PROBE_COLUMNS = [f"probe{n}" for n in range(4)]
# Thresholds on the recovery error of a probe vector with entries up to 1: above the first indicates linear dependence,
# below the second is numerical noise.
_DEPENDENCE, _NOISE = 1e-5, 1e-12


def fit_least_squares(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Regress ``labels`` (``i, v``) on the cleaned matrix cells ``features`` and return ``term, coefficient, rmse``.

    A term is a column index or ``"intercept"``. Unlabelled rows are ignored. If the solution is not unique, the
    minimum-norm one is returned. A narrow matrix needs one pass; a wide one is solved by conjugate gradients.
    """
    labels = stage(labels.select("i", "v"))
    features = stage(salted_lookup_join(features, labels.select("i"), ["i"], "semi"))
    columns = collect_columns_if_narrow(features)
    return (
        _fit_iteratively(features, labels)
        if columns is None
        else _fit_single_pass(features, labels, columns)
    )


def _fit_single_pass(
    features: DataFrame, labels: DataFrame, columns: list[int]
) -> DataFrame:
    examples = labels.withColumn("one", F.lit(1.0)).join(
        to_sparse_rows(features), "i", "left"
    )
    r_factor = sparse_r_factor(examples, columns, ["one", "v"])
    sqrt_n_rows, result_rows = abs(r_factor[0, 0]), []
    if sqrt_n_rows:
        design = np.delete(r_factor, 1, axis=1)
        target = r_factor[:, 1]
        coefficients = np.linalg.lstsq(design, target, rcond=RANK_TOLERANCE)[0]
        rmse = float(np.linalg.norm(design @ coefficients - target) / sqrt_n_rows)
        result_rows = [
            (str(term), value, rmse)
            for term, value in zip([INTERCEPT, *columns], coefficients.tolist())
        ]
    return create_local_df(
        features.sparkSession,
        result_rows,
        "term string, coefficient double, rmse double",
    )


def _fit_iteratively(features: DataFrame, labels: DataFrame) -> DataFrame:
    (intercept_index,) = features.agg(F.min("j") - 1).first()
    design = features.unionByName(
        labels.withColumns({"j": F.lit(intercept_index), "v": F.lit(1.0)})
    )
    with workspace() as keep:
        norms = stage(
            design.groupBy("j").agg(
                F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm")
            )
        )
        normalized = stage(
            salted_lookup_join(design, norms, ["j"]).select(
                "i", "j", _unscale_coefficient("v").alias("v")
            )
        )
        with PreparedMatrix(normalized) as matrix, PreparedMatrix(
            transpose(normalized)
        ) as transposed:
            solution = _fit_minimum_norm(
                matrix, transposed, labels.toDF("i", "x"), norms.toDF("i", "norm")
            )
            predictions = matrix.times(solution.select("i", "x")).join(labels, "i")
            (rmse,) = predictions.agg(
                F.sqrt(F.avg(F.pow(F.col("x") - F.col("v"), 2)))
            ).first()
        term = (
            F.when(F.col("i") == intercept_index, INTERCEPT)
            .otherwise(F.col("i").cast("string"))
            .alias("term")
        )
        return keep(
            stage(
                solution.select(
                    term,
                    _unscale_coefficient("x").alias("coefficient"),
                    F.lit(rmse).alias("rmse"),
                )
            )
        )


def _unscale_coefficient(name: str) -> Column:
    return F.coalesce(F.try_divide(name, "norm"), F.lit(0.0))


def _remove_null_space_component(
    solution: DataFrame, null_space: np.ndarray
) -> DataFrame:
    """Minimize the unscaled norm of ``x`` along the given linear combinations of the probes' recovery errors."""
    if not null_space.size:
        return solution
    r_factor = dense_r_factor(
        solution.select(
            *(_unscale_coefficient(name).alias(name) for name in [*_PROBE_COLUMNS, "x"])
        )
    )
    probe_weights = (
        null_space @ np.linalg.lstsq(r_factor[:, :-1] @ null_space, r_factor[:, -1])[0]
    )
    return solution.withColumn(
        "x",
        F.col("x")
        - sum(
            weight * F.col(name)
            for name, weight in zip(_PROBE_COLUMNS, probe_weights.tolist())
        ),
    )


def _fit_minimum_norm(
    matrix: PreparedMatrix,
    transposed: PreparedMatrix,
    target: DataFrame,
    norms: DataFrame,
) -> DataFrame:
    """Return the solution ``i, x, norm`` for a column-normalized matrix that has minimum norm in the original scale.

    Normalizing speeds up convergence and keeps small columns accurate, but with linearly dependent columns it changes
    which solution has minimum norm. To detect this, random probe vectors are solved for too; their recovery errors lie
    in the null space. If they span it, it is projected out. Otherwise the solve is repeated with a common scale for all
    dependent columns. A final iterative refinement step makes the error small relative to the residuals, not just the
    target.
    """
    probes = {
        name: hashed_uniform(F.lit(name), "i") * F.signum("norm")
        for name in _PROBE_COLUMNS
    }
    column_weights = norms.withColumn("weight", F.lit(1.0))
    targets = target.join(matrix.times(norms.withColumns(probes).drop("norm")), "i")
    solution = solve_least_squares(matrix, transposed, targets, column_weights).join(
        column_weights, "i"
    )
    solution = solution.withColumns(
        {name: probe - F.col(name) for name, probe in probes.items()}
    )
    is_dependent = F.greatest(*map(F.abs, _PROBE_COLUMNS)) > _NOISE
    solution = stage(
        solution.withColumns(
            {name: F.col(name) * is_dependent.cast("int") for name in _PROBE_COLUMNS}
        )
    )

    _, singular_values, right_vectors = np.linalg.svd(
        dense_r_factor(solution.select(*_PROBE_COLUMNS))
    )
    null_space = right_vectors[singular_values > _DEPENDENCE].T
    if null_space.shape[1] == len(_PROBE_COLUMNS):
        (min_norm,) = solution.filter(is_dependent).agg(F.min("norm")).first()
        weight = F.when(is_dependent, F.pow(F.col("norm") / min_norm, 2)).otherwise(1.0)
        column_weights = solution.select("i", "norm", weight.alias("weight"))
        null_space = null_space[:, :0]
        solution = solve_least_squares(matrix, transposed, target, column_weights).join(
            column_weights, "i"
        )

    solution = _remove_null_space_component(solution, null_space).withColumnRenamed(
        "x", "rough"
    )
    residuals = target.join(
        matrix.times(solution.select("i", "rough")), "i"
    ).selectExpr("i", "x - rough AS x")
    correction = solve_least_squares(
        matrix, transposed, residuals, column_weights
    ).join(solution, "i")
    return _remove_null_space_component(
        correction.withColumn("x", F.col("rough") + F.col("x")), null_space
    )
