"""Solve a large, sparse, diagonally dominant linear system by Jacobi iteration."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.errors import NotConvergedError
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.sources.scratch import checkpoint_with_metrics, stage, stage_with_metrics

_SWEEPS_PER_CYCLE = 6


@dataclass(frozen=True)
class Solution:
    """The solution vector as ``i, x``, its maximum absolute residual, and the number of sweeps run."""

    unknowns: DataFrame
    residual: float
    n_sweeps: int


def _diagonal_row_value(name: str) -> Column:
    """Return an aggregate that passes vector column ``name`` through the product unchanged, via the diagonal cell."""
    return F.expr(f"sum(if(i = j, {name}, 0)) AS {name}")


def _compute_row_stats(cells: DataFrame, rhs: DataFrame) -> DataFrame:
    """Return the ``diagonal``, off-diagonal absolute sum ``others`` and right-hand side ``b`` for each unknown ``i``."""
    row_entries = cells.selectExpr(
        "i", "if(i = j, v, 0) AS diagonal", "if(i = j, 0, abs(v)) AS others", "0D AS b"
    )
    entries = row_entries.union(cells.selectExpr("j", "0D", "0D", "0D")).union(
        rhs.selectExpr("i", "0D", "0D", "v")
    )
    return entries.groupBy("i").agg(
        *(F.sum(name).alias(name) for name in ("diagonal", "others", "b"))
    )


def _run_jacobi_sweeps(
    matrix: PreparedMatrix, state: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Run one cycle of Jacobi sweeps from iterate ``x0`` and residual ``r0``, adding columns ``x1, r1, x2, ...``.

    Also returns the Gram matrix of the residuals.
    """
    for n in range(_SWEEPS_PER_CYCLE):
        correction = f"r{n} / diagonal"
        next_x = F.expr(f"sum(if(i = j, x{n} + {correction}, 0)) AS x{n + 1}")
        next_r = F.expr(f"sum(if(i = j, 0, -v * {correction})) AS r{n + 1}")
        state = (
            matrix.terms(state)
            .groupBy("i")
            .agg(*map(_diagonal_row_value, state.drop("i").columns), next_x, next_r)
        )
    n_iterates = _SWEEPS_PER_CYCLE + 1
    gram_sql = ", ".join(
        f"sum(r{min(m, n)} * r{max(m, n)})"
        for m in range(n_iterates)
        for n in range(n_iterates)
    )
    state, metrics = checkpoint_with_metrics(
        state, products=F.expr(f"array({gram_sql})")
    )
    return state, np.array(metrics["products"], dtype=float).reshape(
        n_iterates, n_iterates
    )


def _min_residual_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the norm of the combined residuals given their Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(len(scale)), scale
    )
    return weights / weights.sum()


def _restart(
    matrix: PreparedMatrix, state: DataFrame, weights: np.ndarray
) -> tuple[DataFrame, float]:
    """Set ``x0`` to the weighted sum of the iterates, and return the new state with its maximum absolute residual.

    The residual is recomputed from the equations, so that extrapolation error and rounding drift cannot understate it.
    """
    weighted_sum = sum(
        weight * F.col(f"x{n}") for n, weight in enumerate(weights.tolist())
    )
    terms = matrix.terms(state.select("i", "diagonal", "b", weighted_sum.alias("x0")))
    residual = F.expr("sum(if(i = j, b, 0) - v * x0) AS r0")
    restarted = terms.groupBy("i").agg(
        *map(_diagonal_row_value, ["diagonal", "b", "x0"]), residual
    )
    restarted, metrics = checkpoint_with_metrics(restarted, largest=F.max(F.abs("r0")))
    return restarted, metrics["largest"]


def solve(
    cells: DataFrame, rhs: DataFrame, tolerance: float = 1e-6, max_sweeps: int = 10_000
) -> Solution | None:
    """Solve ``cells * x = rhs`` to within ``tolerance * max(abs(rhs))`` in every row. Both inputs must be cleaned.

    Returns ``None`` unless the matrix is strictly row diagonally dominant, which guarantees that Jacobi converges. After
    each cycle of sweeps, reduced rank extrapolation combines the iterates to minimize the residual, which saves most of
    the sweeps when the dominance is marginal. An extrapolation is accepted only if it has the best residual norm so far.
    """
    cells = stage(cells)
    n_non_dominant = F.count_if(F.abs("diagonal") <= F.col("others"))
    row_stats, metrics = stage_with_metrics(
        _compute_row_stats(cells, rhs), n_weak=n_non_dominant, largest=F.max(F.abs("b"))
    )
    if metrics["n_weak"]:
        return None

    state = row_stats.selectExpr("i", "diagonal", "b", "0D AS x0", "b AS r0")
    residual = metrics["largest"] or 0.0
    threshold = tolerance * residual
    best_sq_norm = math.inf
    n_sweeps = 0
    with PreparedMatrix(cells) as matrix:
        while not residual <= threshold:
            n_sweeps += _SWEEPS_PER_CYCLE
            if n_sweeps > max_sweeps or math.isnan(residual):
                raise NotConvergedError(
                    f"the residual is {residual}, not within {threshold}"
                )
            state, gram = _run_jacobi_sweeps(matrix, state)
            weights = np.eye(len(gram))[-1]
            if gram[-1, -1] > 0:
                candidate_weights = _min_residual_weights(gram)
                if (
                    sq_norm := abs(candidate_weights @ gram @ candidate_weights)
                ) < 0.99 * best_sq_norm:
                    weights, best_sq_norm = candidate_weights, sq_norm
            state, residual = _restart(matrix, state, weights)
    return Solution(state.selectExpr("i", "x0 AS x"), residual, n_sweeps)
