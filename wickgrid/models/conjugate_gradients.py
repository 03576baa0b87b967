"""Least-squares solutions for several right-hand sides at once, by conjugate gradients on the normal equations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.errors import NotConvergedError
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.sources.scratch import release, stage_with_metrics

# Desired and acceptable tolerances for the largest gradient component, relative to the norms of target and solution.
_AIM, _ACCEPTED = 1e-14, 1e-12
_MAX_ITERATIONS = 10_000


def _iteration_metric_aggs(name: str) -> dict[str, Column]:
    x, r, p, q = (F.col(f"{vector}_{name}") for vector in "xrpq")
    weight = F.col("weight")
    products = {
        "xx": x * x,
        "pq": p * q,
        "rr": weight * r * r,
        "rq": weight * r * q,
        "qq": weight * q * q,
    }
    return {
        f"steepest_{name}": F.max(F.abs(r)),
        **{f"{key}_{name}": F.sum(value) for key, value in products.items()},
    }


def _conjugate_gradient_step(name: str, metrics: dict[str, float]) -> dict[str, Column]:
    x, r, p, q = (F.col(f"{vector}_{name}") for vector in "xrpq")
    rr, pq, rq, qq = (metrics[f"{key}_{name}"] for key in ("rr", "pq", "rq", "qq"))
    alpha = rr / pq
    beta = max(1 + alpha * (alpha * qq - 2 * rq) / rr, 0.0)
    r = r - alpha * q
    return {
        f"x_{name}": x + alpha * p,
        f"r_{name}": r,
        f"p_{name}": F.col("weight") * r + beta * p,
    }


def solve_least_squares(
    matrix: PreparedMatrix,
    transposed: PreparedMatrix,
    targets: DataFrame,
    weights: DataFrame,
) -> DataFrame:
    """Solve the least-squares problem for each value column of ``targets``, given a matrix with unit-norm columns.

    ``weights`` holds ``i, weight`` for every matrix column and acts as a diagonal preconditioner. If the solution is
    not unique, the one minimizing the sum of ``x**2 / weight`` is returned. Convergence is confirmed on every gradient
    component, recomputed from the residuals. The state per target is the solution ``x``, its gradient ``r``, the search
    direction ``p`` and the product ``q = A^T A p``.
    """
    target_names = targets.drop("i").columns
    targets, squared_norms = stage_with_metrics(
        targets, **{name: F.sum(F.col(name) * F.col(name)) for name in target_names}
    )

    def expand_exprs(*templates: str) -> list[str]:
        return [
            template.format(name) for name in target_names for template in templates
        ]

    def restart(solution: DataFrame) -> DataFrame:
        fitted = matrix.times(solution.select("i", *expand_exprs("x_{}")))
        gradient = transposed.times(
            targets.join(fitted, "i").selectExpr(
                "i", *expand_exprs("{0} - x_{0} AS r_{0}")
            )
        )
        return solution.join(gradient, "i").selectExpr(
            "*", *expand_exprs("weight * r_{0} AS p_{0}")
        )

    state = restart(weights.selectExpr("i", "weight", *expand_exprs("0D AS x_{}")))
    staged = None
    previous_norms = None
    for _ in range(_MAX_ITERATIONS):
        gram_product = transposed.times(
            matrix.times(state.selectExpr("i", *expand_exprs("p_{0} AS q_{0}")))
        )
        metric_aggs = {
            key: value
            for name in target_names
            for key, value in _iteration_metric_aggs(name).items()
        }
        previous_staged, (staged, metrics) = staged, stage_with_metrics(
            state.join(gram_product, "i"), **metric_aggs
        )
        release(previous_staged)
        gradient_norms = {
            name: metrics[f"steepest_{name}"]
            / (math.sqrt(squared_norms[name] + metrics[f"xx_{name}"]) or 1.0)
            for name in target_names
        }
        # Between the two tolerances, iterate only until rounding error stops the gradient from decreasing.
        active_targets = [
            name
            for name, norm in gradient_norms.items()
            if norm > _ACCEPTED or previous_norms and _AIM < norm < previous_norms[name]
        ]
        if active_targets:
            updates = {
                key: value
                for name in active_targets
                for key, value in _conjugate_gradient_step(name, metrics).items()
            }
            state, previous_norms = (
                staged.withColumns(updates).drop(*expand_exprs("q_{}")),
                gradient_norms,
            )
        elif previous_norms:
            state, previous_norms = (
                restart(staged.select("i", "weight", *expand_exprs("x_{}"))),
                None,
            )
        else:
            return staged.selectExpr("i", *expand_exprs("x_{0} AS {0}"))
    raise NotConvergedError(
        f"the fit still improves after {_MAX_ITERATIONS} iterations"
    )
