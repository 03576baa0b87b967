"""Low-rank matrix completion by alternating least squares (ALS) with bias terms.

Each row's normal equations are sums over its cells, so they are built by an ordinary aggregation and a skewed column
is never collected into one task. NumPy only solves the small aggregated systems, one batch at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.errors import NotConvergedError
from wickgrid.functions.numbers import hashed_uniform
from wickgrid.operators.joins import find_hot_keys, salted_lookup_join
from wickgrid.operators.matrix import is_valid_cell, transpose
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    create_local_df,
    stage,
    store,
)

# Values are clipped to the 1st-99th percentile range, extended on each side by this multiple of its width.
_OUTLIER_FENCE_MULTIPLIER = 1.0


@dataclass(frozen=True)
class LowRankModel:
    """Predicts ``mean + scale * (row bias + column bias + row factors . column factors)``.

    ``rows`` and ``columns`` both hold ``i, bias, f0, f1, ...``.
    """

    rows: DataFrame
    columns: DataFrame
    mean: float
    scale: float

    def save(self, path: str) -> None:
        store(self.rows, f"{path}/rows")
        store(self.columns, f"{path}/columns")
        scale = create_local_df(
            self.rows.sparkSession,
            [(self.mean, self.scale)],
            "mean double, scale double",
        )
        store(scale, f"{path}/scale")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LowRankModel:
        rows, columns, scale = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("rows", "columns", "scale")
        )
        return cls(rows, columns, *scale.first())

    def predict(self, cells: DataFrame) -> DataFrame:
        """Add ``predicted`` for each ``i, j``. An unseen row or column falls back to the mean and the other's bias."""
        param_names = self.rows.columns[1:]
        joined = cells
        for join_key, struct_name, factors in [
            ("i", "of_row", self.rows),
            ("j", "of_column", self.columns),
        ]:
            lookup = factors.select(
                F.col("i").alias(join_key), F.struct(*param_names).alias(struct_name)
            )
            joined = salted_lookup_join(
                joined, lookup, [join_key], "left", hot=find_hot_keys(cells, [join_key])
            )
        row, column = F.col("of_row"), F.col("of_column")
        terms = [
            row.bias,
            column.bias,
            sum(row[name] * column[name] for name in param_names[1:]),
        ]
        deviation = sum(F.coalesce(term, F.lit(0.0)) for term in terms)
        return joined.select(
            *cells.columns, (self.mean + self.scale * deviation).alias("predicted")
        )


def _refit_factors(
    observed: PreparedMatrix, fixed_factors: DataFrame, penalty: float
) -> DataFrame:
    """Solve for each row's bias and factors with the column factors held fixed, and return them with its ``loss``."""
    param_names = fixed_factors.columns[1:]
    regressors = ["1D", *param_names[1:]]
    n_params = len(param_names)

    @F.arrow_udf("array<double>")
    def solve_ridge(products: pa.Array, targets: pa.Array) -> pa.Array:
        systems = products.flatten().to_numpy().reshape(
            -1, n_params, n_params
        ) + penalty * np.eye(n_params)
        solutions = np.linalg.solve(
            systems, targets.flatten().to_numpy().reshape(-1, n_params, 1)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(systems) + 1) * n_params, solutions.ravel()
        )

    products = ", ".join(
        f"sum({min(a, b)} * {max(a, b)})" for a in regressors for b in regressors
    )
    targets = ", ".join(f"sum({a} * (v - bias))" for a in regressors)
    equations = [
        F.expr(f"array({products}) AS products"),
        F.expr(f"array({targets}) AS targets"),
    ]
    sums = (
        observed.terms(fixed_factors)
        .groupBy("i")
        .agg(*equations, F.expr("sum((v - bias) * (v - bias)) AS squares"))
    )
    explained = " + ".join(f"solved[{n}] * targets[{n}]" for n in range(n_params))
    return sums.withColumn("solved", solve_ridge("products", "targets")).selectExpr(
        "i",
        *(f"solved[{n}] AS {name}" for n, name in enumerate(param_names)),
        f"squares - ({explained}) AS loss",
    )


def _clip_outliers(cells: DataFrame) -> DataFrame:
    """Clip outliers, each of which would otherwise distort the fit of its entire row and column."""
    low, high = cells.agg(F.percentile_approx("v", [0.01, 0.99])).first()[0] or (
        0.0,
        0.0,
    )
    margin = _OUTLIER_FENCE_MULTIPLIER * (high - low)
    return cells.withColumn(
        "v", F.least(F.greatest("v", F.lit(low - margin)), F.lit(high + margin))
    )


def fit_low_rank(
    observations: DataFrame,
    rank: int = 5,
    penalty: float = 1.0,
    tolerance: float = 0.002,
    max_iterations: int = 100,
) -> LowRankModel:
    """Fit a model to raw ``i, j, v`` rows. Invalid rows are skipped, and duplicate cells are averaged, not summed.

    Values are standardized first, so ``penalty`` is scale-independent. The fit converges when an iteration reduces the
    loss per cell by no more than ``tolerance``, as a fraction of the variance.
    """
    cells = _clip_outliers(
        stage(
            observations.filter(is_valid_cell())
            .groupBy("i", "j")
            .agg(F.avg("v").alias("v"))
        )
    )
    n_cells, mean, scale = cells.agg(
        F.count("*"), F.avg("v"), F.stddev_pop("v")
    ).first()
    mean = mean or 0.0
    scale = scale or 1.0
    loss = np.inf
    standardized = cells.select("i", "j", ((F.col("v") - mean) / scale).alias("v"))
    initial_factors = [
        (hashed_uniform(F.lit(n), "i") / 2).alias(f"f{n}") for n in range(rank)
    ]
    column_factors = (
        cells.select(F.col("j").alias("i"))
        .distinct()
        .select("i", F.lit(0.0).alias("bias"), *initial_factors)
    )
    with PreparedMatrix(standardized) as by_row, PreparedMatrix(
        transpose(standardized)
    ) as by_column:
        for _ in range(max_iterations):
            refitted = _refit_factors(
                by_column,
                _refit_factors(by_row, column_factors, penalty).drop("loss"),
                penalty,
            )
            refitted, metrics = checkpoint_with_metrics(refitted, loss=F.sum("loss"))
            column_factors, previous_loss, loss = (
                refitted.drop("loss"),
                loss,
                metrics["loss"] or 0.0,
            )
            if previous_loss - loss <= tolerance * n_cells:
                return LowRankModel(
                    checkpoint(
                        _refit_factors(by_row, column_factors, penalty).drop("loss")
                    ),
                    column_factors,
                    mean,
                    scale,
                )
    raise NotConvergedError(
        f"the factors still improve after {max_iterations} iterations"
    )
