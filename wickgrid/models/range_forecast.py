"""Per-symbol linear regression that forecasts the next candle's range from recent ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickgrid.operators.series import candle_series, with_lookback_columns

# A standard deviation below this fraction of a feature's mean is treated as rounding noise in the prices.
_NOISE_THRESHOLD = 1e-9
# Features whose squared correlation is this close to 1 are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_range_forecasts(
    candles: DataFrame, lookback: int = 12, min_examples: int = 50
) -> DataFrame:
    """Fit ``range = intercept + w_last * previous range + w_mean * mean of the previous lookback ranges`` per symbol.

    Each fit is solved in closed form from means and covariances, which Spark aggregates across tasks, so a symbol's
    examples are never collected in one place. ``forecast`` is the predicted range of the next candle. The three
    coefficients and the forecast are null if there is no unique solution.
    """

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "a": F.lag("y").over(window),
            "b": F.avg("y").over(window.rowsBetween(-lookback, -1)),
            "next_b": F.avg("y").over(window.rowsBetween(1 - lookback, 0)),
        }

    ranges = candles.select(
        "symbol", "moment", F.abs(F.col("high") - F.col("low")).alias("y")
    )
    examples = with_lookback_columns(
        ranges, candle_series(), lookback, build_features
    ).filter(F.col("position") >= lookback)
    stats = examples.groupBy("symbol").agg(
        F.count("*").alias("n_examples"),
        *(F.avg(name).alias(name) for name in "aby"),
        *(F.covar_pop(*pair).alias(pair) for pair in ("aa", "ab", "bb", "ay", "by")),
        F.max_by("y", "position").alias("next_a"),
        F.max_by("next_b", "position").alias("next_b"),
    )
    a, b, y, aa, ab, bb, ay, by = map(
        F.col, ("a", "b", "y", "aa", "ab", "bb", "ay", "by")
    )
    is_full_rank = (
        (F.sqrt(aa) > _NOISE_THRESHOLD * a)
        & (F.sqrt(bb) > _NOISE_THRESHOLD * b)
        & (aa * bb - ab * ab > _COLLINEARITY_TOLERANCE * aa * bb)
    )
    determinant = F.when(is_full_rank, aa * bb - ab * ab)
    w_last = (ay * bb - by * ab) / determinant
    w_mean = (by * aa - ay * ab) / determinant
    intercept = y - w_last * a - w_mean * b
    return stats.filter(F.col("n_examples") >= min_examples).select(
        "symbol",
        "n_examples",
        intercept.alias("intercept"),
        w_last.alias("w_last"),
        w_mean.alias("w_mean"),
        (intercept + w_last * F.col("next_a") + w_mean * F.col("next_b")).alias(
            "forecast"
        ),
    )
