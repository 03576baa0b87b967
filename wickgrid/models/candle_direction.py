"""Logistic regression that predicts the probability of the next candle rising from the last few candles."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickgrid.operators.series import candle_series, with_lookback_columns
from wickgrid.sources.scratch import (
    collect_at_most,
    create_local_df,
    stage_with_metrics,
)

# Prior scale of each feature's coefficient, in log odds. The previous direction is only weakly regularized, while the
# other features are strongly regularized so the model does not overfit a short history.
PRIOR_SCALES = {
    "rose": 1.5,
    "fell": 1.5,
    "body": 0.1,
    "close_height": 0.1,
    "direction_2": 0.1,
    "direction_3": 0.1,
}
_INTERCEPT = "intercept"


def build_direction_examples(candles: DataFrame) -> DataFrame:
    """Return the ``rises`` label and lagged features for every candle except each symbol's first."""

    def quantize_range_fraction(length: Column) -> Column:
        fraction = F.coalesce(
            F.try_divide(length, F.abs(F.col("high") - F.col("low"))), F.lit(0.0)
        )
        return F.rint(F.greatest(F.least(fraction, F.lit(1.0)), F.lit(-1.0)) * 10) / 10

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "rose": (F.lag("direction").over(window) > 0).cast("double"),
            "fell": (F.lag("direction").over(window) < 0).cast("double"),
            "body": F.lag("own_body").over(window),
            "close_height": F.lag("own_close_height").over(window),
            "direction_2": F.lag("direction", 2, 0.0).over(window),
            "direction_3": F.lag("direction", 3, 0.0).over(window),
        }

    body = F.col("close") - F.col("open")
    candle_features = candles.select(
        "symbol",
        "moment",
        F.signum(body).alias("direction"),
        quantize_range_fraction(body).alias("own_body"),
        quantize_range_fraction(
            2 * F.col("close") - F.col("high") - F.col("low")
        ).alias("own_close_height"),
    )
    examples = with_lookback_columns(
        candle_features, candle_series(), 3, build_lag_features
    ).filter(F.col("position") > 0)
    return examples.select(
        "symbol", "moment", (F.col("direction") > 0).alias("rises"), *PRIOR_SCALES
    )


def fit_direction_model(examples: DataFrame) -> DataFrame:
    """Fit the model and return it as ``term, coefficient`` rows.

    Features are quantized to steps of 0.1, so one aggregation reduces any number of examples to a few thousand weighted
    rows for the optimizer to iterate over. One example of each class is added as Laplace smoothing.
    """
    spark = examples.sparkSession
    aggregated = examples.groupBy("rises", *PRIOR_SCALES).agg(
        F.count("*").alias("weight")
    )
    smoothing = create_local_df(
        spark, [(True, 1), (False, 1)], "rises boolean, weight bigint"
    )
    weighted, metrics = stage_with_metrics(
        aggregated.unionByName(smoothing, allowMissingColumns=True).fillna(0.0),
        n_examples=F.sum("weight"),
    )
    features = array_to_vector(
        F.array(*(F.col(name) * scale for name, scale in PRIOR_SCALES.items()))
    )
    training = weighted.select(
        F.col("rises").cast("double").alias("label"),
        features.alias("features"),
        "weight",
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / metrics["n_examples"], standardization=False
    )
    model = regression.fit(training)
    coefficients = model.coefficients.toArray() * list(PRIOR_SCALES.values())
    terms = zip(PRIOR_SCALES, coefficients.tolist())
    return create_local_df(
        spark,
        [(_INTERCEPT, model.intercept), *terms],
        "term string, coefficient double",
    )


def score_directions(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``symbol, moment, rises`` and the predicted ``probability`` of a rise."""
    coefficients = dict(collect_at_most(model, len(PRIOR_SCALES) + 1, "terms"))
    log_odds = coefficients[_INTERCEPT] + sum(
        F.col(name) * coefficients[name] for name in PRIOR_SCALES
    )
    return examples.select(
        "symbol", "moment", "rises", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )
