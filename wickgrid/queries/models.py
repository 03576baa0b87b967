"""Model training queries over the stored matrices and candles. Persisted models are read back for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.models import (
    candle_direction,
    candle_shapes,
    completion,
    least_squares,
    range_forecast,
    svd,
)
from wickgrid.models import volatility_regimes as regimes
from wickgrid.models.principal_components import fit_principal_components, project_rows
from wickgrid.operators.archive import clean_archive
from wickgrid.operators.matrix import clean_cells, first_column
from wickgrid.queries import inputs
from wickgrid.sources.scratch import new_scratch_path, stage, store
from wickgrid.sources.tables import load_table


def least_squares_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear model to a tall matrix and a vector of labels."""
    features = inputs.cells(spark, sf_dir, "tall")
    labels = inputs.cells(spark, sf_dir, "target")
    return least_squares.fit_least_squares(clean_cells(features), first_column(labels))


def principal_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the top three principal components of a tall matrix and project every row onto them."""
    cells = stage(clean_cells(inputs.cells(spark, sf_dir, "tall")))
    model = store(
        fit_principal_components(cells), new_scratch_path(spark, "principal-components")
    )
    return project_rows(cells, model)


def truncated_svd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five largest singular values of a rating matrix and their right singular vectors."""
    return svd.truncated_svd(clean_cells(inputs.cells(spark, sf_dir, "scores")), rank=5)


def matrix_completion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a low-rank model to the ratings and predict the holdout set (every tenth antidiagonal)."""
    ratings = inputs.cells(spark, sf_dir, "scores")
    model_path = new_scratch_path(spark, "low-rank-model")
    is_holdout = (F.col("i") % 10 + F.col("j") % 10) % 10 == 0
    completion.fit_low_rank(ratings.filter(~is_holdout)).save(model_path)
    holdout = clean_cells(ratings.filter(is_holdout)).withColumnRenamed("v", "actual")
    return completion.LowRankModel.load(spark, model_path).predict(holdout)


def cluster_candle_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit eight candle shape clusters and assign each archived candle to the nearest centroid."""
    shapes = stage(
        candle_shapes.compute_candle_shapes(inputs.load_archived_candles(spark, sf_dir))
    )
    centers = store(
        candle_shapes.fit_shape_centers(shapes),
        new_scratch_path(spark, "shape-centers"),
    )
    return candle_shapes.assign_shape_clusters(shapes, centers)


def predict_candle_direction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a next-candle direction classifier on candles before 2019-11-15 and score the remaining candles."""
    examples = stage(
        candle_direction.build_direction_examples(
            inputs.load_archived_candles(spark, sf_dir)
        )
    )
    is_training = F.expr("moment < TIMESTAMP_NTZ '2019-11-15'")
    fitted_model = candle_direction.fit_direction_model(examples.filter(is_training))
    stored_model = store(fitted_model, new_scratch_path(spark, "direction-model"))
    return candle_direction.score_directions(
        examples.filter(~is_training), stored_model
    )


def range_forecast_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit one small model per instrument that forecasts the next candle's range from recent ranges."""
    return range_forecast.fit_range_forecasts(
        inputs.load_archived_candles(spark, sf_dir)
    )


def _fit_and_label_regimes(candles: DataFrame) -> DataFrame:
    blocks = regimes.build_range_blocks(candles)
    model_path = new_scratch_path(candles.sparkSession, "regime-models")
    return regimes.label_regimes(blocks, store(regimes.fit_regimes(blocks), model_path))


def volatility_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit hidden low- and high-volatility regimes per instrument and label each archived candle with its regime."""
    return _fit_and_label_regimes(inputs.load_archived_candles(spark, sf_dir))


def long_history_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label volatility regimes in multi-year histories, where a regime may be weak and span hundreds of candles."""
    return _fit_and_label_regimes(
        clean_archive(load_table(spark, sf_dir, "spell_candles"))
    )
