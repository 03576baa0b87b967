"""Test candle models against NumPy references, held-out candles and synthetic data with known structure."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.comparison import assert_rows_equal, fetch_rows
from wickgrid.errors import NotConvergedError
from wickgrid.functions.ohlc import PRICES_SCHEMA
from wickgrid.models import candle_direction, candle_shapes, volatility_regimes
from wickgrid.operators.indicators import macd
from wickgrid.queries import inputs, models
from wickgrid.queries import sql_parts as sql
from wickgrid.sources.scratch import create_local_df


def make_candles_df(spark, **prices_by_symbol):
    rows = [
        (
            symbol,
            datetime(2019, 7, 1) + timedelta(minutes=5 * index),
            *map(float, prices),
        )
        for symbol, history in prices_by_symbol.items()
        for index, prices in enumerate(history)
    ]
    return create_local_df(
        spark, rows, f"symbol string, moment timestamp_ntz, {PRICES_SCHEMA}"
    )


def test_range_forecasts_match_numpy(spark, any_tables):
    expected = []
    for symbol, ranges in fetch_rows(
        any_tables,
        f"SELECT symbol, list(abs(high - low) ORDER BY moment) FROM {sql.ARCHIVED_CANDLES} GROUP BY 1",
    ):
        if len(ranges) >= 62:
            windows = sliding_window_view(ranges, 12)
            design = np.c_[np.ones(len(windows)), windows[:, -1], windows.mean(axis=1)]
            coefs, _, rank, _ = np.linalg.lstsq(design[:-1], ranges[12:])
            expected.append(
                (
                    symbol,
                    len(ranges) - 12,
                    *([*coefs, design[-1] @ coefs] if rank == 3 else [None] * 4),
                )
            )
    assert_rows_equal(models.range_forecast_models(spark, any_tables), expected)


def collect_clustering(labelled_df):
    values = np.array(
        labelled_df.select(*candle_shapes.FEATURES, "cluster_no").collect()
    )
    points = values[:, :3]
    labels = values[:, 3].astype(int)
    return (
        points,
        labels,
        np.array([points[labels == cluster].mean(axis=0) for cluster in range(8)]),
    )


def nearest(points, centers):
    return ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)


def test_shapes_are_assigned_to_nearest_center(spark, any_tables):
    result_df = models.cluster_candle_shapes(spark, any_tables)
    shapes_sql = f"""SELECT symbol, moment, (close - open) / (high - low), (high - greatest(open, close)) / (high - low),
        (least(open, close) - low) / (high - low)
        FROM {sql.ARCHIVED_CANDLES} WHERE high > low AND open BETWEEN low AND high AND close BETWEEN low AND high"""
    assert_rows_equal(result_df.drop("cluster_no"), fetch_rows(any_tables, shapes_sql))

    points, labels, centers = collect_clustering(result_df)
    assert (nearest(points, centers) == labels).mean() > 0.98


def test_shape_clusters_explain_most_variance(spark, medium_tables):
    points, labels, centers = collect_clustering(
        models.cluster_candle_shapes(spark, medium_tables)
    )
    assert ((points - centers[labels]) ** 2).sum() < 0.15 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_inertia_on_uniform_shapes_is_close_to_best_random_restart(
    spark, awkward_tables
):
    points, labels, centers = collect_clustering(
        models.cluster_candle_shapes(spark, awkward_tables)
    )

    def compute_kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 8, replace=False
        )
        for _ in range(15):
            assignments = nearest(points, centroids)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        return ((points - centroids[nearest(points, centroids)]) ** 2).sum()

    assert ((points - centers[labels]) ** 2).sum() < 1.03 * min(
        map(compute_kmeans_inertia, range(100))
    )


def test_fewer_shapes_than_clusters(spark):
    shapes_df = candle_shapes.compute_candle_shapes(
        make_candles_df(
            spark, A=[(1, 2, 1, 2), (4, 8, 4, 8), (2, 2, 1, 1), (1, 1, 1, 1)]
        )
    )
    labelled_df = candle_shapes.assign_shape_clusters(
        shapes_df, candle_shapes.fit_shape_centers(shapes_df)
    )
    assert_rows_equal(
        labelled_df.select("body", "cluster_no"), [(1.0, 1), (1.0, 1), (-1.0, 0)]
    )


def test_fit_raises_when_not_converged_within_max_iterations(spark, awkward_tables):
    candles_df = inputs.load_archived_candles(spark, awkward_tables)
    with pytest.raises(NotConvergedError):
        candle_shapes.fit_shape_centers(
            candle_shapes.compute_candle_shapes(candles_df),
            tolerance=-1,
            max_iterations=1,
        )
    with pytest.raises(NotConvergedError):
        volatility_regimes.fit_regimes(
            volatility_regimes.build_range_blocks(candles_df), max_iterations=1
        )


def test_macd_allows_signal_span_equal_to_fast_span(spark):
    closes = pd.Series(np.random.default_rng(16).normal(size=700).cumsum())
    fast, slow = (closes.ewm(span=span, adjust=False).mean() for span in (9, 26))
    rows = (
        macd(make_candles_df(spark, A=[(0, 0, 0, close) for close in closes]), 9, 26, 9)
        .orderBy("moment")
        .collect()
    )
    expected = (fast - slow).ewm(span=9, adjust=False).mean()
    np.testing.assert_allclose([row.macd_signal for row in rows], expected, atol=1e-9)


def test_direction_model_is_on_par_with_previous_candle_baseline(spark, medium_tables):
    examples_sql = f"""SELECT symbol, moment, close > open AS rises, moment < '2019-11-15' AS trains,
        lag(sign(close - open)) OVER (PARTITION BY symbol ORDER BY moment) AS previous FROM {sql.ARCHIVED_CANDLES}"""
    baseline_rows = fetch_rows(
        medium_tables,
        f"""SELECT symbol, moment, rises,
            (count_if(trains AND rises) OVER alike + 1) / (count_if(trains) OVER alike + 2)
        FROM ({examples_sql}) WHERE previous IS NOT NULL WINDOW alike AS (PARTITION BY previous) QUALIFY NOT trains""",
    )

    def log_loss(rows):
        return -np.mean(
            [
                np.log(probability if rises else 1 - probability)
                for *_, rises, probability in rows
            ]
        )

    result_df = models.predict_candle_direction(spark, medium_tables)
    assert_rows_equal(result_df.drop("probability"), [row[:3] for row in baseline_rows])
    assert log_loss(result_df.collect()) < min(
        1.005 * log_loss(baseline_rows), np.log(2)
    )


def test_direction_model_avoids_target_leakage_and_single_class_saturation(spark):
    history = [(1, 3, 1, 2)] * 5 + [(1, 0, 9, 1e12)]
    examples_df = candle_direction.build_direction_examples(
        make_candles_df(
            spark, UP=[*history, (1, 9, 1, 9)], FLAT=[*history, (0, 0, 0, 0)]
        )
    )
    is_last = "minute(moment) = 30"
    model = candle_direction.fit_direction_model(examples_df.where(f"NOT {is_last}"))
    first, second = candle_direction.score_directions(
        examples_df.where(is_last), model
    ).collect()
    assert first.rises != second.rises
    assert 0.5 < first.probability == second.probability < 1


def test_regime_model_beats_best_threshold_on_synthetic_data(spark):
    rng = np.random.default_rng(9)
    is_turbulent = (rng.random(3_000) < 0.02).cumsum() % 2 == 1
    ranges = np.exp(rng.normal(is_turbulent * 1.0, 0.5))
    prices_by_symbol = {
        symbol: [(0, size * scale, 0, 0) for size in ranges]
        for symbol, scale in [("CHEAP", 0.01), ("DEAR", 500)]
    }
    blocks_df = volatility_regimes.build_range_blocks(
        make_candles_df(
            spark, **prices_by_symbol, FLAT=[(1, 1, 1, 1)] * 30, ONE=[(1, 2, 1, 2)]
        )
    )
    model = volatility_regimes.fit_regimes(blocks_df)
    labels = (
        volatility_regimes.label_regimes(blocks_df, model).orderBy("moment").collect()
    )

    baseline_accuracy = max(
        ((ranges > threshold) == is_turbulent).mean() for threshold in ranges
    )
    for symbol in prices_by_symbol:
        predicted = np.array(
            [row.regime == "turbulent" for row in labels if row.symbol == symbol]
        )
        assert (predicted == is_turbulent).mean() > max(0.95, baseline_accuracy)
    assert {row.regime for row in labels if row.symbol in ("FLAT", "ONE")} == {"calm"}


def compute_reference_smoothing(observations, means, stddev, switch_probs):
    transitions = np.array(
        [[1 - switch_probs[0], switch_probs[0]], [switch_probs[1], 1 - switch_probs[1]]]
    )
    emissions = np.exp(-(((observations[:, None] - means) / stddev) ** 2) / 2)
    forward = [np.array(switch_probs[::-1])]
    backward = [np.ones(2)]
    for forward_emission, backward_emission in zip(emissions, emissions[::-1]):
        forward.append(forward[-1] / forward[-1].sum() @ transitions * forward_emission)
        backward.append(
            transitions @ (backward_emission * backward[-1] / backward[-1].sum())
        )
    posterior = np.array(forward[1:]) * np.array(backward[-2::-1])
    return posterior[:, 1] / posterior.sum(axis=1)


def test_blockwise_smoothing_matches_sequential_and_recovers_long_weak_regimes(spark):
    rng = np.random.default_rng(17)
    is_turbulent = (rng.random(15_000) < 1 / 500).cumsum() % 2 == 1
    log_ranges = rng.normal(is_turbulent * 0.25, 0.4)
    blocks_df = volatility_regimes.build_range_blocks(
        make_candles_df(spark, FAINT=[(0, size, 0, 0) for size in np.exp(log_ranges)])
    )
    model_df = volatility_regimes.fit_regimes(blocks_df)
    actual = np.array(
        [
            row.p_turbulent
            for row in sorted(
                volatility_regimes.label_regimes(blocks_df, model_df).collect()
            )
        ]
    )

    calm_mean, (mean_gap, stddev, *switch_odds) = model_df.first().model[0], np.exp(
        model_df.first().model[1:]
    )
    switch_probs = [odds / (1 + odds) for odds in switch_odds]
    observations = np.concatenate(
        [row.observations for row in blocks_df.orderBy("block").collect()]
    )
    assert blocks_df.count() > 3 and max(switch_probs) < 0.005
    expected = compute_reference_smoothing(
        observations, [calm_mean, calm_mean + mean_gap], stddev + 0.01, switch_probs
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    true_posterior = compute_reference_smoothing(
        log_ranges, [0, 0.25], 0.4, [1 / 500] * 2
    )
    assert (
        ((actual > 0.5) == is_turbulent).mean()
        > ((true_posterior > 0.5) == is_turbulent).mean() - 0.005
        > 0.95
    )


def test_every_archived_candle_is_assigned_one_regime(spark, any_tables):
    result_df = models.volatility_regimes(spark, any_tables)
    assert_rows_equal(
        result_df.select("symbol", "moment"),
        fetch_rows(any_tables, f"SELECT symbol, moment FROM {sql.ARCHIVED_CANDLES}"),
    )
    assert all(
        0 <= row.p_turbulent <= 1
        and (row.regime == "turbulent") == (row.p_turbulent > 0.5)
        for row in result_df.collect()
    )
