"""Check that range candles built from parallel segments match a sequential pass over each day."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.shuffles import counting_shuffles
from wickgrid import tuning
from wickgrid.operators import range_candles as price_ranges
from wickgrid.operators.range_candles import range_candles
from wickgrid.operators.trades import TRADE_KEY, TRADE_SCHEMA, distinct_trades
from wickgrid.sources.scratch import create_local_df

START_TIME = datetime(2019, 12, 24, 10)
_rng = np.random.default_rng(5)
PRICE_PATHS = {
    "calm": 100 + _rng.normal(0, 0.02, 600).cumsum(),
    "ticks": 100 + _rng.integers(-1, 2, 600).cumsum() / 8,
    "wild": _rng.normal(0, 3, 200).round(),
    "rising": 100 + np.arange(600) / 100,
    "negative": -100 - np.arange(600) / 37,
    "flat": np.full(100, 5.0),
    "zero": np.array([0.0] * 40 + [1e-9, 0.0, 0.0]),
    "exactly at the limit": np.array([200.0, 201.0, 200.5, 199.5, 200.0]),
    "single": np.array([1.0]),
}


def compute_expected_candles(symbol: str, prices: list[float]) -> list[tuple]:
    candles, start = [], 0
    for end in range(len(prices)):
        window = prices[start : end + 1]
        is_complete = max(window) - min(window) > abs(window[0]) / 200
        if is_complete or end == len(prices) - 1:
            times = [
                START_TIME + timedelta(seconds=index // 3) for index in (start, end)
            ]
            candles.append(
                (
                    symbol,
                    START_TIME.date(),
                    len(candles) + 1,
                    *times,
                    window[0],
                    max(window),
                    min(window),
                    window[-1],
                    len(window),
                    is_complete,
                )
            )
            start = end + 1
    return candles


@pytest.mark.parametrize("stretch_rows", [1, 2, 16, 101, 10_000])
def test_candles_are_independent_of_segment_size(spark, stretch_rows):
    session = spark.newSession()
    session.conf.set(tuning.WINDOW_CHUNK_ROWS.key, stretch_rows)
    trades = [
        (symbol, START_TIME + timedelta(seconds=index // 3), index, price)
        for symbol, prices in PRICE_PATHS.items()
        for index, price in enumerate(prices.tolist())
    ]
    edge_case_rows = [
        *trades[:50],
        ("calm", None, 1, 1.0),
        ("calm", START_TIME, 1, float("nan")),
        (None, START_TIME, 1, 1.0),
    ]
    expected = [
        candle
        for symbol, prices in PRICE_PATHS.items()
        for candle in compute_expected_candles(symbol, prices.tolist())
    ]
    assert_rows_equal(
        range_candles(create_local_df(session, trades + edge_case_rows, TRADE_SCHEMA)),
        expected,
        absolute=0,
    )


@pytest.mark.parametrize("batch_rows, broadcast_bytes", [(2, "-1"), (10_000, "10m")])
def test_handles_edge_case_rows_and_adjacent_days_at_any_batch_size(
    spark, batch_rows, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    midnight = datetime(2019, 12, 25)
    # Synthetic rows, some of them deliberately invalid.
    invalid_rows = [
        (None, START_TIME, 1, 1.0),
        ("A", None, 1, 1.0),
        ("A", START_TIME, None, 1.0),
        ("A", START_TIME, 1, float("inf")),
    ]
    prices = [100.0, 100.2, 100.4, 100.6, 100.8]
    ticks = [
        (START_TIME + timedelta(seconds=index // 3), 1, price)
        for index, price in enumerate(prices)
    ]
    same_deal_id_rows = [
        (symbol, *tick) for symbol in ("", "A", "a") for tick in reversed(ticks)
    ]
    trades = [
        *invalid_rows,
        *same_deal_id_rows * 2,
        ("A", midnight, 1, 0.0),
        ("A", midnight, 1, -0.0),
    ]
    expected = [
        candle
        for symbol in ("", "A", "a")
        for candle in compute_expected_candles(symbol, prices)
    ]
    expected.append(
        ("A", midnight.date(), 1, midnight, midnight, 0.0, 0.0, 0.0, 0.0, 1, False)
    )
    assert_rows_equal(
        range_candles(create_local_df(session, trades, TRADE_SCHEMA)),
        expected,
        absolute=0,
    )
    assert_rows_equal(
        range_candles(create_local_df(session, invalid_rows, TRADE_SCHEMA)), []
    )
    assert_rows_equal(range_candles(create_local_df(session, [], TRADE_SCHEMA)), [])


def test_day_split_across_tasks_is_not_flagged_as_whole_day():
    ranks = [0, 1, 2, 7, 8, 20, 21, 22]
    symbols = list("ABBBCDEF")
    constants = {
        "trade_date": START_TIME.date(),
        "stretch": 0,
        "ts": START_TIME,
        "price": 1.0,
    }
    rows = [
        {"rank": rank, "symbol": symbol, **constants}
        for rank, symbol in zip(ranks, symbols)
    ]
    (segments,) = price_ranges._batches_to_segments([pa.RecordBatch.from_pylist(rows)])
    assert segments["stretch"].to_pylist() == [0, 1, 7, 8, 20, 21, 22]
    assert segments.filter(segments["is_whole_day"])["symbol"].to_pylist() == ["E"]


def test_trades_are_not_reshuffled_after_sorting(spark, tmp_path):
    ts_expr = "TIMESTAMP_NTZ '2019-12-24 10:00:00' + INTERVAL 1 SECOND * id AS ts"
    trades = spark.range(40_000).selectExpr(
        "'A' AS symbol", ts_expr, "id AS deal_id", "100 + sin(id / 500) AS price"
    )
    with counting_shuffles(spark, tmp_path / "sort") as sort_metrics:
        distinct_trades(trades).orderBy(*TRADE_KEY).write.format("noop").mode(
            "append"
        ).save()
    with counting_shuffles(spark, tmp_path / "candles") as job_metrics:
        candles = range_candles(trades).collect()
    assert sum(candle.n_trades for candle in candles) == 40_000
    assert 0 < job_metrics["bytes"] < 1.1 * sort_metrics["bytes"]
