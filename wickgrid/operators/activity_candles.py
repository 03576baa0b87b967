"""Activity-based candles, delimited by traded volume or by inactivity gaps between bursts of trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickgrid.functions import ohlc
from wickgrid.functions.clock import MINUTE_MS, millis_to_interval
from wickgrid.functions.numbers import floor_div
from wickgrid.operators.candles import build_candle_states
from wickgrid.operators.series import split_into_segments, with_preceding_sum
from wickgrid.operators.trades import deduplicate_trades_with_volume, trade_date


def volume_candles(trades: DataFrame, candle_volume: int) -> DataFrame:
    """Start a new candle each time a symbol's cumulative daily volume crosses a multiple of ``candle_volume``.

    ``candle_no`` starts at 0 and may skip numbers because trades are never split.
    """
    dated_trades = (
        deduplicate_trades_with_volume(trades)
        .drop("is_buy")
        .withColumn("trade_date", trade_date())
    )
    segmented, daily_series = split_into_segments(
        dated_trades,
        ["symbol", "trade_date"],
        ["ts", "deal_id", "price", "volume"],
        drop=["deal_id"],
    )
    candle_no = floor_div(F.col("volume_before"), candle_volume).alias("candle_no")
    grouped = with_preceding_sum(
        segmented, daily_series, volume_before=F.col("volume")
    ).groupBy(*daily_series.keys, candle_no)
    return grouped.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *ohlc.ohlc_aggs_ordered_by("price", "rank"),
        F.sum("volume").alias("volume"),
    )


def build_burst_fragments(trades: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Pre-aggregate trades into candle states of width ``gap_ms``.

    A fragment is too short to contain a gap longer than ``gap_ms``, so each belongs to a single burst.
    """
    return build_candle_states(trades, gap_ms).drop("moment")


def _fuse(fragments: DataFrame, gap_ms: int, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_trade")
    prev_max_ts = F.max("last_trade.ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.coalesce(
        F.col("first_trade.ts") > prev_max_ts + millis_to_interval(gap_ms), F.lit(True)
    )
    flagged = fragments.withColumn("after_pause", is_new_burst)
    sessionized = flagged.withColumn("burst_no", F.count_if("after_pause").over(window))
    return (
        sessionized.groupBy(*keys, "burst_no")
        .agg(*ohlc.merge_state_aggs())
        .select("symbol", *ohlc.STATE_COLUMNS)
    )


def merge_daily_fragments(fragments: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Sessionize each day's fragments into bursts, splitting on gaps longer than ``gap_ms``. Fragments may overlap."""
    return _fuse(
        fragments.withColumn("day", F.col("first_trade.ts").cast("date")),
        gap_ms,
        ["symbol", "day"],
    )


def finalize_bursts(daily_bursts: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Convert the output of :func:`merge_daily_fragments` to ``symbol, first_ts, last_ts, open, high, low, close``.

    Only a day's first and last bursts can continue across midnight, so no others are compared across days.
    """
    first_ts = F.col("first_trade.ts")
    last_ts = F.col("last_trade.ts")
    near_midnight = (first_ts - millis_to_interval(gap_ms)).cast("date") != (
        last_ts + millis_to_interval(gap_ms)
    ).cast("date")
    states = daily_bursts.filter(~near_midnight).unionByName(
        _fuse(daily_bursts.filter(near_midnight), gap_ms, ["symbol"])
    )
    return states.select(
        "symbol", first_ts.alias("first_ts"), last_ts.alias("last_ts"), *ohlc.prices()
    )
