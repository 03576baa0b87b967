"""Calendar spread and continuous futures candles. A contract symbol is a root, a month code and a year digit."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickgrid.functions import ohlc
from wickgrid.functions.clock import FIVE_MINUTES_MS, HOUR_MS
from wickgrid.operators.candles import bucket_trades, build_candle_states
from wickgrid.operators.series import split_into_segments, with_preceding_max
from wickgrid.operators.trades import (
    filter_symbols,
    deduplicate_trades_with_volume,
    trade_date,
    filter_valid_trades,
)

ROOT_PATTERN = "[A-Z]{3}"
FUTURE_PATTERN = f"{ROOT_PATTERN}[HMUZ][0-9]"


def _root() -> Column:
    return F.substring("symbol", 1, 3).alias("root")


def spread_candles(
    trades: DataFrame, near: str, far: str, width_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Build candles with ``n_points`` for each root's calendar spread: expiry ``near`` minus ``far``, e.g. H0 and M0.

    The spread is sampled whenever either leg trades, using each leg's latest trade of the same day. This as-of match
    is computed as one running scan over both legs instead of a join.
    """
    expiries = {"near": near, "far": far}
    leg_trades = filter_symbols(
        filter_valid_trades(trades),
        f"{ROOT_PATTERN}(?:{re.escape(near)}|{re.escape(far)})",
    )
    last_trade_aggs = [
        F.max(F.when(F.col("symbol").endswith(expiry), ohlc.trade_point())).alias(leg)
        for leg, expiry in expiries.items()
    ]
    ticks = leg_trades.groupBy(_root(), trade_date(), "ts").agg(*last_trade_aggs)
    segmented, daily_series = split_into_segments(ticks, ["root", "trade_date"], ["ts"])
    as_of = with_preceding_max(
        segmented, daily_series, **{f"{leg}_before": F.col(leg) for leg in expiries}
    )
    near_price, far_price = (
        F.coalesce(leg, f"{leg}_before")["price"] for leg in expiries
    )
    spreads = as_of.select(
        "root", "ts", (near_price - far_price).alias("spread")
    ).filter(F.col("spread").isNotNull())
    grouped = bucket_trades(spreads, width_ms).groupBy("root", "moment")
    return grouped.agg(
        *ohlc.ohlc_aggs_ordered_by("spread", "ts"), F.count("*").alias("n_points")
    )


def continuous_candles(trades: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Build one continuous series per root, using the highest-volume contract of the root's previous trading date.

    Ties are broken by the smallest symbol, and prices are not adjusted when the contract rolls.
    """
    futures_trades = deduplicate_trades_with_volume(
        filter_symbols(trades, FUTURE_PATTERN)
    )
    states = build_candle_states(
        futures_trades, width_ms, F.sum("volume").alias("volume")
    )
    # Nest the candles in one row per contract and day, so one aggregation of the trades yields both volume and candles.
    daily = states.groupBy(
        _root(), "symbol", F.unix_date(F.col("moment").cast("date")).alias("day")
    ).agg(
        F.sum("volume").alias("volume"),
        F.collect_list(F.struct("moment", *ohlc.prices())).alias("candles"),
    )
    prior_days_window = (
        Window.partitionBy("root")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    lead_symbol = F.min(F.struct(-F.col("day"), -F.col("volume"), "symbol")).over(
        prior_days_window
    )["symbol"]
    lead_contracts = daily.withColumn("lead", lead_symbol).filter(
        F.col("symbol") == F.col("lead")
    )
    return lead_contracts.select("root", "symbol", F.inline("candles")).select(
        "root", "moment", "symbol", *ohlc.PRICE_COLUMNS
    )
