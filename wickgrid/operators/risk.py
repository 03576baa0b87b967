"""Per-instrument risk metrics computed from candles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickgrid.functions.ohlc import PRICE_COLUMNS
from wickgrid.operators.series import candle_series, with_preceding_max


def realized_volatility(candles: DataFrame) -> DataFrame:
    """Compute each symbol's daily close-to-close volatility and Parkinson (high-low range) volatility.

    Only candles with positive prices are included, and neither estimate is annualized.
    """
    valid_candles = candles.filter(F.least(*PRICE_COLUMNS) > 0).withColumn(
        "trade_date", F.col("moment").cast("date")
    )
    previous_close = F.lag("close").over(
        Window.partitionBy("symbol", "trade_date").orderBy("moment")
    )
    log_return = F.log(F.col("close") / previous_close)
    log_range = F.log(F.col("high") / F.col("low"))
    returns = valid_candles.withColumns({"step": log_return, "span": log_range})
    return returns.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("n_candles"),
        F.sqrt(F.sum(F.col("step") * F.col("step"))).alias("close_vol"),
        F.sqrt(F.sum(F.col("span") * F.col("span")) / (4 * math.log(2))).alias(
            "range_vol"
        ),
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum relative drawdown over positive closes, with its peak, trough and recovery times.

    A drawdown lasts from one candle at the running peak to the next. Candles are grouped by the latest preceding candle
    at the peak, so a drawdown and its recovery share a group and two aggregations are sufficient.
    """
    close, timestamp = F.col("close"), F.col("moment")
    negated_time = F.expr("TIMESTAMP_NTZ '1970-01-01'") - timestamp
    with_peaks = with_preceding_max(
        candles.filter(close > 0).select("symbol", "moment", "close"),
        candle_series(),
        first_at_peak=F.struct(close, negated_time.alias("backwards"), timestamp),
        last_at_peak=F.struct(close, timestamp),
    )
    running_peak = F.greatest(close, F.col("last_at_peak.close"))
    drawdowns = with_peaks.groupBy(
        "symbol", F.col("last_at_peak.moment").alias("since")
    ).agg(
        F.min(
            F.struct(
                (close / running_peak - 1).alias("change"), timestamp.alias("trough")
            )
        ).alias("deepest"),
        F.min("first_at_peak.moment").alias("peak"),
        F.min(F.when(close == running_peak, timestamp)).alias("recovery"),
    )
    max_drawdowns = drawdowns.groupBy("symbol").agg(
        F.min(F.struct("deepest.*", "peak", "recovery")).alias("fall")
    )
    drawdown = F.col("fall")
    time_columns = [
        F.when(drawdown.change < 0, drawdown[name]).alias(f"{name}_moment")
        for name in ("peak", "trough", "recovery")
    ]
    return max_drawdowns.select(
        "symbol", F.abs(drawdown.change).alias("max_drawdown"), *time_columns
    )
