"""Archived candles whose source trades are no longer available: ``symbol, moment, open_price, ..., close_price``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.functions.clock import (
    FIVE_MINUTES_MS,
    HOUR_MS,
    interval_start,
    start_of_day,
)
from wickgrid.functions.numbers import is_finite
from wickgrid.functions.ohlc import PRICE_COLUMNS
from wickgrid.operators.candles import SESSION_END, SESSION_START
from wickgrid.operators.trades import in_session


def _to_candles(archive: DataFrame) -> DataFrame:
    return archive.select(
        "symbol",
        "moment",
        *(F.col(f"{name}_price").alias(name) for name in PRICE_COLUMNS),
    )


def _has_finite_prices() -> Column:
    return is_finite("open") & is_finite("high") & is_finite("low") & is_finite("close")


def is_consistent() -> Column:
    """Return whether a candle's open and close are between its low and high, inclusive."""
    return (F.least("open", "close") >= F.col("low")) & (
        F.greatest("open", "close") <= F.col("high")
    )


def clean_archive(archive: DataFrame) -> DataFrame:
    """Return distinct archived candles with finite prices, in the standard candle schema. Values are not corrected."""
    return (
        _to_candles(archive)
        .filter(_has_finite_prices())
        .dropna(subset=["symbol", "moment"])
        .distinct()
    )


def audit_archive(
    archive: DataFrame,
    width_ms: int = FIVE_MINUTES_MS,
    time_from: str = SESSION_START,
    time_to: str = SESSION_END,
) -> DataFrame:
    """Return one row per archived candle and ``problem``. ``n_rows`` is the number of rows stored for that candle."""
    candle_stats = (
        _to_candles(archive)
        .groupBy("symbol", "moment")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(~_has_finite_prices()).alias("not_finite"),
            F.max(_has_finite_prices() & ~is_consistent()).alias("bad_range"),
        )
    )
    checks = {
        "repeated": F.col("n_rows") > 1,
        "off_grid": interval_start(F.col("moment"), width_ms) != F.col("moment"),
        "outside_session": ~in_session(time_from, time_to, time="moment"),
        "not_finite": F.col("not_finite"),
        "bad_range": F.col("bad_range"),
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return candle_stats.select(
        "symbol", "moment", problem.alias("problem"), "n_rows"
    ).filter(F.col("problem").isNotNull())


def resample_candles(candles: DataFrame) -> DataFrame:
    """Roll candles up to each ``grain``: hour, day, week (starting Monday) and month.

    The coarser grains are aggregated from the hourly candles.
    """

    def roll_up(df: DataFrame, *keys: str) -> DataFrame:
        periods = df.groupBy(*keys, "symbol", "start").agg(
            F.min_by("open", "moment").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "moment").alias("close"),
            F.sum("n_candles").alias("n_candles"),
        )
        return periods.withColumnRenamed("start", "moment")

    moment = F.col("moment")
    hourly = roll_up(
        candles.withColumns(
            {"start": interval_start(moment, HOUR_MS), "n_candles": F.lit(1)}
        )
    )
    period_starts = {
        "hour": moment,
        "day": start_of_day(moment),
        "week": F.trunc(moment.cast("date"), "week").cast("timestamp_ntz"),
        "month": F.trunc(moment.cast("date"), "month").cast("timestamp_ntz"),
    }
    grains = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("start"))
            for grain, start in period_starts.items()
        )
    )
    return roll_up(hourly.select("*", F.inline(grains)), "grain")
