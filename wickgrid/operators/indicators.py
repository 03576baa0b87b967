"""Technical indicators over each symbol's full candle history, ordered by ``moment`` and ignoring time gaps.

The smoothed indicators are linear recurrences, which ``with_decayed_sums`` evaluates in parallel blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickgrid.operators.series import (
    candle_series,
    with_decayed_sums,
    with_lookback_columns,
    with_position,
)


def moving_average_bands(
    candles: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last ``length`` closes +/- ``deviations`` population standard deviations."""

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            "mean_close": F.avg("close").over(frame),
            "deviation": F.stddev_pop("close").over(frame),
        }

    full_windows = with_lookback_columns(
        candles, candle_series(), length - 1, rolling_stats
    ).filter(F.col("position") >= length - 1)
    mean = F.col("mean_close")
    band_offset = deviations * F.col("deviation")
    bands = [
        (mean + band_offset).alias("upper_band"),
        (mean - band_offset).alias("lower_band"),
    ]
    return full_windows.select("symbol", "moment", mean, *bands)


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the ``fast`` and ``slow`` EMAs of the close, their difference (MACD), and its EMA with span ``signal``.

    An EMA of an EMA is a fixed linear combination of the two single EMAs, so the signal line is derived from a third EMA
    of the close in the same pass. A second pass is needed only if ``signal`` equals ``fast`` or ``slow``.
    """
    close = F.col("close")
    is_first = F.col("position") == 0
    spans = {"ema_fast": fast, "ema_slow": slow, "ema_signal": signal}
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    terms = {
        name: (decay, F.when(is_first, close).otherwise(close * (1 - decay)))
        for name, decay in decays.items()
    }
    emas = with_decayed_sums(
        with_position(candles, candle_series()), ["symbol"], **terms
    )
    emas = emas.withColumns(
        {name: F.when(is_first, close).otherwise(F.col(name)) for name in decays}
    )

    def signal_term(name: str) -> Column:
        coefficient = (
            (1 - decays["ema_signal"])
            * decays[name]
            / (decays[name] - decays["ema_signal"])
        )
        return coefficient * (F.col(name) - F.col("ema_signal"))

    macd_line = F.col("ema_fast") - F.col("ema_slow")
    decay = decays["ema_signal"]
    if signal in (fast, slow):
        with_signal = with_decayed_sums(
            emas, ["symbol"], macd_signal=(decay, macd_line * (1 - decay))
        )
    else:
        with_signal = emas.withColumn(
            "macd_signal", signal_term("ema_fast") - signal_term("ema_slow")
        )
    return with_signal.select(
        "symbol",
        "moment",
        "ema_fast",
        "ema_slow",
        macd_line.alias("macd"),
        "macd_signal",
    )


def rsi_and_true_range(candles: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index ``rsi`` and average true range ``atr``, seeded over ``length`` periods."""
    lagged = with_lookback_columns(
        candles,
        candle_series(),
        1,
        lambda window: {"previous": F.lag("close").over(window)},
    )
    change = F.col("close") - F.col("previous")
    position = F.col("position")
    inputs = {
        "gain": F.greatest(change, F.lit(0.0)),
        "loss": F.greatest(-change, F.lit(0.0)),
        "atr": F.greatest("high", "previous") - F.least("low", "previous"),
    }
    decay = 1 - 1 / length
    # Scale up the warm-up values to cancel their decay, so that the seed candle gets their simple average.
    weight = F.when(
        position > 0, F.pow(F.lit(decay), F.least(position - length, F.lit(0))) / length
    ).otherwise(0.0)
    smoothed = with_decayed_sums(
        lagged,
        ["symbol"],
        **{name: (decay, value * weight) for name, value in inputs.items()},
    )
    rsi = F.coalesce(
        100 * F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(50.0)
    )
    return smoothed.filter(position >= length).select(
        "symbol", "moment", rsi.alias("rsi"), "atr"
    )


def heikin_ashi(candles: DataFrame) -> DataFrame:
    """Compute Heikin-Ashi candles: the close is the OHLC mean and the open is the midpoint of the previous body."""
    ha_close = (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4
    lagged = with_lookback_columns(
        candles.withColumn("ha_close", ha_close),
        candle_series(),
        1,
        lambda window: {"previous": F.lag("ha_close").over(window)},
    )
    with_open = with_decayed_sums(
        lagged,
        ["symbol"],
        ha_open=(0.5, F.coalesce("previous", F.col("open") + F.col("close")) / 2),
    )
    return with_open.select(
        "symbol",
        "moment",
        "ha_open",
        F.greatest("high", "ha_open", "ha_close").alias("ha_high"),
        F.least("low", "ha_open", "ha_close").alias("ha_low"),
        "ha_close",
    )
