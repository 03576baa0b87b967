"""Pattern searches over candle histories. Prices are compared as integer tenths to avoid floating-point error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickgrid.functions.clock import FIVE_MINUTES_MS, millis_to_interval
from wickgrid.functions.numbers import to_tenths
from wickgrid.functions.ohlc import PRICE_COLUMNS
from wickgrid.operators.archive import is_consistent
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.series import candle_series, with_lookback_columns
from wickgrid.sources.scratch import stage


def _pattern_conditions(width_ms: int) -> dict[str, Column]:
    """Map each pattern name to a condition on the current candle (``now``) and the two preceding candles."""
    curr = F.col("now")
    prev = F.col("before")
    prev2 = F.col("earlier")
    body = F.abs(curr.close - curr.open)
    upper_wick = curr.high - F.greatest(curr.open, curr.close)
    lower_wick = F.least(curr.open, curr.close) - curr.low

    def is_consecutive(candle: Column, prior: Column) -> Column:
        return candle.moment == prior.moment + millis_to_interval(width_ms)

    def is_beyond(price: Column, reference: Column, sign: int) -> Column:
        return price > reference if sign > 0 else price < reference

    def has_direction(candle: Column, sign: int) -> Column:
        return is_beyond(candle.close, candle.open, sign)

    def is_engulfing(sign: int) -> Column:
        covers_body = ~is_beyond(curr.open, prev.close, sign) & is_beyond(
            curr.close, prev.open, sign
        )
        return (
            is_consecutive(curr, prev)
            & has_direction(curr, sign)
            & has_direction(prev, -sign)
            & covers_body
        )

    def continues_trend(candle: Column, prior: Column, sign: int) -> Column:
        same_direction = has_direction(candle, sign) & has_direction(prior, sign)
        return (
            is_consecutive(candle, prior)
            & same_direction
            & is_beyond(candle.close, prior.close, sign)
        )

    return {
        "doji": curr.high - curr.low > 10 * body,
        "hammer": (body > 0) & (lower_wick >= 2 * body) & (upper_wick <= body),
        "shooting_star": (body > 0) & (upper_wick >= 2 * body) & (lower_wick <= body),
        "bullish_engulfing": is_engulfing(1),
        "bearish_engulfing": is_engulfing(-1),
        "three_rising": continues_trend(curr, prev, 1)
        & continues_trend(prev, prev2, 1),
        "three_falling": continues_trend(curr, prev, -1)
        & continues_trend(prev, prev2, -1),
    }


def find_candlestick_patterns(
    candles: DataFrame, width_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Find classic patterns of one to three consecutive candles, returning one row per ``pattern`` and final candle.

    Inconsistent candles are skipped. The search is partitioned by symbol and day; candles just before midnight are
    replicated into the next day's partition.
    """
    valid_candles = candles.withColumns(
        {name: to_tenths(name) for name in PRICE_COLUMNS}
    ).filter(is_consistent())
    candle_day = F.col("now.moment").cast("date")
    days = F.array_distinct(
        F.array(
            candle_day,
            (F.col("now.moment") + millis_to_interval(2 * width_ms)).cast("date"),
        )
    )
    candle_structs = valid_candles.select(
        "symbol", "moment", F.struct("moment", *PRICE_COLUMNS).alias("now")
    )
    replicated = candle_structs.withColumn("day", F.explode(days))
    window = Window.partitionBy("symbol", "day").orderBy("moment")
    lagged = replicated.withColumns(
        {
            "before": F.lag("now", 1).over(window),
            "earlier": F.lag("now", 2).over(window),
        }
    )
    pattern = F.explode(
        F.array(
            *(
                F.when(cond, name)
                for name, cond in _pattern_conditions(width_ms).items()
            )
        )
    )
    labelled = lagged.filter(F.col("day") == candle_day).select(
        "symbol", "moment", pattern.alias("pattern")
    )
    return labelled.filter(F.col("pattern").isNotNull())


def find_similar_windows(
    candles: DataFrame, length: int = 12, top_n: int = 3
) -> DataFrame:
    """Find each symbol's ``top_n`` past windows of ``length`` closes that are most similar to its latest window.

    Candidates must end before the latest window starts. Each window is normalized by subtracting its first close, and
    ``distance`` is the sum of squared differences between two normalized windows.
    """

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        closes = F.array(
            *(F.lag("close", offset).over(window) for offset in reversed(range(length)))
        )
        return {
            "closes": closes,
            "start_moment": F.lag("moment", length - 1).over(window),
        }

    close_tenths = candles.select("symbol", "moment", to_tenths("close").alias("close"))
    rows = with_lookback_columns(
        close_tenths, candle_series(), length - 1, build_lookback_columns
    )
    windows = stage(
        rows.filter(F.col("position") >= length - 1).select(
            "symbol", "position", "start_moment", "closes"
        )
    )
    latest = windows.groupBy("symbol").agg(
        F.max(F.struct("position", "closes")).alias("latest")
    )
    ends_before_latest = F.col("position") <= F.col("latest.position") - length
    candidates = (
        SizedLookup(latest, ["symbol"]).join(windows).filter(ends_before_latest)
    )
    diffs = [
        F.col("closes")[index] - F.col("latest.closes")[index]
        for index in range(length)
    ]
    distance = sum((diff - diffs[0]) * (diff - diffs[0]) for diff in diffs)
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy("distance", "start_moment")
    )
    ranked = candidates.select(
        "symbol", "start_moment", distance.alias("distance")
    ).withColumn("place", rank)
    return ranked.filter(F.col("place") <= top_n).select(
        "symbol", "place", "start_moment", "distance"
    )
