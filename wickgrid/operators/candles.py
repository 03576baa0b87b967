"""Fixed-interval OHLC candles: ``symbol, moment, open, high, low, close``, where ``moment`` is the interval start."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickgrid.errors import require_positive
from wickgrid.functions import ohlc
from wickgrid.functions.clock import (
    DAY_MS,
    FIVE_MINUTES_MS,
    HOUR_MS,
    MINUTE_MS,
    interval_start,
    start_of_day,
    millis_to_interval,
    millis_between,
)
from wickgrid.functions.numbers import floor_div
from wickgrid.operators.trades import (
    distinct_trades,
    in_date_range,
    in_session,
    deduplicate_trades_with_volume,
    symbol_matches,
    filter_valid_trades,
)

# Trading session bounds as HHmm; the end is exclusive.
SESSION_START = "1000"
SESSION_END = "2300"


@dataclass(frozen=True)
class CandleSettings:
    """Trade filters and candle width. Dates are yyyyMMdd, times are HHmm, and both upper bounds are exclusive.

    ``securities`` is a Java regex, optionally double-quoted, that must match the whole symbol; ``None`` matches all.
    """

    width_ms: int = 300000
    securities: str | None = None
    date_from: str = "19000101"
    date_to: str = "20200101"
    time_from: str = SESSION_START
    time_to: str = SESSION_END

    def __post_init__(self) -> None:
        require_positive(width_ms=self.width_ms)
        for name, n_digits in [
            ("date_from", 8),
            ("date_to", 8),
            ("time_from", 4),
            ("time_to", 4),
        ]:
            if not re.fullmatch(f"[0-9]{{{n_digits}}}", getattr(self, name)):
                raise ValueError(
                    f"{name} must be {n_digits} digits, not {getattr(self, name)!r}"
                )

    def keeps(self) -> Column:
        """Return a predicate that combines the date, session and symbol filters."""
        time_filter = in_date_range(self.date_from, self.date_to) & in_session(
            self.time_from, self.time_to
        )
        return (
            time_filter
            if self.securities is None
            else time_filter & symbol_matches(self.securities)
        )


def bucket_trades(trades: DataFrame, width_ms: int) -> DataFrame:
    """Add ``moment``, the start of each trade's interval, aligned to that day's midnight. Drop null timestamps."""
    require_positive(width_ms=width_ms)
    # F.window is cheaper but aligns to the epoch, which is equivalent only if the width divides a day evenly.
    if DAY_MS % width_ms == 0:
        moment = F.window("ts", f"{width_ms} milliseconds")["start"]
    else:
        moment = interval_start(F.col("ts"), width_ms)
    return trades.filter(F.col("ts").isNotNull()).withColumn("moment", moment)


def build_candle_states(
    trades: DataFrame, width_ms: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate trades into one mergeable candle state per ``symbol, moment``, plus any ``extra_aggs``.

    Partial aggregation leaves one row per candle in each task before the only shuffle, so liquid symbols do not skew
    it. Time comes first in the grouping key because feeds arrive nearly sorted by it, which speeds up the local sort.
    """
    return (
        bucket_trades(trades, width_ms)
        .groupBy("moment", "symbol")
        .agg(*ohlc.candle_state_aggs(), *extra_aggs)
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge the partial states of each candle. The result is the same as aggregating all their trades at once."""
    return states.groupBy("symbol", "moment").agg(*ohlc.merge_state_aggs())


def finalize_candles(states: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert candle states to OHLC candles."""
    return states.select("symbol", "moment", *ohlc.prices(), *extra_cols)


def build_candles(
    trades: DataFrame, settings: CandleSettings = CandleSettings()
) -> DataFrame:
    """Build candles from the trades that match ``settings``. Intervals without trades produce no candle.

    Open and close are the first and last price when ordered by timestamp, then deal id, then price.
    """
    return finalize_candles(
        build_candle_states(
            filter_valid_trades(trades).filter(settings.keeps()), settings.width_ms
        )
    )


def open_close(bucketed: DataFrame) -> DataFrame:
    """Return the first and last price for each ``symbol, moment``."""
    return finalize_candles(
        bucketed.groupBy("symbol", "moment").agg(*ohlc.candle_state_aggs())
    ).drop("high", "low")


def high_low(bucketed: DataFrame) -> DataFrame:
    """Return the highest and lowest price for each ``symbol, moment``."""
    return bucketed.groupBy("symbol", "moment").agg(
        F.max("price").alias("high"), F.min("price").alias("low")
    )


def closes(trades: DataFrame, width_ms: int) -> DataFrame:
    """Return the last price for each symbol and non-empty interval, as ``symbol, moment, close``."""
    bucketed = bucket_trades(filter_valid_trades(trades), width_ms)
    return bucketed.groupBy("symbol", "moment").agg(ohlc.last_price().alias("close"))


def sort_candles(candles: DataFrame, num_files: int = 1) -> DataFrame:
    """Sort candles by symbol and moment into ``num_files`` range partitions of roughly equal size."""
    return candles.repartitionByRange(
        num_files, "symbol", "moment"
    ).sortWithinPartitions("symbol", "moment")


def multi_width_candles(trades: DataFrame, widths_ms: Sequence[int]) -> DataFrame:
    """Build candles with ``n_trades`` at several widths in one scan, rolling each up from a common base width."""
    base_states = build_candle_states(
        distinct_trades(trades), math.gcd(*widths_ms), F.count("*").alias("n_trades")
    )
    widths = F.explode(F.lit(sorted(set(widths_ms))).cast("array<bigint>"))
    moment = interval_start(F.col("moment"), F.col("width_ms")).alias("moment")
    grouped = base_states.withColumn("width_ms", widths).groupBy(
        "width_ms", "symbol", moment
    )
    rolled_up = grouped.agg(
        *ohlc.merge_state_aggs(), F.sum("n_trades").alias("n_trades")
    )
    return rolled_up.select("width_ms", "symbol", "moment", *ohlc.prices(), "n_trades")


def build_sliding_states(trades: DataFrame, width_ms: int, step_ms: int) -> DataFrame:
    """Build sliding-window candle states every ``step_ms``. Trades are pre-aggregated per step before the explode."""
    if width_ms % step_ms or DAY_MS % step_ms:
        raise ValueError("the step must divide both the width and the day")
    window_starts = F.array(
        *(
            F.col("moment") - millis_to_interval(offset)
            for offset in range(0, width_ms, step_ms)
        )
    )
    exploded = build_candle_states(trades, step_ms).withColumn(
        "moment", F.explode(window_starts)
    )
    return exploded.groupBy("symbol", "moment").agg(*ohlc.merge_state_aggs())


def volume_weighted_candles(
    trades: DataFrame, width_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Build candles with ``n_trades, volume, buy_volume, vwap`` after deduplicating resent trades."""
    states = build_candle_states(
        deduplicate_trades_with_volume(trades),
        width_ms,
        F.count("*").alias("n_trades"),
        F.sum("volume").alias("volume"),
        F.sum(F.when(F.col("is_buy"), F.col("volume")).otherwise(0)).alias(
            "buy_volume"
        ),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"),
    )
    # Clamp to [low, high], since floating-point rounding can push the VWAP just outside that range.
    vwap = F.greatest("low", F.least("high", F.col("turnover") / F.col("volume")))
    return finalize_candles(
        states, "n_trades", "volume", "buy_volume", vwap.alias("vwap")
    )


def fill_gaps(
    candles: DataFrame, width_ms: int = FIVE_MINUTES_MS, time_to: str = SESSION_END
) -> DataFrame:
    """Forward-fill empty intervals with the previous close until the session ends, flagging them ``is_filled``."""
    moment = F.col("moment")
    day_window = Window.partitionBy("symbol", moment.cast("date")).orderBy("moment")
    session_end = start_of_day(moment) + millis_to_interval(
        int(time_to[:2]) * HOUR_MS + int(time_to[2:]) * MINUTE_MS
    )
    gap_end = F.coalesce(F.lead("moment").over(day_window), session_end)
    gaps = candles.withColumn(
        "n_empty",
        F.greatest(floor_div(millis_between(moment, gap_end) - 1, width_ms), F.lit(0)),
    )
    exploded = gaps.withColumn("step", F.explode(F.sequence(F.lit(0), "n_empty")))
    is_filled = F.col("step") > 0
    return exploded.select(
        "symbol",
        (moment + millis_to_interval(F.col("step") * width_ms)).alias("moment"),
        *(
            F.when(is_filled, F.col("close")).otherwise(F.col(name)).alias(name)
            for name in ohlc.PRICE_COLUMNS
        ),
        is_filled.alias("is_filled"),
    )
