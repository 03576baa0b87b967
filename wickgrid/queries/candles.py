"""Queries that aggregate the typed trade feed into candles."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from wickgrid.functions.clock import DAY_MS, FIVE_MINUTES_MS, HOUR_MS, MINUTE_MS
from wickgrid.operators import activity_candles, candles, futures
from wickgrid.operators import range_candles as price_ranges
from wickgrid.operators.trades import filter_valid_trades
from wickgrid.queries import inputs, trade_selection
from wickgrid.queries import sql_parts as sql

BUILD_CANDLES_SQL = (
    f"FROM {sql.candles(300_000, f'{sql.IN_SESSION} AND {sql.IN_DEFAULT_DATES}')}"
)


def build_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute candles with the default settings."""
    return candles.build_candles(inputs.trades(spark, sf_dir))


_EVENT_TRADES_SQL = f"(FROM ({trade_selection.NORMALIZE_TRADES_SQL}) WHERE symbol IS NOT NULL AND isfinite(price))"
CANDLES_FROM_EVENTS_SQL = f"FROM {sql.candles(300_000, 'hour(ts) >= 10 AND hour(ts) < 18', _EVENT_TRADES_SQL)}"


def candles_from_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build day-session candles from the event log's values, with one series per event type."""
    settings = dataclasses.replace(inputs.ALL_DATES_SETTINGS, time_to="1800")
    return candles.build_candles(
        trade_selection.normalize_trades(spark, sf_dir), settings
    )


def _load_bucketed_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    return candles.bucket_trades(
        filter_valid_trades(inputs.trades(spark, sf_dir)), FIVE_MINUTES_MS
    )


OPEN_CLOSE_SQL = f"SELECT symbol, moment, open, close FROM {sql.candles(300_000)}"


def open_close(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the open and close of each five-minute interval, including those outside session hours."""
    return candles.open_close(_load_bucketed_trades(spark, sf_dir))


HIGH_LOW_SQL = f"SELECT symbol, moment, high, low FROM {sql.candles(300_000)}"


def high_low(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the high and low of each five-minute interval, including those outside session hours."""
    return candles.high_low(_load_bucketed_trades(spark, sf_dir))


CANDLES_MULTI_WIDTH_SQL = f"""
SELECT width_ms, symbol, {sql.interval_start("width_ms")} AS moment, {sql.OHLC}, count(*) AS n_trades
FROM (SELECT *, unnest([60000, 300000, 900000, 3600000, 86400000])::BIGINT AS width_ms FROM {sql.TRADES})
GROUP BY ALL"""


def candles_multi_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build candles at standard chart intervals, from one minute to one day."""
    widths_ms = [MINUTE_MS, FIVE_MINUTES_MS, 15 * MINUTE_MS, HOUR_MS, DAY_MS]
    return candles.multi_width_candles(inputs.trades(spark, sf_dir), widths_ms)


CANDLES_WITH_VOLUME_SQL = f"""
SELECT symbol, {sql.interval_start(300_000)} AS moment, {sql.OHLC}, count(*) AS n_trades, sum(volume)::BIGINT AS volume,
    sum(if(is_buy, volume, 0))::BIGINT AS buy_volume, sum(price * volume) / sum(volume) AS vwap
FROM {sql.SIZED_TRADES} GROUP BY ALL"""


def candles_with_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute candles with trade count, volume, buy volume and volume-weighted average price (VWAP)."""
    return candles.volume_weighted_candles(inputs.trades(spark, sf_dir))


GAP_FILLED_CANDLES_SQL = f"""
WITH traded AS {sql.candles(300_000, sql.IN_SESSION)},
grid AS (
    SELECT symbol, unnest(range(min(moment), moment::DATE + INTERVAL 23 HOUR, INTERVAL 5 MINUTE)) AS slot
    FROM traded GROUP BY symbol, moment::DATE)
SELECT grid.symbol, slot AS moment, if(slot = traded.moment, open, close) AS open,
    if(slot = traded.moment, high, close) AS high, if(slot = traded.moment, low, close) AS low, close,
    slot != traded.moment AS is_filled
FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND slot >= traded.moment"""


def gap_filled_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill missing five-minute candles from each symbol's first trade of the day to the session end."""
    return candles.fill_gaps(
        candles.build_candles(inputs.trades(spark, sf_dir), inputs.ALL_DATES_SETTINGS)
    )


VOLUME_CANDLES_SQL = f"""
SELECT symbol, ts::DATE AS trade_date, ((so_far - volume) // 500)::BIGINT AS candle_no, min(ts) AS first_ts,
    max(ts) AS last_ts, {sql.OHLC}, sum(volume)::BIGINT AS volume
FROM (SELECT *, sum(volume) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts, deal_id, price, volume) AS so_far
    FROM {sql.SIZED_TRADES})
GROUP BY 1, 2, 3"""


def volume_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build candles with a volume of about 500 each, making liquid and illiquid instruments comparable."""
    return activity_candles.volume_candles(
        inputs.trades(spark, sf_dir), candle_volume=500
    )


RANGE_CANDLES_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, ts::DATE AS trade_date, row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY ts, deal_id, price) AS n
    FROM {sql.TRADES}),
walk AS (
    SELECT *, 1::BIGINT AS candle_no, price AS o, price AS h, price AS l, false AS ends FROM numbered WHERE n = 1
    UNION ALL
    SELECT t.*, w.candle_no + w.ends::INT, if(w.ends, t.price, w.o) AS new_o,
        if(w.ends, t.price, greatest(w.h, t.price)) AS new_h, if(w.ends, t.price, least(w.l, t.price)) AS new_l,
        new_h - new_l > abs(new_o) / 200
    FROM walk w JOIN numbered t ON t.symbol = w.symbol AND t.trade_date = w.trade_date AND t.n = w.n + 1)
SELECT symbol, trade_date, candle_no, min(ts) AS first_ts, max(ts) AS last_ts, {sql.OHLC}, count(*) AS n_trades,
    bool_or(ends) AS is_complete
FROM walk GROUP BY ALL"""


def range_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build candles that close once their high-low range exceeds 0.5% of the open price."""
    return price_ranges.range_candles(inputs.trades(spark, sf_dir), divisor=200)


SPREAD_CANDLES_SQL = f"""
WITH instants AS (
    SELECT symbol[:3] AS root, ts, {sql.CLOSE} FILTER (symbol[4:] = 'H0') AS near,
        {sql.CLOSE} FILTER (symbol[4:] = 'M0') AS far
    FROM {sql.TRADES} WHERE regexp_full_match(symbol, '[A-Z]{{3}}[HM]0') GROUP BY ALL),
spreads AS (
    SELECT root, ts, last_value(near IGNORE NULLS) OVER day - last_value(far IGNORE NULLS) OVER day AS spread
    FROM instants WINDOW day AS (PARTITION BY root, ts::DATE ORDER BY ts))
SELECT root, {sql.interval_start(300_000)} AS moment, arg_min(spread, ts) AS open, max(spread) AS high,
    min(spread) AS low, arg_max(spread, ts) AS close, count(*) AS n_points
FROM spreads WHERE spread IS NOT NULL GROUP BY ALL"""


def spread_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build candles of the calendar spread between each future's March and June contracts."""
    return futures.spread_candles(inputs.trades(spark, sf_dir), near="H0", far="M0")


CONTINUOUS_FUTURES_CANDLES_SQL = f"""
WITH futures AS (
    SELECT *, symbol[:3] AS root, ts::DATE AS day FROM {sql.SIZED_TRADES}
    WHERE regexp_full_match(symbol, '[A-Z]{{3}}[HMUZ][0-9]')),
busiest AS (
    SELECT root, day, first(symbol ORDER BY total DESC, symbol) AS symbol
    FROM (SELECT root, day, symbol, sum(volume) AS total FROM futures GROUP BY ALL) GROUP BY ALL),
leads AS (SELECT root, day, lag(symbol) OVER (PARTITION BY root ORDER BY day) AS symbol FROM busiest)
SELECT root, {sql.interval_start(3_600_000)} AS moment, symbol, {sql.OHLC}
FROM futures JOIN leads USING (root, day, symbol) GROUP BY ALL"""


def continuous_futures_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a continuous hourly series per future, rolling to the previous trading day's highest-volume contract."""
    return futures.continuous_candles(inputs.trades(spark, sf_dir))
