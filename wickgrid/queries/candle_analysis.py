"""Audits, roll-ups, indicators and patterns over the candle archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickgrid.operators import archive, backtests, indicators, patterns, risk
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.sources.tables import load_table

AUDIT_CANDLE_ARCHIVE_SQL = f"""
FROM (
    SELECT symbol, moment, unnest([
        if(n_rows > 1, 'repeated', NULL),
        if(moment != {sql.interval_start(300_000, "moment")}, 'off_grid', NULL),
        if(hour(moment) < 10 OR hour(moment) >= 23, 'outside_session', NULL),
        if(NOT finite, 'not_finite', NULL),
        if(finite AND NOT (open_price BETWEEN low_price AND high_price
            AND close_price BETWEEN low_price AND high_price), 'bad_range', NULL)]) AS problem, n_rows
    FROM (SELECT *, count(*) AS n_rows,
            isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price) AS finite
        FROM candle_archive GROUP BY ALL))
WHERE problem IS NOT NULL"""


def audit_candle_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find archived candles that are duplicated, off the time grid, outside the session or have invalid prices."""
    return archive.audit_archive(load_table(spark, sf_dir, "candle_archive"))


RESAMPLE_CANDLES_SQL = f"""
SELECT grain, symbol, date_trunc(grain, c.moment)::TIMESTAMP AS moment, arg_min(open, c.moment) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, c.moment) AS close, count(*) AS n_candles
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM {sql.ARCHIVED_CANDLES}) c GROUP BY 1, 2, 3"""


def resample_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the archived candles to hourly, daily, weekly and monthly intervals."""
    return archive.resample_candles(inputs.load_archived_candles(spark, sf_dir))


MOVING_AVERAGE_BANDS_SQL = f"""
SELECT symbol, moment, avg(close) OVER recent AS mean_close,
    mean_close + 2 * stddev_pop(close) OVER recent AS upper_band,
    mean_close - 2 * stddev_pop(close) OVER recent AS lower_band
FROM {sql.ARCHIVED_CANDLES} WINDOW recent AS (PARTITION BY symbol ORDER BY moment ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20"""


def moving_average_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-candle moving average of closes, plus and minus two standard deviations."""
    return indicators.moving_average_bands(inputs.load_archived_candles(spark, sf_dir))


MACD_SIGNALS_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED {sql.NUMBERED_ARCHIVED_CANDLES},
walk AS (
    SELECT symbol, moment, n, close AS ema_fast, close AS ema_slow, 0::DOUBLE AS macd_signal FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.moment, c.n, ema_fast + (close - ema_fast) * 2 / 13 AS fast,
        ema_slow + (close - ema_slow) * 2 / 27 AS slow, macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM walk w JOIN numbered c ON c.symbol = w.symbol AND c.n = w.n + 1)
SELECT symbol, moment, ema_fast, ema_slow, ema_fast - ema_slow AS macd, macd_signal FROM walk"""


def macd_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute MACD with spans 12, 26 and 9 over each instrument's full history."""
    return indicators.macd(inputs.load_archived_candles(spark, sf_dir))


RSI_AND_TRUE_RANGE_SQL = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT symbol, moment, n, greatest(close - p, 0) AS gain, greatest(p - close, 0) AS loss,
        greatest(high, p) - least(low, p) AS span
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY n) AS p FROM {sql.NUMBERED_ARCHIVED_CANDLES}) WHERE n > 1),
walk AS (
    SELECT symbol, max(moment) AS moment, max(n) AS n, avg(gain) AS g, avg(loss) AS l, avg(span) AS atr
    FROM moves WHERE n <= 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.moment, m.n, (13 * g + gain) / 14, (13 * l + loss) / 14, (13 * atr + span) / 14
    FROM walk w JOIN moves m ON m.symbol = w.symbol AND m.n = w.n + 1)
SELECT symbol, moment, if(g + l = 0, 50, 100 * g / (g + l)) AS rsi, atr FROM walk"""


def rsi_and_true_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index (RSI) and average true range (ATR)."""
    return indicators.rsi_and_true_range(inputs.load_archived_candles(spark, sf_dir))


HEIKIN_ASHI_CANDLES_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, (open + high + low + close) / 4 AS ha_close FROM {sql.NUMBERED_ARCHIVED_CANDLES}),
walk AS (
    SELECT *, (open + close) / 2 AS ha_open FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.*, (w.ha_open + w.ha_close) / 2 FROM walk w JOIN numbered c ON c.symbol = w.symbol AND c.n = w.n + 1)
SELECT symbol, moment, ha_open, greatest(high, ha_open, ha_close) AS ha_high,
    least(low, ha_open, ha_close) AS ha_low, ha_close
FROM walk"""


def heikin_ashi_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the archived candles to smoothed Heikin-Ashi candles."""
    return indicators.heikin_ashi(inputs.load_archived_candles(spark, sf_dir))


CANDLESTICK_PATTERNS_SQL = f"""
WITH sound AS MATERIALIZED (
    SELECT *, abs(c - o) AS body, h - greatest(o, c) AS above, least(o, c) - l AS below,
        row_number() OVER (PARTITION BY symbol ORDER BY moment) AS n
    FROM (SELECT symbol, moment, round(open * 10) AS o, round(high * 10) AS h, round(low * 10) AS l,
        round(close * 10) AS c FROM {sql.ARCHIVED_CANDLES})
    WHERE o BETWEEN l AND h AND c BETWEEN l AND h)
FROM (
    SELECT z.symbol, z.moment, unnest([
        if(z.h - z.l > 10 * z.body, 'doji', NULL),
        if(z.body > 0 AND z.below >= 2 * z.body AND z.above <= z.body, 'hammer', NULL),
        if(z.body > 0 AND z.above >= 2 * z.body AND z.below <= z.body, 'shooting_star', NULL),
        if(z.c > z.o AND y.c < y.o AND z.o <= y.c AND z.c > y.o, 'bullish_engulfing', NULL),
        if(z.c < z.o AND y.c > y.o AND z.o >= y.c AND z.c < y.o, 'bearish_engulfing', NULL),
        if(x.c > x.o AND y.c > y.o AND z.c > z.o AND x.c < y.c AND y.c < z.c, 'three_rising', NULL),
        if(x.c < x.o AND y.c < y.o AND z.c < z.o AND x.c > y.c AND y.c > z.c, 'three_falling', NULL)]) AS pattern
    FROM sound z
    LEFT JOIN sound y ON y.symbol = z.symbol AND y.n = z.n - 1 AND y.moment = z.moment - INTERVAL 5 MINUTE
    LEFT JOIN sound x ON x.symbol = z.symbol AND x.n = z.n - 2 AND x.moment = z.moment - INTERVAL 10 MINUTE)
WHERE pattern IS NOT NULL"""


def candlestick_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan all archived candles for classic patterns of one, two and three candles."""
    return patterns.find_candlestick_patterns(
        inputs.load_archived_candles(spark, sf_dir)
    )


SIMILAR_CANDLE_WINDOWS_SQL = f"""
WITH runs AS MATERIALIZED (
    SELECT symbol, n, min(moment) OVER run AS start_moment, list(round(close * 10)) OVER run AS closes
    FROM {sql.NUMBERED_ARCHIVED_CANDLES} WINDOW run AS (PARTITION BY symbol ORDER BY n ROWS 11 PRECEDING) QUALIFY n >= 12),
compared AS (
    SELECT symbol, start_moment,
        list_sum([pow(closes[k] - closes[1] - (latest[k] - latest[1]), 2) FOR k IN range(1, 13)]) AS distance
    FROM runs JOIN (SELECT symbol, max(n) AS last_n, arg_max(closes, n) AS latest FROM runs GROUP BY ALL) USING (symbol)
    WHERE n <= last_n - 12)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY distance, start_moment)::INT AS place, start_moment,
    distance
FROM compared QUALIFY place <= 3"""


def similar_candle_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each instrument, find the three past 12-candle windows most similar to its latest window."""
    return patterns.find_similar_windows(inputs.load_archived_candles(spark, sf_dir))


REALIZED_VOLATILITY_SQL = f"""
SELECT symbol, moment::DATE AS trade_date, count(*) AS n_candles, sqrt(sum(pow(ln(close / previous), 2))) AS close_vol,
    sqrt(sum(pow(ln(high / low), 2)) / (4 * ln(2))) AS range_vol
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, moment::DATE ORDER BY moment) AS previous
    FROM {sql.ARCHIVED_CANDLES} WHERE open > 0 AND high > 0 AND low > 0 AND close > 0)
GROUP BY ALL"""


def realized_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each instrument's daily realized volatility from close-to-close returns and from high-low ranges."""
    return risk.realized_volatility(inputs.load_archived_candles(spark, sf_dir))


MAX_DRAWDOWN_SQL = f"""
WITH peaks AS MATERIALIZED (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY moment) AS peak, 1 - close / peak AS fall
    FROM {sql.ARCHIVED_CANDLES} WHERE close > 0),
troughs AS (FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, moment) = 1)
SELECT symbol, t.fall AS max_drawdown, min(c.moment) FILTER (t.fall > 0 AND c.close = t.peak) AS peak_moment,
    min(t.moment) FILTER (t.fall > 0) AS trough_moment,
    min(c.moment) FILTER (t.fall > 0 AND c.moment > t.moment AND c.close >= t.peak) AS recovery_moment
FROM troughs t JOIN peaks c USING (symbol) GROUP BY ALL"""


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown, with its peak, trough and recovery times."""
    return risk.max_drawdown(inputs.load_archived_candles(spark, sf_dir))


BACKTEST_CROSSOVER_RULES_SQL = f"""
WITH prices AS (
    SELECT symbol, n, moment::DATE AS trade_date, round(open * 10) AS open, round(close * 10) AS close,
        unnest([5, 10, 20, 40]) AS span
    FROM {sql.NUMBERED_ARCHIVED_CANDLES}),
positions AS (
    SELECT *, if(n > 4 * span, sign(
        4 * sum(close) OVER (history ROWS BETWEEN span PRECEDING AND 1 PRECEDING)
        - sum(close) OVER (history ROWS BETWEEN 4 * span PRECEDING AND 1 PRECEDING)), 0) AS held
    FROM prices WINDOW history AS (PARTITION BY symbol, span ORDER BY n)),
days AS (
    SELECT symbol, trade_date, span, (sum(abs(bought)) + abs(arg_max(held, n)))::BIGINT AS n_units,
        arg_max(held * close, n) - sum(bought * open) - n_units AS profit
    FROM (SELECT *, held - lag(held, 1, 0) OVER (PARTITION BY symbol, span, trade_date ORDER BY n) AS bought
        FROM positions)
    GROUP BY symbol, trade_date, span),
leaders AS (
    FROM (SELECT *, sum(profit) OVER (PARTITION BY symbol, span ORDER BY trade_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earned FROM days)
    WHERE earned IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY earned DESC, span) = 1)
SELECT * EXCLUDE earned, sum(profit) OVER (PARTITION BY symbol ORDER BY trade_date) AS total_profit FROM leaders"""


def backtest_crossover_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest four moving-average crossover rules with trading costs, each day using the most profitable so far."""
    return backtests.select_best_prior_rule(
        backtests.daily_rule_results(inputs.load_archived_candles(spark, sf_dir))
    )
