"""Market and portfolio reports from the typed trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickgrid.operators import market, portfolios
from wickgrid.operators import volume_profile as profiles
from wickgrid.operators.futures import FUTURE_PATTERN
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.sources.tables import load_table

LIQUIDITY_RANKING_SQL = f"""
SELECT *, rank() OVER busiest AS liquidity_rank, n_trades / sum(n_trades) OVER () AS trade_share,
    sum(n_trades) OVER busiest / sum(n_trades) OVER () AS cumulative_share
FROM (SELECT symbol, sum(n)::BIGINT AS n_trades, count(*) AS n_candles, max(n) AS peak_trades
    FROM (SELECT symbol, count(*) AS n FROM {sql.TRADES} GROUP BY symbol, {sql.interval_start(300_000)}) GROUP BY ALL)
WINDOW busiest AS (ORDER BY n_trades DESC)"""


def liquidity_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank instruments by trade count, with their individual and cumulative shares of all trades."""
    return market.liquidity_ranking(inputs.trades(spark, sf_dir))


DAILY_TOP_MOVERS_SQL = f"""
WITH moves AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY moment) AS prev_close, close / prev_close - 1 AS rel_change
    FROM {sql.candles(86_400_000, sql.IN_SESSION)})
SELECT moment::DATE AS trade_date, if(rel_change > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY moment, rel_change > 0 ORDER BY abs(rel_change) DESC, symbol)::INT AS place,
    symbol, close, prev_close, rel_change
FROM moves WHERE close > 0 AND prev_close > 0 AND rel_change != 0 QUALIFY place <= 10"""


def daily_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers by relative change in session close."""
    return market.daily_top_movers(inputs.load_session_trades(spark, sf_dir))


PRICE_SPIKE_TRADES_SQL = f"""
SELECT t.*, c.moment AS ref_moment, c.close AS ref_close
FROM {sql.TRADES} t ASOF JOIN {sql.candles(300_000)} c
    ON t.symbol = c.symbol AND t.ts::DATE = c.moment::DATE AND {sql.interval_start(300_000)} > c.moment
WHERE c.close >= 1 AND abs(price - c.close) > 0.03::DOUBLE * c.close"""


def price_spike_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return outlier trades that deviate more than 3% from the close of their instrument's last completed candle."""
    return market.price_spikes(inputs.trades(spark, sf_dir))


RETURN_CORRELATION_MATRIX_SQL = f"""
WITH hourly AS MATERIALIZED (FROM {sql.candles(3_600_000)} WHERE close > 0),
returns AS (
    SELECT a.symbol, a.moment, ln(a.close / b.close) AS r
    FROM hourly a JOIN hourly b ON a.symbol = b.symbol AND a.moment = b.moment + INTERVAL 1 HOUR)
SELECT x.symbol, y.symbol AS future, count(*) AS n_hours,
    if(count(DISTINCT x.r) > 1 AND count(DISTINCT y.r) > 1, corr(x.r, y.r), NULL) AS correlation
FROM returns x JOIN returns y ON x.moment = y.moment AND x.symbol != y.symbol
WHERE regexp_full_match(y.symbol, '[A-Z]{{3}}[HMUZ][0-9]') GROUP BY ALL HAVING n_hours >= 5"""


def return_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate every instrument's hourly returns with those of every future."""
    return market.return_correlations(
        inputs.trades(spark, sf_dir), against=FUTURE_PATTERN
    )


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate five daily price quantiles per instrument as an outlier-resistant alternative to candles."""
    quantiles = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return market.daily_price_quantiles(inputs.trades(spark, sf_dir), quantiles)


def approx_distinct_deals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct deal counts per instrument, per day and overall, from a feed that contains duplicates."""
    return market.distinct_deal_counts(inputs.trades(spark, sf_dir))


_POSITIONS_SQL = "(SELECT portfolio_id, symbol, sum(quantity) AS held FROM holdings GROUP BY ALL HAVING held != 0)"

PORTFOLIO_DAILY_VALUE_SQL = f"""
WITH daily AS MATERIALIZED {sql.candles(86_400_000)},
grid AS (SELECT *, unnest((SELECT list(DISTINCT moment) FROM daily)) AS day FROM {_POSITIONS_SQL})
SELECT portfolio_id, day::DATE AS trade_date, coalesce(sum(held * close), 0) AS market_value,
    count(*) - count(close) AS n_unpriced
FROM grid ASOF LEFT JOIN daily ON grid.symbol = daily.symbol AND day >= moment GROUP BY ALL"""


def portfolio_daily_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each portfolio's market value on every trading day."""
    return portfolios.daily_values(
        load_table(spark, sf_dir, "holdings"), inputs.trades(spark, sf_dir)
    )


PORTFOLIO_VALUE_AT_RISK_SQL = f"""
WITH moves AS MATERIALIZED (
    SELECT symbol, moment, close - lag(close) OVER (PARTITION BY symbol ORDER BY moment) AS move
    FROM {sql.candles(3_600_000)}),
grid AS (SELECT *, unnest((SELECT list(DISTINCT moment) FROM moves)) AS moment FROM {_POSITIONS_SQL}),
worst AS (
    SELECT portfolio_id, -sum(held * coalesce(move, 0)) AS loss
    FROM grid LEFT JOIN moves USING (symbol, moment) GROUP BY portfolio_id, moment
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY loss DESC)
        <= ceil(count(*) OVER (PARTITION BY portfolio_id) / 20))
SELECT portfolio_id, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall FROM worst GROUP BY ALL"""


def portfolio_value_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each portfolio's historical 95% value at risk and expected shortfall over a one-hour horizon."""
    return portfolios.value_at_risk(
        load_table(spark, sf_dir, "holdings"), inputs.trades(spark, sf_dir)
    )


VOLUME_PROFILE_SQL = f"""
WITH levels AS MATERIALIZED (
    SELECT *, sum(volume) OVER (day ORDER BY price) AS through, sum(volume) OVER day AS total,
        row_number() OVER (day ORDER BY volume DESC, price) = 1 AS is_peak
    FROM (SELECT symbol, ts::DATE AS trade_date, price, sum(volume)::BIGINT AS volume FROM {sql.SIZED_TRADES}
        GROUP BY ALL)
    WINDOW day AS (PARTITION BY symbol, trade_date)),
bands AS (
    SELECT symbol, trade_date, a.price AS low, b.price AS high FROM levels a JOIN levels b USING (symbol, trade_date)
    WHERE 10 * (b.through - a.through + a.volume) >= 7 * a.total
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY round(high - low, 5), low, high) = 1)
SELECT symbol, trade_date, price, volume, is_peak, price BETWEEN low AND high AS in_value_area
FROM levels JOIN bands USING (symbol, trade_date)"""


def volume_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each instrument's daily volume by price, flagging the highest-volume price and the value area.

    The value area is the narrowest price range containing at least 70% of the day's volume.
    """
    return profiles.volume_profile(inputs.trades(spark, sf_dir))
