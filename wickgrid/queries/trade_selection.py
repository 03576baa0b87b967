"""Queries that normalize, filter and bucket trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickgrid.operators import candles, trades
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.sources.tables import load_table

_SYMBOL_PATTERN = '"QVXH0|KQO.*"'
_DATE_RANGE = ("20191224", "20191231")
_DAY_SESSION = ("1000", "1800")

_FEED_SQL = "SELECT symbol, ts, price, deal_id FROM trades"
_SYMBOLS_SQL = "regexp_full_match(symbol, 'QVXH0|KQO.*')"
_DATES_SQL = "ts >= '2019-12-24' AND ts < '2019-12-31'"
_DAY_SESSION_SQL = "hour(ts) >= 10 AND hour(ts) < 18"


def _load_trade_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inputs.trades(spark, sf_dir).select("symbol", "ts", "price", "deal_id")


NORMALIZE_TRADES_SQL = (
    "SELECT event_type AS symbol, ts, event_id AS deal_id, value AS price FROM events"
)


def normalize_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map the event log's columns to the trade schema: symbol, timestamp, price and deal ID."""
    events = load_table(spark, sf_dir, "events")
    return trades.normalize_trades(
        events, symbol="event_type", moment="ts", price="value", deal_id="event_id"
    )


FILTER_SYMBOLS_SQL = f"{_FEED_SQL} WHERE {_SYMBOLS_SQL}"


def filter_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter trades to symbols that fully match a quoted regex, excluding partial matches."""
    return trades.filter_symbols(_load_trade_feed(spark, sf_dir), _SYMBOL_PATTERN)


FILTER_DATES_SQL = f"{_FEED_SQL} WHERE {_DATES_SQL}"


def filter_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter trades to a one-week date range with an exclusive end date."""
    return trades.filter_dates(_load_trade_feed(spark, sf_dir), *_DATE_RANGE)


FILTER_SESSION_SQL = f"{_FEED_SQL} WHERE {_DAY_SESSION_SQL}"


def filter_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter trades to the day session, from 10:00 (inclusive) to 18:00 (exclusive)."""
    return trades.filter_session(_load_trade_feed(spark, sf_dir), *_DAY_SESSION)


SELECT_TRADES_SQL = (
    f"{_FEED_SQL} WHERE {_SYMBOLS_SQL} AND {_DATES_SQL} AND {_DAY_SESSION_SQL}"
)


def select_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter trades by symbol, date range and session hours, returning the matching rows unchanged."""
    return trades.filter_session(
        trades.filter_symbols(filter_dates(spark, sf_dir), _SYMBOL_PATTERN),
        *_DAY_SESSION,
    )


BUCKET_TRADES_SQL = f"SELECT *, {sql.interval_start(420_000)} AS moment FROM ({_FEED_SQL}) WHERE ts IS NOT NULL"


def bucket_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the start of each trade's seven-minute candle, using a width that does not divide the day evenly."""
    return candles.bucket_trades(_load_trade_feed(spark, sf_dir), 420_000)
