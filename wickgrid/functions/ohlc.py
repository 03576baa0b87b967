"""Mergeable OHLC candle aggregates.

A candle's *state* is its first trade, last trade, high and low. Each is a minimum or maximum, so merging is
order-independent and unaffected by duplicate trades. This supports map-side aggregation, roll-ups and streaming updates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open", "high", "low", "close")
PRICES_SCHEMA = "open double, high double, low double, close double"
STATE_COLUMNS = ("first_trade", "last_trade", "high", "low")
TRADE_POINT_TYPE = "struct<ts:timestamp_ntz,deal_id:bigint,price:double>"
STATE_SCHEMA = f"first_trade {TRADE_POINT_TYPE}, last_trade {TRADE_POINT_TYPE}, high double, low double"


def trade_point() -> Column:
    """Return a trade as a struct that sorts by timestamp, then deal id, then price."""
    return F.struct("ts", "deal_id", "price")


def last_price() -> Column:
    """Return an aggregate for the price of the last trade in a group."""
    return F.max(trade_point())["price"]


def candle_state_aggs() -> list[Column]:
    """Return aggregates that reduce a group of trades to a candle state. Rows with a null price are ignored."""
    trade = F.when(F.col("price").isNotNull(), trade_point())
    return [
        F.min(trade).alias("first_trade"),
        F.max(trade).alias("last_trade"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    ]


def merge_state_aggs() -> list[Column]:
    """Return aggregates that merge a group of candle states into one."""
    return [
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    ]


def prices() -> list[Column]:
    """Return the open, high, low and close columns of a candle state."""
    source_cols = ["first_trade.price", "high", "low", "last_trade.price"]
    return [
        F.col(source_col).alias(name)
        for source_col, name in zip(source_cols, PRICE_COLUMNS)
    ]


def ohlc_aggs_ordered_by(price_col: str, order_col: str) -> list[Column]:
    """Return OHLC aggregates for rows ordered by a single column. These do not require a local sort."""
    aggregates = [
        F.min_by(price_col, order_col),
        F.max(price_col),
        F.min(price_col),
        F.max_by(price_col, order_col),
    ]
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, PRICE_COLUMNS)]
