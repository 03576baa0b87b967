"""Normalization, validation, deduplication and filtering of trades: rows with ``symbol, ts, deal_id, price``."""

from __future__ import annotations

import bisect
import datetime
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from wickgrid.functions.clock import hhmm, parse_moment
from wickgrid.functions.numbers import is_finite
from wickgrid.functions.text import is_full_match

# Deduplication key for trades. The last three columns also define the sort order within a symbol.
TRADE_KEY = ("symbol", "ts", "deal_id", "price")
TRADE_SCHEMA = "symbol string, ts timestamp_ntz, deal_id bigint, price double"


def normalize_trades(
    df: DataFrame,
    symbol: str = "symbol",
    moment: str = "ts",
    price: str = "price",
    deal_id: str = "deal_id",
) -> DataFrame:
    """Map the four named source columns to the trade schema, casting them as needed.

    String and integer timestamps are parsed as yyyyMMddHHmmssSSS. Nulls are preserved, but a value that cannot be
    converted fails the job.
    """

    def check_conversion(name: str, converted: Column) -> Column:
        error = F.raise_error(
            F.concat(F.lit(f"cannot convert {name}: "), df[name].cast("string"))
        )
        return F.coalesce(converted, F.when(df[name].isNotNull(), error))

    def cast_column(name: str, target_type: str) -> Column:
        source_type = df.schema[name].dataType
        if source_type.simpleString() == target_type:
            return df[name]
        if target_type == "timestamp_ntz" and isinstance(
            source_type, (StringType, IntegralType)
        ):
            return check_conversion(name, parse_moment(df[name].cast("string")))
        return check_conversion(name, df[name].try_cast(target_type))

    return df.select(
        cast_column(symbol, "string").alias("symbol"),
        cast_column(moment, "timestamp_ntz").alias("ts"),
        cast_column(deal_id, "bigint").alias("deal_id"),
        cast_column(price, "double").alias("price"),
    )


def is_valid_trade() -> Column:
    """Return whether all four trade columns are non-null and the price is finite. The result is never null."""
    not_null = [F.col(name).isNotNull() for name in TRADE_KEY]
    return not_null[0] & not_null[1] & not_null[2] & not_null[3] & is_finite("price")


def filter_valid_trades(df: DataFrame) -> DataFrame:
    """Drop invalid trades. Duplicates are kept: they cannot affect candle prices, and removing them needs a shuffle."""
    return df.filter(is_valid_trade())


def distinct_trades(df: DataFrame) -> DataFrame:
    """Return deduplicated valid trades, for results that depend on trade counts."""
    return filter_valid_trades(df).select(*TRADE_KEY).distinct()


def find_new_trades(
    df: DataFrame, existing: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the distinct valid trades in ``df`` that are not in ``existing``, with optional per-trade aggregates.

    Uses a single aggregation. A distinct followed by an anti join would shuffle twice because the key contains a double.
    """
    existing_keys = existing.select(*TRADE_KEY, F.lit(True).alias("is_seen"))
    combined = filter_valid_trades(df).unionByName(
        existing_keys, allowMissingColumns=True
    )
    trades = combined.groupBy(*TRADE_KEY).agg(
        F.count("is_seen").alias("n_seen"), *aggregates
    )
    return trades.filter(F.col("n_seen") == 0).drop("n_seen")


def deduplicate_trades_with_volume(df: DataFrame) -> DataFrame:
    """Deduplicate valid trades with a positive ``volume``; ``is_buy`` is true if any of a trade's rows has side B."""
    with_volume = filter_valid_trades(df).filter(F.col("volume") > 0)
    return with_volume.groupBy(*TRADE_KEY, "volume").agg(
        F.max(F.col("side").eqNullSafe("B")).alias("is_buy")
    )


def trade_date() -> Column:
    """Return the date of ``ts``."""
    return F.col("ts").cast("date").alias("trade_date")


def unquote_pattern(pattern: str) -> str:
    """Strip one leading and one trailing double quote, independently, as config files often include them."""
    return pattern.removeprefix('"').removesuffix('"')


def symbol_matches(pattern: str) -> Column:
    """Return whether the symbol fully matches a Java regular expression, which may be double-quoted.

    A plain alternation of names becomes an IN predicate, which can be pushed down to Parquet statistics.
    """
    pattern = unquote_pattern(pattern)
    if re.fullmatch(r"[A-Za-z0-9|]*", pattern):
        return F.col("symbol").isin(pattern.split("|"))
    return is_full_match(F.col("symbol"), pattern)


def _first_date_on_or_after(date_str: str) -> Column:
    """Return midnight of the first valid date whose yyyyMMdd is at least ``date_str``, which may be an invalid date."""

    def format_ordinal(ordinal: int) -> str:
        return datetime.date.fromordinal(ordinal).isoformat().replace("-", "")

    day_offset = bisect.bisect_left(
        range(1, datetime.date.max.toordinal() + 1), date_str, key=format_ordinal
    )
    return F.date_add(F.expr("DATE '0001-01-01'"), day_offset).cast("timestamp_ntz")


def in_date_range(date_from: str, date_to: str) -> Column:
    """Return whether a trade's yyyyMMdd is in ``[date_from, date_to)``, as a range predicate that allows data skipping."""
    return (F.col("ts") >= _first_date_on_or_after(date_from)) & (
        F.col("ts") < _first_date_on_or_after(date_to)
    )


def in_session(time_from: str, time_to: str, time: str = "ts") -> Column:
    """Return whether a timestamp's HHmm is in ``[time_from, time_to)``. Sessions never wrap past midnight."""
    return hhmm(F.col(time)).between(int(time_from), int(time_to) - 1)


def filter_symbols(trades: DataFrame, pattern: str) -> DataFrame:
    """Keep trades whose symbol fully matches the pattern."""
    return trades.filter(symbol_matches(pattern))


def filter_dates(trades: DataFrame, date_from: str, date_to: str) -> DataFrame:
    """Keep trades whose yyyyMMdd date is in ``[date_from, date_to)``."""
    return trades.filter(in_date_range(date_from, date_to))


def filter_session(trades: DataFrame, time_from: str, time_to: str) -> DataFrame:
    """Keep trades whose HHmm time of day is in ``[time_from, time_to)``."""
    return trades.filter(in_session(time_from, time_to))
