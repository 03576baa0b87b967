"""Daily volume by price. A day may have any number of price levels, so they are distributed across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.functions.numbers import floor_div
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.series import (
    split_into_segments,
    with_preceding_max,
    with_preceding_sum,
)
from wickgrid.operators.trades import deduplicate_trades_with_volume, trade_date

_DAY_KEY = ["symbol", "trade_date"]
_WIDTH_DECIMALS = 5


def _find_narrowest_bands(levels: DataFrame) -> DataFrame:
    """Find each day's narrowest ``band`` (``low, high``), given the volume ``below`` each level and the volume ``needed``.

    A band that starts at a level ends at the first level whose cumulative volume reaches its target. Starts and ends are
    sorted together by that volume in descending order, so each start matches the lowest-priced end that precedes it.
    """
    price = F.col("price")
    volume_below = F.col("below")
    endpoints = F.stack(
        F.lit(2),
        -(volume_below + F.col("volume")),
        F.lit(False),
        -(volume_below + F.col("needed")),
        F.lit(True),
    )
    sorted_endpoints, series = split_into_segments(
        levels.select(*_DAY_KEY, price, endpoints.alias("rest", "is_start")),
        _DAY_KEY,
        ["rest", "is_start"],
    )
    with_highs = with_preceding_max(
        sorted_endpoints, series, negated_high=F.when(~F.col("is_start"), -price)
    )
    high = -F.col("negated_high")
    band = F.struct(
        F.round(high - price, _WIDTH_DECIMALS).alias("width"),
        price.alias("low"),
        high.alias("high"),
    )
    return (
        with_highs.filter(F.col("is_start") & high.isNotNull())
        .groupBy(*_DAY_KEY)
        .agg(F.min(band).alias("band"))
    )


def volume_profile(trades: DataFrame, percent: int = 70) -> DataFrame:
    """Return ``symbol, trade_date, price, volume`` for each traded price, with ``is_peak`` and ``in_value_area`` flags.

    The peak (point of control) is the price with the highest volume. The value area is the narrowest price band with at
    least ``percent`` of the day's volume, comparing widths to five decimals. Ties resolve to the lowest price or band.
    """
    volumes = (
        deduplicate_trades_with_volume(trades)
        .groupBy("symbol", trade_date(), "price")
        .agg(F.sum("volume").alias("volume"))
    )
    levels, price_series = split_into_segments(volumes, _DAY_KEY, ["price"])
    daily_stats = levels.groupBy(*_DAY_KEY).agg(
        floor_div(percent * F.sum("volume") + 99, 100).alias("needed"),
        F.min(F.struct(-F.col("volume"), "price"))["price"].alias("peak"),
    )
    daily_lookup = SizedLookup(daily_stats, _DAY_KEY)
    bands = _find_narrowest_bands(
        daily_lookup.join(
            with_preceding_sum(levels, price_series, below=F.col("volume"))
        )
    )
    enriched_levels = SizedLookup(
        daily_lookup.table.join(bands, _DAY_KEY), _DAY_KEY
    ).join(levels)
    return enriched_levels.selectExpr(
        *_DAY_KEY,
        "price",
        "volume",
        "price = peak AS is_peak",
        "price BETWEEN band.low AND band.high AS in_value_area",
    )
