"""Portfolio valuation: the sparse portfolios-by-symbols matrix times a symbols-by-periods matrix of prices.

The price matrix is stored as one array per symbol. Array length is bounded by the number of periods, not trade volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickgrid.functions.clock import DAY_MS, HOUR_MS
from wickgrid.operators.candles import closes
from wickgrid.operators.joins import salted_lookup_join
from wickgrid.sources.scratch import stage_with_metrics


def net_positions(holdings: DataFrame) -> DataFrame:
    """Aggregate lots into ``portfolio_id, symbol, position``, dropping positions that net to zero."""
    return (
        holdings.groupBy("portfolio_id", "symbol")
        .agg(F.sum("quantity").alias("position"))
        .filter("position != 0")
    )


def daily_values(holdings: DataFrame, trades: DataFrame) -> DataFrame:
    """Value each portfolio on each trading date using forward-filled closing prices.

    ``n_unpriced`` counts the positions that have no price yet.
    """
    daily, metrics = stage_with_metrics(
        closes(trades, DAY_MS).withColumn("trade_date", F.col("moment").cast("date")),
        days=F.collect_set(F.unix_date("trade_date")),
    )
    calendar = F.lit(sorted(metrics["days"])).cast("array<int>")
    day_no = F.array_position(calendar, F.unix_date("trade_date")).cast("int")
    next_day_no = F.lead("day_no", default=len(metrics["days"]) + 1).over(
        Window.partitionBy("symbol").orderBy("day_no")
    )
    forward_filled = F.array_repeat("close", next_day_no - F.col("day_no"))
    price_runs = daily.withColumn("day_no", day_no).withColumn("marks", forward_filled)
    leading_nulls = F.array_repeat(F.lit(None).cast("double"), F.min("day_no") - 1)
    filled_prices = F.flatten(
        F.sort_array(F.collect_list(F.struct("day_no", "marks")))["marks"]
    )
    prices = price_runs.groupBy("symbol").agg(
        F.concat(leading_nulls, filled_prices).alias("marks")
    )

    positions = salted_lookup_join(net_positions(holdings), prices, ["symbol"], "left")
    terms = positions.select(
        "portfolio_id",
        "position",
        "marks",
        F.posexplode(calendar).alias("index", "day"),
    )
    mark_price = F.get("marks", "index")
    return terms.groupBy(
        "portfolio_id", F.date_from_unix_date("day").alias("trade_date")
    ).agg(
        F.coalesce(F.sum(F.col("position") * mark_price), F.lit(0.0)).alias(
            "market_value"
        ),
        F.count_if(mark_price.isNull()).alias("n_unpriced"),
    )


def value_at_risk(
    holdings: DataFrame, trades: DataFrame, return_period: int = 20
) -> DataFrame:
    """Compute each portfolio's value at risk by historical simulation of hourly price changes.

    The tail is the worst ``1 / return_period`` of trading hours. ``value_at_risk`` is the smallest tail loss and
    ``expected_shortfall`` is the mean tail loss. Hours in which none of a portfolio's prices change are never
    materialized as rows; they are ranked as losses of 0.
    """
    hourly, metrics = stage_with_metrics(
        closes(trades, HOUR_MS), n_hours=F.size(F.collect_set("moment"))
    )
    n_hours = metrics["n_hours"]
    n_tail = max(math.ceil(n_hours / return_period), 1)
    price_change = F.col("close") - F.lag("close").over(
        Window.partitionBy("symbol").orderBy("moment")
    )
    nonzero_changes = hourly.withColumn("move", price_change).filter("move != 0")
    changes_by_symbol = nonzero_changes.groupBy("symbol").agg(
        F.collect_list(F.struct("moment", "move")).alias("moves")
    )

    positions = salted_lookup_join(
        net_positions(holdings), changes_by_symbol, ["symbol"], "left"
    )
    terms = positions.select("portfolio_id", "position", F.inline_outer("moves"))
    losses = terms.groupBy("portfolio_id", "moment").agg(
        F.sum(-F.col("move") * F.col("position")).alias("loss")
    )
    history = losses.groupBy("portfolio_id").agg(F.collect_list("loss").alias("losses"))
    zero_losses = F.array_repeat(
        F.lit(0.0), F.least(n_hours - F.size("losses"), F.lit(n_tail))
    )
    tails = history.withColumn(
        "worst",
        F.slice(F.sort_array(F.concat("losses", zero_losses), asc=False), 1, n_tail),
    )
    mean = F.try_divide(
        F.aggregate("worst", F.lit(0.0), lambda acc, loss: acc + loss), F.size("worst")
    )
    return tails.select(
        "portfolio_id",
        F.array_min("worst").alias("value_at_risk"),
        mean.alias("expected_shortfall"),
    )
