"""Walk-forward backtests of moving-average crossover rules. Prices are converted to integer tenths for exact sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickgrid.functions.numbers import to_tenths
from wickgrid.operators.series import candle_series, with_lookback_columns


def daily_rule_results(
    candles: DataFrame,
    spans: Sequence[int] = (5, 10, 20, 40),
    slow_factor: int = 4,
    cost_per_unit: int = 1,
) -> DataFrame:
    """Return each rule's daily turnover and profit as ``symbol, trade_date, span, n_units, profit`` (profit in tenths).

    A rule is long one unit while the mean of the previous ``span`` closes is above the mean of the previous
    ``slow_factor * span`` closes, and short one unit while it is below. It trades at each candle's open, liquidates at
    the day's last close, and pays ``cost_per_unit`` tenths for each unit bought or sold.
    """

    def build_positions(window: WindowSpec) -> dict[str, Column]:
        def trailing_sum(n_closes: int) -> Column:
            return F.sum("close").over(window.rowsBetween(-n_closes, -1))

        def target_position(span: int) -> Column:
            trend = F.signum(
                slow_factor * trailing_sum(span) - trailing_sum(slow_factor * span)
            ).cast("long")
            return F.when(F.col("position") >= slow_factor * span, trend).otherwise(0)

        return {f"held_{span}": target_position(span) for span in spans}

    prices = candles.select(
        "symbol", "moment", *(to_tenths(name).alias(name) for name in ("open", "close"))
    )
    signals = with_lookback_columns(
        prices, candle_series(), slow_factor * max(spans), build_positions
    )
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("moment")
    is_last_candle = F.lead("moment").over(day_window).isNull()
    trade_cols = {}
    result_structs = []
    for span in spans:
        position = F.col(f"held_{span}")
        position_change = position - F.lag(position, 1, 0).over(day_window)
        closed_units = F.when(is_last_candle, position).otherwise(0)
        trade_cols[f"units_{span}"] = F.abs(position_change) + F.abs(closed_units)
        trade_cols[f"cash_{span}"] = closed_units * F.col(
            "close"
        ) - position_change * F.col("open")
        n_units = F.sum(f"units_{span}").alias("n_units")
        profit = (F.sum(f"cash_{span}") - cost_per_unit * F.sum(f"units_{span}")).alias(
            "profit"
        )
        result_structs.append(F.struct(F.lit(span).alias("span"), n_units, profit))
    trades = signals.withColumn("trade_date", F.col("moment").cast("date")).withColumns(
        trade_cols
    )
    daily_results = trades.groupBy("symbol", "trade_date").agg(
        F.array(*result_structs).alias("results")
    )
    return daily_results.select("symbol", "trade_date", F.inline("results"))


def select_best_prior_rule(daily_results: DataFrame) -> DataFrame:
    """For each symbol and date, select the rule with the highest prior profit and add a running ``total_profit``.

    Ties go to the smallest span, and each symbol's first date is omitted. Partitions stay small because a symbol has
    only a few rows per calendar day.
    """
    prior_window = (
        Window.partitionBy("symbol", "span")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("symbol", "trade_date").orderBy(
        F.desc("earned"), "span"
    )
    with_prior_profit = daily_results.repartition("symbol").withColumn(
        "earned", F.sum("profit").over(prior_window)
    )
    best_rules = with_prior_profit.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter("place = 1 AND earned IS NOT NULL")
    total_profit = F.sum("profit").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return best_rules.select(*daily_results.columns, total_profit.alias("total_profit"))
