"""Market-wide reports computed from trades."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickgrid.functions.clock import (
    DAY_MS,
    FIVE_MINUTES_MS,
    HOUR_MS,
    millis_to_interval,
)
from wickgrid.operators.candles import bucket_trades, build_candle_states, closes
from wickgrid.operators.joins import (
    SizedLookup,
    salted_lookup_join,
    salted_product_join,
)
from wickgrid.operators.trades import (
    TRADE_KEY,
    distinct_trades,
    filter_symbols,
    trade_date,
    filter_valid_trades,
)
from wickgrid.sources.scratch import stage


def liquidity_ranking(trades: DataFrame, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Rank symbols by trade count, with their peak trades per interval and their individual and cumulative share.

    The unpartitioned ranking window runs over distinct trade counts, of which there are at most sqrt(2n) for n trades.
    """
    interval_counts = (
        bucket_trades(distinct_trades(trades), width_ms)
        .groupBy("symbol", "moment")
        .count()
    )
    stats = stage(
        interval_counts.groupBy("symbol").agg(
            F.sum("count").alias("n_trades"),
            F.count("*").alias("n_candles"),
            F.max("count").alias("peak_trades"),
        )
    )
    histogram = stats.groupBy("n_trades").agg(
        F.count("*").alias("n_symbols"), F.sum("n_trades").alias("level_trades")
    )
    window = Window.orderBy(F.desc("n_trades"))
    total_trades = F.sum("level_trades").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks = histogram.select(
        "n_trades",
        (F.sum("n_symbols").over(window) - F.col("n_symbols") + 1).alias(
            "liquidity_rank"
        ),
        (F.col("n_trades") / total_trades).alias("trade_share"),
        (F.sum("level_trades").over(window) / total_trades).alias("cumulative_share"),
    )
    return salted_lookup_join(stats, ranks, ["n_trades"]).select(
        *stats.columns, *ranks.columns[1:]
    )


def daily_top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's top gainers (``up``) and losers (``down``) relative to the symbol's previous daily close."""
    daily = closes(trades, DAY_MS).withColumn(
        "trade_date", F.col("moment").cast("date")
    )
    lagged = daily.withColumn(
        "prev_close",
        F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date")),
    )
    change = F.col("rel_change")
    returns = lagged.withColumn(
        "rel_change",
        F.when(
            (F.col("close") > 0) & (F.col("prev_close") > 0),
            F.try_divide("close", "prev_close") - 1,
        ),
    )
    movers = returns.filter(change != 0).withColumns(
        {"direction": F.when(change > 0, "up").otherwise("down"), "size": F.abs(change)}
    )
    rank = F.row_number().over(
        Window.partitionBy("trade_date", "direction").orderBy(F.desc("size"), "symbol")
    )
    top_movers = movers.withColumn("place", rank).filter(F.col("place") <= top_n)
    return top_movers.select(
        "trade_date",
        "direction",
        "place",
        "symbol",
        "close",
        "prev_close",
        "rel_change",
    )


def price_spikes(
    trades: DataFrame,
    tolerance: float = 0.03,
    min_close: float = 1.0,
    width_ms: int = FIVE_MINUTES_MS,
) -> DataFrame:
    """Find trades that deviate by more than ``tolerance`` from the close of their symbol's previous candle that day.

    The reference candle is returned as ``ref_moment, ref_close``. An interval can contain a spike only if its high or
    low exceeds the tolerance, so trades are joined against those few candidate intervals only.
    """

    def exceeds_tolerance(price_col: str) -> Column:
        return F.abs(F.col(price_col) - F.col("ref_close")) > tolerance * F.col(
            "ref_close"
        )

    valid_trades = filter_valid_trades(trades).select(*TRADE_KEY)
    day_window = Window.partitionBy("symbol", "day").orderBy("moment")
    states = build_candle_states(valid_trades, width_ms).withColumn(
        "day", F.col("moment").cast("date")
    )
    intervals = states.withColumns(
        {
            "ref_moment": F.lag("moment").over(day_window),
            "ref_close": F.lag("last_trade.price").over(day_window),
        }
    )
    candidates = intervals.filter(
        (F.col("ref_close") >= min_close)
        & (exceeds_tolerance("high") | exceeds_tolerance("low"))
    )
    lookup = SizedLookup(
        candidates.select("symbol", "moment", "ref_moment", "ref_close"),
        ["symbol", "moment"],
    )
    matched = lookup.join(bucket_trades(valid_trades, width_ms), repeats_matter=False)
    return (
        matched.filter(exceeds_tolerance("price"))
        .select(*TRADE_KEY, "ref_moment", "ref_close")
        .distinct()
    )


def log_returns(trades: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Return ``symbol, moment, log_return`` where both an interval and the one just before it have a positive close."""
    positive_closes = stage(closes(trades, width_ms).filter(F.col("close") > 0))
    next_moment = (F.col("moment") + millis_to_interval(width_ms)).alias("moment")
    prev_closes = positive_closes.select(
        "symbol", next_moment, F.col("close").alias("before")
    )
    log_return = F.log(F.col("close") / F.col("before")).alias("log_return")
    return positive_closes.join(prev_closes, ["symbol", "moment"]).select(
        "symbol", "moment", log_return
    )


def return_correlations(
    trades: DataFrame, against: str, min_hours: int = 5
) -> DataFrame:
    """Correlate each symbol's hourly returns with those of every other symbol (``future``) matching ``against``.

    This is a sparse product of the symbols-by-hours and hours-by-futures matrices that aggregates statistical moments
    instead of a sum. Each pair uses only its ``n_hours`` overlapping hours. The correlation is null if either series
    is constant.
    """
    returns = stage(log_returns(trades))
    left = returns.withColumnRenamed("log_return", "x")
    right = filter_symbols(returns, against).withColumnsRenamed(
        {"symbol": "future", "log_return": "y"}
    )
    terms = salted_product_join(left, right, ["moment"]).filter(
        F.col("symbol") != F.col("future")
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.when(
        has_variance,
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")),
    )
    pairs = terms.groupBy("symbol", "future").agg(
        F.count("*").alias("n_hours"), correlation.alias("correlation")
    )
    return pairs.filter(F.col("n_hours") >= min_hours)


def daily_price_quantiles(
    trades: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.002
) -> DataFrame:
    """Estimate the named quantiles of each symbol's daily prices with mergeable sketches. Duplicates are included."""
    estimates = F.percentile_approx(
        "price", list(quantiles.values()), int(1 / rank_error)
    )
    grouped = filter_valid_trades(trades).groupBy("symbol", trade_date())
    daily = grouped.agg(F.count("*").alias("n_rows"), estimates.alias("found"))
    return daily.withColumns(
        {name: F.col("found")[index] for index, name in enumerate(quantiles)}
    ).drop("found")


def distinct_deal_counts(trades: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Count rows and estimate distinct deals per symbol and date. Null keys mark subtotals and the grand total.

    Each row is added to one theta sketch, and all results are unions of those sketches; the default error is about
    1.1%. Unlike with Spark's HyperLogLog sketch, the estimate depends only on the set of deals, not on their order.
    """
    grouped = trades.filter(
        F.col("symbol").isNotNull() & F.col("ts").isNotNull()
    ).groupBy("symbol", trade_date())
    daily = grouped.agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("deal_id", sketch_bits).alias("deals"),
    )
    n_deals = F.theta_sketch_estimate(F.theta_union_agg("deals", sketch_bits))
    return daily.cube("symbol", "trade_date").agg(
        F.sum("n_rows").alias("n_rows"), n_deals.alias("n_deals")
    )
