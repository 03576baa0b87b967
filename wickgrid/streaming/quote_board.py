"""Maintain one row per instrument with the running candle for its latest day and the previous close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickgrid.functions import ohlc
from wickgrid.functions.clock import DAY_MS
from wickgrid.operators.candles import build_candle_states
from wickgrid.operators.trades import filter_valid_trades
from wickgrid.sources.scratch import stage
from wickgrid.sources.stored_table import StoredTable
from wickgrid.streaming.job import StreamingJob

_N_PARTITIONS = 8


def _update_board(board: DataFrame, new_days: DataFrame) -> DataFrame:
    """Merge daily candle states into the quote board, treating the previous close as a single-trade candle."""
    prev_close_df = board.select(
        "symbol", F.col("previous_trade").alias("last_trade")
    ).dropna()
    states_df = (
        board.drop("previous_trade")
        .unionByName(new_days)
        .unionByName(prev_close_df, allowMissingColumns=True)
    )
    daily_df = states_df.groupBy(
        "symbol", F.col("last_trade.ts").cast("date").alias("day")
    ).agg(*ohlc.merge_state_aggs())
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("day"))
    day_rank = F.row_number().over(latest_first)
    previous_trade = F.lead("last_trade").over(latest_first)
    ranked_df = daily_df.withColumns(
        {"age": day_rank, "previous_trade": previous_trade}
    )
    return ranked_df.filter(F.col("age") == 1).select(*board.columns)


class QuoteBoard(StreamingJob):
    """Maintains quotes by event time: a late trade may update the previous close but never replaces a newer trade."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"symbol string, {ohlc.STATE_SCHEMA}, previous_trade {ohlc.TRADE_POINT_TYPE}"
        self.table = StoredTable(
            spark,
            f"{root}/board",
            schema,
            F.pmod(F.xxhash64("symbol"), F.lit(_N_PARTITIONS)),
        )

    def process(self, batch_df: DataFrame, load: str) -> None:
        self.table.merge(
            load,
            stage(
                build_candle_states(filter_valid_trades(batch_df), DAY_MS).drop(
                    "moment"
                )
            ),
            _update_board,
        )

    def read(self) -> DataFrame:
        last_ts = F.col("last_trade.ts")
        return self.table.read().select(
            "symbol",
            last_ts.cast("date").alias("trade_date"),
            last_ts.alias("last_ts"),
            *ohlc.prices(),
            F.col("previous_trade.price").alias("prev_close"),
        )
