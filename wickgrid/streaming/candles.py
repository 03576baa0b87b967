"""Streaming jobs that maintain candle tables from parsed trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.functions import ohlc
from wickgrid.functions.clock import (
    FIVE_MINUTES_MS,
    MINUTE_MS,
    epoch_millis,
    millis_to_interval,
)
from wickgrid.operators.activity_candles import (
    build_burst_fragments,
    finalize_bursts,
    merge_daily_fragments,
)
from wickgrid.operators.candles import (
    CandleSettings,
    bucket_trades,
    build_candle_states,
    finalize_candles,
    merge_states,
    build_sliding_states,
)
from wickgrid.operators.trades import TRADE_KEY, filter_valid_trades
from wickgrid.plans.candle_tables import date_partitioned_table
from wickgrid.sources.scratch import stage
from wickgrid.sources.stored_table import FoldingTable
from wickgrid.streaming.job import StreamingJob
from wickgrid.streaming.trades import create_side_output_table


def _create_state_table(spark: SparkSession, root: str) -> FoldingTable:
    schema = f"symbol string, moment timestamp_ntz, {ohlc.STATE_SCHEMA}"
    return FoldingTable(
        spark, f"{root}/candles", schema, F.col("moment").cast("date"), merge_states
    )


class LiveCandles(StreamingJob):
    """Maintains candles that are updated as trades arrive, with no limit on lateness."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: CandleSettings = CandleSettings(),
    ):
        super().__init__(spark, root)
        self._settings = settings
        self.table = _create_state_table(spark, root)

    def process(self, batch_df: DataFrame, load: str) -> None:
        trades_df = filter_valid_trades(batch_df).filter(self._settings.keeps())
        self.table.upsert(load, build_candle_states(trades_df, self._settings.width_ms))

    def read(self) -> DataFrame:
        return finalize_candles(self.table.read())


class SlidingCandles(StreamingJob):
    """Maintains sliding-window candles of ``width_ms`` that start every ``step_ms`` and may cross midnight."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        width_ms: int = 3 * FIVE_MINUTES_MS,
        step_ms: int = FIVE_MINUTES_MS,
    ):
        super().__init__(spark, root)
        self._width_ms, self._step_ms = width_ms, step_ms
        self.table = _create_state_table(spark, root)

    def process(self, batch_df: DataFrame, load: str) -> None:
        self.table.upsert(
            load,
            build_sliding_states(
                filter_valid_trades(batch_df), self._width_ms, self._step_ms
            ),
        )

    def read(self) -> DataFrame:
        return finalize_candles(self.table.read())


class BurstCandles(StreamingJob):
    """Maintains one candle per burst, a session window ended by a gap over ``gap_ms``. Late trades may merge bursts."""

    def __init__(self, spark: SparkSession, root: str, gap_ms: int = MINUTE_MS):
        super().__init__(spark, root)
        self._quiet_ms = gap_ms
        schema = f"symbol string, {ohlc.STATE_SCHEMA}"
        day = F.col("first_trade.ts").cast("date")
        self.table = FoldingTable(spark, f"{root}/bursts", schema, day, self._fuse)

    def _fuse(self, fragments_df: DataFrame) -> DataFrame:
        return merge_daily_fragments(fragments_df, self._quiet_ms)

    def process(self, batch_df: DataFrame, load: str) -> None:
        self.table.upsert(
            load,
            self._fuse(
                build_burst_fragments(filter_valid_trades(batch_df), self._quiet_ms)
            ),
        )

    def read(self) -> DataFrame:
        return finalize_bursts(self.table.read(), self._quiet_ms)


class FinalCandles(StreamingJob):
    """Publishes each candle once, ``grace_ms`` after it ends, and never updates it. Late rows go to a side output.

    The stream must be ordered by ``received``. Lateness depends only on a row's own event and arrival times. A
    watermark would depend on earlier batches, so the published prices would vary with micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        width_ms: int = MINUTE_MS,
        grace_ms: int = 10 * MINUTE_MS,
    ):
        super().__init__(spark, root)
        self._width_ms = width_ms
        self._grace_ms = grace_ms
        self.table = date_partitioned_table(
            spark, f"{root}/published", ohlc.PRICES_SCHEMA
        )
        self.late = create_side_output_table(spark, f"{root}/late")
        self._open = date_partitioned_table(spark, f"{root}/open", ohlc.STATE_SCHEMA)

    def _deadline(self) -> Column:
        return F.col("moment") + millis_to_interval(self._width_ms + self._grace_ms)

    def process(self, batch_df: DataFrame, load: str) -> None:
        trades_df = bucket_trades(filter_valid_trades(batch_df), self._width_ms)
        is_on_time = F.col("received") < self._deadline()
        self.late.append(
            load, trades_df.filter(~is_on_time).select(*TRADE_KEY, "received")
        )

        (max_received_ms,) = batch_df.agg(epoch_millis(F.max("received"))).first()
        new_states_df = (
            trades_df.filter(is_on_time)
            .groupBy("symbol", "moment")
            .agg(*ohlc.candle_state_aggs())
        )
        is_due = (
            F.lit(False)
            if max_received_ms is None
            else epoch_millis(self._deadline()) <= max_received_ms
        )
        self._publish(
            load,
            stage(merge_states(self._open.read().unionByName(new_states_df))),
            is_due,
        )

    def finish(self) -> None:
        """Publish all remaining open candles. Call only after the input has permanently ended."""
        if self._open.partitions():
            self._publish(
                f"end after {self._open.loads()[-1]}", self._open.read(), F.lit(True)
            )

    def _publish(self, load: str, states_df: DataFrame, is_due: Column) -> None:
        # Update the open candles last, so that a retry after a crash starts from the same state.
        self.table.append(load, finalize_candles(states_df.filter(is_due)))
        self._open.replace(load, self._open.partitions(), states_df.filter(~is_due))

    def read(self) -> DataFrame:
        return self.table.read()
