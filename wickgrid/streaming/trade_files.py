"""Jobs that watch a directory of trade CSV files and ingest each file once. Files must be created atomically."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.operators.candles import CandleSettings
from wickgrid.operators.trades import TRADE_KEY, TRADE_SCHEMA, trade_date
from wickgrid.sources.quarantine import quarantine_or_fail
from wickgrid.sources.stored_table import StoredTable
from wickgrid.sources.text_files import add_line_numbers, scan_lines
from wickgrid.sources.trade_files import header_layout, parse_trades_with_rejects
from wickgrid.streaming.candles import LiveCandles
from wickgrid.streaming.job import StreamingJob
from wickgrid.streaming.trades import create_hourly_table


def watch_trade_files(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the lines of all files under a directory, including those Spark would skip for being a week behind."""
    return scan_lines(
        spark.readStream.option("maxFileAge", "36500d").text(
            directory, recursiveFileLookup=True
        )
    )


class TradeFileJob(StreamingJob):
    """Base class for jobs that consume :func:`watch_trade_files`, resolving columns from each file's header.

    Invalid lines are written to the ``quarantine`` table; a ``strict`` job fails on them instead.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        super().__init__(spark, root)
        self._strict = strict
        schema = "file_name string, line_no bigint, reason string, line string"
        self.quarantine = StoredTable(spark, f"{root}/quarantine", schema, F.lit(0))

    @abstractmethod
    def process_trades(self, trades_df: DataFrame, load: str) -> None:
        """Process the valid trades parsed from one batch of files."""

    def process(self, batch_df: DataFrame, load: str) -> None:
        trades_df, rejected_df = parse_trades_with_rejects(
            add_line_numbers(batch_df, header=header_layout)
        )
        if self._strict:
            quarantine_or_fail(rejected_df, None)
        else:
            self.quarantine.append(load, rejected_df)
        self.process_trades(trades_df, load)


class FileCandles(TradeFileJob):
    """Maintains candles over all ingested files."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: CandleSettings = CandleSettings(),
        strict: bool = False,
    ):
        super().__init__(spark, root, strict)
        self._candles = LiveCandles(spark, root, settings)

    def process_trades(self, trades_df: DataFrame, load: str) -> None:
        self._candles.process(trades_df, load)

    def read(self) -> DataFrame:
        return self._candles.read()


class TradeIngest(TradeFileJob):
    """Stores deduplicated trades, partitioned by ``trade_date`` and hour; ``n_lines`` counts each one's input lines."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        super().__init__(spark, root, strict)
        schema = f"{TRADE_SCHEMA}, trade_date date, n_lines bigint"
        self.table = create_hourly_table(spark, f"{root}/trades", schema)

    def process_trades(self, trades_df: DataFrame, load: str) -> None:
        def merge_line_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(new_df)
                .groupBy(*TRADE_KEY, "trade_date")
                .agg(F.sum("n_lines").alias("n_lines"))
            )

        self.table.merge(
            load,
            trades_df.select(*TRADE_KEY, trade_date(), F.lit(1).alias("n_lines")),
            merge_line_counts,
        )

    def read(self) -> DataFrame:
        return self.table.read()
