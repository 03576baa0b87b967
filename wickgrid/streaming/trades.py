"""Streaming jobs that persist trades and trade corrections to trade-level tables."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid import tuning
from wickgrid.functions.clock import (
    DAY_MS,
    HOUR_MS,
    format_date_hour,
    millis_to_interval,
)
from wickgrid.operators.joins import salted_product_join, filter_by_batch_keys
from wickgrid.operators.trades import (
    TRADE_KEY,
    TRADE_SCHEMA,
    is_valid_trade,
    find_new_trades,
    filter_valid_trades,
)
from wickgrid.sources.scratch import stage, workspace
from wickgrid.sources.stored_table import StoredTable
from wickgrid.streaming.job import StreamingJob

_FIX_COLUMNS = ("fix_id", "deal_id", "kind", "issued")


def create_side_output_table(spark: SparkSession, path: str) -> StoredTable:
    """Create a side output table for trade feed rows that a job excludes, partitioned by arrival date."""
    return StoredTable(
        spark,
        path,
        f"{TRADE_SCHEMA}, received timestamp_ntz",
        F.col("received").cast("date"),
    )


def create_hourly_table(
    spark: SparkSession, path: str, schema: str, time_col: str = "ts"
) -> StoredTable:
    """Create a table partitioned by the date and hour of ``time_col``, so batches can prune unrelated partitions."""
    return StoredTable(
        spark, path, schema, format_date_hour(F.col(time_col)), wide_loads=True
    )


class DistinctTrades(StreamingJob):
    """Appends each trade once with its ``first_received`` timestamp, no matter how late duplicates arrive.

    Each batch is compared only with stored trades that share its hourly partitions and deal IDs. Invalid rows are
    written to ``unusable``.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = create_hourly_table(
            spark, f"{root}/trades", f"{TRADE_SCHEMA}, first_received timestamp_ntz"
        )
        self.unusable = create_side_output_table(spark, f"{root}/unusable")

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        self.unusable.append(
            load_id, batch_df.filter(~is_valid_trade()).select(*TRADE_KEY, "received")
        )
        existing_trades = filter_by_batch_keys(
            self.table.read(self.table.partitions_of(filter_valid_trades(batch_df))),
            batch_df,
            "deal_id",
        )
        self.table.append(
            load_id,
            find_new_trades(
                batch_df, existing_trades, F.min("received").alias("first_received")
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _shift_hour_partitions(partitions: Iterable[str], hour_offsets: range) -> set[str]:
    start_times = map(datetime.datetime.fromisoformat, partitions)
    return {
        (start + datetime.timedelta(hours=n)).isoformat(timespec="hours")
        for start in start_times
        for n in hour_offsets
    }


class FixMatcher(StreamingJob):
    """Joins each correction (fix) on ``deal_id`` to trades executed at most ``window_ms`` before it was issued.

    Either side may arrive arbitrarily late, which a watermarked stream-stream join does not support. Both sides are
    stored in hourly partitions. New rows on each side are joined only to rows on the other side with the same deal IDs,
    in the partitions that overlap the window. Most trades are never corrected, so trades are stored as received and
    deduplicated only when a correction references them.
    """

    def __init__(self, spark: SparkSession, root: str, window_ms: int = DAY_MS):
        super().__init__(spark, root)
        self._window_ms = window_ms
        fix_schema = "fix_id bigint, deal_id bigint, kind string, issued timestamp_ntz"
        self._fixes = create_hourly_table(spark, f"{root}/fixes", fix_schema, "issued")
        self._trades = create_hourly_table(spark, f"{root}/trades", TRADE_SCHEMA)
        match_schema = f"fix_id bigint, kind string, {TRADE_SCHEMA}"
        self._matches = StoredTable(
            spark, f"{root}/matches", match_schema, F.col("ts").cast("date")
        )

    @staticmethod
    def interleave(fixes: DataFrame, trades: DataFrame) -> DataFrame:
        """Union the correction and trade streams into this job's input, so that a single checkpoint covers both."""
        return fixes.select(*_FIX_COLUMNS).unionByName(
            trades.select(*TRADE_KEY), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        self._fixes.append(
            load_id,
            batch_df.filter(F.col("fix_id").isNotNull())
            .select(*_FIX_COLUMNS)
            .distinct(),
        )
        self._trades.append(load_id, filter_valid_trades(batch_df).select(*TRADE_KEY))
        window_hours = math.ceil(self._window_ms / HOUR_MS)
        new_fixes = self._fixes.read_load(load_id)
        new_trades = self._trades.read_load(load_id)
        candidate_trades = self._trades.read(
            _shift_hour_partitions(
                self._fixes.partitions(load_id), range(-window_hours, 1)
            )
        )
        candidate_fixes = self._fixes.read(
            _shift_hour_partitions(
                self._trades.partitions(load_id), range(window_hours + 1)
            )
        )
        with workspace():
            new_trades_with_fixes = stage(
                filter_by_batch_keys(new_trades, candidate_fixes, "deal_id").distinct()
            )
            fixes = new_fixes.unionByName(
                filter_by_batch_keys(candidate_fixes, new_trades_with_fixes, "deal_id")
            )
            trades = new_trades_with_fixes.unionByName(
                filter_by_batch_keys(candidate_trades, new_fixes, "deal_id")
            )
            self._matches.append(
                load_id, self._match(stage(fixes.distinct()), stage(trades.distinct()))
            )

    def _match(self, fixes: DataFrame, trades: DataFrame) -> DataFrame:
        in_window = F.col("issued").between(
            F.col("ts"), F.col("ts") + millis_to_interval(self._window_ms)
        )
        joined_df = salted_product_join(
            fixes, trades, ["deal_id"], tuning.LOOKUP_SLICE_ROWS.of(fixes)
        )
        return joined_df.filter(in_window).select("fix_id", "kind", *TRADE_KEY)

    def read(self) -> DataFrame:
        """Return ``fix_id, deal_id, kind`` with each matching trade, or with null trade columns if still unmatched."""
        fixes = self._fixes.read().drop("issued").distinct()
        matches = self._matches.read()
        unmatched_fixes = fixes.join(
            matches.select("fix_id").distinct(), "fix_id", "anti"
        )
        return unmatched_fixes.unionByName(matches.distinct(), allowMissingColumns=True)
