"""Date-partitioned candle tables: incremental daily loads, resumable backfills and restatements after corrections."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.functions import ohlc
from wickgrid.functions.clock import FIVE_MINUTES_MS
from wickgrid.operators.candles import build_candle_states, finalize_candles
from wickgrid.operators.changes import get_latest_fixes
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.trades import (
    TRADE_KEY,
    TRADE_SCHEMA,
    trade_date,
    find_new_trades,
    filter_valid_trades,
)
from wickgrid.sources.stored_table import StoredTable

_KEY = ["symbol", "moment"]
_KEY_SCHEMA = "symbol string, moment timestamp_ntz"


def date_partitioned_table(
    spark: SparkSession, path: str, value_schema: str, wide_loads: bool = False
) -> StoredTable:
    """Return a table of ``symbol, moment`` and the given value columns, partitioned by the date of ``moment``."""
    return StoredTable(
        spark,
        path,
        f"{_KEY_SCHEMA}, {value_schema}",
        F.col("moment").cast("date"),
        wide_loads,
    )


class DailyCandleTable:
    """Candles with trade counts, updated incrementally by daily loads that may contain late and duplicate trades.

    Merging prices is idempotent, but counts require deduplication against earlier loads. Each load therefore appends
    its new trades to a ledger, then merges only those. Rerunning the load recovers from a crash between the two steps.
    """

    def __init__(self, spark: SparkSession, root: str, width_ms: int = FIVE_MINUTES_MS):
        self._width_ms = width_ms
        self._ledger = StoredTable(spark, f"{root}/trades", TRADE_SCHEMA, trade_date())
        self.table = date_partitioned_table(
            spark,
            f"{root}/candles",
            f"{ohlc.STATE_SCHEMA}, n_trades bigint, last_load date",
        )

    def load(self, load_date: datetime.date, trades: DataFrame) -> None:
        """Merge one daily batch, rewriting only the date partitions with new trades. Repeating a load is a no-op."""
        load_id = load_date.isoformat()
        if load_id not in self._ledger.loads():
            existing_trades = self._ledger.read(
                self._ledger.partitions_of(filter_valid_trades(trades))
            )
            self._ledger.append(load_id, find_new_trades(trades, existing_trades))

        partitions = self._ledger.partitions(load_id)
        states = build_candle_states(
            self._ledger.read_load(load_id),
            self._width_ms,
            F.count("*").alias("n_trades"),
        )
        combined = self.table.read(partitions).unionByName(
            states.withColumn("last_load", F.lit(load_date))
        )
        extra_aggs = [
            F.sum("n_trades").alias("n_trades"),
            F.max("last_load").alias("last_load"),
        ]
        self.table.replace(
            load_id,
            partitions,
            combined.groupBy(*_KEY).agg(*ohlc.merge_state_aggs(), *extra_aggs),
        )

    def read(self) -> DataFrame:
        """Return the candles with ``n_trades`` and ``last_load``, the date of the latest load that added a trade."""
        return finalize_candles(self.table.read(), "n_trades", "last_load")


class CandleBackfill:
    """A resumable backfill that builds candles for past dates in order, committing after each step.

    A date is complete once the table has a commit record for it. Uncommitted output is never read, so the next run
    replaces it simply by writing the date again.
    """

    def __init__(self, trades: DataFrame, path: str, width_ms: int):
        self._trades = filter_valid_trades(trades)
        self._width_ms = width_ms
        self.table = date_partitioned_table(
            trades.sparkSession, path, f"{ohlc.PRICES_SCHEMA}, run_no int"
        )
        self._dates = self.table.partitions_of(
            self._trades.select(F.col("ts").alias("moment"))
        )

    def remaining_dates(self) -> list[str]:
        """Return the trade dates that have not been backfilled yet, earliest first."""
        return sorted(set(self._dates) - set(self.table.partitions()))

    def run(
        self, run_no: int, max_dates: int | None = None, dates_per_step: int = 4
    ) -> None:
        """Backfill the earliest ``max_dates`` remaining dates, or all. Each step is one scan, pruned to its dates."""
        dates = self.remaining_dates()[:max_dates]
        for start in range(0, len(dates), dates_per_step):
            self._complete(dates[start : start + dates_per_step], run_no)

    def _complete(self, dates: Sequence[str], run_no: int) -> None:
        first_day, last_day = (
            F.lit(date).cast("timestamp_ntz") for date in (dates[0], dates[-1])
        )
        in_range = (F.col("ts") >= first_day) & (
            F.col("ts") < last_day + F.expr("INTERVAL 1 DAY")
        )
        candles = finalize_candles(
            build_candle_states(self._trades.filter(in_range), self._width_ms)
        )
        batch = candles.filter(
            F.col("moment")
            .cast("date")
            .isin([datetime.date.fromisoformat(date) for date in dates])
        )
        self.table.append(
            f"{dates[0]} to {dates[-1]}", batch.withColumn("run_no", F.lit(run_no))
        )


class RestatedCandles:
    """A candle table restated for cancelled and amended trades, with a change log of the affected candles."""

    def __init__(self, spark: SparkSession, root: str, width_ms: int = FIVE_MINUTES_MS):
        self._width_ms = width_ms
        self.table = date_partitioned_table(
            spark, f"{root}/candles", ohlc.PRICES_SCHEMA, wide_loads=True
        )
        self._log = date_partitioned_table(
            spark,
            f"{root}/restatements",
            f"outcome string, {ohlc.PRICES_SCHEMA}",
            wide_loads=True,
        )

    def create(self, trades: DataFrame) -> None:
        """Write the initial candles from the uncorrected trades."""
        self.table.append(
            "uncorrected",
            finalize_candles(
                build_candle_states(filter_valid_trades(trades), self._width_ms)
            ),
        )

    def restate(self, load_id: str, trades: DataFrame, fixes: DataFrame) -> DataFrame:
        """Apply the full correction log and return the changed candles, with an ``outcome`` of updated or deleted.

        Affected candles are rebuilt from their trades and diffed against the table, so a second run finds no changes.
        """
        if load_id not in self._log.loads():
            self._log.append(load_id, self._differences(trades, fixes))
        changes = self._log.read_load(load_id)
        partitions = self._log.partitions(load_id)
        updated = changes.filter(F.col("outcome") == "updated").drop("outcome")
        self.table.replace(
            load_id,
            partitions,
            self.table.read(partitions)
            .join(changes, _KEY, "anti")
            .unionByName(updated),
        )
        return changes

    def _differences(self, trades: DataFrame, fixes: DataFrame) -> DataFrame:
        lookup = SizedLookup(get_latest_fixes(fixes), ["deal_id"])
        joined = lookup.join(
            filter_valid_trades(trades).select(*TRADE_KEY), "left", repeats_matter=False
        )
        has_fix = F.col("fix_id").isNotNull()
        corrected = joined.withColumn(
            "price", F.when(has_fix, F.col("new_price")).otherwise(F.col("price"))
        )
        states = build_candle_states(
            corrected, self._width_ms, F.max(has_fix).alias("is_touched")
        ).filter("is_touched")
        prices = F.struct(*ohlc.PRICE_COLUMNS)
        compared = finalize_candles(states).join(
            self.table.read().select(*_KEY, prices.alias("stored")), _KEY, "left"
        )
        changed = compared.filter(
            ~F.when(F.col("open").isNotNull(), prices).eqNullSafe(F.col("stored"))
        )
        outcome = F.when(F.col("open").isNull(), "deleted").otherwise("updated")
        return changed.select(*_KEY, outcome.alias("outcome"), *ohlc.PRICE_COLUMNS)
