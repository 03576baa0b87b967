"""Jobs that maintain stored candle tables: daily upserts, resumable backfills and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.functions.clock import MINUTE_MS
from wickgrid.operators.trades import TRADE_KEY
from wickgrid.plans.candle_tables import (
    CandleBackfill,
    DailyCandleTable,
    RestatedCandles,
)
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.sources.scratch import collect_at_most, new_scratch_path, stage
from wickgrid.sources.stored_table import MAX_PARTITIONS_PER_LOAD
from wickgrid.sources.tables import load_table

CANDLE_TABLE_UPSERT_SQL = f"""
SELECT symbol, {sql.interval_start(300_000)} AS moment, {sql.OHLC}, count(*) AS n_trades, max(first_load) AS last_load
FROM (SELECT symbol, ts, deal_id, price, min(received)::DATE AS first_load FROM trades
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) GROUP BY ALL)
GROUP BY ALL"""


def candle_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into a candle table, one batch per arrival date. Late-arriving trades update earlier candles."""
    load_date = F.col("received").cast("date").alias("load_date")
    staged_df = stage(
        inputs.trades(spark, sf_dir).select(*TRADE_KEY, load_date), "load_date"
    )
    table = DailyCandleTable(spark, new_scratch_path(spark, "candle-table"))
    for (date,) in sorted(
        collect_at_most(
            staged_df.select("load_date").distinct(), MAX_PARTITIONS_PER_LOAD, "loads"
        )
    ):
        table.load(date, staged_df.filter(F.col("load_date") == date))
    return table.read()


CANDLE_BACKFILL_RESTART_SQL = f"""
SELECT *, if(dense_rank() OVER (ORDER BY moment::DATE) <= count(DISTINCT moment::DATE) OVER () // 2, 1, 2) AS run_no
FROM {sql.candles(60_000, sql.IN_SESSION)}"""


def candle_backfill_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill one-minute candles for half of the dates, then resume with the remaining dates in a second run."""
    trades_df = inputs.load_session_trades(spark, sf_dir)
    path = new_scratch_path(spark, "backfill")
    interrupted_backfill = CandleBackfill(trades_df, path, MINUTE_MS)
    interrupted_backfill.run(
        run_no=1, max_dates=len(interrupted_backfill.remaining_dates()) // 2
    )
    resumed_backfill = CandleBackfill(trades_df, path, MINUTE_MS)
    resumed_backfill.run(run_no=2)
    return resumed_backfill.table.read()


RESTATE_CORRECTED_CANDLES_SQL = f"""
WITH fixes AS (
    FROM trade_fixes WHERE kind = 'cancel' OR (kind = 'amend' AND isfinite(new_price))
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY issued DESC, fix_id DESC) = 1),
corrected AS (
    SELECT symbol, ts, deal_id, if(kind = 'amend', new_price, price) AS price
    FROM {sql.TRADES} LEFT JOIN fixes USING (deal_id) WHERE kind IS DISTINCT FROM 'cancel')
SELECT symbol, moment, if(b.open IS NULL, 'deleted', 'updated') AS outcome, b.open, b.high, b.low, b.close
FROM {sql.candles(300_000)} a LEFT JOIN {sql.candles(300_000, source="corrected")} b USING (symbol, moment)
WHERE [a.open, a.high, a.low, a.close] IS DISTINCT FROM [b.open, b.high, b.low, b.close]"""


def restate_corrected_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply trade cancellations and amendments to stored candles and publish the updated and deleted candles."""
    trades_df = inputs.trades(spark, sf_dir)
    table = RestatedCandles(spark, new_scratch_path(spark, "restated"))
    table.create(trades_df)
    return table.restate(
        "all fixes", trades_df, load_table(spark, sf_dir, "trade_fixes")
    )
