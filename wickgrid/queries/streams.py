"""Queries that replay historical data through the streaming jobs. Each stream is restarted between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.operators.trades import TRADE_KEY
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.sources.scratch import new_scratch_path
from wickgrid.sources.tables import load_table
from wickgrid.streaming.candles import (
    BurstCandles,
    FinalCandles,
    LiveCandles,
    SlidingCandles,
)
from wickgrid.streaming.job import StreamingJob
from wickgrid.streaming.product import LiveProduct
from wickgrid.streaming.quote_board import QuoteBoard
from wickgrid.streaming.replay import (
    N_BATCHES,
    TableFeed,
    deliver_archived_files,
    replay,
)
from wickgrid.streaming.trade_files import FileCandles, watch_trade_files
from wickgrid.streaming.trades import DistinctTrades, FixMatcher


def _build_trade_feed(spark: SparkSession, sf_dir: str) -> TableFeed:
    return TableFeed.in_order_of(
        inputs.trades(spark, sf_dir).select(*TRADE_KEY, "received"), "received"
    )


def _replay_trades_and_read(job: StreamingJob, sf_dir: str) -> DataFrame:
    replay(job, [_build_trade_feed(job.spark, sf_dir)])
    return job.read()


STREAM_CANDLES_SQL = f"FROM {sql.candles(300_000, sql.IN_SESSION)}"


def stream_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a live table of trading-session candles, updating them when late trades arrive."""
    return _replay_trades_and_read(
        LiveCandles(
            spark, new_scratch_path(spark, "live-candles"), inputs.ALL_DATES_SETTINGS
        ),
        sf_dir,
    )


STREAM_CANDLES_FROM_FILES_SQL = "FROM " + sql.candles(
    300_000, f"{sql.IN_SESSION} AND {sql.IN_DEFAULT_DATES}", sql.FILE_TRADES
)


def stream_candles_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Watch a folder for new trade files, each with its own column order, and update candles incrementally."""
    input_dir = new_scratch_path(spark, "watched")
    job = FileCandles(spark, new_scratch_path(spark, "file-candles"))
    for _ in deliver_archived_files(
        load_table(spark, sf_dir, "trade_lines"), input_dir
    ):
        job.catch_up(watch_trade_files(spark, input_dir))
    return job.read()


_ON_TIME_SQL = "symbol IS NOT NULL AND isfinite(price) AND received < date_trunc('minute', ts) + INTERVAL 11 MINUTE"
STREAM_FINAL_CANDLES_SQL = f"FROM {sql.candles(60_000, _ON_TIME_SQL, 'trades')}"


def stream_final_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each one-minute candle once, after a ten-minute grace period, and quarantine trades that arrive later."""
    job = FinalCandles(spark, new_scratch_path(spark, "final-candles"))
    replay(job, [_build_trade_feed(spark, sf_dir)])
    job.finish()
    return job.read()


STREAM_DEDUP_TRADES_SQL = """
SELECT symbol, ts, deal_id, price, min(received) AS first_received FROM trades
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) GROUP BY ALL"""


def stream_dedup_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate a feed containing duplicate and redelivered trades into a table with one row per trade."""
    return _replay_trades_and_read(
        DistinctTrades(spark, new_scratch_path(spark, "distinct-trades")), sf_dir
    )


STREAM_QUOTE_BOARD_SQL = f"""
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
FROM (SELECT symbol, ts::DATE AS trade_date, max(ts) AS last_ts, {sql.OHLC} FROM {sql.TRADES} GROUP BY ALL)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"""


def stream_quote_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain one row per instrument with its latest day's running candle and the previous close."""
    return _replay_trades_and_read(
        QuoteBoard(spark, new_scratch_path(spark, "quote-board")), sf_dir
    )


STREAM_SLIDING_CANDLES_SQL = f"""
SELECT symbol, {sql.interval_start(300_000)} - to_minutes(back) AS moment, {sql.OHLC}
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {sql.TRADES}) GROUP BY ALL"""


def stream_sliding_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain candles over fifteen-minute sliding windows with a five-minute slide interval."""
    return _replay_trades_and_read(
        SlidingCandles(spark, new_scratch_path(spark, "sliding-candles")), sf_dir
    )


STREAM_BURST_CANDLES_SQL = f"""
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, {sql.OHLC}
FROM (SELECT *, sum(if(pause > 60000000, 1, 0)) OVER (PARTITION BY symbol ORDER BY ts) AS burst
    FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY symbol ORDER BY ts) AS pause FROM {sql.TRADES}))
GROUP BY symbol, burst"""


def stream_burst_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one candle per burst (a session window with a one-minute gap). A late trade can merge two bursts."""
    return _replay_trades_and_read(
        BurstCandles(spark, new_scratch_path(spark, "burst-candles")), sf_dir
    )


STREAM_MATCH_FIXES_SQL = f"""
SELECT fix_id, f.deal_id, kind, symbol, ts, price
FROM (SELECT DISTINCT fix_id, deal_id, kind, issued FROM trade_fixes) f
LEFT JOIN {sql.TRADES} t ON f.deal_id = t.deal_id AND issued BETWEEN ts AND ts + INTERVAL 24 HOUR"""


def stream_match_fixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join the correction stream to the trade stream, keeping corrections that match no recent trade."""
    fix_feed = TableFeed.in_order_of(load_table(spark, sf_dir, "trade_fixes"), "issued")
    trade_feed = _build_trade_feed(spark, sf_dir)
    job = FixMatcher(spark, new_scratch_path(spark, "fix-matches"))
    replay(
        job, [fix_feed, trade_feed], job.interleave(fix_feed.stream, trade_feed.stream)
    )
    return job.read()


STREAM_MATRIX_PRODUCT_SQL = (
    f"FROM {sql.product(sql.matrix('sparse_b'), sql.matrix('sparse_c'))}"
)


def stream_matrix_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update a matrix product incrementally as the cells of its left operand arrive in arbitrary order."""
    job = LiveProduct(
        spark,
        new_scratch_path(spark, "live-product"),
        inputs.cells(spark, sf_dir, "sparse_c"),
    )
    batch_no = F.pmod(F.xxhash64("i", "j", "v"), F.lit(N_BATCHES))
    replay(job, [TableFeed(inputs.cells(spark, sf_dir, "sparse_b"), batch_no)])
    return job.read()
