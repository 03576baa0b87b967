"""Queries that read, validate and ingest trade CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickgrid.operators import audits
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.sources import trade_files
from wickgrid.sources.scratch import new_scratch_path, store
from wickgrid.sources.tables import load_table
from wickgrid.streaming.trade_files import TradeIngest, watch_trade_files

READ_TRADES_SQL = f"FROM {sql.FILE_TRADES}"


def read_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the valid lines in a folder of trade files into typed trades, regardless of each file's column order."""
    return trade_files.read_trades(
        spark,
        inputs.prepare_trade_folder(spark, sf_dir),
        new_scratch_path(spark, "quarantine"),
    )


INGEST_TRADE_FILES_SQL = f"SELECT *, ts::DATE AS trade_date, count(*) AS n_lines FROM {sql.FILE_TRADES} GROUP BY ALL"


def ingest_trade_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest trade files into a typed, deduplicated table. Ingestion is idempotent, so the second run is a no-op."""
    input_dir = inputs.prepare_trade_folder(spark, sf_dir)
    table_root = new_scratch_path(spark, "trade-table")
    for _ in range(2):
        TradeIngest(spark, table_root).catch_up(watch_trade_files(spark, input_dir))
    return TradeIngest(spark, table_root).read()


def _load_parsed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trade_files.parse_trade_lines(
        trade_files.attach_headers(load_table(spark, sf_dir, "trade_lines"))
    )


QUARANTINE_TRADE_LINES_SQL = f"""
SELECT file_name, line_no, verdict AS reason, line FROM {sql.PARSED_TRADE_LINES}
WHERE verdict NOT IN ('good', 'header', 'blank')"""


def quarantine_trade_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid trade lines with their location and rejection reason so that they can be repaired."""
    rejected = _load_parsed_lines(spark, sf_dir).filter("reason IS NOT NULL")
    return store(
        rejected.select("file_name", "line_no", "reason", "line"),
        new_scratch_path(spark, "quarantine"),
    )


AUDIT_TRADE_FILES_SQL = f"""
SELECT file_name, header_ok, count(*) - 1 AS n_lines, count(good_ts) AS n_good, min(good_ts) AS first_ts,
    max(good_ts) AS last_ts, count(*) FILTER (good_ts < previous) AS n_backward
FROM (SELECT *, lag(good_ts IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no) AS previous
    FROM (SELECT *, if(verdict = 'good', ts, NULL) AS good_ts FROM {sql.PARSED_TRADE_LINES}))
GROUP BY ALL"""


def audit_trade_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report header validity, valid line count, time range and out-of-order timestamps for each trade file."""
    return audits.audit_trade_files(_load_parsed_lines(spark, sf_dir))
