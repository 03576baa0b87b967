"""Jobs that export candles as CSV files. Each returns the data it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.operators import candles
from wickgrid.operators.candles import CandleSettings
from wickgrid.operators.series import series_from_sorted, with_position
from wickgrid.plans.candle_job import run_candle_job, run_candle_jobs
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.session import get_shuffle_partitions
from wickgrid.sources import candle_files
from wickgrid.sources.scratch import new_scratch_path
from wickgrid.sources.tables import load_table
from wickgrid.sources.text_files import read_in_file_order

_LINE_SQL = "concat_ws(',', symbol, moment, open, high, low, close)"
_BY_SYMBOL_SQL = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY moment) AS position, {_LINE_SQL} AS line"""

CANDLES_FROM_CSV_FILES_SQL = "FROM " + sql.format_candle_fields(
    sql.candles(
        300_000, f"{sql.IN_SESSION} AND {sql.IN_DEFAULT_DATES}", sql.FILE_TRADES
    )
)


def candles_from_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the candle job end to end with default settings, reading trade files and writing candle files."""
    output_path = new_scratch_path(spark, "candles")
    run_candle_job(spark, inputs.prepare_trade_folder(spark, sf_dir), output_path)
    return candle_files.read_candle_fields(spark, output_path)


DAY_SESSION_LINES_BY_SYMBOL_SQL = f"{_BY_SYMBOL_SQL} FROM " + sql.format_candle_fields(
    sql.candles(
        300_000,
        f"hour(ts) >= 10 AND hour(ts) < 18 AND {sql.IN_DEFAULT_DATES}",
        sql.FILE_TRADES,
    )
)


def candle_files_by_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the candle job for the day session, writing up to two numbered files per symbol."""
    output_path = new_scratch_path(spark, "candles")
    settings = CandleSettings(time_to="1800")
    run_candle_job(
        spark,
        inputs.prepare_trade_folder(spark, sf_dir),
        output_path,
        settings,
        num_files=2,
        by_symbol=True,
    )
    return candle_files.read_symbol_files(spark, output_path)


CANDLES_ONE_SYMBOL_ONE_DAY_SQL = "FROM " + sql.format_candle_fields(
    sql.candles(
        300_000, f"symbol = 'QVXH0' AND ts::DATE = '2019-12-24' AND {sql.IN_SESSION}"
    )
)


def candles_one_symbol_one_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export one day of the most liquid instrument's candles to ten sorted files."""
    settings = CandleSettings(
        securities="QVXH0", date_from="20191224", date_to="20191225"
    )
    output_path = new_scratch_path(spark, "candles")
    candle_files.write_candles(
        candles.build_candles(inputs.trades(spark, sf_dir), settings),
        output_path,
        num_files=10,
    )
    return candle_files.read_candle_fields(spark, output_path)


CANDLES_FOR_EACH_SETTING_SQL = f"""
WITH jobs AS MATERIALIZED (
    FROM (
        SELECT job_id, coalesce(width_ms, 300000) AS width,
            regexp_replace(regexp_replace(coalesce(securities, '.*'), '^"', ''), '"$', '') AS pattern,
            coalesce(date_from, '19000101') AS date_from, coalesce(date_to, '20200101') AS date_to,
            coalesce(time_from, '1000') AS time_from, coalesce(time_to, '2300') AS time_to
        FROM candle_jobs)
    WHERE width >= 1 AND regexp_full_match(concat_ws(' ', date_from, date_to, time_from, time_to),
        '[0-9]{{8}} [0-9]{{8}} [0-9]{{4}} [0-9]{{4}}')),
chosen AS MATERIALIZED (
    FROM jobs JOIN (SELECT DISTINCT symbol FROM trades) ON try(regexp_full_match(symbol, pattern)))
SELECT job_id, symbol, {sql.interval_start("width")} AS moment, {sql.OHLC}
FROM chosen JOIN {sql.TRADES} USING (symbol)
WHERE strftime(ts, '%Y%m%d') >= date_from AND strftime(ts, '%Y%m%d') < date_to
    AND strftime(ts, '%H%M') >= time_from AND strftime(ts, '%H%M') < time_to
GROUP BY ALL"""


def candles_for_each_setting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one candle job per row of the settings table, each into its own folder, and record invalid settings."""
    jobs_df = load_table(spark, sf_dir, "candle_jobs")
    return run_candle_jobs(
        inputs.trades(spark, sf_dir), jobs_df, new_scratch_path(spark, "candle-jobs")
    )


EXPORT_SORTED_CANDLES_SQL = f"""
SELECT row_number() OVER (ORDER BY symbol, moment) AS position, {_LINE_SQL} AS line
FROM {sql.format_candle_fields(sql.ARCHIVED_CANDLES)}"""


def export_sorted_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the candle archive to ten globally sorted files."""
    output_path = new_scratch_path(spark, "candles")
    candle_files.write_candles(
        inputs.load_archived_candles(spark, sf_dir), output_path, num_files=10
    )
    return read_in_file_order(spark, output_path)


SORT_CANDLES_SQL = f"SELECT row_number() OVER (ORDER BY symbol, moment) AS position, * FROM {sql.ARCHIVED_CANDLES}"


def sort_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the archived candles with a global row number, ordered by ``symbol`` and ``moment``."""
    sorted_df = candles.sort_candles(
        inputs.load_archived_candles(spark, sf_dir), get_shuffle_partitions(spark)
    )
    return with_position(*series_from_sorted(sorted_df)).select(
        (F.col("position") + 1).alias("position"), *sorted_df.columns
    )


FORMAT_CANDLES_SQL = f"FROM {sql.format_candle_fields(sql.ARCHIVED_CANDLES)}"


def format_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the archived candles as string fields for CSV export."""
    return candle_files.format_candles(inputs.load_archived_candles(spark, sf_dir))


WRITE_CANDLES_SQL = (
    f"FROM {sql.format_candle_fields(sql.candles(300_000, sql.IN_SESSION))}"
)


def write_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export session candles for the full typed trade feed, with one file per shuffle partition."""
    output_path = new_scratch_path(spark, "candles")
    candles_df = candles.build_candles(
        inputs.trades(spark, sf_dir), inputs.ALL_DATES_SETTINGS
    )
    candle_files.write_candles(candles_df, output_path, get_shuffle_partitions(spark))
    return candle_files.read_candle_fields(spark, output_path)


WRITE_CANDLES_BY_SYMBOL_SQL = (
    f"{_BY_SYMBOL_SQL} FROM {sql.format_candle_fields(sql.ARCHIVED_CANDLES)}"
)


def write_candles_by_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the candle archive with up to two files per symbol."""
    output_path = new_scratch_path(spark, "candles")
    candle_files.write_candles_by_symbol(
        inputs.load_archived_candles(spark, sf_dir), output_path, num_files=2
    )
    return candle_files.read_symbol_files(spark, output_path).drop("file_name")
