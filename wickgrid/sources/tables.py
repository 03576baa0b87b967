"""Schemas and a loader for the Parquet tables read by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "trades": "deal_id bigint, symbol string, ts timestamp_ntz, price double, volume bigint, open_interest bigint,"
    " side string, segment string, received timestamp_ntz",
    "trade_lines": "file_name string, line_no bigint, line string",
    "trade_fixes": "fix_id bigint, deal_id bigint, kind string, new_price double, issued timestamp_ntz",
    "candle_archive": "symbol string, moment timestamp_ntz, open_price double, high_price double, low_price double,"
    " close_price double",
    "spell_candles": "symbol string, moment timestamp_ntz, open_price double, high_price double, low_price double,"
    " close_price double",
    "candle_jobs": "job_id bigint, width_ms bigint, securities string, date_from string, date_to string,"
    " time_from string, time_to string, num_files int",
    "holdings": "portfolio_id bigint, symbol string, quantity bigint",
    "matrix_lines": "folder string, file_name string, line_no bigint, line string",
    "matrix_cells": "matrix string, i bigint, j bigint, v double",
    "peer_links": "i bigint, j bigint, v double",
    "matrix_shapes": "matrix string, n_rows bigint, n_cols bigint",
    "cell_updates": "update_id bigint, matrix string, i bigint, j bigint, v double, issued timestamp_ntz",
    "product_jobs": "job_id bigint, left_folder string, right_folder string, tag_letters string, float_format string,"
    " n_groups int, num_files int",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``data_dir/name.parquet``, inferring the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
