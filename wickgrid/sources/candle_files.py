"""Read and write headerless candle CSV files with the columns SYMBOL,MOMENT,OPEN,HIGH,LOW,CLOSE."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.errors import require_positive
from wickgrid.functions.clock import epoch_millis, format_moment
from wickgrid.functions.numbers import bucket_index
from wickgrid.functions.ohlc import PRICE_COLUMNS
from wickgrid.functions.text import escape_file_name
from wickgrid.operators.series import compute_split_points
from wickgrid.sources.ordered_files import write_named_files, write_sorted_files
from wickgrid.sources.scratch import stage
from wickgrid.sources.text_files import read_lines

# Prices are written with one decimal place. Java's formatter rounds half away from zero and preserves the sign.
PRICE_FORMAT = "%.1f"
CANDLE_FIELDS = ("symbol", "moment", *PRICE_COLUMNS)


def _fields() -> list[Column]:
    prices = [F.format_string(PRICE_FORMAT, name).alias(name) for name in PRICE_COLUMNS]
    return [F.col("symbol"), format_moment(F.col("moment")).alias("moment"), *prices]


def format_candles(candles: DataFrame) -> DataFrame:
    """Format candles as the six text fields of a candle file."""
    return candles.select(*_fields())


def write_candles(candles: DataFrame, path: str, num_files: int = 1) -> None:
    """Write at most ``num_files`` files, globally sorted by symbol and moment. Fails if ``path`` already exists."""
    write_sorted_files(
        candles, path, ["symbol", "moment"], F.concat_ws(",", *_fields()), num_files
    )


def write_candles_by_symbol(candles: DataFrame, path: str, num_files: int = 1) -> None:
    """Write at most ``num_files`` files per symbol, named ``SYMBOL-r-00000`` and so on, sorted by time across files.

    File numbers identify time ranges that are shared by all symbols and hold roughly equal numbers of candles. The
    files are distributed across all tasks, so a small ``num_files`` does not reduce parallelism.
    """
    require_positive(num_files=num_files)
    if num_files > 1:
        candles = stage(candles)
    moment_ms = epoch_millis(F.col("moment"))
    file_no = bucket_index(
        compute_split_points(candles, moment_ms, num_files), moment_ms
    )
    padded_file_no = F.lpad(file_no.cast("string"), max(len(str(num_files)), 5), "0")
    file_name = F.concat(
        escape_file_name(F.col("symbol")), F.lit("-r-"), padded_file_no
    )
    write_named_files(candles, path, file_name, "moment", F.concat_ws(",", *_fields()))


def read_candle_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read candle files as six text fields. Lines are split from the right, so a symbol may contain commas."""
    tail = F.substring_index("value", ",", 1 - len(CANDLE_FIELDS))
    symbol = F.col("value").substr(F.lit(1), F.length("value") - F.length(tail) - 1)
    tail_fields = [
        F.split(tail, ",")[index].alias(name)
        for index, name in enumerate(CANDLE_FIELDS[1:])
    ]
    return spark.read.text(path).select(symbol.alias("symbol"), *tail_fields)


def read_symbol_files(spark: SparkSession, path: str) -> DataFrame:
    """Read per-symbol files as ``symbol, position, line, file_name``, numbering lines across each symbol's files."""
    lines = read_lines(
        spark, [path], series=F.regexp_replace("path", r"-r-[0-9]+\z", "")
    )
    symbol = F.regexp_replace("line", r"(,[^,]*){5}\z", "")
    return lines.select(
        symbol.alias("symbol"), F.col("line_no").alias("position"), "line", "file_name"
    )
