"""Read trade CSV files, which are comma-separated and unquoted, and whose column order varies by file.

``spark.read.csv`` applies one file's header to the whole directory and silently misaligns the rest, so the files are
read as text and each line is parsed using the column positions from its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.functions.clock import parse_moment
from wickgrid.functions.text import is_blank
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.trades import TRADE_KEY
from wickgrid.sources.quarantine import quarantine_or_fail, split_valid_and_rejected
from wickgrid.sources.text_files import read_lines

# Accepted header names for each trade column.
HEADER_ALIASES = {
    "symbol": ("#SYMBOL", "SYMBOL"),
    "ts": ("MOMENT",),
    "price": ("PRICE_DEAL",),
    "deal_id": ("ID_DEAL",),
}
_PRICE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DEAL_ID_PATTERN = r"\A[0-9]{1,18}\z"


def header_layout(line: Column) -> Column:
    """Parse a header into its field count and trade column positions; null unless each column appears exactly once."""
    field_names = F.split(line, ",")
    is_valid, positions = F.lit(True), []
    for column, aliases in HEADER_ALIASES.items():
        is_valid &= (
            F.regexp_count(line, F.lit(f"(?<![^,])(?:{'|'.join(aliases)})(?![^,])"))
            == 1
        )
        positions.append(
            sum(F.array_position(field_names, name) for name in aliases)
            .cast("int")
            .alias(column)
        )
    return F.when(is_valid, F.struct(F.size(field_names).alias("n_fields"), *positions))


def attach_headers(lines_df: DataFrame) -> DataFrame:
    """Add a ``header`` column to ``file_name, line_no, line`` rows, holding the layout of each file's first line."""
    headers_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_name", header_layout(F.col("line")).alias("header")
    )
    return SizedLookup(headers_df, ["file_name"]).join(lines_df, "left")


def parse_trade_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines with a ``header`` column into ``file_name, line_no, line, header_ok, reason`` and the trade columns.

    Valid lines have a null ``reason``. Rejected lines have the first failed check as ``reason`` and null trade columns.
    For blank lines and valid headers, both are null.
    """
    header = F.col("header")
    # Generators stop Catalyst from inlining the split and the timestamp parsing into every downstream filter.
    fields_df = lines_df.withColumn("fields", F.explode(F.array(F.split("line", ","))))
    raw_values = {
        column: F.try_element_at("fields", header[column]) for column in HEADER_ALIASES
    }
    timestamped_df = fields_df.withColumn(
        "time", F.explode(F.array(parse_moment(raw_values["ts"])))
    )
    status = (
        F.when(is_blank(F.col("line")), "ignored")
        .when(header.isNull(), "bad_header")
        .when(F.col("line_no") == 1, "ignored")
        .when(F.size("fields") != header["n_fields"], "field_count")
        .when(raw_values["symbol"] == "", "empty_symbol")
        .when(F.col("time").isNull(), "bad_moment")
        .when(~raw_values["price"].rlike(_PRICE_PATTERN), "bad_price")
        .when(~raw_values["deal_id"].rlike(_DEAL_ID_PATTERN), "bad_id")
        .otherwise("good")
    )
    is_valid = F.col("verdict") == "good"
    return timestamped_df.withColumn("verdict", F.explode(F.array(status))).select(
        "file_name",
        "line_no",
        "line",
        header.isNotNull().alias("header_ok"),
        F.when(~F.col("verdict").isin("good", "ignored"), F.col("verdict")).alias(
            "reason"
        ),
        F.when(is_valid, raw_values["symbol"]).alias("symbol"),
        F.when(is_valid, F.col("time")).alias("ts"),
        F.when(is_valid, raw_values["deal_id"].try_cast("long")).alias("deal_id"),
        F.when(is_valid, raw_values["price"].try_cast("double")).alias("price"),
    )


def parse_trades_with_rejects(
    lines_df: DataFrame, trade_filter: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse lines with a ``header`` column once, into trades and rejects (``file_name, line_no, reason, line``).

    Trades that do not match ``trade_filter`` are dropped before staging.
    """
    parsed_df = parse_trade_lines(lines_df)
    if trade_filter is not None:
        parsed_df = parsed_df.filter(F.col("reason").isNotNull() | trade_filter)
    return split_valid_and_rejected(parsed_df, TRADE_KEY, ["file_name", "line_no"])


def read_trades(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    trade_filter: Column | None = None,
) -> DataFrame:
    """Read a directory of trade files as ``symbol, ts, deal_id, price``, applying ``trade_filter`` if given.

    Duplicates are kept. Invalid files and lines are written to ``quarantine_path``; without one, the read is strict and
    fails on them. A leading byte-order mark is not treated as part of the header.
    """
    trades_df, rejected_df = parse_trades_with_rejects(
        read_lines(spark, [path], header=header_layout), trade_filter
    )
    quarantine_or_fail(rejected_df, quarantine_path)
    return trades_df
