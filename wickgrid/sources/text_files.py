"""Read text files with line numbers and per-file headers, which Spark's text source does not provide."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickgrid.functions.text import unescape_file_name
from wickgrid.operators.joins import SizedLookup

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def scan_lines(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` of a batch or streaming text source, with its source ``path`` and ``split`` offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def get_path_component(from_end: int) -> Column:
    """Return a component of ``path``, counting from the end: 1 is the file name, 2 its parent directory, and so on."""
    return unescape_file_name(
        F.substring_index(F.substring_index("path", "/", -from_end), "/", 1)
    )


def add_line_numbers(
    scanned_df: DataFrame,
    series: Column | None = None,
    header: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``file_name`` and a 1-based ``line_no`` to the output of :func:`scan_lines`.

    Large files stay split across tasks. A first scan aggregates each split to its line count and first line, and the
    cumulative counts give a second scan the starting line of each split. Unless there are very many splits, these
    statistics are broadcast and the lines are not shuffled.

    Numbering restarts in each file, or continues in path order across files with the same ``series``, an expression on
    ``path``. ``header`` parses the first line into a small value that is added to each line as the ``header`` column.
    """
    lines_df = scanned_df.withColumn("row_id", F.monotonically_increasing_id())
    window = Window.partitionBy(F.col("path") if series is None else series).orderBy(
        "path", "split"
    )
    splits_df = lines_df.groupBy("path", "split").agg(
        F.min("row_id").alias("first_id"),
        F.count("*").alias("n_lines"),
        F.min_by("line", "row_id").alias("first_line"),
    )
    split_cols = {
        "file_name": get_path_component(1),
        "lines_before": F.sum("n_lines").over(window) - F.col("n_lines"),
    }
    if header:
        split_cols["header"] = header(F.first("first_line").over(window))
    joined_df = SizedLookup(
        splits_df.withColumns(split_cols).drop("first_line"), ["path", "split"]
    ).join(lines_df, "left")

    offset = F.col("row_id") - F.col("first_id")
    line_no = F.when(
        (offset >= 0) & (offset < F.col("n_lines")), F.col("lines_before") + offset + 1
    ).otherwise(
        F.raise_error(
            F.concat(F.lit("two scans disagree about the lines of "), F.col("path"))
        )
    )
    return joined_df.withColumn("line_no", line_no).drop(
        "split", "row_id", "first_id", "n_lines", "lines_before"
    )


def _scan_with_fixed_splits(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Scan files with deterministic split boundaries, even if an executor is lost between scans.

    By default Spark sizes splits from the cores currently available. A scan takes that setting from the session that
    opened the files, so they are opened in an isolated copy of the caller's file settings, leaving its session as is.
    """
    if spark.conf.get(_MIN_SPLITS_SETTING, None) is not None:
        return scan_lines(spark.read.text(list(paths)))
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.files.") or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    scan_session.conf.set(_MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    return (
        scan_lines(spark.read.text([]))
        .limit(0)
        .union(scan_lines(scan_session.read.text(list(paths))))
    )


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    series: Column | None = None,
    header: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read files or directories as ``path, file_name, line_no, line``; see :func:`add_line_numbers`."""
    return add_line_numbers(_scan_with_fixed_splits(spark, paths), series, header)


def read_in_file_order(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory as ``position, line``, numbering lines from 1 across its files in file name order."""
    return read_lines(spark, [directory], series=get_path_component(2)).select(
        F.col("line_no").alias("position"), "line"
    )
