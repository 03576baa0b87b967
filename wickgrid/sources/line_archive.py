"""Restore files from archive tables with one row per line, so that file-based jobs can run on archived data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.functions.text import escape_file_name
from wickgrid.sources.ordered_files import write_named_files

_BYTE_ORDER_MARK = "\ufeff"


def _escape_leading_bom() -> Column:
    """Prepend an extra BOM to a first line that starts with one, because readers strip one leading BOM per file."""
    line = F.col("line")
    needs_extra_bom = (F.col("line_no") == 1) & line.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )


def restore_trade_files(
    lines: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write ``file_name, line_no, line`` rows as complete CSV files in ``folder``, optionally under ``subfolder``."""
    relative_path = F.concat_ws(
        "/", F.lit(subfolder), escape_file_name(F.col("file_name"))
    )
    write_named_files(lines, folder, relative_path, "line_no", _escape_leading_bom())


def restore_matrix_folders(lines: DataFrame, shapes: DataFrame, root: str) -> None:
    """Write ``folder, file_name, line_no, line`` and ``matrix, n_rows, n_cols`` rows as matrix folders in ``root``."""
    data_file_path = F.concat(
        F.lit("data/"), escape_file_name(F.col("file_name"))
    ).alias("entry")
    data_lines = lines.select("folder", data_file_path, "line_no", "line")
    size_lines = shapes.select(
        "matrix", F.lit("size"), F.lit(1), F.concat_ws("\t", "n_rows", "n_cols")
    )
    relative_path = F.concat_ws("/", escape_file_name(F.col("folder")), "entry")
    write_named_files(
        data_lines.union(size_lines),
        root,
        relative_path,
        "line_no",
        _escape_leading_bom(),
    )
