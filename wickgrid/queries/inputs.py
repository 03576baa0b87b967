"""Input loaders shared by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.operators.archive import clean_archive
from wickgrid.operators.candles import SESSION_END, SESSION_START, CandleSettings
from wickgrid.operators.matrix import Matrix, Shape
from wickgrid.operators.trades import filter_session, filter_valid_trades
from wickgrid.sources.line_archive import restore_matrix_folders, restore_trade_files
from wickgrid.sources.scratch import collect_at_most, new_scratch_path
from wickgrid.sources.tables import load_table

# The default settings with an unbounded date range.
ALL_DATES_SETTINGS = CandleSettings(date_from="00000000", date_to="99999999")


def trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw trade feed."""
    return load_table(spark, sf_dir, "trades")


def load_session_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid regular-session trades for all dates."""
    return filter_session(
        filter_valid_trades(trades(spark, sf_dir)), SESSION_START, SESSION_END
    )


def load_archived_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load deduplicated archived candles with finite prices."""
    return clean_archive(load_table(spark, sf_dir, "candle_archive"))


def cells(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Load the raw, uncleaned cells of the named matrix."""
    return (
        load_table(spark, sf_dir, "matrix_cells")
        .filter(F.col("matrix") == name)
        .drop("matrix")
    )


def shapes(spark: SparkSession, sf_dir: str, *names: str) -> list[Shape | None]:
    """Return the declared shape of each named matrix or folder, or ``None`` where it is missing."""
    shapes_df = load_table(spark, sf_dir, "matrix_shapes").filter(
        F.col("matrix").isin(*names)
    )
    shapes_by_name = {
        name: Shape(*dims)
        for name, *dims in collect_at_most(shapes_df, len(names), "shapes")
    }
    return [shapes_by_name.get(name) for name in names]


def load_matrices(spark: SparkSession, sf_dir: str, *names: str) -> list[Matrix]:
    """Load the named matrices, raising ``ValueError`` if any has no declared shape."""
    declared_shapes = shapes(spark, sf_dir, *names)
    if None in declared_shapes:
        raise ValueError(
            f"matrix {names[declared_shapes.index(None)]} has no declared shape"
        )
    return [
        Matrix(cells(spark, sf_dir, name), shape)
        for name, shape in zip(names, declared_shapes)
    ]


def prepare_trade_folder(spark: SparkSession, sf_dir: str) -> str:
    """Restore the archived trade files into a new folder and return its path."""
    folder = new_scratch_path(spark, "trade-files")
    restore_trade_files(load_table(spark, sf_dir, "trade_lines"), folder)
    return folder


def prepare_matrix_root(spark: SparkSession, sf_dir: str, *names: str) -> str:
    """Restore the named archived matrix folders (all by default) into a new root folder and return its path."""
    lines_df = load_table(spark, sf_dir, "matrix_lines")
    shapes_df = load_table(spark, sf_dir, "matrix_shapes")
    if names:
        lines_df = lines_df.filter(F.col("folder").isin(*names))
        shapes_df = shapes_df.filter(F.col("matrix").isin(*names))
    root = new_scratch_path(spark, "matrix-folders")
    restore_matrix_folders(lines_df, shapes_df, root)
    return root
