"""Matrices as ``i, j, v`` cells (COO format). Indices are 0-based, missing cells are 0, and duplicates are summed."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.functions.numbers import NEAR_ZERO, is_finite, is_significant

CELL_SCHEMA = "i bigint, j bigint, v double"


class Shape(NamedTuple):
    """The declared size of a matrix, which may be far larger than the indices in use."""

    n_rows: int
    n_cols: int

    def require_conforming(self, right: Shape) -> None:
        """Raise ``ValueError`` unless a matrix of this shape can be multiplied by one of shape ``right``."""
        if self.n_cols != right.n_rows:
            raise ValueError(
                f"cannot multiply {self.n_rows}x{self.n_cols} by {right.n_rows}x{right.n_cols}"
            )

    def times(self, right: Shape) -> Shape:
        """Return the shape of the product with a matrix of the compatible shape ``right``."""
        self.require_conforming(right)
        return Shape(self.n_rows, right.n_cols)


@dataclass(frozen=True)
class Matrix:
    """A DataFrame of cells and its declared shape."""

    cells: DataFrame
    shape: Shape


def is_valid_cell() -> Column:
    """Check that a row has both indices and a finite value. The result is never null."""
    return (
        F.col("i").isNotNull()
        & F.col("j").isNotNull()
        & F.col("v").isNotNull()
        & is_finite("v")
    )


def is_in_bounds(n_rows: Column | int, n_cols: Column | int) -> Column:
    """Check that a cell's indices are within the given dimensions."""
    return (
        (F.col("i") >= 0)
        & (F.col("i") < n_rows)
        & (F.col("j") >= 0)
        & (F.col("j") < n_cols)
    )


def sum_partials(partials: DataFrame, *keys: str) -> DataFrame:
    """Sum the partial values per cell and any extra grouping ``keys``. Uses map-side aggregation before the shuffle."""
    return partials.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"))


def clean_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Drop invalid rows and sum duplicate coordinates. Explicit zeros are kept."""
    return sum_partials(cells.filter(is_valid_cell()), *keys)


def nonzero_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`clean_cells` and drop the cells that are exactly 0."""
    return clean_cells(cells, *keys).filter(F.col("v") != 0)


def drop_near_zero(cells: DataFrame, eps: float = NEAR_ZERO) -> DataFrame:
    """Keep the cells whose unrounded absolute value exceeds ``eps``. NaN values are dropped."""
    return cells.filter(is_significant("v", eps))


def transpose(cells: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def first_column(cells: DataFrame) -> DataFrame:
    """Return column 0 of a matrix as a cleaned ``i, v`` vector."""
    return clean_cells(cells.filter(F.col("j") == 0)).drop("j")


def sort_cells(cells: DataFrame, num_files: int = 1) -> DataFrame:
    """Sort cells in row-major order into ``num_files`` similarly sized partitions; a long row may span several."""
    return cells.repartitionByRange(num_files, "i", "j").sortWithinPartitions("i", "j")
