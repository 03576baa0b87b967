"""Matrix multiplication and computations that reduce to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickgrid.functions.numbers import NEAR_ZERO, floor_div
from wickgrid.operators.joins import salted_lookup_join, salted_product_join
from wickgrid.operators.matrix import (
    Matrix,
    Shape,
    drop_near_zero,
    nonzero_cells,
    sum_partials,
)
from wickgrid.operators.tiles import (
    choose_block_size,
    combined_tile_products,
    pair_tiles,
    tile_matrix,
    tile_products,
)
from wickgrid.sources.scratch import stage

# NumPy multiplies on the order of 100x faster than a join emits terms, but each tile pair has a fixed overhead.
_MIN_TILE_FILL = 0.1
_MIN_TILE_CELLS = 128


def cell_products(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return every term ``left[i, k] * right[k, j]`` as ``i, k, j, v``. Hot ``k`` keys are salted across tasks."""
    terms = salted_product_join(
        left.select("i", F.col("j").alias("k"), F.col("v").alias("left_v")),
        right.select(F.col("i").alias("k"), "j", F.col("v").alias("right_v")),
        ["k"],
    )
    return terms.select("i", "k", "j", (F.col("left_v") * F.col("right_v")).alias("v"))


def sparse_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two DataFrames of cleaned cells without applying a threshold."""
    return sum_partials(cell_products(left, right))


def _build_tile_pairs(left: DataFrame, right: DataFrame, block_size: int) -> DataFrame:
    return pair_tiles(
        tile_matrix(left, block_size), tile_matrix(right, block_size), block_size
    )


def block_partials(left: DataFrame, right: DataFrame, block_size: int) -> DataFrame:
    """Run the first pass of block multiplication on cleaned cells: partial sums ``i, j, bk, v`` per inner block."""
    return tile_products(_build_tile_pairs(left, right, block_size), block_size)


def has_dense_tiles(cells: DataFrame, block_size: int) -> bool:
    """Check whether the non-empty tiles are dense enough, on average, to benefit from block multiplication."""
    tile_hash = F.xxhash64(*(floor_div(F.col(index), block_size) for index in "ij"))
    n_cells, n_tiles = cells.agg(
        F.count("*"), F.approx_count_distinct(tile_hash)
    ).first()
    return n_cells > n_tiles * max(_MIN_TILE_FILL * block_size**2, _MIN_TILE_CELLS)


def multiply(
    left: Matrix,
    right: Matrix,
    method: str = "cells",
    groups: int = 1,
    block_size: int | None = None,
    eps: float = NEAR_ZERO,
) -> Matrix:
    """Multiply two matrices of compatible shapes, keeping the cells whose absolute value exceeds ``eps``.

    Invalid cells are dropped and duplicate coordinates are summed. The ``cells`` method joins individual cells and
    suits sparse operands. ``tiles`` multiplies blocks of ``block_size``, or of a size derived from ``groups``, and
    suits dense operands. ``auto`` chooses by measuring density. All options agree up to floating-point error.
    """
    shape = left.shape.times(right.shape)
    left_cells = nonzero_cells(left.cells)
    right_cells = nonzero_cells(right.cells)
    block_size = block_size or choose_block_size(left.shape, right.shape, groups)
    if method == "auto":
        method = (
            "tiles"
            if has_dense_tiles(left.cells, block_size)
            and has_dense_tiles(right.cells, block_size)
            else "cells"
        )
    if method == "cells":
        partials = cell_products(left_cells, right_cells)
    elif method == "tiles":
        # With at most two inner blocks, combining partial products saves too little to justify an extra shuffle.
        multiply_tiles = (
            combined_tile_products
            if left.shape.n_cols > 2 * block_size
            else tile_products
        )
        partials = multiply_tiles(
            _build_tile_pairs(left_cells, right_cells, block_size), block_size
        )
    else:
        raise ValueError(f"method must be 'cells', 'tiles' or 'auto', not {method!r}")
    return Matrix(drop_near_zero(sum_partials(partials), eps), shape)


def _count_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    column_counts = left.groupBy(F.col("j").alias("k")).agg(
        F.count("*").cast("double").alias("n_left")
    )
    row_counts = right.groupBy(F.col("i").alias("k")).agg(F.count("*").alias("n_right"))
    return column_counts.join(row_counts, "k").agg(
        F.sum(F.col("n_left") * F.col("n_right")).alias("n_terms")
    )


def multiply_chain(*matrices: Matrix, eps: float = NEAR_ZERO) -> Matrix:
    """Multiply a chain of sparse matrices, greedily picking the adjacent pair that produces the fewest terms.

    A skewed inner index can make one order far more expensive than another. Only the final cells are thresholded, so
    the order does not affect the result.
    """
    shape = reduce(Shape.times, (matrix.shape for matrix in matrices))
    factors = [nonzero_cells(matrix.cells) for matrix in matrices]
    while len(factors) > 2:
        costs = [
            _count_terms(*factors[idx : idx + 2]).withColumn("at", F.lit(idx))
            for idx in range(len(factors) - 1)
        ]
        best_idx = reduce(DataFrame.union, costs).orderBy("n_terms", "at").first()["at"]
        factors[best_idx : best_idx + 2] = [
            stage(sparse_product(*factors[best_idx : best_idx + 2]))
        ]
    return Matrix(drop_near_zero(reduce(sparse_product, factors), eps), shape)


def multiply_by_vector(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply cleaned cells by an ``i, v`` vector of any size without applying a threshold."""
    terms = salted_lookup_join(
        cells, vector.select(F.col("i").alias("j"), F.col("v").alias("x")), ["j"]
    )
    return terms.groupBy("i").agg(F.sum(F.col("v") * F.col("x")).alias("v"))


def with_column_norms(cells: DataFrame) -> DataFrame:
    """Add each matrix column's Euclidean ``norm`` to its cells, which must be cleaned and nonzero."""
    norms = cells.groupBy("j").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"))
    return salted_lookup_join(cells, norms, ["j"])


def gram_matrix(cells: DataFrame) -> DataFrame:
    """Compute the upper triangle of the Gram matrix ``A^T A`` as ``j1, j2, v, cosine``, without applying a threshold.

    Norms are joined to the input cells up front, which avoids two joins on the much larger result.
    """
    with_norms = stage(with_column_norms(nonzero_cells(cells)))
    left, right = (
        with_norms.selectExpr("i", f"j AS j{n}", f"v AS v{n}", f"norm AS norm{n}")
        for n in (1, 2)
    )
    pairs = (
        salted_product_join(left, right, ["i"])
        .filter(F.col("j1") <= F.col("j2"))
        .groupBy("j1", "j2")
    )
    sums = pairs.agg(
        F.sum(F.col("v1") * F.col("v2")).alias("v"),
        F.max(F.col("norm1") * F.col("norm2")).alias("norms"),
    )
    cosine = F.when(F.col("j1") == F.col("j2"), 1.0).otherwise(
        F.try_divide("v", "norms")
    )
    return sums.select("j1", "j2", "v", cosine.alias("cosine"))


def top_cells_per_row(cells: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` largest cells of each row as ``i, place, j, v``.

    Values are compared at six decimals so that summation order cannot affect the ranking; ties go to the smaller ``j``.
    Spark keeps only ``k`` cells per row and task before the shuffle, so a long row is never shuffled in full.
    """
    window = Window.partitionBy("i").orderBy(F.desc("rank_value"), "j")
    ranked = cells.withColumn("rank_value", F.round("v", 6)).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked.filter(F.col("place") <= k).select("i", "place", "j", "v")
