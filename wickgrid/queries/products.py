"""Queries for typed matrix multiplication and its intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.operators import audits, matrix, product, product_estimates, tiles
from wickgrid.operators.series import series_from_sorted, with_position
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.session import get_shuffle_partitions
from wickgrid.sources.tables import load_table

BLOCK_SIZE = 24


def _load_nonzero_cells(
    spark: SparkSession, sf_dir: str, *names: str
) -> list[DataFrame]:
    return [matrix.nonzero_cells(inputs.cells(spark, sf_dir, name)) for name in names]


MULTIPLY_SPARSE_SQL = (
    f"FROM {sql.product(sql.matrix('sparse_a'), sql.matrix('sparse_b'))}"
)


def multiply_sparse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply two sparse matrices with a skewed join key (the inner index) and a very long row."""
    return product.multiply(
        *inputs.load_matrices(spark, sf_dir, "sparse_a", "sparse_b"), method="cells"
    ).cells


MULTIPLY_DENSE_SQL = f"FROM {sql.product(sql.matrix('dense_a'), sql.matrix('dense_b'))}"


def multiply_dense(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply two dense matrices by tiles, with dimensions that are not multiples of the block size."""
    return product.multiply(
        *inputs.load_matrices(spark, sf_dir, "dense_a", "dense_b"),
        method="tiles",
        block_size=256,
    ).cells


MULTIPLY_SQL = f"FROM {sql.product(sql.matrix('sparse_b'), sql.matrix('sparse_c'))}"


def multiply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply by a matrix with billions of columns, selecting the method automatically."""
    return product.multiply(
        *inputs.load_matrices(spark, sf_dir, "sparse_b", "sparse_c"), method="auto"
    ).cells


MATRIX_CHAIN_PRODUCT_SQL = "FROM " + sql.product(
    sql.product(sql.matrix("sparse_a"), sql.matrix("sparse_b"), threshold=0),
    sql.matrix("sparse_c"),
)


def matrix_chain_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply a chain of three sparse matrices without losing precision in the intermediate product."""
    return product.multiply_chain(
        *inputs.load_matrices(spark, sf_dir, "sparse_a", "sparse_b", "sparse_c")
    ).cells


CELL_PRODUCTS_SQL = f"""
SELECT a.i, a.j AS k, b.j, a.v * b.v AS v FROM {sql.matrix("sparse_a")} a JOIN {sql.matrix("sparse_b")} b ON a.j = b.i
WHERE a.v != 0 AND b.v != 0"""


def cell_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every term of a sparse product, showing which inner indices contribute to each result cell."""
    return product.cell_products(
        *_load_nonzero_cells(spark, sf_dir, "sparse_a", "sparse_b")
    )


MATRIX_VECTOR_PRODUCT_SQL = f"SELECT i, v FROM {sql.product(sql.matrix('sparse_a'), sql.matrix('weights'))} WHERE j = 0"


def matrix_vector_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply a sparse matrix by a large column vector."""
    vector = matrix.first_column(inputs.cells(spark, sf_dir, "weights"))
    return matrix.drop_near_zero(
        product.multiply_by_vector(
            *_load_nonzero_cells(spark, sf_dir, "sparse_a"), vector
        )
    )


PRODUCT_TOP_K_PER_ROW_SQL = f"""
SELECT i, row_number() OVER (PARTITION BY i ORDER BY round(v, 6) DESC, j)::INT AS place, j, v
FROM ({MULTIPLY_SPARSE_SQL}) QUALIFY place <= 5"""


def product_top_k_per_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five largest cells in each row of a product, as used in scoring and recommendation."""
    cells = matrix.drop_near_zero(
        product.sparse_product(
            *_load_nonzero_cells(spark, sf_dir, "sparse_a", "sparse_b")
        )
    )
    return product.top_cells_per_row(cells, k=5)


GRAM_MATRIX_SQL = f"""
WITH s AS {sql.matrix("scores")}, norms AS (SELECT j, sqrt(sum(v * v)) AS norm FROM s GROUP BY j)
SELECT g.i AS j1, g.j AS j2, v, v / (x.norm * y.norm) AS cosine
FROM {sql.product("(SELECT j AS i, i AS j, v FROM s)", "s")} g JOIN norms x ON x.j = g.i JOIN norms y ON y.j = g.j
WHERE g.i <= g.j"""


def gram_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the inner product and cosine similarity of all column pairs of a rating matrix."""
    return matrix.drop_near_zero(
        product.gram_matrix(inputs.cells(spark, sf_dir, "scores"))
    )


def approx_similar_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the column pairs of a rating matrix with an approximate cosine similarity of at least 0.1."""
    return product_estimates.find_similar_columns(
        inputs.cells(spark, sf_dir, "scores"), threshold=0.1
    )


_TILED_SQL = f"""(SELECT *, floor(i / {BLOCK_SIZE})::BIGINT AS bi, floor(j / {BLOCK_SIZE})::BIGINT AS bj
    FROM {sql.CLEAN_CELLS} WHERE v != 0)"""

TILE_MATRIX_SQL = f"""
SELECT matrix, bi, bj,
    list({{li: (i - {BLOCK_SIZE} * bi)::INT, lj: (j - {BLOCK_SIZE} * bj)::INT, v: v}} ORDER BY i, j) AS cells
FROM {_TILED_SQL} GROUP BY ALL"""


def tile_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split every stored matrix into square tiles with block and local coordinates."""
    cells = matrix.nonzero_cells(load_table(spark, sf_dir, "matrix_cells"), "matrix")
    return tiles.tile_matrix(cells, BLOCK_SIZE, "matrix")


PAIR_TILES_SQL = f"""
WITH tiled AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY matrix, bi, bj) AS n FROM {_TILED_SQL})
SELECT a.bi, a.bj AS bk, b.bj, a.n AS n_left, b.n AS n_right, count(*) FILTER (a.j = b.i) AS n_terms
FROM tiled a JOIN tiled b ON a.bj = b.bi WHERE a.matrix = 'sparse_a' AND b.matrix = 'sparse_b' GROUP BY ALL"""


def pair_tiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join left and right tiles on the inner block index and compute the workload of each pair."""
    left, right = (
        tiles.tile_matrix(cells, BLOCK_SIZE)
        for cells in _load_nonzero_cells(spark, sf_dir, "sparse_a", "sparse_b")
    )
    return tiles.tile_pair_workload(left, right, BLOCK_SIZE)


TILE_PRODUCTS_SQL = f"""
SELECT a.i, b.j, a.bj AS bk, sum(a.v * b.v) AS v FROM {_TILED_SQL} a JOIN {_TILED_SQL} b ON a.j = b.i
WHERE a.matrix = 'dense_a' AND b.matrix = 'dense_b' GROUP BY ALL HAVING sum(a.v * b.v) != 0"""


def tile_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute partial sums per inner block and result cell (the first pass of block multiplication)."""
    return product.block_partials(
        *_load_nonzero_cells(spark, sf_dir, "dense_a", "dense_b"), BLOCK_SIZE
    )


SUM_PARTIALS_SQL = f"SELECT i, j, sum(v) AS v FROM ({TILE_PRODUCTS_SQL}) GROUP BY ALL"


def sum_partials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the partial sums per cell without applying a threshold (the second pass of block multiplication)."""
    return matrix.sum_partials(tile_products(spark, sf_dir))


DROP_NEAR_ZERO_SQL = (
    "SELECT matrix, i, j, v FROM matrix_cells WHERE abs(v) > 1e-9 AND NOT isnan(v)"
)


def drop_near_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter out stored cells whose value is null, NaN or within 1e-9 of zero."""
    return matrix.drop_near_zero(load_table(spark, sf_dir, "matrix_cells"))


SORT_CELLS_SQL = f"SELECT row_number() OVER (ORDER BY i, j) AS position, * FROM {sql.matrix('sparse_a')} WHERE v != 0"


def sort_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a matrix's nonzero cells with their 1-based position in row-major order."""
    sorted_cells = matrix.sort_cells(
        *_load_nonzero_cells(spark, sf_dir, "sparse_a"), get_shuffle_partitions(spark)
    )
    return with_position(*series_from_sorted(sorted_cells)).select(
        (F.col("position") + 1).alias("position"), *sorted_cells.columns
    )


MATRIX_PROFILE_SQL = f"""
WITH cells AS (
    SELECT *, count(*) OVER by_row AS in_row, count(*) OVER by_col AS in_col,
        sum(abs(v)) OVER by_row AS row_sum, sum(abs(v)) OVER by_col AS col_sum
    FROM {sql.CLEAN_CELLS} WHERE v != 0 WINDOW by_row AS (PARTITION BY matrix, i), by_col AS (PARTITION BY matrix, j)),
names AS (
    SELECT matrix, count(*) FILTER (i IS NULL OR j IS NULL OR v IS NULL OR NOT isfinite(v)) AS n_unusable
    FROM matrix_cells GROUP BY ALL)
SELECT matrix, n_unusable, count(v) AS n_cells,
    if(n_rows IS NULL, NULL, count(*) FILTER (i < 0 OR j < 0 OR i >= n_rows OR j >= n_cols)) AS n_out_of_range,
    coalesce(max(in_row), 0) AS longest_row, coalesce(max(in_col), 0) AS longest_col,
    coalesce(sqrt(sum(v * v)), 0) AS frobenius, coalesce(max(col_sum), 0) AS norm_one,
    coalesce(max(row_sum), 0) AS norm_inf
FROM names LEFT JOIN cells USING (matrix) LEFT JOIN matrix_shapes USING (matrix) GROUP BY matrix, n_unusable, n_rows"""


def matrix_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every stored matrix: invalid and out-of-range cell counts, size, skew and norms."""
    cells = load_table(spark, sf_dir, "matrix_cells")
    shapes = load_table(spark, sf_dir, "matrix_shapes")
    return audits.profile_matrices(cells, shapes)
