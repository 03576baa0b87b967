"""Jobs that maintain stored matrices and products: restarts, upserts and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.functions.numbers import bucket_index
from wickgrid.operators.changes import apply_updates
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.matrix import nonzero_cells
from wickgrid.operators.series import compute_split_points
from wickgrid.plans.matrix_tables import MatrixTable, StoredProduct
from wickgrid.plans.two_pass_product import TwoPassProduct
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.queries.products import BLOCK_SIZE
from wickgrid.sources.scratch import new_scratch_path
from wickgrid.sources.tables import load_table

_N_LOADS = 2

MULTIPLY_TWO_PASS_RESTART_SQL = f"""
WITH links AS (FROM {sql.matrix("links")} WHERE v != 0)
SELECT a.i, b.j, sum(a.v * b.v) AS v, count(DISTINCT floor(a.j / {BLOCK_SIZE})) AS n_partials
FROM links a JOIN links b ON a.j = b.i GROUP BY ALL HAVING abs(sum(a.v * b.v)) > 1e-9"""


def multiply_two_pass_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Square the link matrix, stopping after the first pass and resuming from the stored partial products."""
    (links,), root = inputs.load_matrices(spark, sf_dir, "links"), new_scratch_path(
        spark, "two-pass"
    )
    TwoPassProduct(
        links, links, f"{root}/work", f"{root}/product", BLOCK_SIZE
    ).first_pass()
    return TwoPassProduct(
        links, links, f"{root}/work", f"{root}/product", BLOCK_SIZE
    ).run()


MATRIX_CELL_UPSERT_SQL = f"""
FROM {sql.UPDATED_CELLS} WHERE abs(v) > 1e-9 AND matrix IN (SELECT matrix FROM cell_updates)"""


def matrix_cell_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge an out-of-order change log of inserts, updates and deletes into stored matrices in multiple batches."""
    cells_df = load_table(spark, sf_dir, "matrix_cells")
    updates_df = load_table(spark, sf_dir, "cell_updates")
    table = MatrixTable(spark, new_scratch_path(spark, "matrix-table"))
    table.create(
        SizedLookup(updates_df.select("matrix").distinct(), ["matrix"]).join(
            cells_df, "semi"
        )
    )
    batch_id_col = bucket_index(
        compute_split_points(updates_df, F.col("update_id"), _N_LOADS),
        F.col("update_id"),
    )
    for batch_id in range(_N_LOADS):
        table.load(f"updates {batch_id}", updates_df.filter(batch_id_col == batch_id))
    return table.read()


_NEW_PRODUCT_SQL = sql.product(
    sql.matrix("sparse_a", sql.UPDATED_CELLS), sql.matrix("sparse_b", sql.UPDATED_CELLS)
)
REFRESH_PRODUCT_AFTER_UPDATES_SQL = f"""
SELECT i, j, coalesce(earlier.v, 0) AS old_v, coalesce(later.v, 0) AS new_v,
    CASE WHEN old_v = 0 THEN 'inserted' WHEN new_v = 0 THEN 'deleted' ELSE 'updated' END AS outcome
FROM {sql.product(sql.matrix("sparse_a"), sql.matrix("sparse_b"))} earlier
FULL JOIN {_NEW_PRODUCT_SQL} later USING (i, j) WHERE abs(new_v - old_v) > 1e-9"""


def refresh_product_after_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh a stored product after updates to both operands and publish the changed cells."""
    names = ("sparse_a", "sparse_b")
    updates_df = load_table(spark, sf_dir, "cell_updates")
    operands = [nonzero_cells(inputs.cells(spark, sf_dir, name)) for name in names]
    operand_updates = [updates_df.filter(F.col("matrix") == name) for name in names]
    stored_product = StoredProduct(spark, new_scratch_path(spark, "stored-product"))
    stored_product.create(*operands)
    return stored_product.refresh(
        "all updates", *map(apply_updates, operands, operand_updates), *operand_updates
    )
