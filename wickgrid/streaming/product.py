"""Incrementally update a matrix product from a stream of left-operand cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.operators.joins import filter_by_batch_keys
from wickgrid.operators.matrix import (
    CELL_SCHEMA,
    drop_near_zero,
    nonzero_cells,
    sum_partials,
    transpose,
)
from wickgrid.operators.product import sparse_product
from wickgrid.sources.scratch import stage
from wickgrid.sources.stored_table import FoldingTable
from wickgrid.streaming.job import StreamingJob


class LiveProduct(StreamingJob):
    """Adds each batch's product to the stored sums, which works because the product is linear in its left operand."""

    def __init__(self, spark: SparkSession, root: str, right_df: DataFrame):
        super().__init__(spark, root)
        self._right = stage(nonzero_cells(right_df).sortWithinPartitions("i"))
        self.table = FoldingTable(
            spark, f"{root}/product", CELL_SCHEMA, F.lit(0), sum_partials
        )

    def process(self, batch_df: DataFrame, load: str) -> None:
        matched_right_df = filter_by_batch_keys(self._right, transpose(batch_df), "i")
        self.table.upsert(
            load, sparse_product(nonzero_cells(batch_df), matched_right_df)
        )

    def read(self) -> DataFrame:
        """Return the current product. Near-zero cells are dropped only on read, as their stored sums may still grow."""
        return drop_near_zero(self.table.read())
