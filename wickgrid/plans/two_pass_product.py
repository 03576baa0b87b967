"""Two-pass matrix multiplication that checkpoints partial products, so that long-running jobs can resume."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.functions.numbers import floor_div
from wickgrid.operators.matrix import (
    Matrix,
    drop_near_zero,
    nonzero_cells,
    sum_partials,
)
from wickgrid.operators.product import cell_products
from wickgrid.sources.matrix_files import write_shape
from wickgrid.sources.storage import Storage

_PARTIALS_SCHEMA = "bk bigint, i bigint, j bigint, v double"
_PRODUCT_SCHEMA = "i bigint, j bigint, v double, n_partials bigint"


class TwoPassProduct:
    """Multiplies ``left`` by ``right``, writing a Parquet table ``data`` and a size file to ``output_folder``.

    Partial products are kept in ``work_folder``, which must not be shared with another product. Completed steps are
    skipped, so a new instance over the same folders can resume after an interruption at any point.
    """

    def __init__(
        self,
        left: Matrix,
        right: Matrix,
        work_folder: str,
        output_folder: str,
        block_size: int,
    ):
        self._spark = left.cells.sparkSession
        self._left = left
        self._right = right
        self._shape = left.shape.times(right.shape)
        self._work = work_folder
        self._output = output_folder
        self._block_size = block_size
        self._marker = f"{work_folder}/first_pass_complete"

    def first_pass(self) -> DataFrame:
        """Return partial sums per cell and inner block. Only the attempt committed in the marker file is ever read."""
        storage = Storage(self._spark, self._work)
        if not storage.exists(self._marker):
            attempt_dir = f"partials-{uuid.uuid4().hex}"
            terms = cell_products(
                nonzero_cells(self._left.cells), nonzero_cells(self._right.cells)
            )
            partials = sum_partials(
                terms.withColumn("bk", floor_div(F.col("k"), self._block_size)), "bk"
            )
            partials.write.parquet(f"{self._work}/{attempt_dir}")
            storage.write_marker(self._marker, attempt_dir)
        return self._spark.read.schema(_PARTIALS_SCHEMA).parquet(
            f"{self._work}/{storage.read_marker(self._marker)}"
        )

    def run(self) -> DataFrame:
        """Run any remaining steps and return the stored product, with each cell's ``n_partials``."""
        storage = Storage(self._spark, self._output)
        data_path = f"{self._output}/data"
        if not Storage(self._spark, self._work).exists(self._marker):
            storage.require_absent(self._output)
        if not storage.exists(data_path):
            sums = (
                self.first_pass()
                .groupBy("i", "j")
                .agg(F.sum("v").alias("v"), F.count("*").alias("n_partials"))
            )
            with storage.staging_folder(self._output) as staging_path:
                drop_near_zero(sums).write.parquet(staging_path)
                storage.move(staging_path, data_path)
        if not storage.exists(f"{self._output}/size"):
            write_shape(self._spark, self._output, self._shape)
        return self._spark.read.schema(_PRODUCT_SCHEMA).parquet(data_path)
