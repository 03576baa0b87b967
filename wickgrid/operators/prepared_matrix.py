"""A matrix that is partitioned and cached once for repeated matrix-vector products."""

from __future__ import annotations

import math
from types import TracebackType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.operators.joins import (
    salt_rows,
    replicate_across_salts,
    materialize_hot_keys,
)
from wickgrid.session import get_shuffle_partitions
from wickgrid.sources.scratch import stage_with_metrics

_MIN_CELLS_PER_TASK = 20_000
_MAX_CELLS_PER_TASK = 4_000_000


class PreparedMatrix:
    """Cached ``i, j, v`` cells, partitioned by column with hot columns salted.

    A product shuffles only the vector and the partial sums. A vector is a DataFrame of ``i`` and any value columns; it
    can be any size and is never collected to the driver. The cache is backed by a staged table, from which partitions
    are recomputed if an executor is lost. Use this as a context manager, and checkpoint results before exiting it.
    """

    def __init__(self, cells: DataFrame):
        staged, metrics = stage_with_metrics(cells, n_cells=F.count("*"))
        n_partitions = max(
            min(
                metrics["n_cells"] // _MIN_CELLS_PER_TASK + 2,
                get_shuffle_partitions(cells.sparkSession),
            ),
            math.ceil(metrics["n_cells"] / _MAX_CELLS_PER_TASK),
        )
        self._hot = materialize_hot_keys(staged, ["j"], n_rows=metrics["n_cells"])
        salted = salt_rows(staged, self._hot, ["j"])
        self._cells = salted.repartition(
            n_partitions, "j", "slice"
        ).sortWithinPartitions("j", "slice")

    def __enter__(self) -> PreparedMatrix:
        self._cells.persist().count()
        return self

    def __exit__(
        self,
        kind: type | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._cells.unpersist()

    def terms(self, vector: DataFrame) -> DataFrame:
        """Join each cell to the vector's values at the cell's column index."""
        replicated = replicate_across_salts(
            vector.withColumnRenamed("i", "j"), self._hot, ["j"]
        )
        return self._cells.join(replicated.hint("merge"), ["j", "slice"]).drop("slice")

    def times(self, vector: DataFrame) -> DataFrame:
        """Multiply the matrix by each of the vector's value columns. Rows with no matching terms are omitted."""
        sums = [
            F.expr(f"sum(v * {name}) AS {name}")
            for name in vector.columns
            if name != "i"
        ]
        return self.terms(vector).groupBy("i").agg(*sums)
