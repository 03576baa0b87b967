"""Matrix tables that support cell upserts and deletes, and incrementally refreshed product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.functions.numbers import floor_div, is_significant
from wickgrid.operators.changes import apply_updates
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.matrix import CELL_SCHEMA, clean_cells, drop_near_zero
from wickgrid.operators.product import sparse_product
from wickgrid.sources.scratch import stage
from wickgrid.sources.stored_table import StoredTable

_ROWS_PER_BAND = 8192
_N_PARTITIONS = 256


def band_partitioned_table(spark: SparkSession, path: str, schema: str) -> StoredTable:
    """Return a cell table partitioned by bands of adjacent rows, so that a localized change rewrites few partitions."""
    band = F.pmod(floor_div(F.col("i"), _ROWS_PER_BAND), F.lit(_N_PARTITIONS))
    return StoredTable(spark, path, schema, band, wide_loads=True)


class MatrixTable:
    """A table of named matrices updated from a change log. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = band_partitioned_table(
            spark,
            path,
            f"matrix string, {CELL_SCHEMA}, issued timestamp_ntz, update_id bigint",
        )

    def create(self, cells: DataFrame) -> None:
        """Write the initial ``matrix, i, j, v`` cells."""
        self.table.append("start", clean_cells(cells, "matrix"))

    def load(self, load_id: str, updates: DataFrame) -> None:
        """Upsert ``matrix, i, j, v, issued, update_id`` rows, where a null value deletes the cell."""
        self.table.merge(
            load_id,
            updates,
            lambda existing, changes: apply_updates(existing, changes, "matrix"),
        )

    def read(self) -> DataFrame:
        """Return the nonzero cells, each with the ``update_id`` that last set it, if any."""
        return drop_near_zero(self.table.read()).drop("issued")


class StoredProduct:
    """A materialized matrix product, refreshed incrementally when its operands change, with a cell-level change log."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = band_partitioned_table(spark, f"{root}/product", CELL_SCHEMA)
        self._log = band_partitioned_table(
            spark, f"{root}/changes", "i bigint, j bigint, old_v double, new_v double"
        )

    def create(self, left: DataFrame, right: DataFrame) -> None:
        """Write the initial product of two DataFrames of cleaned cells."""
        self.table.append("start", drop_near_zero(sparse_product(left, right)))

    def refresh(
        self,
        load_id: str,
        left: DataFrame,
        right: DataFrame,
        left_changes: DataFrame,
        right_changes: DataFrame,
    ) -> DataFrame:
        """Refresh the product for the given changed operand cells and return ``i, j, old_v, new_v, outcome``.

        A change on the left affects one row of the product and a change on the right affects one column. Only those
        are recomputed. Applying deltas would be cheaper, but rounding errors would accumulate in the table.
        """
        if load_id not in self._log.loads():
            self._log.append(
                load_id, self._differences(left, right, left_changes, right_changes)
            )
        changes = self._log.read_load(load_id)
        partitions = self._log.partitions(load_id)
        upserts = changes.filter("new_v != 0").selectExpr("i", "j", "new_v AS v")
        self.table.replace(
            load_id,
            partitions,
            self.table.read(partitions)
            .join(changes, ["i", "j"], "anti")
            .union(upserts),
        )

        outcome = (
            F.when(F.col("old_v") == 0, "inserted")
            .when(F.col("new_v") == 0, "deleted")
            .otherwise("updated")
        )
        return changes.filter(
            is_significant(F.col("new_v") - F.col("old_v"))
        ).withColumn("outcome", outcome)

    def _differences(
        self,
        left: DataFrame,
        right: DataFrame,
        left_changes: DataFrame,
        right_changes: DataFrame,
    ) -> DataFrame:
        changed_rows = SizedLookup(
            left_changes.select("i", F.lit(True).alias("row_changed")).distinct(), ["i"]
        )
        changed_columns = SizedLookup(
            right_changes.select("j", F.lit(True).alias("column_changed")).distinct(),
            ["j"],
        )
        left = stage(changed_rows.join(left.select("i", "j", "v"), "left"))
        right = stage(changed_columns.join(right.select("i", "j", "v"), "left"))
        new_rows = sparse_product(left.filter("row_changed"), right)
        new_columns = sparse_product(
            left.filter("row_changed IS NULL"), right.filter("column_changed")
        )
        new_cells = drop_near_zero(new_rows.union(new_columns)).withColumnRenamed(
            "v", "new_v"
        )
        flagged = changed_columns.join(
            changed_rows.join(self.table.read(), "left"), "left"
        )
        old_cells = flagged.filter("row_changed OR column_changed").selectExpr(
            "i", "j", "v AS old_v"
        )
        return (
            old_cells.join(new_cells, ["i", "j"], "full")
            .fillna(0.0, ["old_v", "new_v"])
            .filter("old_v != new_v")
        )
