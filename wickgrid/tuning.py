"""Size thresholds that control how work is distributed. Each is a Spark config, and none limits a job's input size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TuningParameter:
    """A positive integer setting that can be overridden in the Spark session config under ``key``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table, measured as serialized JSON. A small heap lowers the effective limit.
BROADCAST_BYTES = TuningParameter("spark.wickgrid.broadcastBytes", 256 << 20)
# Skew threshold: a join key with more rows than this is split into salted slices.
LOOKUP_SLICE_ROWS = TuningParameter("spark.wickgrid.lookupSliceRows", 100_000)
# Skew threshold for the inner index of a matrix product, where a task joins two slices into up to a million terms.
PRODUCT_SLICE_ROWS = TuningParameter("spark.wickgrid.productSliceRows", 1_000)
# Maximum number of trades or rows of one series that a task scans sequentially.
WINDOW_CHUNK_ROWS = TuningParameter("spark.wickgrid.stretchRows", 65_536)
# Maximum number of candles of one symbol that a hidden Markov model processes in one block.
CHAIN_BLOCK_ROWS = TuningParameter("spark.wickgrid.chainBlockRows", 4_096)
# Maximum column count for factorizing a matrix in one dense pass. Wider matrices use iterative sparse products.
DENSE_COLUMNS = TuningParameter("spark.wickgrid.denseColumns", 512)
# Average number of cells per block when Markov clustering squares the matrix. Longer rows are split across tasks.
FLOW_BLOCK_CELLS = TuningParameter("spark.wickgrid.flowBlockCells", 8_192)
