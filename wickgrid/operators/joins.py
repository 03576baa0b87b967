"""Salted equi-joins for data with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only by input size and only in some plan shapes, while the cost of a
matrix product depends on its output. These joins count rows per key, salt each hot key into slices, and replicate the
other side's matching rows to every slice. Other keys join as usual, and the result always equals the unsalted join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType

from wickgrid import tuning
from wickgrid.session import get_shuffle_partitions
from wickgrid.sources.scratch import stage_with_metrics

# Salt only this many of the most frequent keys, to bound the broadcast size. Any other key holds less than
# 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# A broadcast is built on the driver heap, in several copies, so cap its size at this fraction of the heap.
_BROADCAST_HEAP_FRACTION = 1 / 48


def find_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_slice: int | None = None
) -> DataFrame:
    """Return the keys with more than ``rows_per_slice`` rows, and the number of salts ``n_slices`` for each."""
    rows_per_slice = rows_per_slice or tuning.LOOKUP_SLICE_ROWS.of(df)
    hot_counts = (
        df.groupBy(*on)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > rows_per_slice)
    )
    n_slices = F.least(
        F.ceil(F.col("n_rows") / rows_per_slice),
        F.lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    return (
        hot_counts.orderBy(F.desc("n_rows"), *on)
        .limit(MAX_HOT_KEYS)
        .select(*on, n_slices.cast("int").alias("n_slices"))
    )


def materialize_hot_keys(
    df: DataFrame,
    on: Sequence[str],
    rows_per_slice: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Eagerly evaluate :func:`find_hot_keys` for reuse across joins. If it is empty, Catalyst eliminates the lookup.

    The count is skipped if ``n_rows`` is known and fits in one slice.
    """
    hot = find_hot_keys(df, on, rows_per_slice)
    if n_rows is not None and n_rows <= (
        rows_per_slice or tuning.LOOKUP_SLICE_ROWS.of(df)
    ):
        hot = hot.limit(0)
    return df.sparkSession.createDataFrame(hot.toArrow(), hot.schema)


def _n_slices() -> Column:
    return F.coalesce("n_slices", F.lit(1))


def salt_rows(
    df: DataFrame, hot: DataFrame, on: Sequence[str], salt_col: str = "slice"
) -> DataFrame:
    """Add a deterministic salt that assigns each row to one slice of its key.

    The salt is a hash of the row's non-fractional atomic columns. Floating-point columns are excluded because a sum
    recomputed after executor loss may round differently, which would move the row to another partition.
    """
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FractionalType)
    ]
    joined = df.join(F.broadcast(hot), list(on), "left")
    return joined.withColumn(
        salt_col, F.pmod(F.xxhash64(*hash_cols), _n_slices()).cast("int")
    ).drop("n_slices")


def replicate_across_salts(
    df: DataFrame, hot: DataFrame, on: Sequence[str], salt_col: str = "slice"
) -> DataFrame:
    """Replicate each row once for every salt value of its key."""
    joined = df.join(F.broadcast(hot), list(on), "left")
    return joined.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), _n_slices() - 1))
    ).drop("n_slices")


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table of any size with few rows per key (inner, left, semi or anti)."""
    hot = find_hot_keys(df, on) if hot is None else hot
    return (
        salt_rows(df, hot, on)
        .join(replicate_across_salts(lookup, hot, on), [*on, "slice"], how)
        .drop("slice")
    )


def _broadcast_limit(df: DataFrame) -> float:
    heap_bytes = df.sparkSession._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(tuning.BROADCAST_BYTES.of(df), _BROADCAST_HEAP_FRACTION * heap_bytes)


class SizedLookup:
    """A staged lookup table with few rows per key, whose measured size determines whether it is broadcast."""

    def __init__(self, lookup: DataFrame, on: Sequence[str], **metrics: Column):
        row_bytes = F.octet_length(F.to_json(F.struct(*lookup.columns)))
        self.table, self.measured = stage_with_metrics(
            lookup, n_rows=F.count("*"), n_bytes=F.sum(row_bytes), **metrics
        )
        self.n_rows = self.measured["n_rows"]
        self._on = list(on)
        self._is_small = (self.measured["n_bytes"] or 0) <= _broadcast_limit(lookup)

    def hinted(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small, for a regular join with unskewed data."""
        return F.broadcast(self.table) if self._is_small else self.table

    def join(
        self, df: DataFrame, how: str = "inner", repeats_matter: bool = True
    ) -> DataFrame:
        """Join ``df`` to the table with a broadcast join if it is small, otherwise with :func:`salted_lookup_join`.

        Duplicate rows would all get the same salt, so they are dropped before the shuffle unless ``repeats_matter``.
        """
        if self._is_small:
            return df.join(F.broadcast(self.table), self._on, how)
        return salted_lookup_join(
            df if repeats_matter else df.distinct(), self.table, self._on, how
        )


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose integer ``key`` appears in ``batch``.

    A min/max key filter prunes the scan. The remaining rows are not shuffled if the batch keys can be broadcast.
    """
    batch_keys = SizedLookup(
        batch.select(key).distinct(), [key], lowest=F.min(key), highest=F.max(key)
    )
    in_range = F.col(key).between(
        F.lit(batch_keys.measured["lowest"]), F.lit(batch_keys.measured["highest"])
    )
    return batch_keys.join(stored.filter(in_range), "semi")


def salted_product_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Inner-join the operands of a matrix product, where a key may be skewed on either or both sides.

    Each hot key is split into a grid of left salts by right salts, so many tasks produce its terms. The partition count
    is explicit because AQE would coalesce partitions by input size, which does not predict their output size.
    """
    rows_per_slice = rows_per_slice or tuning.PRODUCT_SLICE_ROWS.of(left)
    hot_left = find_hot_keys(left, on, rows_per_slice)
    hot_right = find_hot_keys(right, on, rows_per_slice)
    left_salted = replicate_across_salts(
        salt_rows(left, hot_left, on, "left_slice"), hot_right, on, "right_slice"
    )
    right_salted = replicate_across_salts(
        salt_rows(right, hot_right, on, "right_slice"), hot_left, on, "left_slice"
    )
    join_keys = [*on, "left_slice", "right_slice"]
    n_partitions = get_shuffle_partitions(left.sparkSession)
    terms = left_salted.repartition(n_partitions, *join_keys).join(
        right_salted.repartition(n_partitions, *join_keys), join_keys
    )
    return terms.drop("left_slice", "right_slice")
