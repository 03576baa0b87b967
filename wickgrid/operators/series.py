"""Ordered computations over series of any length, without processing a whole series in one task.

A window partitioned by symbol would put all rows of the most active instrument in one task. To avoid that skew, a series
is split into segments that are processed in parallel, and only one summary row per segment is carried between them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickgrid import tuning
from wickgrid.functions.numbers import floor_div
from wickgrid.sources.scratch import stage

BLOCK_ROWS = 256
# The natural logarithm of the smallest positive double.
_LOG_UNDERFLOW = -745.0


@dataclass(frozen=True)
class Series:
    """Partitioning, ordering and segmentation of a series.

    Rows with equal, non-null ``keys`` form a series, totally ordered by ``order``. ``stretch`` is the segment ID
    expression and must be non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    stretch: Column


def candle_series() -> Series:
    """Return the series definition for candles: keyed by symbol, ordered by time, with one segment per day."""
    return Series(["symbol"], ["moment"], F.col("moment").cast("date"))


def compute_split_points(rows: DataFrame, column: Column, n_parts: int) -> list[int]:
    """Return approximate quantiles of an integer column that split the rows evenly; empty if there are no rows."""
    quantiles = [part / n_parts for part in range(1, n_parts)]
    return (
        quantiles and rows.agg(F.percentile_approx(column, quantiles, 1_000)).first()[0]
    ) or []


def split_into_segments(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], drop: Sequence[str] = ()
) -> tuple[DataFrame, Series]:
    """Split series into segments with a bounded row count, regardless of skew over time.

    The number of candles per day is bounded, but any share of the trades may fall within one second. The rows are
    therefore sorted globally and split by rank. Columns needed only for sorting can be listed in ``drop``.
    """
    return series_from_sorted(rows.orderBy(*keys, *order).drop(*drop), keys)


def series_from_sorted(
    rows: DataFrame, keys: Sequence[str] = ()
) -> tuple[DataFrame, Series]:
    """Add a monotonically increasing ``rank`` to range-sorted rows and return them with their series definition.

    Range partition bounds are sampled, so the rows are staged to ensure that all consumers see the same ranks.
    """
    ranked = stage(rows.withColumn("rank", F.monotonically_increasing_id()))
    return ranked, Series(
        keys, ["rank"], floor_div(F.col("rank"), tuning.WINDOW_CHUNK_ROWS.of(rows))
    )


def _exclusive_scan(
    rows: DataFrame,
    series: Series,
    values: Mapping[str, Column],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def with_preceding_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    segment_key = [*series.keys, "stretch"]
    preceding_segments = with_preceding_frame(
        Window.partitionBy(*series.keys).orderBy("stretch")
    )
    preceding_rows = with_preceding_frame(
        Window.partitionBy(*segment_key).orderBy(*series.order)
    )
    # Filter explicitly: otherwise Catalyst adds this filter to only one side of the join, preventing shuffle reuse.
    segmented = rows.withColumns({"stretch": series.stretch, **values}).filter(
        F.col("stretch").isNotNull()
    )
    summaries = segmented.groupBy(*segment_key).agg(
        *(aggregate(name).alias(name) for name in values)
    )
    prefix_aggregates = F.struct(
        *(aggregate(name).over(preceding_segments).alias(name) for name in values)
    )
    carry_in = summaries.select(*segment_key, prefix_aggregates.alias("carried"))
    totals = {
        name: combine(F.col("carried")[name], aggregate(name).over(preceding_rows))
        for name in values
    }
    return (
        segmented.join(carry_in, segment_key)
        .withColumns(totals)
        .drop("stretch", "carried")
    )


def with_preceding_sum(rows: DataFrame, series: Series, **values: Column) -> DataFrame:
    """Add a column for each named value with its sum over the preceding rows of the series, or 0 if there are none."""
    zero = F.lit(0)
    return _exclusive_scan(
        rows,
        series,
        values,
        F.sum,
        lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero),
    )


def with_preceding_max(rows: DataFrame, series: Series, **values: Column) -> DataFrame:
    """Add the maximum non-null value over the preceding rows. For a struct with time first, this is the latest one."""
    return _exclusive_scan(rows, series, values, F.max, F.greatest)


def with_position(rows: DataFrame, series: Series) -> DataFrame:
    """Add ``position``, the zero-based row number within each series."""
    return with_preceding_sum(rows, series, position=F.lit(1))


def with_lookback_columns(
    rows: DataFrame,
    series: Series,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add ``position``, ``block`` and window columns from ``build_columns`` that read at most ``lookback`` rows back.

    The window is partitioned into blocks of ``BLOCK_ROWS`` rows, each padded with a copy of the rows just before it.
    """
    position = F.col("position")
    source_block = floor_div(position, BLOCK_ROWS)
    target_blocks = F.explode(
        F.sequence(source_block, floor_div(position + lookback, BLOCK_ROWS))
    )
    replicated = with_position(rows, series).withColumn("block", target_blocks)
    window = Window.partitionBy(*series.keys, "block").orderBy("position")
    return replicated.withColumns(dict(build_columns(window))).filter(
        F.col("block") == source_block
    )


def with_decayed_sums(
    rows: DataFrame, keys: Sequence[str], **terms: tuple[float, Column]
) -> DataFrame:
    """Compute ``s[n] = decay * s[n - 1] + term[n]`` with ``s[-1] = 0``, for each named ``(decay, term)``.

    Requires a ``position`` column. Within a block, the recurrence is a running sum of terms weighted by their decay at
    the end of the block. Each block's total is then propagated to subsequent blocks until its weight underflows to
    zero, so no history that could affect a result is truncated.
    """
    if not all(0.25 <= decay < 1 for decay, _ in terms.values()):
        raise ValueError("a decay must be at least 0.25 and below 1")
    block_key = [*keys, "block"]
    if "block" not in rows.columns:
        rows = rows.withColumn("block", floor_div(F.col("position"), BLOCK_ROWS))
    offset = F.col("position") % BLOCK_ROWS
    decays = {name: decay for name, (decay, _) in terms.items()}
    decay_to_end = {
        name: F.pow(F.lit(decay), BLOCK_ROWS - 1 - offset)
        for name, decay in decays.items()
    }
    weighted = rows.withColumns(
        {name: term * decay_to_end[name] for name, (_, term) in terms.items()}
    )

    max_gap = math.ceil(_LOG_UNDERFLOW / (BLOCK_ROWS * math.log(max(decays.values()))))
    block_totals = weighted.groupBy(*block_key).agg(
        F.count("*").alias("n"), *(F.sum(name).alias(name) for name in terms)
    )
    propagated = block_totals.filter(F.col("n") == BLOCK_ROWS).withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.lit(max_gap)))
    )
    carry_sums = [
        F.sum(F.col(name) * F.pow(F.lit(decay), F.col("gap") * BLOCK_ROWS)).alias(name)
        for name, decay in decays.items()
    ]
    target_block = (F.col("block") + F.col("gap") + 1).alias("block")
    carry_in = propagated.groupBy(*keys, target_block).agg(
        F.struct(*carry_sums).alias("carried")
    )

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    decayed_sums = {
        name: F.sum(name).over(running_window) / decay_to_end[name]
        + F.coalesce(F.col("carried")[name], F.lit(0.0))
        * F.pow(F.lit(decay), offset + 1)
        for name, decay in decays.items()
    }
    return (
        weighted.join(carry_in, block_key, "left")
        .withColumns(decayed_sums)
        .drop("carried")
    )
