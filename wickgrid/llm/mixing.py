"""Interleave sources so that each stays within one block of its target share in every prefix of the mix. Spark SQL only.

This is Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996). Zero-based block ``k`` of a source with share ``w`` is
released at slot ``floor(k / w)`` and is due before slot ``ceil((k + 1) / w)``. Each slot takes the released block with
the earliest deadline. With integer weights the schedule repeats with a period equal to the sum of the weights, so only
one period is computed and each block's slot is derived arithmetically. With quotas, that period spans the whole mix.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid import tuning
from wickgrid.errors import require_positive
from wickgrid.functions.numbers import floor_div
from wickgrid.llm.deadlines import schedule_earliest_deadline_first
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.series import Series, with_preceding_sum
from wickgrid.session import get_shuffle_partitions
from wickgrid.sources.scratch import stage, stage_with_metrics, workspace

# Maximum sum of the weights in ``MixTargets``. The limit does not apply to a quota table.
MAX_PERIOD = 10_000
SCHEDULE_COLUMNS = (
    "target_share",
    "block",
    "block_offset",
    "release",
    "deadline",
    "slot",
    "selected",
)


@dataclass(frozen=True)
class MixTargets:
    """Integer ``weights`` by source. Unlisted sources and documents with a null source share the weight ``others``."""

    weights: Mapping[str, int]
    others: int = 0

    def __post_init__(self) -> None:
        all_weights = [*self.weights.values(), self.others]
        if (
            not all(isinstance(weight, int) and weight >= 0 for weight in all_weights)
            or sum(all_weights) > MAX_PERIOD
        ):
            raise ValueError(
                f"weights must be whole numbers from 0 that add up to at most {MAX_PERIOD}"
            )


def _document_size(size: Column | None) -> Column:
    return (F.lit(1) if size is None else F.greatest(size, F.lit(1))).cast("long")


def compute_tempered_targets(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> DataFrame:
    """Return ``source, quota``, downsampling sources above the mean size to ``mean * (size / mean) ** exponent``.

    Other sources keep their full size. Every source gets a row, however small. A null source counts as its own source.
    """
    sizes = docs.groupBy("source").agg(F.sum(_document_size(size)).alias("size"))
    sizes, metrics = stage_with_metrics(sizes, mean=F.avg("size"))
    mean_size = metrics["mean"] or 1.0
    tempered_size = F.ceil(mean_size * F.pow(F.col("size") / mean_size, exponent))
    return sizes.select("source", F.least("size", tempered_size).alias("quota"))


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _div(block * period, weight)


def _deadline(block: Column, weight: Column, period: int) -> Column:
    return _div((block + 1) * period + weight - 1, weight)


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(_json_literal(rows, f"array<struct<{schema}>>"))
    )


def _assign_lanes(df: DataFrame, targets: MixTargets | DataFrame) -> DataFrame:
    """Replace ``source`` with a non-null ``lane`` key. Lanes sort in the order weights are listed, or by name for quotas."""
    if isinstance(targets, DataFrame):
        return df.withColumn(
            "lane", F.coalesce(F.concat(F.lit("named "), "source"), F.lit("unnamed"))
        ).drop("source")
    lane_rows = [
        {"source": name, "lane": lane} for lane, name in enumerate(targets.weights)
    ]
    lane_lookup = _create_literal_df(
        df.sparkSession, lane_rows, "source string, lane int"
    )
    return (
        df.join(F.broadcast(lane_lookup), "source", "left")
        .drop("source")
        .fillna({"lane": len(lane_rows)})
    )


def _compute_lane_weights(
    df: DataFrame, targets: MixTargets | DataFrame, block_size: int
) -> DataFrame:
    """Return ``lane, n_rows, n_blocks``, a positive or null ``weight`` and any ``quota`` for each non-empty lane."""

    def count_blocks(size_col: str) -> Column:
        return floor_div(F.col(size_col) + block_size - 1, block_size)

    lane_totals = df.groupBy("lane").agg(
        F.sum("size").alias("stock"), F.count("*").alias("n_rows")
    )
    if isinstance(targets, DataFrame):
        quotas = (
            _assign_lanes(targets, targets)
            .groupBy("lane")
            .agg(F.sum("quota").alias("quota"))
        )
        capped_quota = F.when(F.col("quota") > 0, F.least("quota", "stock"))
        lanes = lane_totals.join(quotas, "lane", "left").withColumn(
            "quota", capped_quota
        )
        lanes = lanes.withColumn("weight", count_blocks("quota"))
    else:
        weights = [*targets.weights.values(), targets.others]
        weight_rows = [
            {"lane": lane, "weight": weight}
            for lane, weight in enumerate(weights)
            if weight
        ]
        lanes = lane_totals.join(
            F.broadcast(
                _create_literal_df(
                    df.sparkSession, weight_rows, "lane int, weight long"
                )
            ),
            "lane",
            "left",
        )
    return lanes.withColumn("n_blocks", count_blocks("stock")).drop("stock")


def schedule_period(lanes: DataFrame, period: int) -> DataFrame:
    """Schedule one period earliest deadline first, returning the ``phase`` of each ``turn`` of each ``lane``.

    The weights must sum to ``period``. Deadline ties go to the lower lane.
    """
    chunk_size = tuning.WINDOW_CHUNK_ROWS.of(lanes)
    chunk_start = F.col("first")
    turn = F.col("turn")
    weight = F.col("weight")
    chunk_starts = F.explode(F.sequence(F.lit(0), weight - 1, F.lit(chunk_size))).alias(
        "first"
    )
    n_partitions = min(
        period // chunk_size + 1, get_shuffle_partitions(lanes.sparkSession)
    )
    chunks = (
        lanes.filter(weight > 0)
        .select("lane", weight, chunk_starts)
        .repartition(n_partitions, "lane", "first")
    )
    turns = chunks.withColumn(
        "turn",
        F.explode(
            F.sequence(chunk_start, F.least(chunk_start + chunk_size, weight) - 1)
        ),
    )
    slot_bounds = {
        "release": _release_slot(turn, weight, period),
        "deadline": _deadline(turn, weight, period),
    }
    return schedule_earliest_deadline_first(
        turns.withColumns(slot_bounds).select("lane", "turn", *slot_bounds), period
    )


def _assign_slots(blocks: DataFrame, phases: SizedLookup, period: int) -> DataFrame:
    """Add a ``slot`` column computed from each row's ``lane``, ``block`` and ``weight``."""
    with_turn = blocks.withColumn("turn", F.col("block") % F.col("weight"))
    slot = _div(F.col("block"), F.col("weight")) * period + F.col("phase")
    return phases.join(with_turn, "left").withColumn("slot", slot)


def _assign_shuffled_offsets(df: DataFrame, n_rows: int) -> DataFrame:
    """Add each row's ``offset`` within its lane, ordered by the ``draw`` hash. Lanes are range-partitioned on that hash."""
    n_ranges = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(n_rows / tuning.WINDOW_CHUNK_ROWS.of(df)),
    )
    range_id = F.shiftright("draw", 64 - n_ranges.bit_length())
    return with_preceding_sum(
        df,
        Series(["lane"], ["draw", "doc.doc_id", "size"], range_id),
        offset=F.col("size"),
    )


def schedule_sources(
    docs: DataFrame,
    targets: MixTargets | DataFrame,
    block_size: int = 8,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add the ``SCHEDULE_COLUMNS`` to all documents. The mix is the ``selected`` rows ordered by ``slot, block_offset``.

    Each source is shuffled by a hash of the ids and split into blocks of ``block_size``. Sizes are measured in documents,
    or in the units of ``size``, such as tokens; a document belongs to the block in which it starts. ``target_share`` is
    a source's share of the slots. Documents are never oversampled.

    With ``MixTargets``, the mix ends at the first slot whose source is exhausted, because a longer mix could not maintain
    the shares. With a ``source, quota`` table, it contains exactly the documents that start within their source's quota.
    A source's weight is then the number of blocks that its quota spans. A partial block counts, because it also needs
    a slot: otherwise the mix would end before most sources smaller than a block were scheduled.

    Empty sources are excluded from the shares, and sources without a weight get no slots. A size that is null or below 1
    counts as 1. Text is never inspected. Every input row, including duplicates and rows with a null id, gets its own
    position, and rows with equal ids are adjacent. Other columns pass through unless their names clash with added ones.
    """
    require_positive(block_size=block_size)
    sort_key = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    lane_docs = _assign_lanes(
        docs.select(
            F.struct("*").alias("doc"),
            "source",
            _document_size(size).alias("size"),
            sort_key,
        ),
        targets,
    )

    lane_weights = _compute_lane_weights(lane_docs, targets, block_size)
    lanes = SizedLookup(
        lane_weights, ["lane"], period=F.sum("weight"), most_rows=F.max("n_rows")
    )
    period = lanes.measured["period"] or 0
    with workspace() as retain:
        phases = SizedLookup(schedule_period(lanes.table, period), ["lane", "turn"])
        retain(phases.table)
    if isinstance(targets, DataFrame):
        is_selected = F.col("offset") < F.col("quota")
    else:
        first_missing_blocks = _assign_slots(
            lanes.table.withColumnRenamed("n_blocks", "block"), phases, period
        )
        is_selected = F.col("slot") < (
            first_missing_blocks.agg(F.min("slot")).first()[0] or 0
        )

    with_offsets = _assign_shuffled_offsets(lane_docs, lanes.measured["most_rows"] or 0)
    blocks = lanes.join(
        with_offsets.withColumn("block", floor_div(F.col("offset"), block_size)), "left"
    )
    block, weight = F.col("block"), F.col("weight")
    return _assign_slots(blocks, phases, period).select(
        *(
            F.col("doc")[name].alias(name)
            for name in docs.drop(*SCHEDULE_COLUMNS).columns
        ),
        (weight / period).alias("target_share"),
        block,
        (F.col("offset") % block_size).alias("block_offset"),
        _release_slot(block, weight, period).alias("release"),
        _deadline(block, weight, period).alias("deadline"),
        "slot",
        F.coalesce(is_selected, F.lit(False)).alias("selected"),
    )


def mix_sources(
    docs: DataFrame,
    targets: MixTargets | DataFrame,
    block_size: int = 8,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources` in mix order, with their original columns."""
    nested_docs = docs.select(
        "doc_id",
        "source",
        _document_size(size).alias("size"),
        F.struct("*").alias("whole"),
    )
    selected_docs = stage(
        schedule_sources(nested_docs, targets, block_size, F.col("size"), seed).filter(
            "selected"
        )
    )
    return selected_docs.orderBy("slot", "block_offset").select("whole.*")
