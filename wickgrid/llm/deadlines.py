"""Exact earliest-deadline-first scheduling of single-slot jobs in pure Spark SQL, without a sequential scan of all slots.

A job never waits for a lower-priority one, and the slots that a set of jobs fills do not depend on their order: a slot
is idle if and only if all jobs released so far have been scheduled. Running sums therefore determine which slots go to
each priority bucket. Each bucket is split recursively until it contains one job and one slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickgrid import tuning
from wickgrid.operators.series import (
    split_into_segments,
    with_preceding_max,
    with_preceding_sum,
    with_position,
)
from wickgrid.sources.scratch import stage

_N_PARTS = 16


def _partition_events(events: DataFrame, bucket_size: int) -> DataFrame:
    """Split each ``group`` of jobs and slots into buckets of ``bucket_size`` jobs and the slots those jobs fill."""
    order_cols = ["time", "is_slot", "position"]
    job_bucket = f"position div {bucket_size} % {_N_PARTS}"
    # Balance n is slots minus released jobs in buckets 0 to n. None of those jobs is pending when it is at its running maximum.
    deltas = {
        f"balance_{n}": F.expr(f"IF(is_slot, 1, IF({job_bucket} <= {n}, -1, 0))")
        for n in range(_N_PARTS - 1)
    }
    peaks = {f"peak_{name}": F.col(name) for name in deltas}
    if 2 * _N_PARTS * bucket_size > tuning.WINDOW_CHUNK_ROWS.of(events):
        segmented_df, series = split_into_segments(events, ["group"], order_cols)
        peaks_df = with_preceding_max(
            stage(with_preceding_sum(segmented_df, series, **deltas)), series, **peaks
        )
    else:
        preceding_window = (
            Window.partitionBy("group")
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        balances_df = events.withColumns(
            {
                name: F.zeroifnull(F.sum(delta).over(preceding_window))
                for name, delta in deltas.items()
            }
        )
        peaks_df = balances_df.withColumns(
            {
                name: F.max(balance).over(preceding_window)
                for name, balance in peaks.items()
            }
        )
    slot_bucket = " + ".join(f"IF({name} < peak_{name}, 0, 1)" for name in deltas)
    group = F.expr(f"`group` * {_N_PARTS} + IF(is_slot, {slot_bucket}, {job_bucket})")
    return peaks_df.withColumn("group", group).select(*events.columns)


def schedule_earliest_deadline_first(jobs: DataFrame, n_jobs: int) -> DataFrame:
    """Schedule jobs with columns ``lane, turn, release, deadline`` and return ``lane, turn, phase``.

    The jobs must be able to fill consecutive phases from 0 without gaps. The lower lane wins ties on deadline.
    """
    ranked_jobs = with_position(
        *split_into_segments(jobs, [], ["deadline", "lane", "turn"])
    )
    releases = ranked_jobs.selectExpr(
        "lane", "turn", "position", "release AS time", "false AS is_slot"
    )
    slots = jobs.sparkSession.range(n_jobs).selectExpr(
        "id AS position", "id AS time", "true AS is_slot"
    )
    group_size = 1
    while group_size < n_jobs:
        group_size *= _N_PARTS
    events = releases.unionByName(slots, allowMissingColumns=True)
    events = events.withColumn("group", F.expr(f"position div {group_size}"))
    while group_size > 1:
        group_size //= _N_PARTS
        events = _partition_events(events, group_size)
    assignments = events.groupBy("group").agg(
        *(F.max(name).alias(name) for name in ("lane", "turn", "time"))
    )
    return assignments.select("lane", "turn", F.col("time").alias("phase"))
