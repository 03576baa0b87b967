"""Batch jobs that turn trades into candle files: one job over trade files, or a table of jobs over typed trades."""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import fields
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wickgrid.errors import require_positive
from wickgrid.functions import ohlc
from wickgrid.functions.clock import MINUTE_MS, interval_start
from wickgrid.operators.candles import (
    CandleSettings,
    build_candles,
    build_candle_states,
)
from wickgrid.operators.trades import filter_valid_trades
from wickgrid.plans.settings import MAX_JOBS, validate_symbol_pattern
from wickgrid.session import run_concurrently
from wickgrid.sources.candle_files import write_candles, write_candles_by_symbol
from wickgrid.sources.quarantine import get_quarantine_path
from wickgrid.sources.scratch import collect_at_most, create_local_df, stage, store
from wickgrid.sources.storage import Storage
from wickgrid.sources.trade_files import read_trades

# Maximum number of jobs that share one scan of the trades; more would make the generated code too large.
_JOBS_PER_SCAN = 32
_JOB_CANDLES_SCHEMA = (
    f"job_id bigint, symbol string, moment timestamp_ntz, {ohlc.PRICES_SCHEMA}"
)


def run_candle_job(
    spark: SparkSession,
    trades_folder: str,
    output_folder: str,
    settings: CandleSettings = CandleSettings(),
    num_files: int = 1,
    by_symbol: bool = False,
    strict: bool = False,
) -> None:
    """Aggregate a folder of trade CSV files into a new folder of candle files.

    Writes at most ``num_files`` files in total, or per symbol with ``by_symbol``. Invalid files and lines go to the
    table ``<output_folder>.quarantine``; a ``strict`` run fails on them instead and writes nothing.
    """
    require_positive(num_files=num_files)
    validate_symbol_pattern(spark, settings.securities)
    Storage(spark, output_folder).require_absent(output_folder)
    trades = read_trades(
        spark,
        trades_folder,
        get_quarantine_path(output_folder, strict),
        settings.keeps(),
    )
    write_fn = write_candles_by_symbol if by_symbol else write_candles
    write_fn(build_candles(trades, settings), output_folder, num_files)


def _common_grain_ms(*jobs: CandleSettings) -> int:
    """Return the largest candle width that rolls up to every job's width and aligns with their filter boundaries."""
    return math.gcd(MINUTE_MS, *(job.width_ms for job in jobs))


def build_candles_per_job(
    trades: DataFrame, jobs: Mapping[int, CandleSettings]
) -> DataFrame:
    """Build the candles of several jobs in a single scan, with ``job_id`` as the first column.

    Trades matching any job's filter are pre-aggregated to a common grain, so only the aggregates are fanned out.
    """
    filtered = filter_valid_trades(trades).filter(
        reduce(operator.or_, (job.keeps() for job in jobs.values()))
    )
    base_states = build_candle_states(
        filtered, _common_grain_ms(*jobs.values())
    ).withColumnRenamed("moment", "ts")
    job_structs = [
        F.when(job.keeps(), F.struct(F.lit(job_id), F.lit(job.width_ms)))
        for job_id, job in jobs.items()
    ]
    per_job = base_states.select(
        "*",
        F.inline(
            F.array(*job_structs).cast("array<struct<job_id:bigint,width_ms:bigint>>")
        ),
    )
    moment = interval_start(F.col("ts"), F.col("width_ms")).alias("moment")
    states = (
        per_job.filter(F.col("job_id").isNotNull())
        .groupBy("job_id", "symbol", moment)
        .agg(*ohlc.merge_state_aggs())
    )
    return states.select("job_id", "symbol", "moment", *ohlc.prices())


def _group_jobs_by_grain(
    jobs: Mapping[int, CandleSettings],
) -> Iterator[dict[int, CandleSettings]]:
    """Yield batches of jobs with the same grain, so that one fine-grained job does not slow down the others."""
    by_grain = defaultdict(list)
    for job_id, job in sorted(jobs.items()):
        by_grain[_common_grain_ms(job)].append((job_id, job))
    for grain_jobs in by_grain.values():
        for start in range(0, len(grain_jobs), _JOBS_PER_SCAN):
            yield dict(grain_jobs[start : start + _JOBS_PER_SCAN])


def _parse_job_settings(spark: SparkSession, job: Row) -> CandleSettings:
    overrides = {
        field.name: job[field.name]
        for field in fields(CandleSettings)
        if job[field.name] is not None
    }
    settings = CandleSettings(**{"securities": ".*", **overrides})
    validate_symbol_pattern(spark, settings.securities)
    return settings


def run_candle_jobs(trades: DataFrame, jobs: DataFrame, output_root: str) -> DataFrame:
    """Run one candle job per row of ``jobs`` and return the unrounded candles of all accepted jobs.

    ``jobs`` has ``job_id, num_files`` and the fields of :class:`CandleSettings`, where null means the default. Each
    accepted job's candle files go to ``candles/<job_id>`` under ``output_root``. Jobs with invalid settings are
    recorded with their reason in the table ``rejected``.
    """
    spark = trades.sparkSession
    Storage(spark, output_root).require_absent(output_root)
    accepted, num_files, rejected = {}, {}, []
    for job in collect_at_most(jobs, MAX_JOBS, "candle jobs"):
        num_files[job.job_id] = max(job.num_files or 1, 1)
        try:
            accepted[job.job_id] = _parse_job_settings(spark, job)
        except ValueError as error:
            rejected.append((job.job_id, str(error)))
    store(
        create_local_df(spark, rejected, "job_id bigint, reason string"),
        f"{output_root}/rejected",
    )

    def build_batch(batch: Mapping[int, CandleSettings]) -> DataFrame:
        return stage(build_candles_per_job(trades, batch), "job_id")

    batch_dfs = run_concurrently(spark, build_batch, _group_jobs_by_grain(accepted))
    candles = reduce(
        DataFrame.union, batch_dfs, create_local_df(spark, [], _JOB_CANDLES_SCHEMA)
    )

    def write_job_output(job_id: int) -> None:
        write_candles(
            candles.filter(F.col("job_id") == job_id),
            f"{output_root}/candles/{job_id}",
            num_files[job_id],
        )

    run_concurrently(spark, write_job_output, accepted)
    return candles
