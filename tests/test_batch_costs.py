"""Twenty batches of one day: what a batch reads and writes must not grow with the batches before it."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, assert_tables_equal
from wickgrid.session import run_concurrently
from wickgrid.sources import stored_table
from wickgrid.sources.stored_table import FoldingTable, StoredTable
from wickgrid.streaming.candles import BurstCandles, LiveCandles, SlidingCandles
from wickgrid.streaming.product import LiveProduct
from wickgrid.streaming.replay import deliver_archived_files
from wickgrid.streaming.trade_files import FileCandles, TradeIngest, watch_trade_files
from wickgrid.streaming.trades import DistinctTrades, FixMatcher

N_BATCHES, BATCH_ROWS = 20, 360
AGGREGATING_JOBS = [LiveCandles, SlidingCandles, BurstCandles, LiveProduct]
HOURLY_JOBS = [DistinctTrades, TradeIngest, FixMatcher]


def feed(spark, first_batch, end_batch):
    """Half an hour of made-up trades per batch, some of them twenty minutes late. Each row also serves as a cell."""
    clock = "TIMESTAMP_NTZ '2019-12-23 11:00:00' + INTERVAL 5 SECONDS * id"
    return spark.range(
        first_batch * BATCH_ROWS, end_batch * BATCH_ROWS, numPartitions=1
    ).selectExpr(
        "concat('S', id % 20) AS symbol",
        f"{clock} - INTERVAL 20 MINUTES * int(id % 31 = 0) AS ts",
        "id AS deal_id",
        "double(id % 97) AS price",
        f"{clock} AS received",
        "id * 7919 % 1000003 AS i",
        "id % 5 AS j",
        "1D AS v",
    )


def create_job(kind, spark, root):
    if kind is LiveProduct:
        return LiveProduct(
            spark, str(root), spark.range(5).selectExpr("id AS i", "0L AS j", "2D AS v")
        )
    return (
        FixMatcher(spark, str(root), window_ms=3_600_000)
        if kind is FixMatcher
        else kind(spark, str(root))
    )


def apply_batch(job, rows, load):
    if isinstance(job, FixMatcher):
        fixes = rows.filter("j = 0").selectExpr(
            "deal_id AS fix_id", "deal_id - 400 AS deal_id", "received AS issued"
        )
        rows = job.interleave(fixes.withColumn("kind", F.lit("cancel")), rows)
    (job.process_trades if isinstance(job, TradeIngest) else job.process)(rows, load)


def count_parquet_rows(*folders):
    return sum(
        pq.read_metadata(file).num_rows
        for folder in folders
        for file in Path(folder).rglob("*.parquet")
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Per job: the stored rows that each batch read and wrote, its result, and the result of one large batch."""
    root = tmp_path_factory.mktemp("streams")
    scanned = []
    scan = StoredTable._scan
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)

    def run(kind):
        folder = root / kind.__name__
        job = create_job(kind, session, folder)
        totals = [(0, 0)]
        for batch_no in range(N_BATCHES):
            apply_batch(job, feed(session, batch_no, batch_no + 1), f"batch {batch_no}")
            totals.append(
                (
                    count_parquet_rows(
                        *(path for path in scanned if str(folder) in path)
                    ),
                    count_parquet_rows(folder),
                )
            )
        at_once = create_job(kind, session, root / "at-once" / kind.__name__)
        apply_batch(at_once, feed(session, 0, N_BATCHES), "all")
        costs = [
            max(after[0] - before[0], after[1] - before[1])
            for before, after in zip(totals, totals[1:])
        ]
        return costs, job.read().toArrow(), at_once.read().toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            StoredTable,
            "_scan",
            lambda table, folders: scanned.extend(folders) or scan(table, folders),
        )
        return dict(
            zip(
                AGGREGATING_JOBS + HOURLY_JOBS,
                run_concurrently(session, run, AGGREGATING_JOBS + HOURLY_JOBS),
            )
        )


@pytest.mark.parametrize("kind", AGGREGATING_JOBS)
def test_a_batch_of_aggregates_costs_its_own_rows_and_every_eighth_those_of_eight(
    runs, kind
):
    costs, result, expected = runs[kind]
    assert all(
        0 < cost <= BATCH_ROWS * (8 if number % 8 == 0 else 1)
        for number, cost in enumerate(costs, start=1)
    )
    assert_tables_equal(result, expected)


@pytest.mark.parametrize("kind", HOURLY_JOBS)
def test_a_batch_of_trades_costs_the_hours_that_it_reaches(runs, kind):
    costs, result, expected = runs[kind]
    assert all(
        0 < cost <= BATCH_ROWS * (6 if kind is FixMatcher else 3) for cost in costs
    )
    assert_tables_equal(result, expected)


def test_folds_of_folds_lose_and_repeat_nothing(spark, tmp_path, monkeypatch):
    def table():
        return FoldingTable(
            spark,
            str(tmp_path),
            "id bigint",
            F.lit(0),
            lambda rows: rows.agg(F.sum("id").alias("id")),
        )

    monkeypatch.setattr(stored_table, "FOLD_SPANS", (4, 2))
    for number in [*range(10), 3, 9]:
        table().upsert(f"load {number}", spark.range(2**number, 2**number + 1))
    assert_rows_equal(table().read(), [(1_023,)])
    assert len(table().folders()) == 3


def test_a_very_long_file_arrives_in_one_batch_and_is_quarantined_by_its_own_line_numbers(
    spark, tmp_path
):
    line = """CASE id WHEN 1 THEN 'SYMBOL,MOMENT,PRICE_DEAL,ID_DEAL' WHEN 500005 THEN 'made-up junk'
        ELSE concat('A,20191223100000000,', id, ',', id) END AS line"""
    lines = spark.range(1, 500_011).selectExpr(
        "'f.csv' AS file_name", "id AS line_no", line
    )
    job = FileCandles(spark, str(tmp_path / "job"))
    watched = str(tmp_path / "watched")
    for _ in deliver_archived_files(lines, watched):
        job.catch_up(watch_trade_files(spark, watched))
    assert job.quarantine.loads() == ["batch 0"]
    assert_rows_equal(
        job.quarantine.read(), [("f.csv", 500_005, "field_count", "made-up junk")]
    )
    assert_rows_equal(job.read().select("open", "close"), [(2.0, 500_010.0)])
