"""Check that jobs on stored tables recover from a crash at any commit and that loads are idempotent."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import (
    dense_to_cells,
    assert_matches_sql,
    assert_rows_equal,
    assert_tables_equal,
)
from wickgrid.operators.matrix import Matrix, Shape
from wickgrid.operators.trades import TRADE_SCHEMA
from wickgrid.plans.candle_tables import (
    CandleBackfill,
    DailyCandleTable,
    RestatedCandles,
)
from wickgrid.plans.matrix_tables import MatrixTable, StoredProduct
from wickgrid.plans.two_pass_product import TwoPassProduct
from wickgrid.queries import inputs, streams
from wickgrid.sources.scratch import create_local_df
from wickgrid.sources.storage import Storage
from wickgrid.sources.stored_table import StoredTable
from wickgrid.sources.tables import SCHEMAS
from wickgrid.streaming.candles import BurstCandles, FinalCandles, LiveCandles
from wickgrid.streaming.product import LiveProduct
from wickgrid.streaming.quote_board import QuoteBoard
from wickgrid.streaming.replay import TableFeed
from wickgrid.streaming.trade_files import TradeIngest, watch_trade_files
from wickgrid.streaming.trades import DistinctTrades, FixMatcher

MONDAY, TUESDAY, WEDNESDAY = (datetime(2019, 12, day, 10) for day in (23, 24, 25))
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)


class Crash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def despite_crashes(monkeypatch) -> Callable[[Callable[[], object]], object]:
    """Return a runner that retries an action until it succeeds, crashing once before and once after each commit."""
    original_write_marker = Storage.write_marker
    crashed_paths = set()

    def write_marker_with_crash(storage: Storage, path: str, text: str) -> None:
        if path in crashed_paths:
            original_write_marker(storage, path, text)
        crashed_paths.add(path)
        raise Crash

    def run_with_retries(action: Callable[[], object]) -> object:
        with monkeypatch.context() as patch:
            patch.setattr(Storage, "write_marker", write_marker_with_crash)
            for attempt in range(20):
                try:
                    result = action()
                except (Crash, StreamingQueryException) as error:
                    assert "Crash" in repr(error) + str(error)
                else:
                    assert attempt >= 2
                    return result
        pytest.fail("the action never got through")

    return run_with_retries


def make_trades_df(spark, *rows):
    return create_local_df(
        spark,
        [(*row, None)[:5] for row in rows],
        f"{TRADE_SCHEMA}, received timestamp_ntz",
    )


def test_table_keeps_snapshots_and_applies_each_load_exactly_once(
    spark, tmp_path, despite_crashes
):
    def open_table() -> StoredTable:
        return StoredTable(spark, str(tmp_path), "id bigint", F.col("id") % 3)

    despite_crashes(lambda: open_table().append("first", spark.range(6)))
    snapshot_df = open_table().read()
    despite_crashes(
        lambda: open_table().replace("second", ["0", "1"], spark.range(9, 10))
    )
    assert open_table().loads() == [
        "first",
        "second",
    ] and open_table().partitions() == ["0", "2"]
    assert_rows_equal(open_table().read(), [(2,), (5,), (9,)])
    assert snapshot_df.count() == 6


def test_daily_loads_deduplicate_trades_and_rewrite_only_affected_partitions(
    spark, tmp_path, despite_crashes
):
    def open_candles() -> DailyCandleTable:
        return DailyCandleTable(spark, str(tmp_path))

    open_candles().load(
        date(2019, 12, 24),
        make_trades_df(spark, ("A", MONDAY + SECOND, 2, 5.0), ("A", TUESDAY, 3, 7.0)),
    )
    tuesday_folders = open_candles().table.folders(["2019-12-24"])
    late_and_duplicate_df = make_trades_df(
        spark, ("A", MONDAY, 1, 9.0), ("A", MONDAY, 1, 9.0), ("A", TUESDAY, 3, 7.0)
    )
    despite_crashes(
        lambda: open_candles().load(date(2019, 12, 25), late_and_duplicate_df)
    )
    open_candles().load(date(2019, 12, 26), late_and_duplicate_df)

    assert open_candles().table.folders(["2019-12-24"]) == tuesday_folders
    assert_rows_equal(
        open_candles().read(),
        [
            ("A", MONDAY, 9.0, 9.0, 5.0, 5.0, 2, date(2019, 12, 25)),
            ("A", TUESDAY, 7.0, 7.0, 7.0, 7.0, 1, date(2019, 12, 24)),
        ],
    )


def test_backfill_replaces_uncommitted_output_and_keeps_completed_dates(
    spark, tmp_path, despite_crashes
):
    def make_backfill() -> CandleBackfill:
        return CandleBackfill(
            make_trades_df(
                spark, *(("A", day, 1, 1.0) for day in (MONDAY, TUESDAY, WEDNESDAY))
            ),
            str(tmp_path),
            60_000,
        )

    make_backfill().run(run_no=1, max_dates=1)
    monday_folders = make_backfill().table.folders()
    assert make_backfill().remaining_dates() == ["2019-12-24", "2019-12-25"]
    despite_crashes(lambda: make_backfill().run(run_no=2, dates_per_step=1))
    assert make_backfill().table.folders(["2019-12-23"]) == monday_folders
    assert_rows_equal(
        make_backfill().table.read().select("moment", "run_no"),
        [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 2)],
    )


def test_fixes_are_merged_into_stored_candles_exactly_once(
    spark, tmp_path, despite_crashes
):
    trades = make_trades_df(
        spark,
        ("A", MONDAY, 1, 5.0),
        ("A", MONDAY, 2, 6.0),
        ("A", TUESDAY, 3, 7.0),
        ("B", MONDAY, 4, 8.0),
    )
    fix_rows = [
        (1, 2, "cancel", None, MONDAY),
        (2, 2, "amend", 4.0, MONDAY),
        (3, 3, "cancel", 1.0, MONDAY),
        (4, 4, "amend", 8.0, MONDAY),
    ]
    fixes = create_local_df(spark, fix_rows, SCHEMAS["trade_fixes"])
    candles = RestatedCandles(spark, str(tmp_path))
    candles.create(trades)
    changes = despite_crashes(
        lambda: RestatedCandles(spark, str(tmp_path)).restate("first", trades, fixes)
    )

    assert_rows_equal(
        changes,
        [
            ("A", MONDAY, "updated", 5.0, 5.0, 4.0, 4.0),
            ("A", TUESDAY, "deleted", None, None, None, None),
        ],
    )
    assert_rows_equal(candles.restate("again", trades, fixes), [])
    assert_rows_equal(
        candles.table.read(),
        [("A", MONDAY, 5.0, 5.0, 4.0, 4.0), ("B", MONDAY, 8.0, 8.0, 8.0, 8.0)],
    )


def test_first_pass_is_reused_if_committed_and_recomputed_otherwise(
    spark, tmp_path, despite_crashes
):
    def make_product(values) -> TwoPassProduct:
        matrix = Matrix(dense_to_cells(spark, values), Shape(2, 2))
        return TwoPassProduct(
            matrix, matrix, str(tmp_path / "work"), str(tmp_path / "out"), block_size=1
        )

    despite_crashes(lambda: make_product([[1, 2], [3, -1]]).first_pass())
    assert len(list((tmp_path / "work").glob("partials-*"))) == 2
    resumed_df = despite_crashes(lambda: make_product(np.zeros((2, 2))).run())
    assert_rows_equal(resumed_df, [(0, 0, 7.0, 2), (1, 1, 7.0, 2)])
    assert sorted(path.name for path in (tmp_path / "out").glob("[!.]*")) == [
        "data",
        "size",
    ]


def test_stale_update_does_not_undo_delete(spark, tmp_path, despite_crashes):
    table = MatrixTable(spark, str(tmp_path))
    table.create(
        create_local_df(
            spark,
            [("m", 0, 0, 1.0), ("m", 0, 1, 2.0), ("m", 0, 1, 2.0)],
            SCHEMAS["matrix_cells"],
        )
    )
    table.load(
        "delete",
        create_local_df(
            spark, [(1, "m", 0, 0, None, TUESDAY)], SCHEMAS["cell_updates"]
        ),
    )
    late_updates = create_local_df(
        spark,
        [(2, "m", 0, 0, 5.0, MONDAY), (3, "m", 9_000, 0, 6.0, MONDAY)],
        SCHEMAS["cell_updates"],
    )
    despite_crashes(lambda: table.load("late", late_updates))
    table.load("late once more", late_updates)
    assert_rows_equal(table.read(), [("m", 0, 1, 4.0, None), ("m", 9_000, 0, 6.0, 3)])


def test_incremental_refresh_matches_full_recomputation(
    spark, tmp_path, despite_crashes
):
    rng = np.random.default_rng(2)
    a, b, a_delta, b_delta = (
        rng.integers(-1, 2, (9, 9)) * (rng.random((9, 9)) < density)
        for density in (0.5, 0.5, 0.06, 0.06)
    )
    stored_product = StoredProduct(spark, str(tmp_path))
    stored_product.create(dense_to_cells(spark, a), dense_to_cells(spark, b))
    input_dfs = [
        dense_to_cells(spark, values)
        for values in (a + a_delta, b + b_delta, a_delta, b_delta)
    ]
    changes = despite_crashes(lambda: stored_product.refresh("first", *input_dfs))

    expected = (a + a_delta) @ (b + b_delta)
    assert changes.count() == np.count_nonzero(expected - a @ b) > 0
    assert_rows_equal(stored_product.refresh("again", *input_dfs), [])
    assert_tables_equal(
        stored_product.table.read().toArrow(), dense_to_cells(spark, expected).toArrow()
    )


def test_stream_loses_no_data_when_every_batch_crashes(
    spark, small_tables, tmp_path, despite_crashes
):
    feed = TableFeed.in_order_of(
        inputs.trades(spark, small_tables), "received", n_batches=2
    )
    for batch_no in range(2):
        feed.deliver(batch_no)
        despite_crashes(
            lambda: LiveCandles(
                spark, str(tmp_path), inputs.ALL_DATES_SETTINGS
            ).catch_up(feed.stream)
        )
    job = LiveCandles(spark, str(tmp_path))
    assert job.table.loads() == ["batch 0", "batch 1"]
    assert_matches_sql(job.read(), small_tables, streams.STREAM_CANDLES_SQL)


def test_batch_replay_is_idempotent_and_near_zero_sums_accumulate(
    spark, tmp_path, despite_crashes
):
    job = LiveProduct(spark, str(tmp_path), dense_to_cells(spark, [[1.0]]))
    despite_crashes(lambda: job.process(dense_to_cells(spark, [[6e-10]]), "first"))
    assert_rows_equal(job.read(), [])
    job.process(dense_to_cells(spark, [[6e-10]]), "second")
    assert_rows_equal(job.read(), [(0, 0, 1.2e-9)], absolute=0)


def test_final_candles_are_emitted_after_grace_period_and_never_updated(
    spark, tmp_path, despite_crashes
):
    job = FinalCandles(spark, str(tmp_path))
    deadline = MONDAY + 11 * MINUTE
    job.process(
        make_trades_df(
            spark,
            ("A", MONDAY, 1, 5.0, MONDAY),
            ("A", TUESDAY, 9, 1.0, deadline - 2 * SECOND),
        ),
        "first",
    )
    assert_rows_equal(job.read(), [])

    second_batch = make_trades_df(
        spark,
        ("A", MONDAY, 2, 6.0, deadline - SECOND),
        ("A", MONDAY, 3, 99.0, deadline),
    )
    despite_crashes(lambda: job.process(second_batch, "second"))
    assert_rows_equal(job.read(), [("A", MONDAY, 5.0, 6.0, 5.0, 6.0)])
    assert_rows_equal(job.late.read().select("deal_id"), [(3,)])
    despite_crashes(job.finish)
    assert_rows_equal(
        job.read(),
        [("A", MONDAY, 5.0, 6.0, 5.0, 6.0), ("A", TUESDAY, 1.0, 1.0, 1.0, 1.0)],
    )


def test_drops_duplicates_and_quarantines_invalid_rows(
    spark, tmp_path, despite_crashes
):
    job = DistinctTrades(spark, str(tmp_path))
    job.process(make_trades_df(spark, ("A", MONDAY, 1, 5.0, MONDAY)), "first")
    second_batch = make_trades_df(
        spark,
        *(
            ("A", MONDAY, 1, price, WEDNESDAY)
            for price in (5.0, 6.0, None, float("nan"))
        ),
    )
    despite_crashes(lambda: job.process(second_batch, "second"))
    assert_rows_equal(
        job.read().select("price", "first_received"), [(5.0, MONDAY), (6.0, WEDNESDAY)]
    )
    assert job.unusable.read().count() == 2


def test_fix_is_matched_to_trade_that_arrives_later(spark, tmp_path, despite_crashes):
    job = FixMatcher(spark, str(tmp_path))
    trades = make_trades_df(
        spark, ("A", MONDAY, 1, 5.0), ("A", MONDAY - SECOND, 1, 4.0)
    )
    fixes = create_local_df(
        spark, [(7, 1, "cancel", None, TUESDAY)], SCHEMAS["trade_fixes"]
    )
    job.process(job.interleave(fixes, trades.limit(0)), "first")
    assert_rows_equal(job.read(), [(7, 1, "cancel", None, None, None)])
    despite_crashes(
        lambda: job.process(job.interleave(fixes.limit(0), trades), "second")
    )
    assert_rows_equal(job.read(), [(7, 1, "cancel", "A", MONDAY, 5.0)])


def test_late_trade_merges_two_bursts_across_midnight(spark, tmp_path):
    job = BurstCandles(spark, str(tmp_path))
    midnight = datetime(2019, 12, 24)
    job.process(
        make_trades_df(
            spark, ("A", midnight - MINUTE, 1, 1.0), ("A", midnight + MINUTE, 3, 3.0)
        ),
        "first",
    )
    assert job.read().count() == 2
    job.process(make_trades_df(spark, ("A", midnight, 2, 9.0)), "second")
    assert_rows_equal(
        job.read(), [("A", midnight - MINUTE, midnight + MINUTE, 1.0, 9.0, 1.0, 3.0)]
    )


def test_late_trade_updates_only_previous_close(spark, tmp_path):
    job = QuoteBoard(spark, str(tmp_path))
    for load_id, (ts, price) in enumerate(
        [(MONDAY, 1.0), (WEDNESDAY, 3.0), (TUESDAY, 2.0), (MONDAY + MINUTE, 1.5)]
    ):
        job.process(make_trades_df(spark, ("A", ts, load_id, price)), str(load_id))
    assert_rows_equal(
        job.read(), [("A", WEDNESDAY.date(), WEDNESDAY, 3.0, 3.0, 3.0, 3.0, 2.0)]
    )


def test_ingests_only_new_files_and_strict_mode_fails_on_malformed_lines(
    spark, tmp_path
):
    folder = tmp_path / "files"
    table_root = str(tmp_path / "table")
    folder.mkdir()
    stream = watch_trade_files(spark, str(folder))
    csv_text = "SYMBOL,MOMENT,PRICE_DEAL,ID_DEAL\nA,20191223100000000,1.5,1\n"
    (folder / "first.csv").write_text(csv_text)
    TradeIngest(spark, table_root, strict=True).catch_up(stream)
    (folder / "second.csv").write_text(f"{csv_text}made-up junk\n")
    with pytest.raises(StreamingQueryException, match="field_count"):
        TradeIngest(spark, table_root, strict=True).catch_up(stream)

    job = TradeIngest(spark, table_root)
    job.catch_up(stream)
    assert_rows_equal(job.read(), [("A", MONDAY, 1, 1.5, MONDAY.date(), 2)])
    assert_rows_equal(
        job.quarantine.read(), [("second.csv", 3, "field_count", "made-up junk")]
    )
