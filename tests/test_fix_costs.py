"""Test that matching fixes costs little more than storing the trades, since few trades are ever corrected."""

from __future__ import annotations

from tests.comparison import assert_rows_equal
from tests.shuffles import counting_shuffles
from wickgrid.streaming.trades import FixMatcher

N_TRADES = 20_000


def test_unmatched_trades_are_shuffled_once_and_matches_are_deduplicated(
    spark, tmp_path
):
    ts_expr = "TIMESTAMP_NTZ '2019-12-23 11:00:00' + INTERVAL 1 SECOND * id"
    trades_df = spark.range(N_TRADES).selectExpr(
        "'A' AS symbol", f"{ts_expr} AS ts", "id AS deal_id", "double(id) AS price"
    )
    fixes_df = spark.range(0, N_TRADES, 1_000).selectExpr(
        "id AS fix_id", "id AS deal_id", "'cancel' AS kind", f"{ts_expr} AS issued"
    )
    job = FixMatcher(spark, str(tmp_path / "job"))
    duplicates_df = trades_df.filter("deal_id % 500 = 0")
    with counting_shuffles(spark, tmp_path / "log") as shuffle_metrics:
        job.process(
            job.interleave(fixes_df.union(fixes_df), trades_df.union(duplicates_df)),
            "first",
        )
    assert_rows_equal(
        job.read().select("fix_id", "price"),
        [(n, float(n)) for n in range(0, N_TRADES, 1_000)],
    )
    assert 0 < shuffle_metrics["rows"] < 1.1 * N_TRADES
