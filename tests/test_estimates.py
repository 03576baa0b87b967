"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparison import (
    dense_to_cells,
    cells_to_dense,
    assert_rows_equal,
    assert_tables_equal,
    fetch_rows,
)
from wickgrid.operators import market as market_operators
from wickgrid.operators import product_estimates
from wickgrid.operators.matrix import sum_partials
from wickgrid.queries import market, products
from wickgrid.queries import sql_parts as sql

FROM_VALID_TRADES_SQL = "FROM trades WHERE symbol IS NOT NULL AND ts IS NOT NULL"


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, any_tables):
    groups = fetch_rows(
        any_tables,
        f"SELECT symbol, ts::DATE, list(price) {FROM_VALID_TRADES_SQL} AND isfinite(price) GROUP BY ALL",
    )
    actual = {
        tuple(row[:2]): row[2:]
        for row in market.approx_price_quantiles(spark, any_tables).collect()
    }
    assert len(actual) == len(groups)
    for symbol, date, prices in groups:
        (n, *quantiles), prices = actual[symbol, date], np.array(prices)
        assert n == len(prices) and quantiles == sorted(quantiles)
        for probability, value in zip([0.05, 0.25, 0.5, 0.75, 0.95], quantiles):
            assert value in prices
            assert (prices < value).sum() <= (probability + 0.01) * n + 1
            assert (prices <= value).sum() >= (probability - 0.01) * n - 1


def test_approx_distinct_deals_are_within_tolerance_for_every_grouping_set(
    spark, any_tables
):
    exact = fetch_rows(
        any_tables,
        f"SELECT symbol, ts::DATE AS day, count(*), count(DISTINCT deal_id) {FROM_VALID_TRADES_SQL} GROUP BY CUBE (symbol, day)",
    )
    actual = {
        tuple(row[:2]): row[2:]
        for row in market.approx_distinct_deals(spark, any_tables).collect()
    }
    assert actual == {
        (symbol, day): (n_rows, pytest.approx(n_deals, rel=0.03, abs=1))
        for symbol, day, n_rows, n_deals in exact
    }


def test_distinct_estimate_is_invariant_to_duplicates_and_row_order(spark):
    deals_df = spark.range(40_000, numPartitions=1).selectExpr(
        "'A' AS symbol", "TIMESTAMP_NTZ '2019-12-24' AS ts", "id AS deal_id"
    )
    duplicated_df = deals_df.union(deals_df.filter("deal_id % 3 = 0")).repartition(5)
    reversed_df = deals_df.sortWithinPartitions("deal_id", ascending=False)
    estimates = {
        row.n_deals
        for df in (deals_df, duplicated_df, reversed_df)
        for row in market_operators.distinct_deal_counts(df).collect()
    }
    assert list(estimates) == [pytest.approx(40_000, rel=0.03)]


def assert_similar_pairs(result_df, dense, columns):
    normalized = dense / np.maximum(np.linalg.norm(dense, axis=0), 1e-300)
    exact = {
        (columns[a], columns[b]): cosine
        for (a, b), cosine in np.ndenumerate(normalized.T @ normalized)
        if a < b
    }
    estimates = {(j1, j2): cosine for j1, j2, cosine in result_df.collect()}
    assert {pair for pair, cosine in exact.items() if cosine >= 0.12} <= set(estimates)
    assert estimates == {
        pair: pytest.approx(exact[pair], rel=0.2) for pair in estimates
    }
    assert estimates


def test_similar_columns_on_stored_ratings(spark, any_tables):
    dense, _, columns = cells_to_dense(
        fetch_rows(any_tables, f"FROM {sql.matrix('scores')}")
    )
    assert_similar_pairs(
        products.approx_similar_columns(spark, any_tables), dense, columns
    )


def test_similar_columns_on_input_large_enough_to_trigger_sampling(spark):
    rng = np.random.default_rng(4)
    dense = rng.normal(size=(40_000, 5)) + rng.normal(size=(40_000, 1)) * [
        1.0,
        0.2,
        0.5,
        0.0,
        -1.0,
    ]
    assert_similar_pairs(
        product_estimates.find_similar_columns(dense_to_cells(spark, dense)),
        dense,
        range(5),
    )


def test_cosine_terms_prunes_dense_rows_without_losing_similar_pairs(spark):
    rng = np.random.default_rng(15)
    dense = rng.uniform(1, 5, (9_000, 1_500)) * (rng.random((9_000, 1_500)) < 0.002)
    dense[0], dense[1, ::2] = rng.uniform(1, 3, 1_500), rng.normal(size=750)
    dense[2:, :5] = 0
    normalized = dense / np.linalg.norm(dense, axis=0)
    exact = np.triu(normalized.T @ normalized, 1)
    terms_df = product_estimates.cosine_terms(dense_to_cells(spark, normalized), 0.1)
    expected_df = dense_to_cells(spark, exact * (exact >= 0.1))
    assert_tables_equal(
        sum_partials(terms_df).filter("v >= 0.1").toArrow(), expected_df.toArrow()
    )
    assert terms_df.count() < 0.1 * sum(
        n * (n - 1) // 2 for n in np.count_nonzero(dense, axis=1)
    )


@pytest.mark.usefixtures("tiny_limits")
def test_product_check_reports_mismatched_rows_and_tolerates_rounding_error(spark):
    rng = np.random.default_rng(5)
    left = 100 * rng.normal(size=(12, 8))
    right = 100 * rng.normal(size=(8, 30))
    left[4] = 0
    product = left @ right + 9e-10
    product[1, 7] += 0.002
    product[2, [0, 1]] += [1, -1]
    product[3], product[4, 9], product[5, 5] = 0, 1, np.nan
    result_df = product_estimates.find_mismatched_product_rows(
        *(dense_to_cells(spark, values) for values in (left, right, product))
    )
    assert_rows_equal(result_df, [(1,), (2,), (3,), (4,), (5,)])
