"""Tests for scaling to large, skewed data: key salting, segmented windows, predicate pushdown and shuffle counts."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, assert_tables_equal, get_physical_plan
from wickgrid.operators import joins, series
from wickgrid.operators.matrix import transpose
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.operators.product import cell_products
from wickgrid.queries import candle_analysis, candles, market, products
from wickgrid.sources import scratch
from wickgrid.sources.ordered_files import write_sorted_files
from wickgrid.sources.scratch import create_local_df
from wickgrid.sources.text_files import read_lines


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key and one row has a null key."""
    return spark.range(300).selectExpr(
        "CASE WHEN id = 1 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE id END AS key", "id"
    )


@pytest.mark.usefixtures("tiny_limits")
def test_hot_key_is_salted_and_other_keys_are_not_replicated(skewed):
    hot_keys = joins.materialize_hot_keys(skewed, ["key"])
    assert_rows_equal(hot_keys, [(0, 25)])
    assert (
        joins.salt_rows(skewed, hot_keys, ["key"])
        .groupBy("key", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 12
    )
    assert (
        joins.replicate_across_salts(
            skewed.filter("key != 0"), hot_keys, ["key"]
        ).count()
        == 199
    )


@pytest.mark.usefixtures("tiny_limits")
def test_salt_ignores_float_values_that_may_change_on_retry(skewed):
    hot_keys = joins.find_hot_keys(skewed, ["key"])
    first_df, retried_df = (
        joins.salt_rows(skewed.withColumn("v", F.lit(v)), hot_keys, ["key"]).drop("v")
        for v in (0.3, 0.1 + 0.2)
    )
    assert_tables_equal(first_df.toArrow(), retried_df.toArrow())


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "-id AS found")
    assert_tables_equal(
        joins.SizedLookup(lookup_df, ["key"]).join(skewed, how).toArrow(),
        skewed.join(lookup_df, "key", how).toArrow(),
    )


@pytest.mark.usefixtures("tiny_limits")
def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(skewed):
    right_df = skewed.withColumnRenamed("id", "other_id")
    assert_tables_equal(
        joins.salted_product_join(skewed, right_df, ["key"]).toArrow(),
        skewed.join(right_df, "key").toArrow(),
    )


def test_small_input_with_large_product_is_not_coalesced_into_one_partition(spark):
    column_vector = (
        spark.range(3_000).selectExpr("id AS i", "0L AS j", "1D AS v").distinct()
    )
    terms = cell_products(column_vector, transpose(column_vector.filter("i < 2500")))
    partition_sizes = [
        count for _, count in terms.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 7_500_000
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


@pytest.mark.usefixtures("tiny_limits")
def test_segments_stay_small_when_all_rows_share_one_timestamp(spark):
    same_ts_df = spark.range(100).selectExpr("'A' AS symbol", "0 AS ts", "id")
    segmented_df, spec = series.split_into_segments(
        same_ts_df, ["symbol"], ["ts", "id"]
    )
    assert (
        segmented_df.groupBy(spec.stretch).count().agg(F.max("count")).first()[0] <= 7
    )
    assert_rows_equal(
        series.with_preceding_sum(segmented_df, spec, total=F.col("id")).select(
            "id", "total"
        ),
        [(n, sum(range(n))) for n in range(100)],
    )


@pytest.mark.parametrize("decay", [0.5, 0.999])
def test_decayed_sums_propagate_large_value_across_many_blocks(spark, decay):
    terms = [1e150, *np.random.default_rng(0).uniform(1, 2, 1_500).tolist()]
    df = create_local_df(
        spark,
        [("A", *row) for row in enumerate(terms)],
        "symbol string, position bigint, term double",
    )
    expected, total = [], 0.0
    for position, term in enumerate(terms):
        total = decay * total + term
        expected.append((position, total))
    assert_rows_equal(
        series.with_decayed_sums(df, ["symbol"], total=(decay, F.col("term"))).select(
            "position", "total"
        ),
        expected,
    )


def test_lookback_crosses_day_and_block_boundaries(spark):
    rows = [("A", datetime(2019, 1, 1) + timedelta(hours=7 * n), n) for n in range(700)]
    df = create_local_df(spark, rows, "symbol string, moment timestamp_ntz, n bigint")
    lagged_df = series.with_lookback_columns(
        df,
        series.candle_series(),
        300,
        lambda window: {"then": F.lag("n", 300).over(window)},
    )
    assert_rows_equal(
        lagged_df.select("n", "then"),
        [(n, n - 300 if n >= 300 else None) for n in range(700)],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "big": [f"line {n}" * (n % 5) for n in range(1, 3_000)],
        "small": ["first", "second"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    lines_df = read_lines(session, [str(tmp_path)], header=F.upper)
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 5
    expected = [
        (name, n, line, lines[0].upper())
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]
    assert_rows_equal(
        lines_df.select("file_name", "line_no", "line", "header"), expected
    )


def test_read_lines_pins_splits_without_changing_session_config(spark, tmp_path):
    (tmp_path / "file").write_text("line\n" * 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    partition_ids = (
        read_lines(session, [str(tmp_path)]).select(F.spark_partition_id()).distinct()
    )
    assert (
        partition_ids.sparkSession is session
        and session.conf.get("spark.sql.files.minPartitionNum", None) is None
    )
    n_partitions = partition_ids.count()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 3 * n_partitions)
    assert partition_ids.count() == n_partitions


def test_candles_use_one_shuffle_with_predicate_pushdown_and_column_pruning(
    spark, small_tables
):
    plan = get_physical_plan(candles.build_candles(spark, small_tables))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_min" in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts", plan)
    assert (
        "ReadSchema: struct<deal_id:bigint,symbol:string,ts:timestamp_ntz,price:double>"
        in plan
    )


@pytest.mark.parametrize(
    "query", [products.product_top_k_per_row, market.daily_top_movers]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, small_tables, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, small_tables))
    )


def get_final_plan_operators(df) -> list[str]:
    """Execute the query and return the operator names in its final adaptive plan."""
    df.collect()
    return re.findall(
        r"(\w+(?: parquet)?) +(?:\w+ )*\(\d+\)",
        get_physical_plan(df).partition("\n+- == Initial Plan")[0],
    )


@pytest.mark.parametrize(
    ("query", "n_inputs"),
    [(candle_analysis.macd_signals, 1), (products.multiply_sparse, 2)],
)
def test_counting_keys_and_segments_adds_no_extra_scan(
    spark, small_tables, query, n_inputs
):
    # A reused scan is not listed if the branch that first ran it was empty, so there may be fewer scans than inputs.
    assert (
        0
        < get_final_plan_operators(query(spark, small_tables)).count("Scan parquet")
        <= n_inputs
    )


@pytest.mark.usefixtures("tiny_limits")
def test_prepared_matrix_is_not_reshuffled(spark, skewed):
    vector = spark.range(300).selectExpr("id AS i", "1D AS x")
    with PreparedMatrix(skewed.selectExpr("id AS i", "key AS j", "2D AS v")) as matrix:
        plan = get_physical_plan(matrix.times(matrix.times(vector)))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*ENSURE_REQUIREMENTS", plan
    )
    assert len(shuffle_inputs) == 4 and not any(
        " v#" in columns for columns in shuffle_inputs
    )


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in scratch.stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_scratch_root_falls_back_to_warehouse_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs://cluster/warehouse"},
        sparkContext=context,
    )
    assert scratch.get_scratch_root(session).startswith("hdfs://cluster/warehouse/")


def test_cleanup_deletes_only_staged_tables_not_marked_to_keep(spark, tmp_path):
    with scratch.workspace() as keep_outer:
        stored_df = scratch.store(spark.range(3), str(tmp_path / "mine"))
        with scratch.workspace() as keep_inner:
            tables = [
                stored_df,
                keep_inner(scratch.stage(stored_df)),
                scratch.stage(stored_df),
            ]
        tables.append(keep_outer(scratch.stage(tables[1])))
        scratch.release(stored_df, None)
    files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
    assert [file.exists() for file in files] == [True, False, False, True]


def test_single_output_file_is_sorted_and_formatted_in_parallel(spark, tmp_path):
    df = spark.range(50_000).selectExpr("xxhash64(id) AS key")
    write_sorted_files(
        df,
        str(tmp_path / "out"),
        ["key"],
        F.concat_ws(",", "key", F.spark_partition_id()),
        1,
    )
    (file,) = (tmp_path / "out").glob("part-*")
    keys, partition_ids = zip(
        *(map(int, line.split(",")) for line in file.read_text().splitlines())
    )
    assert (
        list(keys) == sorted(key for (key,) in df.collect())
        and len(set(partition_ids)) == 8
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 jobs"):
        scratch.collect_at_most(spark.range(3), 2, "jobs")
