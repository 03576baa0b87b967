"""Tests for the mixing schedule against a sequential earliest-deadline-first reference, and for its deviation bound."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from wickgrid.llm import queries
from wickgrid.llm.mixing import (
    MixTargets,
    mix_sources,
    schedule_sources,
    compute_tempered_targets,
)


def corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(doc_id, "x" * (doc_id % 7), source) for doc_id, source in enumerate(sources)],
    )


def compute_expected_schedule(weights, n_blocks):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    n_scheduled = Counter()
    for slot in itertools.count():
        released_sources = [
            source
            for source, share in shares.items()
            if math.floor(n_scheduled[source] / share) <= slot
        ]
        source = min(
            released_sources,
            key=lambda source: math.ceil((n_scheduled[source] + 1) / shares[source]),
        )
        if n_scheduled[source] == n_blocks[source]:
            return
        yield slot, source, n_scheduled[source]
        n_scheduled[source] += 1
        assert all(
            abs(n_scheduled[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize(
    "weights",
    [[5, 3, 2], [40, *[1] * 12], random.Random(12).sample(range(1, 60), 7), [1]],
)
def test_blocks_follow_earliest_deadline_first(spark, weights):
    weights = {f"s{i}": weight for i, weight in enumerate(weights)}
    sizes = {
        source: 8 * weight + i for i, (source, weight) in enumerate(weights.items())
    }
    schedule_df = schedule_sources(
        corpus(spark, sizes), MixTargets(weights), block_size=3
    )
    expected = list(
        compute_expected_schedule(
            weights, {source: math.ceil(size / 3) for source, size in sizes.items()}
        )
    )
    assert_rows_equal(
        schedule_df.filter("selected").select("slot", "source", "block").distinct(),
        expected,
    )
    rows = schedule_df.collect()
    assert (
        len({(row.slot, row.block_offset) for row in rows})
        == len(rows)
        == sum(sizes.values())
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_mixed_ids(docs, seed):
        return [
            row.doc_id
            for row in mix_sources(
                docs, MixTargets({"a": 2, "b": 1}), 1, seed=seed
            ).collect()
        ]

    docs = corpus(spark, {"a": 60, "b": 30})
    assert (
        collect_mixed_ids(docs, 0)
        == collect_mixed_ids(docs.repartition(7), 0)
        != collect_mixed_ids(docs, 1)
    )
    assert [doc_id < 60 for doc_id in collect_mixed_ids(docs, 0)] == [
        True,
        True,
        False,
    ] * 30


def test_supports_block_size_in_characters(spark):
    docs = corpus(spark, {"a": 300, "b": 300})
    mixed_df = mix_sources(
        docs, MixTargets({"a": 3, "b": 1}), block_size=10, size=F.col("n_chars")
    )
    char_counts = Counter()
    for row in mixed_df.collect():
        char_counts[row.source] += row.n_chars or 1
        assert abs(char_counts["b"] - char_counts.total() / 4) < 10 + 6
    assert char_counts["a"] > 900


def test_tempering_downsamples_large_source_and_preserves_small_sources(spark):
    small_sources = {"mid": 76, None: 10, **{f"tiny{i}": 2 for i in range(7)}}
    docs = corpus(spark, {"hot": 900, **small_sources})
    targets_df = compute_tempered_targets(docs)
    expected_quotas = [("hot", 300), *small_sources.items()]
    assert_rows_equal(targets_df, expected_quotas)
    assert_rows_equal(
        mix_sources(docs, targets_df).groupBy("source").count(), expected_quotas
    )


def test_sources_below_mean_size_are_not_downsampled_in_large_corpus(spark):
    small_sources = {"mid": 1_003, "few": 11, "": 2, None: 1}
    docs = corpus(spark, {"a": 20_000, "b": 8_983, **small_sources})
    mixed_df = mix_sources(docs, compute_tempered_targets(docs))
    assert_rows_equal(
        mixed_df.groupBy("source").count(),
        [("a", 10_000), ("b", 6_702), *small_sources.items()],
    )


def test_every_prefix_tracks_target_shares_with_thousands_of_sources(spark):
    sizes = {f"host{i}": 30 if i % 3 == 0 else 10 for i in range(3_000)}
    quotas = {source: min(size, 23) for source, size in sizes.items()}
    docs = corpus(spark, sizes)
    rows = (
        schedule_sources(docs, compute_tempered_targets(docs))
        .filter("selected")
        .collect()
    )
    assert Counter(row.source for row in rows) == quotas
    blocks = sorted(
        {(row.slot, row.source, row.block, row.target_share) for row in rows}
    )
    assert [slot for slot, *_ in blocks] == list(range(7_000))
    for slot, source, block, target_share in blocks:
        share = Fraction(math.ceil(quotas[source] / 8), 7_000)
        assert target_share == float(share)
        assert abs(block - share * slot) < 1 and abs(block + 1 - share * (slot + 1)) < 1


@pytest.mark.parametrize("spread", [False, True])
def test_quotas_follow_earliest_deadline_first(spark, request, spread):
    if spread:
        request.getfixturevalue("tiny_limits")
    sizes = {f"s{i:02}": size for i, size in enumerate([170, 1, 1, 61, *range(1, 20)])}
    docs = corpus(spark, sizes)
    schedule_df = schedule_sources(
        docs, compute_tempered_targets(docs, exponent=1), block_size=1
    )
    assert_rows_equal(
        schedule_df.filter("selected").select("slot", "source", "block"),
        list(compute_expected_schedule(sizes, sizes)),
    )


def test_sample_data_sources_have_equal_shares_and_are_fully_selected(
    spark, medium_tables
):
    result_df = queries.source_schedule(spark, medium_tables)
    assert_rows_equal(
        result_df.groupBy("target_share", "selected").count(), [(0.05, True, 1_000)]
    )


def test_schedules_all_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (50, "unwanted", "spam")])
    )
    targets = MixTargets({"web": 3, "books": 1, "spam": 0, "absent": 5}, others=1)
    mixed_df = mix_sources(docs, targets, block_size=1)
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source", "slot"),
        [(*row, "extra") for row in make_edge_case_rows()],
    )
    excluded_df = schedule_sources(docs, targets, block_size=1).filter("NOT selected")
    assert_rows_equal(
        excluded_df.select("doc_id", "slot", "`a.b`"), [(50, None, "extra")]
    )


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}, {"a": 10**6}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="whole numbers"):
        MixTargets(weights)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert_rows_equal(mix_sources(docs, compute_tempered_targets(docs)), [])
