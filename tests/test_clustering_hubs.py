"""Test Markov clustering on a sparse graph with hubs, whose squared matrix is far larger before pruning than after."""

from __future__ import annotations

import numpy as np

from tests.comparison import assert_rows_equal
from tests.shuffles import counting_shuffles
from wickgrid.operators.markov_clustering import markov_clusters
from wickgrid.operators.matrix import CELL_SCHEMA
from wickgrid.sources.scratch import create_local_df

N_NODES = 400


def generate_edges_with_hubs() -> list[tuple[int, int, float]]:
    rng = np.random.default_rng(2)
    endpoints = [
        (i, j)
        for i in range(N_NODES)
        for j in (i % 3, *rng.integers(N_NODES, size=3).tolist())
    ]
    return [(i, j, rng.uniform(1, 9)) for i, j in endpoints]


def compute_reference_attractors(
    edges: list[tuple[int, int, float]], max_cells: int = 48
) -> list[tuple[int, int]]:
    def prune_and_normalize(flow, top_k, min_ratio):
        pruned = (
            flow
            * (flow >= np.sort(flow)[:, [-top_k]])
            * (flow >= min_ratio * flow.max(axis=1, keepdims=True))
        )
        return pruned / pruned.sum(axis=1, keepdims=True)

    weights = np.zeros((N_NODES, N_NODES))
    for i, j, v in edges:
        weights[i, j] += v
        weights[j, i] += v
    np.fill_diagonal(weights, weights.max(axis=1))
    prev_flow, flow = prune_and_normalize(weights, N_NODES, 0), prune_and_normalize(
        weights, max_cells, 0
    )
    while True:
        flow = prune_and_normalize((prev_flow @ flow) ** 2, max_cells, 0.01)
        if np.abs(flow - prev_flow)[flow > 0].max() <= 1e-4:
            return list(enumerate((flow > 0).argmax(axis=1).tolist()))
        prev_flow = flow


def test_pruned_cells_are_not_shuffled(spark, tmp_path):
    edges = generate_edges_with_hubs()
    with counting_shuffles(spark, tmp_path / "log") as shuffle_metrics:
        result_df = markov_clusters(create_local_df(spark, edges, CELL_SCHEMA))
    assert_rows_equal(
        result_df.select("node", "attractor"), compute_reference_attractors(edges)
    )
    assert 0 < shuffle_metrics["rows"] < 50 * len(edges)


def test_matches_reference_when_hubs_and_row_groups_exceed_block_size(spark):
    edges = generate_edges_with_hubs()
    session = spark.newSession()
    session.conf.set("spark.wickgrid.flowBlockCells", 60)
    result_df = markov_clusters(
        create_local_df(session, edges, CELL_SCHEMA), max_cells=6
    )
    assert_rows_equal(
        result_df.select("node", "attractor"),
        compute_reference_attractors(edges, max_cells=6),
    )
