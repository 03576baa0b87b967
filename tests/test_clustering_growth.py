"""Test that Markov clustering scales by task count rather than task size and stops shuffling finalized rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.shuffles import counting_shuffles
from tests.test_clustering_hubs import (
    compute_reference_attractors,
    generate_edges_with_hubs,
)
from wickgrid.operators.flow_blocks import (
    to_flow_rows,
    mark_needed_rows,
    expand_and_inflate_rows,
)
from wickgrid.operators.markov_clustering import markov_clusters
from wickgrid.operators.matrix import CELL_SCHEMA
from wickgrid.sources.scratch import create_local_df, stage


def stage_matrix_rows(spark, cells):
    return stage(
        to_flow_rows(
            create_local_df(spark, cells, CELL_SCHEMA).selectExpr("*", "0D AS change")
        )
    )


def test_tasks_stay_small_with_few_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    rng = np.random.default_rng(4)
    n_nodes = 4_000
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.wickgrid.flowBlockCells", 128)
    cells = [
        (i, j, rng.random())
        for i in range(n_nodes)
        for j in rng.choice(n_nodes, 8, False).tolist()
    ]
    rows_df = stage_matrix_rows(session, cells)
    with counting_shuffles(session, tmp_path / "log") as shuffle_metrics:
        squared_df = stage(expand_and_inflate_rows(rows_df, len(cells), 2.0, 48, 0.01))
    assert squared_df.count() == n_nodes
    assert 0 < shuffle_metrics["task_bytes"] < shuffle_metrics["bytes"] / 8


def test_converged_clusters_are_not_shuffled_in_later_iterations(spark, tmp_path):
    hub_edges = generate_edges_with_hubs()
    nodes = range(1_000, 41_000)
    star_edges = [(node, node - node % 4, 1.0) for node in nodes]
    with counting_shuffles(spark, tmp_path / "log") as shuffle_metrics:
        result_df = markov_clusters(
            create_local_df(spark, hub_edges + star_edges, CELL_SCHEMA)
        )
    assert_rows_equal(
        result_df.select("node", "attractor"),
        compute_reference_attractors(hub_edges) + [edge[:2] for edge in star_edges],
    )
    assert 0 < shuffle_metrics["bytes"] < 650 * len(star_edges)


def test_unconverged_and_reachable_rows_are_marked_needed(spark):
    # Row 0 is unchanged by this iteration, but the rows it has edges to do change.
    cycle_with_source = [(0, 1, 0.5), (0, 2, 0.5), (1, 2, 1.0), (2, 1, 1.0)]
    chain = [(10, 11, 1.0), (11, 12, 1.0), (12, 13, 1.0), (13, 13, 1.0), (14, 13, 1.0)]
    identical_rows = [(i, j, 0.5) for i in (20, 21, 22) for j in (20, 21)]
    cells = cycle_with_source + chain + identical_rows
    marked_df = mark_needed_rows(
        stage(
            expand_and_inflate_rows(
                stage_matrix_rows(spark, cells), len(cells), 2.0, 48, 0.01
            )
        )
    )
    unconverged = (0, 1, 2, 10, 11)
    reachable = (12, 13)
    finalized = (14, 20, 21, 22)
    expected = [
        (i, i not in unconverged, i not in finalized)
        for i in unconverged + reachable + finalized
    ]
    assert_rows_equal(marked_df.select("i", "is_settled", "is_needed"), expected)


@pytest.mark.parametrize(
    ("node_type", "nodes"),
    [
        ("int", [-7, 0, 1, 2**31 - 1]),
        ("bigint", [-(2**63), -1, 2**53 + 1, 2**63 - 1]),
        ("string", ["", "a", "b", "é"]),
    ],
)
def test_node_ids_are_preserved_exactly(spark, node_type, nodes):
    a, b, c, d = nodes
    result_df = markov_clusters(
        create_local_df(
            spark, [(a, b, 1.0), (c, d, 2.0)], f"i {node_type}, j {node_type}, v double"
        )
    )
    assert dict(result_df.select("node", "cluster").collect()) == {
        a: a,
        b: a,
        c: c,
        d: c,
    }
