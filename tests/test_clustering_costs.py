"""Test that Markov clustering shuffles matrix rows, not the far more numerous partial products of the square."""

from __future__ import annotations

import itertools

import numpy as np

from tests.comparison import assert_rows_equal
from tests.shuffles import counting_shuffles
from wickgrid.operators.markov_clustering import markov_clusters
from wickgrid.operators.matrix import CELL_SCHEMA
from wickgrid.sources.scratch import create_local_df


def test_clique_rows_are_not_shuffled_once_per_member(spark, tmp_path):
    rng = np.random.default_rng(1)
    cliques = rng.permutation(360).reshape(6, 60).tolist()
    edges = [
        (i, j, rng.uniform(1, 2))
        for clique in cliques
        for i, j in itertools.combinations(clique, 2)
    ]
    with counting_shuffles(spark, tmp_path / "log") as shuffle_metrics:
        result_df = markov_clusters(create_local_df(spark, edges, CELL_SCHEMA))
    assert_rows_equal(
        result_df.select("node", "cluster"),
        [(node, min(clique)) for clique in cliques for node in clique],
    )
    assert 0 < shuffle_metrics["bytes"] < 1_500 * len(edges)
