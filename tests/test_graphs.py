"""Test graph algorithms and the linear solver against brute-force reference implementations."""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict

import numpy as np
import pytest

from tests.comparison import (
    dense_to_cells,
    cells_to_dense,
    assert_rows_equal,
    fetch_rows,
)
from wickgrid.errors import NotConvergedError
from wickgrid.operators import graph, linear_system
from wickgrid.operators.markov_clustering import markov_clusters
from wickgrid.operators.matrix import CELL_SCHEMA
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.operators.shortest_paths import shortest_paths
from wickgrid.queries import graphs
from wickgrid.queries import sql_parts as sql
from wickgrid.sources.scratch import create_local_df


def fetch_positive_cells(tables_dir: str, matrix_name: str) -> list[tuple]:
    return fetch_rows(tables_dir, f"FROM {sql.matrix(matrix_name)} WHERE v > 0")


def test_connected_components_match_set_union_reference(spark, any_tables):
    component_by_node = {}
    for i, j, _ in fetch_positive_cells(any_tables, "links"):
        merged = component_by_node.get(i, {i}) | component_by_node.get(j, {j})
        component_by_node.update(dict.fromkeys(merged, merged))
    assert_rows_equal(
        graphs.connected_components(spark, any_tables),
        [
            (node, min(component), len(component))
            for node, component in component_by_node.items()
        ],
    )


def test_long_path_forms_single_component(spark):
    path_df = spark.range(3_000).selectExpr("id - 7 AS i", "id - 6 AS j", "1D AS v")
    assert_rows_equal(
        graph.connected_components(path_df).groupBy("component", "n_nodes").count(),
        [(-7, 3_001, 3_001)],
    )


def dijkstra(edges: list[tuple], sources: list[int]) -> list[tuple]:
    adjacency = defaultdict(list)
    for i, j, weight in edges:
        adjacency[i].append((j, weight))
    queue = sorted((0.0, i) for i in sources)
    distances = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbor, weight in adjacency[node]:
                heapq.heappush(queue, (distance + weight, neighbor))
    return list(distances.items())


def test_shortest_paths_match_dijkstra(spark, any_tables):
    sources = [i for i, j, _ in fetch_positive_cells(any_tables, "sources") if j == 0]
    assert_rows_equal(
        graphs.shortest_paths(spark, any_tables),
        dijkstra(fetch_positive_cells(any_tables, "links"), sources),
    )


def test_long_chains_need_far_fewer_matrix_products_than_hops(spark, monkeypatch):
    weights = np.random.default_rng(14).uniform(0.1, 2, (3, 3_000)).tolist()
    directed = [(n, n + 1, weight) for n, weight in enumerate(weights[0])] + [
        (10, 700, 3.0),
        (3_000, 5, 1.0),
    ]
    bidirectional = [
        (-n - reverse, -n - 1 + reverse, weights[1 + reverse][n])
        for n in range(3_000)
        for reverse in (0, 1)
    ]
    calls, original_terms = [], PreparedMatrix.terms
    monkeypatch.setattr(
        PreparedMatrix, "terms", lambda *args: calls.append(1) or original_terms(*args)
    )
    edges_df = create_local_df(spark, directed + bidirectional, CELL_SCHEMA)
    sources_df = create_local_df(spark, [(-2_000,)], "i bigint")
    assert_rows_equal(
        shortest_paths(edges_df, sources_df),
        dijkstra(directed + bidirectional, [-2_000]),
    )
    assert len(calls) < 40


def test_approx_row_sizes_of_cubed_matrix_are_within_tolerance(spark, any_tables):
    adjacency = defaultdict(set)
    for i, j, _ in fetch_positive_cells(any_tables, "links"):
        adjacency[i].add(j)
    exact = {
        i: len(
            {
                c
                for a in adjacency[i]
                for b in adjacency.get(a, ())
                for c in adjacency.get(b, ())
            }
        )
        for i in adjacency
    }
    estimates = dict(graphs.approx_power_row_sizes(spark, any_tables).collect())
    assert estimates == pytest.approx(
        {i: size for i, size in exact.items() if size}, rel=0.1, abs=1
    )


def test_markov_clustering_recovers_known_clusters(spark):
    groups = [range(start, start + 6) for start in (-6, 0, 10)]
    clique_edges = [
        (i, j, 1.0) for group in groups for i, j in itertools.combinations(group, 2)
    ]
    corner_cases = [
        (-1, 0, 0.5),
        (5, 10, 0.5),
        (50, 50, 1.0),
        (60, 61, 2.0),
        (0, 70, -1.0),
        (None, 0, 1.0),
        (0, 71, float("nan")),
    ]
    result_df = markov_clusters(
        graph.to_edges(create_local_df(spark, clique_edges + corner_cases, CELL_SCHEMA))
    )
    expected = [
        (node, group[0], len(group))
        for group in [*groups, [50], [60, 61]]
        for node in group
    ]
    assert_rows_equal(result_df.drop("attractor"), expected)


def test_large_cliques_and_star_each_form_one_cluster(spark):
    groups = [
        range(0, 60),
        range(60, 120),
        range(200, 400),
        range(400, 600),
        range(1_000, 11_000),
    ]
    clique_edges = [
        (i, j, 1.0)
        for group in groups[:-1]
        for i, j in itertools.combinations(group, 2)
    ]
    star_and_bridges = [(10_999, leaf, 1.0) for leaf in groups[-1][:-1]] + [
        (0, 60, 1.0),
        (399, 400, 1.0),
    ]
    result_df = markov_clusters(
        create_local_df(spark, clique_edges + star_and_bridges, CELL_SCHEMA)
    )
    assert_rows_equal(
        result_df.select("node", "cluster"),
        [(node, group[0]) for group in groups for node in group],
    )


@pytest.mark.parametrize(
    ("query", "cells"),
    [
        (graphs.markov_clustering, sql.matrix("links")),
        (
            graphs.peer_groups,
            "(SELECT i, j, sum(v) AS v FROM peer_links WHERE j = j AND isfinite(v) GROUP BY ALL)",
        ),
    ],
    ids=["links", "peers"],
)
def test_markov_clustering_agrees_with_unpruned_dense_reference(
    spark, small_tables, query, cells
):
    edges = fetch_rows(small_tables, f"FROM {cells} WHERE v > 0")
    flow, nodes, _ = cells_to_dense(
        [(node, node, 0.0) for edge in edges for node in edge[:2]] + edges
    )
    flow = flow + flow.T
    np.fill_diagonal(flow, flow.max(axis=1))
    for _ in range(40):
        flow /= flow.sum(axis=1, keepdims=True)
        flow = (flow @ flow) ** 2
    cluster_by_node = dict(
        query(spark, small_tables).select("node", "cluster").collect()
    )
    labelings = [
        (flow > 1e-9).argmax(axis=1),
        np.array([cluster_by_node[node] for node in nodes]),
    ]
    expected, actual = (labels[:, None] == labels for labels in labelings)
    assert (expected & actual).sum() > 0.9 * (expected | actual).sum()


def test_stored_linear_system_is_solved_within_tolerance(spark, medium_tables):
    matrix, row_ids, _ = cells_to_dense(
        fetch_rows(medium_tables, f"FROM {sql.matrix('coeffs')}")
    )
    rhs_by_row = dict(
        fetch_rows(medium_tables, f"SELECT i, v FROM {sql.matrix('rhs')}")
    )
    rhs = np.array([rhs_by_row.get(i, 0.0) for i in row_ids])
    solution = dict(graphs.solve_linear_system(spark, medium_tables).collect())
    assert sorted(solution) == row_ids
    assert (
        np.abs(matrix @ [solution[i] for i in row_ids] - rhs).max()
        <= 1e-6 * np.abs(rhs).max()
    )


def solve_dense_system(spark, matrix, rhs, **options):
    return linear_system.solve(
        dense_to_cells(spark, matrix),
        dense_to_cells(spark, np.c_[rhs]).drop("j"),
        **options,
    )


def test_solver_converges_quickly_with_marginal_diagonal_dominance(spark):
    rng = np.random.default_rng(3)
    matrix = -rng.random((30, 30)) * (1 - np.eye(30))
    rhs = rng.random(30)
    matrix = (matrix - np.diag(1.001 * matrix.sum(axis=1))) * rng.choice(
        [-1, 1, 10], (30, 1)
    )
    solution = solve_dense_system(spark, matrix, rhs, max_sweeps=60)
    residual = np.abs(
        matrix @ [x for _, x in sorted(solution.unknowns.collect())] - rhs
    ).max()
    assert (
        residual == pytest.approx(solution.residual, abs=1e-10)
        and residual <= 1e-6 * rhs.max()
    )
    with pytest.raises(NotConvergedError):
        solve_dense_system(spark, matrix, rhs, max_sweeps=1)


@pytest.mark.parametrize(
    ("matrix", "rhs"), [([[1, 1], [0, 1]], [1, 1]), ([[2, 1]], [1]), ([[2]], [1, 1])]
)
def test_solver_returns_none_without_strict_diagonal_dominance(spark, matrix, rhs):
    assert solve_dense_system(spark, matrix, rhs) is None


def test_zero_rhs_gives_zero_solution(spark):
    assert_rows_equal(
        solve_dense_system(spark, [[2, 1], [1, -3]], [0, 0]).unknowns,
        [(0, 0.0), (1, 0.0)],
    )
