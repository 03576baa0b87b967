"""Markov clustering (van Dongen, 2000): expand, inflate and prune a flow matrix until it converges."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickgrid import tuning
from wickgrid.errors import NotConvergedError
from wickgrid.operators.flow_blocks import (
    to_flow_rows,
    mark_needed_rows,
    spread,
    expand_and_inflate_rows,
)
from wickgrid.operators.graph import add_reverse_edges, normalize_rows
from wickgrid.operators.joins import SizedLookup, salted_lookup_join
from wickgrid.operators.matrix import sum_partials
from wickgrid.sources.scratch import release, stage, stage_with_metrics, workspace

# Splitting off converged rows costs about one iteration, so wait until the unconverged cell count drops by this factor.
_SHRINK_FACTOR = 4


class _FlowState(NamedTuple):
    """Staged flow rows with their total cell count, the cell count of unconverged rows, and the maximum change."""

    rows: DataFrame
    n_cells: int
    n_unsettled: int
    change: float


def _add_self_loops(undirected_edges: DataFrame) -> DataFrame:
    """Give each node a self-loop with the node's maximum edge weight, replacing any existing self-loop."""
    self_loops = (
        undirected_edges.groupBy("i")
        .agg(F.max("v").alias("v"))
        .select("i", F.col("i").alias("j"), "v")
    )
    return undirected_edges.filter("i != j").union(self_loops)


def _prune_flow(flow: DataFrame, max_cells: int, min_ratio: float) -> DataFrame:
    """Keep the largest cells of each row and renormalize them to sum to 1.

    Ties (up to rounding) are broken by the smallest node ID, so all members of a large dense group keep the same nodes.
    """
    row_window = Window.partitionBy("i")
    v = F.col("v")
    rank = F.row_number().over(row_window.orderBy(v.cast("float").desc(), "j"))
    top_cells = flow.withColumn("place", rank).filter(F.col("place") <= max_cells)
    pruned = top_cells.withColumn(
        "is_kept", v >= min_ratio * F.max(v).over(row_window)
    ).filter("is_kept")
    return pruned.withColumn("v", v / F.sum(v).over(row_window)).drop(
        "place", "is_kept"
    )


def _expand_and_inflate_cells(
    first_hop: DataFrame, rows: DataFrame, inflation: float, max_cells: int
) -> DataFrame:
    """Compute the inflated two-hop flow, with the previous flow as ``before``. First-hop rows may have any length."""
    next_hop = rows.select(
        F.col("i").alias("via"),
        *(F.slice(f"{name}s", 1, max_cells).alias(name) for name in "jv"),
    )
    next_hop = next_hop.withColumn(
        "total", F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x)
    )
    two_hops = salted_lookup_join(
        first_hop.selectExpr("i", "j AS via", "v AS share"), next_hop, ["via"]
    )
    terms = two_hops.select("i", "share", "total", F.inline(F.arrays_zip("j", "v")))
    terms = terms.selectExpr("i", "j", "share * (v / total) AS v", "0D AS before")
    cells = terms.union(
        first_hop.selectExpr("i", "j", "0D AS v", "v AS before")
    ).groupBy("i", "j")
    return cells.agg(
        F.pow(F.sum("v"), inflation).alias("v"), F.sum("before").alias("before")
    )


def _stage_flow(rows: DataFrame) -> _FlowState:
    size = F.size("js")
    rows, metrics = stage_with_metrics(
        rows,
        n_cells=F.sum(size),
        n_unsettled=F.sum(F.when(~F.col("is_settled"), size)),
        change=F.max("change"),
    )
    return _FlowState(
        rows,
        metrics["n_cells"] or 0,
        metrics["n_unsettled"] or 0,
        metrics["change"] or 0.0,
    )


def _split_converged_rows(flow: _FlowState) -> tuple[_FlowState, DataFrame]:
    """Split a flow into the active rows that later iterations need and the converged rows that they do not."""
    marked, metrics = stage_with_metrics(
        mark_needed_rows(flow.rows),
        n_cells=F.sum(F.when(F.col("is_needed"), F.size("js"))),
    )
    release(flow.rows)
    active = marked.filter("is_needed").drop("is_needed")
    return flow._replace(rows=active, n_cells=metrics["n_cells"] or 0), marked.filter(
        "NOT is_needed"
    ).drop("is_needed")


def _run_first_iteration(
    edges: DataFrame, inflation: float, max_cells: int, min_ratio: float
) -> _FlowState:
    """Run the only iteration that starts from unpruned rows. Hub rows too long for a block are expanded cell-wise."""
    with workspace() as retain:
        undirected_edges, metrics = stage_with_metrics(
            sum_partials(add_reverse_edges(edges)), n_cells=F.count("*")
        )
        is_hub = F.col("count") > tuning.FLOW_BLOCK_CELLS.of(edges)
        hubs = SizedLookup(
            undirected_edges.groupBy("i").count().filter(is_hub).select("i"), ["i"]
        )
        block_cells = _add_self_loops(undirected_edges)
        if hubs.n_rows:
            hub_cells = stage(
                normalize_rows(_add_self_loops(hubs.join(undirected_edges, "semi")))
            )
            block_cells = hubs.join(block_cells, "anti").unionByName(
                _prune_flow(hub_cells, max_cells, 0.0)
            )
        rows, n_cells, *_ = _stage_flow(
            to_flow_rows(
                spread(block_cells, metrics["n_cells"], "i").withColumn(
                    "change", F.lit(0.0)
                )
            )
        )
        inflated = expand_and_inflate_rows(
            rows, n_cells, inflation, max_cells, min_ratio
        )
        if hubs.n_rows:
            # A hub's pruned row is used only as a second hop; its own expansion starts from all of its edges.
            cells = _prune_flow(
                _expand_and_inflate_cells(hub_cells, rows, inflation, max_cells),
                max_cells,
                min_ratio,
            )
            hub_rows = to_flow_rows(
                cells.withColumn("change", F.abs(F.col("v") - F.col("before")))
            )
            inflated = inflated.join(hubs.hinted(), "i", "anti").unionByName(hub_rows)
        # Reset convergence: blocks saw only the largest cells of long rows, which cannot prove that two rows are equal.
        flow = _stage_flow(inflated.withColumn("is_settled", F.lit(False)))
        retain(flow.rows)
        return flow


def markov_clusters(
    edges: DataFrame,
    inflation: float = 2.0,
    max_cells: int = 48,
    min_ratio: float = 0.01,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign each ``node`` a ``cluster`` (its smallest node ID), with the cluster's ``n_nodes`` and ``attractor``.

    Higher ``inflation`` gives smaller clusters. Pruning is relative to each row: it keeps the ``max_cells`` largest
    flows that are at least ``min_ratio`` of the row maximum, so even a high-degree node is never left disconnected.
    The first expansion uses every edge as a first hop, and each iteration is linear in the edge count even with hubs.
    Rows that can no longer change are split off, so a few slowly converging nodes do not force recomputing the rest.
    """
    flow = None
    converged_dfs = []
    n_unconverged = float("inf")
    for _ in range(max_iterations):
        if flow is None:
            flow = _run_first_iteration(edges, inflation, max_cells, min_ratio)
        else:
            prev_rows = flow.rows
            flow = _stage_flow(
                expand_and_inflate_rows(
                    prev_rows, flow.n_cells, inflation, max_cells, min_ratio
                )
            )
            release(prev_rows)
        if flow.change <= tolerance:
            break
        has_shrunk = _SHRINK_FACTOR * flow.n_unsettled <= min(
            flow.n_cells, n_unconverged
        )
        if has_shrunk and flow.n_cells > tuning.FLOW_BLOCK_CELLS.of(edges):
            flow, converged = _split_converged_rows(flow)
            converged_dfs.append(converged)
            n_unconverged = flow.n_unsettled
    else:
        raise NotConvergedError(
            f"the flow still changes after {max_iterations} iterations"
        )
    rows = reduce(DataFrame.unionByName, converged_dfs, flow.rows)
    # A converged row is uniform over its cluster's attractors, so the smallest attractor identifies the cluster.
    members = rows.select(
        F.col("i").alias("node"), F.array_min("js").alias("attractor")
    )
    clusters = members.groupBy("attractor").agg(
        F.min("node").alias("cluster"), F.count("*").alias("n_nodes")
    )
    return salted_lookup_join(members, clusters, ["attractor"]).select(
        "node", "cluster", "n_nodes", "attractor"
    )
