"""Multi-source shortest paths, computed by iterating the min-plus product until convergence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.matrix import transpose
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.sources.scratch import release, stage, stage_with_metrics, workspace

# Relative tolerance: summing the same path in a different order may change its length, which is not an improvement.
_ROUNDOFF_TOLERANCE = 1e-12
_MAX_TABLES = 6


def _build_shortcuts(edges: DataFrame) -> list[DataFrame]:
    """Build tables of shortcuts over 2, 4, 8, ... edges along chains, where a path can only continue one way or reverse.

    A shortcut is keyed by its first edge ``i, second`` and ends with the edge ``last_but_one, j`` of length ``last_v``.
    It is doubled by joining the shortcut that starts with that edge, so any chain can be traversed in a few hops.
    """
    out_edges = edges.groupBy(F.col("i").alias("j")).agg(
        F.count("*").alias("n"),
        F.array(F.min(F.struct("j", "v")), F.max(F.struct("j", "v"))).alias("exits"),
    )
    forward_edges = F.filter(
        F.array_distinct("exits"), lambda edge: edge["j"] != F.col("i")
    )
    chain_edges = (
        SizedLookup(out_edges.filter("n <= 2"), ["j"])
        .join(edges)
        .withColumn("onward", forward_edges)
    )
    shortcuts = chain_edges.filter("size(onward) = 1").selectExpr(
        "i",
        "j AS second",
        "j AS last_but_one",
        "onward[0].j AS j",
        "v AS lead_v",
        "onward[0].v AS last_v",
    )
    levels = []
    while True:
        shortcuts, metrics = stage_with_metrics(shortcuts, n_jumps=F.count("*"))
        levels.append(shortcuts.selectExpr("i", "j", "lead_v + last_v AS v"))
        # A chain that needs longer shortcuts has at least this many. Waiting for zero would loop forever on a short cycle.
        if metrics["n_jumps"] < 2 ** len(levels):
            return levels
        successors = shortcuts.selectExpr(
            "i AS last_but_one", "second AS j", "struct(*) AS next"
        )
        shortcuts = shortcuts.join(successors, ["last_but_one", "j"]).selectExpr(
            "i",
            "second",
            "next.last_but_one",
            "next.j",
            "lead_v + next.lead_v AS lead_v",
            "next.last_v",
        )


def _min_distance_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("i").agg(F.min("distance").alias("distance"))


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its ``distance`` from the nearest source ``i``, using edge weights as lengths.

    Only the frontier (nodes whose distance just improved) is used in the next product. Known distances are scanned for
    the nodes it reaches, and are not shuffled as long as that set of nodes is small enough to broadcast.
    """
    is_not_improved = F.col("earlier") <= F.col("distance") * (1 + _ROUNDOFF_TOLERANCE)
    with workspace() as retain:
        edges = stage(edges.filter("i != j").select("i", "j", "v"))
        frontier, metrics = stage_with_metrics(
            sources.select("i", F.lit(0.0).alias("distance")), n_rows=F.count("*")
        )
        distance_tables = {frontier: metrics["n_rows"]}
        with PreparedMatrix(
            transpose(reduce(DataFrame.union, _build_shortcuts(edges), edges))
        ) as adjacency:
            while True:
                reached = adjacency.terms(frontier).selectExpr(
                    "i", "distance + v AS distance"
                )
                candidates = SizedLookup(_min_distance_per_node(reached), ["i"])
                if not candidates.n_rows:
                    return retain(
                        stage(
                            _min_distance_per_node(
                                reduce(DataFrame.union, distance_tables)
                            ).withColumnRenamed("i", "node")
                        )
                    )
                if len(distance_tables) >= _MAX_TABLES:
                    smallest_tables = sorted(distance_tables, key=distance_tables.get)[
                        :-2
                    ]
                    compacted, metrics = stage_with_metrics(
                        _min_distance_per_node(
                            reduce(DataFrame.union, smallest_tables)
                        ),
                        n_rows=F.count("*"),
                    )
                    distance_tables = {
                        table: n
                        for table, n in distance_tables.items()
                        if table not in smallest_tables
                    } | {compacted: metrics["n_rows"]}
                    release(*smallest_tables)
                known_distances = reduce(
                    DataFrame.union, distance_tables
                ).withColumnRenamed("distance", "earlier")
                not_improved = known_distances.join(candidates.hinted(), "i").filter(
                    is_not_improved
                )
                frontier = candidates.table.join(not_improved.select("i"), "i", "anti")
                distance_tables[candidates.table] = candidates.n_rows
