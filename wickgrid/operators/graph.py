"""Graph operators on an adjacency matrix: each positive cell ``i, j, v`` is an edge from ``i`` to ``j`` of weight ``v``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.operators.joins import salted_lookup_join, materialize_hot_keys
from wickgrid.operators.matrix import clean_cells, sum_partials
from wickgrid.sources.scratch import stage, stage_with_metrics


def to_edges(cells: DataFrame) -> DataFrame:
    """Clean the cells and return those with a positive value as edges."""
    return clean_cells(cells).filter(F.col("v") > 0)


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as column ``i``."""
    return edges.select(F.explode(F.array("i", "j")).alias("i")).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass."""
    return edges.select(
        F.stack(F.lit(2), "i", "j", "j", "i").alias("i", "j"),
        *edges.drop("i", "j").columns,
    )


def join_node_values(
    edges: DataFrame, nodes: DataFrame, value_col: str, n_edges: int | None = None
) -> DataFrame:
    """Join ``value_col`` from ``nodes``, keyed by ``i``, to both edge endpoints as ``<value_col>_i`` and ``<value_col>_j``."""
    hot_keys = materialize_hot_keys(add_reverse_edges(edges), ["i"], n_rows=n_edges)
    for endpoint in "ij":
        lookup = nodes.select(
            F.col("i").alias(endpoint),
            F.col(value_col).alias(f"{value_col}_{endpoint}"),
        )
        edges = salted_lookup_join(
            edges, lookup, [endpoint], hot=hot_keys.withColumnRenamed("i", endpoint)
        )
    return edges


def normalize_rows(edges: DataFrame) -> DataFrame:
    """Scale each row to sum to 1."""
    totals = edges.groupBy("i").agg(F.sum("v").alias("total"))
    return salted_lookup_join(edges, totals, ["i"]).select(
        "i", "j", (F.col("v") / F.col("total")).alias("v")
    )


def normalize_symmetric(edges: DataFrame) -> DataFrame:
    """Add the matrix to its transpose and divide each cell by the square roots of its row and column sums."""
    symmetric = stage(sum_partials(add_reverse_edges(edges)))
    sqrt_degrees = symmetric.groupBy("i").agg(F.sqrt(F.sum("v")).alias("root"))
    scaled = F.least(F.col("v") / (F.col("root_i") * F.col("root_j")), F.lit(1.0))
    return join_node_values(symmetric, sqrt_degrees, "root").select(
        "i", "j", scaled.alias("v")
    )


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return the distinct undirected edges with ``i < j``."""
    return (
        edges.filter("i != j")
        .select(F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
        .distinct()
    )


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and ``n_triangles``, ignoring direction, weights and self-loops.

    Each edge is oriented toward its higher-degree endpoint. This bounds the out-degree by sqrt(2 * number of edges) and
    leaves hubs with almost no out-edges. Each triangle is then found once, by intersecting two adjacency lists.
    """
    simple_edges = stage(_to_simple_graph(edges))
    degrees = stage(
        add_reverse_edges(simple_edges).groupBy("i").agg(F.count("*").alias("degree"))
    )
    endpoints = [
        F.struct(
            F.col(f"degree_{endpoint}").alias("degree"), F.col(endpoint).alias("node")
        )
        for endpoint in "ij"
    ]
    src = F.least(*endpoints)["node"]
    dst = F.greatest(*endpoints)["node"]
    oriented_edges = stage(
        join_node_values(simple_edges, degrees, "degree").select(
            src.alias("i"), dst.alias("j")
        )
    )
    adjacency = oriented_edges.groupBy("i").agg(F.collect_list("j").alias("above"))
    triangles = join_node_values(oriented_edges, adjacency, "above").select(
        "i", "j", F.explode(F.array_intersect("above_i", "above_j")).alias("k")
    )
    counts = (
        triangles.select(F.explode(F.array("i", "j", "k")).alias("i"))
        .groupBy("i")
        .count()
    )
    return degrees.join(counts, "i", "left").select(
        F.col("i").alias("node"),
        "degree",
        F.coalesce("count", F.lit(0)).alias("n_triangles"),
    )


def _contract_graph(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Return ``i, label`` for each non-isolated node. Two nodes share a label if and only if they are connected."""
    simple_edges, metrics = stage_with_metrics(
        _to_simple_graph(edges), n_edges=F.count("*")
    )
    if not metrics["n_edges"]:
        return simple_edges.withColumnRenamed("j", "label")
    candidates = add_reverse_edges(simple_edges).withColumn(
        "j", F.explode(F.array("i", "j"))
    )
    labels = stage(
        candidates.groupBy("i").agg(
            F.min_by("j", F.xxhash64("j", F.lit(iteration))).alias("label")
        )
    )
    contracted = join_node_values(
        simple_edges, labels, "label", metrics["n_edges"]
    ).selectExpr("label_i AS i", "label_j AS j")
    return _relabel(
        labels, _contract_graph(contracted, iteration + 1), 2 * metrics["n_edges"]
    )


def _relabel(nodes: DataFrame, coarse_labels: DataFrame, n_nodes: int) -> DataFrame:
    """Map each node's label through ``coarse_labels``, leaving unmatched labels unchanged."""
    hot_keys = materialize_hot_keys(nodes, ["label"], n_rows=n_nodes)
    joined = salted_lookup_join(
        nodes,
        coarse_labels.selectExpr("i AS label", "label AS coarser"),
        ["label"],
        "left",
        hot_keys,
    )
    return joined.select("i", F.coalesce("coarser", "label").alias("label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weakly connected ``component`` (the smallest node id) and its size ``n_nodes``.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each node merges into the neighbor with the
    smallest hash, which shrinks any graph by a constant factor. The number of iterations is logarithmic even for a
    long path, and each iteration processes less data than the last.
    """
    edges, metrics = stage_with_metrics(edges.select("i", "j"), n_edges=F.count("*"))
    labels = stage(
        _relabel(
            distinct_nodes(edges).withColumn("label", F.col("i")),
            _contract_graph(edges),
            2 * metrics["n_edges"],
        )
    )
    components = labels.groupBy("label").agg(
        F.min("i").alias("component"), F.count("*").alias("n_nodes")
    )
    return salted_lookup_join(labels, components, ["label"]).select(
        F.col("i").alias("node"), "component", "n_nodes"
    )


def estimate_power_row_sizes(
    edges: DataFrame, power: int = 3, sketch_bits: int = 11
) -> DataFrame:
    """Estimate the nonzero count ``n_cells`` for each row ``i`` of a matrix power without computing the power.

    A row of the next power is the union of its successors' rows, so fixed-size HyperLogLog sketches are merged along
    the edges. The cost is linear in the number of edges regardless of the power's density. The default error is about 2.3%.
    """
    edges = stage(edges.select("i", "j"))
    hot_keys = materialize_hot_keys(edges, ["j"])
    sketches = edges.groupBy("i").agg(
        F.hll_sketch_agg("j", sketch_bits).alias("sketch")
    )
    for _ in range(power - 1):
        successor_sketches = salted_lookup_join(
            edges, sketches.withColumnRenamed("i", "j"), ["j"], hot=hot_keys
        )
        sketches = successor_sketches.groupBy("i").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    return sketches.select("i", F.hll_sketch_estimate("sketch").alias("n_cells"))
