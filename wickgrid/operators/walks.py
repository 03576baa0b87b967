"""Random walks, PageRank and HITS, computed by repeated matrix-vector multiplication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.operators.graph import distinct_nodes, normalize_rows
from wickgrid.operators.matrix import transpose
from wickgrid.operators.prepared_matrix import PreparedMatrix
from wickgrid.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    stage,
    stage_with_metrics,
)

# Number of products per job. Longer query plans cost more to optimize than the skipped checkpoints would save.
_PRODUCTS_PER_CHECKPOINT = 4


def _self_loops(nodes: DataFrame, weight: float) -> DataFrame:
    return nodes.select("i", F.col("i").alias("j"), F.lit(weight).alias("v"))


def random_walk(edges: DataFrame, initial_weights: DataFrame, steps: int) -> DataFrame:
    """Return the ``node, probability`` distribution after ``steps`` steps, starting from positive weights ``i, v``.

    Transition probabilities are proportional to edge weights. Dangling nodes (no outgoing edges) are absorbing.
    """
    edges = stage(edges)
    initial_weights, metrics = stage_with_metrics(initial_weights, total=F.sum("v"))
    reachable = (
        edges.select(F.col("j").alias("i"))
        .union(initial_weights.select("i"))
        .distinct()
    )
    dangling_nodes = reachable.join(edges.select("i").distinct(), "i", "anti")
    distribution = initial_weights.select(
        "i", (F.col("v") / F.lit(metrics["total"])).alias("probability")
    )
    with PreparedMatrix(
        transpose(normalize_rows(edges)).union(_self_loops(dangling_nodes, 1.0))
    ) as transition:
        for step in range(1, steps + 1):
            distribution = transition.times(distribution)
            if step % _PRODUCTS_PER_CHECKPOINT == 0 or step == steps:
                distribution = checkpoint(distribution)
    return distribution.filter(F.col("probability") > 0).withColumnRenamed("i", "node")


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's weighted PageRank after a fixed number of iterations, as ``node, score``.

    Rank mass lost to damping or dangling nodes is redistributed uniformly. It is measured while each product is
    checkpointed, so it needs no extra pass.
    """
    edges = stage(edges)
    nodes, node_metrics = stage_with_metrics(
        distinct_nodes(edges), n_nodes=F.count("*")
    )
    n_nodes = max(node_metrics["n_nodes"], 1)
    scores = nodes.withColumn("score", F.lit(1 / n_nodes))
    # Zero-weight self-loops keep nodes with no incoming edges in every product.
    with PreparedMatrix(
        transpose(normalize_rows(edges)).union(_self_loops(nodes, 0.0))
    ) as transition:
        for _ in range(iterations):
            contributions, metrics = checkpoint_with_metrics(
                transition.times(scores), total=F.sum("score")
            )
            teleport_score = (1 - damping * (metrics["total"] or 0.0)) / n_nodes
            scores = contributions.withColumn(
                "score", damping * F.col("score") + teleport_score
            )
    return scores.withColumnRenamed("i", "node")


def _l2_normalize(vector: DataFrame) -> DataFrame:
    vector, metrics = checkpoint_with_metrics(
        vector, squares=F.sum(F.col("x") * F.col("x"))
    )
    return vector.withColumn("x", F.col("x") / math.sqrt(metrics["squares"] or 1.0))


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute Kleinberg's HITS ``hub`` and ``authority`` scores, alternating products with the matrix and its transpose.

    Scaling commutes with the products, so the vectors are L2-normalized only at checkpoints.
    """
    edges, metrics = stage_with_metrics(edges, heaviest=F.max("v"))
    edges = edges.withColumn("v", F.col("v") / F.lit(metrics["heaviest"]))
    authorities = edges.groupBy(F.col("j").alias("i")).agg(F.sum("v").alias("x"))
    with PreparedMatrix(edges) as adjacency, PreparedMatrix(
        transpose(edges)
    ) as transposed:
        for iteration in range(1, iterations):
            authorities = transposed.times(adjacency.times(authorities))
            if 2 * iteration % _PRODUCTS_PER_CHECKPOINT == 0:
                authorities = _l2_normalize(authorities)
        authorities = _l2_normalize(authorities)
        hubs = _l2_normalize(adjacency.times(authorities))
    scores = hubs.withColumnRenamed("x", "hub").join(
        authorities.withColumnRenamed("x", "authority"), "i", "full"
    )
    return scores.fillna(0.0, ["hub", "authority"]).withColumnRenamed("i", "node")
