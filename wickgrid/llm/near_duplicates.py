"""Cluster near-duplicate documents using an inverted-index join on MinHash coordinates.

1. Identical shingle sets are deduplicated into one node, so any number of exact copies costs a single row downstream.
2. Each node is indexed by its tokens (coordinate-value pairs), and the length of each posting list is counted.
3. Prefix filtering: two nodes that collide in ``T`` of ``K`` coordinates share one of their ``K - T + 1`` rarest tokens.
   Joining only this prefix skips the long posting lists caused by common passages. Most prefixes have no shared token.
4. Posting lists with the same most central node (the pivot) are merged into one neighbourhood.
5. Neighbourhoods are searched in tiles of bounded size, which count collisions and verify links on the full sets. A
   tile returns one row per node, never pairs. A large near-duplicate cluster is resolved through its pivot in linear
   time. Only nodes not connected to the pivot are compared with the whole neighbourhood, so no link is missed.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.llm.batches import map_texts
from wickgrid.llm.collisions import SimilaritySettings, link_tile
from wickgrid.llm.documents import identity, semi_join_documents, anti_join_documents
from wickgrid.llm.shingles import (
    make_minhash_multipliers,
    build_shingle_set,
    signature,
    hash_words,
)
from wickgrid.operators.graph import connected_components
from wickgrid.operators.joins import SizedLookup
from wickgrid.session import get_shuffle_partitions
from wickgrid.sources.scratch import stage, stage_with_metrics, workspace
from wickgrid.tuning import TuningParameter

# A neighbourhood of up to this many nodes is one tile. Larger ones are split into blocks of at least this size.
BLOCK_NODES = TuningParameter("spark.wickgrid.blockNodes", 64)
# Approximate maximum number of hashes per block, regardless of its node count.
BLOCK_HASHES = TuningParameter("spark.wickgrid.blockHashes", 1 << 19)


def _compute_signatures(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    multipliers = make_minhash_multipliers(similarity.n_coordinates)

    def hash_text(text: bytes) -> tuple:
        shingles = build_shingle_set(hash_words(text), similarity.shingle_words)
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            signature(shingles, multipliers),
        )

    added_schema = "n_shingles long, fingerprint binary, signature array<long>"
    with_row_ids = docs.select(
        F.monotonically_increasing_id().alias("row"), identity(), "text"
    )
    return map_texts(with_row_ids, "text", hash_text, added_schema)


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    first_row = F.min(
        F.struct(F.col("row").alias("node"), "identity", "n_shingles", "signature")
    ).alias("first")
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    deduplicated = by_fingerprint.agg(
        first_row,
        F.min("identity.doc_id").alias("first_id"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated.select("fingerprint", "first.*", "first_id", "n_copies")


def _compute_prefixes(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return ``node, prefix, centrality`` for nodes that share enough tokens to reach the match threshold."""
    min_collisions = similarity.min_collisions()
    token = F.explode("signature").alias("token")
    token_counts = (
        nodes.select("node", token)
        .groupBy("token")
        .agg(F.count("*").alias("n"), F.min("node").alias("node"))
    )
    # A single pass computes both the frequency of each shared token and the number of tokens unique to each node.
    is_unique = F.col("n") == 1
    group_keys = [
        F.when(is_unique, F.col("node")).alias("node"),
        F.when(~is_unique, F.col("token")).alias("token"),
    ]
    counts = stage(token_counts.groupBy(*group_keys).agg(F.sum("n").alias("n")))
    pruned_nodes = counts.filter(
        F.col("node").isNotNull()
        & (F.col("n") > similarity.n_coordinates - min_collisions)
    )
    candidates = SizedLookup(
        nodes.select("node").join(pruned_nodes, "node", "left_anti"), ["node"]
    ).hinted()
    postings = nodes.join(candidates, "node", "left_semi").select("node", token)
    shared_postings = SizedLookup(
        counts.filter(F.col("token").isNotNull()).drop("node"), ["token"]
    ).join(postings)
    ranked = shared_postings.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "token")))["token"].alias("tokens"),
        F.sum("n").alias("centrality"),
    )
    return ranked.select(
        "node",
        F.slice("tokens", 1, F.size("tokens") - min_collisions + 1).alias("prefix"),
        "centrality",
    )


def _assign_pivots(prefixes: DataFrame) -> DataFrame:
    """Return ``node, prefix, pivots`` such that any two nodes that share a prefix token also share a pivot."""
    postings = prefixes.select("node", "centrality", F.explode("prefix").alias("token"))
    pivot = F.max(F.struct("centrality", "node"))["node"].alias("pivot")
    token_pivots = (
        postings.groupBy("token")
        .agg(pivot, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    node_pivots = (
        SizedLookup(token_pivots, ["token"])
        .join(postings)
        .groupBy("node")
        .agg(F.collect_set("pivot").alias("pivots"))
    )
    return prefixes.drop("centrality").join(node_pivots, "node")


def _with_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add ``shingles, signature`` to nodes by re-reading their texts, which is cheaper than storing every set."""
    multipliers = make_minhash_multipliers(similarity.n_coordinates)

    def hash_text(text: bytes) -> tuple:
        shingles = build_shingle_set(hash_words(text), similarity.shingle_words)
        return shingles.view(np.int64), signature(shingles, multipliers)

    texts = (
        semi_join_documents(docs, nodes)
        .select(identity(), "text")
        .dropDuplicates(["identity"])
    )
    added_schema = "shingles array<long>, signature array<long>"
    return map_texts(
        texts.join(nodes, "identity").drop("identity"), "text", hash_text, added_schema
    )


def _compute_block_counts(
    members: DataFrame, output_col: str, max_parallelism: int | None = None
) -> DataFrame:
    """Compute the number of blocks per neighbourhood: up to ``max_parallelism``, or more if needed to bound memory."""
    blocks_by_nodes = F.least(
        F.ceil(F.count("*") / BLOCK_NODES.of(members)), F.lit(max_parallelism)
    )
    blocks_by_hashes = F.least(
        F.ceil(F.sum("n_hashes") / BLOCK_HASHES.of(members)), F.count("*")
    )
    return members.groupBy("pivot").agg(
        F.greatest(blocks_by_nodes, blocks_by_hashes).alias(output_col)
    )


def _node_block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)


def _link_tiles(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Join shingle sets to the tile assignments (``pivot, tile, node, label, is_probe``) and link nodes in each tile."""
    tiles = assignments.join(shingle_sets, "node").repartition(
        get_shuffle_partitions(assignments.sparkSession), "pivot", "tile"
    )
    linked = tiles.groupBy("pivot", "tile").applyInArrow(
        lambda tile: link_tile(tile, similarity), "pivot long, label long, root long"
    )
    return stage(linked)


def _find_tile_roots(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each ``node`` with its ``roots`` across all tiles. Shared roots give the same connectivity as the links."""
    node, pivot = F.col("node"), F.col("pivot")
    block_counts = SizedLookup(
        _compute_block_counts(members, "n_blocks"),
        ["pivot"],
        most_blocks=F.max("n_blocks"),
    )
    members = block_counts.join(members)
    tile = F.explode(
        F.when(node == pivot, _all_block_ids("n_blocks")).otherwise(
            F.array(_node_block_id("n_blocks"))
        )
    )
    assignments = members.select(
        pivot,
        tile.alias("tile"),
        node,
        node.alias("label"),
        F.lit(True).alias("is_probe"),
    )
    tile_roots = _link_tiles(assignments, shingle_sets, similarity)

    if (block_counts.measured["most_blocks"] or 0) > 1:
        node_labels = tile_roots.selectExpr("pivot", "label AS node", "root AS label")
        split_members = stage(
            members.filter("n_blocks > 1").join(node_labels, ["pivot", "node"])
        )
        is_unmatched = F.col("label") != pivot
        grid_size = math.isqrt(get_shuffle_partitions(members.sparkSession)) + 1
        band_counts = _compute_block_counts(
            split_members.filter(is_unmatched), "n_bands", grid_size
        )
        grid_members = SizedLookup(
            band_counts.join(
                _compute_block_counts(split_members, "n_columns", grid_size), "pivot"
            ),
            ["pivot"],
        ).join(split_members)
        n_columns = F.col("n_columns")
        probe_tiles = F.transform(
            _all_block_ids("n_columns"),
            lambda column: _node_block_id("n_bands") * n_columns + column,
        )
        target_tiles = F.transform(
            _all_block_ids("n_bands"),
            lambda band: band * n_columns + _node_block_id("n_columns"),
        )
        probes, targets = (
            df.select(
                pivot,
                F.explode(tiles).alias("tile"),
                node,
                "label",
                F.lit(is_probe).alias("is_probe"),
            )
            for df, tiles, is_probe in [
                (grid_members.filter(is_unmatched), probe_tiles, True),
                (grid_members, target_tiles, False),
            ]
        )
        tile_roots = tile_roots.union(
            _link_tiles(probes.union(targets), shingle_sets, similarity)
        )
    return tile_roots.groupBy(F.col("label").alias("node")).agg(
        F.sort_array(F.collect_set("root")).alias("roots")
    )


def _compute_component_ids(
    docs: DataFrame, signatures: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``fingerprint, component_id`` for each shingle set that has exact duplicates or candidate matches."""
    nodes = stage(_deduplicate_sets(signatures))
    candidates = stage(
        _assign_pivots(stage(_compute_prefixes(nodes, similarity))).join(
            nodes.drop("signature"), "node"
        )
    )
    shingle_sets = _with_shingle_sets(
        docs, candidates.select("node", "identity", "prefix"), similarity
    )
    n_hashes = (F.col("n_shingles") + 2 * similarity.n_coordinates).alias("n_hashes")
    members = candidates.select(F.explode("pivots").alias("pivot"), "node", n_hashes)
    node_roots = _find_tile_roots(members, shingle_sets, similarity).join(
        candidates.select("node", "fingerprint", "first_id"), "node"
    )
    node_roots = stage(node_roots.withColumn("node", F.col("roots")[0]))

    root_edges = node_roots.selectExpr("node AS i", "explode(roots) AS j").filter(
        "i != j"
    )
    components = SizedLookup(
        connected_components(root_edges).select("node", "component"), ["node"]
    )
    clustered = components.join(node_roots, "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    min_ids = SizedLookup(
        clustered.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
    exact_duplicates = (
        nodes.filter("n_copies > 1")
        .join(candidates, "node", "left_anti")
        .select("fingerprint", "first_id")
    )
    return (
        min_ids.join(clustered)
        .select("fingerprint", "component_id")
        .union(exact_duplicates)
    )


def _assign_components(
    docs: DataFrame, signatures: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    component_lookup = SizedLookup(
        _compute_component_ids(docs, signatures, similarity), ["fingerprint"]
    )
    component_id = F.coalesce("component_id", "identity.doc_id")
    return component_lookup.join(signatures.drop("signature"), "left").select(
        "identity",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("identity.doc_id")).alias("kept"),
    )


def _cluster_documents(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    docs = docs.select("doc_id", "text")
    with workspace() as retain:
        return retain(
            stage(
                _assign_components(
                    docs, _compute_signatures(docs, similarity), similarity
                )
            )
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is kept.
    Shingles are compared by their 64-bit hashes.

    A text that is null or has no words has no shingles and no links. Texts are never truncated, and the similarity
    threshold is inclusive. Duplicate rows get the same result. A row with a null id is kept unless its cluster contains
    a non-null id. Other columns are ignored.
    """
    return _cluster_documents(docs, similarity).select(
        "identity.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents kept by :func:`group_near_duplicates`, with all columns and duplicate rows removed."""
    identity_counts = (
        _cluster_documents(docs, similarity).groupBy("identity", "kept").count()
    )
    duplicates, metrics = stage_with_metrics(
        identity_counts.filter("count > 1 OR NOT kept"), n_repeated=F.count_if("kept")
    )
    unique_docs = anti_join_documents(docs, duplicates)
    if not metrics["n_repeated"]:
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, duplicates.filter("kept")).dropDuplicates(
            ["doc_id", "text"]
        )
    )
