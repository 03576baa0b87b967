"""Graph algorithms on the link matrix, and other queries based on iterated matrix multiplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickgrid.operators import graph, linear_system, walks
from wickgrid.operators import shortest_paths as paths
from wickgrid.operators.markov_clustering import markov_clusters
from wickgrid.operators.matrix import clean_cells, first_column
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.sources.scratch import new_scratch_path, create_local_df, store
from wickgrid.sources.tables import load_table

_GRAPH_SQL = f"""
edges AS MATERIALIZED (SELECT *, v / sum(v) OVER (PARTITION BY i) AS share FROM {sql.matrix("links")} WHERE v > 0),
nodes AS MATERIALIZED (SELECT i AS node FROM edges UNION SELECT j FROM edges),
sources AS (SELECT i AS node, v FROM {sql.matrix("sources")} WHERE j = 0 AND v > 0)"""


def _build_step_ctes(step_sql: str, num_steps: int) -> str:
    """Build CTEs step1 to stepN from ``step_sql``, replacing ``previous`` with the name of the preceding CTE."""
    return ",\n".join(
        f"step{n + 1} AS MATERIALIZED ({step_sql.replace('previous', f'step{n}')})"
        for n in range(num_steps)
    )


def _load_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.to_edges(inputs.cells(spark, sf_dir, "links"))


def _load_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return first_column(inputs.cells(spark, sf_dir, "sources")).filter("v > 0")


SYMMETRIC_NORMALIZED_MATRIX_SQL = f"""
WITH {_GRAPH_SQL}
SELECT i, j, v / sqrt(sum(v) OVER (PARTITION BY i) * sum(v) OVER (PARTITION BY j)) AS v
FROM (SELECT i, j, sum(v) AS v FROM (SELECT i, j, v FROM edges UNION ALL SELECT j, i, v FROM edges) GROUP BY ALL)"""


def symmetric_normalized_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the link matrix to its transpose and normalize the result symmetrically by its row sums."""
    return graph.normalize_symmetric(_load_edges(spark, sf_dir))


TRIANGLE_COUNTS_SQL = f"""
WITH {_GRAPH_SQL},
pairs AS MATERIALIZED (SELECT i, j FROM edges WHERE i != j UNION SELECT j, i FROM edges WHERE i != j),
closed AS (
    SELECT a.i, count(*) AS n FROM pairs a JOIN pairs b ON a.i = b.i AND a.j < b.j
    JOIN pairs c ON c.i = a.j AND c.j = b.j GROUP BY ALL)
SELECT i AS node, count(*) AS degree, coalesce(n, 0) AS n_triangles
FROM pairs LEFT JOIN closed USING (i) GROUP BY ALL"""


def triangle_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count triangles per node in a graph with high-degree hubs."""
    return graph.triangle_counts(_load_edges(spark, sf_dir))


def connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components, which are the independent diagonal blocks of the link matrix."""
    return graph.connected_components(_load_edges(spark, sf_dir))


def markov_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group nodes into clusters that random walks rarely leave, using Markov clustering (MCL)."""
    return markov_clusters(_load_edges(spark, sf_dir))


def peer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect dense communities of a few to hundreds of nodes in the peer links using Markov clustering."""
    return markov_clusters(graph.to_edges(load_table(spark, sf_dir, "peer_links")))


def approx_power_row_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of cells per row in the link matrix's third power without computing the product."""
    return graph.estimate_power_row_sizes(_load_edges(spark, sf_dir), power=3)


_WALK_STEP_SQL = """SELECT coalesce(j, node) AS node, sum(probability * coalesce(share, 1)) AS probability
    FROM previous LEFT JOIN edges ON node = i GROUP BY 1"""
MATRIX_POWER_WALK_SQL = f"""
WITH {_GRAPH_SQL}, step0 AS (SELECT node, v / sum(v) OVER () AS probability FROM sources),
{_build_step_ctes(_WALK_STEP_SQL, 8)}
FROM step8"""


def matrix_power_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the eighth power of the transition matrix to an initial distribution."""
    return walks.random_walk(
        _load_edges(spark, sf_dir), _load_sources(spark, sf_dir), steps=8
    )


_PAGERANK_STEP_SQL = """SELECT node, 0.85::DOUBLE * coalesce(received, 0) + (0.15::DOUBLE + 0.85::DOUBLE
        * (SELECT coalesce(sum(score), 0) FROM previous ANTI JOIN edges ON node = i)) / count(*) OVER () AS score
    FROM nodes LEFT JOIN (
        SELECT j AS node, sum(score * share) AS received FROM previous JOIN edges ON node = i GROUP BY j
    ) USING (node)"""
PAGERANK_SQL = f"""
WITH {_GRAPH_SQL}, step0 AS (SELECT node, 1 / count(*) OVER () AS score FROM nodes),
{_build_step_ctes(_PAGERANK_STEP_SQL, 20)}
FROM step20"""


def pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the nodes with twenty iterations of weighted PageRank."""
    return walks.pagerank(_load_edges(spark, sf_dir), iterations=20)


_HUBS_STEP_SQL = """WITH pointed AS (SELECT j, sum(v * hub) AS a FROM previous JOIN edges ON node = i GROUP BY j),
    pointing AS (SELECT i, sum(v * a) AS h FROM pointed JOIN edges USING (j) GROUP BY i)
    SELECT coalesce(i, j) AS node, coalesce(h / sqrt(sum(h * h) OVER ()), 0) AS hub,
        coalesce(a / sqrt(sum(a * a) OVER ()), 0) AS authority
    FROM pointing FULL JOIN pointed ON i = j"""
DOMINANT_SINGULAR_VECTORS_SQL = f"""
WITH {_GRAPH_SQL}, step0 AS (SELECT node, 1 AS hub FROM nodes),
{_build_step_ctes(_HUBS_STEP_SQL, 10)}
FROM step10"""


def dominant_singular_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hub and authority scores (the link matrix's leading singular vectors) with ten HITS iterations."""
    return walks.hubs_and_authorities(_load_edges(spark, sf_dir), iterations=10)


def shortest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each node's shortest-path distance from the nearest source."""
    return paths.shortest_paths(
        _load_edges(spark, sf_dir), _load_sources(spark, sf_dir)
    )


def solve_linear_system(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Solve a sparse system and record its final residual. Return no rows if it is not diagonally dominant."""
    coefficients_df = inputs.cells(spark, sf_dir, "coeffs")
    rhs_df = inputs.cells(spark, sf_dir, "rhs")
    solution = linear_system.solve(clean_cells(coefficients_df), first_column(rhs_df))
    if solution is None:
        return create_local_df(spark, [], "i bigint, x double")
    metrics_df = create_local_df(
        spark, [(solution.residual, solution.n_sweeps)], "residual double, n_sweeps int"
    )
    store(metrics_df, new_scratch_path(spark, "solver-record"))
    return solution.unknowns
