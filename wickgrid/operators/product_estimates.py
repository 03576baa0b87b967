"""Randomized algorithms that avoid computing a full matrix product, at the cost of a small probability of error.

All randomness comes from hashing the coordinates, so task retries are deterministic and results are reproducible.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.functions.numbers import hashed_uniform
from wickgrid.operators.joins import (
    SizedLookup,
    salted_lookup_join,
    salted_product_join,
)
from wickgrid.operators.matrix import nonzero_cells, sum_partials, transpose
from wickgrid.operators.product import cell_products, with_column_norms
from wickgrid.sources.scratch import stage

# Rounding tolerance for a sum of doubles, relative to the sum of the absolute values of its terms.
_SUMMATION_ERROR = 1e-14
# Columns are bucketed by their norm over the long rows into this many bands between the threshold and 1.
_N_BANDS = 16


def _pairs_within_rows(cells: DataFrame) -> DataFrame:
    return cell_products(transpose(cells), cells).filter("i < j").drop("k")


def cosine_terms(
    unit_cells: DataFrame, threshold: float, max_row_length: int = 256
) -> DataFrame:
    """Return terms ``i < j, v`` that sum to the inner product of each unit column pair that can reach ``threshold``.

    Short rows generate all their cell pairs, which is linear in the cell count. Rows with more than ``max_row_length``
    cells contribute at most the product of the two columns' norms over those rows. Their terms are computed only for
    pairs where this upper bound, alone or added to the short rows' contribution, can reach the threshold.
    """
    row_lengths = unit_cells.groupBy("i").agg(F.count("*").alias("length"))
    long_rows = SizedLookup(
        row_lengths.filter(F.col("length") > max_row_length).select("i"), ["i"]
    )
    if not long_rows.n_rows:
        return _pairs_within_rows(unit_cells)
    long_cells = stage(with_column_norms(long_rows.join(unit_cells, "semi")))
    band = F.greatest(
        F.floor(F.log("norm") / math.log(min(threshold, 0.99)) * _N_BANDS), F.lit(0)
    )
    long_cells = long_cells.withColumn("band", band)

    candidate_bands = F.explode(F.sequence(F.lit(0), _N_BANDS - F.col("band"))).alias(
        "band"
    )
    high_norm_cells = long_cells.filter(F.col("band") <= _N_BANDS)
    replicated = high_norm_cells.select(
        "i", candidate_bands, F.col("j").alias("j1"), F.col("v").alias("v1")
    )
    band_matches = salted_product_join(
        replicated, high_norm_cells, ["i", "band"]
    ).filter("j1 < j")

    pairs = sum_partials(_pairs_within_rows(long_rows.join(unit_cells, "anti"))).toDF(
        "j1", "j2", "v"
    )
    norms = long_cells.select("j", "norm", "band").distinct()
    for n in (1, 2):
        pairs = SizedLookup(
            norms.toDF(f"j{n}", f"norm{n}", f"band{n}"), [f"j{n}"]
        ).join(pairs, "left")
    is_band_match = F.col("band1") + F.col("band2") <= _N_BANDS
    can_reach_threshold = (
        F.col("v") + F.coalesce(F.col("norm1") * F.col("norm2"), F.lit(0.0))
        >= threshold
    )
    pairs = stage(pairs.filter(is_band_match | can_reach_threshold))
    to_verify = pairs.filter(~is_band_match).selectExpr("j1", "j2 AS j")
    verified = salted_product_join(
        to_verify, long_cells.selectExpr("i", "j AS j1", "v AS v1"), ["j1"]
    ).join(long_cells, ["i", "j"])

    long_row_terms = [
        terms.selectExpr("j1 AS i", "j", "v1 * v AS v")
        for terms in (band_matches, verified)
    ]
    return (
        long_row_terms[0].union(long_row_terms[1]).union(pairs.select("j1", "j2", "v"))
    )


def find_similar_columns(
    cells: DataFrame, threshold: float = 0.1, precision: float = 0.05
) -> DataFrame:
    """Find the column pairs ``j1 < j2`` whose estimated ``cosine`` similarity is at least ``threshold``.

    Following DIMSUM (Zadeh and Carlsson, 2013), columns are normalized to unit length, and a cell whose magnitude is
    below a cutoff is either scaled up to the cutoff or dropped, with a probability that keeps every cosine unbiased.
    Longer columns are sampled at a lower rate. At the threshold, the relative standard error stays within about
    ``precision``. :func:`cosine_terms` prunes the work on long rows without adding any error.
    """
    cutoff = 2 * threshold * precision
    unit_v = F.try_divide("v", "norm")
    sampled = with_column_norms(nonzero_cells(cells)).filter(
        F.abs(hashed_uniform("i", "j")) * cutoff <= F.abs(unit_v)
    )
    scaled = stage(
        sampled.select(
            "i",
            "j",
            (F.signum(unit_v) * F.greatest(F.abs(unit_v), F.lit(cutoff))).alias("v"),
        )
    )
    cosines = sum_partials(cosine_terms(scaled, threshold))
    return cosines.filter(F.col("v") >= threshold).selectExpr(
        "i AS j1", "j AS j2", "least(v, 1D) AS cosine"
    )


def find_mismatched_product_rows(
    left: DataFrame,
    right: DataFrame,
    stored: DataFrame,
    min_error: float = 1e-3,
    n_probes: int = 4,
) -> DataFrame:
    """Find the rows ``i`` where ``stored`` differs from the product of the cleaned cells ``left`` and ``right``.

    Uses Freivalds' algorithm: both sides are multiplied by random vectors, which is linear in the cell count of the
    three inputs. For a row with a cell that is off by ``min_error``, the false negative rate is at most 1% per probe.
    """
    probes = {f"probe_{n}": hashed_uniform(F.lit(n), "j") for n in range(n_probes)}
    v = F.col("v")

    def apply_probes(cells: DataFrame) -> DataFrame:
        return cells.select(
            "i",
            F.abs(v).alias("size"),
            *((v * probe).alias(name) for name, probe in probes.items()),
        )

    def sum_by_row(terms: DataFrame) -> DataFrame:
        return terms.groupBy("i").agg(
            *(F.sum(name).alias(name) for name in ["size", *probes])
        )

    joined = salted_lookup_join(
        left, sum_by_row(apply_probes(right)).withColumnRenamed("i", "j"), ["j"]
    )
    negated_expected = joined.select(
        "i",
        (F.abs(v) * F.col("size")).alias("size"),
        *((-v * F.col(name)).alias(name) for name in probes),
    )
    residual = F.array_max(F.array(*map(F.abs, probes)))
    rows = sum_by_row(apply_probes(stored).unionByName(negated_expected))
    return rows.filter(
        F.isnan(residual)
        | (residual >= min_error / 100 + _SUMMATION_ERROR * F.col("size"))
    ).select("i")
