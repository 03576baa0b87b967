"""Tests for matrix multiplication, with NumPy as the reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.comparison import dense_to_cells, assert_rows_equal, assert_tables_equal
from wickgrid.errors import BadInputError
from wickgrid.operators import operands
from wickgrid.operators.matrix import CELL_SCHEMA, Matrix, Shape
from wickgrid.operators.product import has_dense_tiles, multiply, multiply_chain
from wickgrid.operators.tiles import MAX_BLOCK_SIZE, choose_block_size
from wickgrid.plans.operand_checks import audit_operands, route_operands
from wickgrid.sources.scratch import create_local_df


def make_matrix(spark, values):
    return Matrix(dense_to_cells(spark, values), Shape(*np.shape(values)))


@pytest.mark.parametrize(
    ("method", "block_size"),
    [("cells", None), ("auto", None), ("tiles", 1), ("tiles", 4), ("tiles", 64)],
)
def test_every_multiply_method_matches_numpy(spark, method, block_size):
    rng = np.random.default_rng(1)
    a, b = (
        rng.normal(size=shape) * (rng.random(shape) < 0.6)
        for shape in [(11, 7), (7, 13)]
    )
    invalid_df = create_local_df(
        spark,
        [(0, 0, float("nan")), (1, 1, float("inf")), (None, 2, 1.0), (2, 2, None)],
        CELL_SCHEMA,
    )
    left = Matrix(
        dense_to_cells(spark, a / 2)
        .union(dense_to_cells(spark, a / 2))
        .union(invalid_df),
        Shape(11, 7),
    )
    product = multiply(left, make_matrix(spark, b), method, block_size=block_size)
    assert product.shape == (11, 13)
    assert_tables_equal(product.cells.toArrow(), dense_to_cells(spark, a @ b).toArrow())


def test_multiply_chain_keeps_near_zero_intermediate_cells(spark):
    factors = [[[1e-6, 1.0]], [[1e-6], [0.0]], [[1e6, 0.0]], [[1e6], [5.0]]]
    assert_rows_equal(
        multiply_chain(*(make_matrix(spark, factor) for factor in factors)).cells,
        [(0, 0, 1.0)],
    )


def test_rejects_incompatible_shapes(spark):
    row_vector = make_matrix(spark, [[1, 2]])
    for multiply_fn in (multiply, multiply_chain):
        with pytest.raises(ValueError, match="cannot multiply 1x2 by 1x2"):
            multiply_fn(row_vector, row_vector)


def test_tiles_are_chosen_only_for_dense_regions(spark):
    assert has_dense_tiles(
        dense_to_cells(spark, np.kron(np.eye(3), np.ones((32, 32)))), 32
    )
    assert not has_dense_tiles(dense_to_cells(spark, np.eye(96)), 32)
    assert not has_dense_tiles(dense_to_cells(spark, np.ones((20, 20))), 2)


def test_block_size_is_derived_from_groups_and_clamped():
    assert [
        choose_block_size(Shape(90, 70), Shape(70, 80), groups)
        for groups in (1, 3, 500)
    ] == [70, 23, 1]
    assert choose_block_size(Shape(10**9, 10**9), Shape(10**9, 10**9)) == MAX_BLOCK_SIZE


def test_split_operands_raises_on_unknown_tag(spark):
    tagged_df = create_local_df(
        spark, [("A", 0, 0, 1.0), ("Z", 0, 0, 1.0)], f"tag string, {CELL_SCHEMA}"
    )
    with pytest.raises(PySparkException, match="foreign tag Z"):
        operands.split_operands(tagged_df)[0].collect()


def test_unknown_tags_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    tagged_df = create_local_df(
        spark,
        [("A", 0, 0, 1.0), ("Z", 0, 1, 2.0), ("B", 1, 1, 3.0)],
        f"tag string, {CELL_SCHEMA}",
    )
    left, right = route_operands(tagged_df, str(tmp_path))
    assert (left.collect(), right.collect()) == ([(0, 0, 1.0)], [(1, 1, 3.0)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).drop("run"), [("Z", 0, 1, 2.0, "foreign_tag")]
    )
    with pytest.raises(BadInputError, match="foreign_tag"):
        route_operands(tagged_df, None)


@pytest.mark.parametrize(
    ("right", "status"),
    [(Shape(3, 2), "ok"), (Shape(7, 2), "shape_mismatch"), (None, "no_shape")],
)
def test_audit_writes_shape_status_and_still_returns_report(
    spark, tmp_path, right, status
):
    left = create_local_df(
        spark,
        [("A", 0, 0, 1.0)] * 3 + [("A", 5, 0, 1.0), ("B", 0, 0, 1.0)],
        f"tag string, {CELL_SCHEMA}",
    )
    tagged_df = operands.union_operands(left, left.limit(0))
    report = audit_operands(
        tagged_df, Shape(2, 3), right, str(tmp_path), strict=status == "ok"
    )
    assert_rows_equal(report, [("A", 4, 1, 0, 1), ("B", 1, 0, 1, right and 0)])
    assert spark.read.parquet(str(tmp_path / "shapes")).collect() == [
        (status, (2, 3), right)
    ]
    if status != "ok":
        with pytest.raises(BadInputError, match=status):
            audit_operands(
                tagged_df, Shape(2, 3), right, str(tmp_path / "strict"), strict=True
            )
