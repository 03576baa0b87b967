"""Test matrix models against NumPy references and held-out cells."""

from __future__ import annotations

import numpy as np
import pytest

from tests.awkward_tables import write_table
from tests.comparison import (
    dense_to_cells,
    cells_to_dense,
    assert_rows_equal,
    fetch_rows,
)
from wickgrid.models import least_squares, principal_components, svd
from wickgrid.queries import models
from wickgrid.queries import sql_parts as sql


@pytest.fixture(params=["in one pass", "by iteration"])
def either_method(request):
    if request.param == "by iteration":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(
    params=["medium_tables", "awkward_tables", "awkward_tables tiny_limits"]
)
def tables(request):
    return [request.getfixturevalue(name) for name in request.param.split()][0]


def test_least_squares_matches_numpy(spark, tables):
    labels = dict(
        fetch_rows(tables, f"SELECT i, v FROM {sql.matrix('target')} WHERE j = 0")
    )
    cells = [
        cell
        for cell in fetch_rows(tables, f"FROM {sql.matrix('tall')}")
        if cell[0] in labels
    ]
    design, row_ids, column_ids = cells_to_dense(
        cells + [(i, 2**62, 1.0) for i in labels]
    )
    target = np.array([labels[i] for i in row_ids])
    coefs = np.linalg.lstsq(design, target)[0]
    rmse = np.sqrt(np.mean((design @ coefs - target) ** 2))
    terms = [*map(str, column_ids[:-1]), "intercept"]
    assert_rows_equal(
        models.least_squares_fit(spark, tables),
        [(term, value, rmse) for term, value in zip(terms, coefs)],
    )


@pytest.mark.usefixtures("either_method")
@pytest.mark.parametrize("n_rows", [2, 40])
def test_collinear_columns_give_minimum_norm_solution(spark, n_rows):
    x, y = np.random.default_rng(6).normal(size=(2, n_rows))
    features = np.c_[x, 3 * x, np.full(n_rows, 2.0)]
    min_norm_coefs = np.linalg.pinv(np.c_[features, np.ones(n_rows)]) @ y
    result_df = least_squares.fit_least_squares(
        dense_to_cells(spark, features), dense_to_cells(spark, np.c_[y])
    )
    assert_rows_equal(
        result_df.drop("rmse"), list(zip(["0", "1", "2", "intercept"], min_norm_coefs))
    )


def pad_with_unit_columns(columns, width):
    """Pad the dense columns to the given width with unit columns, each containing a single 1."""
    dense = np.eye(max(len(columns), width), width)
    dense[: len(columns), : columns.shape[1]] = columns
    return dense


@pytest.mark.parametrize("width", [512, 513, 2_000])
def test_least_squares_handles_badly_scaled_column_at_any_width(spark, width):
    design = np.c_[
        pad_with_unit_columns(
            np.random.default_rng(10).normal(size=(2_000, 3)) * [1e6, 1, 1], width
        ),
        np.ones(2_000),
    ]
    target = design[:, :3] @ [1, 2, 3] + 5
    expected = np.linalg.lstsq(design, target, rcond=1e-12)[0]
    result_df = least_squares.fit_least_squares(
        dense_to_cells(spark, design[:, :-1]), dense_to_cells(spark, np.c_[target])
    )
    terms = [*map(str, range(width)), "intercept"]
    assert_rows_equal(
        result_df,
        [(term, value, 0.0) for term, value in zip(terms, expected)],
        absolute=1e-6,
    )


@pytest.mark.usefixtures("tiny_limits")
def test_collinear_and_badly_scaled_columns_give_minimum_norm_solution(spark):
    x, large_feature, y = np.random.default_rng(11).normal(size=(3, 40))
    features = np.c_[np.outer(x, [1, 2, 3, 5, 8, 13]), 1e6 * large_feature]
    min_norm_coefs = np.linalg.pinv(np.c_[features, np.ones(40)], rcond=1e-12) @ y
    result_df = least_squares.fit_least_squares(
        dense_to_cells(spark, features), dense_to_cells(spark, np.c_[y])
    )
    assert_rows_equal(
        result_df.drop("rmse"), list(zip([*"0123456", "intercept"], min_norm_coefs))
    )


def compute_expected_projections(dense):
    centered = dense - dense.mean(axis=0)
    components = np.linalg.svd(centered, full_matrices=False).Vh[:3].T
    return centered @ (
        components * np.sign(components[np.abs(components).argmax(axis=0), range(3)])
    )


@pytest.mark.parametrize("width", [512, 513, 2_000])
def test_svd_and_pca_handle_badly_scaled_column_at_any_width(spark, width):
    dense = pad_with_unit_columns(
        np.random.default_rng(12).normal(size=(1_000, 5)) * [1e7, 4, 3, 2, 1], width
    )
    cells_df = dense_to_cells(spark, dense)
    assert_singular_vectors(svd.truncated_svd(cells_df), dense, 5)
    result_df = principal_components.project_rows(
        cells_df, principal_components.fit_principal_components(cells_df)
    )
    assert_rows_equal(
        result_df,
        [(i, *row) for i, row in enumerate(compute_expected_projections(dense))],
        absolute=1e-6,
    )


@pytest.mark.usefixtures("either_method")
def test_pca_handles_large_column_means(spark):
    dense = np.random.default_rng(13).normal(size=(200, 4)) * [4, 3, 2, 1] + [
        1e7,
        0,
        -1e5,
        3,
    ]
    cells_df = dense_to_cells(spark, dense)
    result_df = principal_components.project_rows(
        cells_df, principal_components.fit_principal_components(cells_df)
    )
    assert_rows_equal(
        result_df,
        [(i, *row) for i, row in enumerate(compute_expected_projections(dense))],
        absolute=1e-6,
    )


def test_principal_components_match_numpy(spark, tables):
    dense, row_ids, _ = cells_to_dense(fetch_rows(tables, f"FROM {sql.matrix('tall')}"))
    components = np.linalg.eigh(np.cov(dense.T)).eigenvectors[:, :-4:-1]
    components *= np.sign(components[np.abs(components).argmax(axis=0), range(3)])
    projected = (dense - dense.mean(axis=0)) @ components
    assert_rows_equal(
        models.principal_components(spark, tables),
        [(i, *row) for i, row in zip(row_ids, projected)],
    )


@pytest.mark.usefixtures("either_method")
def test_components_beyond_column_count_are_zero(spark):
    cells_df = dense_to_cells(spark, [[1.0, 2.0], [5.0, 2.0]])
    result_df = principal_components.project_rows(
        cells_df, principal_components.fit_principal_components(cells_df)
    )
    assert_rows_equal(result_df, [(0, -2.0, 0.0, 0.0), (1, 2.0, 0.0, 0.0)])


def assert_singular_vectors(result_df, dense, n_components):
    rows = result_df.collect()
    vectors = cells_to_dense([(row.j, row.component, row.loading) for row in rows])[0]
    sigmas = [
        sigma for _, sigma in sorted({(row.component, row.sigma) for row in rows})
    ]
    assert len(rows) == vectors.size == dense.shape[1] * n_components
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(n_components), atol=1e-9)
    np.testing.assert_allclose(
        np.linalg.norm(dense @ vectors, axis=0), sigmas, rtol=1e-6
    )
    np.testing.assert_allclose(
        np.linalg.svdvals(dense)[:n_components], sigmas, rtol=0.01
    )


def test_svd_of_narrow_matrix(spark, any_tables):
    dense = cells_to_dense(fetch_rows(any_tables, f"FROM {sql.matrix('scores')}"))[0]
    assert_singular_vectors(models.truncated_svd(spark, any_tables), dense, 5)


def test_svd_of_wide_matrix_with_flat_spectrum(spark):
    rng = np.random.default_rng(7)
    dense = rng.random((300, 600)) * (rng.random((300, 600)) < 0.04)
    dense[0] = 1
    assert_singular_vectors(svd.truncated_svd(dense_to_cells(spark, dense)), dense, 5)


@pytest.mark.usefixtures("either_method")
def test_svd_of_low_rank_matrix_returns_fewer_components(spark):
    rng = np.random.default_rng(8)
    dense = rng.normal(size=(8, 2)) @ rng.normal(size=(2, 20))
    assert_singular_vectors(svd.truncated_svd(dense_to_cells(spark, dense)), dense, 2)


def test_completion_beats_column_means_on_held_out_cells(spark, medium_tables):
    column_means = dict(
        fetch_rows(
            medium_tables,
            f"SELECT j, avg(v) FROM {sql.matrix('scores')} WHERE (i + j) % 10 != 0 GROUP BY j",
        )
    )
    result_df = models.matrix_completion(spark, medium_tables)
    assert_rows_equal(
        result_df.drop("predicted"),
        fetch_rows(
            medium_tables, f"FROM {sql.matrix('scores')} WHERE (i + j) % 10 = 0"
        ),
    )
    errors = np.array(
        [
            (row.predicted - row.actual, column_means[row.j] - row.actual)
            for row in result_df.collect()
        ]
    )
    model_error, baseline_error = np.linalg.norm(errors, axis=0)
    assert model_error < 0.6 * baseline_error


def test_completion_is_robust_to_duplicates_and_outliers(
    spark, medium_tables, tmp_path
):
    unique_cells = sorted(
        fetch_rows(medium_tables, f"SELECT 'scores', * FROM {sql.matrix('scores')}")
    )
    # Inject synthetic bad data: duplicate every twelfth row and add one extreme outlier rating.
    write_table(
        tmp_path,
        "matrix_cells",
        [*unique_cells, *unique_cells[::12], ("scores", 10**6 + 1, 0, 1e5)],
    )
    training_sql = f"{sql.matrix('scores')} WHERE (i + j) % 10 != 0"
    column_means = dict(
        fetch_rows(medium_tables, f"SELECT j, avg(v) FROM {training_sql} GROUP BY j")
    )
    duplicate_keys = {cell[1:3] for cell in unique_cells[::12]}
    rows = [
        row
        for row in models.matrix_completion(spark, str(tmp_path)).collect()
        if row[:2] not in duplicate_keys
    ]
    errors = np.array(
        [(row.predicted - row.actual, column_means[row.j] - row.actual) for row in rows]
    )
    model_error, baseline_error = np.linalg.norm(errors, axis=0)
    assert model_error < 0.6 * baseline_error


def test_completion_ignores_held_out_values_and_handles_unseen_indices(spark, tmp_path):
    training = [("scores", i, j, 3.0) for i in range(1, 4) for j in range(1, 4)] + [
        ("scores", 1, 1, None),
        ("scores", None, 1, 9.0),
    ]
    held_out = [
        ("scores", 1, 9, 1e6),
        ("scores", -12, 2, -1e6),
        ("scores", 2**62 + 1, 2**62 + 1, 7.0),
    ]
    write_table(tmp_path, "matrix_cells", training + held_out)
    assert_rows_equal(
        models.matrix_completion(spark, str(tmp_path)),
        [(*cell[1:], 3.0) for cell in held_out],
    )
