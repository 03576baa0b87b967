"""Helpers for comparing Spark results with expected rows, ignoring row order and allowing floating-point error."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wickgrid.operators.matrix import CELL_SCHEMA
from wickgrid.sources.scratch import create_local_df


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    exact_keys = {
        f.name: table[f.name]
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    }
    float_keys = {
        f.name: table[f.name].cast(pa.float32())
        for f in table.schema
        if pa.types.is_floating(f.type)
    }
    sort_keys = pa.table({**exact_keys, **float_keys, "row": np.arange(len(table))})
    return table.take(
        sort_keys.sort_by([(name, "ascending") for name in [*exact_keys, *float_keys]])[
            "row"
        ]
    )


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, absolute: float = 1e-9
) -> None:
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=absolute,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, for example {mismatches[:3]}"
            )


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, absolute: float = 1e-9
) -> None:
    with connect_duckdb(data_dir) as conn:
        assert_tables_equal(df.toArrow(), conn.sql(query).to_arrow_table(), absolute)


def assert_rows_equal(
    df: DataFrame, expected: list[tuple], absolute: float = 1e-9
) -> None:
    actual = df.toArrow()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(actual, pa.Table.from_pylist(records, actual.schema), absolute)


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(query).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def dense_to_cells(spark: SparkSession, dense: object) -> DataFrame:
    """Convert the nonzero entries of a 2D array to a DataFrame of cells in coordinate (COO) format."""
    dense = np.array(dense, dtype=float)
    return create_local_df(
        spark, [(i, j, dense[i, j]) for i, j in np.argwhere(dense)], CELL_SCHEMA
    )


def cells_to_dense(cells: list[tuple]) -> tuple[np.ndarray, list[int], list[int]]:
    """Return a dense array over the occupied rows and columns, plus their indices. Coordinates must be unique."""
    i, j, v = zip(*cells)
    (row_ids, row_positions), (col_ids, col_positions) = np.unique(
        i, return_inverse=True
    ), np.unique(j, return_inverse=True)
    dense = np.zeros((len(row_ids), len(col_ids)))
    dense[row_positions, col_positions] = v
    return dense, row_ids.tolist(), col_ids.tolist()
