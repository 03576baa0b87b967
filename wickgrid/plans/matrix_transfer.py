"""Ingest matrices from text folders into typed tables, and export them back to text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.functions.text import unescape_file_name
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.matrix import Matrix, clean_cells, drop_near_zero, is_in_bounds
from wickgrid.sources import matrix_files
from wickgrid.sources.matrix_files import (
    DEFAULT_FLOAT_FORMAT,
    LINE_LOCATION_COLUMNS,
    TAGGED_CELL_COLUMNS,
)
from wickgrid.sources.quarantine import split_valid_and_rejected
from wickgrid.sources.scratch import store
from wickgrid.sources.storage import Storage


def ingest_matrix_folders(
    spark: SparkSession, input_root: str, output_root: str, escaped_names: bool = False
) -> DataFrame:
    """Load every matrix folder in ``input_root`` into the new tables ``cells``, ``shapes`` and ``quarantine``.

    ``cells`` is partitioned by folder and records each cell's source location, tag and ``status``: ok, out_of_range or
    no_shape. Returns those cells together with the locations of the quarantined lines, whose status is bad_line. Set
    ``escaped_names`` for folders restored from an archive, so that the tables use the original, unescaped names.
    """

    def unescape_names(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns(
            {name: unescape_file_name(F.col(name)) for name in columns if escaped_names}
        )

    Storage(spark, output_root).require_absent(output_root)
    folders = matrix_files.matrix_folders(spark, input_root)
    lines = matrix_files.parse_cell_lines(
        unescape_names(
            matrix_files.read_data_lines(spark, folders), "folder", "file_name"
        )
    )
    cells, rejects = split_valid_and_rejected(
        lines, [*TAGGED_CELL_COLUMNS, *LINE_LOCATION_COLUMNS], LINE_LOCATION_COLUMNS
    )
    shapes = store(
        unescape_names(matrix_files.read_shapes(spark, folders), "folder"),
        f"{output_root}/shapes",
    )

    in_bounds = is_in_bounds(F.col("n_rows"), F.col("n_cols"))
    status = (
        F.when(F.col("n_rows").isNull(), "no_shape")
        .when(in_bounds, "ok")
        .otherwise("out_of_range")
        .alias("status")
    )
    validated = (
        SizedLookup(shapes, ["folder"])
        .join(cells, "left")
        .select(*LINE_LOCATION_COLUMNS, status, *TAGGED_CELL_COLUMNS)
    )
    bad_lines = store(rejects, f"{output_root}/quarantine").select(
        *LINE_LOCATION_COLUMNS, F.col("reason").alias("status")
    )
    # Spark reads an empty partition value back as null.
    stored = store(validated, f"{output_root}/cells", "folder").fillna({"folder": ""})
    return stored.unionByName(bad_lines, allowMissingColumns=True)


def export_matrix(
    matrix: Matrix,
    path: str,
    tag: str,
    float_format: str = DEFAULT_FLOAT_FORMAT,
    num_files: int = 1,
) -> None:
    """Write a typed matrix as a folder that a strict product job accepts: only unique, in-bounds, nonzero cells."""
    cells = drop_near_zero(
        clean_cells(matrix.cells.filter(is_in_bounds(*matrix.shape)))
    )
    matrix_files.write_matrix(
        Matrix(cells, matrix.shape), path, tag, float_format, num_files
    )
