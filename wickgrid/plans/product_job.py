"""Batch job that multiplies two matrix folders and writes the product to a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.errors import require_positive
from wickgrid.operators.matrix import Matrix, Shape
from wickgrid.operators.operands import (
    DEFAULT_TAGS,
    Tags,
    operand_error,
    split_operands,
)
from wickgrid.operators.product import multiply
from wickgrid.plans.settings import validate_float_format
from wickgrid.sources import matrix_files
from wickgrid.sources.matrix_files import (
    DEFAULT_FLOAT_FORMAT,
    LINE_LOCATION_COLUMNS,
    TAGGED_CELL_COLUMNS,
)
from wickgrid.sources.quarantine import (
    get_quarantine_path,
    quarantine_or_fail,
    split_valid_and_rejected,
)
from wickgrid.sources.scratch import stage
from wickgrid.sources.storage import Storage


def multiply_tagged(
    tagged_cells: DataFrame,
    left_shape: Shape,
    right_shape: Shape,
    tags: str,
    groups: int,
) -> Matrix:
    """Split cells into operands by tag and stage their product, using tiled multiplication if they are dense enough."""
    left_cells, right_cells = split_operands(tagged_cells, tags)
    product = multiply(
        Matrix(left_cells, left_shape),
        Matrix(right_cells, right_shape),
        method="auto",
        groups=groups,
    )
    return Matrix(stage(product.cells), product.shape)


def run_product_job(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    output_folder: str,
    tags: str = DEFAULT_TAGS,
    float_format: str = DEFAULT_FLOAT_FORMAT,
    groups: int = 1,
    num_files: int = 1,
    strict: bool = False,
) -> Matrix:
    """Multiply two matrix folders into a new one, and return the product with its values unrounded.

    A cell's tag determines its operand, regardless of its source folder. Malformed lines, unknown tags and
    out-of-bounds cells go to the table ``<output_folder>.quarantine``; a ``strict`` run fails on them instead and
    writes nothing.
    """
    result_tag = Tags.parse(tags).result
    require_positive(groups=groups, num_files=num_files)
    validate_float_format(spark, float_format)
    Storage(spark, output_folder).require_absent(output_folder)
    left_shape, right_shape = (
        matrix_files.read_shape(spark, folder) for folder in (left_folder, right_folder)
    )
    left_shape.require_conforming(right_shape)

    lines = matrix_files.parse_cell_lines(
        matrix_files.read_data_lines(spark, [left_folder, right_folder])
    )
    validated = lines.withColumn(
        "reason", F.coalesce("reason", operand_error(left_shape, right_shape, tags))
    )
    cells, rejects = split_valid_and_rejected(
        validated, TAGGED_CELL_COLUMNS, LINE_LOCATION_COLUMNS
    )
    quarantine_or_fail(rejects, get_quarantine_path(output_folder, strict))
    product = multiply_tagged(cells, left_shape, right_shape, tags, groups)
    matrix_files.write_matrix(
        product, output_folder, result_tag, float_format, num_files
    )
    return product
