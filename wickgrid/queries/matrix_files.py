"""Jobs that read, validate, multiply and write matrix folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.functions.text import escape_file_name
from wickgrid.operators import operands
from wickgrid.operators.matrix import Matrix, Shape, nonzero_cells
from wickgrid.plans import (
    matrix_transfer,
    operand_checks,
    product_job,
    product_requests,
)
from wickgrid.queries import inputs
from wickgrid.queries import sql_parts as sql
from wickgrid.session import get_shuffle_partitions
from wickgrid.sources import matrix_files
from wickgrid.sources.scratch import new_scratch_path
from wickgrid.sources.tables import load_table
from wickgrid.sources.text_files import read_in_file_order

_INSIDE_SQL = "(i >= 0 AND j >= 0 AND i < n_rows AND j < n_cols)"
_MAIN_CELLS_SQL = (
    f"(FROM {sql.PARSED_CELL_LINES} WHERE is_cell AND folder IN ('main_a', 'main_b'))"
)
_HOME_SQL = "CASE tag WHEN 'A' THEN 'main_a' WHEN 'B' THEN 'main_b' END"

MULTIPLY_MATRIX_FOLDERS_SQL = f"""
WITH kept AS MATERIALIZED (FROM {_MAIN_CELLS_SQL} JOIN matrix_shapes ON matrix = {_HOME_SQL} WHERE {_INSIDE_SQL})
SELECT *, {sql.format_cell_line("C", 3)} AS line
FROM {sql.product("(FROM kept WHERE tag = 'A')", "(FROM kept WHERE tag = 'B')")}"""


def multiply_matrix_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply two matrix folders, write the product folder, and return each cell with its formatted line."""
    root = inputs.prepare_matrix_root(spark, sf_dir, "main_a", "main_b")
    product = product_job.run_product_job(
        spark,
        f"{root}/main_a",
        f"{root}/main_b",
        new_scratch_path(spark, "product"),
        num_files=get_shuffle_partitions(spark),
    )
    return product.cells.select("i", "j", "v", matrix_files.cell_line())


RUN_PRODUCT_REQUESTS_SQL = f"""
WITH jobs AS (
    SELECT job_id, left_folder, right_folder, coalesce(tag_letters, 'ABC') AS tags,
        a.n_rows AS m, a.n_cols AS k, b.n_rows AS k2, b.n_cols AS n,
        least(n_groups, num_files) < 1 OR NOT regexp_full_match(
            regexp_replace(float_format, '%[%n]', '', 'g'), '[^%]*(%[-+ 0,(]*[0-9]*([.][0-9]+)?[eEfgGsS])?[^%]*'
        ) AS has_bad_setting
    FROM product_jobs LEFT JOIN matrix_shapes a ON a.matrix = left_folder
    LEFT JOIN matrix_shapes b ON b.matrix = right_folder),
lines AS MATERIALIZED (FROM jobs LEFT JOIN {sql.PARSED_CELL_LINES} ON folder IN (left_folder, right_folder)),
checked AS (
    SELECT job_id, m, n, CASE
        WHEN length(tags) != 3 OR len(list_distinct([tags[1], tags[2], tags[3]])) != 3 THEN 'bad_tags'
        WHEN has_bad_setting THEN 'bad_setting'
        WHEN k IS NULL OR k2 IS NULL THEN 'no_shape'
        WHEN k != k2 THEN 'shape_mismatch'
        WHEN bool_or(NOT is_cell) THEN 'bad_line'
        WHEN bool_or(tag NOT IN (tags[1], tags[2])) THEN 'foreign_tag'
        WHEN bool_or(i < 0 OR j < 0 OR if(tag = tags[1], i >= m OR j >= k, i >= k OR j >= n)) THEN 'out_of_range'
        ELSE 'ok' END AS status
    FROM lines GROUP BY job_id, tags, has_bad_setting, m, k, k2, n),
products AS (
    SELECT a.job_id, abs(sum(a.v * b.v)) AS size FROM lines a JOIN lines b ON a.job_id = b.job_id AND a.j = b.i
    WHERE a.tag = a.tags[1] AND b.tag = b.tags[2] GROUP BY a.job_id, a.i, b.j HAVING size > 1e-9)
SELECT job_id, status, if(status = 'ok', m, NULL) AS n_rows, if(status = 'ok', n, NULL) AS n_cols,
    if(status = 'ok', count(size), NULL) AS n_cells, if(status = 'ok', coalesce(sum(size), 0), NULL) AS abs_sum
FROM checked LEFT JOIN products USING (job_id) GROUP BY job_id, status, m, n"""


def run_product_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a table of product requests, each with its own tags and format. Invalid requests do not fail the batch."""
    escaped_folder_cols = {
        name: escape_file_name(F.col(name)) for name in ("left_folder", "right_folder")
    }
    requests_df = load_table(spark, sf_dir, "product_jobs").withColumns(
        escaped_folder_cols
    )
    root = inputs.prepare_matrix_root(spark, sf_dir)
    return product_requests.run_product_requests(
        requests_df, root, new_scratch_path(spark, "products")
    )


INGEST_MATRIX_FOLDERS_SQL = f"""
SELECT folder, file_name, line_no,
    CASE WHEN NOT is_cell THEN 'bad_line' WHEN matrix IS NULL THEN 'no_shape' WHEN {_INSIDE_SQL} THEN 'ok'
        ELSE 'out_of_range' END AS status, tag, i, j, v
FROM {sql.PARSED_CELL_LINES} LEFT JOIN matrix_shapes ON matrix = folder"""


def ingest_matrix_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all matrix folders into one typed cell table, recording each cell's source folder, file and line."""
    root = inputs.prepare_matrix_root(spark, sf_dir)
    return matrix_transfer.ingest_matrix_folders(
        spark, root, new_scratch_path(spark, "matrix-table"), escaped_names=True
    )


EXPORT_MATRIX_FOLDER_SQL = f"""
SELECT row_number() OVER (ORDER BY i, j) AS position, {sql.format_cell_line("A", 6)} AS line
FROM {sql.CLEAN_CELLS} JOIN matrix_shapes USING (matrix)
WHERE matrix = 'sparse_a' AND {_INSIDE_SQL} AND abs(v) > 1e-9"""


def export_matrix_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a typed matrix as a cleaned folder that the product job can read.

    If the matrix has no declared shape, all cells are treated as out of bounds.
    """
    (shape,), output_path = inputs.shapes(spark, sf_dir, "sparse_a"), new_scratch_path(
        spark, "matrix"
    )
    matrix = Matrix(inputs.cells(spark, sf_dir, "sparse_a"), shape or Shape(0, 0))
    matrix_transfer.export_matrix(
        matrix, output_path, tag="A", float_format="%.6f", num_files=4
    )
    return read_in_file_order(spark, f"{output_path}/data")


READ_MATRIX_SQL = f"""
SELECT tag, i, j, v, n_rows, n_cols FROM {_MAIN_CELLS_SQL} JOIN matrix_shapes ON matrix = folder
WHERE folder = 'main_a'"""


def read_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read one matrix folder's cells and add the shape from its size file as columns."""
    folder = f"{inputs.prepare_matrix_root(spark, sf_dir, 'main_a')}/main_a"
    matrix = matrix_files.read_matrix(
        spark, folder, new_scratch_path(spark, "quarantine")
    )
    return matrix.cells.withColumns(
        {
            name: F.lit(size).cast("long")
            for name, size in matrix.shape._asdict().items()
        }
    )


WRITE_MATRIX_SQL = f"""
SELECT 'C' AS tag, i, j, {sql.format_decimal("v", 3)}::DOUBLE AS v FROM {sql.matrix("sparse_c")} WHERE v != 0"""


def write_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a matrix whose column indices exceed 32 bits to a folder, then read it back in strict mode."""
    (matrix,), output_path = inputs.load_matrices(
        spark, sf_dir, "sparse_c"
    ), new_scratch_path(spark, "matrix")
    matrix_files.write_matrix(
        Matrix(nonzero_cells(matrix.cells), matrix.shape),
        output_path,
        num_files=get_shuffle_partitions(spark),
    )
    return matrix_files.read_matrix(spark, output_path).cells


FORMAT_CELLS_SQL = f"SELECT {sql.format_cell_line('B', 3)} AS line FROM {sql.matrix('dense_b')} WHERE v != 0"


def format_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format a right operand's cells as tagged lines with three decimal places."""
    return matrix_files.format_cells(
        nonzero_cells(inputs.cells(spark, sf_dir, "dense_b")), tag="B"
    )


UNION_OPERANDS_SQL = f"""
SELECT tag, i, j, v, if(folder = 'main_a', 'left', 'right') AS filed_under FROM {_MAIN_CELLS_SQL}"""


def union_operands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the cells of both operand folders into one tagged table, keeping duplicates."""
    cells_df = matrix_files.parse_cell_lines(
        load_table(spark, sf_dir, "matrix_lines")
    ).filter(F.col("tag").isNotNull())
    left_df, right_df = (
        cells_df.filter(F.col("folder") == name) for name in ("main_a", "main_b")
    )
    return operands.union_operands(left_df, right_df).select(
        *matrix_files.TAGGED_CELL_COLUMNS, "filed_under"
    )


SPLIT_OPERANDS_SQL = f"""
SELECT i, j, v, if(tag = 'A', 'left', 'right') AS operand FROM {_MAIN_CELLS_SQL} WHERE tag IN ('A', 'B')"""


def split_operands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each cell to its ``operand`` by tag, regardless of source folder. Quarantine cells with unknown tags."""
    left_df, right_df = operand_checks.route_operands(
        union_operands(spark, sf_dir), new_scratch_path(spark, "quarantine")
    )
    return left_df.withColumn("operand", F.lit("left")).union(
        right_df.withColumn("operand", F.lit("right"))
    )


VALIDATE_OPERANDS_SQL = f"""
SELECT tag, count(*) AS n_cells, count(*) FILTER (copy_no = 2) AS n_duplicate,
    sum((folder != {_HOME_SQL})::INT)::BIGINT AS n_misfiled,
    sum(if(matrix IS NULL, NULL, (NOT {_INSIDE_SQL})::INT))::BIGINT AS n_out_of_range
FROM (SELECT *, row_number() OVER (PARTITION BY tag, i, j) AS copy_no FROM {_MAIN_CELLS_SQL})
LEFT JOIN matrix_shapes ON matrix = {_HOME_SQL} GROUP BY tag"""


def validate_operands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit both operands for misfiled cells, out-of-range indices, duplicates and unknown tags before multiplying."""
    left_shape, right_shape = inputs.shapes(spark, sf_dir, "main_a", "main_b")
    return operand_checks.audit_operands(
        union_operands(spark, sf_dir),
        left_shape,
        right_shape,
        new_scratch_path(spark, "operand-audit"),
    )
