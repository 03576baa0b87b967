"""Run a table of matrix multiplication requests, where an invalid request fails without affecting the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wickgrid.operators.matrix import Shape
from wickgrid.operators.operands import DEFAULT_TAGS, Tags
from wickgrid.plans.product_job import multiply_tagged
from wickgrid.plans.settings import MAX_JOBS, validate_float_format
from wickgrid.session import run_concurrently
from wickgrid.sources import matrix_files
from wickgrid.sources.matrix_files import (
    DEFAULT_FLOAT_FORMAT,
    LINE_LOCATION_COLUMNS,
    TAGGED_CELL_COLUMNS,
)
from wickgrid.sources.quarantine import split_valid_and_rejected
from wickgrid.sources.scratch import collect_at_most, create_local_df

_JOB_RESULT_SCHEMA = "job_id bigint, status string, n_rows bigint, n_cols bigint, n_cells bigint, abs_sum double"


def _summarize_folders(cells: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the index range per folder and tag, plus a row with a null tag for each folder with malformed lines."""
    index_ranges = cells.groupBy("folder", "tag").agg(
        F.min(F.least("i", "j")).alias("lowest"),
        F.max("i").alias("last_row"),
        F.max("j").alias("last_col"),
    )
    return index_ranges.unionByName(
        rejects.select("folder", "reason").distinct(), allowMissingColumns=True
    )


def _with_status(
    requests: DataFrame,
    shapes: DataFrame,
    summaries: DataFrame,
    invalid_formats: list[str],
) -> DataFrame:
    """Add ``left_shape``, ``right_shape`` and ``status`` (the first validation error, or ok) to each request."""
    for side in ("left", "right"):
        side_shapes = shapes.select("folder", F.struct(*Shape._fields)).toDF(
            f"{side}_folder", f"{side}_shape"
        )
        requests = requests.join(side_shapes, f"{side}_folder", "left")

    tag_letters, tag, left_shape, right_shape = map(
        F.col, ("tag_letters", "tag", "left_shape", "right_shape")
    )
    left_tag, right_tag, result_tag = (
        tag_letters.substr(position, 1) for position in (1, 2, 3)
    )
    n_distinct_tags = F.size(F.array_distinct(F.array(left_tag, right_tag, result_tag)))
    shape = F.when(tag == left_tag, left_shape).when(tag == right_tag, right_shape)
    out_of_range = (
        (F.col("lowest") < 0)
        | (F.col("last_row") >= shape.n_rows)
        | (F.col("last_col") >= shape.n_cols)
    )
    status = (
        F.when((F.length(tag_letters) != 3) | (n_distinct_tags != 3), "bad_tags")
        .when(
            (F.least("n_groups", "num_files") < 1)
            | F.col("float_format").isin(invalid_formats),
            "bad_setting",
        )
        .when(left_shape.isNull() | right_shape.isNull(), "no_shape")
        .when(left_shape.n_cols != right_shape.n_rows, "shape_mismatch")
        .when(F.bool_or(F.col("reason").isNotNull()), "bad_line")
        .when(F.bool_or(~tag.isin(left_tag, right_tag)), "foreign_tag")
        .when(F.bool_or(out_of_range), "out_of_range")
        .otherwise("ok")
    )
    request_folders = requests.withColumn(
        "folder", F.explode(F.array("left_folder", "right_folder"))
    )
    return (
        request_folders.join(summaries, "folder", "left")
        .groupBy(*requests.columns)
        .agg(status.alias("status"))
    )


def _is_invalid_format(spark: SparkSession, float_format: str) -> bool:
    try:
        validate_float_format(spark, float_format)
    except ValueError:
        return True
    return False


def _execute_request(request: Row, cells: DataFrame, output_root: str) -> tuple:
    """Write the product if the request is valid, and return its result row."""
    if request.status != "ok":
        return request.job_id, request.status, None, None, None, None
    tagged_cells = cells.filter(
        F.col("folder").isin(request.left_folder, request.right_folder)
    )
    left_shape = Shape(*request.left_shape)
    right_shape = Shape(*request.right_shape)
    product = multiply_tagged(
        tagged_cells, left_shape, right_shape, request.tag_letters, request.n_groups
    )
    output_folder = f"{output_root}/{request.job_id}"
    result_tag = Tags.parse(request.tag_letters).result
    matrix_files.write_matrix(
        product, output_folder, result_tag, request.float_format, request.num_files
    )
    n_cells, abs_sum = product.cells.agg(F.count("*"), F.sum(F.abs("v"))).first()
    return request.job_id, request.status, *product.shape, n_cells, abs_sum or 0.0


def run_product_requests(
    requests: DataFrame, input_root: str, output_root: str
) -> DataFrame:
    """Run a table of ``job_id, left_folder, right_folder, tag_letters, float_format, n_groups, num_files``.

    Folders are relative to ``input_root`` and are parsed once, even if several requests reference them. Each valid
    request's product is written to ``output_root/<job_id>``. Returns each request's ``status`` and, if that is ok, the
    product's shape, cell count and sum of absolute values.
    """
    spark = requests.sparkSession
    defaults = {
        "tag_letters": DEFAULT_TAGS,
        "float_format": DEFAULT_FLOAT_FORMAT,
        "n_groups": 1,
        "num_files": 1,
    }
    requests = requests.fillna(defaults)
    request_rows = collect_at_most(requests, MAX_JOBS, "product requests")
    folder_names = {
        name
        for request in request_rows
        for name in (request.left_folder, request.right_folder)
    }
    folders = [f"{input_root}/{name}" for name in sorted(folder_names)]
    invalid_formats = [
        fmt
        for fmt in {request.float_format for request in request_rows}
        if _is_invalid_format(spark, fmt)
    ]

    lines = matrix_files.parse_cell_lines(matrix_files.read_data_lines(spark, folders))
    cells, rejects = split_valid_and_rejected(
        lines, [*TAGGED_CELL_COLUMNS, "folder"], LINE_LOCATION_COLUMNS
    )
    shapes = matrix_files.read_shapes(spark, folders)
    validated = _with_status(
        requests, shapes, _summarize_folders(cells, rejects), invalid_formats
    )
    validated_rows = collect_at_most(validated, MAX_JOBS, "product requests")
    results = run_concurrently(
        spark,
        lambda request: _execute_request(request, cells, output_root),
        validated_rows,
    )
    return create_local_df(spark, results, _JOB_RESULT_SCHEMA)
