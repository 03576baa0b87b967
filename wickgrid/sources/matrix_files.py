"""Read and write matrix folders: ``data/`` holds ``tag i j v`` lines and the ``size`` file declares the shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.functions.numbers import is_finite
from wickgrid.functions.text import is_blank
from wickgrid.operators.matrix import Matrix, Shape
from wickgrid.sources.ordered_files import write_sorted_files
from wickgrid.sources.quarantine import quarantine_or_fail, split_valid_and_rejected
from wickgrid.sources.storage import Storage
from wickgrid.sources.text_files import get_path_component, read_lines

# Default tag and Java number format for writing a matrix product.
DEFAULT_RESULT_TAG = "C"
DEFAULT_FLOAT_FORMAT = "%.3f"

TAGGED_CELL_COLUMNS = ("tag", "i", "j", "v")
LINE_LOCATION_COLUMNS = ("folder", "file_name", "line_no")

_INDEX_PATTERN = r"[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_CELL_LINE_PATTERN = rf"\A[^ \t]++[ \t]++{_INDEX_PATTERN}[ \t]++{_INDEX_PATTERN}[ \t]++{_DECIMAL_PATTERN}(?:[ \t]|\z)"
_SIZE_LINE_PATTERN = r"\A(-?[0-9]+)[ \t]+(-?[0-9]+)(?:[ \t]|\z)"


def parse_cell_lines(lines: DataFrame) -> DataFrame:
    """Parse valid cell lines into ``tag, i, j, v`` and set ``reason`` to ``bad_line`` for other nonblank lines.

    Fields are separated by one or more spaces or tabs. Fields after the fourth are ignored.
    """
    line = F.col("line")
    # The explode prevents Catalyst from inlining the regex match into every downstream filter.
    tokenized = lines.withColumn(
        "fields",
        F.explode(
            F.array(F.when(line.rlike(_CELL_LINE_PATTERN), F.split(line, r"[ \t]+", 5)))
        ),
    )
    tag, i, j, v = (F.get("fields", index) for index in range(4))
    is_cell = F.coalesce(is_finite(v.try_cast("double")), F.lit(False))
    typed_fields = zip(
        TAGGED_CELL_COLUMNS,
        [tag, i.try_cast("long"), j.try_cast("long"), v.try_cast("double")],
    )
    return tokenized.select(
        *lines.columns,
        *(F.when(is_cell, value).alias(name) for name, value in typed_fields),
        F.when(~is_cell & ~is_blank(line), "bad_line").alias("reason"),
    )


def read_data_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read matrix data files as ``folder, file_name, line_no, line``, skipping folders that have no data."""
    data_paths = [
        f"{folder}/data"
        for folder in dict.fromkeys(folders)
        if Storage(spark, folder).exists(f"{folder}/data")
    ]
    return read_lines(spark, data_paths).select(
        get_path_component(3).alias("folder"), "file_name", "line_no", "line"
    )


def read_shapes(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read matrix size files as ``folder, n_rows, n_cols``, skipping missing or malformed files."""
    size_paths = [
        f"{folder}/size"
        for folder in folders
        if Storage(spark, folder).exists(f"{folder}/size")
    ]
    first_lines = read_lines(spark, size_paths).filter(F.col("line_no") == 1)
    return first_lines.select(
        get_path_component(2).alias("folder"), *_parse_shape_fields(F.col("line"))
    ).dropna()


def read_shape(spark: SparkSession, folder: str) -> Shape:
    """Read the declared shape of a matrix folder. The shape is never inferred from the cells."""
    if not Storage(spark, folder).exists(f"{folder}/size"):
        raise ValueError(f"{folder} has no size file")
    shape = (
        spark.read.text(f"{folder}/size")
        .select(*_parse_shape_fields(F.col("value")))
        .first()
    )
    if shape is None or None in tuple(shape):
        raise ValueError(
            f"{folder}/size does not start with the numbers of rows and columns"
        )
    return Shape(*shape)


def _parse_shape_fields(line: Column) -> list[Column]:
    groups = enumerate(Shape._fields, start=1)
    return [
        F.regexp_extract(line, _SIZE_LINE_PATTERN, group).try_cast("long").alias(name)
        for group, name in groups
    ]


def matrix_folders(spark: SparkSession, root: str) -> list[str]:
    """List the paths of the matrix folders directly under ``root``."""
    return [f"{root}/{name}" for name in Storage(spark, root).children(root)]


def read_matrix(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> Matrix:
    """Read a folder as a matrix of ``tag, i, j, v`` cells. A folder with a size file but no data is a zero matrix.

    Malformed lines are written to the table at ``quarantine_path``. If no path is given, they fail the read.
    """
    shape = read_shape(spark, path)
    cells, rejected = split_valid_and_rejected(
        parse_cell_lines(read_data_lines(spark, [path])),
        TAGGED_CELL_COLUMNS,
        LINE_LOCATION_COLUMNS,
    )
    quarantine_or_fail(rejected, quarantine_path)
    return Matrix(cells, shape)


def cell_line(
    tag: str = DEFAULT_RESULT_TAG, float_format: str = DEFAULT_FLOAT_FORMAT
) -> Column:
    """Return a column expression that formats cell ``i, j, v`` as a line of a data file."""
    return F.concat_ws(
        "\t", F.lit(tag), "i", "j", F.format_string(float_format, "v")
    ).alias("line")


def format_cells(
    cells: DataFrame,
    tag: str = DEFAULT_RESULT_TAG,
    float_format: str = DEFAULT_FLOAT_FORMAT,
) -> DataFrame:
    """Format cells as the lines of a data file."""
    return cells.select(cell_line(tag, float_format))


def write_shape(spark: SparkSession, folder: str, shape: Shape) -> None:
    """Write a folder's size file. It is written last, so it also serves as the completion marker."""
    Storage(spark, folder).write_marker(
        f"{folder}/size", f"{shape.n_rows}\t{shape.n_cols}"
    )


def write_matrix(
    matrix: Matrix,
    path: str,
    tag: str = DEFAULT_RESULT_TAG,
    float_format: str = DEFAULT_FLOAT_FORMAT,
    num_files: int = 1,
) -> None:
    """Write a new matrix folder with at most ``num_files`` data files, in row-major order across files."""
    spark = matrix.cells.sparkSession
    Storage(spark, path).require_absent(path)
    write_sorted_files(
        matrix.cells,
        f"{path}/data",
        ["i", "j"],
        cell_line(tag, float_format),
        num_files,
    )
    write_shape(spark, path, matrix.shape)
