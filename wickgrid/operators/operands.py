"""Tagged operands: a cell's tag, not its source directory, assigns it to the left or the right matrix."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.operators.matrix import Shape, is_in_bounds

# The tags of the left operand, the right operand and the result.
DEFAULT_TAGS = "ABC"


class Tags(NamedTuple):
    """The characters that mark left, right and result cells."""

    left: str
    right: str
    result: str

    @classmethod
    def parse(cls, letters: str) -> Tags:
        if len(letters) != 3 or len(set(letters)) != 3:
            raise ValueError(
                f"tags must be three different characters, not {letters!r}"
            )
        return cls(*letters)


def union_operands(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames of tagged cells, keeping duplicates and recording each row's source in ``filed_under``."""
    return left.withColumn("filed_under", F.lit("left")).unionByName(
        right.withColumn("filed_under", F.lit("right"))
    )


def split_operands(
    cells: DataFrame, tags: str = DEFAULT_TAGS
) -> tuple[DataFrame, DataFrame]:
    """Split cells into the left and right operands by tag. Any other tag fails the job."""
    left, right, _ = Tags.parse(tags)
    tag = F.col("tag")
    valid_tag = F.when(tag.isin(left, right), tag).otherwise(
        F.raise_error(F.concat_ws(" ", F.lit("foreign tag"), tag))
    )
    return cells.filter(valid_tag == left).select("i", "j", "v"), cells.filter(
        valid_tag == right
    ).select("i", "j", "v")


def operand_error(left: Shape, right: Shape, tags: str = DEFAULT_TAGS) -> Column:
    """Return a tagged cell's error code: ``foreign_tag`` or ``out_of_range``. Null for valid cells and non-cell rows."""
    left_tag, right_tag, _ = Tags.parse(tags)
    tag = F.col("tag")
    in_bounds = F.when(tag == left_tag, is_in_bounds(*left)).otherwise(
        is_in_bounds(*right)
    )
    return F.when(~tag.isin(left_tag, right_tag), "foreign_tag").when(
        ~in_bounds, "out_of_range"
    )


def shape_error(left: Shape | None, right: Shape | None) -> str | None:
    """Return ``no_shape`` or ``shape_mismatch`` if the declared shapes cannot be multiplied, otherwise ``None``."""
    if left is None or right is None:
        return "no_shape"
    return "shape_mismatch" if left.n_cols != right.n_rows else None


def validate_operands(
    cells: DataFrame, left: Shape | None, right: Shape | None, tags: str = DEFAULT_TAGS
) -> DataFrame:
    """Compute data quality counts per tag for the output of :func:`union_operands`.

    Returns ``tag, n_cells, n_duplicate, n_misfiled, n_out_of_range``. The last two are null for an unknown tag, and
    ``n_out_of_range`` is also null for an operand whose shape is unknown.
    """
    left_tag, right_tag, _ = Tags.parse(tags)
    tag = F.col("tag")
    expected_source = F.when(tag == left_tag, "left").when(tag == right_tag, "right")
    in_left, in_right = (
        is_in_bounds(*shape) if shape else F.lit(None).cast("boolean")
        for shape in (left, right)
    )
    in_bounds = F.when(tag == left_tag, in_left).when(tag == right_tag, in_right)
    coordinate_counts = cells.groupBy("tag", "i", "j").agg(
        F.count("*").alias("n_lines"),
        F.sum((expected_source != F.col("filed_under")).cast("long")).alias(
            "n_misfiled"
        ),
    )
    return coordinate_counts.groupBy("tag").agg(
        F.sum("n_lines").alias("n_cells"),
        F.count_if(F.col("n_lines") > 1).alias("n_duplicate"),
        F.sum("n_misfiled").alias("n_misfiled"),
        F.sum((~in_bounds).cast("long") * F.col("n_lines")).alias("n_out_of_range"),
    )
