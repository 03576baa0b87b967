"""Validation of tagged operands that either records every error or fails on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.errors import BadInputError
from wickgrid.operators.matrix import Shape
from wickgrid.operators.operands import (
    DEFAULT_TAGS,
    Tags,
    shape_error,
    split_operands,
    validate_operands,
)
from wickgrid.sources.quarantine import quarantine_or_fail
from wickgrid.sources.scratch import create_local_df, store

_SHAPE_TYPE = "struct<n_rows: bigint, n_cols: bigint>"


def audit_operands(
    tagged_cells: DataFrame,
    left_shape: Shape | None,
    right_shape: Shape | None,
    output_root: str,
    tags: str = DEFAULT_TAGS,
    strict: bool = False,
) -> DataFrame:
    """Write the shape check result to the table ``shapes`` and return the report from :func:`validate_operands`.

    The result's ``status`` is ok, no_shape or shape_mismatch. A ``strict`` audit fails unless it is ok.
    """
    status = shape_error(left_shape, right_shape) or "ok"
    status_df = create_local_df(
        tagged_cells.sparkSession,
        [(status, left_shape, right_shape)],
        f"status string, left {_SHAPE_TYPE}, right {_SHAPE_TYPE}",
    )
    store(status_df, f"{output_root}/shapes")
    if strict and status != "ok":
        raise BadInputError(
            f"the operands cannot be multiplied ({status}): {left_shape} and {right_shape}"
        )
    return validate_operands(tagged_cells, left_shape, right_shape, tags)


def route_operands(
    tagged_cells: DataFrame, quarantine_path: str | None, tags: str = DEFAULT_TAGS
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`split_operands`, quarantining cells with unknown tags, or failing on them if no path is given."""
    left_tag, right_tag, _ = Tags.parse(tags)
    has_known_tag = F.coalesce(F.col("tag").isin(left_tag, right_tag), F.lit(False))
    quarantine_or_fail(
        tagged_cells.filter(~has_known_tag).withColumn("reason", F.lit("foreign_tag")),
        quarantine_path,
    )
    return split_operands(tagged_cells.filter(has_known_tag), tags)
