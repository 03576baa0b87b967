"""Data quality reports for incoming trade files and stored matrices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid import tuning
from wickgrid.functions.numbers import floor_div
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.matrix import is_in_bounds, is_valid_cell
from wickgrid.operators.series import Series, with_preceding_max


def audit_trade_files(parsed_lines: DataFrame) -> DataFrame:
    """Summarize each trade file: header validity, total and valid lines, time range and out-of-order timestamps."""
    line_no, ts = F.col("line_no"), F.col("ts")
    file_series = Series(
        ["file_name"],
        ["line_no"],
        floor_div(line_no, tuning.WINDOW_CHUNK_ROWS.of(parsed_lines)),
    )
    timestamps = parsed_lines.select("file_name", "header_ok", "line_no", "ts")
    with_previous = with_preceding_max(
        timestamps, file_series, previous=F.when(ts.isNotNull(), F.struct(line_no, ts))
    )
    return with_previous.groupBy("file_name", "header_ok").agg(
        F.count_if(line_no > 1).alias("n_lines"),
        F.count(ts).alias("n_good"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count_if(ts < F.col("previous.ts")).alias("n_backward"),
    )


def profile_matrices(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Profile each ``matrix``: invalid and out-of-bounds cells, maximum nonzeros per row and column, and three norms.

    The table is scanned once and aggregated in three steps: per cell, per row and column, and per matrix.
    """
    is_valid, v = is_valid_cell(), F.col("v")
    cell_totals = cells.groupBy(
        "matrix", *(F.when(is_valid, F.col(index)).alias(index) for index in "ij")
    ).agg(
        F.count_if(~is_valid).alias("n_unusable"),
        F.coalesce(F.sum(F.when(is_valid, v)), F.lit(0.0)).alias("v"),
    )
    with_shape = SizedLookup(shapes, ["matrix"]).join(cell_totals, "left")
    is_out_of_bounds = F.when(
        F.col("n_rows").isNotNull(),
        (v != 0) & ~is_in_bounds(F.col("n_rows"), F.col("n_cols")),
    )
    axis_stats = (
        with_shape.select("*", F.posexplode(F.array("i", "j")).alias("axis", "index"))
        .groupBy("matrix", "axis", "index")
        .agg(
            F.sum("n_unusable").alias("n_unusable"),
            F.count_if(v != 0).alias("n_cells"),
            F.sum(is_out_of_bounds.cast("long")).alias("n_out_of_range"),
            F.sum(F.abs(v)).alias("weight"),
            F.sum(v * v).alias("squares"),
        )
    )

    def row_stat(name: str) -> Column:
        return F.when(F.col("axis") == 0, F.col(name))

    def column_stat(name: str) -> Column:
        return F.when(F.col("axis") == 1, F.col(name))

    return axis_stats.groupBy("matrix").agg(
        *(
            F.sum(row_stat(name)).alias(name)
            for name in ("n_unusable", "n_cells", "n_out_of_range")
        ),
        F.max(row_stat("n_cells")).alias("longest_row"),
        F.max(column_stat("n_cells")).alias("longest_col"),
        F.sqrt(F.sum(row_stat("squares"))).alias("frobenius"),
        F.max(column_stat("weight")).alias("norm_one"),
        F.max(row_stat("weight")).alias("norm_inf"),
    )
