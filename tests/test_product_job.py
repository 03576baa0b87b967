"""End-to-end tests for the matrix product job, from input folders to output folder."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from wickgrid.__main__ import main
from wickgrid.errors import BadInputError
from wickgrid.plans.matrix_transfer import ingest_matrix_folders
from wickgrid.plans.product_job import run_product_job
from wickgrid.plans.product_requests import run_product_requests
from wickgrid.sources.line_archive import restore_matrix_folders
from wickgrid.sources.scratch import create_local_df
from wickgrid.sources.tables import SCHEMAS

SQUARE_MATRIX = [[0.125, 0.904, 0.311], [0.676, 0.048, 0.733], [0.259, 0.887, 0.562]]


def format_matrix_lines(
    tag: str, values: object, float_format: str = "%s"
) -> list[str]:
    return [
        f"{tag}\t{i}\t{j}\t{float_format % v}"
        for (i, j), v in np.ndenumerate(np.array(values))
        if v
    ]


def make_folder(path: Path, tag: str, values: object, *extra_lines: str) -> str:
    path.mkdir(parents=True)
    (path / "size").write_text("{}\t{}\n".format(*np.shape(values)))
    if lines := [*format_matrix_lines(tag, values), *extra_lines]:
        (path / "data").mkdir()
        (path / "data" / "cells").write_text("\n".join(lines))
    return str(path)


def read_matrix_output(folder: Path) -> tuple[str, list[str]]:
    parts = sorted((folder / "data").glob("part-*"))
    assert all(
        (folder / "size").stat().st_mtime_ns >= part.stat().st_mtime_ns
        for part in parts
    )
    return (folder / "size").read_text(), [
        line for part in parts for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize("groups", ["1", "3"])
def test_multiplying_by_identity_changes_only_the_tag(spark, tmp_path, groups):
    left = make_folder(tmp_path / "a", "A", SQUARE_MATRIX)
    right = make_folder(tmp_path / "b", "B", np.eye(3))
    main(["multiply", left, right, str(tmp_path / "c"), "--groups", groups, "--strict"])
    assert read_matrix_output(tmp_path / "c") == (
        "3\t3",
        format_matrix_lines("C", SQUARE_MATRIX),
    )


def test_folder_without_data_is_read_as_zero_matrix(spark, tmp_path):
    left = make_folder(tmp_path / "a", "A", SQUARE_MATRIX)
    right = make_folder(tmp_path / "b", "B", np.zeros((3, 4)))
    run_product_job(
        spark, left, right, str(tmp_path / "c"), float_format="%.6f", strict=True
    )
    assert read_matrix_output(tmp_path / "c") == ("3\t4", [])


def test_zero_threshold_is_applied_before_formatting(spark, tmp_path):
    left = make_folder(tmp_path / "a", "A", [[1, 1]])
    right = make_folder(
        tmp_path / "b", "B", [[1, 0.0004, 1e-10, -0.0004, 0.0625], [-1, 0, 0, 0, 0]]
    )
    run_product_job(spark, left, right, str(tmp_path / "c"))
    assert read_matrix_output(tmp_path / "c") == (
        "1\t5",
        ["C\t0\t1\t0.000", "C\t0\t3\t-0.000", "C\t0\t4\t0.063"],
    )


def test_dense_product_with_ragged_blocks_is_written_in_row_major_order(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    a = rng.integers(-3, 4, (37, 45))
    b = rng.integers(-3, 4, (45, 41))
    left = make_folder(tmp_path / "a", "X", a)
    right = make_folder(tmp_path / "b", "Y", b)
    run_product_job(
        spark,
        left,
        right,
        str(tmp_path / "c"),
        tags="XYZ",
        float_format="%.1f",
        groups=2,
        num_files=3,
    )
    assert read_matrix_output(tmp_path / "c") == (
        "37\t41",
        format_matrix_lines("Z", a @ b, "%.1f"),
    )


def test_routes_cells_by_tag_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic lines that are invalid or placed in the other operand's folder.
    left = make_folder(
        tmp_path / "a", "A", [[1, 2]], "B 1 0 10", "", "Z 0 0 1", "A 1 0 1", "A 0 0"
    )
    right = make_folder(tmp_path / "b", "B", [[3], [0]], "B 0 0 1")
    output = tmp_path / "c"
    with pytest.raises(BadInputError):
        run_product_job(spark, left, right, str(output), strict=True)
    assert not output.exists()

    run_product_job(spark, left, right, str(output))
    assert read_matrix_output(output) == ("1\t1", ["C\t0\t0\t24.000"])
    assert_rows_equal(
        spark.read.parquet(f"{output}.quarantine").select(
            "folder", "line_no", "reason", "line"
        ),
        [
            ("a", 5, "foreign_tag", "Z 0 0 1"),
            ("a", 6, "out_of_range", "A 1 0 1"),
            ("a", 7, "bad_line", "A 0 0"),
        ],
    )
    with pytest.raises(FileExistsError):
        run_product_job(spark, left, right, str(output))


@pytest.mark.parametrize(
    ("size", "options", "complaint"),
    [
        ("2\t2", {}, "cannot multiply"),
        ("three", {}, "numbers of rows and columns"),
        ("3\t3", {"tags": "AAC"}, "three different"),
        ("3\t3", {"tags": "AB"}, "three different"),
        ("3\t3", {"float_format": "%d"}, "number format"),
        ("3\t3", {"groups": 0}, "groups"),
        ("3\t3", {"num_files": 0}, "num_files"),
    ],
)
def test_invalid_shapes_and_options_fail_before_writing(
    spark, tmp_path, size, options, complaint
):
    left = make_folder(tmp_path / "a", "A", SQUARE_MATRIX)
    right = make_folder(tmp_path / "b", "B", np.eye(2))
    (tmp_path / "b" / "size").write_text(size)
    with pytest.raises(ValueError, match=complaint):
        run_product_job(spark, left, right, str(tmp_path / "c"), **options)
    assert not list(tmp_path.glob("c*"))


def test_requests_use_their_own_settings_and_failed_requests_write_nothing(
    spark, tmp_path
):
    for name, tag, values in [
        ("a", "A", SQUARE_MATRIX),
        ("unit", "B", np.eye(3)),
        ("zero", "B", np.zeros((3, 2))),
    ]:
        make_folder(tmp_path / "in" / name, tag, values)
    requests = [
        (1, "a", "unit", "ABR", "%.5f", 3, 2),
        (2, "a", "zero", None, None, None, None),
        (3, "zero", "a", "BAC", None, 1, 1),
        (4, "a", "unit", None, "%d", None, None),
        (5, "a", "unit", None, None, None, 0),
    ]
    results_df = run_product_requests(
        create_local_df(spark, requests, SCHEMAS["product_jobs"]),
        str(tmp_path / "in"),
        str(tmp_path / "out"),
    )

    reasons = {3: "shape_mismatch", 4: "bad_setting", 5: "bad_setting"}
    failures = [(*failure, None, None, None) for failure in reasons.items()]
    assert_rows_equal(
        results_df.drop("abs_sum"), [(1, "ok", 3, 3, 9), (2, "ok", 3, 2, 0), *failures]
    )
    assert read_matrix_output(tmp_path / "out" / "1") == (
        "3\t3",
        format_matrix_lines("R", SQUARE_MATRIX, "%.5f"),
    )
    assert read_matrix_output(tmp_path / "out" / "2") == ("3\t2", [])
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == ["1", "2"]


def test_ingest_partitions_by_folder_and_quarantines_malformed_lines(spark, tmp_path):
    make_folder(tmp_path / "in" / "a", "A", [[1.5]], "made-up junk")
    make_folder(tmp_path / "in" / "zero", "B", np.zeros((7, 2)))
    ingest_matrix_folders(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert [path.name for path in (tmp_path / "out" / "cells").glob("folder=*")] == [
        "folder=a"
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "shapes")),
        [("a", 1, 1), ("zero", 7, 2)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")),
        [("a", "cells", 2, "bad_line", "made-up junk")],
    )


def test_ingest_preserves_name_and_line_numbers_of_large_archived_file(spark, tmp_path):
    line_expr = "CASE id WHEN 500005 THEN 'made-up junk' ELSE concat('A ', id, ' 0 1') END AS line"
    lines = spark.range(1, 500_011).selectExpr(
        "'a b' AS folder", "'f+1' AS file_name", "id AS line_no", line_expr
    )
    restore_matrix_folders(
        lines,
        create_local_df(spark, [], SCHEMAS["matrix_shapes"]),
        str(tmp_path / "in"),
    )
    assert [path.name for path in (tmp_path / "in").glob("*/data/*")] == ["f%2B1"]

    ingest_matrix_folders(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), escaped_names=True
    )
    cells, quarantine = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("cells", "quarantine")
    )
    assert_rows_equal(
        cells.filter("line_no = i").groupBy("folder", "file_name").count(),
        [("a b", "f+1", 500_009)],
    )
    assert_rows_equal(quarantine, [("a b", "f+1", 500_005, "bad_line", "made-up junk")])
