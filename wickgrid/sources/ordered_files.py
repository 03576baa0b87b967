"""Write sorted lines to named files or a small number of part files, keeping sorting and formatting parallel.

Each task sorts and formats one range partition and saves it as a sorted *run*. Each output file is then assembled
under its final name by a task that only copies the file's byte ranges (*segments*) from the runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickgrid.session import get_shuffle_partitions
from wickgrid.sources.storage import Storage
from wickgrid.sources.task_files import copy_byte_range, create_file

_SEGMENT_SCHEMA = "name string, run_no long, run string, start long, end long"


def _write_runs(lines: DataFrame, staging_dir: str) -> DataFrame:
    """Write each partition's lines to a run file and return the byte ranges that each ``name`` occupies in it."""

    def write_run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_path = f"{staging_dir}/{uuid.uuid4().hex}"
        run_no = TaskContext.get().partitionId()
        with create_file(run_path) as stream:
            for batch in batches:
                encoded_names, line_bytes = (
                    pc.run_end_encode(batch["name"]),
                    batch["line"],
                )
                ends = (
                    stream.tell()
                    + pc.binary_length(line_bytes)
                    .to_numpy()
                    .cumsum()[encoded_names.run_ends.to_numpy() - 1]
                )
                starts = np.append(stream.tell(), ends[:-1])
                stream.write(b"".join(line_bytes.to_numpy(zero_copy_only=False)))
                columns = [
                    encoded_names.values,
                    [run_no] * len(ends),
                    [run_path] * len(ends),
                    starts,
                    ends,
                ]
                yield pa.record_batch(
                    columns, names=["name", "run_no", "run", "start", "end"]
                )

    terminated_line = F.concat("line", F.lit("\n")).cast("binary").alias("line")
    return lines.select("name", terminated_line).mapInArrow(write_run, _SEGMENT_SCHEMA)


def _write_output_files(
    lines: DataFrame, folder: str, assign_file_names: Callable[[DataFrame], DataFrame]
) -> None:
    spark = lines.sparkSession
    storage = Storage(spark, folder)
    storage.require_absent(folder)
    folder = storage.qualified(folder)

    def concat_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        for name, file_segments in groupby(segments, lambda segment: segment["name"]):
            with create_file(f"{folder}/{name}") as stream:
                for segment in file_segments:
                    copy_byte_range(
                        segment["run"], segment["start"], segment["end"], stream
                    )
            yield pa.record_batch({"name": [name]})

    with storage.staging_folder(folder) as staging_dir:
        segments_by_file = assign_file_names(
            _write_runs(lines, staging_dir)
        ).repartition(get_shuffle_partitions(spark), "name")
        written_files = segments_by_file.sortWithinPartitions(
            "name", "run_no", "start"
        ).mapInArrow(concat_segments, "name string")
        written_files.write.format("noop").mode("append").save()
    storage.write_marker(f"{folder}/_SUCCESS", "")


def _range_partition_and_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def write_named_files(
    df: DataFrame, folder: str, relative_path: Column, sort_col: str, line: Column
) -> None:
    """Write each row's ``line`` to the file at ``relative_path`` in a new ``folder``, sorted by ``sort_col``.

    The components of ``relative_path`` must already be escaped with ``escape_file_name``. A ``_SUCCESS`` marker is
    written once the folder is complete.
    """
    lines = _range_partition_and_sort(
        df.withColumn("name", relative_path), "name", sort_col
    ).select("name", line.alias("line"))
    _write_output_files(lines, folder, lambda segments: segments)


def write_sorted_files(
    df: DataFrame, folder: str, sort_cols: Sequence[str], line: Column, num_files: int
) -> None:
    """Write each row's ``line`` to at most ``num_files`` part files in a new folder, globally sorted by ``sort_cols``."""
    if num_files >= get_shuffle_partitions(df.sparkSession):
        df.repartitionByRange(num_files, *sort_cols).sortWithinPartitions(
            *sort_cols
        ).select(line).write.text(folder)
        return

    def assign_part_files(segments: DataFrame) -> DataFrame:
        runs = segments.groupBy("run_no", "run").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        file_no = F.ntile(num_files).over(Window.orderBy("run_no")) - 1
        return runs.withColumn("name", F.format_string("part-%05d", file_no))

    _write_output_files(
        _range_partition_and_sort(df, *sort_cols).select(
            F.lit("").alias("name"), line.alias("line")
        ),
        folder,
        assign_part_files,
    )
