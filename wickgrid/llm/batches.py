"""Apply a Python function to full texts, materializing only a few megabytes as Python objects per worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickgrid.sources.scratch import stage

SLICE_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size, unless the session already sets it explicitly.

    Spark's default is tuned for short rows. With text columns it uses hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 3 // 4)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a string as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``SLICE_BYTES`` of ``column``, plus at most one large value."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, column: str, func: Callable[[bytes], tuple], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to a text column's bytes, replace the column with the ``result_ddl`` fields and stage the result."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_schema = df.drop(column).schema
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            output_batch = batch.drop_columns(column)
            for field, values in zip(
                arrow_schema, zip(*map(func, batch[column].to_pylist()))
            ):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch

    with small_batches(df.sparkSession):
        return stage(
            df.withColumn(column, to_utf8_bytes(column)).mapInArrow(
                map_batches, StructType([*passthrough_schema, *result_schema])
            )
        )
