"""Materialize intermediate results in the shared ``spark.checkpoint.dir``, where they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickgrid.sources.storage import Storage

# Maps each DataFrame created by ``stage`` in this process to its directory. Only these can be released.
_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_WORKSPACE: ContextVar[list[DataFrame] | None] = ContextVar("workspace", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory or, if unset, a warehouse subdirectory. All executors can access both."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/wickgrid-scratch"
    ).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, so downstream plans get pruning and accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, "stage")
    staged_df = store(rows, path, *partition_by)
    _STAGED_PATHS[staged_df] = path
    if (tracked_dfs := _WORKSPACE.get()) is not None:
        tracked_dfs.append(staged_df)
    return staged_df


def release(*dfs: DataFrame | None) -> None:
    """Delete the files of staged DataFrames that will not be read again. Other arguments are ignored."""
    for df in dfs:
        if df in _STAGED_PATHS:
            path = _STAGED_PATHS.pop(df)
            Storage(df.sparkSession, path).remove_own_folder(path)


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release all DataFrames staged in this context, except those passed to the yielded function."""
    tracked_dfs: list[DataFrame] = []
    parent_dfs = _WORKSPACE.get()
    token = _WORKSPACE.set(tracked_dfs)

    def retain(staged_df: DataFrame) -> DataFrame:
        tracked_dfs.remove(staged_df)
        if parent_dfs is not None:
            parent_dfs.append(staged_df)
        return staged_df

    try:
        yield retain
    finally:
        _WORKSPACE.reset(token)
        release(*tracked_dfs)


def store(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with an eager, reliable checkpoint. Cheaper than :func:`stage` inside loops."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`stage` and compute global aggregates in the same pass."""
    return _materialize_with_metrics(stage, rows, metrics)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and compute global aggregates in the same pass."""
    return _materialize_with_metrics(checkpoint, rows, metrics)


def _materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result_df, observation.get


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results as a local relation, readable without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected
