"""A partitioned Parquet table that supports upserts without overwriting existing files.

Spark's partition overwrite deletes before it renames, so a crash in between loses data, and it cannot distinguish a
retried load from a new one. Here each load writes its affected partitions to a new directory, then adds a one-line
entry to a commit log. Readers follow the log: uncommitted loads are invisible, and committed loads are never reapplied.
Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wickgrid.sources.scratch import collect_at_most
from wickgrid.sources.storage import Storage

MAX_PARTITIONS_PER_LOAD = 1_000_000
_PART = "part"
# FoldingTable compacts its most recent loads whenever the load count is a multiple of one of these.
FOLD_SPANS = (512, 64, 8)


class StoredTable:
    """A table of ``schema`` at ``path``, partitioned by ``partition``: a non-null date, hour or number expression.

    Set ``wide_loads`` if a load spans many partitions. Rows are then rebalanced before the write, because each task
    would otherwise write a small file to every partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        wide_loads: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._wide_loads = wide_loads
        self._partition = partition.cast("string")
        self._storage = Storage(spark, path)
        self._loads: dict[str, dict[str, str]] = {}
        self._folders: dict[str, list[str]] = {}

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        self._read_new_receipts()
        return list(self._loads)

    def partitions(self, load: str | None = None) -> list[str]:
        """Return all non-empty partitions, or those written by the given committed load."""
        self._read_new_receipts()
        return sorted(self._folders if load is None else self._loads[load])

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        values = collect_at_most(
            rows.select(self._partition).distinct(),
            MAX_PARTITIONS_PER_LOAD,
            "partitions",
        )
        return sorted(value for (value,) in values)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the active directories. Superseded ones under ``data/`` are left to the owner's retention policy."""
        self._read_new_receipts()
        selected = self._folders if partitions is None else sorted(set(partitions))
        return [
            directory
            for partition in selected
            for directory in self._folders.get(partition, [])
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later loads do not affect the result."""
        return self._scan(self.folders(partitions))

    def read_load(self, load: str) -> DataFrame:
        """Read the rows written by a committed load."""
        self._read_new_receipts()
        return self._scan(list(self._loads[load].values()))

    def append(self, load: str, rows: DataFrame) -> None:
        """Append rows, unless the load is already committed."""
        self.replace(load, [], rows)

    def merge(
        self,
        load: str,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions affected by ``updates_df``, as ``combine(existing rows, updates_df)``."""
        if load not in self.loads():
            affected_partitions = self.partitions_of(updates_df)
            self.replace(
                load,
                affected_partitions,
                combine(self.read(affected_partitions), updates_df),
            )

    def replace(self, load: str, partitions: Iterable[str], rows: DataFrame) -> None:
        """Atomically drop the given partitions and add rows, unless the load is already committed."""
        if load not in self.loads():
            self._commit(load, rows, retired=sorted(partitions))

    def _commit(
        self,
        load: str,
        rows: DataFrame,
        retired: Sequence[str] = (),
        absorbed: Sequence[str] = (),
    ) -> None:
        """Write and commit rows that supersede the ``retired`` partitions and the output of the ``absorbed`` loads."""
        data_dir = f"data/{uuid.uuid4().hex}"
        output_df = rows.withColumn(_PART, self._partition)
        if self._wide_loads:
            output_df = output_df.hint("rebalance", _PART)
        output_df.write.partitionBy(_PART).parquet(f"{self._path}/{data_dir}")
        written = [
            name.removeprefix(f"{_PART}=")
            for name in self._storage.children(f"{self._path}/{data_dir}")
        ]
        commit = {
            "load": load,
            "folder": data_dir,
            "retired": retired,
            "absorbed": absorbed,
            "written": written,
        }
        self._storage.write_marker(self._next_receipt(), json.dumps(commit))

    def _scan(self, paths: list[str]) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _next_receipt(self) -> str:
        return f"{self._path}/loads/{len(self._loads):010d}.json"

    def _read_new_receipts(self) -> None:
        while self._storage.exists(self._next_receipt()):
            commit = json.loads(self._storage.read_marker(self._next_receipt()))
            written = {
                partition: f"{self._path}/{commit['folder']}/{_PART}={partition}"
                for partition in commit["written"]
            }
            for partition in commit["retired"]:
                self._folders.pop(partition, None)
            for compacted_load in commit.get("absorbed", []):
                for partition, directory in self._loads[compacted_load].items():
                    self._folders[partition].remove(directory)
                self._loads[compacted_load] = {}
            for partition, directory in written.items():
                self._folders.setdefault(partition, []).append(directory)
            self._loads[commit["load"]] = written


class FoldingTable(StoredTable):
    """A merge-on-read table of aggregates, where the cost of an upsert scales with the incoming rows.

    ``combine`` must reduce its input to one row per key, with the same result however the rows are batched. A load only
    appends partial aggregates, and readers combine them. Every 8th load also compacts the previous 7, every 64th the
    previous 63 and every 512th the previous 511, so a row is rewritten at most three times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, partition)
        self._combine = combine

    def upsert(self, load: str, partials_df: DataFrame) -> None:
        """Upsert partial aggregates into the table, unless the load is already committed."""
        loads = self.loads()
        if load in loads:
            return
        loads_to_compact = next(
            (loads[1 - span :] for span in FOLD_SPANS if (len(loads) + 1) % span == 0),
            [],
        )
        if loads_to_compact:
            recent_df = self._scan(
                [
                    path
                    for name in loads_to_compact
                    for path in self._loads[name].values()
                ]
            )
            partials_df = self._combine(recent_df.unionByName(partials_df))
        self._commit(load, partials_df, absorbed=loads_to_compact)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self._combine(super().read(partitions))
