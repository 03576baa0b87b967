"""Replay historical data through a streaming job, to backfill its tables or test it before deployment."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.functions.clock import epoch_millis
from wickgrid.functions.numbers import bucket_index
from wickgrid.operators.series import compute_split_points
from wickgrid.sources.line_archive import restore_trade_files
from wickgrid.sources.scratch import new_scratch_path
from wickgrid.sources.storage import Storage
from wickgrid.streaming.job import StreamingJob

N_BATCHES = 4


class TableFeed:
    """Splits a table into numbered batches of Parquet files and moves them into a watched directory one at a time."""

    def __init__(self, rows: DataFrame, batch_no: Column):
        spark = rows.sparkSession
        self._root = new_scratch_path(spark, "feed")
        self._storage = Storage(spark, self._root)
        rows.withColumn("batch", batch_no).write.partitionBy("batch").parquet(
            f"{self._root}/waiting"
        )
        self._storage.make_folder(f"{self._root}/watched")
        self.stream = spark.readStream.schema(rows.schema).parquet(
            f"{self._root}/watched", recursiveFileLookup=True
        )

    @classmethod
    def in_order_of(
        cls, rows: DataFrame, time_col: str, n_batches: int = N_BATCHES
    ) -> TableFeed:
        """Create a feed of roughly equal-sized batches ordered by ``time_col``."""
        arrival_ms = epoch_millis(F.col(time_col))
        return cls(
            rows,
            bucket_index(compute_split_points(rows, arrival_ms, n_batches), arrival_ms),
        )

    def deliver(self, batch_no: int) -> None:
        pending_dir = f"{self._root}/waiting/batch={batch_no}"
        if self._storage.exists(pending_dir):
            self._storage.move(pending_dir, f"{self._root}/watched/{batch_no}")


def replay(
    job: StreamingJob,
    feeds: Sequence[TableFeed],
    stream_df: DataFrame | None = None,
    n_batches: int = N_BATCHES,
) -> None:
    """Run the feeds through a job batch by batch. The query stops after each batch and resumes from its checkpoint."""
    for batch_no in range(n_batches):
        for feed in feeds:
            feed.deliver(batch_no)
        job.catch_up(feeds[0].stream if stream_df is None else stream_df)


def deliver_archived_files(
    lines_df: DataFrame, watched_dir: str, n_batches: int = N_BATCHES
) -> Iterator[int]:
    """Restore archived trade files and move them into ``watched_dir``, yielding after each batch of whole files."""
    spark = lines_df.sparkSession
    storage = Storage(spark, watched_dir)
    pending_dir = f"{watched_dir}.waiting"
    restore_trade_files(
        lines_df,
        pending_dir,
        subfolder=F.pmod(F.xxhash64("file_name"), F.lit(n_batches)),
    )
    storage.make_folder(watched_dir)
    for batch_no in range(n_batches):
        if storage.exists(f"{pending_dir}/{batch_no}"):
            storage.move(f"{pending_dir}/{batch_no}", f"{watched_dir}/{batch_no}")
        yield batch_no
