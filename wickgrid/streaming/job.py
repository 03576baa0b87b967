"""Base class for streaming jobs, which keep state in stored tables and track progress in a Spark checkpoint.

Trades can arrive days late and must still be counted, so no watermark could safely evict state from Spark's state
store. Instead, each micro-batch is aggregated independently and merged into a stored table, at a cost proportional to
the batch size. Loads are named by batch ID, so a batch that Spark replays after a crash is applied exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickgrid.sources.scratch import workspace


class StreamingJob(ABC):
    """A job that stores all of its state under ``root``. A new instance with the same root resumes from that state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @abstractmethod
    def process(self, batch_df: DataFrame, load: str) -> None:
        """Process one micro-batch. Must be idempotent, including when retrying a partially applied load."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def _process_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace():
            self.process(batch_df, f"batch {batch_id}")

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query. ``trigger`` is passed to Spark, for example ``processingTime="1 minute"``."""
        writer = stream_df.writeStream.foreachBatch(self._process_numbered)
        writer = writer.option("checkpointLocation", f"{self.root}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
