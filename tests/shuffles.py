"""Collect shuffle metrics for a block of code from a Spark event log that is enabled only while the block runs."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def counting_shuffles(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated with the shuffle write totals, ``rows`` and ``bytes``, when the block exits.

    ``task_bytes`` is the maximum number of shuffle bytes read by a single task.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    shuffle_stats = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield shuffle_stats
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if '"SparkListenerTaskEnd"' in line and (
            metrics := json.loads(line).get("Task Metrics")
        ):
            write_metrics = metrics["Shuffle Write Metrics"]
            shuffle_stats.update(
                rows=write_metrics["Shuffle Records Written"],
                bytes=write_metrics["Shuffle Bytes Written"],
            )
            bytes_read = sum(
                metrics["Shuffle Read Metrics"][f"{locality} Bytes Read"]
                for locality in ("Local", "Remote")
            )
            shuffle_stats["task_bytes"] = max(shuffle_stats["task_bytes"], bytes_read)
