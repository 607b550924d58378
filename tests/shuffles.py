"""Collect per-task shuffle read metrics from Spark's event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleRead(NamedTuple):
    """Shuffle read metrics for a single task."""

    n_rows: int
    n_bytes: int


@contextmanager
def shuffle_reads(spark: SparkSession, folder: Path) -> Iterator[list[ShuffleRead]]:
    """Yield a list populated on exit with metrics for each task run in the block. ``folder`` must not exist yet."""
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    reads = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield reads
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if (
            metrics := json.loads(line)
            .get("Task Metrics", {})
            .get("Shuffle Read Metrics")
        ):
            reads.append(
                ShuffleRead(
                    metrics["Total Records Read"],
                    metrics["Local Bytes Read"] + metrics["Remote Bytes Read"],
                )
            )
