"""Helpers for creating a Spark session, overriding its configuration and running actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings never affect results, so the library also works with an externally created session.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A shuffled row is often a whole image line or file, so even small partitions can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have many short stages. Without these settings, each stage's generated code is compiled twice
    # and then evicted from the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "skyframe",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the preferred settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**PREFERRED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of tasks it can run concurrently."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. If threads overlap, the last one to exit restores the original value."""
    with _overrides_lock:
        ref_count, original = _overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        _overrides[spark, key] = ref_count + 1, original
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original = _overrides.pop((spark, key))
            if ref_count > 1:
                _overrides[spark, key] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)


def parallel_file_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the minimum coalesced partition size so that even small shuffles use all cores.

    Opening a file has a fixed overhead regardless of its size.
    """
    return overriding(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Returns their results in order. If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
