"""Streaming jobs that monitor downloads.

Both jobs keep a small amount of state per run, or per host and hour. State grows with elapsed time rather than
data volume, so they need no watermark and count all late-arriving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    regexp_replace,
    size,
    when,
    year,
)

from skyframe import storage
from skyframe.functions import names, times
from skyframe.operators import manifests
from skyframe.presets import GFS_STEPS
from skyframe.sources.archive import Archive, Layout
from skyframe.streaming import LiveTable, start_archive_stream

_RUN_KEY = ("folder", "init_time")
READINESS_LAYOUT = Layout(
    "folder string, init_time timestamp_ntz, n_steps int, missing_steps array<int>, ready_at timestamp_ntz, year int",
    ("year",),
    ("init_time",),
)
_ANNOUNCEMENTS_LAYOUT = Layout(
    "folder string, init_time timestamp_ntz, ready_at timestamp_ntz"
)
FETCH_HEALTH_LAYOUT = Layout(
    """host string, hour_start timestamp_ntz, n_tries bigint, n_retries bigint, n_failed bigint, n_bytes bigint,
    month date""",
    ("month",),
    ("hour_start",),
)


def get_announcements_archive(spark: SparkSession, root: str) -> Archive:
    """Return the archive where ``watch_gfs_runs`` records each completed run once."""
    return Archive(spark, storage.join(root, "_announcements"), _ANNOUNCEMENTS_LAYOUT)


def watch_gfs_runs(
    listing: DataFrame, root: str, every: str | None = None
) -> LiveTable:
    """Track each GFS run's missing steps as files arrive, and append completed runs to the announcements table."""
    archive = Archive(listing.sparkSession, root, READINESS_LAYOUT)
    announcements = get_announcements_archive(listing.sparkSession, root)
    steps = collect_set("step_hours")
    runs = (
        manifests.index_gfs_files(
            listing.filter((col("n_bytes") > 0) & col("path").contains("/"))
        )
        .filter(col("step_hours").isin(*GFS_STEPS))
        .groupBy(regexp_replace("path", r"/[^/]*\z", "").alias("folder"), "init_time")
        .agg(
            size(steps).alias("n_steps"),
            array_except(lit(list(GFS_STEPS)), steps).alias("missing_steps"),
            when(size(steps) == len(GFS_STEPS), F.max("modified_at")).alias("ready_at"),
        )
        .withColumn("year", year("init_time"))
    )

    def write_batch(batch_df: DataFrame) -> None:
        archive.upsert(batch_df, _RUN_KEY)
        announcements.append_new(
            batch_df.filter("ready_at IS NOT NULL").select(announcements.schema.names),
            _RUN_KEY,
        )

    return start_archive_stream(archive, runs, write_batch, every, mode="update")


def watch_fetches(
    attempts: DataFrame, root: str, every: str | None = None
) -> LiveTable:
    """Maintain attempt, retry, failure and byte counts per provider host and hour."""
    archive = Archive(attempts.sparkSession, root, FETCH_HEALTH_LAYOUT)
    downloaded_bytes = when(col("status") == 200, length("content"))
    hourly_stats = (
        attempts.groupBy(
            names.url_host("url").alias("host"),
            times.truncate_to_hour("served_at").alias("hour_start"),
        )
        .agg(
            count("*").alias("n_tries"),
            count_if(col("attempt") > 1).alias("n_retries"),
            count_if(downloaded_bytes.isNull()).alias("n_failed"),
            coalesce(F.sum(downloaded_bytes), lit(0)).alias("n_bytes"),
        )
        .withColumn("month", times.month_of("hour_start"))
    )
    return start_archive_stream(
        archive,
        hourly_stats,
        lambda batch_df: archive.upsert(batch_df, ["host", "hour_start"]),
        every,
        mode="update",
    )
