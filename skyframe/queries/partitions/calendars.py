"""Queries for expected partition windows, their archive paths and the coverage of stored data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyframe.functions import names
from skyframe.operators import calendars, coverage
from skyframe.sources.tables import Tables

AS_OF = dt.datetime(2025, 6, 15)


def partition_calendar(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """List the complete windows expected for each dataset, excluding the most recent to allow for late data."""
    return calendars.due_windows(Tables(spark, data_dir)["datasets"], as_of)


def partition_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to the window in its dataset's calendar that contains its start time."""
    tables = Tables(spark, data_dir)
    requests = (
        tables["build_requests"]
        .filter("start_at IS NOT NULL")
        .join(tables["datasets"], "dataset")
    )
    return calendars.assign_windows(requests, "start_at").select(
        "request_id", "dataset", "window_start", "window_end"
    )


def partition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored windows that each requested window overlaps and therefore depends on."""
    tables = Tables(spark, data_dir)
    return calendars.overlapping_windows(tables["build_requests"], tables["datasets"])


def archive_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative path of each requested window in the published archives."""
    return (
        Tables(spark, data_dir)["build_requests"]
        .filter("dataset IS NOT NULL")
        .select(
            "request_id",
            names.window_kind("start_at", "end_at").alias("kind"),
            names.window_path("dataset", "start_at", "end_at").alias("path"),
        )
    )


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and size of every stored archive partition."""
    return calendars.partition_stats(Tables(spark, data_dir)["stored_files"])


def backfill_plan(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """List the windows that are due but missing from each stored archive."""
    tables = Tables(spark, data_dir)
    return calendars.backfill_plan(tables["stored_files"], tables["datasets"], as_of)


def source_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily coverage of meter, satellite and forecast data."""
    tables = Tables(spark, data_dir)
    return coverage.day_coverage(
        tables["pv_readings"],
        tables["sat_products"],
        tables["sat_lines"],
        tables["nwp_fields"],
    )
