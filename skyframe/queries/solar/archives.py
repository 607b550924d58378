"""Queries that write archives of solar meter readings and read back the results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from skyframe.functions import names
from skyframe.functions.times import time_literal
from skyframe.operators import meters
from skyframe.operators.relational import look_up, union_all
from skyframe.plans import meter_archives, meter_publishing
from skyframe.presets import DEFAULT_OWNER
from skyframe.sources.meter_api import ReplayTransport
from skyframe.sources.tables import Tables
from skyframe.streaming import meters as meter_streams
from skyframe.workspace import make_unique_location

_BACKFILL_RUN_TIMES = (
    dt.datetime(2024, 2, 1, 20),
    dt.datetime(2025, 1, 6, 20),
    dt.datetime(2025, 1, 6, 20),
)


def pv_monthly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly archives of one owner's 5-minute and 30-minute readings."""
    tables = Tables(spark, data_dir)
    root = make_unique_location(spark, "meter-months")
    return meter_archives.build_monthly_archive(
        tables["pv_readings"], tables["pv_systems"], root
    ).archive.read()


def pv_bad_dates(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Archive the owner's readings received since ``cutoff``, then the older ones, and return the quarantined rows."""
    tables = Tables(spark, data_dir)
    root = make_unique_location(spark, "meter-months")
    is_recent = col("received_at") >= time_literal(cutoff)
    for predicate in (is_recent, ~is_recent):
        output = meter_archives.build_monthly_archive(
            tables["pv_readings"].filter(predicate), tables["pv_systems"], root
        )
    return output.reports["bad_dates"]


def pv_late_catch_up(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = dt.datetime(2024, 7, 1, 18),
) -> DataFrame:
    """Build the owner's monthly archives as of ``cutoff``, then append late-arriving readings, flagged as ``late``."""
    tables = Tables(spark, data_dir)
    root = make_unique_location(spark, "meter-months")
    readings = tables["pv_readings"]
    systems = tables["pv_systems"]
    meter_archives.build_monthly_archive(
        readings.filter(col("received_at") < time_literal(cutoff)), systems, root
    )
    history = meter_archives.append_missing_readings(
        readings, systems, root
    ).archive.read_history()
    return history.withColumn("late", col("commit_no") > 1).drop("commit_no", "current")


def pv_yearly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the owner's monthly archives into one archive per year and period."""
    tables = Tables(spark, data_dir)
    monthly_root = make_unique_location(spark, "meter-months")
    meter_archives.build_monthly_archive(
        tables["pv_readings"], tables["pv_systems"], monthly_root
    )
    return meter_archives.build_yearly_archive(
        spark, monthly_root, make_unique_location(spark, "meter-years")
    ).archive.read()


def pv_archive_publish(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = dt.datetime(2024, 7, 1, 18),
) -> DataFrame:
    """Publish the archive as of ``cutoff``, then republish it with all readings.

    Returns the readings under each published monthly and yearly path.
    """
    tables = Tables(spark, data_dir)
    root = make_unique_location(spark, "meter-months")
    publish_root = make_unique_location(spark, "published")
    owner_readings = meters.filter_valid_dates(
        meters.filter_readings_by_owner(
            tables["pv_readings"], tables["pv_systems"], DEFAULT_OWNER
        )
    )
    for readings in (
        owner_readings.filter(col("received_at") < time_literal(cutoff)),
        owner_readings,
    ):
        meter_archives.write_months(readings, root)
        windows = meter_publishing.publish_archive(spark, root, publish_root)
    published_readings = meter_publishing.read_published(spark, publish_root)
    enriched_readings = look_up(published_readings, windows, ["published_path"])
    return enriched_readings.select(
        col("published_path").alias("path"), "kind", *published_readings.columns[1:]
    )


def pv_calendar_backfill(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[dt.datetime] = _BACKFILL_RUN_TIMES,
) -> DataFrame:
    """Backfill as of each run time and return each due month with the run that built it and its summary statistics."""
    tables = Tables(spark, data_dir)
    root = make_unique_location(spark, "meter-calendar")
    inputs = tables["datasets"], tables["pv_readings"], tables["pv_systems"]
    reports = [meter_publishing.backfill(*inputs, root, as_of) for as_of in run_times]
    built_paths = union_all(
        report.filter("outcome = 'built'").select(
            "published_path", lit(run_no).alias("run_no")
        )
        for run_no, report in enumerate(reports, 1)
    )
    path_stats = (
        meter_publishing.read_published(spark, root)
        .groupBy("published_path")
        .agg(
            col("published_path").alias("path"),
            count("*").alias("n_rows"),
            count_distinct("ss_id").alias("n_systems"),
            F.max("received_at").alias("last_received"),
        )
    )
    windows = reports[-1].join(
        built_paths.join(path_stats, "published_path"), "published_path", "left"
    )
    return windows.fillna(0, ["n_rows", "n_systems"]).drop("published_path", "outcome")


def pv_request_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the owner's readings for each meter request whose slots all succeeded."""
    tables = Tables(spark, data_dir)
    requests = tables.requests("pv_readings")
    transport = ReplayTransport(tables["pv_responses"])
    root = make_unique_location(spark, "meter-requests")
    return meter_archives.ingest_requested_readings(
        requests, transport, tables["pv_systems"], root
    ).archive.read()


def system_metadata_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all system lists received from the provider into the current table of PV systems."""
    responses = Tables(spark, data_dir)["pv_responses"]
    return meter_archives.sync_systems(
        responses, make_unique_location(spark, "systems")
    ).archive.read()


def pv_late_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = dt.datetime(2024, 7, 1, 18),
) -> DataFrame:
    """Build the archive as of ``cutoff``, then upsert all later readings and corrections."""
    readings = Tables(spark, data_dir)["pv_readings"]
    root = make_unique_location(spark, "meter-corrections")
    is_before_cutoff = col("received_at") < time_literal(cutoff)
    meter_archives.upsert_corrections(readings.filter(is_before_cutoff), root)
    return meter_archives.upsert_corrections(
        readings.filter(~is_before_cutoff), root
    ).archive.read()


def partition_write(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = dt.datetime(2024, 7, 1, 18),
) -> DataFrame:
    """Write monthly partitions as of ``cutoff``, overwrite those from its month onwards, and summarise the archive."""
    readings = meters.filter_valid_dates(Tables(spark, data_dir)["pv_readings"])
    root = make_unique_location(spark, "meter-months")
    meter_archives.write_months(
        readings.filter(col("received_at") < time_literal(cutoff)), root
    )
    output = meter_archives.write_months(
        readings.filter(col("partition_month") >= cutoff.date().replace(day=1)), root
    )
    name = names.meter_month_name("partition_month", "period_mins").alias("name")
    return output.archive.summary().select(
        "period_mins", "partition_month", "row_count", name
    )


def partition_scan(
    spark: SparkSession,
    data_dir: str,
    period_mins: int = 30,
    start: dt.datetime = dt.datetime(2024, 1, 1, 6),
    end: dt.datetime = dt.datetime(2024, 7, 1, 12),
) -> DataFrame:
    """Archive all readings with valid dates and read back one period and time window."""
    readings = meters.filter_valid_dates(Tables(spark, data_dir)["pv_readings"])
    archive = meter_archives.write_months(
        readings, make_unique_location(spark, "meter-months")
    ).archive
    window_readings = meter_archives.read_window(archive, period_mins, start, end)
    return window_readings.select(
        "ss_id", "datetime_gmt", "energy_wh", "received_at", "partition_month"
    )


def partition_get_or_build(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1, 6)
) -> DataFrame:
    """Write monthly partitions as of ``cutoff``, then backfill only the missing ones.

    Returns statistics per partition, with origin ``stored`` if it already existed or ``built`` if it was backfilled.
    """
    readings = meters.filter_valid_dates(Tables(spark, data_dir)["pv_readings"])
    root = make_unique_location(spark, "meter-months")
    meter_archives.backfill_months(
        readings.filter(col("received_at") < time_literal(cutoff)), root
    )
    output = meter_archives.backfill_months(readings, root)
    partition_cols = list(output.archive.layout.partition_by)
    built_partitions = output.reports["written"].select(
        *partition_cols, lit("built").alias("origin")
    )
    return (
        output.archive.read()
        .groupBy(partition_cols)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("ss_id").alias("n_systems"),
            F.max("received_at").alias("last_received"),
        )
        .join(built_partitions, partition_cols, "left")
        .fillna({"origin": "stored"})
        .select(*partition_cols, "origin", "n_rows", "n_systems", "last_received")
    )


def stream_pv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the owner's archive from the stream of raw API responses and return its contents."""
    tables = Tables(spark, data_dir)
    root = make_unique_location(spark, "live-meters")
    stream = meter_streams.archive_responses(
        tables.stream("pv_responses"), tables["pv_systems"], root
    )
    return stream.finished().drop("received_at", "record_no", "day")


def stream_pv_slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of reporting systems and total energy per slot from the stream of readings."""
    stream = meter_streams.total_slots(
        Tables(spark, data_dir).stream("pv_readings"),
        make_unique_location(spark, "live-slots"),
    )
    return stream.finished().drop("month")
