"""Streaming jobs for solar meter readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyframe import storage
from skyframe.functions import times
from skyframe.operators import meter_requests, meters
from skyframe.plans.meter_archives import period_month_layout
from skyframe.plans.summaries import IncrementalSummary
from skyframe.presets import DEFAULT_OWNER
from skyframe.sources.archive import Archive, Layout
from skyframe.streaming import LiveTable, start_archive_stream
from skyframe.workspace import scratch

LIVE_READINGS_LAYOUT = period_month_layout(
    """ss_id bigint, period_mins int, datetime_gmt timestamp_ntz, energy_wh double, response_id bigint,
    received_at timestamp_ntz, record_no int"""
)
LIVE_READINGS_BY_DAY_LAYOUT = replace(
    LIVE_READINGS_LAYOUT,
    schema=f"{LIVE_READINGS_LAYOUT.schema}, day date",
    partition_by=(*LIVE_READINGS_LAYOUT.partition_by, "day"),
)
_SLOT_KEY_SCHEMA = "period_mins int, slot_start timestamp_ntz"
SLOT_TOTALS_LAYOUT = Layout(
    f"{_SLOT_KEY_SCHEMA}, month date, n_systems bigint, total_wh double",
    ("month",),
    ("slot_start",),
)
_SLOT_READINGS_LAYOUT = Layout(
    f"{_SLOT_KEY_SCHEMA}, day date, ss_id bigint, received_at timestamp_ntz, energy_wh double",
    ("day",),
    ("slot_start",),
)


def archive_responses(
    responses: DataFrame,
    systems: DataFrame,
    root: str,
    owner: str = DEFAULT_OWNER,
    every: str | None = None,
    by_day: bool = True,
) -> LiveTable:
    """Upsert the latest version of each reading into one owner's archive. Quarantines ``unusable_replies``.

    Months are subpartitioned by day, so a batch reads and rewrites only the affected days. For a small fleet,
    create the archive with ``by_day=False`` to get fewer, larger files.
    """
    archive = Archive(
        responses.sparkSession,
        root,
        LIVE_READINGS_BY_DAY_LAYOUT if by_day else LIVE_READINGS_LAYOUT,
    )

    def write_batch(batch_df: DataFrame) -> None:
        records = meter_requests.parse_reading_records(batch_df)
        owner_readings = meters.filter_valid_dates(
            meters.filter_readings_by_owner(
                records, systems.dropna(subset=["ss_id"]), owner
            )
        )
        with scratch(archive.spark) as materialize_temp:
            owner_readings = materialize_temp(
                owner_readings.withColumn(
                    "day", col("datetime_gmt").cast("date")
                ).select(archive.schema.names)
            )
            archive.upsert(
                owner_readings,
                meters.READING_KEY,
                ["received_at", "response_id", "record_no"],
            )

    quarantine_filters = {"unusable_replies": meter_requests.unusable_replies}
    return start_archive_stream(
        archive,
        meter_requests.filter_reading_responses(responses),
        write_batch,
        every,
        set_aside=quarantine_filters,
    )


def total_slots(readings: DataFrame, root: str, every: str | None = None) -> LiveTable:
    """Maintain the reporting system count and total energy per slot, applying corrections with no lateness limit."""
    spark = readings.sparkSession
    totals = IncrementalSummary(
        facts=Archive(spark, storage.join(root, "_readings"), _SLOT_READINGS_LAYOUT),
        table=Archive(spark, root, SLOT_TOTALS_LAYOUT),
        group=("period_mins", "slot_start"),
        summarise=lambda df: meters.slot_totals(df).withColumn(
            "month", times.month_of("slot_start")
        ),
    )
    slot_readings = meters.filter_valid_readings(readings).withColumn(
        "slot_start", times.slot_start("slot", col("period_mins"))
    )
    facts = slot_readings.withColumn("day", col("slot_start").cast("date")).drop("slot")
    return start_archive_stream(totals.table, facts, totals.add, every)
