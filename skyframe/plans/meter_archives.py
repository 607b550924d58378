"""Jobs that build and maintain the archives of solar meter readings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, pmod, xxhash64, year

from skyframe import storage
from skyframe.functions import names, times
from skyframe.operators import differences, meter_requests, meters
from skyframe.operators.relational import (
    create_local_table,
    null_safe_semi_join,
    get_latest_records,
    null_safe_anti_join,
    only,
)
from skyframe.plans import JobOutput
from skyframe.plans.summaries import IncrementalSummary
from skyframe.presets import DEFAULT_OWNER, METER_MONTH_OFFSET_HOURS, SYSTEMS_ENDPOINT
from skyframe.session import run_concurrently
from skyframe.sources.archive import Archive, PartitionFolder, Layout
from skyframe.sources.ledger import InputLedger
from skyframe.sources.meter_api import MeterTransport
from skyframe.sources.reports import Reports
from skyframe.sources.tables import SCHEMAS
from skyframe.workspace import scratch


def period_month_layout(columns: str) -> Layout:
    """Return a meter archive layout with the given columns, partitioned by period and month."""
    return Layout(
        f"{columns}, partition_month date",
        ("period_mins", "partition_month"),
        ("datetime_gmt", "ss_id"),
    )


MONTHLY_LAYOUT = period_month_layout(
    f"{SCHEMAS['pv_readings']}, datetime_gmt timestamp_ntz"
)
CORRECTED_LAYOUT = period_month_layout(
    "ss_id bigint, period_mins int, datetime_gmt timestamp_ntz, energy_wh double, received_at timestamp_ntz"
)
REQUESTED_LAYOUT = period_month_layout(
    """request_id bigint, period_mins int, slot_start timestamp_ntz, ss_id bigint, datetime_gmt timestamp_ntz,
    energy_wh double"""
)
YEARLY_LAYOUT = Layout(
    """partition_year int, partition_month date, period_mins int, ss_id bigint, datetime_gmt timestamp_ntz,
    energy_wh double""",
    partition_by=("period_mins", "partition_year"),
)

_SYSTEM_SCHEMA = "ss_id bigint, owner_name string, latitude double, longitude double, kwp double, response_id bigint"
SYSTEMS_LAYOUT = Layout(f"{_SYSTEM_SCHEMA}, n_replies bigint", sort_by=("ss_id",))
_LISTINGS_LAYOUT = Layout(
    f"{_SYSTEM_SCHEMA}, received_at timestamp_ntz, record_no int", sort_by=("ss_id",)
)
# When an owner gains a system, only the stored readings in that system's hash bucket are compared row by row.
_SYSTEM_BUCKETS = 64


def _report_months(
    output: JobOutput, written_folders: list[PartitionFolder]
) -> JobOutput:
    name = names.meter_month_name("partition_month", "period_mins")
    output.reports.write(
        "written", output.archive.summary(written_folders).withColumn("name", name)
    )
    return output


def write_months(timestamped_readings: DataFrame, root: str) -> JobOutput:
    """Write timestamped readings with all their columns, overwriting their monthly partitions. Reports ``written``."""
    output = JobOutput.at(timestamped_readings.sparkSession, root, MONTHLY_LAYOUT)
    return _report_months(output, output.archive.replace(timestamped_readings))


def backfill_months(timestamped_readings: DataFrame, root: str) -> JobOutput:
    """Like ``write_months``, but for missing or incomplete months only. Stored months are not scanned or modified."""
    output = JobOutput.at(timestamped_readings.sparkSession, root, MONTHLY_LAYOUT)
    return _report_months(
        output,
        output.archive.add_absent(
            _prune_stored_months(timestamped_readings, output.archive)
        ),
    )


def _prune_stored_months(readings: DataFrame, archive: Archive) -> DataFrame:
    stored_partitions = {
        folder.partition for folder in archive.folders() if all(folder.partition)
    }
    # The first hours of year 1 fall in a year 0 partition, which Python dates cannot represent.
    months = (
        (int(period), dt.date.fromisoformat(day))
        for period, day in stored_partitions
        if not day.startswith("0000")
    )
    return meters.prune_months(readings, months)


def build_monthly_archive(
    readings: DataFrame,
    systems: DataFrame,
    root: str,
    owner: str = DEFAULT_OWNER,
    periods: Iterable[int] | None = None,
    months: Sequence[dt.date] | None = None,
    as_of: dt.datetime | None = None,
) -> JobOutput:
    """Archive one owner's readings by period and month, building only the months that are not yet stored.

    ``months`` holds the first day of each month. A month that is still open at ``as_of``, if given, is deferred to a
    later run. Stored months are pruned from the scan; use ``append_missing_readings`` to add late-arriving readings.
    Reports ``written`` and quarantines the owner's ``bad_dates``.
    """
    output = JobOutput.at(readings.sparkSession, root, MONTHLY_LAYOUT)
    periods = None if periods is None else list(periods)
    archive = output.archive.within(period_mins=periods, partition_month=months)
    readings = only(readings, period_mins=periods)
    owner_readings = meters.filter_readings_by_owner(
        _prune_stored_months(readings, archive), systems, owner
    )
    valid_readings = (
        meters.filter_valid_dates(owner_readings)
        if months is None
        else meters.filter_by_months(owner_readings, months)
    )
    if as_of is not None:
        open_month = times.month_of(times.time_literal(as_of), METER_MONTH_OFFSET_HOURS)
        valid_readings = valid_readings.filter(col("partition_month") < open_month)
    run_concurrently(
        archive.spark,
        lambda: _report_months(output, archive.add_absent(valid_readings)),
        lambda: quarantine_bad_dates(readings, systems, owner, output.reports),
    )
    return output


def append_missing_readings(
    readings: DataFrame,
    systems: DataFrame,
    root: str,
    owner: str = DEFAULT_OWNER,
    periods: Sequence[int] | None = None,
    months: Sequence[dt.date] | None = None,
) -> JobOutput:
    """Append the owner's late-arriving readings, and those of newly added systems, to the stored months.

    ``readings`` may be the full feed or any subset. Each reading ends up with the greater of its stored and incoming
    duplicate counts, so the job is idempotent. Existing files are not modified, and missing months are left to
    ``build_monthly_archive``. Reports the rows added to each month as ``caught_up``.
    """
    output = JobOutput.at(readings.sparkSession, root, MONTHLY_LAYOUT)
    archive = output.archive.within(period_mins=periods, partition_month=months)
    stored_folders = archive.folders()
    owner_readings = meters.filter_readings_by_owner(
        only(readings, period_mins=periods), systems, owner
    )
    incoming = (
        meters.filter_valid_dates(owner_readings)
        if months is None
        else meters.filter_by_months(owner_readings, months)
    )
    incoming = null_safe_semi_join(
        incoming, archive.partitions(stored_folders), MONTHLY_LAYOUT.partition_by
    )
    # Late readings span many measurement dates but cluster by arrival date.
    arrival_date = col("received_at").cast("date")
    system_bucket = pmod(xxhash64("ss_id"), lit(_SYSTEM_BUCKETS))
    blocking_keys = [
        *map(col, MONTHLY_LAYOUT.partition_by),
        arrival_date,
        system_bucket,
    ]
    with scratch(archive.spark) as materialise:
        appended_folders = archive.append(
            materialise(
                differences.surplus(
                    incoming, archive.read(stored_folders), blocking_keys, materialise
                )
            )
        )
    output.reports.write("caught_up", archive.summary(appended_folders))
    return output


def quarantine_bad_dates(
    readings: DataFrame, systems: DataFrame, owner: str, reports: Reports
) -> None:
    """Quarantine the owner's readings with invalid dates as ``bad_dates``, checking only unprocessed inputs.

    Invalid readings are retained for all owners, so they can be quarantined if their system later moves to this owner.
    """
    spark = reports.spark
    folder = storage.join(reports.root, "_date_check")
    bad_dates_archive = Archive(
        spark, storage.join(folder, "undated"), Layout(readings.schema)
    )
    with InputLedger(spark, storage.join(folder, "inputs")).unseen(
        readings
    ) as unprocessed_readings:
        bad_dates_archive.append_new(
            meters.undated(unprocessed_readings), readings.columns
        )
    reports.quarantine(
        "bad_dates",
        meters.filter_readings_by_owner(bad_dates_archive.read(), systems, owner),
    )


def build_yearly_archive(
    spark: SparkSession,
    monthly_root: str,
    root: str,
    periods: Iterable[int] | None = None,
    years: Iterable[int] | None = None,
) -> JobOutput:
    """Combine stored months, whose schemas may differ, into yearly partitions, overwriting existing ones in full.

    Each month is assigned to the year it starts in, so no reading appears in two years. The monthly files are already
    well sized and sorted, so no shuffle is needed. Reports ``written``.
    """
    monthly_readings = Archive(spark, monthly_root, MONTHLY_LAYOUT).read(
        extra_columns=True
    )
    monthly_readings = monthly_readings.withColumn(
        "partition_year", year("partition_month")
    )
    selected_readings = only(
        monthly_readings, period_mins=periods, partition_year=years
    )
    output = JobOutput.at(spark, root, YEARLY_LAYOUT)
    written_folders = output.archive.commit(
        output.archive.stage(selected_readings), "replace"
    )
    output.reports.write("written", output.archive.summary(written_folders))
    return output


def read_window(
    archive: Archive, period_mins: int, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Return one period's readings in ``[start, end)``, pruning monthly partitions outside that window."""
    lower_bound = times.time_literal(start)
    upper_bound = times.add_micros(times.time_literal(end), -1)
    months = times.months_between(start, end, METER_MONTH_OFFSET_HOURS)
    readings = archive.within(period_mins=[period_mins], partition_month=months).read()
    return readings.filter(col("datetime_gmt").between(lower_bound, upper_bound))


def upsert_corrections(readings: DataFrame, root: str) -> JobOutput:
    """Upsert a batch into an archive that keeps the latest version of each reading.

    Only the affected monthly partitions are rewritten. Rows without an id or a valid date are
    quarantined as ``unplaced``.
    """
    output = JobOutput.at(readings.sparkSession, root, CORRECTED_LAYOUT)
    valid_readings = meters.filter_valid_dates(readings.dropna(subset=["ss_id"]))
    invalid_readings = readings.filter(
        isnull("ss_id") | times.parse_meter_date("date").isNull()
    )
    run_concurrently(
        readings.sparkSession,
        lambda: output.archive.upsert(
            valid_readings, meters.READING_KEY, ["received_at", "energy_wh"]
        ),
        lambda: output.reports.quarantine("unplaced", invalid_readings),
    )
    return output


def build_window_requests(
    spark: SparkSession,
    start: dt.datetime,
    end: dt.datetime,
    periods: Iterable[int],
    now: dt.datetime,
) -> DataFrame:
    """Build one request per period for a window. The id is a hash of both, so resubmitting is idempotent."""
    timestamps = dict(
        zip(
            ("start_at", "end_at", "submitted_at"), map(times.as_utc, (start, end, now))
        )
    )
    rows = ({"period_mins": period, **timestamps} for period in set(periods))
    requests = create_local_table(spark, rows, SCHEMAS["build_requests"])
    return requests.withColumn(
        "request_id", xxhash64("start_at", "end_at", "period_mins")
    )


def ingest_requested_readings(
    requests: DataFrame,
    transport: MeterTransport,
    systems: DataFrame,
    root: str,
    owner: str = DEFAULT_OWNER,
) -> JobOutput:
    """Fetch the requested readings for each time slot and archive those that belong to one owner.

    Each request is stored in full or not at all, and stored requests are not fetched again. Reports
    ``rejected`` requests and ``failed_slots``, and quarantines ``bad_dates``.
    """
    output = JobOutput.at(requests.sparkSession, root, REQUESTED_LAYOUT)
    archive, reports = output.archive, output.reports
    rejected_requests = (
        meter_requests.validate(requests)
        .filter("error IS NOT NULL")
        .select("request_id", "error")
    )
    slots = meter_requests.plan_slots(
        null_safe_anti_join(requests, archive.read(), ["request_id"])
    )
    with scratch(archive.spark) as materialise:
        responses, _ = run_concurrently(
            archive.spark,
            lambda: materialise(transport.answer(slots)),
            lambda: reports.write("rejected", rejected_requests),
        )
        failed_slots = reports.write(
            "failed_slots", meter_requests.failed_slots(responses)
        )
        records = meters.filter_readings_by_owner(
            meter_requests.exclude_failed_requests(responses, failed_slots),
            systems,
            owner,
        )
        run_concurrently(
            archive.spark,
            lambda: archive.append(meters.filter_valid_dates(records)),
            lambda: reports.quarantine("bad_dates", meters.undated(records)),
        )
    return output


def sync_systems(responses: DataFrame, root: str) -> JobOutput:
    """Merge the provider's system listings into one table, keeping the entire latest record for each system.

    Responses may be duplicated or arrive out of order. Records with a null id are quarantined as ``without_id``.
    """
    output = JobOutput.at(responses.sparkSession, root, SYSTEMS_LAYOUT)
    spark = output.archive.spark
    listings = Archive(spark, storage.join(root, "_listings"), _LISTINGS_LAYOUT)
    system_responses = responses.filter(col("endpoint") == SYSTEMS_ENDPOINT)
    with scratch(spark) as materialise:
        entries = materialise(
            meter_requests.parse_system_records(system_responses).select(
                *listings.schema.names
            )
        )
        output.reports.quarantine("without_id", entries.filter("ss_id IS NULL"))
        IncrementalSummary(
            listings, output.archive, ("ss_id",), _get_latest_systems
        ).add(entries.filter("ss_id IS NOT NULL"))
    return output


def _get_latest_systems(entries: DataFrame) -> DataFrame:
    latest_per_response = get_latest_records(
        entries, ["ss_id", "response_id"], ["record_no"]
    )
    return get_latest_records(
        latest_per_response,
        ["ss_id"],
        ["received_at", "response_id"],
        count("*").alias("n_replies"),
    )


def audit_readings(readings: DataFrame, systems: DataFrame, root: str) -> Reports:
    """Validate every reading. Reports result counts by arrival date as ``verdicts`` and quarantines ``faulty`` rows."""
    reports = Reports(readings.sparkSession, root)
    validated_readings = meters.with_validation_result(readings, systems)
    run_concurrently(
        reports.spark,
        lambda: reports.quarantine(
            "faulty", validated_readings.filter("verdict != 'ok'")
        ),
        lambda: reports.write(
            "verdicts", meters.count_validation_results(validated_readings)
        ),
    )
    return reports
