"""Tests for meter job quarantining, reports and reruns."""

import datetime as dt
import io
import urllib.error

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from skyframe.operators import meter_requests, meters
from skyframe.plans import meter_archives
from skyframe.sources.ledger import InputLedger
from skyframe.sources.meter_api import ReplayTransport
from tests import brute_force
from tests.support import assert_same_rows, at, data_files

JANUARY = dt.date(2024, 1, 1)
FEBRUARY = dt.date(2024, 2, 1)


@pytest.fixture
def systems(table):
    return table(
        "pv_systems",
        {"ss_id": 1, "owner_name": "Passiv", "kwp": 1.0},
        {"ss_id": 2, "owner_name": "Other"},
    )


@pytest.fixture
def readings(table):
    def make_readings(*rows):
        base_row = {"period_mins": 30, "received_at": at("2024-03-01")}
        return table(
            "pv_readings",
            *(
                {**dict(zip(("ss_id", "date", "energy_wh"), row)), **base_row}
                for row in rows
            ),
        )

    return make_readings


def test_monthly_job_builds_only_selected_missing_months(readings, systems, tmp_path):
    rows = [
        (1, "2024-02-01 11:30:00", 1.0),
        (1, "2024-02-01 12:00:00", 2.0),
        (1, "junk", 3.0),
        (2, "junk", 4.0),
    ]
    first_run = meter_archives.build_monthly_archive(
        readings(*rows), systems, tmp_path, periods=[30], months=[JANUARY]
    )
    written = first_run.reports["written"].first()
    assert (written.row_count, written.name) == (1, "2024/01/202401_30min.parquet")
    january_files = data_files(written.path)

    updated_readings = readings(*rows, (1, "2024-01-05 10:00:00", 5.0))
    rerun = meter_archives.build_monthly_archive(updated_readings, systems, tmp_path)
    assert_same_rows(
        rerun.archive.read().select("partition_month", "energy_wh"),
        [(JANUARY, 1.0), (FEBRUARY, 2.0)],
    )
    assert_same_rows(rerun.reports["bad_dates"].select("ss_id", "date"), [(1, "junk")])
    assert data_files(written.path) == january_files

    files_before = data_files(tmp_path)
    assert (
        meter_archives.build_monthly_archive(updated_readings, systems, tmp_path)
        .reports["written"]
        .isEmpty()
    )
    assert data_files(tmp_path) == files_before


def test_incomplete_month_is_deferred_and_rerun_skips_processed_input(
    readings, systems, tmp_path, write_plans
):
    df = readings((1, "2024-01-09 00:00:00", 1.0), (1, "2024-02-09 00:00:00", 2.0))
    output = meter_archives.build_monthly_archive(
        df, systems, tmp_path / "months", as_of=at("2024-03-01 11:00")
    )
    assert_same_rows(output.archive.partitions(), [(30, JANUARY)])
    meter_archives.build_monthly_archive(
        df, systems, tmp_path / "months", as_of=at("2024-03-01 12:00")
    )
    assert output.archive.read().count() == 2

    df.write.parquet(f"{tmp_path}/in")
    meter_archives.build_monthly_archive(
        df.sparkSession.read.parquet(f"{tmp_path}/in"), systems, tmp_path / "months"
    )
    assert (
        "LessThan(date,2024-01-02)),GreaterThanOrEqual(date,2024-03-01)"
        in write_plans["months"]
    )
    ledger = InputLedger(df.sparkSession, tmp_path / "months/_date_check/inputs")
    with ledger.unseen(df.sparkSession.read.parquet(f"{tmp_path}/in")) as unprocessed:
        assert unprocessed.isEmpty()


def test_backfill_skips_existing_months_with_predicate_pushdown(
    spark, readings, tmp_path, write_plans
):
    dates = "2024-01-01 11:59:59", "2024-01-01 12:00:00", "2024-01-09 00:00:00"
    dates += "2024-02-01T11:00:00", "2024-02-01 12:00:00"
    readings(*((1, date, 2.0) for date in dates)).write.parquet(f"{tmp_path}/in")
    meter_archives.backfill_months(
        meters.filter_valid_dates(readings((1, "2024-01-20 00:00:00", 1.0))),
        tmp_path / "months",
    )
    output = meter_archives.backfill_months(
        meters.filter_valid_dates(spark.read.parquet(f"{tmp_path}/in")),
        tmp_path / "months",
    )
    assert (
        "LessThan(date,2024-01-02)),GreaterThanOrEqual(date,2024-02-01)"
        in write_plans["months"]
    )
    assert_same_rows(
        output.archive.read().select("date"),
        [(dates[0],), ("2024-01-20 00:00:00",), (dates[-1],)],
    )


def test_yearly_archive_merges_monthly_schemas_and_overwrites_partitions(
    spark, readings, tmp_path
):
    monthly_root = tmp_path / "months"
    yearly_root = tmp_path / "years"
    meter_archives.write_months(
        meters.filter_valid_dates(
            readings((1, "2024-01-01 11:00:00", 1.0), (1, "2024-01-09 00:00:00", 2.0))
        ),
        monthly_root,
    )
    meter_archives.build_yearly_archive(spark, monthly_root, yearly_root)
    meter_archives.write_months(
        meters.filter_valid_dates(readings((1, "2024-06-09 00:00:00", 3.0))).withColumn(
            "volts", lit(230)
        ),
        monthly_root,
    )
    output = meter_archives.build_yearly_archive(
        spark, monthly_root, yearly_root, periods=[30], years=[2024]
    )
    actual = output.archive.read(extra_columns=True).select(
        "partition_year", "energy_wh", "volts"
    )
    assert_same_rows(actual, [(2023, 1.0, None), (2024, 2.0, None), (2024, 3.0, 230)])
    assert_same_rows(
        output.reports["written"].select("partition_year", "row_count"), [(2024, 2)]
    )


def test_read_window_prunes_partitions(readings, tmp_path):
    valid_readings = meters.filter_valid_dates(
        readings((1, "2024-02-01 11:30:00", 1.0), (1, "2024-02-01 12:00:00", 2.0))
    )
    archive = meter_archives.write_months(valid_readings, tmp_path).archive
    for path in data_files(tmp_path / "period_mins=30" / "partition_month=2024-02-01"):
        # Corrupt the file so that the read fails unless this partition is pruned.
        path.write_bytes(b"not Parquet")
    window = meter_archives.read_window(
        archive, 30, at("2024-02-01"), at("2024-02-01 12:00")
    )
    assert_same_rows(window.select("energy_wh"), [(1.0,)])


def test_upsert_corrections_is_independent_of_batching(awkward, tmp_path):
    readings = awkward["pv_readings"]
    single_batch = meter_archives.upsert_corrections(readings, tmp_path / "whole")
    for remainder in (1, 0, 1):
        incremental = meter_archives.upsert_corrections(
            readings.filter(pmod(F.hash("*"), lit(2)) == remainder), tmp_path / "parts"
        )
    assert_same_rows(incremental.archive.read(), single_batch.archive.read())
    assert_same_rows(incremental.reports["unplaced"], single_batch.reports["unplaced"])


def test_sync_systems_is_order_independent_and_idempotent(awkward, tmp_path):
    for remainder in (1, 0, 1):
        output = meter_archives.sync_systems(
            awkward["pv_responses"].filter(col("response_id") % 2 == remainder),
            tmp_path,
        )
    assert_same_rows(
        output.archive.read(), brute_force.system_metadata_sync(awkward.folder)
    )
    assert not output.reports["without_id"].isEmpty()


def test_audit_quarantines_invalid_rows_with_verdict(readings, systems, tmp_path):
    df = readings(
        (1, "2024-01-09 00:00:00", 500.0),
        (1, "2024-01-09 00:00:00", 501.0),
        (3, "junk", 1.0),
    )
    quarantined = meter_archives.audit_readings(df, systems, tmp_path)["faulty"]
    assert_same_rows(
        quarantined.select("energy_wh", "verdict"),
        [(501.0, "over_capacity"), (1.0, "unknown_system")],
    )


def test_strict_validation_raises(spark):
    requests = meter_archives.build_window_requests(
        spark, at("2024-01-01"), at("2024-01-02"), [15], now=at("2024-02-01")
    )
    with pytest.raises(Exception, match="bad_period"):
        meter_requests.validate(requests, strict=True).count()


def test_ingest_rerun_adds_no_rows_and_retries_only_failures(awkward, tmp_path):
    transport = ReplayTransport(awkward["pv_responses"])
    args = awkward.requests("pv_readings"), transport, awkward["pv_systems"], tmp_path
    meter_archives.ingest_requested_readings(*args)
    files_before = data_files(tmp_path)
    output = meter_archives.ingest_requested_readings(*args)
    assert data_files(tmp_path) == files_before
    assert not any(
        output.reports[name].isEmpty()
        for name in ("rejected", "failed_slots", "bad_dates")
    )
    assert (
        output.archive.read()
        .join(output.reports["failed_slots"], "request_id")
        .isEmpty()
    )
