"""Tests for tracking processed inputs and for the bad-date quarantine that depends on it."""

import datetime as dt
import os

import pytest

from skyframe.plans import meter_archives, meter_publishing
from skyframe.sources import ledger
from skyframe.sources.ledger import InputLedger
from skyframe.sources.reports import Reports
from skyframe.sources.tables import Tables
from tests.support import assert_same_rows, at, write_rows

MARCH_READINGS = [
    (1, "2024-03-09 00:00:00", "2024-03-09"),
    (1, "junk of March", "2024-03-09"),
]
FEBRUARY_READINGS = [
    (1, "2024-02-09 00:00:00", "2024-02-09"),
    *[(1, "2024-02-30 00:00:00", "2024-02-09")] * 2,
]
BAD_DATES = [("junk of March",), ("2024-02-30 00:00:00",), ("2024-02-30 00:00:00",)]


def make_readings(rows):
    return [
        {"ss_id": i, "period_mins": 30, "date": date, "received_at": at(received)}
        for i, date, received in rows
    ]


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes a readings file and returns a DataFrame of all readings written so far."""

    def write_readings(name, rows):
        write_rows(
            tmp_path / "pv_readings.parquet" / f"{name}.parquet",
            "pv_readings",
            make_readings(rows),
        )
        return Tables(spark, str(tmp_path))["pv_readings"]

    return write_readings


@pytest.fixture
def owning(table):
    return lambda *ids: table(
        "pv_systems", *({"ss_id": ss_id, "owner_name": "Passiv"} for ss_id in ids)
    )


def test_unseen_returns_only_new_modified_and_partially_processed_files(
    spark, land, tmp_path
):
    def count_unseen(df) -> int:
        with InputLedger(spark, tmp_path / "ledger").unseen(df) as unprocessed:
            return unprocessed.count()

    march = land("the first", MARCH_READINGS)
    subsets = march.filter("date > 'a'"), march.filter("date < 'a'")
    assert [count_unseen(df) for df in (*subsets, march, march)] == [1, 1, 2, 0]
    combined = land("the second", FEBRUARY_READINGS)
    with pytest.raises(RuntimeError), InputLedger(spark, tmp_path / "ledger").unseen(
        combined
    ):
        raise RuntimeError("stopped on purpose")
    assert [
        count_unseen(combined),
        count_unseen(combined),
        count_unseen(combined.union(combined)),
    ] == [3, 0, 10]
    assert count_unseen(land("the first", MARCH_READINGS * 2)) == 4


def test_unseen_falls_back_to_full_scan_above_file_limit(
    spark, land, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "_MOST_NAMED_FILES", 0)
    for name, expected in (("a", 2), ("b", 4)):
        with InputLedger(spark, tmp_path / "ledger").unseen(
            land(name, MARCH_READINGS)
        ) as unprocessed:
            assert unprocessed.count() == expected


@pytest.mark.parametrize("source", ["new file", "same file", "no file"])
def test_bad_dates_in_late_arriving_rows_are_quarantined(
    table, land, owning, tmp_path, source
):
    if source == "new file":
        batches = land("march", MARCH_READINGS), land("february", FEBRUARY_READINGS)
    elif source == "same file":
        combined = land("both", MARCH_READINGS + FEBRUARY_READINGS)
        batches = combined.filter("month(received_at) = 3"), combined.filter(
            "month(received_at) = 2"
        )
    else:
        batches = [
            table("pv_readings", *make_readings(rows))
            for rows in (MARCH_READINGS, FEBRUARY_READINGS)
        ]
    for readings in [*batches, batches[1]]:
        output = meter_archives.build_monthly_archive(
            readings, owning(1), tmp_path / "months"
        )
    assert output.archive.read().count() == 2
    assert_same_rows(output.reports["bad_dates"].select("date"), BAD_DATES)


def test_bad_dates_of_newly_added_system_are_quarantined_without_rereading_input(
    spark, land, owning, tmp_path
):
    readings = land("all", [*MARCH_READINGS, (2, None, "2024-01-01")])
    reports = Reports(spark, str(tmp_path / "months"))
    meter_archives.quarantine_bad_dates(readings, owning(1), "Passiv", reports)
    # Corrupt the first Parquet pages, preserving the file size and mtime, so that reading a column would raise.
    file = tmp_path / "pv_readings.parquet/all.parquet"
    original_stat = file.stat()
    content = file.read_bytes()
    file.write_bytes(content[:4] + b"\xff" * 300 + content[304:])
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    meter_archives.quarantine_bad_dates(readings, owning(1, 2), "Passiv", reports)
    assert_same_rows(
        reports["bad_dates"].select("ss_id", "date"), [(1, "junk of March"), (2, None)]
    )


def test_calendar_backfill_quarantines_late_arriving_bad_dates(
    spark, table, land, owning, tmp_path
):
    calendar = {
        "unit": "month",
        "start_date": dt.date(2024, 2, 1),
        "offset_hours": 12,
        "lag_windows": 0,
    }
    datasets = table("datasets", {"dataset": "passiv_30min_monthly", **calendar})
    for name, rows in {"march": MARCH_READINGS, "february": FEBRUARY_READINGS}.items():
        meter_publishing.backfill(
            datasets, land(name, rows), owning(1), tmp_path / "public", at("2024-04-02")
        )
    assert_same_rows(
        Reports(spark, str(tmp_path / "public"))["bad_dates"].select("date"), BAD_DATES
    )
