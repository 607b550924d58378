"""Tests for publishing meter archives to their public paths, verified with a plain Parquet reader."""

import datetime as dt
import itertools

import pyarrow.parquet as pq
import pytest
from skyframe.operators import meters
from skyframe.plans import meter_archives, meter_publishing
from tests.support import assert_same_rows, at, data_files

DECEMBER, JANUARY, FEBRUARY = (
    f"{m[:4]}/{m[4:]}/{m}_30min.parquet" for m in ("202312", "202401", "202402")
)


@pytest.fixture
def readings(table):
    base_row = {"ss_id": 1, "period_mins": 30, "received_at": at("2024-02-20")}
    return lambda *dates: table(
        "pv_readings", *({"date": date, **base_row} for date in dates)
    )


def test_publish_overwrites_only_changed_paths_and_preserves_data_on_failure(
    spark, readings, tmp_path
):
    archive_root = tmp_path / "months"
    public_root = tmp_path / "public"

    def failing_copy(source: str, target: str) -> None:
        raise OSError("the store is down")

    meter_archives.write_months(
        meters.filter_valid_dates(
            readings("2024-01-01 11:30:00", "2024-01-09 00:00:00")
        ),
        archive_root,
    )
    meter_publishing.publish_archive(spark, archive_root, public_root)
    files_before = data_files(public_root / "2023")
    assert pq.read_table(public_root / DECEMBER)["datetime_GMT"].to_pylist() == [
        at("2024-01-01 11:30+00:00")
    ]

    meter_archives.write_months(
        meters.filter_valid_dates(readings(*["2024-01-10 00:00:00"] * 2)), archive_root
    )
    with pytest.raises(OSError, match="the store is down"):
        meter_publishing.publish_archive(
            spark, archive_root, public_root, attempts=1, copy=failing_copy
        )
    assert pq.read_table(public_root / JANUARY).num_rows == 1

    report = meter_publishing.publish_archive(spark, archive_root, public_root)
    assert_same_rows(
        report.groupBy("outcome", "row_count").count(),
        [("unchanged", 1, 2), ("published", 2, 2)],
    )
    assert [
        pq.read_table(public_root / path).num_rows
        for path in (JANUARY, "2024/2024_30min.parquet")
    ] == [2, 2]
    assert data_files(public_root / "2023") == files_before


def test_backfill_builds_only_missing_months_that_are_due(table, readings, tmp_path):
    calendar = {
        "unit": "month",
        "start_date": dt.date(2023, 11, 1),
        "offset_hours": 12,
        "lag_windows": 1,
    }
    datasets = table("datasets", {"dataset": "passiv_30min_monthly", **calendar})
    systems = table("pv_systems", {"ss_id": 1, "owner_name": "Passiv"})
    dates = "2023-12-09 00:00:00", "2024-01-09 00:00:00", "2024-02-09 00:00:00", "junk"

    def run_backfill(df, as_of: str) -> list[str]:
        windows = meter_publishing.backfill(datasets, df, systems, tmp_path, at(as_of))
        return [row.outcome for row in sorted(windows.collect())]

    assert run_backfill(readings(*dates), "2024-02-21") == ["empty", "built"]
    december_files = data_files(tmp_path / DECEMBER)
    # Simulate the partial output of an interrupted copy.
    (tmp_path / JANUARY).mkdir(parents=True)
    (tmp_path / JANUARY / "part-0.parquet").write_bytes(b"half")
    assert run_backfill(readings(*dates * 2), "2024-03-02") == [
        "empty",
        "kept",
        "built",
    ]
    assert (
        data_files(tmp_path / DECEMBER) == december_files
        and not (tmp_path / FEBRUARY).exists()
    )
    assert pq.read_table(tmp_path / JANUARY).num_rows == 2
