"""Tests that forecast run deliveries are staged together and committed in order, superseding earlier ones."""

import pytest
from pyspark.sql.functions import lit, raise_error

from skyframe.cli import main
from skyframe.plans import forecast_archives
from skyframe.sources.archive import Archive
from tests.support import assert_same_rows, at, data_files, collect_rows

FIRST_DELIVERY = [("a", 1, 0), ("a", 1, 3), ("a", 1, 3), ("b", 1, 0)]
SECOND_DELIVERY = [("a", 2, 0)]
TENTH_DELIVERY = [("a", 10, 6), ("c", 10, 0)]
EXPECTED_STATES = [
    FIRST_DELIVERY,
    [("a", 2, 0), ("b", 1, 0)],
    [("a", 10, 6), ("b", 1, 0), ("c", 10, 0)],
]


@pytest.fixture
def deliver(table, tmp_path):
    def write(rows) -> Archive:
        fields = (
            {
                "model": model,
                "init_time": at("2024-03-05"),
                "delivery": delivery,
                "step_hours": step,
            }
            for model, delivery, step in rows
        )
        return forecast_archives.write_deliveries(
            table("nwp_fields", *fields), tmp_path
        )

    return write


def read_archive_rows(archive: Archive) -> list[tuple]:
    return sorted(
        collect_rows(archive.read().select("model", "delivery", "step_hours"))
    )


def test_deliveries_commit_in_order_and_overwrite_only_their_own_runs(
    deliver, tmp_path, monkeypatch
):
    original_commit = Archive.commit
    row_snapshots = []
    file_snapshots = []

    def commit_and_snapshot(archive, *args):
        original_commit(archive, *args)
        row_snapshots.append(read_archive_rows(archive))
        file_snapshots.append(data_files(tmp_path))

    monkeypatch.setattr(Archive, "commit", commit_and_snapshot)
    archive = deliver(TENTH_DELIVERY + SECOND_DELIVERY + FIRST_DELIVERY)
    assert (
        row_snapshots
        == EXPECTED_STATES
        == [read_archive_rows(archive.as_of(commit_no)) for commit_no in (1, 2, 3)]
    )
    assert file_snapshots[0] == file_snapshots[1] == file_snapshots[2]
    history_df = (
        archive.read_history().select("model", "commit_no", "current").distinct()
    )
    assert_same_rows(
        history_df,
        [
            ("a", 1, False),
            ("a", 2, False),
            ("a", 3, True),
            ("b", 1, True),
            ("c", 3, True),
        ],
    )


def test_retry_after_failure_between_commits_does_not_revert_to_older_delivery(
    spark, deliver, tmp_path, monkeypatch
):
    original_commit = Archive.commit

    def fail_last_commit(archive, staged, mode, label):
        if label == "10":
            raise OSError("stopped on purpose")
        original_commit(archive, staged, mode, label)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="on purpose"):
        patched.setattr(Archive, "commit", fail_last_commit)
        deliver(FIRST_DELIVERY + SECOND_DELIVERY + TENTH_DELIVERY)
    assert (
        read_archive_rows(Archive(spark, tmp_path, forecast_archives.RUNS_LAYOUT))
        == EXPECTED_STATES[1]
    )
    archive = deliver(FIRST_DELIVERY + SECOND_DELIVERY + TENTH_DELIVERY)
    assert [read_archive_rows(archive.as_of(commit_no)) for commit_no in (3, 4, 5)] == [
        EXPECTED_STATES[1],
        EXPECTED_STATES[1],
        EXPECTED_STATES[2],
    ]


def test_stale_and_empty_deliveries_are_noops(deliver, tmp_path):
    deliver(TENTH_DELIVERY)
    files_before = data_files(tmp_path)
    assert (
        read_archive_rows(deliver(SECOND_DELIVERY))
        == read_archive_rows(deliver([]))
        == TENTH_DELIVERY
        and data_files(tmp_path) == files_before
    )


def test_reissue_report_compares_consecutive_deliveries_and_reads_only_reissued_runs(
    spark, table, tmp_path
):
    values = {
        1: [1.0, 2.0, 3.0, 4.0],
        2: [1.0, 2.5, float("nan")],
        7: [1.0, 2.5, None, 9.0],
    }
    run = {"model": "a", "init_time": at("2024-03-05"), "variable": "t"}
    rows = [
        {**run, "delivery": delivery, "step_hours": step, "value": value}
        for delivery in values
        for step, value in enumerate(values[delivery])
    ]
    forecast_archives.write_deliveries(
        table("nwp_fields", *rows, rows[5], {**rows[0], "model": "b"}), tmp_path
    )
    # Deliberately corrupt the run with a single delivery to verify that it is never read.
    for file in data_files(tmp_path / "model=b"):
        file.write_bytes(b"not Parquet")
    report_df = forecast_archives.report_reissue_changes(spark, tmp_path).drop(*run)
    assert_same_rows(report_df, [(2, 1, 0, 1, 2, 1, 0.5), (7, 2, 1, 0, 0, 3, 0.0)])


def test_reissues_command_fails_only_when_reissue_drops_points(deliver, tmp_path):
    exit_codes = []
    for rows in (FIRST_DELIVERY, FIRST_DELIVERY, SECOND_DELIVERY):
        deliver(rows)
        exit_codes.append(main(["forecast-reissues", "--source", str(tmp_path)]))
    assert exit_codes == [0, 0, 1]


def test_failed_write_raises_and_preserves_existing_archive(deliver, tmp_path):
    archive = deliver(FIRST_DELIVERY)
    failing_df = archive.read().withColumns(
        {"delivery": lit(2), "value": raise_error("on purpose").cast("float")}
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        forecast_archives.write_deliveries(failing_df, tmp_path)
    assert read_archive_rows(archive) == FIRST_DELIVERY
