"""End-to-end CLI tests, from argument parsing to exit code."""

import bz2
from dataclasses import replace

import pytest
from skyframe.cli import main
from skyframe.plans import meter_archives
from skyframe.sources.archive import Archive
from tests.support import at, collect_rows


def run(command: str) -> int:
    return main(command.split())


def test_builds_monthly_then_yearly_archive(spark, awkward_dir, tmp_path, capsys):
    assert (
        run(
            f"meter-months --tables {awkward_dir} --root {tmp_path}/months --period 5 --month 2023-12 2024-02"
        )
        == 0
    )
    assert "2024/02/202402_5min.parquet" in capsys.readouterr().out
    assert (
        run(
            f"meter-years --source {tmp_path}/months --root {tmp_path}/years --year 2023"
        )
        == 0
    )
    assert collect_rows(
        Archive(spark, tmp_path / "years", meter_archives.YEARLY_LAYOUT).partitions()
    ) == [(5, 2023)]


def test_gfs_command_fails_on_unreadable_files(spark, tmp_path):
    (tmp_path / "2024/20240305").mkdir(parents=True)
    for step in range(0, 84, 3):
        (tmp_path / f"2024/20240305/gfs.0p25.2024030506.f{step:03}.grib2").write_bytes(
            b"<html>made-up error page"
        )
    assert (
        run(
            f"gfs --root {tmp_path}/runs --date 2024-03-05 --run 06 --base-url {tmp_path.as_uri()}"
        )
        == 1
    )


def test_query_command_runs_named_query_and_rejects_unknown_name(
    spark, sample_dir, tmp_path
):
    assert (
        run(
            f"query --name partition_calendar --tables {sample_dir} --root {tmp_path}/out"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
    with pytest.raises(SystemExit, match="unknown query"):
        run(f"query --name nothing --tables {sample_dir} --root {tmp_path}/other")
