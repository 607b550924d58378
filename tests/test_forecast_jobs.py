"""Tests for forecast job reports, reruns and publishing."""

import bz2
import datetime as dt
import io
import json
from pathlib import Path

import numpy as np
import pytest
from skyframe.plans import forecast_archives
from skyframe.queries.forecast import archives, fields
from tests.support import assert_same_rows, at, run_sql

DAY = dt.date(2024, 3, 5)


def make_grid_file(*values: float) -> bytes:
    message = {
        "name": "t",
        "level_type": "surface",
        "level": 0,
        "step_type": "instant",
        "lats": [1],
        "lons": [2],
    }
    return "\n".join(
        json.dumps({**message, "values": [value]}) for value in values
    ).encode()


def test_write_deliveries_handles_many_deliveries_in_one_call(table, tmp_path):
    rows = (
        {"model": "m", "init_time": at("2024-03-05"), "delivery": delivery}
        for delivery in range(1500)
    )
    archive = forecast_archives.write_deliveries(table("nwp_fields", *rows), tmp_path)
    assert_same_rows(archive.read().select("delivery"), [(1499,)])


def test_rebuild_overwrites_only_selected_month(awkward, tmp_path):
    nwp_fields = awkward["nwp_fields"]
    common_args = (awkward["grid_cells"], awkward["datasets"], tmp_path)
    first_run = forecast_archives.build_monthly_archives(nwp_fields, *common_args)
    partition_filter = "dataset = 'gfs-global' AND partition_month = '2024-02-01'"
    expected = (
        first_run.archive.read()
        .filter(f"NOT ({partition_filter} AND step_hours > 0)")
        .collect()
    )
    assert {row.reason for row in first_run.reports["doubtful"].collect()} == {
        "unknown_cell",
        "conflicting_values",
    }

    second_run = forecast_archives.build_monthly_archives(
        nwp_fields.filter("step_hours = 0"),
        *common_args,
        ["gfs-global"],
        [dt.date(2024, 2, 1)],
    )
    assert_same_rows(second_run.archive.read(), expected)
    assert [row.row_count for row in second_run.reports["written"].collect()] == [
        second_run.archive.read().filter(partition_filter).count()
    ]


def test_strict_merge_raises_on_conflict(spark, awkward_dir):
    with pytest.raises(Exception, match="conflicting values"):
        fields.cube_merge(spark, awkward_dir, strict=True).count()


def test_published_copies_contain_all_rows(spark, data_dir):
    published = archives.archive_publish(spark, data_dir).toArrow()
    expected_sql = """
        SELECT model, init_time, model || strftime(init_time, '/data/%Y/%-m/%-d/%Y%m%d_%H') AS published_path,
               count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells
        FROM nwp_fields GROUP BY ALL"""
    assert_same_rows(published.drop_columns("n_bytes"), run_sql(expected_sql, data_dir))
    assert min(published["n_bytes"].to_pylist()) > 0
