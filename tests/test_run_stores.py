"""Tests for publishing chunked run stores as zip files and reading back fields and site time series."""

import itertools
import json
import math
import zipfile
from collections import defaultdict

import numpy as np
import pytest
from skyframe.presets import ICON_MODELS, RunChunks
from skyframe.queries.forecast.archives import icon_cube_publish
from tests import brute_force
from tests.support import assert_same_rows, at, read_rows
from tests.test_exports import open_store

PATH = "data/2024/3/5/20240305_06.zarr.zip"
SITES_SCHEMA = "site_id bigint, latitude double, longitude double"
LATS = [54.0, 53.0, 52.0, 51.0, 50.0]
LONS = [358.0, 359.0, 0.0, 1.0, 2.0, 3.0, 4.0]
STEPS, LEVELS = [0, 1, 2, 6, 12], [500, 850]
CUBE = np.arange(350, dtype="f4").reshape(5, 2, 5, 7)


def open_zipped_store(zip_path, extract_dir) -> dict[str, np.ndarray]:
    with zipfile.ZipFile(zip_path) as zip_file:
        assert zip_file.testzip() is None
        zip_file.extractall(extract_dir)
    return open_store(extract_dir)


def build_dense_cubes(data_dir: str, rows: list[tuple]):
    """Yield each run's key, its cell coordinates, and the values of all cells per (variable, step, level) plane.

    Each row holds request ID, variable, step, pressure level (or 0), cell, time, latitude, longitude and value.
    """
    requests = {row["request_id"]: row for row in read_rows(data_dir, "build_requests")}
    runs = defaultdict(dict)
    for request_id, *key, time, latitude, longitude, value in rows:
        runs[requests[request_id]["job"], requests[request_id]["base_url"], time][
            *key
        ] = (latitude, longitude), value
    for run_key, points in runs.items():
        coordinates = [
            lat_lon
            for _, lat_lon in sorted(
                {key[3]: lat_lon for key, (lat_lon, _) in points.items()}.items()
            )
        ]
        steps, levels = {key[1] for key in points}, {key[2] for key in points} - {0}
        levels_by_variable = {
            variable: levels if level else {0} for variable, _, level, _ in points
        }
        planes = [
            (variable, step, level)
            for variable, variable_levels in levels_by_variable.items()
            for step in steps
            for level in variable_levels
        ]
        yield run_key, coordinates, {
            p: [points.get((*p, cell), [None])[-1] for cell in range(len(coordinates))]
            for p in planes
        }


def test_published_cubes_match_data_fetched_in_each_pass(spark, larger_sample_dir):
    published, expected = {}, []
    for pass_no, max_attempts in ((1, 1), (2, 5)):
        rows = [
            row
            for job in ICON_MODELS
            for row in brute_force.icon_runs(larger_sample_dir, job, max_attempts)
        ]
        published |= {
            run_key: planes
            for run_key, _, planes in build_dense_cubes(larger_sample_dir, rows)
        }
        for (job, base_url, time), planes in published.items():
            path = f"data/{time.year}/{time.month}/{time.day}/{time:%Y%m%d_%H}.zarr.zip"
            expected += [
                (pass_no, job, base_url, path, *plane, time, values)
                for plane, values in planes.items()
            ]
    assert_same_rows(icon_cube_publish(spark, larger_sample_dir), expected)
