"""Tests for regridding, checked against a brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from skyframe.operators.regridding import RegularGrid, find_nearest_cells
from tests.brute_force import nearest_on_grid
from tests.support import assert_same_rows, at

COARSE_GRID = RegularGrid(step=7.5, n_latitudes=25, n_longitudes=48)
EDGE_CASE_COORDINATES = [
    (90, 0),
    (-89.9, 77),
    (0, 180),
    (3, -179.9),
    (30, 725),
    (45, 3.75),
    (45, -3.75),
    (45, 3.75),
    (45, 363.75),
]
EDGE_CASE_COORDINATES += [(91, 0), (None, 0), (0, None), (math.nan, 0), (0, math.inf)]


@pytest.mark.parametrize(
    ("grid", "max_km"),
    [
        (COARSE_GRID, 700),
        (COARSE_GRID, 30_000),
        (COARSE_GRID, 0.001),
        (RegularGrid(20, 170, 2.5, 20, 90), 900),
        (RegularGrid(), 20),
    ],
)
def test_finds_nearest_cell_within_max_distance(table, grid, max_km):
    rng = np.random.default_rng(1)
    coordinates = EDGE_CASE_COORDINATES + list(
        zip(rng.uniform(-90, 90, 40).tolist(), rng.uniform(-180, 180, 40).tolist())
    )
    rows = (
        {"cell": cell, "latitude": lat, "longitude": lon}
        for cell, (lat, lon) in enumerate(coordinates)
    )
    nearest_df = find_nearest_cells(
        table("cell int, latitude double, longitude double", *rows), grid, max_km
    )
    assert_same_rows(
        nearest_df, nearest_on_grid(dict(enumerate(coordinates)), grid, max_km)
    )


def test_rejects_invalid_grid_parameters():
    for kwargs in (
        {"step": 0},
        {"n_latitudes": 1300},
        {"n_longitudes": 0},
        {"n_longitudes": 2500},
    ):
        with pytest.raises(ValueError, match="a grid"):
            RegularGrid(**kwargs)
