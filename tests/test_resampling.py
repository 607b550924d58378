"""Tests for nearest-neighbour resampling of scan lines onto a target grid."""

import random
from collections import defaultdict

import pytest

from skyframe.operators import geolocation

GEOLOCATED_LINES_SCHEMA = """
    product_id bigint, variable string, y_idx int, sub_lon double, y double, x_first double, x_step double,
    pixels array<float>"""
# A 2x2 grid with 1 km spacing at the sub-satellite point.
TARGET_GRID = geolocation.Grid(
    sub_lon=0, x_first=0, x_step=1000, width=2, y_first=0, y_step=1000, height=2
)


def line(product_id, y_idx=0, y=0.0, pixels=(1.0, 2.0), **overrides) -> dict:
    defaults = {"variable": "VIS006", "sub_lon": 0.0, "x_first": 0.0, "x_step": 1000.0}
    return (
        defaults
        | {"product_id": product_id, "y_idx": y_idx, "y": y, "pixels": pixels}
        | overrides
    )


def test_resample_handles_edge_case_lines_null_keys_and_ties(table):
    ramp = [float(n) for n in range(50)]
    all_nulls = [None] * 4
    cases = [
        ([line(None, variable=None)], [1, 2, None, None]),
        (
            [line(1), line(1), line(1, 500, 1000.0, [float("nan"), 4.0])],
            [1, 2, None, 4],
        ),
        ([line(2, pixels=ramp, x_first=-20_000.0)], [20, 21, None, None]),
        (
            [line(3, pixels=ramp, x_first=20_500.0, x_step=-1000.0)],
            [20, 19, None, None],
        ),
        ([line(4, 128, 500.0, [3.0, 4.0]), line(4, 127, -500.0005)], [1, 2, 3, 4]),
        # The nearest line is used even if only a more distant line covers the target point.
        (
            [line(5, 0, 100.0, x_step=10.0), line(5, 1, 400.0, x_step=4000.0)],
            [None, None, 1, 1],
        ),
        ([line(6, None), line(6, 1, 500.0)], [None, None, 1, 2]),
        ([line(7, x_step=0.0)], [1, None, None, None]),
        ([line(8, pixels=[]), line(8, 1, 1000.0, None)], all_nulls),
        ([line(9, y=None), line(9, 1, 1000.0, x_first=None)], all_nulls),
        ([line(10, x_step=None)], all_nulls),
        ([line(11, x_first=9000.0), line(11, 1, 1000.0, x_first=-9000.0)], all_nulls),
        ([line(12, sub_lon=180.0)], all_nulls),
        ([line(13, sub_lon=None)], all_nulls),
        (
            [line(14, y=1000.0), line(14, 1, 700.0, None, x_step=1e-9)],
            [None, None, 1, 2],
        ),
    ]
    result_df = geolocation.resample(
        table(GEOLOCATED_LINES_SCHEMA, *(row for rows, _ in cases for row in rows)),
        TARGET_GRID,
    )
    values_by_product = defaultdict(list)
    for pixel in sorted(
        result_df.collect(), key=lambda pixel: (pixel.y_idx, pixel.x_idx)
    ):
        values_by_product[pixel.product_id].append(pixel.value)
    assert values_by_product == {
        rows[0]["product_id"]: expected for rows, expected in cases
    }


@pytest.mark.parametrize("rows", [[], [line(1, y=9000.0)]])
def test_resample_handles_empty_or_out_of_range_input(table, rows):
    result_df = geolocation.resample(table(GEOLOCATED_LINES_SCHEMA, *rows), TARGET_GRID)
    assert [pixel.value for pixel in result_df.collect()] == [None] * 4 * len(rows)
