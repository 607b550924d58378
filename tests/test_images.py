"""Tests for image operators, using sizes small enough to split every image into multiple bands and tiles."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyframe.operators import bands, holes, image_quality, imagery
from skyframe.presets import BoundingBox
from skyframe.queries import statements
from tests import brute_force
from tests.support import assert_same_rows, read_rows, run_sql, query_shared_definition


@pytest.fixture
def image(table):
    def make_image(rows):
        base_row = {"product_id": 1, "variable": "A", "x_first": 0.0, "x_step": 1.0}
        return table(
            "sat_lines",
            *(
                {**base_row, "y_idx": y, "y": float(y), "pixels": list(row)}
                for y, row in enumerate(rows)
            ),
        )

    return make_image


@pytest.mark.parametrize("size", [(3, 4), (-1, 5), (2, -1), (-1, -1)])
def test_tiling_round_trip(awkward, size):
    images = brute_force.assemble_images(read_rows(awkward.folder, "sat_lines"))
    expected = [
        (
            *key,
            y,
            x,
            (
                None
                if math.isnan(pixel := images[tuple(key)].get((y, x), math.nan))
                else pixel
            ),
        )
        for *key, height, width in map(
            dict.values, query_shared_definition("image_sizes", awkward.folder)
        )
        for y in range(height)
        for x in range(width)
    ]
    assert_same_rows(
        bands.from_tiles(bands.to_tiles(awkward["sat_lines"], *size), *size), expected
    )


def test_to_tiles_rejects_invalid_size(awkward):
    with pytest.raises(ValueError, match="positive"):
        bands.to_tiles(awkward["sat_lines"], 0, 8)


@pytest.mark.parametrize("band_lines", [1, 3])
def test_find_regions_is_independent_of_band_size(awkward, band_lines):
    expected = brute_force.find_missing_regions(read_rows(awkward.folder, "sat_lines"))
    assert_same_rows(holes.find_regions(awkward["sat_lines"], band_lines), expected)


@pytest.mark.parametrize(("passes", "band_lines"), [(0, 4), (2, 1), (7, 3)])
def test_fill_holes_is_independent_of_band_size(awkward, passes, band_lines):
    expected = brute_force.fill_missing_pixels(
        read_rows(awkward.folder, "sat_lines"), passes
    )
    assert_same_rows(
        holes.fill_holes(awkward["sat_lines"], passes, band_lines), expected
    )


def test_image_without_missing_pixels_produces_no_rows(image):
    complete_image = image(np.ones((3, 3)))
    assert (
        holes.find_regions(complete_image).isEmpty()
        and holes.fill_holes(complete_image).isEmpty()
    )


def test_roughness_is_independent_of_band_size(awkward):
    expected = run_sql(statements.load_all()["image_apply"], awkward.folder)
    assert_same_rows(bands.roughness(awkward["sat_lines"], band_lines=2), expected)


def test_apply_to_images_passes_full_image_to_function(image):
    lines = image([[1.0, None, 9.0], [], [2.0]])
    result = bands.apply_to_images(
        lines.union(lines),
        lambda pixels: (np.nanmedian(pixels), pixels[1, 0]),
        ["median", "absent"],
    )
    assert_same_rows(result, [(1, "A", 3, 3, 2.0, None, None)])
    small_image = lines.filter("y_idx = 0").withColumn("variable", lit("B"))
    result = bands.apply_to_images(
        lines.union(small_image), lambda pixels: [0], ["zero"], max_pixels=8
    )
    assert_same_rows(
        result, [(1, "A", 3, 3, None, "more than 8 pixels"), (1, "B", 1, 3, 0.0, None)]
    )


@pytest.mark.parametrize(("n_missing", "fails"), [(5, False), (6, True)])
def test_quality_check_allows_up_to_five_percent_missing(image, n_missing, fails):
    pixels = np.where(np.arange(100) < n_missing, np.nan, 1).reshape(10, 10)
    scores = image_quality.score_images(image(pixels), BoundingBox(0, 0, 9, 9))
    assert_same_rows(
        scores, [(1, "A", 100, n_missing, n_missing / 100, n_missing / 10, fails)]
    )


def test_trim_to_width_is_idempotent(awkward):
    trimmed = imagery.trim_to_width(awkward["sat_lines"], 6)
    assert_same_rows(
        imagery.trim_to_width(trimmed, 6), trimmed.withColumn("n_dropped", lit(0))
    )
