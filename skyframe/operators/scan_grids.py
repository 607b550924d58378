"""Build, crop and geolocate the grid shared by a scan's channels.

Where channels disagree, a position takes its coordinates from the first channel that covers it. Scans share only a
few grids, so projections are computed once per distinct grid row, without shuffling pixel data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skyframe.functions.numbers import inclusive_range
from skyframe.functions.pixels import pixel_x
from skyframe.operators import geolocation, imagery, projections
from skyframe.operators.relational import look_up, spread
from skyframe.presets import BoundingBox, Channel

GRID_KEY = ("product_id", "channel_group")
COORDINATES_TYPE = "array<struct<x_geostationary: double, y_geostationary: double, x_osgb: float, y_osgb: float>>"


def build_grid_rows(lines: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Build one row per grid and ``y_idx`` from scan lines, which must include ``sub_lon``.

    ``stretches`` holds the column range for which each channel supplies the coordinates.
    """
    channel_rank = array_position(imagery.channel_names(channels), col("variable"))
    shapes = sort_array(
        collect_set(
            struct(
                channel_rank, size("pixels").alias("width"), "y", "x_first", "x_step"
            )
        )
    )

    def to_segment(shape: Column, index: Column) -> Column:
        covered_width = coalesce(array_max(F.slice("shapes.width", 1, index)), lit(0))
        return struct(
            covered_width.alias("start"),
            *(shape[n].alias(n) for n in ("width", "y", "x_first", "x_step")),
        )

    segments = F.filter(
        transform("shapes", to_segment),
        lambda segment: segment["start"] < segment["width"],
    )
    grid_rows = lines.groupBy(*GRID_KEY, "sub_lon", "y_idx").agg(shapes.alias("shapes"))
    full_extent = {"first_column": lit(0), "last_column": array_max("shapes.width") - 1}
    return grid_rows.withColumns({"stretches": segments, **full_extent}).drop("shapes")


def _expand_to_lonlat(grid_rows: DataFrame) -> DataFrame:
    x_indices = inclusive_range(
        greatest("start", "first_column"), least(col("width") - 1, "last_column")
    )
    points = (
        spread(grid_rows)
        .select("*", inline("stretches"))
        .withColumn("x_idx", explode(x_indices))
    )
    return projections.with_lonlat(points.withColumn("x", pixel_x("x_idx")))


def _with_grid_row_id(grid_rows: DataFrame) -> DataFrame:
    return grid_rows.withColumn(
        "grid_row", xxhash64("sub_lon", "stretches", "first_column", "last_column")
    )


def _distinct_grid_rows(grid_rows: DataFrame, *key: str) -> DataFrame:
    return (
        _with_grid_row_id(grid_rows)
        .select(*key, "grid_row", "sub_lon", "stretches", "first_column", "last_column")
        .distinct()
    )


def crop_grid_to_box(grid_rows: DataFrame, box: BoundingBox) -> DataFrame:
    """Crop each grid from ``build_grid_rows`` to the smallest rectangle containing all its points inside ``box``."""
    x_idx_in_box = when(geolocation.is_inside(box), col("x_idx"))
    extent_aggs = F.min(x_idx_in_box).alias("_from"), F.max(x_idx_in_box).alias("_to")
    row_extents = (
        _expand_to_lonlat(_distinct_grid_rows(grid_rows))
        .groupBy("grid_row")
        .agg(*extent_aggs)
    )
    crop_bounds = (
        look_up(
            _with_grid_row_id(grid_rows),
            row_extents.filter("_from IS NOT NULL"),
            ["grid_row"],
        )
        .groupBy(*GRID_KEY)
        .agg(
            F.min("y_idx").alias("_top"),
            F.max("y_idx").alias("_bottom"),
            F.min("_from").alias("first_column"),
            F.max("_to").alias("last_column"),
        )
    )
    rows_with_bounds = look_up(
        grid_rows.drop("first_column", "last_column"), crop_bounds, GRID_KEY
    )
    return rows_with_bounds.filter("y_idx BETWEEN _top AND _bottom").drop(
        "_top", "_bottom"
    )


def crop_lines_to_grid(lines: DataFrame, grid_rows: DataFrame) -> DataFrame:
    """Crop scan lines to the bounds of ``grid_rows`` and add each line's ``grid_row`` ID.

    ``x_first`` is shifted to the first retained pixel, and ``column_offset`` is that pixel's original index.
    """
    bounds = _with_grid_row_id(grid_rows).select(
        *GRID_KEY, "y_idx", "grid_row", "first_column", "last_column"
    )
    overlapping = look_up(lines, bounds, [*GRID_KEY, "y_idx"]).filter(
        size("pixels") > col("first_column")
    )
    cropped = imagery.crop_to_columns(overlapping).withColumn(
        "x_first", pixel_x("first_column")
    )
    return cropped.withColumnRenamed("first_column", "column_offset").drop(
        "last_column"
    )


def places(grid_rows: DataFrame, *key: str) -> DataFrame:
    """Compute coordinates in metres per ``key`` and distinct ``grid_row``, as ``places`` of ``COORDINATES_TYPE``."""
    projected = projections.with_national_grid(
        _expand_to_lonlat(_distinct_grid_rows(grid_rows, *key))
    )
    indexed_coords = struct(
        "x_idx", struct("x", "y", "x_osgb", "y_osgb").alias("place")
    )
    sorted_coords = sort_array(collect_list(indexed_coords))["place"]
    return projected.groupBy(*key, "grid_row").agg(
        sorted_coords.cast(COORDINATES_TYPE).alias("places")
    )
