"""Geolocation operators: pixel coordinates, cropping to named areas, and resampling to a target grid.

Inputs are image lines with their satellite's ``sub_lon``. Millions of images share a few grids, so
cropping and resampling compute projections once per distinct grid and join the results back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    rint,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from skyframe.functions.numbers import floor_div, nan_to_null, inclusive_range
from skyframe.functions.pixels import pixel_x
from skyframe.operators import imagery, projections
from skyframe.operators.imagery import IMAGE_KEY, LINE_KEY
from skyframe.operators.relational import look_up, null_safe_semi_join, spread
from skyframe.presets import AREAS, BoundingBox
from skyframe.workspace import materialize

# Distances within a millimetre count as equal.
_TIE_TOLERANCE_METRES = 0.001
_LINE_GEOMETRY = ("sub_lon", "y", "x_first", "x_step", "width")
_BAND_LINES = 128


@dataclass(frozen=True)
class Grid:
    """A regular pixel grid, in metres, in the geostationary projection centred on ``sub_lon``."""

    sub_lon: float
    x_first: float
    x_step: float
    width: int
    y_first: float
    y_step: float
    height: int


def _geometry(lines: DataFrame) -> DataFrame:
    return lines.withColumn("width", size("pixels")).select(*LINE_KEY, *_LINE_GEOMETRY)


def _locate(geometries: DataFrame) -> DataFrame:
    points = geometries.withColumn(
        "x_idx", explode(inclusive_range(0, col("width") - 1))
    )
    return projections.with_lonlat(points.withColumn("x", pixel_x("x_idx")))


def geolocate_pixels(lines: DataFrame) -> DataFrame:
    """Return ``longitude`` and ``latitude`` for all pixels, including missing ones; null outside the Earth's disc."""
    return _locate(spread(imagery.deduplicate_lines(_geometry(lines)))).select(
        *LINE_KEY, "x_idx", "longitude", "latitude"
    )


def area_box(area: str) -> BoundingBox | None:
    """Return the longitude/latitude bounding box of a named area, or ``None`` if the area disables cropping."""
    if area not in AREAS:
        raise ValueError(f"unknown area {area!r}; choose from {sorted(AREAS)}")
    return AREAS[area]


def is_inside(bbox: BoundingBox) -> Column:
    """Check whether ``longitude`` and ``latitude`` are within ``bbox`` (inclusive); null outside the Earth's disc."""
    return col("longitude").between(bbox.min_x, bbox.max_x) & col("latitude").between(
        bbox.min_y, bbox.max_y
    )


def crop(lines: DataFrame, area: str) -> DataFrame:
    """Crop each image to the smallest rectangle containing all of its pixels in a named area."""
    bbox = area_box(area)
    if bbox is None:
        return lines
    geometry = _geometry(lines)
    column_bounds = (
        _locate(spread(geometry.select(*_LINE_GEOMETRY).distinct()))
        .withColumn("x_idx", when(is_inside(bbox), col("x_idx")))
        .groupBy(*_LINE_GEOMETRY)
        .agg(F.min("x_idx").alias("first_column"), F.max("x_idx").alias("last_column"))
        .filter("first_column IS NOT NULL")
    )
    crop_bounds = (
        look_up(geometry, column_bounds, _LINE_GEOMETRY)
        .groupBy(*IMAGE_KEY)
        .agg(
            F.min("y_idx").alias("_top"),
            F.max("y_idx").alias("_bottom"),
            F.min("first_column").alias("first_column"),
            F.max("last_column").alias("last_column"),
        )
    )
    lines_in_bounds = look_up(lines, materialize(crop_bounds), IMAGE_KEY).filter(
        "y_idx BETWEEN _top AND _bottom"
    )
    return imagery.crop_to_columns(lines_in_bounds.drop("_top", "_bottom"))


def resample(lines: DataFrame, target: Grid) -> DataFrame:
    """Resample each image to ``target`` by nearest neighbour, returning one row per image and target pixel.

    The value is null if the nearest pixel is missing or over half a pixel away, or the location is not visible.
    Source pixel lookups are computed from coordinates alone, so lines can be cropped before the shuffle.
    """
    images, layout_lines = _layouts(lines)
    reads = materialize(
        _nearest_lines(layout_lines, target)
        .groupBy("layout", "strip", "sub_lon", "y_idx", "y", "target_y")
        .agg(collect_list(struct("target_x", "x")).alias("wanted"))
    )
    matched = (
        look_up(
            imagery.deduplicate_lines(_crop_to_read_bounds(lines, reads)),
            images,
            IMAGE_KEY,
        )
        .join(reads, ["layout", "y_idx"])
        .select("*", inline("wanted"))
        .transform(_with_nearest_pixel)
    )
    unmatched = images.join(reads.filter("y_idx IS NULL"), "layout").select(
        "*", inline("wanted")
    )
    pixel_key = [
        *IMAGE_KEY,
        col("target_y").alias("y_idx"),
        col("target_x").alias("x_idx"),
    ]
    return matched.select(*pixel_key, "value").unionByName(
        unmatched.select(*pixel_key), allowMissingColumns=True
    )


def _layouts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each image's ``layout`` (a hash of its line positions) and the lines of each layout.

    Grouping lines into bands deduplicates them before the shuffle and keeps group size independent of image height.
    """
    line = struct("y_idx", "y", (F.abs("x_step") / 2).alias("reach"))
    by_band = lines.groupBy(
        *IMAGE_KEY, "sub_lon", floor_div("y_idx", _BAND_LINES).alias("band")
    )
    bands = materialize(by_band.agg(sort_array(collect_set(line)).alias("lines")))
    images = materialize(
        bands.groupBy(*IMAGE_KEY).agg(
            bit_xor(xxhash64("sub_lon", "lines")).alias("layout")
        )
    )
    representatives = (
        images.groupBy("layout")
        .agg(F.min(struct(*IMAGE_KEY)).alias("image"))
        .select("layout", "image.*")
    )
    return images, materialize(
        look_up(bands, representatives, IMAGE_KEY).select(
            "layout", "sub_lon", inline("lines")
        )
    )


def _crop_to_read_bounds(lines: DataFrame, reads: DataFrame) -> DataFrame:
    """Filter and crop lines to the bounds of ``reads``, adding the original ``width`` and ``first_column`` offset.

    The bounds table has one row per satellite position and line index, regardless of image and layout counts.
    """
    # Spark stores a join's build side in far less memory when the join key is a single integer.
    join_key = xxhash64("sub_lon", "y_idx").alias("view_line")
    bounds = materialize(
        reads.filter("y_idx IS NOT NULL")
        .groupBy(join_key, "y_idx")
        .agg(
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
            F.min(array_min("wanted.x")).alias("min_x"),
            F.max(array_max("wanted.x")).alias("max_x"),
        )
    )
    # These two filters do not use ``sub_lon``, so Spark pushes them below the upstream join that adds it.
    candidates = lines.filter(
        col("y").between(*bounds.agg(F.min("min_y"), F.max("max_y")).first())
    )
    candidates = null_safe_semi_join(candidates, bounds, ["y_idx"])

    margin = F.abs("x_step") / 2 + 2 * _TIE_TOLERANCE_METRES
    edges = [_position(col("min_x") - margin), _position(col("max_x") + margin)]
    index_bounds = ceil(least(*edges)), floor(greatest(*edges))
    first, last = (
        least(greatest(bound, lit(0)), "width").try_cast("int")
        for bound in index_bounds
    )
    pixels = F.slice("pixels", col("first_column") + 1, last - col("first_column") + 1)
    return (
        candidates.select(
            *LINE_KEY,
            join_key,
            "y",
            "x_first",
            "x_step",
            size("pixels").alias("width"),
            "pixels",
        )
        .join(bounds.drop("y_idx"), "view_line")
        .filter("y BETWEEN min_y AND max_y")
        .withColumn("first_column", first)
        .select(
            *LINE_KEY,
            "x_first",
            "x_step",
            "width",
            "first_column",
            pixels.alias("pixels"),
        )
    )


def _position(x: Column) -> Column:
    """Convert ``x`` to a fractional pixel index in the current line; null if ``x_step`` is zero."""
    return try_divide(x - col("x_first"), col("x_step"))


def _with_target_pixels(layouts: DataFrame, target: Grid) -> DataFrame:
    """Explode each row into target pixels, with their ``x`` and ``seen_y`` in the projection for ``sub_lon``."""
    points = (
        spread(
            layouts.withColumn(
                "target_y", explode(inclusive_range(0, target.height - 1))
            )
        )
        .withColumn("target_x", explode(inclusive_range(0, target.width - 1)))
        .withColumn(
            "x", target.x_first + target.x_step * col("target_x").cast("double")
        )
        .withColumn(
            "y", target.y_first + target.y_step * col("target_y").cast("double")
        )
        .withColumns({"view": col("sub_lon"), "sub_lon": lit(target.sub_lon)})
    )
    geolocated = (
        projections.with_lonlat(points)
        .withColumn("sub_lon", col("view"))
        .drop("x", "y")
    )
    return projections.with_geostationary_xy(geolocated).select(
        *layouts.columns, "target_y", "target_x", "x", col("y").alias("seen_y")
    )


def _nearest_lines(layout_lines: DataFrame, target: Grid) -> DataFrame:
    """Find the source ``x`` and nearest line (``y_idx`` and ``y``, null if unmatched) per layout and target pixel.

    The y axis is binned into strips as tall as the layout's largest pixel, and each target pixel is joined only
    to lines that overlap its ``strip``. Grouping the result by layout and strip needs no further shuffle.
    """
    layouts = layout_lines.groupBy("layout", "sub_lon").agg(
        (2 * (F.max("reach") + 3 * _TIE_TOLERANCE_METRES)).alias("strip_size")
    )
    first_strip = floor(col("y") / col("strip_size") - 0.5)
    candidates = (
        layout_lines.groupBy("layout", "y")
        .agg(F.min("y_idx").alias("y_idx"), min_by("reach", "y_idx").alias("reach"))
        .join(layouts, "layout")
        .select(
            "layout",
            "y",
            "y_idx",
            "reach",
            explode(array(first_strip, first_strip + 1)).alias("strip"),
        )
        .groupBy("layout", "strip")
        .agg(collect_list(struct("y_idx", "y", "reach")).alias("lines"))
    )

    def distance(line: Column) -> Column:
        return F.abs(line["y"] - col("seen_y"))

    def is_tied(line: Column) -> Column:
        return line["y_idx"].isNotNull() & (
            distance(line) <= col("least") + _TIE_TOLERANCE_METRES
        )

    line = col("line")
    return (
        _with_target_pixels(layouts, target)
        # Pixels not visible to the satellite match no line in any strip, so key them by target row to avoid skew.
        .withColumn(
            "strip", coalesce(floor(col("seen_y") / col("strip_size")), "target_y")
        )
        .join(candidates, ["layout", "strip"], "left")
        .withColumn("least", array_min(transform("lines", distance)))
        .withColumn("line", array_min(F.filter("lines", is_tied)))
        .withColumn(
            "line", when(distance(line) <= line["reach"] + _TIE_TOLERANCE_METRES, line)
        )
        .select(
            "layout",
            "strip",
            "sub_lon",
            "target_y",
            "target_x",
            "x",
            "line.y_idx",
            "line.y",
        )
    )


def _with_nearest_pixel(reads: DataFrame) -> DataFrame:
    """Add the ``value`` of the pixel nearest to ``x`` in a cropped line, breaking ties by lowest index."""
    step = F.abs("x_step")
    last_idx = col("width") - 1

    def clamp_index(position: Column) -> Column:
        return least(greatest(position, lit(0)), last_idx).cast("int")

    def distance(position: Column | str) -> Column:
        return F.abs(pixel_x(position) - col("x"))

    first_tied_idx = ceil(
        col("exact") - try_divide(distance("nearest") + _TIE_TOLERANCE_METRES, step)
    )
    within_half_pixel = distance("chosen") <= step / 2 + _TIE_TOLERANCE_METRES
    pixel = get("pixels", col("chosen") - col("first_column"))
    return (
        reads.withColumn("exact", _position(col("x")))
        .withColumn("nearest", clamp_index(rint("exact")))
        .withColumn("chosen", clamp_index(first_tied_idx))
        .withColumn("value", when(within_half_pixel, nan_to_null(pixel)))
    )
