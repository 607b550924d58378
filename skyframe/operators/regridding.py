"""Nearest-neighbour regridding of fields from a global model's unstructured mesh onto a regular grid.

The search runs once per mesh, not per field or run. It produces tile mappings: for each cell block and grid tile,
the source cell of each point. Mappings are applied to fields as arrays, which avoids exploding values into rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    collect_list,
    cos,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    radians,
    rint,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from skyframe.functions.numbers import floor_div, is_finite, inclusive_range
from skyframe.operators.nearest import EARTH_RADIUS_KM, TIE_KM
from skyframe.presets import BoundingBox

# Rows and columns per tile, chosen so that a point's index within the tile fits in 16 bits.
TILE_SIDE = 128
# Unique key of a tile mapping within one mesh.
TILE_KEY = ("first_lat_idx", "first_lon_idx", "first_cell")


@dataclass(frozen=True)
class RegularGrid:
    """A grid with ``step``-degree spacing, extending north and east from its first point. Global by default."""

    first_latitude: float = -90.0
    first_longitude: float = -180.0
    step: float = 0.15
    n_latitudes: int = 1199
    n_longitudes: int = 2399

    def __post_init__(self):
        north = round(self.first_latitude + self.step * (self.n_latitudes - 1), 6)
        if self.step <= 0 or min(self.n_latitudes, self.n_longitudes) < 1:
            raise ValueError("a grid needs a positive step and at least one point")
        if (
            self.first_latitude < -90
            or north > 90
            or self.step * (self.n_longitudes - 1) > 360
        ):
            raise ValueError(
                "a grid must lie between the poles and go round the world once at most"
            )


def coordinate(first: Column | float, step: Column | float, index: Column) -> Column:
    """Convert an axis index to degrees, rounded to six decimals to remove floating-point noise."""
    return rint((index * step + first) * 1e6) / 1e6 + 0.0


def find_nearest_cells(
    cells: DataFrame, grid: RegularGrid, max_km: float, mesh_key: Sequence[str] = ()
) -> DataFrame:
    """Find each mesh's nearest ``cell`` within ``max_km`` for every grid point (``lat_idx``, ``lon_idx``).

    Uses great-circle distances, including across the poles and the date line. Cells within a millimetre of the
    minimum distance tie, and the lowest ID is chosen. Cells without a valid ``latitude`` and a finite ``longitude``
    are ignored. Each cell is paired only with points in its search radius, so cost scales with the number of cells
    rather than cells times points.
    """
    if not max_km >= 0:
        raise ValueError("the greatest distance cannot be negative")
    latitude = col("latitude")
    longitude = pmod("longitude", lit(360))
    point_key = [*mesh_key, "lat_idx", "lon_idx"]
    radius_deg = min(math.degrees((max_km + 2 * TIE_KM) / EARTH_RADIUS_KM), 180.0)

    def candidate_indices(centre: Column, radius: Column | float, count: int) -> Column:
        first = floor((centre - radius) / grid.step)
        last = ceil((centre + radius) / grid.step)
        return inclusive_range(
            greatest(first, lit(0)), least(last, lit(count - 1))
        ).cast("array<int>")

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    def central_angle(haversines: Column) -> Column:
        return 2 * asin(sqrt(least(haversines, lit(1.0))))

    grid_lat = coordinate(grid.first_latitude, grid.step, col("lat_idx"))
    grid_lon = coordinate(grid.first_longitude, grid.step, col("lon_idx"))
    half_width = F.degrees(
        central_angle(
            (haversine(lit(radius_deg)) - col("northwards")) / col("narrowing")
        )
    )
    lon_offset = pmod(longitude - grid.first_longitude, lit(360))
    candidates = (
        cells.filter(latitude.between(-90, 90) & is_finite("longitude"))
        .groupBy(*mesh_key, "latitude", "longitude")
        .agg(F.min("cell").alias("cell"))
        .withColumn(
            "lat_idx",
            explode(
                candidate_indices(
                    latitude - grid.first_latitude, radius_deg, grid.n_latitudes
                )
            ),
        )
        .withColumn("northwards", haversine(grid_lat - latitude))
        .filter(col("northwards") <= haversine(lit(radius_deg)))
        .withColumn("narrowing", cos(radians(grid_lat)) * cos(radians(latitude)))
        .withColumn("turn", explode(lit([-360, 0, 360])))
        .withColumn(
            "lon_idx",
            explode(
                candidate_indices(
                    lon_offset + col("turn"), half_width, grid.n_longitudes
                )
            ),
        )
    )
    distance = EARTH_RADIUS_KM * central_angle(
        col("northwards") + col("narrowing") * haversine(grid_lon - longitude)
    )
    return (
        candidates.select(*point_key, "cell", distance.alias("km"))
        .filter(col("km") <= max_km + TIE_KM)
        .withColumn("least", F.min("km").over(Window.partitionBy(*point_key)))
        .filter((col("least") <= max_km) & (col("km") <= col("least") + TIE_KM))
        .groupBy(*point_key)
        .agg(F.min("cell").alias("cell"))
    )


def build_tile_mappings(
    nearest_cells: DataFrame, cells_per_block: int, mesh_key: Sequence[str] = ()
) -> DataFrame:
    """Collect the target ``points`` and source cell ``offsets`` for each tile and block starting at ``first_cell``."""
    lat_idx = col("lat_idx")
    lon_idx = col("lon_idx")
    offset = col("cell") % cells_per_block
    point = lat_idx % TILE_SIDE * TILE_SIDE + lon_idx % TILE_SIDE
    tile_origin = (
        expr(f"{index} - {index} % {TILE_SIDE} AS first_{index}")
        for index in ("lat_idx", "lon_idx")
    )
    pairs = sort_array(
        collect_list(
            struct(offset, point).cast("struct<offset: smallint, point: smallint>")
        )
    )
    mappings = nearest_cells.groupBy(
        *mesh_key, (col("cell") - offset).alias("first_cell"), *tile_origin
    ).agg(pairs.alias("pairs"))
    return mappings.withColumns(
        {"points": col("pairs.point"), "offsets": col("pairs.offset")}
    ).drop("pairs")


def apply_tile_mappings(mapped_blocks: DataFrame) -> DataFrame:
    """Convert blocks joined with their mappings into tiles whose ``values`` align with the mapping's ``points``.

    Offsets are sorted in ascending order, so a truncated field only loses trailing points.
    """
    valid_offsets = F.filter("offsets", lambda offset: offset < size("values"))
    offsets = when(
        element_at("offsets", -1) < size("values"), col("offsets")
    ).otherwise(valid_offsets)
    values = transform(offsets, lambda offset: col("values")[offset])
    return mapped_blocks.withColumn("values", values).drop("points", "offsets")


def filter_mappings_by_region(mappings: DataFrame, region: BoundingBox) -> DataFrame:
    """Keep mappings whose tile intersects a longitude/latitude bounding box. Requires the grid definition columns."""
    origin = col("first_lat_idx"), col("first_lon_idx")
    (south, west), (north, east) = _grid_coordinates(*origin), _grid_coordinates(
        *(index + (TILE_SIDE - 1) for index in origin)
    )
    mappings = mappings.filter((south <= region.max_y) & (north >= region.min_y))
    return mappings.filter((west <= region.max_x) & (east >= region.min_x))


def to_points(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row per point. Tiles must be joined with their mappings and grid definition columns."""
    point, (latitude, longitude) = col("points")[col("_at")], _grid_coordinates(
        col("lat_idx"), col("lon_idx")
    )
    return (
        tiles.select("*", posexplode("values").alias("_at", "value"))
        .withColumn(
            "lat_idx", col("first_lat_idx") + floor_div(point, TILE_SIDE).cast("int")
        )
        .withColumn("lon_idx", col("first_lon_idx") + point % TILE_SIDE)
        .withColumns({"latitude": latitude, "longitude": longitude})
        .withColumn("cell", col("first_cell") + col("offsets")[col("_at")])
        .drop("_at", "points", "offsets", "values", *TILE_KEY)
    )


def _grid_coordinates(lat_idx: Column, lon_idx: Column) -> tuple[Column, Column]:
    step = col("step")
    return coordinate(col("first_latitude"), step, lat_idx), coordinate(
        col("first_longitude"), step, lon_idx
    )
