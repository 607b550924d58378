"""Archives of global ICON runs on a regular grid, which can be sliced by latitude and longitude."""

from __future__ import annotations

import dataclasses
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    transform,
    xxhash64,
)

from skyframe.operators import manifests, regridding
from skyframe.operators.messages import BLOCK_CELLS, BLOCK_PARQUET
from skyframe.operators.regridding import RegularGrid
from skyframe.operators.relational import (
    look_up,
    adaptive_lookup_join,
    spread,
    union_all,
)
from skyframe.plans import JobOutput
from skyframe.plans.run_archives import cell_places
from skyframe.presets import REGRID_MAX_KM, BoundingBox
from skyframe.session import run_concurrently
from skyframe.sources.archive import Archive, Layout
from skyframe.workspace import compact_small_files, scratch

_FIELD_KEY = ("request_id", "variable", "step_hours", "level")
# Each request has two row types: tile mappings, stored once with the grid definition, and values per field and mapping.
REGRIDDED_LAYOUT = Layout(
    """request_id bigint, variable string, step_hours int, level int, init_time timestamp_ntz,
    first_latitude double, first_longitude double, step double, n_latitudes int, n_longitudes int,
    first_lat_idx int, first_lon_idx int, first_cell int,
    points array<smallint>, offsets array<smallint>, values array<float>""",
    partition_by=("request_id",),
    sort_by=("first_lat_idx", "step_hours", "level", "variable", "first_lon_idx"),
    parquet_options=BLOCK_PARQUET,
    many_partitions=True,
)


def regrid_runs(
    blocks: DataFrame,
    root: str,
    grid: RegularGrid = RegularGrid(),
    max_km: float = REGRID_MAX_KM,
) -> JobOutput:
    """Regrid each global run in an ICON archive's rows using nearest-neighbour interpolation.

    Points with no cell within ``max_km`` are omitted, and missing values are never filled from a more distant cell.
    Each request's partition is fully overwritten, even if the result is empty. Runs with identical coordinates share
    one nearest-neighbour search. Values are not shuffled as long as the tile mappings are small, as they are for the
    provider's single mesh. The ``runs`` report lists the ``n_points`` covered by each run.
    """
    output = JobOutput.at(blocks.sparkSession, root, REGRIDDED_LAYOUT)
    archive = output.archive
    blocks = blocks.filter("job = 'icon_global'")
    with scratch(archive.spark) as materialise:
        blocks = compact_small_files(blocks, materialise, **BLOCK_PARQUET)
        # Repartition so that a single task does not write the tile mappings for every request.
        meshes = materialise(spread(_fingerprint_meshes(blocks)))
        representative_requests = meshes.groupBy("mesh").agg(
            F.min("request_id").alias("request_id")
        )
        cells = (
            spread(
                cell_places(
                    blocks.join(representative_requests, "request_id", "left_semi")
                ).join(representative_requests, "request_id")
            )
            .select("*", posexplode("lats").alias("offset", "latitude"))
            .selectExpr(
                "mesh",
                "first_cell + offset AS cell",
                "latitude",
                "get(lons, offset) AS longitude",
            )
        )
        nearest_cells = regridding.find_nearest_cells(cells, grid, max_km, ["mesh"])
        mappings = materialise(
            regridding.build_tile_mappings(nearest_cells, BLOCK_CELLS, ["mesh"]),
            **BLOCK_PARQUET,
        )

        fields = blocks.filter("values IS NOT NULL").select(
            *_FIELD_KEY, "init_time", "first_cell", "values"
        )
        fields_with_mappings = adaptive_lookup_join(
            adaptive_lookup_join(fields, meshes, ["request_id"]),
            mappings,
            ["mesh", "first_cell"],
        )
        # Left join so that a request with no mappings still gets a row and its existing partition is overwritten.
        request_mappings = look_up(meshes, mappings, ["mesh"], "left")
        request_mappings = request_mappings.withColumns(
            {name: lit(value) for name, value in dataclasses.asdict(grid).items()}
        )
        tiles = union_all(
            [regridding.apply_tile_mappings(fields_with_mappings), request_mappings]
        )
        point_counts = mappings.groupBy("mesh").agg(
            F.sum(size("points")).alias("n_points")
        )
        run_concurrently(
            archive.spark,
            lambda: archive.commit(archive.stage(tiles.to(archive.schema)), "replace"),
            lambda: output.reports.write(
                "runs",
                meshes.join(point_counts, "mesh", "left").fillna({"n_points": 0}),
            ),
        )
    return output


def _fingerprint_meshes(blocks: DataFrame) -> DataFrame:
    """Compute a fingerprint of the cell coordinates for each ``request_id``."""
    coordinates = transform(
        coalesce("lats", "lons"), lambda value: coalesce(value, lit(math.nan))
    )
    fingerprint = bit_xor(xxhash64("variable", "first_cell", coordinates)).alias("mesh")
    return (
        blocks.filter(col("kind") == manifests.TIME_INVARIANT)
        .groupBy("request_id")
        .agg(fingerprint)
    )


def read_regridded(archive: Archive, region: BoundingBox | None = None) -> DataFrame:
    """Read regridded runs as one row per field and grid point. ``region`` filters points and prunes by latitude."""
    stored_tiles = archive.read()
    join_keys = [*regridding.TILE_KEY, "request_id"]
    mappings = stored_tiles.filter("step IS NOT NULL AND points IS NOT NULL").drop(
        *_FIELD_KEY[1:], "init_time", "values"
    )
    fields = stored_tiles.filter("values IS NOT NULL").select(
        *join_keys, *_FIELD_KEY[1:], "init_time", "values"
    )
    points = regridding.to_points(
        adaptive_lookup_join(
            fields,
            (
                regridding.filter_mappings_by_region(mappings, region)
                if region
                else mappings
            ),
            join_keys,
        )
    )
    if region:
        points = points.filter(col("latitude").between(region.min_y, region.max_y))
        points = points.filter(col("longitude").between(region.min_x, region.max_x))
    return points.select(
        *_FIELD_KEY,
        "lat_idx",
        "lon_idx",
        "init_time",
        "latitude",
        "longitude",
        "cell",
        "value",
    )
