"""Jobs that build, extend, read and validate the monthly archives of satellite imagery."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, expr, get, lit, posexplode

from skyframe import storage
from skyframe.functions import times
from skyframe.functions.numbers import floor_div
from skyframe.operators import (
    attributes,
    catalogue,
    geolocation,
    image_quality,
    imagery,
    scan_grids,
)
from skyframe.operators.bands import BAND_LINES
from skyframe.operators.catalogue import SCAN
from skyframe.operators.relational import (
    deduplicate_within_partitions,
    look_up,
    adaptive_lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
    only,
    union_all,
)
from skyframe.plans import JobOutput
from skyframe.plans.scan_index import ScanIndex
from skyframe.presets import CHANNELS, SCAN_FETCH_ATTEMPTS, BoundingBox, Channel
from skyframe.session import run_concurrently
from skyframe.sources import landing, native_scans
from skyframe.sources.archive import Archive, Layout
from skyframe.sources.tables import SCHEMAS
from skyframe.sources.transports import Transport
from skyframe.workspace import scratch

_BASE_LINES_LAYOUT = Layout(
    f"{SCHEMAS['sat_lines']}, scan_time timestamp_ntz, partition_month date",
    sort_by=("scan_time", "product_id", "variable", "y_idx"),
)


def _line_layout(extra_columns: str, *partition_by: str, **options) -> Layout:
    return replace(
        _BASE_LINES_LAYOUT,
        schema=f"{_BASE_LINES_LAYOUT.schema}, {extra_columns}",
        partition_by=partition_by,
        **options,
    )


# Normalised lines, partitioned by channel group, collection and month.
NORMALISED_LAYOUT = _line_layout(
    "satellite string, channel_group string, collection_id bigint",
    *("channel_group", "collection_id", "partition_month"),
    many_partitions=True,
)
# Normalised lines plus the columns added for cropping and grid coordinates; see scan_grids.crop_lines_to_grid.
GEOLOCATED_LAYOUT = replace(
    NORMALISED_LAYOUT,
    schema=f"{NORMALISED_LAYOUT.schema}, column_offset int, grid_row bigint",
)
# Raw decoded lines, appended in batches.
APPENDED_LAYOUT = _line_layout(
    "collection_id bigint, batch_no int", "collection_id", "partition_month"
)
# Raw decoded lines, partitioned by hour on delivery and by month after compaction.
HOURLY_LAYOUT = _line_layout(
    "satellite string, scan_hour timestamp_ntz",
    "satellite",
    "partition_month",
    "scan_hour",
)
COMPACTED_LAYOUT = replace(HOURLY_LAYOUT, partition_by=("satellite", "partition_month"))
# Raw decoded lines, sorted so that Parquet statistics allow data skipping by channel and image row.
CUBE_LAYOUT = replace(
    _BASE_LINES_LAYOUT,
    partition_by=("partition_month",),
    sort_by=("variable", "y", "scan_time"),
)
ATTRIBUTES_LAYOUT = Layout(
    "product_id bigint, attr_key string, attr_value string, partition_month date",
    ("partition_month",),
    ("product_id",),
)
COORDINATES_LAYOUT = Layout(
    f"grid_row bigint, places {scan_grids.COORDINATES_TYPE}, units string, partition_month date",
    ("partition_month",),
)

# Takes files keyed by product_id and the variables to decode (None for all). Returns lines and an error per bad file.
ScanDecoder = Callable[[DataFrame, Sequence[str] | None], DataFrame]


def open_coordinates_archive(spark: SparkSession, root: str) -> Archive:
    """Open the grid row coordinates of the normalised archive at ``root``. Each row is stored once per month."""
    return Archive(spark, storage.join(root, "_coordinates"), COORDINATES_LAYOUT)


def open_attributes_archive(spark: SparkSession, root: str) -> Archive:
    """Open the product attributes of the normalised archive at ``root``."""
    return Archive(spark, storage.join(root, "_attributes"), ATTRIBUTES_LAYOUT)


def build_scan_archive(
    products: DataFrame,
    lines: DataFrame,
    root: str,
    channels: Sequence[Channel] = CHANNELS,
    channel_group: str | None = "nonhrv",
    collections: Sequence[int] | None = None,
    months: Sequence[dt.date] | None = None,
    validate: bool = False,
    area: str | None = None,
    grid_coordinates: bool = False,
) -> JobOutput:
    """Normalise the scans that are not stored yet, and append them with their coordinates and attributes.

    Pass ``channel_group=None`` for all groups, and specify ``months`` by their first day. ``area`` crops each scan
    to the area's pixel bounding box, and ``grid_coordinates`` also stores each pixel's British National Grid
    coordinates. Both settings must be the same on every run against a given root. Skipped products are listed in the
    ``left_out`` report as ``rejected``, ``no_data`` or ``outside_area``. ``validate`` adds the ``quality`` report.
    """
    spark = products.sparkSession
    bbox = None if area is None else geolocation.area_box(area)
    output = JobOutput.at(
        spark,
        root,
        GEOLOCATED_LAYOUT if bbox or grid_coordinates else NORMALISED_LAYOUT,
    )
    selected_channels = [
        channel
        for channel in channels
        if channel_group in (None, channel.channel_group)
    ]
    partition_filters = {"collection_id": collections, "partition_month": months}
    archive = output.archive.within(
        channel_group=channel_group and [channel_group], **partition_filters
    )
    products = only(catalogue.with_scan_time(products), **partition_filters)
    lines = imagery.with_channel_bounds(lines, selected_channels)
    decoded_keys = lines.select(*scan_grids.GRID_KEY).distinct()
    candidate_scans = (
        catalogue.choose_products(products)
        .drop("data_file")
        .join(decoded_keys, "product_id", "left")
    )
    stored_scans = ScanIndex(archive).stored()
    write_id = archive.new_write_id()

    with scratch(spark) as materialize:
        pending_scans = materialize(
            null_safe_anti_join(candidate_scans, stored_scans, [*SCAN, "channel_group"])
        )
        new_scans = pending_scans.filter("channel_group IS NOT NULL")
        skipped_by_reason = {
            "rejected": catalogue.with_data_file(products).filter("NOT accepted"),
            "no_data": null_safe_anti_join(
                pending_scans.filter("channel_group IS NULL"), stored_scans, SCAN
            ),
        }
        lines = _join_new_scans(lines, new_scans, scan_grids.GRID_KEY)
        if bbox or grid_coordinates:
            grid_rows = materialize(
                scan_grids.build_grid_rows(
                    imagery.join_products(lines, products, "sub_lon"), selected_channels
                )
            )
            grid_rows = (
                materialize(scan_grids.crop_grid_to_box(grid_rows, bbox))
                if bbox
                else grid_rows.filter("last_column >= 0")
            )
            skipped_by_reason["outside_area"] = null_safe_anti_join(
                new_scans, grid_rows, scan_grids.GRID_KEY
            )
            lines, new_scans = scan_grids.crop_lines_to_grid(
                lines, grid_rows
            ), null_safe_semi_join(new_scans, grid_rows, scan_grids.GRID_KEY)
            if grid_coordinates:
                coordinates = materialize(
                    scan_grids.places(
                        look_up(grid_rows, new_scans, scan_grids.GRID_KEY),
                        "partition_month",
                    )
                )
                coordinates_with_units = coordinates.withColumn("units", lit("m"))
                open_coordinates_archive(spark, root).append_new(
                    coordinates_with_units, ["partition_month", "grid_row"]
                )
        staged, *_ = run_concurrently(
            spark,
            lambda: archive.stage(
                imagery.normalise_lines(_deduplicate_and_sort(lines, archive.layout)),
                write_id,
            ),
            lambda: ScanIndex(archive).add(new_scans, write_id),
            lambda: store_attributes(
                products, new_scans, open_attributes_archive(spark, root)
            ),
            lambda: output.reports.write("left_out", _with_reasons(skipped_by_reason)),
        )
    # Commit the lines last, so that an interrupted job never leaves a stored scan without its metadata.
    archive.commit(staged, "append")
    if validate:
        validate_scan_archive(spark, root, channels, collections, months)
    return output


def _join_new_scans(
    lines: DataFrame, new_scans: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join lines to the materialized ``new_scans``, avoiding a shuffle when ``new_scans`` is small.

    Lines are first deduplicated within each partition, which prevents downstream skew even if duplicates of one
    line make up a third of the input.
    """
    return adaptive_lookup_join(
        lines,
        new_scans,
        key,
        before_join=lambda df: deduplicate_within_partitions(df, imagery.LINE_KEY),
    )


def _deduplicate_and_sort(lines: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate lines and prepare them for staging in a single shuffle.

    Repartitioning by scan hour and band (about 250 MB each at full size) co-locates any remaining duplicates.
    """
    bucket_columns = {
        "_hour": times.truncate_to_hour("scan_time"),
        "_band": floor_div("y_idx", BAND_LINES),
    }
    repartitioned = lines.withColumns(bucket_columns).repartition(
        *layout.partition_by, *bucket_columns
    )
    return repartitioned.dropDuplicates(
        [*layout.partition_by, *layout.sort_by, *bucket_columns]
    ).drop(*bucket_columns)


def _with_reasons(skipped_by_reason: dict[str, DataFrame]) -> DataFrame:
    labelled = (
        df.select("product_id", *SCAN, lit(reason).alias("reason"))
        for reason, df in skipped_by_reason.items()
    )
    return union_all(labelled).distinct()


def store_attributes(
    products: DataFrame, new_scans: DataFrame, archive: Archive
) -> None:
    """Append attributes for each ``product_id`` in ``new_scans`` not yet in ``archive``, by ``partition_month``."""
    product_keys = new_scans.select("product_id", "partition_month").distinct()
    archive = archive.around(product_keys)
    missing_keys = null_safe_anti_join(product_keys, archive.read(), ["product_id"])
    archive.append(
        attributes.all_attributes(
            null_safe_semi_join(products, missing_keys, ["product_id"])
        ).join(missing_keys, "product_id")
    )


def download_scans(
    products: DataFrame,
    transport: Transport,
    source: str | Column,
    root: str,
    channels: Sequence[Channel] = CHANNELS,
    channel_group: str | None = "nonhrv",
    collections: Sequence[int] | None = None,
    months: Sequence[dt.date] | None = None,
    decoder: ScanDecoder = native_scans.decode,
    **options,
) -> JobOutput:
    """Download and decode the provider's files, then run ``build_scan_archive`` with ``options``.

    ``source`` is a base URL, or an expression that builds each file's URL from ``product_id`` and ``data_file``.
    Only scans with no stored data for the channel group are downloaded, and their lines have ``origin`` set to
    ``fetched``. Missing or corrupt files are reported as ``bad_files``, produce no lines and are retried on the
    next run.
    """
    output = JobOutput.at(products.sparkSession, root, NORMALISED_LAYOUT)
    partition_filters = {"collection_id": collections, "partition_month": months}
    stored_scans = ScanIndex(
        output.archive.within(
            channel_group=channel_group and [channel_group], **partition_filters
        )
    ).stored()
    url = (
        concat_ws("/", lit(source), "data_file") if isinstance(source, str) else source
    )
    pending_scans = null_safe_anti_join(
        only(catalogue.choose_products(products), **partition_filters),
        stored_scans,
        SCAN,
    )
    variables = [
        channel.variable
        for channel in channels
        if channel_group in (None, channel.channel_group)
    ]
    with scratch(products.sparkSession) as materialize:
        pending_scans = materialize(
            pending_scans.select("product_id", url.alias("url"))
        )
        landing_dir = storage.join(root, "_landed")
        retry_files = landing.unreadable(output.reports.get("bad_files"))
        fetch_log = landing.fetch_files(
            pending_scans,
            transport,
            landing_dir,
            attempts=SCAN_FETCH_ATTEMPTS,
            again=retry_files,
        )
        files = materialize(pending_scans.join(fetch_log, "url"))
        decoded = materialize(
            decoder(
                files.filter("location IS NOT NULL").select("product_id", "location"),
                variables,
            )
        )
        bad_files = landing.bad_files(
            files, decoded.join(pending_scans, "product_id"), "product_id"
        )
        bad_files = output.reports.write("bad_files", bad_files.distinct())
        columns = [
            name for name in output.archive.schema.names if name in decoded.columns
        ]
        lines = null_safe_anti_join(decoded, bad_files, ["product_id"]).select(
            *columns, lit("fetched").alias("origin")
        )
        return build_scan_archive(
            products,
            lines,
            root,
            channels,
            channel_group,
            collections,
            months,
            **options,
        )


def read_scan_cube(archive: Archive, channels: Sequence[Channel]) -> DataFrame:
    """Read a normalised archive as a dense cube: one row per scan, pixel and requested channel, null if missing."""
    lines = archive.within(
        channel_group={channel.channel_group for channel in channels}
    ).read()
    variables = [channel.variable for channel in channels]
    return imagery.reindex_channels(
        lines, variables, [*SCAN, "product_id", "partition_month"]
    )


def read_geolocated_cube(archive: Archive, channels: Sequence[Channel]) -> DataFrame:
    """Read a cube like ``read_scan_cube``, with each pixel's original indices and its coordinates.

    The channels must belong to a single channel group that was stored with grid coordinates.
    """
    lines = archive.within(
        channel_group={channel.channel_group for channel in channels}
    ).read()
    variables = [channel.variable for channel in channels]
    row_key = [*SCAN, "product_id", "partition_month", "y_idx"]
    pivoted = imagery.pivot_channels(
        lines,
        variables,
        [*row_key, "grid_row"],
        F.min("column_offset").alias("column_offset"),
    )
    pivoted = look_up(
        pivoted,
        open_coordinates_archive(archive.spark, archive.root).read(),
        ["partition_month", "grid_row"],
    )
    values = array(
        *(get(f"pixels_{index}", "pos") for index in range(len(variables)))
    ).cast("array<float>")
    pixels = pivoted.select("*", posexplode("places")).select(
        *row_key,
        expr("column_offset + pos AS x_idx"),
        "col.*",
        values.alias("channel_values"),
    )
    return imagery.unstack_channels(pixels, variables)


def validate_scan_archive(
    spark: SparkSession,
    root: str,
    channels: Sequence[Channel] = CHANNELS,
    collections: Sequence[int] | None = None,
    months: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Check the stored months for missing pixels, then write and return the ``quality`` report."""
    output = JobOutput.at(spark, root, NORMALISED_LAYOUT)
    lines = output.archive.within(
        collection_id=collections, partition_month=months
    ).read()
    return output.reports.write(
        "quality", image_quality.validate_archive(lines, channels)
    )


def append_scans(
    products: DataFrame, lines: DataFrame, root: str, batch_no: int
) -> Archive:
    """Append the raw lines of the new scans in a batch of products. Existing scans are never modified."""
    archive = Archive(products.sparkSession, root, APPENDED_LAYOUT)
    candidate_scans = catalogue.first_product_per_scan(
        null_safe_semi_join(products, lines, ["product_id"])
    )
    affected_view = archive.around(catalogue.with_scan_time(products))
    write_id = archive.new_write_id()
    with scratch(archive.spark) as materialize:
        new_scans = materialize(
            null_safe_anti_join(
                candidate_scans, ScanIndex(affected_view).stored(), SCAN
            )
        ).withColumn("batch_no", lit(batch_no))
        if not new_scans.isEmpty():
            new_lines = _deduplicate_and_sort(
                _join_new_scans(lines, new_scans, ["product_id"]), APPENDED_LAYOUT
            )
            staged, _ = run_concurrently(
                archive.spark,
                lambda: affected_view.stage(new_lines, write_id),
                lambda: ScanIndex(affected_view).add(new_scans, write_id),
            )
            affected_view.commit(staged, "append")
    return archive


def store_lines(
    products: DataFrame, lines: DataFrame, root: str, layout: Layout = CUBE_LAYOUT
) -> Archive:
    """Write the deduplicated lines of all catalogued products, including reissues.

    ``layout`` is either ``CUBE_LAYOUT`` or ``HOURLY_LAYOUT``.
    """
    archive = Archive(products.sparkSession, root, layout)
    timestamped_products = catalogue.with_scan_time(products).withColumn(
        "scan_hour", times.truncate_to_hour("scan_time")
    )
    product_columns = [
        name for name in archive.schema.names if name not in lines.columns
    ]
    archive.replace(
        imagery.join_products(
            imagery.deduplicate_lines(lines), timestamped_products, *product_columns
        )
    )
    return archive


def read_cube_slice(
    archive: Archive,
    variables: Iterable[str],
    start: dt.datetime,
    end: dt.datetime,
    region: BoundingBox,
) -> DataFrame:
    """Read pixels by channel, time range and region from any archive of lines, pruning partitions by month."""
    min_time = times.time_literal(start)
    max_time = times.add_micros(times.time_literal(end), -1)
    pruned_lines = archive.within(
        partition_month=times.months_between(start, end)
    ).read()
    lines = only(
        pruned_lines.filter(col("scan_time").between(min_time, max_time)),
        variable=variables,
    )
    return imagery.to_pixels_with_coordinates(imagery.crop_to_region(lines, region))
