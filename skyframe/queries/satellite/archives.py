"""Queries that write satellite imagery archives and read back the results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, format_string, lit, size

from skyframe.functions import times
from skyframe.operators import imagery
from skyframe.operators.catalogue import SCAN
from skyframe.plans import compaction, image_stores, scan_archives, scan_ingest
from skyframe.presets import QUALITY_REGION, BoundingBox
from skyframe.sources import packed_scans
from skyframe.sources.archive import Archive
from skyframe.sources.tables import Tables
from skyframe.sources.transports import RecordedTransport
from skyframe.streaming import scans as scan_streams
from skyframe.workspace import make_unique_location


def sat_monthly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly archives of the eleven normalised non-HRV channels and return a dense pixel cube."""
    tables = Tables(spark, data_dir)
    channels = imagery.read_channels(tables["sat_channels"], "nonhrv")
    root = make_unique_location(spark, "scans")
    output = scan_archives.build_scan_archive(
        tables["sat_products"], tables["sat_lines"], root, channels, "nonhrv"
    )
    cube = scan_archives.read_scan_cube(output.archive, channels)
    return cube.select(
        *SCAN, "variable", "y_idx", "x_idx", "product_id", "value", "partition_month"
    )


def sat_hrv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly archives of the normalised high-resolution channel and return its lines on their native grid."""
    tables = Tables(spark, data_dir)
    channels = imagery.read_channels(tables["sat_channels"])
    root = make_unique_location(spark, "scans")
    output = scan_archives.build_scan_archive(
        tables["sat_products"], tables["sat_lines"], root, channels, "hrv"
    )
    y = col("y").alias("y_geostationary")
    return output.archive.read().select(
        *SCAN, "variable", "y_idx", "product_id", y, "pixels", "partition_month"
    )


def sat_area_archive(spark: SparkSession, data_dir: str, area: str = "UK") -> DataFrame:
    """Build monthly archives cropped to ``area`` and return pixels with geostationary and National Grid coordinates."""
    tables = Tables(spark, data_dir)
    channels = imagery.read_channels(tables["sat_channels"], "nonhrv")
    root = make_unique_location(spark, "area-scans")
    inputs = tables["sat_products"], tables["sat_lines"]
    output = scan_archives.build_scan_archive(
        *inputs, root, channels, area=area, grid_coordinates=True
    )
    coordinate_cols = "x_geostationary", "y_geostationary", "x_osgb", "y_osgb"
    cube = scan_archives.read_geolocated_cube(output.archive, channels)
    return cube.select(
        *SCAN,
        "variable",
        "y_idx",
        "x_idx",
        "product_id",
        "value",
        *coordinate_cols,
        "partition_month",
    )


def native_scan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all channels from decoded lines (origin ``stored``), then download the missing scans (``fetched``)."""
    tables = Tables(spark, data_dir)
    products = tables["sat_products"]
    root = make_unique_location(spark, "scans")
    archive_args = root, imagery.read_channels(tables["sat_channels"]), None
    scan_archives.build_scan_archive(
        products, tables["sat_lines"].withColumn("origin", lit("stored")), *archive_args
    )
    url = format_string("products/%d", "product_id")
    transport = RecordedTransport(tables["scan_files"].withColumn("url", url))
    scan_archives.download_scans(
        products, transport, url, *archive_args, decoder=packed_scans.decode
    )
    layout = replace(
        scan_archives.NORMALISED_LAYOUT,
        schema=f"{scan_archives.NORMALISED_LAYOUT.schema}, origin string",
    )
    lines = Archive(spark, root, layout).read()
    return lines.select(
        *SCAN,
        "variable",
        "y_idx",
        "product_id",
        "origin",
        "y",
        "x_first",
        "x_step",
        "pixels",
        "partition_month",
    )


def native_scan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first successful fetch of each scan file.

    Returns calibrated lines with their coordinates, header fields and collection.
    """
    tables = Tables(spark, data_dir)
    files = scan_ingest.get_first_successful_fetch(tables["scan_files"])
    root = make_unique_location(spark, "scan-files")
    lines = scan_ingest.ingest_scans(files, tables["sat_products"], root).archive.read()
    header_cols = "platform_name", "sensing_start", "sensing_end", "sub_lon"
    return lines.select(
        *imagery.LINE_KEY, *SCAN, *header_cols, "y", "x_first", "x_step", "pixels"
    )


def scan_store_append(
    spark: SparkSession, data_dir: str, max_delay_minutes: int = 5
) -> DataFrame:
    """Append scans to monthly Zarr stores in three runs and summarise the stored images.

    The first run loads products published within ``max_delay_minutes`` of the end of sensing,
    the second loads all products, and the third replays the second.
    """
    tables = Tables(spark, data_dir)
    products = tables["sat_products"]
    root = make_unique_location(spark, "image-stores")
    channels = imagery.read_channels(tables["sat_channels"])
    on_time_products = products.filter(
        col("published_at")
        <= times.add_micros("sensing_end", times.minutes(max_delay_minutes))
    )
    for run_no, batch in enumerate([on_time_products, products, products], 1):
        image_stores.append_scans(
            batch, tables["sat_lines"], root, channels, run_no=run_no
        )
    return image_stores.summarise_stores(spark, root)


def sat_archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images in each monthly archive with more than 5% of the quality region missing."""
    tables = Tables(spark, data_dir)
    channels = imagery.read_channels(tables["sat_channels"])
    root = make_unique_location(spark, "scans")
    output = scan_archives.build_scan_archive(
        tables["sat_products"],
        tables["sat_lines"],
        root,
        channels,
        channel_group=None,
        validate=True,
    )
    return output.reports["quality"]


def cube_append(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Append scans in three batches and return line and pixel counts per stored scan.

    The first batch holds products published before ``cutoff`` and within an hour of the end of sensing,
    the second holds all products, and the third replays the second.
    """
    tables = Tables(spark, data_dir)
    products = tables["sat_products"]
    root = make_unique_location(spark, "appended-scans")
    published_at = col("published_at")
    deadline = times.add_micros("sensing_end", times.HOUR)
    on_time_products = products.filter(
        (published_at < times.time_literal(cutoff)) & (published_at <= deadline)
    )
    for batch_no, batch in enumerate([on_time_products, products, products], 1):
        archive = scan_archives.append_scans(batch, tables["sat_lines"], root, batch_no)
    return (
        archive.read()
        .groupBy(*SCAN, "product_id", "batch_no", "partition_month")
        .agg(count("*").alias("n_lines"), F.sum(size("pixels")).alias("n_pixels"))
        .select(
            *SCAN, "product_id", "batch_no", "n_lines", "n_pixels", "partition_month"
        )
    )


def cube_scan(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = ("VIS006", "IR_108"),
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2025, 1, 1),
    region: BoundingBox = QUALITY_REGION,
) -> DataFrame:
    """Store all scans as a cube and read back the pixels for the given channels, time range and bounding box."""
    tables = Tables(spark, data_dir)
    cube = scan_archives.store_lines(
        tables["sat_products"], tables["sat_lines"], make_unique_location(spark, "cube")
    )
    pixels = scan_archives.read_cube_slice(cube, variables, start, end, region)
    return pixels.select(
        *imagery.LINE_KEY,
        "x_idx",
        "scan_time",
        "y_geostationary",
        "x_geostationary",
        "value",
    )


def archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an hourly archive and return monthly statistics with file counts before and after compaction."""
    tables = Tables(spark, data_dir)
    hourly = scan_archives.store_lines(
        tables["sat_products"],
        tables["sat_lines"],
        make_unique_location(spark, "hourly-scans"),
        scan_archives.HOURLY_LAYOUT,
    )
    compacted = Archive(
        spark,
        make_unique_location(spark, "compacted-scans"),
        scan_archives.COMPACTED_LAYOUT,
    )
    compaction.compact(hourly, compacted)
    partition_cols = list(compacted.layout.partition_by)
    report = (
        compacted.read()
        .groupBy(partition_cols)
        .agg(
            count("*").alias("n_lines"),
            count_distinct("product_id").alias("n_products"),
            F.sum(size("pixels")).alias("n_pixels"),
            F.min("scan_time").alias("first_time"),
            F.max("scan_time").alias("last_time"),
        )
    )
    for col_name, archive in {"files_before": hourly, "files_after": compacted}.items():
        report = report.join(
            archive.files()
            .groupBy(partition_cols)
            .agg(count("*").cast("int").alias(col_name)),
            partition_cols,
        )
    return report


def stream_scan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decoded lines into the normalised archive and return its contents."""
    tables = Tables(spark, data_dir)
    channels = imagery.read_channels(tables["sat_channels"])
    root = make_unique_location(spark, "live-scans")
    stream = scan_streams.ingest_lines(
        tables.stream("sat_lines"), tables["sat_products"], root, channels
    )
    return stream.finished().select(
        *SCAN, "variable", "y_idx", "product_id", "pixels", "partition_month"
    )
