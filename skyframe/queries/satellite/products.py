"""Queries that search and validate the satellite catalogue and plan downloads from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyframe.functions import names, times
from skyframe.operators import attributes, catalogue
from skyframe.operators.catalogue import SCAN
from skyframe.sources.tables import Tables
from skyframe.streaming import scans as scan_streams
from skyframe.workspace import make_unique_location


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products matching each satellite request, in ascending order of start time."""
    tables = Tables(spark, data_dir)
    return catalogue.search(tables.requests("sat"), tables["sat_products"])


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each satellite request's product count with the count expected from its cadence."""
    tables = Tables(spark, data_dir)
    return catalogue.completeness(tables.requests("sat"), tables["sat_products"])


def scan_window_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested scan time to the products within one cadence interval, keeping unmatched times."""
    tables = Tables(spark, data_dir)
    return catalogue.match_wanted_times(tables.requests("sat"), tables["sat_products"])


def single_entry_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's data file, marking the product as rejected unless it has exactly one."""
    products = catalogue.with_data_file(Tables(spark, data_dir)["sat_products"])
    return products.select(
        "product_id", "n_data_files", "accepted", "data_file"
    ).distinct()


def scan_time_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded scan time and partition month of each product."""
    products = catalogue.with_scan_time(Tables(spark, data_dir)["sat_products"])
    return products.select(
        "product_id", "sensing_end", "scan_time", "partition_month"
    ).distinct()


def new_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending scans for a resumed download, each with the product and file to fetch."""
    tables = Tables(spark, data_dir)
    return catalogue.new_scans(tables["sat_products"], tables["sat_lines"]).select(
        *SCAN, "product_id", "data_file"
    )


def scan_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between scans in each collection's catalogue."""
    return catalogue.find_outages(Tables(spark, data_dir)["sat_products"])


def hourly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each month's scans into hour-sized write batches, by scan count rather than clock hour."""
    return catalogue.hourly_batches(Tables(spark, data_dir)["sat_products"])


def filename_scan_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time and month from each landed scan file's name, so files can be filtered without opening them."""
    return (
        Tables(spark, data_dir)["stored_files"]
        .filter(col("path").endswith(".nat"))
        .select("path", names.scan_file_time("path").alias("file_time"))
        .withColumn("file_month", times.month_of("file_time"))
    )


def attrs_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each scan's channel attributes into one set, with keys prefixed by channel."""
    return attributes.flatten_channel_attributes(
        Tables(spark, data_dir)["sat_products"]
    )


def attrs_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each scan's typed and nested attributes to strings."""
    return attributes.serialize_attributes(Tables(spark, data_dir)["sat_products"])


def stream_scan_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scans from the product stream, then backfill the late arrivals that the stream dropped."""
    tables = Tables(spark, data_dir)
    root = make_unique_location(spark, "live-catalogue")
    scan_streams.emit_scans(
        tables.stream("sat_products"), root
    ).query.awaitTermination()
    return (
        scan_streams.backfill_scans(tables["sat_products"], root)
        .read()
        .select(*SCAN, "product_id")
    )
