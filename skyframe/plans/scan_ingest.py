"""Decode satellite scan files into calibrated lines, with their coordinates and attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, xxhash64

from skyframe.functions import names
from skyframe.operators import catalogue
from skyframe.operators.relational import (
    create_local_table,
    adaptive_lookup_join,
    union_all,
)
from skyframe.plans import JobOutput, scan_archives
from skyframe.presets import CHANNELS, SCAN_FETCH_ATTEMPTS, Channel
from skyframe.session import run_concurrently
from skyframe.sources import landing, packed_scans
from skyframe.sources.archive import Layout
from skyframe.sources.tables import SCHEMAS
from skyframe.workspace import scratch

INGESTED_LAYOUT = Layout(
    f"""{SCHEMAS["sat_lines"]}, slope double, offset double, platform_name string, sub_lon double,
    sensing_start timestamp_ntz, sensing_end timestamp_ntz, collection_id bigint, scan_time timestamp_ntz,
    partition_month date""",
    partition_by=("partition_month",),
    sort_by=("product_id", "variable", "y_idx"),
)


def get_first_successful_fetch(
    fetch_attempts: DataFrame, max_attempts: int = SCAN_FETCH_ATTEMPTS
) -> DataFrame:
    """Return the ``content`` of the first successful fetch for each ``product_id``.

    Products with no successful fetch within ``max_attempts`` are flagged as ``absent``.
    """
    capped_attempts = fetch_attempts.withColumn(
        "status", when(col("attempt") <= max_attempts, col("status"))
    )
    return landing.select_successful_attempts(capped_attempts, "product_id", F.min)


def list_scan_files(
    folder: str, products: DataFrame, pattern: str = "*.nat"
) -> DataFrame:
    """List the ``location`` and ``product_id`` of each scan file in ``folder``.

    Files missing from the catalogue use a hash of the file name as their ID.
    """
    product_lookup = (
        catalogue.with_data_file(products)
        .groupBy("data_file")
        .agg(F.min("product_id").alias("product_id"))
    )
    files = landing.list_files_by_size(products.sparkSession, folder, pattern)
    files = files.groupBy(names.file_name("location").alias("data_file")).agg(
        F.min("location").alias("location")
    )
    product_id = coalesce("product_id", xxhash64("data_file")).alias("product_id")
    return files.join(product_lookup, "data_file", "left").select(
        product_id, "location"
    )


def ingest_scans(
    files: DataFrame,
    products: DataFrame,
    root: str,
    decoder: scan_archives.ScanDecoder = packed_scans.decode,
    channel_group: str | None = None,
    channels: Sequence[Channel] = CHANNELS,
) -> JobOutput:
    """Decode one file per ``product_id`` from its ``content`` or ``location``, and append the images not yet stored.

    Loads all channels unless ``channel_group`` is set. Each line includes its channel calibration and file header
    where the decoder provides them, and ``scan_time`` is derived from that header. The catalogue supplies only the
    ``collection_id`` and the attributes available through ``scan_archives.open_attributes_archive``. Products with
    ``no_content`` and ``undecodable`` files are reported as ``bad_files`` without failing the job.
    """
    output = JobOutput.at(files.sparkSession, root, INGESTED_LAYOUT)
    spark = files.sparkSession
    source_column = "content" if "content" in files.columns else "location"
    has_content = (
        ~col("absent") if "absent" in files.columns else isnotnull(source_column)
    )
    variables = channel_group and [
        channel.variable
        for channel in channels
        if channel.channel_group == channel_group
    ]
    with scratch(spark) as materialize:
        decoded = materialize(
            decoder(
                files.filter(has_content).select("product_id", source_column), variables
            )
        )
        decode_errors = (
            decoded.filter("error IS NOT NULL")
            .groupBy("product_id")
            .agg(F.min("error").alias("error"))
        )
        files_by_problem = {
            "undecodable": decode_errors,
            "no_content": files.filter(~has_content).select("product_id"),
        }
        bad_files = union_all(
            df.withColumn("problem", lit(problem))
            for problem, df in files_by_problem.items()
        )
        bad_files = output.reports.write("bad_files", bad_files)

        collection_lookup = materialize(
            catalogue.filter_by_product_ids(products, decoded)
            .select("product_id", "collection_id")
            .distinct()
        )
        lines = adaptive_lookup_join(
            decoded, bad_files.select("product_id"), ["product_id"], "left_anti"
        )
        lines = adaptive_lookup_join(lines, collection_lookup, ["product_id"], "left")
        lines = catalogue.with_scan_time(
            union_all([lines, create_local_table(spark, [], output.archive.schema)])
        )
        attributes_archive = scan_archives.open_attributes_archive(spark, root)
        run_concurrently(
            spark,
            lambda: output.archive.append_new(
                lines.select(output.archive.schema.names), ["product_id", "variable"]
            ),
            lambda: scan_archives.store_attributes(products, lines, attributes_archive),
        )
    return output
