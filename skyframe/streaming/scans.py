"""Streaming jobs for satellite scans."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, timestamp_micros

from skyframe import storage
from skyframe.functions import times
from skyframe.operators import catalogue, image_quality, imagery
from skyframe.operators.catalogue import SCAN
from skyframe.operators.relational import (
    look_up,
    adaptive_lookup_join,
    null_safe_anti_join,
)
from skyframe.operators.scan_grids import GRID_KEY
from skyframe.plans import JobOutput
from skyframe.plans.scan_archives import NORMALISED_LAYOUT
from skyframe.plans.summaries import IncrementalSummary
from skyframe.presets import CHANNELS, Channel
from skyframe.sources.archive import Archive, Layout
from skyframe.streaming import LiveTable, start_archive_stream
from skyframe.workspace import scratch

SCANS_LAYOUT = Layout(
    "collection_id bigint, scan_time timestamp_ntz, product_id bigint, partition_month date",
    ("partition_month",),
    ("scan_time",),
)
_HOUR_KEY_SCHEMA = "variable string, hour_start timestamp_ntz"
HOURLY_QUALITY_LAYOUT = Layout(
    f"{_HOUR_KEY_SCHEMA}, month date, n_lines bigint, n_pixels bigint, n_missing bigint, alert boolean",
    ("month",),
    ("hour_start",),
)
_LINE_COUNTS_LAYOUT = Layout(
    f"{_HOUR_KEY_SCHEMA}, day date, product_id bigint, y_idx int, n_pixels int, n_missing int",
    ("day",),
    ("hour_start",),
)


def ingest_lines(
    lines: DataFrame,
    products: DataFrame | Callable[[], DataFrame],
    root: str,
    channels: Sequence[Channel] = CHANNELS,
    every: str | None = None,
) -> LiveTable:
    """Normalise incoming lines from each scan's selected product and append those not already stored.

    Product selection covers only the scans in the current batch, so its cost does not grow with the catalogue.
    Pass ``products`` as a callable to reload the catalogue for every batch. Lines that arrive before their product
    is catalogued are quarantined as ``uncatalogued`` and can be loaded later with ``backfill_lines``. Once a scan
    has stored lines, its product stays fixed even if a preferred product is catalogued later.
    """
    archive = Archive(lines.sparkSession, root, NORMALISED_LAYOUT)
    get_products = products if callable(products) else lambda: products

    def filter_uncatalogued(batch_df: DataFrame) -> DataFrame:
        return null_safe_anti_join(
            batch_df,
            catalogue.filter_by_product_ids(get_products(), batch_df),
            ["product_id"],
        )

    def write_batch(batch_df: DataFrame) -> None:
        _append_lines(batch_df, get_products(), archive, channels)

    quarantine_filters = {"uncatalogued": filter_uncatalogued}
    return start_archive_stream(
        archive,
        imagery.select_channels(lines, channels),
        write_batch,
        every,
        set_aside=quarantine_filters,
    )


def backfill_lines(
    products: DataFrame, root: str, channels: Sequence[Channel] = CHANNELS
) -> Archive:
    """Backfill quarantined lines whose product is now catalogued. Run only while ``ingest_lines`` is stopped."""
    output = JobOutput.at(products.sparkSession, root, NORMALISED_LAYOUT)
    if (quarantined_lines := output.reports.get("uncatalogued")) is not None:
        _append_lines(quarantined_lines, products, output.archive, channels)
    return output.archive


def _append_lines(
    lines: DataFrame, products: DataFrame, archive: Archive, channels: Sequence[Channel]
) -> None:
    with scratch(archive.spark) as materialize_temp:
        affected_scans = materialize_temp(
            catalogue.with_scan_time(catalogue.filter_by_product_ids(products, lines))
            .select(*SCAN)
            .distinct()
        )
        selected_products = catalogue.choose_products(
            catalogue.filter_by_scans(products, affected_scans)
        ).drop("data_file")
        selected_products = materialize_temp(
            selected_products.withColumn(
                "channel_group",
                explode(lit(sorted({c.channel_group for c in channels}))),
            )
        )
        if (stored_lines := archive.read_near(selected_products, SCAN)) is not None:
            selected_products = materialize_temp(
                _prefer_stored_products(selected_products, stored_lines)
            )
        lines = adaptive_lookup_join(
            imagery.with_channel_bounds(lines, channels), selected_products, GRID_KEY
        )
        normalised_lines = materialize_temp(
            imagery.normalise_lines(imagery.deduplicate_lines(lines))
        )
        archive.append_new(normalised_lines, [*SCAN, "variable", "y_idx"])


def _prefer_stored_products(
    selected_products: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Use the product already stored for a scan and channel group, if any, so that no image mixes two products."""
    join_keys = [*SCAN, "channel_group"]
    joined_df = look_up(
        selected_products,
        stored_lines.groupBy(*join_keys).agg(F.min("product_id").alias("stored_id")),
        join_keys,
        "left",
    )
    return joined_df.withColumn("product_id", coalesce("stored_id", "product_id")).drop(
        "stored_id"
    )


def emit_scans(
    products: DataFrame, root: str, lateness: str = "6 hours", every: str | None = None
) -> LiveTable:
    """Deduplicate a stream containing repeated and reissued products, appending one row per scan.

    ``lateness`` is the watermark delay. Scans older than the watermark are dropped; use ``backfill_scans`` to add them.
    """
    archive = Archive(products.sparkSession, root, SCANS_LAYOUT)
    deduplicated_scans = (
        catalogue.with_scan_time(products)
        .select(
            *archive.schema.names,
            timestamp_micros(times.to_micros("scan_time")).alias("instant"),
        )
        .withWatermark("instant", lateness)
        .dropDuplicates(["collection_id", "instant"])
        .drop("instant")
    )
    return start_archive_stream(
        archive,
        deduplicated_scans,
        lambda batch_df: archive.append_new(batch_df, SCAN),
        every,
    )


def backfill_scans(products: DataFrame, root: str) -> Archive:
    """Backfill catalogued scans that arrived too late for ``emit_scans``. Run only while that query is stopped."""
    archive = Archive(products.sparkSession, root, SCANS_LAYOUT)
    archive.append_new(catalogue.first_product_per_scan(products), SCAN)
    return archive


def watch_quality(lines: DataFrame, root: str, every: str | None = None) -> LiveTable:
    """Track the fraction of missing pixels per channel and hour, deduplicating lines with no lateness limit."""
    spark = lines.sparkSession

    def summarise(line_counts: DataFrame) -> DataFrame:
        return image_quality.aggregate_hourly_quality(line_counts).withColumn(
            "month", times.month_of("hour_start")
        )

    hourly_summary = IncrementalSummary(
        facts=Archive(spark, storage.join(root, "_lines"), _LINE_COUNTS_LAYOUT),
        table=Archive(spark, root, HOURLY_QUALITY_LAYOUT),
        group=("variable", "hour_start"),
        summarise=summarise,
    )
    line_counts = image_quality.count_line_pixels(lines).withColumn(
        "day", col("hour_start").cast("date")
    )
    return start_archive_stream(
        hourly_summary.table, line_counts, hourly_summary.add, every
    )
