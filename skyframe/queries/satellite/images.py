"""Queries that reshape decoded images, score their quality and impute missing pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe.operators import bands, holes, image_quality, imagery, models
from skyframe.presets import QUALITY_REGION, STORE_WIDTH, BoundingBox
from skyframe.sources.reports import Reports
from skyframe.sources.tables import Tables
from skyframe.streaming import scans as scan_streams
from skyframe.workspace import make_unique_location


def image_null_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's fraction of missing pixels within the quality region."""
    return image_quality.score_images(Tables(spark, data_dir)["sat_lines"])


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decoded images per channel with more than 5% of the quality region missing."""
    return (
        image_null_fraction(spark, data_dir)
        .groupBy("variable")
        .agg(*image_quality.failure_aggregates())
    )


def roi_slice(
    spark: SparkSession, data_dir: str, region: BoundingBox = QUALITY_REGION
) -> DataFrame:
    """Return the pixels of all images within a bounding box in geostationary coordinates."""
    lines = imagery.deduplicate_lines(
        imagery.crop_to_region(Tables(spark, data_dir)["sat_lines"], region)
    )
    pixels = imagery.to_pixels_with_coordinates(lines)
    return pixels.select(
        *imagery.LINE_KEY, "x_idx", "y_geostationary", "x_geostationary", "value"
    )


def channel_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the lines of known channels to [0, 1] in single precision (archives use half precision)."""
    tables = Tables(spark, data_dir)
    channels = imagery.read_channels(tables["sat_channels"])
    lines = imagery.with_channel_bounds(
        imagery.deduplicate_lines(tables["sat_lines"]), channels
    )
    return imagery.normalise_lines(lines, half_precision=False).select(
        *imagery.LINE_KEY, "pixels"
    )


def channel_reindex(
    spark: SparkSession, data_dir: str, channel_group: str = "nonhrv"
) -> DataFrame:
    """Return one row per pixel and channel in the group, filling a scan's absent channels with missing values."""
    tables = Tables(spark, data_dir)
    channels = imagery.read_channels(tables["sat_channels"], channel_group)
    return imagery.reindex_channels(
        tables["sat_lines"], [channel.variable for channel in channels]
    )


def image_apply(
    spark: SparkSession,
    data_dir: str,
    calculation: bands.Calculation | None = None,
    output_names: tuple[str, ...] = (),
) -> DataFrame:
    """Apply a NumPy calculation to each image and label its results with ``output_names``.

    Defaults to roughness, which detects striping.
    """
    lines = Tables(spark, data_dir)["sat_lines"]
    return (
        bands.apply_to_images(lines, calculation, output_names)
        if calculation
        else bands.roughness(lines)
    )


def axis_trim(
    spark: SparkSession, data_dir: str, width: int = STORE_WIDTH
) -> DataFrame:
    """Truncate all lines to a maximum width so that scans of different widths fit in one store."""
    lines = imagery.deduplicate_lines(Tables(spark, data_dir)["sat_lines"])
    return imagery.trim_to_width(lines, width).select(
        *imagery.LINE_KEY, "pixels", "n_dropped", "x_last"
    )


def scan_axis_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return x and y coordinates per scan, since the grid can shift between scans."""
    tables = Tables(spark, data_dir)
    lines = imagery.with_channel_bounds(
        tables["sat_lines"], imagery.read_channels(tables["sat_channels"])
    )
    return imagery.axis_coordinates(lines, ["product_id", "channel_group"])


def cube_tile(
    spark: SparkSession, data_dir: str, tile_rows: int = 8, tile_cols: int = 8
) -> DataFrame:
    """Split each image into dense tiles for storage and partial reads."""
    return bands.to_tiles(Tables(spark, data_dir)["sat_lines"], tile_rows, tile_cols)


def channel_stack(
    spark: SparkSession, data_dir: str, channel_group: str = "nonhrv"
) -> DataFrame:
    """Stack each scan's channels into one array per pixel, in the configured order."""
    tables = Tables(spark, data_dir)
    channels = imagery.read_channels(tables["sat_channels"], channel_group)
    return imagery.stack_channels(
        tables["sat_lines"], [channel.variable for channel in channels]
    )


def channel_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's observed min and max and the number of pixels clipped by the fixed normalisation bounds."""
    tables = Tables(spark, data_dir)
    return image_quality.channel_bounds(
        tables["sat_lines"], imagery.read_channels(tables["sat_channels"])
    )


def channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate robust normalisation bounds and the median of each channel over all imagery."""
    tables = Tables(spark, data_dir)
    return image_quality.channel_quantiles(
        tables["sat_lines"], imagery.read_channels(tables["sat_channels"])
    )


def missing_pixel_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of missing pixels per image, to distinguish noise from missing lines and patches."""
    return holes.find_regions(Tables(spark, data_dir)["sat_lines"])


def missing_pixel_fill(
    spark: SparkSession, data_dir: str, passes: int = 5
) -> DataFrame:
    """Impute missing pixels from their neighbours. The interior of a large hole remains missing."""
    return holes.fill_holes(Tables(spark, data_dir)["sat_lines"], passes)


def channel_infill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one infrared channel from three others and write the error on held-out scans to the ``errors`` report."""
    predictions = models.predict_channel(Tables(spark, data_dir)["sat_lines"])
    Reports(spark, make_unique_location(spark, "infill-model")).write(
        "errors", models.prediction_errors(predictions)
    )
    return predictions


def stream_image_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate missing pixels by channel and hour from the stream of decoded lines."""
    lines = Tables(spark, data_dir).stream("sat_lines")
    return (
        scan_streams.watch_quality(lines, make_unique_location(spark, "live-quality"))
        .finished()
        .drop("month")
    )
