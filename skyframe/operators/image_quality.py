"""Missing-pixel metrics and value statistics for satellite imagery.

Where possible, lines are reduced to summary statistics before deduplication to avoid shuffling pixel arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    get,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    lit,
    map_from_arrays,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from skyframe.functions import pixels, times
from skyframe.functions.numbers import exceeds_percent, is_finite, is_missing
from skyframe.operators import imagery
from skyframe.operators.imagery import IMAGE_KEY, LINE_KEY
from skyframe.operators.relational import computed_once, create_local_table
from skyframe.presets import MAX_MISSING_PERCENT, QUALITY_REGION, BoundingBox, Channel

# A quantile sketch of this size takes about 200 KB and has a rank error of about 0.02%.
_SKETCH_SIZE = 16_384


def _collect_column_spans() -> Column:
    """Aggregate the distinct ``first_column..last_column`` spans. Lines on the same grid share a span."""
    return collect_set(
        when(col("first_column").isNotNull(), struct("first_column", "last_column"))
    )


def _expand_column_spans(spans: Column) -> Column:
    ranges = transform(
        spans, lambda span: sequence(span["first_column"], span["last_column"])
    )
    return array_distinct(flatten(ranges))


def score_images(
    lines: DataFrame,
    region: BoundingBox = QUALITY_REGION,
    max_missing_percent: float = MAX_MISSING_PERCENT,
) -> DataFrame:
    """Count each image's missing pixels in a region, setting ``fails`` if they exceed ``max_missing_percent``.

    ``nulls_per_column`` divides by the region's width instead of its pixel count, to match legacy quality reports.
    """
    counts = imagery.crop_to_region(lines, region).select(
        *LINE_KEY,
        "first_column",
        "last_column",
        pixels.count_missing("pixels").alias("n_missing"),
    )
    return (
        imagery.deduplicate_lines(counts)
        .groupBy(*IMAGE_KEY)
        .agg(
            F.sum(col("last_column") - col("first_column") + 1).alias("n_pixels"),
            F.sum("n_missing").alias("n_missing"),
            _collect_column_spans().alias("spans"),
        )
        .select(
            *IMAGE_KEY,
            "n_pixels",
            "n_missing",
            (col("n_missing") / col("n_pixels")).alias("null_fraction"),
            (col("n_missing") / size(_expand_column_spans(col("spans")))).alias(
                "nulls_per_column"
            ),
            exceeds_percent("n_missing", "n_pixels", max_missing_percent).alias(
                "fails"
            ),
        )
    )


def failure_aggregates() -> list[Column]:
    """Return aggregate expressions for the total count, failure count and failure rate of scored images."""
    n_images = count("*")
    n_failing = count_if("fails")
    return [
        n_images.alias("n_images"),
        n_failing.alias("n_failing"),
        try_divide(n_failing, n_images).alias("failing_share"),
    ]


def validate_archive(
    lines: DataFrame,
    channels: Sequence[Channel],
    region: BoundingBox = QUALITY_REGION,
    max_missing_percent: float = MAX_MISSING_PERCENT,
) -> DataFrame:
    """Count the archived images in each monthly store that exceed ``max_missing_percent`` in the region.

    Each channel is checked against the union of its scan's pixel positions in the region, so an absent
    channel or line counts as missing. A first pass finds the index bounds of all those positions, and
    only pixels within the bounds are shuffled.
    """
    store_key = ["collection_id", "channel_group", "partition_month"]
    variables = [channel.variable for channel in channels]
    bound_exprs = (
        F.min("y_idx"),
        F.max("y_idx"),
        F.min("first_column"),
        F.max("last_column"),
    )
    top, bottom, left, right = (
        bound or 0
        for bound in imagery.crop_to_region(lines, region).agg(*bound_exprs).first()
    )
    cropped = imagery.with_column_bounds(
        lines.filter(col("y_idx").between(top, bottom)), region
    )
    cropped = cropped.withColumn(
        "pixels", F.slice("pixels", left + 1, right - left + 1)
    )

    def count_channel_missing(index: int) -> Column:
        return size(
            F.filter(
                "columns",
                lambda x_idx: is_missing(get(f"pixels_{index}", x_idx - left)),
            )
        )

    pivoted = imagery.pivot_channels(
        cropped,
        variables,
        [*store_key, "scan_time", "y_idx"],
        _collect_column_spans().alias("spans"),
    )
    scans = (
        computed_once(
            pivoted.filter("size(spans) > 0"),
            columns=_expand_column_spans(col("spans")),
        )
        .groupBy(*store_key, "scan_time")
        .agg(
            F.sum(size("columns")).alias("n_pixels"),
            size(_expand_column_spans(flatten(collect_set("spans")))).alias(
                "n_columns"
            ),
            array(
                *(
                    F.sum(count_channel_missing(index))
                    for index in range(len(variables))
                )
            ).alias("missing"),
        )
    )
    missing_by_channel = map_from_arrays(imagery.channel_names(channels), "missing")
    return (
        scans.select("*", explode(missing_by_channel).alias("variable", "n_missing"))
        .filter(
            col("channel_group")
            == imagery.channel_setting(channels, "channel_group", "string")
        )
        .withColumn(
            "fails", exceeds_percent("n_missing", "n_pixels", max_missing_percent)
        )
        .groupBy(*store_key)
        .agg(
            *failure_aggregates(),
            count_if(
                exceeds_percent("n_missing", "n_columns", max_missing_percent)
            ).alias("n_failing_per_column"),
        )
    )


def _fill_missing_channels(
    statistics: DataFrame, channels: Sequence[Channel], count_columns: Sequence[str]
) -> DataFrame:
    all_channels = create_local_table(
        statistics.sparkSession,
        ({"variable": c.variable} for c in channels),
        "variable string",
    )
    return all_channels.join(statistics, "variable", "left").fillna(
        0, subset=list(count_columns)
    )


def channel_bounds(lines: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Return each channel's observed min and max, and counts of finite pixels outside its configured bounds."""
    finite = F.filter("pixels", lambda pixel: is_finite(pixel))
    line_min = array_min("finite")
    line_max = array_max("finite")
    n_below = when(
        line_min < col("minimum"),
        size(F.filter("finite", lambda pixel: pixel < col("minimum"))),
    )
    n_above = when(
        line_max > col("maximum"),
        size(F.filter("finite", lambda pixel: pixel > col("maximum"))),
    )
    line_statistics = (
        imagery.with_channel_bounds(lines, channels)
        .withColumn("finite", finite)
        .select(*LINE_KEY, size("finite"), line_min, line_max, n_below, n_above)
        .toDF(*LINE_KEY, "size", "low", "high", "below", "above")
    )
    statistics = (
        imagery.deduplicate_lines(line_statistics)
        .groupBy("variable")
        .agg(
            F.sum("size").alias("n_values"),
            F.min("low").alias("observed_min"),
            F.max("high").alias("observed_max"),
            F.sum("below").alias("n_below"),
            F.sum("above").alias("n_above"),
        )
    )
    return _fill_missing_channels(
        statistics, channels, ["n_values", "n_below", "n_above"]
    )


def channel_quantiles(
    lines: DataFrame, channels: Sequence[Channel], tail: float = 0.005
) -> DataFrame:
    """Estimate each channel's median and its ``tail`` and ``1 - tail`` quantiles using mergeable KLL sketches."""
    sketch = kll_sketch_agg_float("value", _SKETCH_SIZE)
    ranks = {"low": tail, "median": 0.5, "high": 1 - tail}
    estimates = {
        name: kll_sketch_get_quantile_float(sketch, lit(rank))
        for name, rank in ranks.items()
    }
    statistics = (
        imagery.deduplicate_lines(imagery.select_channels(lines, channels))
        .select("variable", explode("pixels").alias("value"))
        .filter(is_finite("value"))
        .groupBy("variable")
        .agg(
            count("*").alias("n_values"),
            *(value.cast("double").alias(name) for name, value in estimates.items()),
        )
    )
    return _fill_missing_channels(statistics, channels, ["n_values"])


def count_line_pixels(lines: DataFrame) -> DataFrame:
    """Count total and missing pixels in each timestamped, non-empty line, and add its acquisition hour."""
    return lines.filter("acq_time IS NOT NULL AND size(pixels) > 0").select(
        *LINE_KEY,
        times.truncate_to_hour("acq_time").alias("hour_start"),
        size("pixels").alias("n_pixels"),
        pixels.count_missing("pixels").alias("n_missing"),
    )


def aggregate_hourly_quality(
    counts: DataFrame, max_missing_percent: float = MAX_MISSING_PERCENT
) -> DataFrame:
    """Sum deduplicated ``count_line_pixels`` rows by channel and hour, setting ``alert`` above ``max_missing_percent``."""
    return (
        imagery.deduplicate_lines(counts)
        .groupBy("variable", "hour_start")
        .agg(
            count("*").alias("n_lines"),
            F.sum("n_pixels").alias("n_pixels"),
            F.sum("n_missing").alias("n_missing"),
        )
        .withColumn(
            "alert", exceeds_percent("n_missing", "n_pixels", max_missing_percent)
        )
    )
