"""DataFrame transformations for satellite imagery.

The unit of work is the image line: a row with ``product_id``, ``variable``, ``y_idx``, the coordinates
``y``, ``x_first`` and ``x_step``, and an array of ``pixels``. Lines are shuffled whole and exploded into
pixels only as the last step, so each pixel costs four bytes of network I/O rather than a full row with keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode_outer,
    rint,
    size,
    transform,
    try_divide,
    try_element_at,
    when,
)

from skyframe.functions import pixels
from skyframe.functions.numbers import nan_to_null, inclusive_range
from skyframe.operators.relational import computed_once, look_up
from skyframe.presets import STORE_WIDTH, BoundingBox, Channel

IMAGE_KEY = ("product_id", "variable")
LINE_KEY = (*IMAGE_KEY, "y_idx")


def read_channels(channels: DataFrame, group: str | None = None) -> list[Channel]:
    """Collect channels in stacking order, optionally filtered to one group.

    Channels are fixed for an instrument, so they can be used as literals.
    """
    rows = sorted(channels.collect(), key=lambda row: (row.ordinal, row.variable))
    all_channels = [
        Channel(row.variable, row.channel_group, row.minimum, row.maximum)
        for row in rows
    ]
    return [
        channel for channel in all_channels if group in (None, channel.channel_group)
    ]


def channel_names(channels: Sequence[Channel]) -> Column:
    """Return the channel names as an array literal."""
    return lit([channel.variable for channel in channels]).cast("array<string>")


def channel_setting(channels: Sequence[Channel], field: str, data_type: str) -> Column:
    """Look up a channel's ``field`` by the row's ``variable``; null if it is not in ``channels``."""
    values = lit([getattr(channel, field) for channel in channels]).cast(
        f"array<{data_type}>"
    )
    return try_element_at(
        map_from_arrays(channel_names(channels), values), col("variable")
    )


def select_channels(lines: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Filter lines to the given channels."""
    return lines.filter(
        col("variable").isin([channel.variable for channel in channels])
    )


def with_channel_bounds(lines: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Filter lines to the given channels and add their ``channel_group``, ``minimum`` and ``maximum``."""
    return computed_once(
        select_channels(lines, channels),
        channel_group=channel_setting(channels, "channel_group", "string"),
        minimum=channel_setting(channels, "minimum", "double"),
        maximum=channel_setting(channels, "maximum", "double"),
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on ``LINE_KEY``."""
    return lines.dropDuplicates(list(LINE_KEY))


def join_products(lines: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Join the given product columns to lines, dropping lines with no matching product."""
    return look_up(
        lines, products.select("product_id", *columns).distinct(), ["product_id"]
    )


def normalise_lines(bounded: DataFrame, half_precision: bool = True) -> DataFrame:
    """Rescale pixels from ``with_channel_bounds`` to 0..1, by default in the half precision used by archives."""
    scaled = transform(
        "pixels", lambda pixel: pixels.rescale(pixel, col("minimum"), col("maximum"))
    )
    normalised = transform(scaled, pixels.to_half) if half_precision else scaled
    return bounded.withColumn("pixels", normalised).drop("minimum", "maximum")


def to_pixels(lines: DataFrame) -> DataFrame:
    """Explode lines into pixel rows with ``x_idx`` and ``value``. Indices of cropped lines start at ``first_column``."""
    passthrough_columns = [
        name
        for name in lines.columns
        if name not in ("pixels", "first_column", "last_column")
    ]
    offset = col("first_column") if "first_column" in lines.columns else lit(0)
    exploded = _posexplode(lines.withColumn("_first", offset), "pixels")
    return exploded.select(
        *passthrough_columns,
        (col("_first") + col("pos")).alias("x_idx"),
        nan_to_null("col").alias("value"),
    )


def _posexplode(df: DataFrame, array_column: str) -> DataFrame:
    """Apply ``posexplode`` without Catalyst's inferred size filter, which would evaluate the array two more times."""
    return df.select("*", posexplode_outer(array_column)).filter("pos IS NOT NULL")


def with_column_bounds(lines: DataFrame, region: BoundingBox) -> DataFrame:
    """Add the ``first_column`` and ``last_column`` of each line inside a region; null if no pixel is inside.

    Each bound is estimated by division to within one index, then the adjacent indices are checked
    exactly. This reads no pixel values and works for both ascending and descending axes.
    """
    last_idx = size("pixels") - 1
    edge_positions = [
        try_divide(edge - col("x_first"), col("x_step"))
        for edge in (region.min_x, region.max_x)
    ]

    def clamp_index(position: Column) -> Column:
        return least(greatest(position, lit(0)), last_idx).cast("int")

    def find_first_in_region(estimate_column: str, *offsets: int) -> Column:
        candidates = [clamp_index(col(estimate_column) + offset) for offset in offsets]
        first_match = coalesce(
            *(
                when(pixels.pixel_x(idx).between(region.min_x, region.max_x), idx)
                for idx in candidates
            )
        )
        return when(
            (last_idx >= 0) & col("y").between(region.min_y, region.max_y), first_match
        )

    with_estimates = lines.withColumns(
        {
            "_low": clamp_index(rint(coalesce(least(*edge_positions), lit(0)))),
            "_high": clamp_index(rint(coalesce(greatest(*edge_positions), last_idx))),
        }
    )
    bounds = {
        "first_column": find_first_in_region("_low", -1, 0, 1),
        "last_column": find_first_in_region("_high", 1, 0, -1),
    }
    return computed_once(with_estimates, **bounds).drop("_low", "_high")


def crop_to_columns(lines: DataFrame) -> DataFrame:
    """Slice each line's pixels to the inclusive range ``first_column..last_column``."""
    first = col("first_column")
    return lines.withColumn(
        "pixels", F.slice("pixels", first + 1, col("last_column") - first + 1)
    )


def crop_to_region(lines: DataFrame, region: BoundingBox) -> DataFrame:
    """Crop lines to a region given in geostationary metres."""
    with_bounds = with_column_bounds(
        lines.filter(col("y").between(region.min_y, region.max_y)), region
    )
    return crop_to_columns(with_bounds.filter("first_column IS NOT NULL"))


def to_pixels_with_coordinates(lines: DataFrame) -> DataFrame:
    """Apply ``to_pixels`` and replace line coordinates with per-pixel ``y_geostationary`` and ``x_geostationary``."""
    coordinates = {
        "y_geostationary": col("y"),
        "x_geostationary": pixels.pixel_x("x_idx"),
    }
    return (
        to_pixels(lines)
        .withColumns(coordinates)
        .drop("y", "x_first", "x_step", "acq_time")
    )


def trim_to_width(lines: DataFrame, width: int = STORE_WIDTH) -> DataFrame:
    """Truncate lines to ``width`` pixels, adding ``n_dropped`` and ``x_last``, the x of the last retained pixel."""
    trimmed_width = least(size("pixels"), lit(width))
    return lines.withColumns(
        {
            "pixels": pixels.nan_pixels_to_null(F.slice("pixels", 1, width)),
            "n_dropped": size("pixels") - trimmed_width,
            "x_last": when(trimmed_width > 0, pixels.pixel_x(trimmed_width - 1)),
        }
    )


def axis_coordinates(lines: DataFrame, grid_key: Sequence[str]) -> DataFrame:
    """Return the ``coordinate`` for each grid, ``axis`` and ``idx``, and whether it is consistent across lines."""
    y_axis = lines.select(
        *grid_key,
        lit("y").alias("axis"),
        col("y_idx").alias("idx"),
        col("y").alias("at"),
    )
    x_axis = (
        lines.groupBy(*grid_key, "x_first", "x_step")
        .agg(F.max(size("pixels")).alias("width"))
        .withColumn("idx", explode(inclusive_range(0, col("width") - 1)))
        .select(
            *grid_key, lit("x").alias("axis"), "idx", pixels.pixel_x("idx").alias("at")
        )
    )
    return (
        y_axis.unionByName(x_axis)
        .groupBy(*grid_key, "axis", "idx")
        .agg(
            F.min("at").alias("coordinate"),
            (F.min("at") == F.max("at")).alias("consistent"),
        )
    )


def pivot_channels(
    lines: DataFrame, variables: Sequence[str], key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per key, with each variable's pixels in ``pixels_0``, ``pixels_1``, etc., ignoring duplicates."""
    columns = (
        F.first(
            when(col("variable") == variable, col("pixels")), ignorenulls=True
        ).alias(f"pixels_{index}")
        for index, variable in enumerate(variables)
    )
    return (
        lines.filter(col("variable").isin(list(variables)))
        .groupBy(*key)
        .agg(*columns, *extra_aggs)
    )


def stack_channels(
    lines: DataFrame,
    variables: Sequence[str],
    scan_key: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Return one row per pixel position present in any of ``variables``, with ``channel_values`` in that order."""
    values = (
        nan_to_null(get(f"pixels_{index}", "x_idx")) for index in range(len(variables))
    )
    return (
        pivot_channels(
            lines, variables, [*scan_key, "y_idx"], F.max(size("pixels")).alias("width")
        )
        .withColumn("x_idx", explode(inclusive_range(0, col("width") - 1)))
        .select(
            *scan_key,
            "y_idx",
            "x_idx",
            array(*values).cast("array<float>").alias("channel_values"),
        )
    )


def unstack_channels(stacked: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpivot ``stack_channels`` output to one row per position and ``variable``, preserving nulls."""
    passthrough_columns = [name for name in stacked.columns if name != "channel_values"]
    names = lit(list(variables)).cast("array<string>")
    exploded = _posexplode(stacked, "channel_values")
    return exploded.select(
        *passthrough_columns,
        get(names, "pos").alias("variable"),
        col("col").alias("value"),
    )


def reindex_channels(
    lines: DataFrame,
    variables: Sequence[str],
    scan_key: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Return pixel rows for exactly ``variables``, dropping other channels and null-filling those absent from a scan."""
    return unstack_channels(stack_channels(lines, variables, scan_key), variables)
