"""Column expressions for scan lines: rows with ``x_first``, ``x_step`` and a ``pixels`` array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, rint, size, transform, when

from skyframe.functions.numbers import as_column, is_missing, nan_to_null

_HALF_SMALLEST_NORMAL = 2.0**-14
_HALF_SUBNORMAL_STEP = 2.0**-24
# Veltkamp splitting constant that keeps 11 of a double's 53 significand bits.
_HALF_SPLITTER = 2.0**42 + 1


def pixel_x(x_idx: Column | str) -> Column:
    """Return the geostationary x coordinate of a pixel index in the current scan line."""
    return col("x_first") + as_column(x_idx) * col("x_step")


def nan_pixels_to_null(pixels: Column | str) -> Column:
    """Replace NaN pixels with null."""
    return transform(pixels, lambda pixel: nan_to_null(pixel))


def count_missing(pixels: Column | str) -> Column:
    """Count the pixels that are null or NaN."""
    return size(F.filter(pixels, lambda pixel: is_missing(pixel)))


def rescale(value: Column, minimum: Column, maximum: Column) -> Column:
    """Min-max scale a value, clip it to [0, 1] and round to single precision. Return null for null or NaN."""
    scaled = (value.cast("double") - minimum) / (maximum - minimum)
    return when(
        ~is_missing(value), least(greatest(scaled, lit(0.0)), lit(1.0)).cast("float")
    )


def to_half(value: Column) -> Column:
    """Round a value in [0, 1] to IEEE half precision, ties to even. Return a float, as Spark has no float16 type."""
    double_value = value.cast("double")
    scaled = double_value * _HALF_SPLITTER
    return (
        when(
            double_value < _HALF_SMALLEST_NORMAL,
            rint(double_value / _HALF_SUBNORMAL_STEP) * _HALF_SUBNORMAL_STEP,
        )
        .otherwise(scaled - (scaled - double_value))
        .cast("float")
    )
