"""Naming conventions for archive files, partitions and variables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    hour,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    right,
    sha2,
    substring,
    substring_index,
    when,
)

from skyframe.functions.numbers import as_column
from skyframe.functions.times import (
    DAY,
    format_day,
    format_digits,
    parse_digits,
    to_micros,
)
from skyframe.presets import RAPID_SCAN_SATELLITE

# Meter datasets keep their shorter legacy file names, which use the period instead of the full dataset name.
_METER_DATASET = r"\Apassiv_(\d+min)_\w+\z"


def file_name(path: Column | str) -> Column:
    """Return the part of a path or URL after the last slash."""
    return substring_index(path, "/", -1)


def strip_bz2_suffix(name: Column | str) -> Column:
    """Remove a trailing ``.bz2`` from a file name."""
    return regexp_replace(name, r"\.bz2\z", "")


def url_host(url: Column | str) -> Column:
    """Extract the text between a URL's first ``://`` and the next slash, or an empty string if it has no ``://``."""
    return regexp_extract(url, "://([^/]*)", 1)


def scan_file_time(path: Column | str) -> Column:
    """Parse the 14-digit timestamp before the first dot in a scan file name, returning null if absent or invalid."""
    return parse_digits(right(substring_index(file_name(path), ".", 1), lit(14)), 14)


def window_kind(start: Column | str, end: Column | str) -> Column:
    """Classify a window by duration as ``month``, ``year`` or ``other``, or ``none`` if either bound is null."""
    duration = to_micros(end) - to_micros(start)
    return (
        when(duration.isNull(), "none")
        .when((duration > 27 * DAY) & (duration < 33 * DAY), "month")
        .when((duration > 364 * DAY) & (duration <= 366 * DAY), "year")
        .otherwise("other")
    )


def window_path(
    dataset: Column | str, start: Column | str, end: Column | str
) -> Column:
    """Build the relative path for one time window of a dataset in a published archive."""
    dataset = as_column(dataset)
    kind = window_kind(start, end)
    bounds = [
        overlay(format_digits(bound, 14), lit("T"), 9, 0) for bound in (start, end)
    ]
    stem = (
        when(kind == "month", format_day(start, "yyyy/MM/yyyyMM"))
        .when(kind == "year", format_day(start, "yyyy/yyyy"))
        .otherwise(concat(format_day(start, "yyyy/MM/dd/"), concat_ws("_", *bounds)))
    )
    period = regexp_extract(dataset, _METER_DATASET, 1)
    return (
        when(kind == "none", concat(dataset, lit(".pq")))
        .when(period != "", concat(stem, lit("_"), period, lit(".parquet")))
        .otherwise(concat(stem, lit("_"), dataset, lit(".pq")))
    )


def meter_month_name(month: Column | str, period_mins: Column | str) -> Column:
    """The published name of a month of meter readings, such as ``2024/03/202403_30min.parquet``."""
    return format_string(
        "%s_%dmin.parquet", format_day(month, "yyyy/MM/yyyyMM"), period_mins
    )


def meter_year_name(month: Column | str, period_mins: Column | str) -> Column:
    """The published name of the year of meter readings that holds a month, such as ``2024/2024_30min.parquet``."""
    return format_string(
        "%s_%dmin.parquet", format_day(month, "yyyy/yyyy"), period_mins
    )


def dated_run_path(init_time: Column | str) -> Column:
    """Build a run's path within the model's public store, e.g. ``data/2024/3/5/20240305_06``."""
    return format_string(
        "data/%s_%02d", format_day(init_time, "y/M/d/yyyyMMdd"), hour(init_time)
    )


def source_folder(job: Column | str, base_url: Column | str) -> Column:
    """Build a unique directory name for one model's runs from one provider, e.g. ``icon_eu-3f2a...``."""
    return concat_ws("-", job, substring(sha2(base_url, 256), 1, 16))


def published_run_name(model: Column | str, init_time: Column | str) -> Column:
    """Build the published name of a model run, e.g. ``gfs/data/2024/3/5/20240305_06``."""
    return format_string("%s/%s", model, dated_run_path(init_time))


def run_store_name(model: Column | str, init_time: Column | str) -> Column:
    """Build a model run's Zarr store name, e.g. ``gfs/202403050600.zarr``. Seconds are included only if nonzero."""
    digits = regexp_replace(format_digits(init_time, 21), r"(?<=\A\d{12})00\z", "")
    return format_string("%s/%s.zarr", model, digits)


def image_store_name(
    satellite: Column | str, channel_group: Column | str, month: Column | str
) -> Column:
    """The Zarr store of a month of imagery, such as ``2024-03_hrv_iodc.zarr``. Rapid scans name no satellite."""
    suffix = nullif(as_column(satellite), lit(RAPID_SCAN_SATELLITE))
    return concat(
        concat_ws("_", format_day(month, "yyyy-MM"), channel_group, suffix),
        lit(".zarr"),
    )


def gfs_variable(
    name: Column | str, level_type: Column | str, step_type: Column | str
) -> Column:
    """Build a GFS field's cube variable name, disambiguated across level types. Return null for excluded fields."""
    name = as_column(name)
    level_type = as_column(level_type)
    step_type = as_column(step_type)
    variable_name = (
        when(level_type == "surface", concat(name, lit("_surface_"), step_type))
        .when(level_type == "heightAboveGround", concat(name, lit("_"), step_type))
        .when(level_type == "isobaricInhPa", name)
    )
    return nullif(variable_name, lit("unknown_surface_instant"))
