"""Build download manifests for forecast and air-quality requests and compare them with storage listings.

A manifest has one row per request and file, with the source ``url`` and the ``target`` path.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    format_string,
    inline,
    lit,
    lower,
    lpad,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from skyframe import presets
from skyframe.functions import names
from skyframe.functions.numbers import inclusive_range
from skyframe.functions.times import format_day, format_digits, parse_digits
from skyframe.operators.relational import computed_once, spread, union_all

SINGLE_LEVEL = "single-level"
PRESSURE_LEVEL = "pressure-level"
TIME_INVARIANT = "time-invariant"

_LEVEL_VARIABLE_PATTERN = r"\A([^@]+)@(\d+)\z"
_GFS_FILE_PATTERN = r"\Agfs\.0p25\.(\d{10})\.f(\d{3})\.grib2\z"
# Groups: prefix, kind, run, step, level, variable. Lookbehinds restrict step and level to the kinds that have them.
_ICON_FILE_PATTERN = (
    rf"(?s)\A({'|'.join(re.escape(model.prefix) for model in presets.ICON_MODELS.values())})"
    rf"_({SINGLE_LEVEL}|{PRESSURE_LEVEL}|{TIME_INVARIANT})_(\d{{10}})"
    r"(?:(?<=invariant_\d{10})|(?<=level_\d{10})_(\d{3}))"
    r"(?:(?<!pressure-level_\d{10}_\d{3})|(?<=pressure-level_\d{10}_\d{3})_(\d{1,4}))"
    r"_(.+)\.grib2\z"
)


def _filter_valid_requests(requests: DataFrame, *jobs: str) -> DataFrame:
    return requests.filter(col("job").isin(*jobs)).dropna(
        subset=["start_at", "base_url", "folder"]
    )


def _entries(column: Column | str, is_valid: Callable[[Column], Column]) -> Column:
    """Return the distinct valid entries of an array column, in order of first occurrence."""
    return array_distinct(F.filter(coalesce(column, array()), is_valid))


def _icon_model_setting(
    get_setting: Callable[[presets.IconModel], Column | str],
) -> Column:
    return coalesce(
        *(
            when(col("job") == job, get_setting(model))
            for job, model in presets.ICON_MODELS.items()
        )
    )


def _padded_step() -> Column:
    step_str = col("step_hours").cast("string")
    return when(col("step_hours") < 100, lpad(step_str, 3, "0")).otherwise(step_str)


def _icon_fields() -> Column:
    """Return a request's valid fields as an array of (kind, variable, level) structs."""

    def build_field(kind: str, variable: Column, level: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), variable.alias("variable"), level.alias("level")
        )

    def parse_level_variable(entry: Column) -> Column:
        name, level = (
            regexp_extract(entry, _LEVEL_VARIABLE_PATTERN, group) for group in (1, 2)
        )
        return build_field(PRESSURE_LEVEL, name, level.try_cast("int"))

    null_level = lit(None).cast("int")
    return concat(
        transform(
            _entries("variables", lambda name: name != ""),
            lambda name: build_field(SINGLE_LEVEL, name, null_level),
        ),
        _entries(
            transform("level_variables", parse_level_variable),
            lambda entry: entry["level"] > 0,
        ),
    )


def icon_requests_without_variables(requests: DataFrame) -> DataFrame:
    """Return the ICON requests that must be rejected because they have no valid variables."""
    return requests.filter(
        col("job").isin(*presets.ICON_MODELS) & (F.size(_icon_fields()) == 0)
    ).select("request_id", "job", lit("no_variables").alias("reason"))


def icon_manifest(requests: DataFrame) -> DataFrame:
    """Build the ICON manifest: one file per step, variable and level, plus the global grid's coordinate files."""
    steps = _entries("steps", lambda step: step >= 0)
    runs = computed_once(
        _filter_valid_requests(requests, *presets.ICON_MODELS),
        _fields=_icon_fields(),
        _steps=steps,
    )
    coordinates = transform(
        _icon_model_setting(
            lambda model: lit(list(model.coordinates)).cast("array<string>")
        ),
        lambda name: struct(lit(TIME_INVARIANT), name, lit(None)),
    ).cast("array<struct<kind: string, variable: string, level: int>>")
    run = format_digits("start_at", 10)
    fields = runs.filter("size(_fields) > 0 AND size(_steps) > 0").select(
        "request_id",
        "job",
        col("start_at").alias("init_time"),
        "folder",
        "_steps",
        run.alias("_run"),
        _icon_model_setting(lambda model: model.prefix).alias("_prefix"),
        concat_ws(
            "/",
            "base_url",
            _icon_model_setting(lambda model: model.folder),
            substring(run, 9, 2),
        ).alias("_remote"),
        inline(concat("_fields", coordinates)),
    )
    steps = when(col("kind") != TIME_INVARIANT, col("_steps"))
    stem = concat_ws(
        "_", "_prefix", "kind", "_run", _padded_step(), "level", upper("variable")
    )
    return (
        spread(fields)
        .withColumn("step_hours", explode_outer(steps))
        .withColumn("_name", concat(stem, lit(".grib2")))
        .select(
            "request_id",
            "job",
            "init_time",
            concat(concat_ws("/", "_remote", "variable", "_name"), lit(".bz2")).alias(
                "url"
            ),
            concat_ws("/", "folder", "_name").alias("target"),
            "kind",
            "variable",
            "step_hours",
            "level",
        )
    )


def gfs_manifest(requests: DataFrame) -> DataFrame:
    """Build the GFS manifest: one file per run and forecast step."""
    file_name = format_string(
        "gfs.0p25.%s.f%03d.grib2", format_digits("start_at", 10), "step_hours"
    )
    return (
        _filter_valid_requests(requests, "gfs")
        .withColumn("step_hours", explode(lit(list(presets.GFS_STEPS))))
        .select(
            "request_id",
            "job",
            col("start_at").alias("init_time"),
            concat_ws(
                "/", "base_url", format_day("start_at", "yyyy/yyyyMMdd"), file_name
            ).alias("url"),
            concat_ws("/", "folder", file_name).alias("target"),
            "step_hours",
        )
    )


def cams_manifest(requests: DataFrame) -> DataFrame:
    """Build the CAMS manifest: one file and provider API call per week and variable.

    ``mention`` is the variable's position in the request. The provider's date range is end-inclusive,
    so consecutive weeks overlap by one day. File names in existing archives follow the same convention.
    """

    def format_date_range(separator: str, pattern: str) -> Column:
        return concat_ws(
            separator, format_day("start_at", pattern), format_day("end_at", pattern)
        )

    file_name = concat(
        format_date_range("-", "yyyyMMdd"), lit("_"), "variable", lit(".nc.zip")
    )
    return (
        _filter_valid_requests(requests, "cams")
        .filter("end_at IS NOT NULL")
        .select(
            "*",
            posexplode(_entries("variables", lambda entry: entry != "")).alias(
                "mention", "variable"
            ),
        )
        .select(
            "request_id",
            "job",
            concat_ws("/", "base_url", file_name).alias("url"),
            "mention",
            "variable",
            concat_ws("/", "folder", lit("raw"), file_name).alias("target"),
            format_date_range("/", "yyyy-MM-dd").alias("date_range"),
            lit("forecast").alias("request_type"),
            lit("00:00").alias("run_time"),
            lit("ensemble").alias("model"),
            lit("netcdf_zip").alias("data_format"),
            inclusive_range(0, presets.CAMS_LAST_LEAD_HOUR)
            .cast("array<string>")
            .alias("leadtime_hours"),
            lit([str(level) for level in presets.CAMS_LEVELS]).alias("levels"),
        )
    )


def forecast_manifest(requests: DataFrame) -> DataFrame:
    """Build the manifest for all ICON and GFS requests."""
    return union_all([icon_manifest(requests), gfs_manifest(requests)]).select(
        "request_id", "job", "url", "target"
    )


def combined_manifest(requests: DataFrame) -> DataFrame:
    """Build the manifest for all forecast and air-quality requests."""
    return forecast_manifest(requests).unionByName(
        cams_manifest(requests).select("request_id", "job", "url", "target")
    )


def with_listed_size(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``listed_bytes``: the size of the target file, else of its compressed download, else null."""
    exact_sizes = listing.select(
        col("path").alias("target"), col("n_bytes").alias("_exact")
    )
    compressed_sizes = listing.filter(col("path").endswith(".bz2")).select(
        names.strip_bz2_suffix("path").alias("target"),
        col("n_bytes").alias("_compressed"),
    )
    size = coalesce("_exact", when(col("url").endswith(".bz2"), col("_compressed")))
    joined = manifest.join(exact_sizes, "target", "left").join(
        compressed_sizes, "target", "left"
    )
    return joined.select(*manifest.columns, size.alias("listed_bytes"))


def pending_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the manifest rows whose files have not been downloaded."""
    return (
        with_listed_size(manifest, listing)
        .filter("listed_bytes IS NULL")
        .drop("listed_bytes")
    )


def field_coverage(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Count expected and downloaded files per ICON request, kind and variable, and list steps with no files."""
    downloaded = listing.select(col("path").alias("target"), lit(True).alias("landed"))
    group_keys = ["request_id", "kind", "variable"]
    return (
        manifest.join(downloaded, "target", "left")
        .groupBy(*group_keys, "step_hours")
        .agg(count("*").alias("wanted"), count("landed").alias("landed"))
        .groupBy(*group_keys)
        .agg(
            F.sum("wanted").cast("int").alias("n_wanted"),
            F.sum("landed").cast("int").alias("n_landed"),
            sort_array(collect_list(when(col("landed") == 0, col("step_hours")))).alias(
                "missing_steps"
            ),
        )
    )


def fetch_log_aggregates() -> list[Column]:
    """Return fetch log aggregates: expected, downloaded, failed and retried files, total bytes and availability."""
    succeeded = col("outcome") != "failed"
    return [
        count("*").alias("n_wanted"),
        count_if(succeeded).alias("n_landed"),
        count_if(~succeeded).alias("n_failed"),
        count_if(succeeded & (col("attempt") > 1)).alias("n_retried"),
        coalesce(F.sum("n_bytes"), lit(0)).alias("total_bytes"),
        F.max(succeeded).alias("available"),
    ]


def index_gfs_files(listing: DataFrame) -> DataFrame:
    """Return the listed GFS files with ``init_time`` and ``step_hours`` parsed from their names."""
    run, step = (
        regexp_extract(names.file_name("path"), _GFS_FILE_PATTERN, group)
        for group in (1, 2)
    )
    return computed_once(
        listing.filter(col("path").contains("gfs.0p25.")),
        model=lit("gfs"),
        kind=lit("step"),
        init_time=parse_digits(run, 10),
        step_hours=step.try_cast("int"),
    ).filter("init_time IS NOT NULL")


def index_icon_files(listing: DataFrame) -> DataFrame:
    """Return the listed ICON files with model, kind, run, step, level and variable parsed from their names."""
    name = names.file_name("path")
    prefix, kind, run, step, level, variable = (
        regexp_extract(name, _ICON_FILE_PATTERN, group) for group in range(1, 7)
    )
    return computed_once(
        listing.filter(col("path").endswith(".grib2") & name.rlike(_ICON_FILE_PATTERN)),
        model=coalesce(
            *(
                when(prefix == model.prefix, job)
                for job, model in presets.ICON_MODELS.items()
            )
        ),
        kind=kind,
        init_time=parse_digits(run, 10),
        step_hours=nullif(step, lit("")).cast("int"),
        level=nullif(level, lit("")).cast("int"),
        variable=lower(variable),
    ).filter("init_time IS NOT NULL")


def index_field_files(listing: DataFrame) -> DataFrame:
    """Index all downloaded forecast files using only their file names."""
    return union_all([index_icon_files(listing), index_gfs_files(listing)])
