"""Read SEVIRI Level 1.5 native (``.nat``) files as calibrated image lines and their attributes.

A file has a fixed-size header followed by fixed-length records, one per image line. Spark parses the headers
into columns, computes each channel's geometry and calibration table, and plans byte ranges; tasks only unpack
10-bit counts. A 270 MB scan is therefore decoded by dozens of tasks and never fully loaded into memory.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    dayofyear,
    element_at,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    log,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from skyframe import storage
from skyframe.functions import times
from skyframe.functions.numbers import inclusive_range
from skyframe.functions.octets import read_ieee_float, read_unsigned
from skyframe.operators.relational import (
    computed_once,
    create_local_table,
    map_batches,
    never_broadcast,
    spread,
    union_all,
)
from skyframe.sources.landing import per_file
from skyframe.workspace import materialize

# Channels in file order. The last one, HRV, has three lines for each line of the other channels.
FILE_CHANNELS = tuple(
    "VIS006 VIS008 IR_016 IR_039 WV_062 WV_073 IR_087 IR_097 IR_108 IR_120 IR_134 HRV".split()
)
PLATFORMS = {
    321: "Meteosat-8",
    322: "Meteosat-9",
    323: "Meteosat-10",
    324: "Meteosat-11",
}
# Constants published by the operator for these four satellites. Solar channels: in-band solar irradiance.
SOLAR_IRRADIANCE = {
    "VIS006": (65.2296, 65.2065, 65.5148, 65.2656),
    "VIS008": (73.0127, 73.1869, 73.1807, 73.1692),
    "IR_016": (62.3715, 61.9923, 62.0208, 61.9416),
    "HRV": (78.7599, 79.0113, 78.9416, 79.0035),
}
# Thermal channels, per satellite: the central wavenumber, and the alpha and beta coefficients that correct
# Planck's law for the bandwidth.
_THERMAL_TABLE = """
    IR_039  2567.330 0.9956 3.410   2568.832 0.9954 3.438   2547.771 0.9915 2.9002   2555.280 0.9916 2.9438
    WV_062  1598.103 0.9962 2.218   1600.548 0.9963 2.185   1595.621 0.9960 2.0337   1596.080 0.9959 2.0780
    WV_073  1362.081 0.9991 0.478   1360.330 0.9991 0.470   1360.337 0.9991 0.4340   1361.748 0.9990 0.4929
    IR_087  1149.069 0.9996 0.179   1148.620 0.9996 0.179   1148.130 0.9996 0.1714   1147.433 0.9996 0.1731
    IR_097  1034.343 0.9999 0.060   1035.289 0.9999 0.056   1034.715 0.9999 0.0527   1034.851 0.9998 0.0597
    IR_108   930.647 0.9983 0.625    931.700 0.9983 0.640    929.842 0.9983 0.6084    931.122 0.9983 0.6256
    IR_120   839.660 0.9988 0.397    836.445 0.9988 0.408    838.659 0.9988 0.3882    839.113 0.9988 0.4002
    IR_134   752.387 0.9981 0.578    751.792 0.9981 0.561    750.653 0.9982 0.5390    748.585 0.9981 0.5635"""
THERMAL_BANDS = {
    variable: np.array(coefficients, float).reshape(len(PLATFORMS), 3)
    for variable, *coefficients in map(str.split, _THERMAL_TABLE.strip().splitlines())
}
PLANCK_C1, PLANCK_C2 = 1.19104273e-5, 1.43877523

HEADER_BYTES, LINE_HEADER_BYTES = 450_400, 65
# Byte offset and length of each header section that is used.
HEADER_PARTS = {
    "text": (0, 5114),
    "satellite": (5153, 2),
    "timing": (65_287, 20),
    "image": (392_045, 101),
    "calibration": (392_218, 192),
    "earth_model": (413_297, 1),
}
# Line and column number of the sub-satellite point. Lines are numbered from the south, columns from the east.
CENTRE, HRV_CENTRE = 1856, 5566
_FULL_WIDTH = 3712
_DAYS_FROM_1958_TO_1970 = 4383
_N_COUNT_LEVELS = 1024
# Byte offset of the channel number in a line header. The acquisition day and millisecond follow it.
_CHANNEL_OCTET = 55


def read_headers(files: DataFrame) -> DataFrame:
    """Read platform, times and layout per ``product_id`` and full ``location``. Invalid files get an ``error``."""

    def read_header(file: dict):
        size = storage.file_size(file["location"])
        yield {
            "head": (
                storage.read_bytes(file["location"], 0, HEADER_BYTES) if size else b""
            ),
            "n_bytes": size or 0,
        }

    keep_columns = ["product_id", "location"]
    raw_headers = per_file(
        spread(files.select(keep_columns)),
        keep_columns,
        "head binary, n_bytes bigint",
        read_header,
    )
    sections = (
        substring("head", offset + 1, size).alias(name)
        for name, (offset, size) in HEADER_PARTS.items()
    )
    headers = computed_once(
        raw_headers.select(*keep_columns, "n_bytes", *sections), **_header_fields()
    ).drop("text")

    n_visir_lines = regexp_count(substring("selected", 1, 11), lit("X"))
    n_hrv_lines = when(col("selected").endswith("X"), 3).otherwise(0)
    expected_bytes = HEADER_BYTES + col("n_lines") * col("record_bytes")
    error = (
        when(
            ~(expected_bytes > HEADER_BYTES).eqNullSafe(True), "not a native scan file"
        )
        .when(col("n_bytes") < expected_bytes, "the file is cut short")
        .when(isnull("platform_name"), "unknown satellite")
    )
    with_record_size = headers.withColumn(
        "record_bytes",
        n_visir_lines * _line_bytes("width") + n_hrv_lines * _line_bytes("hrv_width"),
    )
    return materialize(with_record_size.withColumn("error", error))


def _line_bytes(width_column: str) -> Column:
    return (LINE_HEADER_BYTES + col(width_column) * 10 / 8).cast("bigint")


def _to_timestamp(days_since_1958: Column, millis: Column) -> Column:
    return times.from_micros(
        (days_since_1958 - _DAYS_FROM_1958_TO_1970) * times.DAY + millis * 1000
    )


def _header_fields() -> dict[str, Column]:
    def extract_field(name: str, pattern: str = r"\d{1,5}") -> Column:
        return nullif(
            regexp_extract(col("text").cast("string"), rf"{name} *: *({pattern})", 1),
            lit(""),
        )

    def extract_int(name: str) -> Column:
        return extract_field(name).cast("int")

    def read_timestamp(position: int) -> Column:
        return _to_timestamp(
            read_unsigned("timing", position, 2),
            read_unsigned("timing", position + 2, 4),
        )

    east = extract_int("EastColumnSelectedRectangle")
    n_columns = extract_int("WestColumnSelectedRectangle") - east + 1
    satellite_id = read_unsigned("satellite", 1, 2)
    return {
        "platform_name": coalesce(
            *(when(satellite_id == code, name) for code, name in PLATFORMS.items())
        ),
        "sub_lon": read_ieee_float("image", 2),
        "sensing_start": read_timestamp(1),
        "sensing_end": read_timestamp(11),
        "selected": extract_field("SelectedBandIDs", "[X-]{12}"),
        "n_lines": extract_int("NumberLinesVISIR"),
        "south_line": extract_int("SouthLineSelectedRectangle"),
        "east_column": east,
        # Lines are padded to a multiple of four counts. A full-width file contains half of the HRV channel's width.
        "width": (ceil(n_columns / 4) * 4).cast("int"),
        "hrv_width": (
            extract_int("NumberColumnsHRV")
            / when(n_columns < _FULL_WIDTH, 1).otherwise(2)
        ).cast("int"),
    }


def _channel_constants(spark: SparkSession) -> DataFrame:
    """Return one row per platform, with its channels' calibration constants in file order."""

    def get_constants(variable: str, platform_index: int) -> dict:
        if variable in SOLAR_IRRADIANCE:
            return {"irradiance": SOLAR_IRRADIANCE[variable][platform_index]}
        return dict(
            zip(
                ("wavenumber", "alpha", "beta"), THERMAL_BANDS[variable][platform_index]
            )
        )

    rows = (
        {
            "platform_name": name,
            "constants": [get_constants(variable, index) for variable in FILE_CHANNELS],
        }
        for index, name in enumerate(PLATFORMS.values())
    )
    fields = "irradiance: double, wavenumber: double, alpha: double, beta: double"
    return create_local_table(
        spark, rows, f"platform_name string, constants array<struct<{fields}>>"
    )


def _calibrate_count(count: Column) -> Column:
    """Convert a raw count to reflectance in percent or to brightness temperature. Count 0 means no data."""
    irradiance, wavenumber, alpha, beta = (
        col(name) for name in ("irradiance", "wavenumber", "alpha", "beta")
    )
    radiance = greatest(count * col("slope") + col("intercept"), lit(0.0))
    brightness = (
        PLANCK_C2
        * wavenumber
        / log(1 + PLANCK_C1 * wavenumber * wavenumber * wavenumber / radiance)
    )
    return (
        when(count == 0, None)
        .when(
            irradiance.isNotNull(),
            100 * math.pi * radiance * col("sun_distance_squared") / irradiance,
        )
        .when(radiance > 0, (brightness - beta) / alpha)
        .cast("float")
    )


def _build_channel_plans(headers: DataFrame) -> DataFrame:
    """Build each file's ``channels``: their layout within a record and a calibration lookup ``table`` by count."""
    channel_number = col("index") + 1
    is_hrv = channel_number == len(FILE_CHANNELS)
    n_preceding_channels = regexp_count(
        col("selected").substr(lit(1), col("index")), lit("X")
    )
    sun_distance = 1 - 0.0167 * cos(
        2 * math.pi * (dayofyear("sensing_start") - 3) / 365.25636
    )
    selected_channels = (
        headers.join(_channel_constants(headers.sparkSession), "platform_name")
        .select("*", posexplode("constants").alias("index", "band"))
        .filter(col("selected").substr(channel_number, lit(1)) == "X")
    )
    channels = computed_once(
        selected_channels.select("*", "band.*"),
        number=channel_number,
        offset=n_preceding_channels * _line_bytes("width"),
        n_pixels=when(is_hrv, col("hrv_width")).otherwise(col("width")),
        per_record=when(is_hrv, 3).otherwise(1),
        slope=read_ieee_float("calibration", col("index") * 16 + 1, 8),
        intercept=read_ieee_float("calibration", col("index") * 16 + 9, 8),
        sun_distance_squared=sun_distance * sun_distance,
    )
    lookup_table = transform(
        inclusive_range(0, _N_COUNT_LEVELS - 1), _calibrate_count
    ).alias("table")
    plan = struct("number", "offset", "n_pixels", "per_record", lookup_table)
    return channels.groupBy("product_id").agg(collect_list(plan).alias("channels"))


def read_lines(
    headers: DataFrame,
    variables: Sequence[str] = FILE_CHANNELS,
    block_records: int = 128,
) -> DataFrame:
    """Decode the valid files from ``read_headers`` into ``sat_lines`` rows. Corrupt blocks produce ``error`` rows."""
    valid_headers = headers.filter("error IS NULL")
    channel_numbers = [FILE_CHANNELS.index(variable) + 1 for variable in variables]
    blocks = valid_headers.join(
        never_broadcast(_build_channel_plans(valid_headers)), "product_id"
    ).select(
        "product_id",
        "location",
        "record_bytes",
        "n_lines",
        F.filter(
            "channels", lambda channel: channel["number"].isin(channel_numbers)
        ).alias("channels"),
        explode(sequence(lit(0), col("n_lines") - 1, lit(block_records))).alias(
            "first"
        ),
    )
    added_schema = "number int, y_idx int, days bigint, millis bigint, pixels array<float>, error string"
    lines = map_batches(
        spread(blocks),
        ["product_id"],
        added_schema,
        functools.partial(_unpack_blocks, block_records=block_records),
    )
    lines = lines.withColumn("is_fine", col("number") == len(FILE_CHANNELS))
    return lines.join(
        _build_grids(valid_headers), ["product_id", "is_fine"], "left"
    ).select(
        "product_id",
        element_at(lit(list(FILE_CHANNELS)), col("number")).alias("variable"),
        "y_idx",
        (col("y_first") + col("y_idx") * col("y_step")).alias("y"),
        when(col("y_idx") < col("upper_from"), col("lower_x"))
        .otherwise(col("upper_x"))
        .alias("x_first"),
        "x_step",
        when(col("days") > 0, _to_timestamp(col("days"), col("millis"))).alias(
            "acq_time"
        ),
        "pixels",
        "error",
    )


def decode(files: DataFrame, variables: Sequence[str] | None = None) -> DataFrame:
    """Decode each ``product_id`` and ``location`` with ``read_lines``. Every invalid file gets an ``error`` row."""
    headers = read_headers(files)
    variables = FILE_CHANNELS if variables is None else variables
    return union_all(
        [
            read_lines(headers, variables),
            headers.filter("error IS NOT NULL").select("product_id", "error"),
        ]
    )


def _build_grids(headers: DataFrame) -> DataFrame:
    """Build each file's VIS/IR and HRV grids. At full width, the HRV grid has a lower and an upper window."""
    # Products from before December 2017 are offset by half a VIS/IR pixel, as indicated by their Earth model.
    shift = when(
        read_unsigned("earth_model", 1) == 1, read_ieee_float("image", 18) * 500
    ).otherwise(0.0)

    def build_grid(is_hrv: bool) -> Column:
        centre, scale, step_position = (
            (HRV_CENTRE, 3, 31) if is_hrv else (CENTRE, 1, 14)
        )
        y_step = read_ieee_float("image", step_position) * 1000
        x_step = read_ieee_float("image", step_position + 4) * -1000
        south, east = (
            (col(name) - 1) * scale + 1 for name in ("south_line", "east_column")
        )
        is_windowed = lit(is_hrv) & (col("width") >= _FULL_WIDTH)
        lower_east, upper_east = (
            when(is_windowed, read_unsigned("image", octet, 4)).otherwise(east)
            for octet in (64, 80)
        )
        fields = {
            "is_fine": lit(is_hrv),
            "y_first": (south - centre) * y_step - shift,
            "y_step": y_step,
            "x_step": x_step,
            "lower_x": (lower_east - centre) * x_step + shift,
            "upper_x": (upper_east - centre) * x_step + shift,
            "upper_from": read_unsigned("image", 60, 4) + 1 - south,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return headers.select(
        "product_id", inline(array(build_grid(False), build_grid(True)))
    )


def _unpack_blocks(blocks: pa.RecordBatch, block_records: int):
    for row_index, block in enumerate(blocks.drop_columns(["channels"]).to_pylist()):
        first_record = block["first"]
        record_bytes = block["record_bytes"]
        content = storage.read_bytes(
            block["location"],
            HEADER_BYTES + first_record * record_bytes,
            min(block_records, block["n_lines"] - first_record) * record_bytes,
        )
        records = np.frombuffer(content, np.uint8).reshape(-1, record_bytes)
        for channel in blocks["channels"][row_index].values:
            channel_number, offset, width, lines_per_record = (
                channel[index].as_py() for index in range(4)
            )
            line_bytes = LINE_HEADER_BYTES + width * 10 // 8
            lines = records[:, offset : offset + lines_per_record * line_bytes].reshape(
                -1, line_bytes
            )
            if not np.isin(lines[:, _CHANNEL_OCTET], (0, channel_number)).all():
                yield [row_index], defaultdict(
                    lambda: [None],
                    error=["the lines do not follow the layout in the header"],
                )
                continue
            octets = lines[:, LINE_HEADER_BYTES:].reshape(-1, 5).astype(np.uint16)
            counts = (octets[:, :4] << 8 | octets[:, 1:]) >> np.uint16([6, 4, 2, 0]) & (
                _N_COUNT_LEVELS - 1
            )
            acq_times = (
                lines[:, _CHANNEL_OCTET + 1 : _CHANNEL_OCTET + 7]
                .copy()
                .view(">u2, >u4")
                .ravel()
            )
            values = channel["table"].values.take(counts.ravel())
            columns = {
                "number": np.full(len(lines), channel_number),
                "y_idx": first_record * lines_per_record + np.arange(len(lines)),
                "days": acq_times["f0"].astype(np.int64),
                "millis": acq_times["f1"].astype(np.int64),
                "pixels": pa.ListArray.from_arrays(
                    np.arange(len(lines) + 1) * width, values
                ),
                "error": [None] * len(lines),
            }
            yield np.full(len(lines), row_index), columns


def get_scan_attributes(headers: DataFrame) -> DataFrame:
    """Return the scan metadata of each valid file."""
    valid_headers = headers.filter("error IS NULL")
    return valid_headers.select(
        "product_id", "platform_name", "sub_lon", "sensing_start", "sensing_end"
    )
