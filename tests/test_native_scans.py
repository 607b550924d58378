"""Tests for the native scan reader, using synthetic files built from the format's header record sizes."""

import math
import struct

import numpy as np
import pytest
from skyframe.sources import native_scans
from tests.grib2_messages import pack_bits
from tests.support import at

# 3 January 2024 (perihelion), in days since 1958.
DAY = 24_108
SLOPE, INTERCEPT = 0.2, -10.2


def pad_record(size: int, content: bytes = b"") -> bytes:
    return content.ljust(size, b"\0")


def counts(channel: int, y_idx: int, width: int) -> list[int]:
    return [
        (channel * 50 + y_idx * 7 + x_idx * 341) % 1024 * (x_idx != 1)
        for x_idx in range(width)
    ]


def make_native_file(east: int, west: int, n_lines: int, earth_model: int = 2) -> bytes:
    """Build a Meteosat-11 native file with the VIS006, IR_108 and HRV channels."""
    is_full_width = west - east + 1 == 3712
    width = -(-(west - east + 1) // 4) * 4
    header_fields = {
        "SelectedBandIDs": "X-------X--X",
        "SouthLineSelectedRectangle": 3001,
        "EastColumnSelectedRectangle": east,
        "WestColumnSelectedRectangle": west,
        "NumberLinesVISIR": n_lines,
        "NumberColumnsHRV": width * 3,
    }
    grids = struct.pack(">iiffB", 3712, 3712, 3, 3, 2) + struct.pack(
        ">iiffB", 11136, 11136, 1, 1, 2
    )
    windows = struct.pack(">8i", 1, 9002, 1, 5568, 9003, 11136, 2001, 7568)
    header = [
        pad_record(3674),
        pad_record(
            1440,
            "".join(
                f"{name:28}: {value:<49}\n" for name, value in header_fields.items()
            ).encode(),
        ),
        pad_record(38 + 1),
        pad_record(60_134, struct.pack(">H", 324)),
        pad_record(700, struct.pack(">HI4xHI4x", DAY, 43_200_000, DAY, 43_460_500)),
        pad_record(326_058),
        pad_record(101, struct.pack(">Bf", 1, 9.5) + grids + bytes(16) + windows),
        pad_record(20_815, bytes(72) + struct.pack(">dd", SLOPE, INTERCEPT) * 12),
        pad_record(17_653, bytes(336) + bytes([earth_model])),
        pad_record(19_786),
    ]

    def encode_line(channel: int, y_idx: int, length: int) -> bytes:
        return struct.pack(
            ">38x17xBHI3x", channel, DAY, 43_200_000 + y_idx
        ) + pack_bits(counts(channel, y_idx, length), 10)

    hrv_width = 5568 if is_full_width else width * 3
    lines = [
        [
            encode_line(1, y, width),
            encode_line(9, y, width),
            *(encode_line(12, 3 * y + k, hrv_width) for k in range(3)),
        ]
        for y in range(n_lines)
    ]
    return b"".join(header + sum(lines, []))


@pytest.fixture(scope="module")
def headers(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("native")
    # The last two files are intentionally corrupt, and the fifth listed file does not exist.
    contents = [
        make_native_file(1901, 1906, 5),
        make_native_file(1, 3712, 1, earth_model=1),
        make_native_file(1, 4, 2)[:-1],
        b"<html>",
    ]
    for product_id, content in enumerate(contents):
        (input_dir / f"{product_id}.nat").write_bytes(content)
    files_df = spark.createDataFrame(
        [(n, f"{input_dir}/{n}.nat") for n in range(5)],
        "product_id bigint, location string",
    )
    return native_scans.read_headers(files_df)


@pytest.fixture(scope="module")
def lines(headers):
    return {
        tuple(row[:3]): row
        for row in native_scans.read_lines(headers, block_records=2).collect()
    }


def test_reports_invalid_files_and_parses_valid_headers(headers):
    errors = [row.error for row in headers.sort("product_id").collect()]
    assert errors == [
        None,
        None,
        "the file is cut short",
        "not a native scan file",
        "not a native scan file",
    ]
    attributes = (
        native_scans.get_scan_attributes(headers).filter("product_id = 0").first()
    )
    assert attributes[1:] == (
        "Meteosat-11",
        9.5,
        at("2024-01-03 12:00"),
        at("2024-01-03 12:04:20.5"),
    )


def test_every_line_is_calibrated(lines):
    def calibrate(variable: str, count: int) -> float:
        radiance = max(count * SLOPE + INTERCEPT, 0)
        if variable == "IR_108":
            planck = radiance and 1.43877523 * 931.122 / math.log(
                1 + 1.19104273e-5 * 931.122**3 / radiance
            )
            return (planck - 0.6256) / 0.9983 if radiance else math.nan
        irradiance = {"VIS006": 65.2656, "HRV": 79.0035}[variable]
        return math.pi * radiance * 100 * 0.9833**2 / irradiance if count else math.nan

    assert len(lines) == (5 + 1) * 5
    for (product_id, variable, y_idx), line in lines.items():
        channel, widths = {
            "VIS006": (1, (8, 3712)),
            "IR_108": (9, (8, 3712)),
            "HRV": (12, (24, 5568)),
        }[variable]
        expected = [
            calibrate(variable, count)
            for count in counts(channel, y_idx, widths[product_id])
        ]
        np.testing.assert_allclose(np.array(line.pixels, float), expected, rtol=1e-6)
        assert line.acq_time == at(f"2024-01-03 12:00:00.{y_idx:03}")


@pytest.mark.parametrize(
    ("key", "coordinates"),
    [
        ((0, "IR_108", 4), (3_447_000, -135_000, -3000)),
        ((0, "HRV", 1), (3_436_000, -135_000, -1000)),
        ((1, "VIS006", 0), (3_433_500, 5_566_500, -3000)),
        ((1, "HRV", 1), (3_434_500, 5_566_500, -1000)),
        ((1, "HRV", 2), (3_435_500, 3_566_500, -1000)),
    ],
)
def test_coordinates(lines, key, coordinates):
    assert (lines[key].y, lines[key].x_first, lines[key].x_step) == coordinates


def test_decodes_only_selected_channels(headers):
    assert {
        row.variable for row in native_scans.read_lines(headers, ["IR_108"]).collect()
    } == {"IR_108"}
