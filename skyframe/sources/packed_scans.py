"""Read ``GEOSCAN1`` files, the compact format used to serve regional subsets of scans.

A file has a header, an entry per channel with its calibration and grid, line records of 10-bit counts, and a
CRC-32. Records vary in length and the checksum covers them all, so each file is decoded by one task.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, transform, when

from skyframe.functions import times
from skyframe.operators.relational import spread
from skyframe.sources.landing import read_file_content, get_metadata_columns, per_file

_MAGIC = b"GEOSCAN1"
# Magic bytes, platform, sensing start and end in microseconds, sub-satellite longitude, channel count, record count.
_HEADER = struct.Struct(">8s16sqqdHI")
_CHANNEL, _CHANNEL_NUMBERS = struct.Struct(">8s6d"), (
    "slope",
    "offset",
    "y_first",
    "y_step",
    "x_first",
    "x_step",
)
# Channel index, quality flag (0 is good), line number, pixel count.
_RECORD = struct.Struct(">BBHH")
_COUNT_BITS = 10

_UNPACKED_SCHEMA = f"""
    platform_name string, start bigint, end bigint, sub_lon double, variable string,
    {", ".join(f"{name} double" for name in _CHANNEL_NUMBERS)}, y_idx int, counts array<smallint>, error string"""


def decode(files: DataFrame, variables: Sequence[str] | None = None) -> DataFrame:
    """Decode files given by ``content`` or ``location`` into calibrated lines, optionally filtered to ``variables``.

    The output has the files' metadata columns, the ``sat_lines`` columns, the channel's ``slope`` and ``offset``, and
    the header's ``platform_name``, ``sub_lon``, ``sensing_start`` and ``sensing_end``. Lines are deduplicated within
    each file, keeping the last occurrence. Pixels with count 0 or a bad quality flag are null. An invalid file
    produces a single row with an ``error``.
    """

    def unpack(file: dict) -> list[dict]:
        try:
            lines_by_key = {
                (line["variable"], line["y_idx"]): line
                for line in _records(read_file_content(file))
            }
        except ValueError as error:
            return [{"error": str(error)}]
        return [
            line
            for line in lines_by_key.values()
            if variables is None or line["variable"] in variables
        ]

    # Repartition file paths across the cluster, but avoid shuffling inline content.
    keep_columns = get_metadata_columns(files)
    files = files if "content" in files.columns else spread(files)
    calibrated = transform(
        "counts", lambda count: when(count > 0, col("offset") + col("slope") * count)
    )
    return per_file(files, keep_columns, _UNPACKED_SCHEMA, unpack).select(
        *keep_columns,
        *(
            "variable",
            "y_idx",
            expr("y_first + y_idx * y_step AS y"),
            "x_first",
            "x_step",
        ),
        lit(None).cast("timestamp_ntz").alias("acq_time"),
        calibrated.cast("array<float>").alias("pixels"),
        *("slope", "offset", "platform_name", "sub_lon"),
        *(
            times.from_micros(bound).alias(f"sensing_{bound}")
            for bound in ("start", "end")
        ),
        "error",
    )


def _records(content: bytes) -> Iterator[dict]:
    body = content[:-4]
    if not body.startswith(_MAGIC):
        raise ValueError("not a scan file")
    if zlib.crc32(body) != int.from_bytes(content[-4:], "big"):
        raise ValueError("the checksum is wrong")
    position = 0

    def read_bytes(size: int) -> bytes:
        nonlocal position
        position += size
        if position > len(body):
            raise ValueError("the file is cut short")
        return body[position - size : position]

    _, platform, start, end, sub_lon, n_channels, n_records = _HEADER.unpack(
        read_bytes(_HEADER.size)
    )
    scan_metadata = {
        "platform_name": _decode_padded_ascii(platform),
        "start": start,
        "end": end,
        "sub_lon": sub_lon,
    }
    channels = [
        scan_metadata
        | {
            "variable": _decode_padded_ascii(name),
            **dict(zip(_CHANNEL_NUMBERS, values)),
        }
        for name, *values in _CHANNEL.iter_unpack(
            read_bytes(n_channels * _CHANNEL.size)
        )
    ]
    for _ in range(n_records):
        channel_index, quality, y_idx, n_pixels = _RECORD.unpack(
            read_bytes(_RECORD.size)
        )
        if channel_index >= n_channels:
            raise ValueError("a line belongs to no channel")
        n_bits = n_pixels * _COUNT_BITS
        bits = np.unpackbits(np.frombuffer(read_bytes(-(-n_bits // 8)), np.uint8))[
            :n_bits
        ].reshape(-1, _COUNT_BITS)
        counts = bits @ (1 << np.arange(_COUNT_BITS, dtype=np.int16))[::-1]
        yield channels[channel_index] | {
            "y_idx": y_idx,
            "counts": counts * (quality == 0),
        }
    if position < len(body):
        raise ValueError("bytes follow the last line")


def _decode_padded_ascii(padded: bytes) -> str:
    return padded.decode("ascii", "replace").rstrip(" ")
