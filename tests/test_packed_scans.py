"""Tests for packed scan ingestion, checked against a bit-level reference decoder on the sample table."""

import io
import struct
import zlib
from fractions import Fraction

import numpy as np

from skyframe import storage
from skyframe.cli import main
from skyframe.plans import scan_archives, scan_ingest
from skyframe.queries.satellite import archives
from skyframe.sources import packed_scans
from tests.support import assert_same_rows, at, read_rows, query_shared_definition


def reference_decode_lines(content: bytes) -> dict[tuple[str, int], tuple]:
    """Return ``(y, x_first, x_step, pixels)`` keyed by ``(variable, y_idx)``, or an empty dict for an invalid file."""
    if (
        content[:8] != b"GEOSCAN1"
        or struct.pack(">I", zlib.crc32(content[:-4])) != content[-4:]
    ):
        return {}
    buffer, lines = io.BytesIO(content[48:-4]), {}
    try:
        n_channels, n_records = struct.unpack(">HI", buffer.read(6))
        channels = [struct.unpack(">8s6d", buffer.read(56)) for _ in range(n_channels)]
        for _ in range(n_records):
            channel, quality, y_idx, width = struct.unpack(">BBHH", buffer.read(6))
            name, slope, offset, y_first, y_step, *x_axis = channels[channel]
            bits = "".join(f"{buffer.read(1)[0]:08b}" for _ in range(0, 10 * width, 8))
            counts = [
                int(bits[10 * x_idx : 10 * x_idx + 10], 2) for x_idx in range(width)
            ]
            pixels = [
                float(np.float32(offset + slope * n)) if n and not quality else None
                for n in counts
            ]
            lines[name.decode().rstrip(" "), y_idx] = (
                y_first + y_idx * y_step,
                *x_axis,
                pixels,
            )
    except (struct.error, IndexError):
        return {}
    return {} if buffer.read() else lines


def read_successful_attempts(data_dir: str) -> list[dict]:
    attempts = sorted(read_rows(data_dir, "scan_files"), key=lambda row: row["attempt"])
    return [
        row for row in attempts if row["status"] == 200 and row["content"] is not None
    ]


def test_ingested_lines_match_reference_decoder(spark, sample_dir):
    files = {
        row["product_id"]: row["content"]
        for row in reversed(read_successful_attempts(sample_dir))
        if row["attempt"] <= 6
    }
    collections = {
        row["product_id"]: row["collection_id"]
        for row in read_rows(sample_dir, "sat_products")
    }
    expected = [
        (i, *key, *line)
        for i, content in files.items()
        for key, line in reference_decode_lines(content).items()
    ]
    lines = archives.native_scan_ingest(spark, sample_dir).toArrow()
    assert expected
    assert_same_rows(
        lines.select(
            ["product_id", "variable", "y_idx", "y", "x_first", "x_step", "pixels"]
        ),
        expected,
    )
    for line in lines.to_pylist():
        platform, _, end_micros, sub_lon = struct.unpack(
            ">16sqqd", files[line["product_id"]][8:48]
        )
        assert (line["platform_name"], line["sub_lon"]) == (
            platform.decode().rstrip(),
            sub_lon,
        )
        assert np.datetime64(line["sensing_end"]) == np.datetime64(end_micros, "us")
        assert np.datetime64(line["scan_time"]) == np.datetime64(
            round(Fraction(end_micros, 300_000_000)) * 300, "s"
        )
        assert line["collection_id"] == collections.get(line["product_id"])


def make_two_channel_scan(end_micros: int = 0) -> bytes:
    """Build a synthetic scan file with two channels, each holding one pixel with a raw count of 1023."""
    body = struct.pack(
        ">8s16sqqdHI", b"GEOSCAN1", b"A".ljust(16), 0, end_micros, 9.5, 2, 2
    )
    body += b"".join(
        struct.pack(">8s6d", name.ljust(8), 2, 1, 5, 3, 0, -3)
        for name in (b"HRV", b"VIS006")
    )
    body += b"".join(
        struct.pack(">BBHH", channel, 0, 0, 1) + bytes([0xFF, 0xC0])
        for channel in (0, 1)
    )
    return body + struct.pack(">I", zlib.crc32(body))


def test_ingest_uses_first_successful_fetch_and_skips_bad_files(spark, table, tmp_path):
    valid_scan = make_two_channel_scan(450_000_000)
    error_page = b"<html>made-up error page"
    responses = [
        (1, 1, 503, valid_scan),
        (1, 2, 200, valid_scan),
        (1, 3, 200, error_page),
        (2, 1, 200, error_page),
        (2, 2, 200, valid_scan),
    ]
    responses += [(3, 1, 200, None), (3, 7, 200, valid_scan), (4, 6, 200, valid_scan)]
    attempts_df = table(
        "scan_files",
        *(
            dict(zip(("product_id", "attempt", "status", "content"), row))
            for row in responses
        ),
    )
    product = {
        "product_id": 1,
        "collection_id": 7,
        "sensing_end": at("2024-03-05"),
        "attrs": {"platform_name": "B"},
    }
    products_df = table("sat_products", product, product)
    for _ in range(2):
        output = scan_ingest.ingest_scans(
            scan_ingest.get_first_successful_fetch(attempts_df), products_df, tmp_path
        )
    lines_df = output.archive.read().select(
        "product_id", "collection_id", "scan_time", "slope", "pixels"
    )
    assert_same_rows(
        lines_df,
        [
            (*ids, at("1970-01-01 00:10"), 2.0, [2047.0])
            for ids in [(1, 7), (4, None)] * 2
        ],
    )
    assert_same_rows(
        output.reports["bad_files"].drop("error"),
        [(2, "undecodable"), (3, "no_content")],
    )
    attributes_df = (
        scan_archives.open_attributes_archive(spark, tmp_path)
        .read()
        .filter("attr_key = 'platform_name'")
    )
    assert_same_rows(attributes_df.select("product_id", "attr_value"), [(1, "B")])


def test_ingests_directory_one_channel_group_at_a_time(table, tmp_path):
    for name in ("listed.nat", "unlisted.nat", "other.txt"):
        storage.write_bytes(f"{tmp_path}/files/{name}", make_two_channel_scan())
    products_df = table(
        "sat_products", {"product_id": 1, "collection_id": 7, "entries": ["listed.nat"]}
    )
    files_df = scan_ingest.list_scan_files(tmp_path / "files", products_df)
    expected = []
    for group, variable in {"hrv": "HRV", "nonhrv": "VIS006"}.items():
        archive = scan_ingest.ingest_scans(
            files_df, products_df, tmp_path / "root", channel_group=group
        ).archive
        expected += [(7, variable), (None, variable)]
        assert_same_rows(archive.read().select("collection_id", "variable"), expected)


def test_cli_exits_nonzero_on_bad_file(spark, awkward_dir, tmp_path):
    command = f"scans-ingest --tables {awkward_dir} --folder {tmp_path}/files --root {tmp_path}/root".split()
    storage.write_bytes(f"{tmp_path}/files/scan.nat", make_two_channel_scan())
    assert [
        main([*command, "--scan-format", name]) for name in ("packed", "native")
    ] == [0, 1]


def test_only_scans_without_lines_are_fetched(spark, sample_dir):
    stored_lines = query_shared_definition("normalised_lines", sample_dir)
    expected = [
        (line["product_id"], line["variable"], line["y_idx"], "stored", line["pixels"])
        for line in stored_lines
    ]
    missing_ids = {
        row["product_id"]
        for row in query_shared_definition("chosen_products", sample_dir)
    } - {row[0] for row in expected}
    bounds = {
        row["variable"]: (row["minimum"], row["maximum"])
        for row in read_rows(sample_dir, "sat_channels")
    }
    files = {
        row["product_id"]: row["content"]
        for row in reversed(read_successful_attempts(sample_dir))
        if row["attempt"] <= 6
    }
    for product_id in missing_ids & files.keys():
        for (variable, y_idx), (*_, pixels) in reference_decode_lines(
            files[product_id]
        ).items():
            if variable in bounds:
                low, high = bounds[variable]
                float16_values = (
                    ((np.array(pixels, float) - low) / (high - low))
                    .clip(0, 1)
                    .astype("f4")
                    .astype("f2")
                    .tolist()
                )
                expected.append(
                    (
                        product_id,
                        variable,
                        y_idx,
                        "fetched",
                        [v if v == v else None for v in float16_values],
                    )
                )
    assert len(expected) > len(stored_lines)
    lines_df = archives.native_scan_archive(spark, sample_dir)
    assert_same_rows(
        lines_df.select("product_id", "variable", "y_idx", "origin", "pixels"), expected
    )


def test_decode_reports_each_corruption_type(table):
    # A synthetic file with one line of raw counts 1023 and 0, followed by intentionally corrupted copies.
    header = struct.pack(
        ">8s16sqqdHI8s6d",
        b"GEOSCAN1",
        b"A".ljust(16),
        0,
        0,
        9.5,
        1,
        1,
        b"HRV     ",
        2,
        1,
        5,
        3,
        0,
        -3,
    )
    record = struct.pack(">BBHH", 0, 0, 4, 2) + bytes([0xFF, 0xC0, 0])
    bodies = [
        header + record,
        header + record[:-1],
        header + record + b"\0",
        header + b"\1" + record[1:],
    ]
    contents = [body + struct.pack(">I", zlib.crc32(body)) for body in bodies] + [
        bodies[0] + bytes(4),
        b"<html>",
    ]
    decoded_df = packed_scans.decode(
        table("content binary", *({"content": content} for content in contents))
    )
    errors = (
        "the file is cut short",
        "bytes follow the last line",
        "a line belongs to no channel",
    )
    errors += "the checksum is wrong", "not a scan file"
    expected = [
        (17.0, [2047.0, None], at("1970-01-01"), None),
        *((None, None, None, error) for error in errors),
    ]
    assert_same_rows(decoded_df.select("y", "pixels", "sensing_end", "error"), expected)
