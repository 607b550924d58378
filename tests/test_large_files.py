"""Tests that files are decompressed and decoded as streams, and that raw payloads are never shuffled."""

import bz2
import hashlib
import json
import random
import tracemalloc

import pytest
from pyspark.sql.functions import lit

from skyframe import storage
from skyframe.queries.registry import all_queries
from skyframe.sources import grib2, landing
from tests import grib2_messages as grib
from tests.shuffles import shuffle_reads
from tests.support import write_rows

MEGABYTE = 1 << 20


def make_compressed_message(*values: float) -> bytes:
    return bz2.compress(json.dumps({"values": values}).encode() + b"\n")


def measure_peak_megabytes(func) -> float:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / MEGABYTE
    finally:
        tracemalloc.stop()


def test_grib2_stream_splitting_handles_arbitrary_chunk_boundaries():
    def make_message(n_values: int) -> bytes:
        grid = grib.build_regular_grid_section(1, n_values, (50, 0), (50, 1))
        return b"padding" + grib.build_message(
            grid, grib.build_product_section(), grib.floats([1] * n_values)
        )

    single_byte_chunks = (bytes([octet]) for octet in make_message(2) * 3)
    assert list(grib2._iter_messages(single_byte_chunks)) == [
        make_message(2).removeprefix(b"padding")
    ] * 3 + [b""]
    file = {"content": bz2.compress(make_message(250_000)) * 60, "compressed": True}
    message_nos = []
    assert (
        measure_peak_megabytes(
            lambda: message_nos.extend(
                row["message_no"] for row in grib2._split_file(file)
            )
        )
        < 20
    )
    assert message_nos == list(range(1, 61))


def test_decompressed_file_is_written_and_hashed_in_chunks(
    table, tmp_path, monkeypatch
):
    storage.write_bytes(f"{tmp_path}/in.bz2", bz2.compress(bytes(MEGABYTE)) * 100)
    files = table("location string", {"location": f"{tmp_path}/in.bz2"})
    log = []
    # Run the task function on the driver so that tracemalloc can measure its memory usage.
    monkeypatch.setattr(
        landing,
        "per_file",
        lambda df, keep_cols, added_schema, func: func(df.first().asDict()),
    )
    assert (
        measure_peak_megabytes(
            lambda: log.extend(landing.extract_files(files, tmp_path, lit("out")))
        )
        < 20
    )
    assert (log[0]["n_bytes"], log[0]["sha256"]) == (
        100 * MEGABYTE,
        hashlib.sha256(bytes(100 * MEGABYTE)).hexdigest(),
    )
    assert (tmp_path / "out").stat().st_size == 100 * MEGABYTE


@pytest.mark.parametrize(
    "name", ["grid_ingest", "csv_payload_parse", "native_scan_ingest"]
)
def test_raw_payloads_are_not_shuffled(spark, tmp_path, name):
    randbytes = random.Random(1).randbytes
    files = [
        {"url": f"{i}.grib2.bz2", "product_id": i, "status": 200} for i in range(4)
    ]
    attempts = [
        file | {"attempt": attempt, "content": randbytes(10**5)}
        for file in files
        for attempt in (1, 2)
    ]
    responses = [
        {
            "endpoint": "reading_integrated",
            "status": 200,
            "body": f"note\n{randbytes(10**5).hex()}",
        }
    ]
    tables = {
        "provider_files": attempts,
        "scan_files": attempts,
        "pv_responses": responses,
        "sat_products": [],
    }
    for table_name, rows in tables.items():
        write_rows(tmp_path / f"{table_name}.parquet", table_name, rows)
    with shuffle_reads(spark, tmp_path / "log") as reads:
        all_queries()[name](spark, str(tmp_path)).collect()
    assert reads and sum(read.n_bytes for read in reads) < 20_000
