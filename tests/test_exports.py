"""Tests that exported Zarr stores match the source cubes when read according to the Zarr specification."""

import hashlib
import json
import math
import zipfile
from pathlib import Path

import numpy as np
import zstandard

from skyframe.operators import cubes, imagery
from skyframe.plans import image_stores, scan_archives
from skyframe.presets import CHANNELS
from skyframe.sources.archive import Archive
from tests.support import at, with_row_counter, query_shared_definition


def open_store(store: Path) -> dict[str, np.ndarray]:
    """Read all arrays in a store, asserting that its metadata is consolidated and its dimensions are consistent."""
    metadata = json.loads((store / ".zmetadata").read_text())["metadata"]
    assert all(
        json.loads((store / name).read_text()) == document
        for name, document in metadata.items()
    )
    arrays, dim_lengths = {}, {}
    for name in (
        key.removesuffix("/.zarray") for key in metadata if key.endswith("/.zarray")
    ):
        shape, chunks, dtype, fill_value = (
            metadata[f"{name}/.zarray"][key]
            for key in ("shape", "chunks", "dtype", "fill_value")
        )
        dims = metadata[f"{name}/.zattrs"]["_ARRAY_DIMENSIONS"]
        assert [
            dim_lengths.setdefault(dim, length)
            for dim, length in zip(dims, shape, strict=True)
        ] == shape
        if not shape:
            arrays[name] = np.frombuffer(
                zstandard.decompress((store / name / "0").read_bytes()), dtype
            ).reshape(())
            continue
        padded = np.full(np.add(shape, chunks), fill_value or 0, dtype)
        for file in (store / name).glob("[0-9]*"):
            chunk_slices = tuple(
                slice(int(n) * size, (int(n) + 1) * size)
                for n, size in zip(file.name.split("."), chunks, strict=True)
            )
            if all(
                dim_slice.start < length
                for dim_slice, length in zip(chunk_slices, shape)
            ):
                padded[chunk_slices] = np.frombuffer(
                    zstandard.decompress(file.read_bytes()), dtype
                ).reshape(chunks)
        arrays[name] = padded[tuple(map(slice, shape))]
    return arrays


def open_stores(root: Path) -> dict[str, dict[str, np.ndarray]]:
    return {
        str(store.relative_to(root)): open_store(store)
        for store in root.glob("*/*.zarr")
    }


def read_dimensions(store: Path, array_name: str) -> list[str]:
    return json.loads((store / array_name / ".zattrs").read_text())["_ARRAY_DIMENSIONS"]


def index_of(axis: np.ndarray, value) -> int:
    return list(axis).index(value)


def test_exported_image_stores_match_normalised_lines(spark, awkward, tmp_path):
    inputs = awkward["sat_products"], awkward["sat_lines"]
    lines = scan_archives.build_scan_archive(
        *inputs, tmp_path / "in", channel_group=None
    ).archive.read()
    attributes = scan_archives.open_attributes_archive(spark, tmp_path / "in").read()
    write_report = image_stores.export_images(
        lines, attributes, CHANNELS, tmp_path / "out", chunk_lines=64
    ).collect()
    stores = open_stores(tmp_path / "out")
    assert sum(row.n_bytes for row in write_report) == sum(
        file.stat().st_size for file in (tmp_path / "out").glob("*/*/*/[0-9]*")
    )

    for line in query_shared_definition("normalised_lines", awkward.folder):
        suffix = {1: "", 2: "_odegree", 3: "_iodc", 4: "_Seviri"}[line["collection_id"]]
        store = stores[
            f"{line['collection_id']}/{line['partition_month']:%Y-%m}_{line['channel_group']}{suffix}.zarr"
        ]
        time_idx = index_of(
            store["time"].view("datetime64[ns]"), np.datetime64(line["scan_time"])
        )
        stored_pixels = store["data"][
            time_idx,
            line["y_idx"],
            : len(line["pixels"]),
            index_of(store["variable"], line["variable"]),
        ]
        np.testing.assert_array_equal(stored_pixels, np.array(line["pixels"], float))
        assert (
            store["y_geostationary_coordinates"][time_idx, line["y_idx"]] == line["y"]
        )
        stored_pixels[:] = np.nan
    assert all(
        store["data"].dtype == np.float16 and np.isnan(store["data"]).all()
        for store in stores.values()
    )
    assert all((np.diff(store["time"]) > 0).all() for store in stores.values())
    for name, store in stores.items():
        end_time = json.loads((tmp_path / "out" / name / ".zattrs").read_text())[
            "end_time"
        ]
        assert np.datetime64(end_time) == store["time"].view("datetime64[ns]")[-1]

    assert image_stores.export_images(
        lines, attributes, CHANNELS, tmp_path / "out"
    ).isEmpty()


def test_append_processes_only_new_scans(table, tmp_path, monkeypatch):
    (hrv,) = (channel for channel in CHANNELS if channel.variable == "HRV")
    product = {
        "collection_id": 1,
        "satellite": "iodc",
        "entries": ["a.nat"],
        "sensing_start": at("2024-03-01"),
    }
    products = table(
        "sat_products",
        *(
            product | {"product_id": n, "sensing_end": at(f"2024-03-0{n}")}
            for n in (1, 2)
        ),
    )
    # Above 0.5, every other value is a rounding tie between two float16 values.
    fractions = np.arange(4097) / 4096
    line = {"variable": "HRV", "y_idx": 0, "y": 0, "x_first": 0, "x_step": -1}
    line |= {"pixels": (hrv.minimum + fractions * (hrv.maximum - hrv.minimum)).tolist()}
    lines = table("sat_lines", *(line | {"product_id": n} for n in (1, 2)))
    store = tmp_path / "1/2024-03_hrv_iodc.zarr"

    image_stores.append_scans(products.filter("product_id = 1"), lines, tmp_path)
    mtimes_before = {
        file: file.stat().st_mtime_ns
        for file in [store / ".zgroup", *store.glob("*/.zattrs")]
    }
    write_report = image_stores.append_scans(products, lines, tmp_path)
    assert {file: file.stat().st_mtime_ns for file in mtimes_before} == mtimes_before
    expected_pixels = (
        imagery.normalise_lines(imagery.with_channel_bounds(lines, CHANNELS))
        .first()
        .pixels
    )
    assert open_store(store)["data"].reshape(2, -1).tolist() == [expected_pixels] * 2

    monkeypatch.setattr(
        image_stores,
        "extend_stores",
        lambda *_: pytest.fail("a replay has nothing to write"),
    )
    replay_report = image_stores.append_scans(products, lines, tmp_path)
    assert replay_report.isEmpty() and replay_report.dtypes == write_report.dtypes


def test_export_reads_archive_with_many_small_partitions_once(spark, table, tmp_path):
    base_row = {
        "channel_group": "hrv",
        "partition_month": at("2024-03-01").date(),
        "scan_time": at("2024-03-05"),
    }
    base_row |= {
        "variable": "HRV",
        "satellite": "iodc",
        "x_first": 0.1,
        "x_step": -1,
        "y_idx": 0,
        "y": 0,
    }
    rows = (
        base_row | {"collection_id": n, "product_id": n, "pixels": [n]}
        for n in range(20)
    )
    archive = Archive(spark, tmp_path / "in", scan_archives.NORMALISED_LAYOUT)
    archive.replace(table(archive.layout.schema, *rows))
    lines, n_read = with_row_counter(archive.read())
    image_stores.export_images(
        lines, table(scan_archives.ATTRIBUTES_LAYOUT.schema), CHANNELS, tmp_path / "out"
    )
    stores = open_stores(tmp_path / "out").values()
    assert (
        sorted(store["data"].item() for store in stores) == list(range(20))
        and n_read.value == 20
    )
    assert {store["x_geostationary_coordinates"].item() for store in stores} == {0.1}
