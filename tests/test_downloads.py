"""Tests for download manifests and for fetching files into the landing zone."""

import bz2
import datetime as dt
import io
import urllib.error
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from skyframe.operators import manifests
from skyframe.sources import landing
from tests.support import assert_same_rows

DAY = dt.date(2024, 3, 5)


def landed(root: Path) -> dict[str, bytes]:
    files = (
        path
        for path in root.rglob("*")
        if path.is_file() and "_reports" not in path.parts
    )
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def test_requests_without_variables_are_rejected(table):
    variable_configs = [
        {},
        {"variables": ["", None], "level_variables": ["t850"]},
        {"level_variables": ["t@850"]},
    ]
    requests_df = table(
        "build_requests",
        *(
            {"request_id": i, "job": "icon_eu", **config}
            for i, config in enumerate(variable_configs)
        )
    )
    assert_same_rows(
        manifests.icon_requests_without_variables(requests_df).select("request_id"),
        [(0,), (1,)],
    )


def test_extract_skips_corrupt_files_and_reports_errors(table, tmp_path):
    compressed = bz2.compress(b"text")
    # All but the first two are deliberately corrupt.
    contents = {
        "one": compressed,
        "two": compressed * 2,
        "cut": compressed[:-4],
        "trailing": compressed + b"junk",
        "null": None,
    }
    files_df = table(
        "name string, content binary",
        *({"name": name, "content": content} for name, content in contents.items())
    )
    log = landing.extract_files(files_df, tmp_path, col("name")).collect()
    assert {row.name: row.error for row in log if not row.ok} == {
        "cut": "bzip2 stream is cut short",
        "trailing": "not a bzip2 stream",
        "null": "no content",
    }
    assert landed(tmp_path) == {"one": b"text", "two": b"texttext"}
