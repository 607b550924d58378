"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from skyframe.queries.registry import all_queries


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["image_null_fraction", "channel_bounds", "scan_axis_coords"]
)
def test_pixels_are_reduced_before_any_shuffle(plan, name):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(name))
    assert exchange_inputs and not any(
        re.search(r"\bpixels#", columns) for columns in exchange_inputs
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("roi_slice", "GreaterThanOrEqual(y,"),
        ("channel_stack", "In(variable,"),
        ("cube_merge", "EqualTo(model,gfs)"),
    ],
)
def test_predicates_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


@pytest.mark.parametrize("name", ["new_scans", "source_day_coverage"])
def test_scan_metadata_queries_prune_pixels_column(plan, name):
    assert "pixels" not in plan(name)
