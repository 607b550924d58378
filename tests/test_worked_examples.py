"""Tests for report queries on small inputs with hand-calculated expected results."""

import datetime as dt
import math

import pytest

from skyframe.queries.registry import all_queries
from tests.support import assert_same_rows, at, write_rows

MARCH = dt.date(2024, 3, 1)
CALENDAR = {
    "dataset": "pv_monthly",
    "unit": "month",
    "offset_hours": 12,
    "lag_windows": 1,
}
POINT = {
    "model": "m",
    "member": 0,
    "level_type": "isobaricInhPa",
    "step_type": "instant",
    "cell_id": 7,
}


def make_timestamp(time: str) -> dt.datetime:
    return at(f"2024-03-05 {time}")


def make_product(product_id: int, start: str, **overrides) -> dict:
    times = {
        "sensing_start": make_timestamp(start),
        "sensing_end": make_timestamp(start),
        "published_at": make_timestamp(start),
    }
    return {
        "product_id": product_id,
        "collection_id": 1,
        "satellite": "iodc",
        **times,
        **overrides,
    }


def make_request(
    job: str, start: str, end: str, period_mins: int, request_id: int = 1
) -> dict:
    window = {
        "start_at": make_timestamp(start),
        "end_at": make_timestamp(end),
        "submitted_at": at("2025-01-01"),
    }
    return {
        "request_id": request_id,
        "job": job,
        "collection_id": 1,
        "period_mins": period_mins,
        **window,
    }


def field(
    init_time: str,
    step_hours: int,
    value: float | None,
    variable: str = "t",
    level: float = 500,
    delivery: int = 1,
) -> dict:
    attributes = {
        "variable": variable,
        "level": level,
        "delivery": delivery,
        "value": value,
    }
    return {
        **POINT,
        "init_time": make_timestamp(init_time),
        "received_at": make_timestamp(init_time),
        "step_hours": step_hours,
        **attributes,
    }


def make_reading(
    period_mins: int, time: str, energy_wh: float, received: str = "2024-03-06"
) -> dict:
    payload = {
        "date": f"2024-03-05 {time}:00",
        "energy_wh": energy_wh,
        "received_at": at(received),
    }
    return {"ss_id": 1, "period_mins": period_mins, **payload}


def line(product_id: int, pixels: list, variable: str = "VIS006") -> dict:
    grid = {"y_idx": 0, "y": 5e6, "x_first": -4e5, "x_step": -25e4}
    return {"product_id": product_id, "variable": variable, "pixels": pixels, **grid}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        for table_name, rows in tables.items():
            write_rows(tmp_path / f"{table_name}.parquet", table_name, rows)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def test_slots_start_at_the_next_multiple_of_the_period(run):
    requests = [
        make_request("pv_readings", "00:07", "01:10", 30),
        make_request("pv_readings", "00:07", "00:10", 30, 2),
    ]
    slots_df = run("time_ticks", build_requests=requests).select(
        "request_id", "slot_start"
    )
    assert_same_rows(
        slots_df,
        [
            (1, make_timestamp("00:30")),
            (1, make_timestamp("01:00")),
            (2, make_timestamp("00:30")),
        ],
    )


def test_year_starting_2_january_overlaps_13_monthly_partitions(run):
    request = {
        "request_id": 1,
        "dataset": "pv_yearly",
        "start_at": at("2023-01-02"),
        "end_at": at("2024-01-02"),
    }
    months_df = run("partition_overlap", build_requests=[request], datasets=[CALENDAR])
    assert_same_rows(
        months_df.groupBy("wholly_inside").count(), [(True, 11), (False, 2)]
    )


def test_catalog_search_and_scan_window_match(run):
    products = [
        make_product(4, "00:00"),
        make_product(3, "00:00"),
        make_product(3, "00:00"),
        make_product(2, "00:14"),
        make_product(1, "01:00"),
    ]
    tables = {
        "sat_products": products,
        "build_requests": [make_request("sat", "00:00", "01:00", 15)],
    }
    results_df = run("catalog_search", **tables).select(
        "product_id", "position", "n_results"
    )
    assert_same_rows(results_df, [(3, 1, 3), (4, 2, 3), (2, 3, 3)])
    expected_matches = [
        ("00:00", 3, 3),
        ("00:15", 3, 2),
        ("00:30", 0, None),
        ("00:45", 0, None),
    ]
    assert_same_rows(
        run("scan_window_match"),
        [(1, make_timestamp(time), *rest) for time, *rest in expected_matches],
    )


def test_scans_are_batched_by_count_not_time(run):
    products = [
        make_product(n, time)
        for n, time in enumerate(["00:00", "00:15", "00:16", "03:00", "09:30", "09:45"])
    ]
    batches_df = run("hourly_batches", sat_products=products).select(
        "batch_no", "position", "is_short"
    )
    assert_same_rows(
        batches_df, [(0, position, False) for position in range(4)] + [(1, 0, True)]
    )


def test_stored_scan_is_not_overwritten_and_can_be_read_by_region(run):
    late_arriving_product = make_product(
        2, "00:01", published_at=make_timestamp("09:00")
    )
    products = [
        make_product(1, "00:02"),
        late_arriving_product,
        make_product(3, "00:15", published_at=make_timestamp("09:00")),
    ]
    lines = [line(1, [1, 2, math.nan, 4]), line(2, [5], "HRV"), line(3, [6, 7], "HRV")]
    scans_df = run("cube_append", sat_products=products, sat_lines=lines).select(
        "product_id", "batch_no", "n_pixels"
    )
    assert_same_rows(scans_df, [(1, 1, 4), (3, 2, 2)])
    pixels_df = run("cube_scan").select("x_idx", "x_geostationary", "value")
    assert_same_rows(pixels_df, [(1, -650_000.0, 2.0), (2, -900_000.0, None)])


def test_reports_on_two_forecast_runs(run):
    first_run_fields = [
        field("00:00", 6, 10),
        field("00:00", 6, None),
        field("00:00", 12, 1, "u", 850),
    ]
    first_run_fields += [field("00:00", 12, 3, "u", 850, delivery=2)]
    conflicts_df = run(
        "cube_conflicts", nwp_fields=[*first_run_fields, field("06:00", 0, 13)]
    )
    assert_same_rows(
        conflicts_df.select("variable", *conflicts_df.columns[-4:]),
        [("u", 2, 1.0, 3.0, False)],
    )
    assert_same_rows(
        run("cube_sort").select(
            "step_hours", "value", "step_idx", "level_idx", "position"
        ),
        [(6, 10.0, 0, 0, 0), (12, None, 1, 1, 1), (0, 13.0, 0, 0, 0)],
    )
    assert_same_rows(
        run("run_completeness"),
        [
            ("m", make_timestamp("00:00"), 3, 2, ["t"], [0]),
            ("m", make_timestamp("06:00"), 3, 1, ["t", "u"], [6, 12]),
        ],
    )
    assert_same_rows(
        run("latest_forecast").select("variable", "valid_time", "step_hours", "value"),
        [
            ("t", make_timestamp("06:00"), 0, 13.0),
            ("u", make_timestamp("12:00"), 12, 3.0),
        ],
    )
    assert_same_rows(
        run("forecast_lead_error"),
        [("m", "t", "isobaricInhPa", 500.0, 6, 1, -3.0, 3.0, 3.0)],
    )


def test_backfill_plan_skips_stored_months_and_lag_window(run):
    file_sizes = {"20250201/a.parquet": 9, "20250301/a.parquet": 0}
    listing = [
        {"path": f"/site/archive/pv_monthly/{name}", "n_bytes": size}
        for name, size in file_sizes.items()
    ]
    plan_df = run(
        "backfill_plan",
        stored_files=listing,
        datasets=[{**CALENDAR, "start_date": dt.date(2025, 2, 1)}],
    )
    expected = [
        (at("2025-03-01 12:00"), "unfinished"),
        (at("2025-04-01 12:00"), "absent"),
    ]
    assert_same_rows(plan_df.select("window_start", "reason"), expected)


def test_reports_on_one_half_hour_of_readings(run):
    readings = [make_reading(5, f"10:{minute:02}", 10) for minute in range(0, 30, 5)]
    readings += [
        make_reading(30, "10:00", 99),
        make_reading(30, "10:10", 61, received="2024-04-05 10:10"),
    ]
    completeness_df = run("pv_daily_completeness", pv_readings=readings).drop(
        "ss_id", "day"
    )
    assert_same_rows(
        completeness_df, [(5, 6, 6, 6 / 288, 60.0), (30, 2, 1, 1 / 48, 61.0)]
    )
    assert_same_rows(
        run("pv_period_reconcile"), [(1, make_timestamp("10:00"), 61.0, 6, 60.0, True)]
    )
    assert_same_rows(
        run("late_arrival_report"),
        [(5, MARCH, 6, 0, 0, 14 * 3600), (30, MARCH, 2, 1, 0, 31 * 86400)],
    )
