"""Tests for column expressions against known values, pandas and NumPy."""

import datetime as dt
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from skyframe.functions import names, octets, pixels, times
from skyframe.operators.meter_requests import parse_csv_records
from skyframe.operators.relational import create_local_table
from tests.brute_force import parse_csv_rows
from tests.support import assert_same_rows, at


def evaluate(spark, data_type: str, values: list, expression) -> list:
    """Evaluate an expression on column ``v`` for each value and return the results in input order."""
    df = create_local_table(spark, ({"v": value} for value in values), f"v {data_type}")
    return df.select(expression).toArrow()[0].to_pylist()


def test_scan_time_and_slot_rounding_matches_pandas(spark):
    timestamps = pd.date_range("2024-03-31 01:00", periods=120, freq="75s").append(
        pd.date_range("1969-12-31 23:50", periods=9, freq="150s")
    )
    timestamps = timestamps.append(
        [timestamps + pd.Timedelta("1us"), timestamps - pd.Timedelta("1us")]
    )
    for expression, expected in [
        (times.scan_time("v"), timestamps.round("5min")),
        (times.truncate_to_hour("v"), timestamps.floor("h")),
        (
            times.slot_start(times.next_slot_number("v", 30), 30),
            timestamps.ceil("30min"),
        ),
    ]:
        assert evaluate(spark, "timestamp_ntz", list(timestamps), expression) == list(
            expected
        )


def test_meter_month_boundary_is_at_noon(spark):
    timestamps = [at("2024-02-01 11:59:59"), at("2024-02-01 12:00")]
    assert evaluate(spark, "timestamp_ntz", timestamps, times.month_of("v", 12)) == [
        dt.date(2024, 1, 1),
        dt.date(2024, 2, 1),
    ]


def test_timezone_aware_arguments_are_converted_to_utc(spark):
    assert evaluate(
        spark, "int", [0], times.time_literal(at("2024-06-01 12:00+05:30"))
    ) == [at("2024-06-01 06:30")]


def test_rescale_clips_values_and_returns_null_for_missing_pixels(spark):
    values = [-5.0, 10.0, 15.0, 30.0, 99.0, float("inf"), float("nan"), None]
    rescaled = evaluate(
        spark, "float", values, pixels.rescale(col("v"), lit(10.0), lit(30.0))
    )
    assert rescaled == [0, 0, 0.25, 1, 1, 1, None, None]


def test_float16_rounding_matches_numpy_at_and_near_ties(spark):
    float16_values = (
        np.arange(0x3C01, dtype=np.uint16).view(np.float16).astype(np.float32)
    )
    ties = (float16_values[1:] + float16_values[:-1]) / 2
    values = np.concatenate(
        [float16_values, ties, np.nextafter(ties, 0), np.nextafter(ties, 1)]
    )
    rounded = (
        spark.createDataFrame(pa.table({"v": values}))
        .select(pixels.to_half(col("v")))
        .toArrow()[0]
    )
    np.testing.assert_array_equal(rounded, values.astype(np.float16))


@pytest.mark.parametrize(("size", "code"), [(4, ">f"), (8, ">d")])
def test_read_ieee_float_matches_struct_unpack(spark, size, code):
    packed = [
        struct.pack(code, number)
        for number in (0.0, 1.0, -273.15, 3.0004032, 1e-40, -1e30)
    ]
    decoded = evaluate(
        spark,
        "binary",
        [b"?" + raw for raw in packed],
        octets.read_ieee_float("v", 2, size),
    )
    assert decoded == [struct.unpack(code, raw)[0] for raw in packed]


@pytest.mark.parametrize(
    ("dataset", "start", "end", "path"),
    [
        (
            "passiv_30min_monthly",
            "2024-03-01 12:00",
            "2024-04-01 12:00",
            "2024/03/202403_30min.parquet",
        ),
        (
            "passiv_5min_yearly",
            "2024-01-02 12:00",
            "2025-01-02 12:00",
            "2024/2024_5min.parquet",
        ),
        (
            "air",
            "2024-03-05 06:00",
            "2024-03-06 07:08:09",
            "2024/03/05/20240305T060000_20240306T070809_air.pq",
        ),
    ],
)
def test_window_paths(spark, dataset, start, end, path):
    bounds = (times.time_literal(at(bound)) for bound in (start, end))
    assert evaluate(spark, "string", [dataset], names.window_path("v", *bounds)) == [
        path
    ]


_CSV_TOKENS = st.sampled_from(
    ["x", "é", " ", ",", ",", '"', '""', '"a,\nb"', "\n", "\r\n"]
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_CSV_TOKENS, max_size=10).map("".join), min_size=150, max_size=150
    )
)
def test_csv_parsing_matches_reference_parser(spark, payloads):
    bodies = [f'b,"a"\n{payload}' for payload in payloads]
    df = create_local_table(
        spark,
        ({"n": n, "body": body} for n, body in enumerate(bodies)),
        "n int, body string",
    )
    expected = [
        (n, row_number, (row[1:] or [""])[0] or None, row[0] or None)
        for n, body in enumerate(bodies)
        for row_number, row in enumerate(parse_csv_rows(body)[1:], 1)
    ]
    assert_same_rows(parse_csv_records(df, ["a", "b"]), expected)


def test_csv_parsing_handles_megabyte_bodies(table):
    body = "a,b\n" + '1,"x ""y"" z"\n' * 100_000 + '2,"' + '""' * 200_000 + '"'
    lengths = (
        parse_csv_records(table("body string", {"body": body}), ["a", "b"])
        .groupBy("a", length("b"))
        .count()
    )
    assert_same_rows(lengths, [("1", 7, 100_000), ("2", 200_000, 1)])
