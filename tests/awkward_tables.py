"""Generate small synthetic input tables with a high proportion of edge cases."""

from __future__ import annotations

import bz2
import datetime as dt
import itertools
import json
import random
from dataclasses import asdict
from math import inf, nan
from pathlib import Path

from skyframe.presets import (
    CHANNELS,
    METER_ENDPOINTS,
    METER_API_ERRORS,
    SYSTEMS_ENDPOINT,
)
from skyframe.sources.tables import SCHEMAS
from tests.support import at, query_shared_definition, write_rows

MINUTE = dt.timedelta(minutes=1)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
# Boundary cases: meter year and month rollovers, the end of a leap day, and the European DST gap.
TIMESTAMPS = [
    at("2024-01-01 11:00"),
    at("2024-02-29 23:00"),
    at("2024-03-31 01:30"),
    at("2024-07-01 11:00"),
]
BAD_DATES = [
    None,
    "",
    "n/a",
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    " 2024-01-01 10:00:00",
    "2024-01-01",
]
BAD_DATES += [
    "2024-01-01 10:00:00\n",
    "2024-01-01 10:00:00Z",
    "0000-01-01 00:00:00",
    "２０２４-01-01 10:00:00",
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0]


def write_all_tables(folder: Path, seed: int = 7) -> None:
    """Write every input table, with shuffled rows."""
    rng = random.Random(seed)

    def write_tables(**tables: list[dict]) -> None:
        for name, rows in tables.items():
            write_rows(folder / f"{name}.parquet", name, rng.sample(rows, len(rows)))

    write_tables(**dict.fromkeys(SCHEMAS, []))
    products = _generate_products(rng)
    write_tables(
        pv_systems=_generate_systems(rng),
        pv_readings=_readings(rng),
        sat_products=_add_skewed_duplicates(rng, products),
        sat_lines=_add_skewed_duplicates(rng, _lines(rng, products)),
        sat_channels=[
            {**asdict(channel), "ordinal": (5 * n) % 7}
            for n, channel in enumerate(CHANNELS)
        ],
        nwp_fields=_fields(rng),
        grid_cells=_cells(),
        datasets=_generate_datasets(),
        build_requests=_generate_requests(rng),
    )
    files = [
        row
        for name in ("icon_files", "gfs_files", "cams_files")
        for row in query_shared_definition(name, folder)
    ]
    write_tables(
        pv_responses=_generate_responses(
            rng, query_shared_definition("request_slots", folder)
        ),
        provider_files=_generate_fetch_attempts(
            rng, sorted({file["url"] for file in files})
        ),
        stored_files=_generate_listing(rng, sorted({file["target"] for file in files})),
    )


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.15):
    return rng.choice(edge_cases) if rng.random() < share else default


def _add_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, and add skew by repeating one row to make up about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)


def _generate_systems(rng: random.Random) -> list[dict]:
    edge_coords = [
        (90.0, 0.0),
        (-90.0, 10.0),
        (0.0, 180.0),
        (0.05, -180.0),
        (-52.0, 179.0),
        (52.05, -1.0),
        (91.0, 0.0),
        (nan, 0.0),
    ]
    coords = (
        edge_coords
        + [(None, 1.0)]
        + [
            (rng.uniform(51.4, 52.6), rng.choice([-1.5, -1.05, -0.5]))
            for _ in range(25)
        ]
    )
    ids = [*range(20, 29), None, *range(1, 13), *range(1, 13)]
    return [
        {
            "ss_id": ss_id,
            "owner_name": (
                "Passiv"
                if ss_id in (None, 1, 2, 5)
                else rng.choice(["Passiv", "passiv", "Passiv ", None])
            ),
            "latitude": latitude,
            "longitude": longitude,
            "kwp": _maybe_edge_case(
                rng, rng.uniform(0.5, 4), *EDGE_CASE_NUMBERS, share=0.3
            ),
        }
        for ss_id, (latitude, longitude) in zip(ids, coords, strict=True)
    ]


def _readings(rng: random.Random) -> list[dict]:
    rows = []
    for ss_id, start, period in itertools.product(
        [1, 1, 1, 1, 2, 3, 5, 10, 99, None], TIMESTAMPS, (5, 30)
    ):
        for slot in range(0, 90 if period == 5 else 240, period):
            time = (
                start
                + slot * MINUTE
                + _maybe_edge_case(rng, 0 * MINUTE, MINUTE / 60, 2 * DAY, share=0.06)
            )
            rows.append(
                {
                    "ss_id": ss_id,
                    "period_mins": _maybe_edge_case(rng, period, 0, 15, share=0.01),
                    "date": _maybe_edge_case(
                        rng, time.isoformat(rng.choice(" T")), *BAD_DATES, share=0.06
                    ),
                    "energy_wh": _maybe_edge_case(
                        rng,
                        period * 8.0,
                        -3.5,
                        period * 8.0 + 1,
                        1e6,
                        *EDGE_CASE_NUMBERS,
                    ),
                    "received_at": time
                    + rng.choice(
                        [HOUR, HOUR, HOUR, -MINUTE / 7, 31 * DAY + HOUR, 200 * DAY]
                    ),
                }
            )
    return rows


def _generate_csv(rng: random.Random, records: list[dict]) -> str:
    columns = rng.sample(list(records[0]), len(records[0]))[
        : _maybe_edge_case(rng, None, -1)
    ]

    def format_field(text: str) -> str:
        needs_quotes = any(char in text for char in ',"\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [",".join(map(format_field, columns))]
    for record in records:
        fields = [format_field(record[column]) for column in columns]
        lines += [
            ",".join(_maybe_edge_case(rng, fields, fields[:-1], [*fields, "surplus"]))
        ] + _maybe_edge_case(rng, [], [""])
    body = (
        _maybe_edge_case(rng, "", "\n")
        + rng.choice(["\n", "\r\n"]).join(lines)
        + rng.choice(["", "\n", "\r\n\r\n"])
    )
    return _maybe_edge_case(
        rng, body, lines[0], body + '\n1,"never closed', body + '\n"1"2,3', share=0.08
    )


def _generate_responses(rng: random.Random, slots: list[dict]) -> list[dict]:
    def generate_number(default: float) -> str:
        return _maybe_edge_case(
            rng,
            str(default),
            "",
            "NaN",
            "inf",
            "1e2",
            "1d",
            "0x10",
            "-.5",
            "1e999",
            share=0.3,
        )

    def generate_ss_id() -> str:
        return _maybe_edge_case(
            rng, str(rng.choice([1, 1, 2, 3, 99])), "", "unset", "1.5", "+2", "9" * 20
        )

    def generate_reading(time: dt.datetime) -> dict:
        date = _maybe_edge_case(rng, time.isoformat(rng.choice(" T")), *BAD_DATES[1:])
        note = rng.choice(["", " ok ", 'a "b", c', "two\nlines\n\nand a gap"])
        return {
            "ss_id": generate_ss_id(),
            "date": date,
            "energy_wh": generate_number(rng.random()),
            "voltage": generate_number(230),
            "note": note,
        }

    def generate_system() -> dict:
        owner = rng.choice(
            ["Passiv", " Passiv", "", 'The "Made Up" Trust, Ltd', "Two\r\nLines"]
        )
        return {
            "ss_id": generate_ss_id(),
            "owner_name": owner,
            **{
                name: generate_number(rng.random())
                for name in ("latitude", "longitude", "kwp")
            },
        }

    rows = []
    metadata_slots = [{"request_id": 1, "slot_start": None, "period_mins": None}] * 8
    unmatched_slots = [
        {"request_id": 999, "slot_start": TIMESTAMPS[0], "period_mins": 5}
    ]
    for slot in sorted(slots, key=repr) + metadata_slots + unmatched_slots:
        for _ in range(_maybe_edge_case(rng, 1, 0, 2, 2, 2, 3, 3, share=0.3)):
            time = slot["slot_start"]
            body = _generate_csv(
                rng,
                [
                    generate_reading(time) if time else generate_system()
                    for _ in range(5)
                ],
            )
            rows.append(
                {
                    **slot,
                    "response_id": len(rows),
                    "endpoint": METER_ENDPOINTS.get(
                        slot["period_mins"], SYSTEMS_ENDPOINT
                    ),
                    "attempt": rng.randint(1, 2),
                    "status": _maybe_edge_case(rng, 200, None, 500, share=0.04),
                    "received_at": rng.choice(TIMESTAMPS[:2]),
                    "body": _maybe_edge_case(
                        rng,
                        body,
                        None,
                        " \r\n\t",
                        *METER_API_ERRORS.values(),
                        share=0.06,
                    ),
                }
            )
    multi_error_body = "Missing api key, Missing user id"
    return [
        *rows,
        {
            **rows[0],
            "response_id": len(rows),
            "request_id": 998,
            "endpoint": "other",
            "body": multi_error_body,
        },
    ]


def _generate_products(rng: random.Random) -> list[dict]:
    satellites = {
        1: ("seviri", 9.5),
        2: ("odegree", 0.0),
        3: ("iodc", 45.5),
        4: ("Seviri", -175.0),
    }
    edge_case_entries = [
        None,
        [],
        ["a.nat", "a.nat"],
        ["a.NAT", "a.nat.md5"],
        [None, "only.nat"],
    ]
    attribute_names = ["units", "units", "area", "Area", "_satpy_id", "time", None]
    rows = []
    for product_id in range(1, 161):
        collection = rng.choice([1, 1, 1, 2, 3, 4])
        end = (
            rng.choice(TIMESTAMPS[1:])
            + rng.randrange(30) * 2.5 * MINUTE
            + _maybe_edge_case(rng, 0 * DAY, MINUTE / 60e6)
        )
        orbit = {
            f"actual_{name}": _maybe_edge_case(
                rng, rng.random() * 1e8, *EDGE_CASE_NUMBERS
            )
            for name in ("longitude", "latitude", "altitude")
        }
        attrs = {
            "platform_name": _maybe_edge_case(rng, "Made-up 1", None),
            "start_time": _maybe_edge_case(
                rng, end, None, end + MINUTE / 600, share=0.4
            ),
            "corrected": rng.choice([True, False, None]),
            "orbital_parameters": _maybe_edge_case(rng, orbit, None),
        }
        channel_attrs = [
            {
                "variable": rng.choice(["HRV", "end", None]),
                "name": rng.choice(attribute_names),
                "value": _maybe_edge_case(rng, str(n), None),
            }
            for n in range(8)
        ]
        rows.append(
            {
                "product_id": product_id,
                "collection_id": collection,
                **dict(zip(("satellite", "sub_lon"), satellites[collection])),
                "sensing_start": end.replace(microsecond=0)
                - rng.choice([2.5, 5]) * MINUTE,
                "sensing_end": end,
                "published_at": end + rng.choice([MINUTE, HOUR, HOUR + MINUTE]),
                "entries": _maybe_edge_case(
                    rng, [f"{product_id}.nat", "about.xml"], *edge_case_entries
                ),
                "attrs": _maybe_edge_case(rng, attrs, None),
                "channel_attrs": _maybe_edge_case(rng, channel_attrs, None, [], [None]),
            }
        )
    return rows


def _lines(rng: random.Random, products: list[dict]) -> list[dict]:
    # (x_first, y_first, step) for grids that cover the quality region, align with its edges, or cross the Earth's limb.
    grids = [
        (-400_000.0, 4_450_000.0, -90_000.0),
        (-480_064.6, 4_512_606.3, -60_000.0),
        (-1_000_000.0, 4_500_000.0, 70_000.0),
    ]
    grids += [
        (-456_000.0, 4_488_000.0, -48_000.0),
        (900_000.0, 4_000_000.0, -400_000.0),
    ]
    decoded_ids = [
        product["product_id"]
        for product in products
        if product["sensing_end"].minute < 10 or product["collection_id"] == 4
    ]
    rows = []
    for index, product_id in enumerate([*decoded_ids[:28], 9999]):
        x_first, y_first, step = grids[index % len(grids)]
        is_tall = index == 0
        variables = rng.sample(
            [channel.variable for channel in CHANNELS] + ["ir_108"],
            2 if is_tall else 11,
        )
        for variable, y_idx in itertools.product(
            variables, range(300 if is_tall else 5)
        ):
            if rng.random() < (0.005 if is_tall else 0.07):
                continue
            width = (
                0
                if index == 3 and variable == "HRV"
                else _maybe_edge_case(
                    rng, 10, 0, 1, 4, 13, share=0.02 if is_tall else 0.2
                )
            )
            missing_rate = 0.7 if is_tall else [0.0, 0.05, 0.4][index % 3]
            rows.append(
                {
                    "product_id": product_id,
                    "variable": variable,
                    "y_idx": y_idx,
                    "y": y_first + y_idx * abs(step),
                    "x_first": _maybe_edge_case(
                        rng, x_first, x_first + 2 * step, share=0.05
                    ),
                    "x_step": _maybe_edge_case(rng, step, step / 4, 0.0, share=0.04),
                    "acq_time": _maybe_edge_case(
                        rng, TIMESTAMPS[index % 4] + y_idx * 10 * MINUTE, None
                    ),
                    "pixels": [
                        _maybe_edge_case(
                            rng,
                            rng.uniform(-80, 350),
                            nan,
                            None,
                            nan,
                            None,
                            inf,
                            share=missing_rate,
                        )
                        for _ in range(width)
                    ],
                }
            )
    return [
        *rows,
        {
            **rows[-1],
            "product_id": decoded_ids[1],
            "variable": "HRV",
            "y_idx": 9,
            "x_step": -300.0,
            "pixels": [1.0, nan] * 2784,
        },
    ]


def _cells() -> list[dict]:
    coords = [
        (51.9 + row / 10, -1.2 + column / 10) for row in range(3) for column in range(3)
    ]
    coords += [
        (62.0, 10.0),
        (20.0, 70.0),
        (6.0, 98.0),
        (0.0, 179.9),
        (0.0, -179.9),
        (-89.0, 0.0),
        (-89.0, 120.0),
    ]
    return [
        {"cell_id": 100 - n, "latitude": latitude, "longitude": longitude}
        for n, (latitude, longitude) in enumerate(coords)
    ]


def _fields(rng: random.Random) -> list[dict]:
    field_specs = {
        "gfs": """t surface 0 instant|prate surface 0 avg|unknown surface 0 instant|prmsl meanSea 0 instant
            |u isobaricInhPa 500 instant|t isobaricInhPa 850 instant|T isobaricInhPa 1000 instant
            |t2m heightAboveGround 2 instant|t2m heightAboveGround 80 instant""",
        "ifs": "dswrf surface 0 avg|t isobaricInhPa 850 instant",
        "ens": "t2m heightAboveGround 2 instant",
        "all missing": "t surface 0 instant",
    }
    runs = [at("2024-02-29 23:00"), at("2024-03-01 00:00"), at("2024-03-31 02:00")]
    rows = []
    for model, init_time, step, cell_id in itertools.product(
        field_specs, runs, (0, 1, 2), (100, 96, 91, 90, 89, 7)
    ):
        for spec, member in itertools.product(
            field_specs[model].split("|"), (1, 2, 3) if model == "ens" else (0,)
        ):
            variable, level_type, level, step_type = spec.split()
            if (init_time, step) == (runs[2], 1) or (init_time, variable) == (
                runs[0],
                "u",
            ):
                continue
            value = rng.uniform(0, 500)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                rows.append(
                    {
                        **{
                            "cell_id": cell_id,
                            "model": model,
                            "init_time": init_time,
                            "step_hours": step,
                            "member": member,
                        },
                        **{
                            "variable": variable,
                            "level_type": level_type,
                            "level": float(level),
                            "step_type": step_type,
                        },
                        "value": (
                            nan
                            if model == "all missing"
                            else _maybe_edge_case(
                                rng, value, value + 1, *EDGE_CASE_NUMBERS, share=0.3
                            )
                        ),
                        "delivery": (
                            rng.choice([1, 2, 3])
                            if init_time == runs[1] and step < 2
                            else 1
                        ),
                        "received_at": init_time + rng.choice([HOUR, 90 * DAY]),
                    }
                )
    return rows


def _generate_datasets() -> list[dict]:
    columns = [field.split()[0] for field in SCHEMAS["datasets"].split(",")]
    rows = [
        ("cams-europe", "week", dt.date(2025, 2, 8), 0, 2, None, False),
        ("weekly-late", "week", dt.date(2025, 5, 5), 30, 0, None, False),
        ("passiv_30min_monthly", "month", dt.date(2023, 1, 1), 12, 1, None, False),
        ("passiv_30min_yearly", "year", dt.date(2020, 1, 2), 36, 0, None, False),
        ("daily", "day", dt.date(2025, 1, 1), 0, 0, None, False),
        ("gfs-global", "month", dt.date(2025, 3, 2), 0, 0, "gfs", False),
        (
            "ifs-north",
            "month",
            dt.date(2025, 5, 1),
            0,
            3,
            "ifs",
            False,
            None,
            45.0,
            10.0,
            None,
        ),
        (
            "ens-uk",
            "month",
            dt.date(2026, 1, 1),
            0,
            0,
            "ens",
            False,
            -16.0,
            45.0,
            10.0,
            62.0,
        ),
        (
            "ens-stat-india",
            "month",
            dt.date(2025, 1, 1),
            -6,
            1,
            "ens",
            True,
            67.0,
            6.0,
            98.0,
            36.0,
        ),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _generate_requests(rng: random.Random) -> list[dict]:
    names = [dataset["dataset"] for dataset in _generate_datasets()] + [
        "passiv_5min_",
        "Passiv_5min_x",
        "unknown",
        None,
    ]
    rows = []

    def add_request(
        job: str, start: dt.datetime, duration: dt.timedelta, **overrides
    ) -> None:
        bounds = {
            "start_at": _maybe_edge_case(rng, start, None, share=0.03),
            "end_at": _maybe_edge_case(rng, start + duration, None, share=0.03),
        }
        submitted_at = _maybe_edge_case(
            rng, start + duration, start - MINUTE, start, share=0.1
        )
        rows.append(
            {
                "request_id": len(rows),
                "job": job,
                "dataset": rng.choice(names),
                "submitted_at": submitted_at,
                **bounds,
                **overrides,
            }
        )

    for _ in range(40):
        start = rng.choice(TIMESTAMPS) + rng.choice([0, 0, 7, 2.5, 1 / 60e6]) * MINUTE
        duration, period = rng.choice(
            [3, 3, 10, 30, 63, 0, -5]
        ) * MINUTE, _maybe_edge_case(rng, rng.choice([5, 30]), None, 0, 7)
        add_request("pv_readings", start, duration, period_mins=period)
        add_request(
            "sat",
            start,
            duration * 2,
            period_mins=period,
            collection_id=rng.choice([1, 1, 1, 2, 3, 77, None]),
        )
    for days in (27, 28, 31, 33, 364, 365, 366, 367):
        add_request(
            "pv_yearly",
            at("2024-01-02 12:00"),
            days * DAY,
            dataset="passiv_30min_yearly",
        )
        add_request("nwp_monthly", at("2024-03-31 00:00"), days * DAY)
    for index, job in itertools.product(
        range(9), ("icon_eu", "icon_global", "gfs", "cams")
    ):
        # Some requests repeat a run, and some fetch it into the same folder from another mirror.
        add_request(
            job,
            TIMESTAMPS[index % 4].replace(minute=0) + HOUR,
            7 * DAY,
            base_url=_maybe_edge_case(
                rng, f"https://mirror{index // 6}.example/{job}", None, share=0.05
            ),
            folder=f"/data/{job}",
            steps=_maybe_edge_case(
                rng, [6, 0, 6, None, -1, 1000], None, [], [-3], share=0.1
            ),
            variables=_maybe_edge_case(
                rng,
                ["t_2m", None, "", "ir10.8", "t", "t_2m"],
                None,
                ["", None],
                share=0.25,
            ),
            level_variables=_maybe_edge_case(
                rng,
                ["t@850", "t@500", "t@850", "u850", "t@0", "@5", "u@high", None],
                None,
                [],
                share=0.4,
            ),
        )
    return rows


def _generate_grid_file(rng: random.Random, url: str) -> bytes:
    def generate_message(
        name: str | None,
        level_type: str,
        level: float | None,
        step_type: str | None = "instant",
    ) -> dict:
        values = [
            _maybe_edge_case(rng, round(rng.uniform(-90, 90), 2), None)
            for _ in range(_maybe_edge_case(rng, 4, 0, 3, 7))
        ]
        axes = (
            {}
            if "icosahedral" in url
            else _maybe_edge_case(
                rng,
                {"lats": [52.1, 52.2], "lons": [0.1, 0.2]},
                {},
                {"lats": [1], "lons": []},
            )
        )
        return {
            "name": name,
            "level_type": level_type,
            "level": level,
            "step_type": step_type,
            **axes,
            "values": values,
        }

    messages = [
        generate_message("t", "surface", 0),
        generate_message("t", "isobaricInhPa", 850),
    ]
    if "gfs" in url:
        messages += [
            generate_message("unknown", "surface", 0),
            generate_message("prmsl", "meanSea", 0),
            generate_message("t2m", "heightAboveGround", 2, "max"),
        ]
        messages += [
            generate_message(None, "surface", 0),
            generate_message("u", "isobaricInhPa", None),
            generate_message("v", "isobaricInhPa", 500, None),
        ]
        # A longer duplicate with different axes fills the first message's nulls. One run also gets a conflicting value.
        duplicate_values = [
            5.0 if value is None else rng.choice([value, None])
            for value in messages[0]["values"]
        ]
        messages.append(
            {
                **messages[0],
                "lats": [10, 11, 12],
                "lons": [20, 21, 22],
                "values": [*duplicate_values, 6.0],
            }
        )
        if "mirror1" in url and "2024070112" in url:
            messages.append({**messages[0], "values": [*duplicate_values, 7.0]})
    payload = (
        rng.choice(["\n", "\r\n", "\n \n"]).join(map(json.dumps, messages)).encode()
        + b"\n"
    )
    corrupt_payloads = [
        payload[:-9],
        b" \n",
        payload + b'{"values": [1, "2"]}',
        payload + b'{"values": [1]} x',
        payload + b"[]",
        payload + b'{"name": "t"}',
    ]
    return _maybe_edge_case(
        rng,
        payload,
        *corrupt_payloads,
        payload + b'{"name": "\xff", "values": []}',
        b"<html>",
        share=0.05,
    )


def _generate_fetch_attempts(rng: random.Random, urls: list[str]) -> list[dict]:
    rows = []
    for url in [*urls, "no-scheme.grib2", "https://bare.example"]:
        for attempt in _maybe_edge_case(
            rng, [1], [], [1, 2, 3], [2, 5], [6], [1, 7], share=0.3
        ):
            content = (
                rng.randbytes(rng.randrange(4))
                if url.endswith(".zip")
                else _generate_grid_file(rng, url)
            )
            if url.endswith(".bz2"):
                single_stream = bz2.compress(content)
                multi_stream = bz2.compress(content[:9]) + bz2.compress(content[9:])
                content = _maybe_edge_case(
                    rng,
                    single_stream,
                    multi_stream,
                    multi_stream,
                    single_stream[:-3],
                    single_stream + b"junk",
                    b"",
                    content,
                    share=0.1,
                )
            rows.append(
                {
                    "url": url,
                    "attempt": attempt,
                    "status": _maybe_edge_case(rng, 200, None, 404, 503, share=0.08),
                    "served_at": rng.choice(TIMESTAMPS) + rng.randrange(90) * MINUTE,
                    "content": _maybe_edge_case(rng, content, None, share=0.03),
                }
            )
    return rows


def _generate_listing(rng: random.Random, targets: list[str]) -> list[dict]:
    paths = [
        target + _maybe_edge_case(rng, "", ".bz2", ".tmp", share=0.4)
        for target in rng.sample(targets, len(targets) // 2)
    ]
    icon_prefix = "/odd/icon_global_icosahedral_"
    paths += [
        f"{icon_prefix}{suffix}.grib2"
        for suffix in (
            "single-level_2024010100_003_850_T",
            "time-invariant_2024010100_003_X",
        )
    ]
    paths += [
        f"{icon_prefix}{suffix}.grib2"
        for suffix in (
            "pressure-level_2024010100_003_T",
            "pressure-level_2024010100_003_12345_T",
        )
    ]
    paths += [
        f"/odd/gfs.0p25.{run}.grib2"
        for run in (
            "2024023000.f003",
            "2024010124.f003",
            "2024010100.f004",
            "2024010100.f084",
        )
    ]
    paths += [
        "gfs.0p25.2024010100.f003.grib2",
        "/v1.2/sat/X-20240331023000.5Z.nat",
        "/sat/20240101000000.nat",
        "/sat/short.nat",
    ]
    paths += [
        "/sat/v1.2-20240101000000.nat",
        "/sat/X-20240230000000.nat",
        "/sat/X-20240101000000.NAT",
        ".nat",
    ]
    folders = itertools.product(
        ["/a", "s3://b/archive/c", ""],
        ["cams-europe", "weekly-late", "passiv_30min_yearly", "gfs-global", "unknown"],
        ["20250209", "20250505", "20210102", "20250401", "20250230"],
    )
    for root, dataset, day in folders:
        names = rng.sample(
            [
                "a.parquet",
                "B.parquet",
                "é.parquet",
                "a.parquet.tmp",
                "deeper/a.parquet",
            ],
            rng.randrange(4),
        )
        paths += [f"{root}/archive/{dataset}/{day}/{name}" for name in names]
    rows = [
        {"path": path, "n_bytes": _maybe_edge_case(rng, len(path), 0)} for path in paths
    ]
    rows += [
        {"path": f"/whole/gfs.0p25.2024033102.f{step:03d}.grib2", "n_bytes": 1}
        for step in range(0, 84, 3)
    ]
    return [
        {**row, "modified_at": rng.choice(TIMESTAMPS) + rng.randrange(90) * MINUTE}
        for row in rows
    ]
