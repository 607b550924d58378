"""Brute-force reference implementations of queries that SQL cannot express. Each returns the expected rows."""

from __future__ import annotations

import bz2
import datetime as dt
import hashlib
import json
import math
import re
from collections import defaultdict

import numpy as np

from skyframe.operators.regridding import RegularGrid
from tests.support import read_rows, query_shared_definition

# ---- Meter API responses ----


def parse_csv_rows(body: str) -> list[list[str]]:
    """Parse RFC 4180 CSV one character at a time. Return no rows if the quoting is malformed."""
    rows, row, field, state = [], [], "", "start"
    for token in re.findall(r"\r\n|.", body + "\n", re.DOTALL):
        if state == "quoted":
            state, field = ("closed", field) if token == '"' else (state, field + token)
        elif token == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif token == ",":
            row, field, state = [*row, field], "", "start"
        elif token in ("\n", "\r\n"):
            if row or state == "closed" or field.strip(" \t"):
                rows.append([*row, field])
            row, field, state = [], "", "start"
        elif token == '"' or state == "closed":
            return []
        else:
            state, field = "plain", field + token
    return [] if state == "quoted" else rows


def _records(response: dict) -> list[dict]:
    header, *rows = (
        parse_csv_rows(response["body"]) if response["outcome"] == "ok" else []
    ) or [[]]
    return [
        defaultdict(
            lambda: None, {name: text or None for name, text in zip(header, row)}
        )
        for row in rows
    ]


def _parse_bigint(text: str | None) -> int | None:
    try:
        return int(text) if abs(int(text)) < 2**63 else None
    except (TypeError, ValueError):
        return None


def _parse_finite_float(text: str | None) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def _time(text: str | None) -> dt.datetime | None:
    try:
        time = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        time
        if len(text) == 19 and text in (time.isoformat(" "), time.isoformat("T"))
        else None
    )


def _partition_month(time: dt.datetime) -> dt.date:
    return (time - dt.timedelta(hours=12)).date().replace(day=1)


def _read_sorted_responses(folder: str, *order: str) -> list[dict]:
    return sorted(
        query_shared_definition("judged_replies", folder),
        key=lambda response: [response[name] for name in order],
    )


def _get_owned_system_ids(folder: str) -> set:
    return {
        system["ss_id"]
        for system in read_rows(folder, "pv_systems")
        if system["owner_name"] == "Passiv"
    }


def _parse_reading(record: dict) -> tuple:
    measurements = _parse_finite_float(record["energy_wh"]), _parse_finite_float(
        record["voltage"]
    )
    return _parse_bigint(record["ss_id"]), record["date"], *measurements, record["note"]


def csv_payload_parse(folder: str) -> list[tuple]:
    return [
        (response["response_id"], record_no, *_parse_reading(record))
        for response in _read_sorted_responses(folder)
        if response["endpoint"] in ("reading_integrated", "reading_integrated_5mins")
        for record_no, record in enumerate(_records(response), 1)
    ]


def meter_readings_source(folder: str) -> list[tuple]:
    latest = {
        (response["request_id"], response["slot_start"]): response
        for response in _read_sorted_responses(folder, "attempt", "response_id")
    }
    slots = [
        (slot, latest.get((slot["request_id"], slot["slot_start"])))
        for slot in query_shared_definition("request_slots", folder)
    ]
    failed_requests = {
        slot["request_id"]
        for slot, response in slots
        if not response or response["outcome"] != "ok"
    }
    return [
        (*slot.values(), record_no, *_parse_reading(record))
        for slot, response in slots
        if slot["request_id"] not in failed_requests
        for record_no, record in enumerate(_records(response), 1)
    ]


def pv_request_archive(folder: str) -> list[tuple]:
    owned_ids = _get_owned_system_ids(folder)
    return [
        (
            request_id,
            period,
            slot_start,
            ss_id,
            _time(date),
            energy,
            _partition_month(_time(date)),
        )
        for request_id, period, slot_start, _, ss_id, date, energy, _, _ in meter_readings_source(
            folder
        )
        if ss_id in owned_ids and _time(date)
    ]


def stream_pv_archive(folder: str) -> list[tuple]:
    owned_ids = _get_owned_system_ids(folder) - {None}
    latest = {}
    for response in _read_sorted_responses(folder, "received_at", "response_id"):
        period = {"reading_integrated": 30, "reading_integrated_5mins": 5}.get(
            response["endpoint"]
        )
        for ss_id, date, energy, _, _ in map(
            _parse_reading, _records(response) if period else []
        ):
            if ss_id in owned_ids and _time(date):
                latest[ss_id, period, _time(date)] = (
                    energy,
                    response["response_id"],
                    _partition_month(_time(date)),
                )
    return [key + value for key, value in latest.items()]


def system_metadata_source(folder: str) -> list[tuple]:
    rows = []
    for response in _read_sorted_responses(folder, "received_at", "response_id"):
        records = (
            _records(response)
            if response["endpoint"] == "owner_system_params_rounded"
            else []
        )
        for record_no, record in enumerate(records, 1):
            numeric_values = [
                _parse_finite_float(record[name])
                for name in ("latitude", "longitude", "kwp")
            ]
            rows.append(
                (
                    response["response_id"],
                    record_no,
                    _parse_bigint(record["ss_id"]),
                    record["owner_name"],
                    *numeric_values,
                )
            )
    return rows


def system_metadata_sync(folder: str) -> list[tuple]:
    latest, response_ids = {}, defaultdict(set)
    for response_id, _, ss_id, *metadata in system_metadata_source(folder):
        latest[ss_id] = *metadata, response_id
        response_ids[ss_id].add(response_id)
    return [
        (ss_id, *metadata, len(response_ids[ss_id]))
        for ss_id, metadata in latest.items()
        if ss_id is not None
    ]


# ---- Forecast files ----


def _decompress(url: str, content: bytes | None) -> bytes | None:
    if not url.endswith(".bz2") or content is None:
        return content
    try:
        # The sentinel is only decompressed if all preceding bytes form complete bz2 streams.
        decompressed = bz2.decompress(content + bz2.compress(b"marker"))
    except (OSError, ValueError):
        return None
    return (
        decompressed.removesuffix(b"marker")
        if content and decompressed.endswith(b"marker")
        else None
    )


def _select_successful_attempts(
    folder: str, selector, max_attempts: int
) -> dict[str, tuple[int, bytes | None]]:
    successful_attempts = defaultdict(list)
    for row in read_rows(folder, "provider_files"):
        if (
            row["status"] == 200
            and row["content"] is not None
            and row["attempt"] <= max_attempts
        ):
            successful_attempts[row["url"]].append(
                (row["attempt"], _decompress(row["url"], row["content"]))
            )
    return defaultdict(
        lambda: (0, None),
        {url: selector(attempts) for url, attempts in successful_attempts.items()},
    )


def _parse_messages(content: bytes | None) -> list[dict]:
    try:
        messages = [
            json.loads(line) for line in content.decode().split("\n") if line.strip()
        ]
        value_types = {
            type(value) for message in messages for value in message["values"] + []
        }
    except (AttributeError, KeyError, TypeError, ValueError):
        return []
    return messages if value_types <= {int, float, type(None)} else []


def _at(values: list | None, index: int) -> float | None:
    return (
        float(values[index])
        if index < len(values or []) and values[index] is not None
        else None
    )


def _cells(message: dict):
    lats = message.get("lats")
    lons = message.get("lons")
    for cell, value in enumerate(message["values"]):
        coords = (
            (_at(lats, cell // len(lons)), _at(lons, cell % len(lons)))
            if lons
            else (None, None)
        )
        yield cell, coords, None if value is None else float(np.float32(value))


def _get_run_times(folder: str, *jobs: str) -> dict[int, dt.datetime]:
    return {
        row["request_id"]: row["start_at"]
        for row in read_rows(folder, "build_requests")
        if row["job"] in jobs
    }


def bz2_extract(folder: str) -> list[tuple]:
    rows = []
    for row in read_rows(folder, "provider_files"):
        if row["status"] == 200 and row["url"].endswith(".bz2"):
            content = _decompress(row["url"], row["content"])
            summary = (
                (False, None, None)
                if content is None
                else (True, len(content), hashlib.sha256(content).hexdigest())
            )
            rows.append(
                (row["url"], row["attempt"], row["url"].split("/")[-1][:-4], *summary)
            )
    return rows


def fetch_summary(folder: str) -> list[tuple]:
    downloads = _select_successful_attempts(folder, min, 5)
    results = defaultdict(list)
    jobs = {
        row["request_id"]: row["job"] for row in read_rows(folder, "build_requests")
    }
    for file in query_shared_definition("icon_files", folder) + query_shared_definition(
        "gfs_files", folder
    ):
        results[file["request_id"]].append(downloads[file["url"]])
    rows = []
    for request_id, requested in results.items():
        fetched = [
            (attempt > 1, len(content))
            for attempt, content in requested
            if content is not None
        ]
        totals = sum(retried for retried, _ in fetched), sum(
            size for _, size in fetched
        )
        rows.append(
            (
                request_id,
                jobs[request_id],
                len(requested),
                len(fetched),
                len(requested) - len(fetched),
                *totals,
                bool(fetched),
            )
        )
    return rows


def grid_ingest(folder: str) -> list[tuple]:
    return [
        (
            url,
            message_no,
            cell,
            message["name"],
            message["level_type"],
            _at([message["level"]], 0),
            message["step_type"],
            *coords,
            value,
        )
        for url, (_, content) in _select_successful_attempts(folder, max, 99).items()
        if url.endswith((".grib2", ".grib2.bz2"))
        for message_no, message in enumerate(_parse_messages(content), 1)
        for cell, coords, value in _cells(message)
    ]


def icon_runs(folder: str, job: str, max_attempts: int = 5) -> list[tuple]:
    downloads = _select_successful_attempts(folder, min, max_attempts)
    manifest = query_shared_definition("icon_files", folder)
    rows = []
    for request_id, init_time in _get_run_times(folder, job).items():
        fetched = [
            file
            for file in manifest
            if file["request_id"] == request_id
            and downloads[file["url"]][1] is not None
        ]
        corrupt_variables = {
            file["variable"]
            for file in fetched
            if not _parse_messages(downloads[file["url"]][1])
        }
        valid_files = [
            (file, _parse_messages(downloads[file["url"]][1])[0])
            for file in fetched
            if file["variable"] not in corrupt_variables
        ]
        axes = {
            file["variable"]: message["values"]
            for file, message in valid_files
            if file["kind"] == "time-invariant"
        }
        if job == "icon_global" and len(axes) < 2:
            continue
        for file, message in valid_files:
            for cell, coords, value in (
                _cells(message) if file["kind"] != "time-invariant" else []
            ):
                coords = (
                    (_at(axes["clat"], cell), _at(axes["clon"], cell))
                    if axes
                    else coords
                )
                rows.append(
                    (
                        request_id,
                        file["variable"],
                        file["step_hours"],
                        file["level"] or 0,
                        cell,
                        init_time,
                        *coords,
                        value,
                    )
                )
    return rows


def icon_europe_run_archive(folder: str) -> list[tuple]:
    return icon_runs(folder, "icon_eu")


def icon_global_run_archive(folder: str) -> list[tuple]:
    return icon_runs(folder, "icon_global")


def great_circle_km(*degrees) -> np.ndarray:
    """Return haversine distances in km between points given as lat1, lon1, lat2, lon2 in degrees."""
    lat1, lon1, lat2, lon2 = map(np.radians, degrees)
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def nearest_on_grid(
    cell_coords: dict[int, tuple], grid: RegularGrid, max_km: float
) -> list[tuple]:
    """Return (row, column, nearest cell) for each grid point with a cell within ``max_km``."""
    cells, (lats, lons) = (
        np.array(sorted(cell_coords)),
        np.array([cell_coords[cell] for cell in sorted(cell_coords)], float).T,
    )
    grid_lons = np.round(
        grid.first_longitude + grid.step * np.arange(grid.n_longitudes), 2
    )
    matches = []
    for row in range(grid.n_latitudes):
        latitude = round(grid.first_latitude + grid.step * row, 2)
        is_candidate = (
            (np.abs(lats) <= 90)
            & np.isfinite(lons)
            & (np.abs(lats - latitude) * 100 <= max_km + 1)
        )
        if is_candidate.any():
            distances = great_circle_km(
                latitude, grid_lons[:, None], lats[is_candidate], lons[is_candidate]
            )
            min_distances = distances.min(axis=1)
            nearest_cells = cells[is_candidate][
                np.argmax(distances <= min_distances[:, None] + 1e-6, axis=1)
            ]
            matches += [
                (row, column, int(nearest_cells[column]))
                for column in np.flatnonzero(min_distances <= max_km).tolist()
            ]
    return matches


def icon_global_regrid(folder: str) -> list[tuple]:
    rows = icon_global_run_archive(folder)
    coords_by_request = defaultdict(dict)
    points = defaultdict(list)
    for request_id, *_, cell, _, latitude, longitude, _ in rows:
        coords_by_request[request_id][cell] = latitude, longitude
    for request_id, cell_coords in coords_by_request.items():
        for *point, cell in nearest_on_grid(cell_coords, RegularGrid(), 20):
            points[request_id, cell].append(point)
    return [
        (
            *field_key,
            row,
            column,
            time,
            round(-90 + 0.15 * row, 2),
            round(-180 + 0.15 * column, 2),
            cell,
            value,
        )
        for *field_key, cell, time, _, _, value in rows
        for row, column in points[field_key[0], cell]
    ]


def gfs_run_archive(folder: str) -> list[tuple]:
    name_templates = {
        "surface": "{name}_surface_{step_type}",
        "heightAboveGround": "{name}_{step_type}",
        "isobaricInhPa": "{name}",
    }
    downloads = _select_successful_attempts(folder, min, 5)
    init_times = _get_run_times(folder, "gfs")
    coords_by_key, values = {}, defaultdict(set)
    for file in query_shared_definition("gfs_files", folder):
        for message in _parse_messages(downloads[file["url"]][1]):
            variable = name_templates.get(message["level_type"], "").format(**message)
            if variable in ("", "unknown_surface_instant") or None in (
                message["name"],
                message["level"],
                message["step_type"],
            ):
                continue
            for cell, coords, value in _cells(message):
                level = message["level_type"], float(message["level"])
                key = file["request_id"], file["step_hours"], variable, *level, cell
                coords_by_key.setdefault(key, coords)
                values[key] |= {value} - {None}
    failed_requests = {
        key[0] for key, distinct_values in values.items() if len(distinct_values) > 1
    }
    return [
        (*key, init_times[key[0]], *coords, min(values[key], default=None))
        for key, coords in coords_by_key.items()
        if key[0] not in failed_requests
    ]


# ---- Images ----


def assemble_images(lines: list[dict]) -> dict[tuple, dict[tuple[int, int], float]]:
    """Return each image as a mapping from (y_idx, x_idx) to pixel value, replacing nulls with NaN."""
    images = defaultdict(dict)
    for line in lines:
        for x_idx, pixel in enumerate(line["pixels"]):
            images[line["product_id"], line["variable"]][line["y_idx"], x_idx] = (
                math.nan if pixel is None else pixel
            )
    return images


def _get_neighbours(y: int, x: int) -> list[tuple[int, int]]:
    return [(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)]


def find_missing_regions(lines: list[dict]) -> list[tuple]:
    rows = []
    for image_key, pixels in assemble_images(lines).items():
        missing = {pos for pos, pixel in pixels.items() if math.isnan(pixel)}
        while missing:
            region = [missing.pop()]
            for pos in region:
                region += missing.intersection(_get_neighbours(*pos))
                missing.difference_update(_get_neighbours(*pos))
            rows.append(
                (
                    *image_key,
                    *min(region),
                    len(region),
                    *(len(set(axis)) for axis in zip(*region)),
                )
            )
    return rows


def fill_missing_pixels(lines: list[dict], passes: int) -> list[tuple]:
    rows = []
    for image_key, pixels in assemble_images(lines).items():
        known = {pos: pixel for pos, pixel in pixels.items() if math.isfinite(pixel)}
        for pass_no in range(1, passes + 1):
            neighbour_values = {
                pos: [known[n] for n in _get_neighbours(*pos) if n in known]
                for pos in pixels
                if pos not in known
            }
            filled = {
                pos: sum(values) / len(values)
                for pos, values in neighbour_values.items()
                if values
            }
            rows += [
                (*image_key, *pos, value, pass_no) for pos, value in filled.items()
            ]
            known |= filled
        rows += [(*image_key, *pos, None, None) for pos in pixels if pos not in known]
    return rows


def missing_pixel_regions(folder: str) -> list[tuple]:
    return find_missing_regions(read_rows(folder, "sat_lines"))


def missing_pixel_fill(folder: str) -> list[tuple]:
    return fill_missing_pixels(read_rows(folder, "sat_lines"), 5)


def _reproject_point(sub_lon: float, x: float, y: float) -> tuple[float, float] | None:
    """Reproject a point from the geostationary view at 9.5 degrees east to ``sub_lon`` using a 3-D rotation."""
    height = 35_785_831
    equatorial_radius = 6_378_169
    polar_radius = 6_356_583.8
    satellite = np.array([height + equatorial_radius, 0, 0])
    radii = np.array([equatorial_radius, equatorial_radius, polar_radius])
    ray = np.array(
        [-1, math.tan(x / height), math.tan(y / height) / math.cos(x / height)]
    )
    s, r = satellite / radii, ray / radii
    point = satellite + ray * min(np.roots([r @ r, 2 * r @ s, s @ s - 1]))
    rotated = complex(*point[:2]) * np.exp(1j * math.radians(9.5 - sub_lon))
    point = np.array([rotated.real, rotated.imag, point[2]])
    line_of_sight = point - satellite
    if line_of_sight @ (point / radii**2) > 0:
        return None
    return height * math.atan2(line_of_sight[1], -line_of_sight[0]), height * math.asin(
        line_of_sight[2] / np.linalg.norm(line_of_sight)
    )


def _find_nearest(coordinates: np.ndarray, target: float) -> tuple[int, float]:
    distances = np.abs(coordinates - target)
    index = int(np.argmax(distances <= distances.min() + 0.001))
    return index, distances[index]


def _resample_pixel(
    lines: list[dict], coords: tuple[float, float] | None
) -> float | None:
    if coords is None:
        return None
    index, y_distance = _find_nearest(
        np.array([line["y"] for line in lines]), coords[1]
    )
    line = lines[index]
    if not line["pixels"]:
        return None
    index, x_distance = _find_nearest(
        line["x_first"] + np.arange(len(line["pixels"])) * line["x_step"], coords[0]
    )
    pixel = line["pixels"][index]
    is_close = max(x_distance, y_distance) <= abs(line["x_step"]) / 2 + 0.001
    return pixel if is_close and pixel is not None and not math.isnan(pixel) else None


def grid_resample(folder: str) -> list[tuple]:
    sub_lons = {
        product["product_id"]: product["sub_lon"]
        for product in read_rows(folder, "sat_products")
    }
    targets = {
        sub_lon: {
            (y, x): _reproject_point(
                sub_lon, -480_000 - 48_000 * x, 4_512_000 + 48_000 * y
            )
            for y in range(12)
            for x in range(11)
        }
        for sub_lon in set(sub_lons.values())
    }
    lines_by_image = defaultdict(list)
    for line in sorted(
        query_shared_definition("image_lines", folder), key=lambda line: line["y_idx"]
    ):
        lines_by_image[line["product_id"], line["variable"]].append(line)
    return [
        (*image_key, *target, _resample_pixel(lines, coords))
        for image_key, lines in lines_by_image.items()
        if image_key[0] in sub_lons
        for target, coords in targets[sub_lons[image_key[0]]].items()
    ]
