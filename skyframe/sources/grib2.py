"""A decoder for GRIB2 files (WMO FM 92) on regular latitude-longitude and unstructured grids.

Files are first split into fields without unpacking. Spark parses the headers into columns, then filters and
repartitions the fields, so a file with hundreds of fields is unpacked in parallel and filtered-out ones are skipped.
Simple, complex (as in GFS) and IEEE packing are supported. Fields with image or CCSDS packing are
reported as errors; to decode them, wrap a GRIB library in ``grid_files.python_decoder``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    getbit,
    greatest,
    lit,
    str_to_map,
    struct,
    transform,
    translate,
    try_element_at,
    try_make_timestamp_ntz,
    try_multiply,
    when,
)

from skyframe.functions.numbers import inclusive_range
from skyframe.functions.octets import read_ieee_float, read_signed, read_unsigned
from skyframe.operators.relational import computed_once, spread
from skyframe.sources.grid_files import numbered, only_wanted
from skyframe.sources.landing import get_metadata_columns, per_file, iter_file_chunks

# Short names keyed by "discipline.category.number" (code table 4.2), and their overrides at fixed heights.
_PARAMETER_NAMES = """
    0.0.0:t 0.0.4:tmax 0.0.5:tmin 0.0.6:dpt 0.1.0:q 0.1.1:r 0.1.3:pwat 0.1.7:prate 0.1.8:tp 0.1.11:sde
    0.1.13:sdwe 0.2.2:u 0.2.3:v 0.2.8:w 0.2.22:gust 0.3.0:pres 0.3.1:prmsl 0.3.4:z 0.3.5:gh 0.4.7:dswrf
    0.4.192:dswrf 0.5.3:dlwrf 0.5.192:dlwrf 0.6.1:tcc 0.6.3:lcc 0.6.4:mcc 0.6.5:hcc 0.19.0:vis 0.191.1:tlat
    0.191.2:tlon 2.0.0:lsm"""
_PARAMETER_NAMES_AT_HEIGHT = "t@2.0:t2m dpt@2.0:d2m q@2.0:sh2 r@2.0:r2 u@10.0:u10 v@10.0:v10 u@100.0:u100 v@100.0:v100"
# Code tables 4.5 (level types), 4.10 (statistical processing) and 4.4 (time units, converted to minutes).
_LEVEL_TYPES = """
    1:surface 8:nominalTop 10:atmosphere 100:isobaricInhPa 101:meanSea 102:heightAboveSea
    103:heightAboveGround 105:hybrid 106:depthBelowLand"""
_STEP_TYPES = "0:avg 1:accum 2:max 3:min"
_UNIT_MINUTES = "0:1 1:60 2:1440 10:180 11:360 12:720"

_SECTION_COLUMNS = {
    1: "_origin",
    3: "_grid",
    4: "_product",
    5: "_packing",
    6: "_bitmap",
    7: "_data",
}
_REGULAR, _UNSTRUCTURED = 0, 101
_SIMPLE = 0
_COMPLEX = 2
_DIFFERENCED = 3
_IEEE = 4
_ABSENT, _SAME_BITMAP = 255, 254
_MICRODEGREES = 1e6
_MAX_BUFFER_BYTES = 8 << 20


def decode_grib2(files: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Decode files to the ``grid_files`` schema, adding each field's ``issued_at``, ``lead_hours`` and ``member``.

    ``wanted`` is a filter predicate that may reference any message column except ``values``.
    """
    metadata_cols = get_metadata_columns(files)
    sections_ddl = ", ".join(f"{name} binary" for name in _SECTION_COLUMNS.values())
    fields_df = per_file(
        files,
        metadata_cols,
        f"message_no int, _discipline int, {sections_ddl}, _error string",
        _split_file,
    )
    header_cols = {
        **_field_metadata(),
        "lats": _axis_coordinates(col("lats")),
        "lons": _axis_coordinates(col("lons")),
    }
    decoding_cols = {
        **_scaling_factors(),
        "_error": coalesce("_error", _unsupported_reason()),
    }
    filtered_df = only_wanted(
        computed_once(fields_df, **_extents()).withColumns(
            {**header_cols, **decoding_cols}
        ),
        wanted,
    )
    return per_file(
        spread(filtered_df),
        [*metadata_cols, "message_no", *header_cols],
        "values array<double>, error string",
        _unpack,
    )


def _split_file(file: dict) -> Iterable[dict]:
    """Split a file into fields, or return a single error record if any message is malformed.

    A file that is too large to buffer is read twice.
    """

    def read_fields() -> Iterator[dict]:
        return numbered(
            (
                field
                for message in _iter_messages(iter_file_chunks(file))
                for field in _fields(message)
            ),
            ValueError,
        )

    buffered_fields, n_bytes = [], 0
    for field in read_fields():
        if "error" in field:
            return [{"_error": field["error"]}]
        n_bytes += sum(len(field.get(name, b"")) for name in _SECTION_COLUMNS.values())
        if n_bytes <= _MAX_BUFFER_BYTES:
            buffered_fields.append(field)
    return buffered_fields if n_bytes <= _MAX_BUFFER_BYTES else read_fields()


def _iter_messages(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield each message's bytes using its declared length, followed by any bytes left in the buffer."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while (start := buffer.find(b"GRIB")) >= 0:
            end = start + max(16, int.from_bytes(buffer[start + 8 : start + 16], "big"))
            if end > len(buffer):
                break
            yield bytes(buffer[start:end])
            del buffer[:end]
        else:
            del buffer[:-3]
    yield bytes(buffer)


def _fields(content: bytes) -> Iterator[dict]:
    """Yield each data section with the sections that apply to it. Fields in a message can reuse earlier sections."""
    start = content.find(b"GRIB")
    while start >= 0:
        end = start + int.from_bytes(content[start + 8 : start + 16], "big") - 4
        if (
            content[start + 7 : start + 8] != b"\x02"
            or end < start + 16
            or content[end : end + 4] != b"7777"
        ):
            raise ValueError("a message is cut short or not of edition 2")
        field = {"_discipline": content[start + 6]}
        position = start + 16
        while position < end:
            size = int.from_bytes(content[position : position + 4], "big")
            section_no = content[position + 4]
            if size < 5 or position + size > end:
                raise ValueError("a section overruns its message")
            if section_no in _SECTION_COLUMNS and not (
                section_no == 6 and content[position + 5] == _SAME_BITMAP
            ):
                field[_SECTION_COLUMNS[section_no]] = content[
                    position : position + size
                ]
            if section_no == 7:
                yield dict(field)
            position += size
        start = content.find(b"GRIB", end)


def _look_up_code(table: str, key: Column) -> Column:
    entries = str_to_map(lit(" ".join(table.split())), lit(" "), lit(":"))
    return try_element_at(entries, key.cast("string"))


def _code_name(table: str, code: Column, prefix: str) -> Column:
    """Look up a code's name. Unknown codes fall back to ``prefix`` plus the code, so names stay distinct."""
    return coalesce(
        _look_up_code(table, code), concat(lit(prefix), translate(code, ".", "_"))
    )


def _field_metadata() -> dict[str, Column]:
    """Parse field metadata from product templates 4.0, 4.1 (ensemble), 4.8 (time interval) and 4.11 (both)."""

    def read_product(start_octet: Column | int, size: int = 1) -> Column:
        return read_unsigned("_product", start_octet, size)

    def read_minutes(unit_octet: Column | int) -> Column:
        return _look_up_code(_UNIT_MINUTES, read_product(unit_octet)).cast(
            "int"
        ) * read_product(unit_octet + 1, 4)

    is_ensemble = read_product(8, 2).isin(1, 11)
    is_interval = read_product(8, 2).isin(8, 11)
    surface_type = read_product(23)
    statistic_octet = when(is_ensemble, 50).otherwise(47)
    surface_value = when(read_product(24) == _ABSENT, 0.0).otherwise(
        read_product(25, 4) / F.pow(10.0, read_signed("_product", 24))
    )
    level = when(surface_type == 100, surface_value / 100).otherwise(surface_value)
    name = _code_name(
        _PARAMETER_NAMES,
        concat(
            col("_discipline"), lit("."), read_product(10), lit("."), read_product(11)
        ),
        "param_",
    )
    name_at_height = when(
        surface_type == 103,
        _look_up_code(_PARAMETER_NAMES_AT_HEIGHT, concat(name, lit("@"), level)),
    )
    interval_step_type = _code_name(_STEP_TYPES, read_product(statistic_octet), "stat_")
    layer_suffix = when(read_product(29) != _ABSENT, "Layer").otherwise("")
    timestamp_parts = (
        read_unsigned("_origin", octet).cast("int") for octet in range(15, 20)
    )
    return {
        "name": when(read_product(11) == _ABSENT, "unknown").otherwise(
            coalesce(name_at_height, name)
        ),
        "level_type": concat(
            _code_name(_LEVEL_TYPES, surface_type, "level_"), layer_suffix
        ),
        "level": level,
        "step_type": when(is_interval, interval_step_type).when(
            ~is_interval, "instant"
        ),
        "issued_at": try_make_timestamp_ntz(
            read_unsigned("_origin", 13, 2).cast("int"), *timestamp_parts
        ),
        "lead_hours": (
            read_minutes(18)
            + when(is_interval, read_minutes(statistic_octet + 2)).otherwise(0)
        )
        / 60,
        "member": when(is_ensemble, read_product(36)).when(~is_ensemble, 0).cast("int"),
    }


def _is_row_major_grid() -> Column:
    """Check that the grid is regular, complete and scanned in row-major order (one latitude at a time)."""
    shape_matches = try_multiply(
        read_unsigned("_grid", 31, 4), read_unsigned("_grid", 35, 4)
    ) == read_unsigned("_grid", 7, 4)
    return (
        (read_unsigned("_grid", 13, 2) == _REGULAR)
        & shape_matches
        & (read_unsigned("_grid", 72).bitwiseAND(0x3F) == 0)
    )


def _extents() -> dict[str, Column]:
    """Return the start, extent and step count of each axis for grid template 3.0, or null for other grids."""

    def build_axis(start: Column, extent: Column, count_octet: int) -> Column:
        steps = (read_unsigned("_grid", count_octet, 4) - 1).alias("steps")
        return when(
            _is_row_major_grid(),
            struct(start.alias("first"), extent.alias("extent"), steps),
        )

    first_lat = read_signed("_grid", 47, 4)
    first_lon = read_signed("_grid", 51, 4)
    direction = 1 - 2 * getbit(read_unsigned("_grid", 72), lit(7))
    lon_span = (read_signed("_grid", 60, 4) - first_lon) * direction
    # If a row crosses the prime meridian, use negative longitudes west of it.
    wrap_offset = when(lon_span < 0, 360 * _MICRODEGREES).otherwise(0)
    return {
        "lats": build_axis(first_lat, read_signed("_grid", 56, 4) - first_lat, 35),
        "lons": build_axis(
            first_lon - greatest(wrap_offset * direction, lit(0)),
            (lon_span + wrap_offset) * direction,
            31,
        ),
    }


def _axis_coordinates(axis: Column) -> Column:
    """Interpolate axis coordinates in degrees between the endpoints, since the file's increments are rounded."""
    step = axis["extent"] / greatest(axis["steps"], lit(1))
    return transform(
        inclusive_range(0, axis["steps"]),
        lambda index: (axis["first"] + step * index) / _MICRODEGREES,
    )


def _scaling_factors() -> dict[str, Column]:
    """Return the point count and the factors for decoding values as ``(_base + packed * _step) / _divisor``."""
    return {
        "_n_points": read_unsigned("_grid", 7, 4),
        "_base": read_ieee_float("_packing", 12),
        "_step": F.pow(2.0, read_signed("_packing", 16, 2)),
        "_divisor": F.pow(10.0, read_signed("_packing", 18, 2)),
    }


def _unsupported_reason() -> Column:
    grid = read_unsigned("_grid", 13, 2)
    product = read_unsigned("_product", 8, 2)
    packing = read_unsigned("_packing", 10, 2)
    return (
        when(
            (grid + product + packing + read_unsigned("_bitmap", 6)).isNull(),
            "a section is missing",
        )
        .when(
            ~_is_row_major_grid() & (grid != _UNSTRUCTURED),
            concat(lit("unsupported grid 3."), grid),
        )
        .when(
            ~product.isin(0, 1, 8, 11), concat(lit("unsupported product 4."), product)
        )
        .when(
            ~packing.isin(_SIMPLE, _COMPLEX, _DIFFERENCED, _IEEE),
            concat(lit("unsupported packing 5."), packing),
        )
    )


def _unpack(field: dict) -> list[dict]:
    if field["_error"]:
        return [{"error": field["_error"]}]
    packing = field["_packing"]
    bitmap = field["_bitmap"]
    data = field["_data"][5:]
    n_values = _number(packing, 6, 4)
    template = _number(packing, 10, 2)
    try:
        valid_mask = (
            _unpack_bit_fields(bitmap[6:], np.full(field["_n_points"], 1)) == 1
            if bitmap[5] == 0
            else None
        )
        if n_values != (field["_n_points"] if valid_mask is None else valid_mask.sum()):
            raise ValueError("the number of values does not fit the grid")
        if template == _IEEE:
            decoded = np.frombuffer(
                data, ">f4" if packing[11] == 1 else ">f8", n_values
            )
        else:
            packed = (
                _unpack_bit_fields(data, np.full(n_values, packing[19]))
                if template == _SIMPLE
                else _decode_complex_packing(packing, data)
            )
            decoded = (field["_base"] + packed * field["_step"]) / field["_divisor"]
        values = np.full(field["_n_points"], np.nan)
        values[slice(None) if valid_mask is None else valid_mask] = decoded
    except (ValueError, IndexError) as error:
        return [{"error": f"damaged field: {error}"}]
    return [{"values": values}]


def _number(section: bytes, start_octet: int, size: int = 1) -> int:
    return int.from_bytes(section[start_octet - 1 : start_octet - 1 + size], "big")


def _unpack_bit_fields(data: bytes, widths: np.ndarray) -> np.ndarray:
    """Unpack consecutive unsigned integers with the given bit widths."""
    end_bits = np.cumsum(widths, dtype=np.int64)
    if len(end_bits) and (end_bits[-1] > 8 * len(data) or widths.max() > 56):
        raise ValueError("the data section does not hold its values")
    # Use overlapping 64-bit words, one ending at each octet, so that any value can be read in a single load.
    words = np.ndarray(len(data) + 1, ">i8", bytes(8) + data, strides=1)
    return (words[(end_bits + 7) >> 3] >> (-end_bits & 7)) & (
        (1 << widths.astype(np.int64)) - 1
    )


def _decode_complex_packing(packing: bytes, data: bytes) -> np.ndarray:
    """Decode templates 5.2 (groups with their own reference value and bit width) and 5.3 (adds spatial differencing)."""
    n_values = _number(packing, 6, 4)
    n_groups = _number(packing, 32, 4)
    if n_groups == 0:
        return np.zeros(n_values)
    order, n_octets = (
        (packing[47], packing[48])
        if _number(packing, 10, 2) == _DIFFERENCED
        else (0, 0)
    )
    *initial_values, min_diff = _unpack_bit_fields(
        data, np.full(order + 1, 8 * n_octets)
    )
    position, tables = (order + 1) * n_octets, []
    for n_bits in (packing[19], packing[36], packing[46]):
        tables.append(
            _unpack_bit_fields(
                data[position:], np.full(min(n_groups, n_values), n_bits)
            )
        )
        position += (n_groups * n_bits + 7) // 8
    references = tables[0]
    widths = tables[1] + packing[35]
    lengths = tables[2] * packing[41] + _number(packing, 38, 4)
    lengths[-1] = _number(packing, 43, 4)
    if lengths.sum() != n_values:
        raise ValueError("the groups do not add up to the number of values")

    references = np.repeat(references, lengths)
    widths = np.repeat(widths, lengths)
    offsets = _unpack_bit_fields(data[position:], widths)
    # If the field has missing values, the largest one or two representable integers act as sentinels.
    distance_from_max = np.where(
        widths > 0, (1 << widths) - 1 - offsets, (1 << packing[19]) - 1 - references
    )
    valid_mask = distance_from_max >= packing[22]
    decoded = (references + offsets)[valid_mask]
    if order:
        sign_bit = 1 << (8 * n_octets - 1)
        decoded += sign_bit - min_diff if min_diff >= sign_bit else min_diff
        decoded[:order] = [
            initial_values[0],
            initial_values[-1] - 2 * initial_values[0],
        ][: min(order, len(decoded))]
        for _ in range(order):
            decoded = np.cumsum(decoded)
    values = np.full(n_values, np.nan)
    values[valid_mask] = decoded
    return values
