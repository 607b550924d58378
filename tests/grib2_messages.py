"""Build synthetic GRIB2 messages following the field layout in the WMO manual."""

from __future__ import annotations

import struct

import numpy as np


def encode_signed(number: int, size: int) -> bytes:
    return (abs(int(number)) + ((1 << 8 * size - 1) if number < 0 else 0)).to_bytes(
        size, "big"
    )


def pack_bits(numbers, widths) -> bytes:
    pairs = zip(numbers, np.broadcast_to(widths, len(numbers)))
    bit_string = "".join(
        format(int(number), f"0{width}b") for number, width in pairs if width
    )
    return np.packbits(np.array(list(bit_string), np.uint8)).tobytes()


def build_section(section_number: int, body: bytes) -> bytes:
    return struct.pack(">IB", len(body) + 5, section_number) + body


def build_regular_grid_section(
    n_rows: int,
    n_columns: int,
    first_point: tuple[float, float],
    last_point: tuple[float, float],
    scan: int = 0,
) -> bytes:
    start, end = (
        b"".join(encode_signed(round(degrees * 1e6), 4) for degrees in corner)
        for corner in (first_point, last_point)
    )
    body = struct.pack(
        ">BIBBHB15xII8x", 0, n_rows * n_columns, 0, 0, 0, 6, n_columns, n_rows
    )
    return build_section(3, body + start + b"\x30" + end + bytes(8) + bytes([scan]))


def build_unstructured_grid_section(n_cells: int) -> bytes:
    return build_section(3, struct.pack(">BIBBHB20x", 0, n_cells, 0, 0, 101, 6))


def build_product_section(
    parameter=(0, 0), surface=(1, 0, 0), hours=0, member=None, statistic=None
) -> bytes:
    """Build section 4. ``surface`` is (type, scale, value); ``statistic`` is (code, duration in minutes)."""
    template = {
        (False, False): 0,
        (True, False): 1,
        (False, True): 8,
        (True, True): 11,
    }[bool(member), bool(statistic)]
    body = (
        struct.pack(">HHBBB5xBIBBI", 0, template, *parameter, 2, 1, hours, *surface)
        + b"\xff" * 6
    )
    body += bytes([3, member, 50]) if member else b""
    return build_section(
        4,
        body
        + (
            struct.pack(">7xBIBBBI5x", 1, 0, statistic[0], 2, 0, statistic[1])
            if statistic
            else b""
        ),
    )


def _packing(
    count: int, template: int, width: int, scaling: tuple[float, int, int]
) -> bytes:
    reference_value, binary_scale, decimal_scale = scaling
    scales = encode_signed(binary_scale, 2) + encode_signed(decimal_scale, 2)
    return (
        struct.pack(">IHf", count, template, reference_value)
        + scales
        + bytes([width, 0])
    )


def pack_simple(
    numbers: list[int | None], scaling=(0.0, 0, 0), same_bitmap: bool = False
) -> bytes:
    """Build sections 5 to 7 with simple packing. ``scaling`` is (reference value, binary scale, decimal scale)."""
    non_null = [number for number in numbers if number is not None]
    width = max(non_null).bit_length()
    bitmap = (
        b"\xff"
        if non_null == numbers
        else (
            b"\xfe"
            if same_bitmap
            else b"\0" + pack_bits([n is not None for n in numbers], 1)
        )
    )
    return (
        build_section(5, _packing(len(non_null), 0, width, scaling))
        + build_section(6, bitmap)
        + build_section(7, pack_bits(non_null, width))
    )


def floats(values: list[float]) -> bytes:
    return (
        build_section(5, struct.pack(">IHB", len(values), 4, 1))
        + build_section(6, b"\xff")
        + build_section(7, np.array(values, ">f4").tobytes())
    )


def pack_complex(
    numbers: list[int | None], order: int, group_lengths: list[int]
) -> bytes:
    """Build sections 5 to 7 with complex packing, spatial differencing of ``order`` and inline missing values."""
    non_null = np.array([number for number in numbers if number is not None])
    diffs = np.diff(non_null, order)
    min_diff = diffs.min() if order else 0
    extra_descriptors = (
        b"".join(encode_signed(number, 3) for number in [*non_null[:order], min_diff])
        if order
        else b""
    )
    residuals = iter([0] * order + list(diffs - min_diff))
    groups = np.split(
        np.array(
            [None if number is None else int(next(residuals)) for number in numbers]
        ),
        np.cumsum(group_lengths)[:-1],
    )

    has_missing = None in numbers
    reference_bits = 20
    references = []
    widths = []
    offsets = []
    for group in groups:
        group_values = [int(number) for number in group if number is not None]
        references.append(min(group_values, default=2**reference_bits - 1))
        widths.append(
            0
            if len(set(group)) == 1
            else (max(group_values) - references[-1] + has_missing).bit_length()
        )
        offsets += [
            2 ** widths[-1] - 1 if number is None else number - references[-1]
            for number in group
        ]
    group_descriptors = (
        pack_bits(references, reference_bits)
        + pack_bits(widths, 5)
        + pack_bits([length - 2 for length in group_lengths[:-1]] + [0], 7)
    )
    packing = _packing(len(numbers), 3 if order else 2, reference_bits, (0.0, 0, 0))
    packing += struct.pack(
        ">BB8xIBBIBIB", 1, has_missing, len(groups), 0, 5, 2, 1, group_lengths[-1], 7
    )
    packing += bytes([order, 3]) if order else b""
    return (
        build_section(5, packing)
        + build_section(6, b"\xff")
        + build_section(
            7,
            extra_descriptors
            + group_descriptors
            + pack_bits(offsets, np.repeat(widths, group_lengths)),
        )
    )


def build_message(*sections: bytes) -> bytes:
    """Build a GRIB2 message with a reference time of 06:00 on 5 March 2024."""
    body = build_section(
        1, struct.pack(">HHBBBHBBBBBBB", 7, 0, 2, 1, 1, 2024, 3, 5, 6, 0, 0, 0, 1)
    ) + b"".join(sections)
    return b"GRIB\0\0\0\2" + struct.pack(">Q", len(body) + 20) + body + b"7777"
