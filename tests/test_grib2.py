"""Round-trip tests for the GRIB2 decoder using hand-built messages."""

import random

import pytest
from pyspark.sql.functions import col

from skyframe.sources.grib2 import decode_grib2
from tests import grib2_messages as grib
from tests.support import at

THREE_CELL_GRID = grib.build_unstructured_grid_section(3)
FIELD_MESSAGE = grib.build_message(
    THREE_CELL_GRID, grib.build_product_section(), grib.pack_simple([1, 2, 3])
)
NUMBERS = [random.Random(seed).randrange(5000) for seed in range(40)] + [7] * 20
NUMBERS_WITH_NULLS = [
    None if i % 7 == 0 or 9 <= i < 14 else number for i, number in enumerate(NUMBERS)
]
GROUP_LENGTHS = [9, 5, 2, 27, 16, 1]

FILES = {
    "scaled": grib.build_message(
        THREE_CELL_GRID,
        grib.build_product_section(),
        grib.pack_simple([0, 5, 1023], scaling=(-250.0, -1, 1)),
    ),
    "constant": grib.build_message(
        THREE_CELL_GRID,
        grib.build_product_section(),
        grib.pack_simple([0, 0, 0], scaling=(2.5, 0, -2)),
    ),
    "floats": grib.build_message(
        THREE_CELL_GRID, grib.build_product_section(), grib.floats([0.5, -1.25, 1e6])
    ),
    "shared sections": grib.build_message(
        THREE_CELL_GRID,
        grib.build_product_section(),
        grib.pack_simple([1, None, 3]),
        grib.build_product_section(),
        grib.pack_simple([4, None, 6], same_bitmap=True),
    ),
    "padded": b"bulletin header" + FIELD_MESSAGE + bytes(5) + FIELD_MESSAGE,
    **{
        f"{name} of order {order}": grib.build_message(
            grib.build_unstructured_grid_section(60),
            grib.build_product_section(),
            grib.pack_complex(numbers, order, GROUP_LENGTHS),
        )
        for name, numbers in {"numbers": NUMBERS, "gaps": NUMBERS_WITH_NULLS}.items()
        for order in (0, 1, 2)
    },
    "grids": b"".join(
        grib.build_message(
            grid, grib.build_product_section(), grib.pack_simple([1] * 6)
        )
        for grid in [
            grib.build_regular_grid_section(2, 3, (90, 359.25), (89.75, 359.75)),
            grib.build_regular_grid_section(
                2, 3, (-0.5, 336.5), (0.5, 62.5), scan=0x40
            ),
            grib.build_regular_grid_section(1, 6, (0, 5), (0, 0), scan=0x80),
        ]
    ),
    "products": b"".join(
        grib.build_message(THREE_CELL_GRID, product, grib.pack_simple([1, 2, 3]))
        for product in [
            grib.build_product_section((0, 0), (103, 0, 2), hours=3),
            grib.build_product_section((2, 2), (100, 0, 85_000), hours=6, member=17),
            grib.build_product_section(
                (4, 192), (1, 255, 2**32 - 1), hours=6, statistic=(0, 180)
            ),
            grib.build_product_section(
                (9, 99), (106, 2, 5), member=2, statistic=(1, 90)
            ),
        ]
    ),
    # Intentionally invalid files for the error-handling test.
    "cut": FIELD_MESSAGE + FIELD_MESSAGE[:-6],
    "page": b"<html>",
    "null": None,
    "too few values": grib.build_message(
        grib.build_unstructured_grid_section(4),
        grib.build_product_section(),
        grib.pack_simple([1, 2, 3]),
    ),
    "no grid": grib.build_message(
        grib.build_product_section(), grib.pack_simple([1, 2, 3])
    ),
    "by columns": grib.build_message(
        grib.build_regular_grid_section(1, 3, (0, 0), (0, 2), scan=0x20),
        grib.build_product_section(),
        grib.pack_simple([1, 2, 3]),
    ),
}


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES.items(), "url string, content binary")


@pytest.fixture(scope="module")
def decoded(files):
    rows = decode_grib2(files).sort("message_no").collect()
    return lambda url, *columns: [
        tuple(row[name] for name in columns) for row in rows if row.url == url
    ]


@pytest.mark.parametrize(
    ("url", "values"),
    [
        ("scaled", [[-25.0, -24.75, 26.15]]),
        ("constant", [[250.0] * 3]),
        ("floats", [[0.5, -1.25, 1e6]]),
        ("shared sections", [[1, None, 3], [4, None, 6]]),
        ("padded", [[1, 2, 3]] * 2),
        *((f"numbers of order {order}", [NUMBERS]) for order in (0, 1, 2)),
        *((f"gaps of order {order}", [NUMBERS_WITH_NULLS]) for order in (0, 1, 2)),
    ],
)
def test_decodes_values(decoded, url, values):
    assert decoded(url, "values", "error") == [(field, None) for field in values]


def test_decodes_grid_axes(decoded):
    assert decoded("grids", "lats", "lons") == [
        ([90, 89.75], [359.25, 359.5, 359.75]),
        ([-0.5, 0.5], [-23.5, 19.5, 62.5]),
        ([0], [5, 4, 3, 2, 1, 0]),
    ]
    assert decoded("scaled", "lats", "lons") == [(None, None)]


def test_decodes_field_metadata(decoded):
    assert decoded(
        "products", "name", "level_type", "level", "step_type", "lead_hours", "member"
    ) == [
        ("t2m", "heightAboveGround", 2, "instant", 3, 0),
        ("u", "isobaricInhPa", 850, "instant", 6, 17),
        ("dswrf", "surface", 0, "avg", 9, 0),
        ("param_0_9_99", "depthBelowLand", 0.05, "accum", 1.5, 2),
    ]
    assert decoded("scaled", "issued_at") == [(at("2024-03-05 06:00"),)]


@pytest.mark.parametrize(
    ("url", "reason"),
    [
        ("cut", "cut short"),
        ("page", "no messages"),
        ("null", "no messages"),
        ("too few values", "does not fit"),
        ("no grid", "missing"),
        ("by columns", "unsupported grid"),
    ],
)
def test_invalid_files_produce_error_rows(decoded, url, reason):
    ((values, error),) = decoded(url, "values", "error")
    assert values is None and reason in error


def test_filters_fields_by_predicate(files):
    filtered = decode_grib2(
        files.filter("url = 'products'"), col("level_type") == "isobaricInhPa"
    )
    assert [row.message_no for row in filtered.collect()] == [2]
