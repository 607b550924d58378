"""Helpers for comparing results."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyframe.queries import statements
from skyframe.sources.tables import SCHEMAS


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 string into a datetime."""
    return dt.datetime.fromisoformat(text)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement on DuckDB with the input tables registered as views."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(conn.sql(statement))


def query_shared_definition(name: str, data_dir: str | Path) -> list[dict]:
    """Return the rows of the shared SQL definition ``name``."""
    return run_sql(
        statements.inline_definitions(f"-- uses: {name}\nSELECT * FROM {name}\n"),
        data_dir,
    ).to_pylist()


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the schema of the input table ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def collect_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that two results contain the same rows in any order, within floating-point tolerance."""
    if isinstance(expected, pa.Table):
        actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    return repr(exact_values), repr(
        [
            f"{value + 0.0:.6g}" if isinstance(value, float) else value is None
            for value in row
        ]
    )


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented DataFrame and an accumulator counting the rows read across all scans of it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.where(
            udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()()
        ),
        rows_read,
    )


def data_files(root: str | Path) -> dict[Path, int]:
    """Map each Parquet file in an archive to its modification time, excluding reports."""
    root = Path(str(root).removeprefix("file:"))
    return {
        path: path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
        if "_reports" not in path.parts
    }
