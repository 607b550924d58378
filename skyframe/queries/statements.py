"""Load the DuckDB ``.sql`` files stored alongside the queries, which define their expected results.

A file may start with a line such as ``-- uses: dated_readings, scans``. These names refer to shared
CTE definitions in ``common/``, which the statement can reference as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_STATEMENTS_DIR = Path(__file__).parent
_COMMON_DIR = _STATEMENTS_DIR / "common"


def _resolve_definitions(sql: str) -> dict[str, str]:
    """Recursively resolve the shared definitions that ``sql`` uses and return them in dependency order."""
    uses_match = re.search(r"^-- uses: (.*)$", sql, re.MULTILINE)
    definitions = {}
    for name in uses_match[1].split(", ") if uses_match else []:
        definition = (_COMMON_DIR / f"{name}.sql").read_text()
        definitions |= {**_resolve_definitions(definition), name: definition}
    return definitions


def inline_definitions(sql: str) -> str:
    """Inline a statement's shared definitions as CTEs, so that it depends only on the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{definition})"
        for name, definition in _resolve_definitions(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_all() -> dict[str, str]:
    """Load all SQL statements, keyed by query name."""
    return {
        path.stem: inline_definitions(path.read_text())
        for path in sorted(_STATEMENTS_DIR.glob("*/*.sql"))
        if path.parent != _COMMON_DIR
    }
