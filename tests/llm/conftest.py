"""Shared fixtures for the text operator tests."""

from __future__ import annotations

import pytest

from skyframe.operators.relational import create_local_table


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text)`` pairs."""

    def create_documents(rows):
        pairs = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        return create_local_table(
            spark,
            [{"doc_id": i, "text": text} for i, text in pairs],
            "doc_id bigint, text string",
        )

    return create_documents
