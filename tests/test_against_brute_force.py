"""Tests that queries with no SQL equivalent match brute-force Python implementations on the same tables."""

import pytest

from skyframe.queries.registry import all_queries
from tests import brute_force
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", sorted(set(all_queries()) & set(dir(brute_force))))
def test_query_matches_brute_force(result_of, data_dir, name):
    expected = getattr(brute_force, name)(data_dir)
    assert expected
    assert_same_rows(result_of(name, data_dir), expected)
