"""Connected components, computed locally within a task or over a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from skyframe.operators.holes import connected_components
from skyframe.workspace import scratch


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's updated root (the smallest node in its component) after adding the given edges."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def lowest_connected(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    The result has no rows for the roots themselves.
    """
    src, dst = (col(name) for name in edges.columns)
    with scratch(edges.sparkSession) as checkpoint:
        edges = checkpoint(
            edges.filter(src != dst)
            .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
            .distinct()
        )
        return connected_components(edges, graph=[])
