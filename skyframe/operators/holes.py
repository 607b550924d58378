"""Detect and fill regions of missing pixels (holes) in images."""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    least,
    shiftright,
)

from skyframe.functions.numbers import is_missing
from skyframe.operators.bands import BAND_LINES, FlatBands, to_bands
from skyframe.operators.imagery import IMAGE_KEY, LINE_KEY
from skyframe.operators.relational import look_up, map_batches
from skyframe.workspace import materialize, scratch


def fill_holes(
    lines: DataFrame, passes: int = 5, band_lines: int = BAND_LINES
) -> DataFrame:
    """Iteratively fill missing pixels, working inwards from the boundary of each hole.

    Each pass sets every missing pixel that has a valid neighbour to the mean of its valid neighbours. Returns
    one row per originally missing pixel, with its ``value`` and ``fill_round``, both null if it remains unfilled.
    Values propagate one line per pass, so padding bands by ``passes`` lines lets all passes share one shuffle.
    """
    bands = to_bands(lines, band_lines, above=passes, below=passes)
    fill_batch = functools.partial(_fill_bands, passes=passes, band_lines=band_lines)
    return map_batches(
        bands,
        IMAGE_KEY,
        "y_idx int, x_idx int, value double, fill_round int",
        fill_batch,
    )


def _fill_bands(batch: pa.RecordBatch, passes: int, band_lines: int):
    flat = FlatBands(batch)
    missing_idx = np.flatnonzero(~np.isfinite(flat.values))
    # Append a NaN sentinel to represent out-of-bounds neighbours.
    values = np.append(flat.values.astype(np.float64), np.nan)
    sentinel_idx = len(flat.values)
    values[missing_idx] = np.nan
    line_idx = np.searchsorted(flat.starts, missing_idx, side="right") - 1
    x_idx = missing_idx - flat.starts[line_idx]

    def get_vertical_neighbours(
        other_line: np.ndarray, is_adjacent: np.ndarray
    ) -> np.ndarray:
        return np.where(
            is_adjacent & (x_idx < flat.lengths[other_line]),
            flat.starts[other_line] + x_idx,
            sentinel_idx,
        )

    neighbour_idx = np.stack(
        [
            np.where(x_idx > 0, missing_idx - 1, sentinel_idx),
            np.where(x_idx + 1 < flat.lengths[line_idx], missing_idx + 1, sentinel_idx),
            get_vertical_neighbours(line_idx - 1, flat.has_next[line_idx - 1]),
            get_vertical_neighbours(
                (line_idx + 1) % len(flat.lengths), flat.has_next[line_idx]
            ),
        ]
    )
    fill_round = np.zeros(len(missing_idx), np.int32)
    for pass_number in range(1, passes + 1):
        pending_idx = np.flatnonzero(fill_round == 0)
        neighbours = values[neighbour_idx[:, pending_idx]]
        n_valid = (~np.isnan(neighbours)).sum(axis=0)
        can_fill = n_valid > 0
        values[missing_idx[pending_idx[can_fill]]] = (
            np.nansum(neighbours[:, can_fill], axis=0) / n_valid[can_fill]
        )
        fill_round[pending_idx[can_fill]] = pass_number

    in_band = flat.y_idx[line_idx] // band_lines == flat.band[line_idx]
    is_unfilled = fill_round[in_band] == 0
    columns = {
        "y_idx": flat.y_idx[line_idx[in_band]],
        "x_idx": x_idx[in_band],
        "value": np.ma.array(values[missing_idx[in_band]], mask=is_unfilled),
        "fill_round": np.ma.array(fill_round[in_band], mask=is_unfilled),
    }
    yield flat.row[line_idx[in_band]], columns


def find_regions(lines: DataFrame, band_lines: int = BAND_LINES) -> DataFrame:
    """Return the first pixel, size, height and width of each 4-connected region of missing pixels.

    Only the runs of missing pixels are shuffled. Runs are grouped into connected components within each
    band, then the few components that touch a band boundary are merged across bands as a graph. Runs,
    components and regions are identified by the position of their first pixel, ``y_idx << 32 | x_idx``.
    """
    lines_with_holes = lines.filter(exists("pixels", lambda pixel: is_missing(pixel)))
    runs = map_batches(
        lines_with_holes.select(*LINE_KEY, "pixels"),
        LINE_KEY,
        "pixels array<int>",
        _run_edges,
    )
    label_batch = functools.partial(_label_bands, band_lines=band_lines)
    schema = "node bigint, n_pixels bigint, bottom int, min_x int, max_x int, seam array<bigint>"
    components = materialize(
        map_batches(to_bands(runs, band_lines, below=1), IMAGE_KEY, schema, label_batch)
    )
    edges = components.select(
        *IMAGE_KEY, col("node").alias("root"), explode("seam").alias("node")
    )
    roots = connected_components(edges, IMAGE_KEY)
    top = shiftright("root", 32).cast("int")
    return (
        components.join(roots, [*IMAGE_KEY, "node"], "left")
        .groupBy(*IMAGE_KEY, coalesce("root", "node").alias("root"))
        .agg(
            F.sum("n_pixels").alias("n_pixels"),
            F.max("bottom").alias("bottom"),
            (F.max("max_x") - F.min("min_x") + 1).alias("width"),
        )
        .select(
            *IMAGE_KEY,
            top.alias("first_y_idx"),
            col("root").bitwiseAND(0xFFFFFFFF).cast("int").alias("first_x_idx"),
            "n_pixels",
            (col("bottom") - top + 1).alias("height"),
            "width",
        )
    )


def _run_edges(batch: pa.RecordBatch):
    """Replace each line's pixels with the alternating start and stop indices of its runs of missing pixels."""
    starts = np.concatenate([[0], np.cumsum(batch["pixels"].value_lengths())])
    # Pad each line with a valid pixel on both sides so that runs cannot span lines.
    missing = np.insert(
        np.isnan(batch["pixels"].flatten().to_numpy(zero_copy_only=False)),
        starts,
        False,
    )
    run_bounds = np.flatnonzero(np.diff(missing))
    padded_starts = starts + np.arange(len(starts))
    offsets = np.searchsorted(run_bounds, padded_starts)
    x_bounds = run_bounds - np.repeat(padded_starts[:-1], np.diff(offsets))
    yield np.arange(batch.num_rows), {
        "pixels": pa.ListArray.from_arrays(offsets, x_bounds)
    }


def _label_bands(batch: pa.RecordBatch, band_lines: int):
    flat = FlatBands(batch)
    line_idx = np.repeat(np.arange(len(flat.lengths)), flat.lengths // 2)
    start = flat.values[0::2].astype(np.int64)
    stop = flat.values[1::2].astype(np.int64)

    # In flattened coordinates, overlapping runs on the next line form a contiguous range, found by binary search.
    stride = stop.max() + 1
    flat_start = line_idx * stride + start
    flat_stop = line_idx * stride + stop
    first_overlap = np.searchsorted(flat_stop, flat_start + stride, side="right")
    n_overlaps = np.where(
        flat.has_next[line_idx],
        np.searchsorted(flat_start, flat_stop + stride) - first_overlap,
        0,
    )
    upper_runs = np.repeat(np.arange(len(line_idx)), n_overlaps)
    lower_runs = (
        np.arange(len(upper_runs))
        + (first_overlap - (np.cumsum(n_overlaps) - n_overlaps))[upper_runs]
    )

    labels = _label_components(len(line_idx), upper_runs, lower_runs)
    order = np.argsort(labels, kind="stable")
    root_runs, component_starts = np.unique(labels[order], return_index=True)
    y_idx = flat.y_idx[line_idx]
    node_ids = y_idx << 32 | start
    in_band_lengths = np.where(
        y_idx // band_lines == flat.band[line_idx], stop - start, 0
    )
    on_seam = ((y_idx > 0) & (y_idx % band_lines == 0))[order]
    seam_offsets = np.concatenate([[0], np.cumsum(on_seam)])[
        np.append(component_starts, len(order))
    ]
    columns = {
        "node": node_ids[root_runs],
        "n_pixels": np.add.reduceat(in_band_lengths[order], component_starts),
        "bottom": np.maximum.reduceat(y_idx[order], component_starts),
        "min_x": np.minimum.reduceat(start[order], component_starts),
        "max_x": np.maximum.reduceat(stop[order], component_starts) - 1,
        "seam": pa.ListArray.from_arrays(seam_offsets, node_ids[order][on_seam]),
    }
    yield flat.row[line_idx[root_runs]], columns


def _label_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the minimum index in its component, given undirected (src, dst) edges."""
    labels = np.arange(size)
    while (needs_merge := labels[src] != labels[dst]).any():
        src = labels[src[needs_merge]]
        dst = labels[dst[needs_merge]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def connected_components(edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from a ``node`` to a smaller ``root``.

    The ``graph`` columns identify independent graphs. Each component's minimum node has no output row. Uses the
    alternating large-star/small-star algorithm of Kiveris et al. (2014), which converges quickly even on long
    chains. Each step is a min aggregation and a join, so no task holds a node's neighbours in memory.
    """
    node, root = col("node"), col("root")

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        min_neighbours = df.groupBy(*graph, "node").agg(
            least(F.min("root"), node).alias("least")
        )
        return look_up(df, min_neighbours, [*graph, "node"])

    def link_to_min_neighbour(df: DataFrame, node_col: Column) -> DataFrame:
        return (
            df.select(*graph, node_col.alias("node"), col("least").alias("root"))
            .filter(node != root)
            .distinct()
        )

    edges = edges.filter(node != root)
    with scratch(edges.sparkSession) as checkpoint:
        while True:
            undirected = edges.unionByName(
                edges.select(*graph, root.alias("node"), node.alias("root"))
            )
            # At convergence, any node with a smaller neighbour has exactly one neighbour.
            node_status = undirected.groupBy(*graph, "node").agg(
                (F.max(root < node) & (count("*") > 1)).alias("open")
            )
            if node_status.filter("open").isEmpty():
                return materialize(edges)
            large_stars = link_to_min_neighbour(
                with_min_neighbour(undirected).filter(root > node), root
            )
            edges = checkpoint(
                link_to_min_neighbour(
                    with_min_neighbour(large_stars), explode(array(node, root))
                )
            )
