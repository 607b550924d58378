"""2-D image operations on horizontal bands of consecutive lines.

Each band is one DataFrame row whose size depends on the line width, not on the image height or the number of
duplicate lines. A single large image is therefore distributed across the cluster like many small ones.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from skyframe.functions.numbers import floor_div, inclusive_range
from skyframe.operators.imagery import IMAGE_KEY, LINE_KEY, deduplicate_lines
from skyframe.operators.relational import (
    map_batches,
    never_broadcast,
    null_safe_anti_join,
    union_all,
)
from skyframe.workspace import materialize, ship_package

BAND_LINES = 128
WHOLE_AXIS = -1
# The largest image the instrument produces: a full disc in the high-resolution channel.
LARGEST_IMAGE_PIXELS = 11_136 * 11_136

_PIXEL_BATCH_SIZE = 1 << 22

Calculation = Callable[[np.ndarray], Sequence[float]]


def to_bands(
    lines: DataFrame, band_lines: int, above: int = 0, below: int = 0
) -> DataFrame:
    """Return one row per image and ``band``, with its sorted, distinct ``lines`` (``y_idx``, ``pixels``).

    Each band also includes an overlap of ``above`` preceding lines and ``below`` following lines.
    """
    y_idx = col("y_idx")
    if band_lines == WHOLE_AXIS:
        bands = array(lit(0))
    else:
        bands = inclusive_range(
            floor_div(greatest(y_idx - below, lit(0)), band_lines),
            floor_div(y_idx + above, band_lines),
        )
    return (
        lines.select(
            *IMAGE_KEY, y_idx, "pixels", explode(bands.cast("array<int>")).alias("band")
        )
        .groupBy(*IMAGE_KEY, "band")
        .agg(sort_array(collect_set(struct("y_idx", "pixels"))).alias("lines"))
    )


class FlatBands:
    """A batch of ``to_bands`` rows flattened into NumPy arrays for vectorised processing."""

    def __init__(self, batch: pa.RecordBatch):
        lines = batch["lines"].flatten()
        # Per line: batch row index, band number, y_idx, and length and offset in `values`.
        self.row = np.repeat(
            np.arange(batch.num_rows), batch["lines"].value_lengths().to_numpy()
        )
        self.band = batch["band"].to_numpy()[self.row]
        self.y_idx = lines.field("y_idx").to_numpy().astype(np.int64)
        self.lengths = lines.field("pixels").value_lengths().to_numpy().astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.values = lines.field("pixels").flatten().to_numpy(zero_copy_only=False)
        # Whether the next line is directly below this one and in the same band.
        self.has_next = np.append(
            (np.diff(self.row) == 0) & (np.diff(self.y_idx) == 1), False
        )


def _image_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*IMAGE_KEY).agg(
        (F.max("y_idx") + 1).alias("height"), F.max(F.size("pixels")).alias("width")
    )


def _to_dense(
    row_indices: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Build a dense 2-D array with NaN for missing or non-finite pixels. ``row_indices`` must be ascending."""
    row_lengths = np.zeros(row_indices[-1] + 1, np.int64)
    row_lengths[row_indices] = lengths
    image = np.full((len(row_lengths), lengths.max()), np.nan)
    image[np.arange(image.shape[1]) < row_lengths[:, None]] = np.where(
        np.isfinite(values), values, np.nan
    )
    return image


def apply_to_images(
    lines: DataFrame,
    func: Calculation,
    output_cols: Sequence[str],
    max_pixels: int = LARGEST_IMAGE_PIXELS,
) -> DataFrame:
    """Apply ``func`` to each full image, passed as a 2-D array with NaN for missing pixels.

    Returns each image's ``height`` and ``width``, plus the results of ``func`` in ``output_cols``.
    Each image must fit in a single task. Images larger than ``max_pixels`` get null results and an ``error``
    without affecting the others; ``sum_over_images`` has no size limit.
    """

    def process_image(image: pa.Table) -> pa.Table:
        image = image.sort_by("y_idx").combine_chunks()
        row_indices = image["y_idx"].to_numpy()
        line_pixels = image["pixels"].chunk(0)
        lengths = line_pixels.value_lengths().to_numpy()
        height = int(row_indices[-1]) + 1
        width = int(lengths.max())
        metrics = func(
            _to_dense(
                row_indices,
                lengths,
                line_pixels.flatten().to_numpy(zero_copy_only=False),
            )
        )
        sizes = [pa.array([size], pa.int32()) for size in (height, width)]
        results = [
            pa.array([metric], pa.float64(), from_pandas=True) for metric in metrics
        ]
        return pa.table(
            [*image.select(IMAGE_KEY)[:1].columns, *sizes, *results],
            [*IMAGE_KEY, "height", "width", *output_cols],
        )

    oversized = materialize(
        _image_sizes(lines).where(
            col("height").cast("bigint") * col("width") > max_pixels
        )
    )
    eligible_lines = deduplicate_lines(
        null_safe_anti_join(lines.select(*LINE_KEY, "pixels"), oversized, IMAGE_KEY)
    )
    ship_package(lines.sparkSession)
    schema = (
        lines.select(*IMAGE_KEY).schema.toDDL()
        + ", height int, width int, "
        + _double_schema(output_cols)
    )
    rejected = oversized.withColumn("error", lit(f"more than {max_pixels} pixels"))
    return union_all(
        [
            eligible_lines.groupBy(*IMAGE_KEY).applyInArrow(process_image, schema),
            rejected,
        ]
    )


def sum_over_images(
    lines: DataFrame,
    func: Calculation,
    output_cols: Sequence[str],
    overlap: int,
    band_lines: int = BAND_LINES,
) -> DataFrame:
    """Like ``apply_to_images``, for a ``func`` that sums terms spanning at most ``overlap + 1`` lines each.

    Each band is evaluated with the next ``overlap`` lines, then the result for those lines alone is subtracted.
    This avoids double counting, so the sums match those of the full image regardless of its height.
    """

    def compute_partial_sums(batch: pa.RecordBatch):
        flat = FlatBands(batch)
        band_offsets = np.searchsorted(flat.row, np.arange(batch.num_rows + 1))
        row_indices = flat.y_idx - flat.band * band_lines
        sums = np.empty((batch.num_rows, len(output_cols)))
        for index, (start, stop) in enumerate(zip(band_offsets[:-1], band_offsets[1:])):
            values = flat.values[flat.starts[start] : flat.starts[stop]]
            image = _to_dense(row_indices[start:stop], flat.lengths[start:stop], values)
            sums[index] = func(image)
            if len(image) > band_lines:
                sums[index] -= func(image[band_lines:])
        sizes = {
            "height": flat.y_idx[band_offsets[1:] - 1] + 1,
            "width": np.maximum.reduceat(flat.lengths, band_offsets[:-1]),
        }
        yield np.arange(batch.num_rows), {**sizes, **dict(zip(output_cols, sums.T))}

    overlapping_bands = to_bands(lines, band_lines, below=overlap)
    partial_sums = map_batches(
        overlapping_bands,
        IMAGE_KEY,
        f"height int, width int, {_double_schema(output_cols)}",
        compute_partial_sums,
    )
    return partial_sums.groupBy(*IMAGE_KEY).agg(
        F.max("height").alias("height"),
        F.max("width").alias("width"),
        *(F.sum(name).alias(name) for name in output_cols),
    )


def _double_schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` double" for name in names)


def neighbour_differences(image: np.ndarray) -> list[float]:
    """Return the sum and count of absolute differences between adjacent non-NaN pixels, along x and then y."""
    totals = []
    for diffs in (image[:, 1:] - image[:, :-1], image[1:] - image[:-1]):
        valid_diffs = diffs[~np.isnan(diffs)]
        totals += [np.abs(valid_diffs).sum(), valid_diffs.size]
    return totals


def roughness(lines: DataFrame, band_lines: int = BAND_LINES) -> DataFrame:
    """Compute the mean absolute difference of adjacent pixels per image and axis. Striping raises ``y_roughness``."""
    sums = sum_over_images(
        lines,
        neighbour_differences,
        ["x_sum", "x_pairs", "y_sum", "y_pairs"],
        1,
        band_lines,
    )
    means = (
        try_divide(f"{axis}_sum", f"{axis}_pairs").alias(f"{axis}_roughness")
        for axis in "xy"
    )
    return sums.select(*IMAGE_KEY, "height", "width", *means)


def to_tiles(lines: DataFrame, tile_rows: int, tile_cols: int) -> DataFrame:
    """Split each image into dense tiles, with null for missing pixels. A tile size of -1 spans the whole axis."""
    if any(size < 1 and size != WHOLE_AXIS for size in (tile_rows, tile_cols)):
        raise ValueError("tile sizes must be positive or -1")
    tile_height = col("height") if tile_rows == WHOLE_AXIS else lit(tile_rows)
    dense_bands = (
        _image_sizes(lines)
        .where("width > 0")
        .withColumn(
            "band",
            explode(
                inclusive_range(
                    0, floor_div(col("height") - 1, tile_height).cast("int")
                )
            ),
        )
        .withColumn(
            "n_rows", least(tile_height, col("height") - col("band") * tile_height)
        )
        .join(never_broadcast(to_bands(lines, tile_rows)), [*IMAGE_KEY, "band"], "left")
        .withColumn("lines", coalesce("lines", array()))
    )
    tile_batch = functools.partial(_cut_tiles, tile_rows=tile_rows, tile_cols=tile_cols)
    return map_batches(
        dense_bands,
        IMAGE_KEY,
        "tile_y int, tile_x int, n_rows int, n_cols int, pixels array<float>",
        tile_batch,
    )


def _cut_tiles(batch: pa.RecordBatch, tile_rows: int, tile_cols: int):
    # Padding can make bands far larger than their input lines, so process the batch in chunks of bounded output size.
    sizes = batch["n_rows"].to_numpy().astype(np.int64) * batch["width"].to_numpy()
    _, chunk_starts, chunk_lengths = np.unique(
        np.cumsum(sizes) // _PIXEL_BATCH_SIZE, return_index=True, return_counts=True
    )
    for start, length in zip(chunk_starts, chunk_lengths):
        chunk = batch.slice(start, length)
        flat = FlatBands(chunk)
        n_rows = chunk["n_rows"].to_numpy()
        width = chunk["width"].to_numpy()
        tile_width = (
            width if tile_cols == WHOLE_AXIS else np.full_like(width, tile_cols)
        )
        band_idx, tile_x, first_tile = _enumerate_each(-(-width // tile_width))
        n_cols = np.minimum(
            tile_width[band_idx], width[band_idx] - tile_x * tile_width[band_idx]
        )
        offsets = np.concatenate([[0], np.cumsum(n_rows[band_idx] * n_cols)])

        # Split each line into one segment per tile, then copy each segment contiguously to its output offset.
        line_idx, segment_x, _ = _enumerate_each(
            -(-flat.lengths // tile_width[flat.row])
        )
        tile_idx = first_tile[flat.row[line_idx]] + segment_x
        x_start = segment_x * tile_width[flat.row[line_idx]]
        target_offsets = (
            offsets[tile_idx]
            + (flat.y_idx - flat.band * tile_rows)[line_idx] * n_cols[tile_idx]
        )
        shifts = np.repeat(
            target_offsets - flat.starts[line_idx] - x_start,
            np.minimum(n_cols[tile_idx], flat.lengths[line_idx] - x_start),
        )
        values = np.full(offsets[-1], np.nan, np.float32)
        values[np.arange(len(shifts)) + shifts] = flat.values
        columns = {
            "tile_y": chunk["band"].to_numpy()[band_idx],
            "tile_x": tile_x,
            "n_rows": n_rows[band_idx],
            "n_cols": n_cols,
            "pixels": pa.ListArray.from_arrays(
                offsets, pa.array(values, from_pandas=True)
            ),
        }
        yield start + band_idx, columns


def _enumerate_each(
    group_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's group index, its position within that group, and each group's start offset."""
    group_idx = np.repeat(np.arange(len(group_sizes)), group_sizes)
    group_starts = np.cumsum(group_sizes) - group_sizes
    return group_idx, np.arange(len(group_idx)) - group_starts[group_idx], group_starts


def from_tiles(tiles: DataFrame, tile_rows: int, tile_cols: int) -> DataFrame:
    """Explode tiles into one row per pixel of each dense image. Tile sizes must match those passed to ``to_tiles``."""
    return tiles.select("*", posexplode("pixels").alias("at", "value")).select(
        *IMAGE_KEY,
        (col("tile_y") * tile_rows + floor_div("at", col("n_cols")))
        .cast("int")
        .alias("y_idx"),
        (col("tile_x") * tile_cols + col("at") % col("n_cols")).alias("x_idx"),
        "value",
    )
