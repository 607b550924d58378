"""Monthly Zarr stores of normalised imagery, one per collection and channel group, with scans appended incrementally."""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    regexp_extract,
    row_number,
    sequence,
    size,
    struct,
    translate,
    when,
)

from skyframe import storage
from skyframe.functions import names, times
from skyframe.operators import attributes, catalogue, imagery
from skyframe.operators.relational import (
    create_local_table,
    look_up,
    null_safe_semi_join,
    null_safe_anti_join,
    only,
    spread,
    union_all,
)
from skyframe.plans.run_stores import list_stores
from skyframe.presets import CHANNELS, Channel
from skyframe.sources.landing import per_file
from skyframe.sources.zarr_stores import (
    WRITTEN,
    Axis,
    StoredArrays,
    describe,
    each,
    extend_stores,
    label,
    placed,
)
from skyframe.workspace import compact_small_files, scratch

_Y, _X = "y_geostationary", "x_geostationary"
_MONTH_KEY = ("collection_id", "channel_group", "partition_month")
_PER_SCAN_ARRAYS = ("time", "product_id", "run_no")
_PLACEMENT_COLUMNS = ("store", "at_time", "variables", "chunk_width")
# A new store's chunk size matches its image size, clamped to these bounds.
_SHORTEST_CHUNK_SIDE = 128
_LONGEST_CHUNK_LINE = 4096
_VECTOR_CHUNK_SIZE = 4096


def append_scans(
    products: DataFrame,
    lines: DataFrame,
    root: str,
    channels: Sequence[Channel] = CHANNELS,
    channel_group: str | None = None,
    collections: Sequence[int] | None = None,
    months: Sequence[dt.date] | None = None,
    run_no: int = 0,
) -> DataFrame:
    """Select one product per scan, then normalise and append its decoded lines using ``export_images``."""
    channels = [
        channel
        for channel in channels
        if channel_group in (None, channel.channel_group)
    ]
    selected_products = only(
        catalogue.choose_products(products),
        collection_id=collections,
        partition_month=months,
    )
    with scratch(products.sparkSession) as materialise:
        selected_products = materialise(
            null_safe_semi_join(selected_products, lines, ["product_id"])
        )
        lines = look_up(
            imagery.with_channel_bounds(lines, channels),
            selected_products,
            ["product_id"],
        )
        product_attrs = attributes.all_attributes(
            null_safe_semi_join(products, selected_products, ["product_id"])
        )
        # Pixels are rounded to half precision later, when they are written to their chunk.
        normalise = functools.partial(imagery.normalise_lines, half_precision=False)
        return export_images(
            lines, product_attrs, channels, root, run_no=run_no, normalise=normalise
        )


def export_images(
    lines: DataFrame,
    product_attrs: DataFrame,
    channels: Sequence[Channel],
    root: str,
    chunk_lines: int = 1024,
    run_no: int = 0,
    normalise: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Append normalised lines to the stores under ``root`` and return one row per array of each updated store.

    Scans missing from a store's time axis are appended in time order; existing scans are never modified. ``data``
    holds half-precision pixels indexed by time, y, x and variable, and is resized to fit the largest scan. The y and x
    axes hold the first stored grid, and ``*_coordinates`` hold each scan's own coordinates. ``product_id`` and
    ``run_no`` record each scan's lineage. A store's attributes come from the ``product_attrs`` of its last scan.

    To export raw lines, pass a per-pixel ``normalise`` transform. It is applied to new scans only.
    """
    root = storage.HadoopPath(lines.sparkSession, root).qualified()
    lines = imagery.select_channels(lines, channels)
    scan_key = [*_MONTH_KEY, "scan_time"]
    with scratch(lines.sparkSession) as materialise:
        lines, lineage_columns = compact_small_files(lines, materialise), (
            "product_id",
            "satellite",
        )
        products = lines.select(*scan_key, *lineage_columns).distinct()
        incoming_scans = materialise(
            products.groupBy(scan_key).agg(
                *(F.min(name).alias(name) for name in lineage_columns)
            )
        )
        stores = materialise(_read_store_metadata(incoming_scans, root))
        existing_times = stores.select(*_MONTH_KEY, explode("time").alias("time"))
        new_scans = null_safe_anti_join(
            incoming_scans.withColumn("time", times.to_micros("scan_time") * 1000),
            existing_times,
            [*_MONTH_KEY, "time"],
        )
        new_scans = materialise(new_scans)
        if new_scans.isEmpty():
            return create_local_table(lines.sparkSession, [], WRITTEN)
        scan_coords = materialise(
            imagery.axis_coordinates(
                null_safe_semi_join(lines, new_scans, scan_key), scan_key
            )
        )
        scans = materialise(
            _assign_time_indices(
                new_scans, scan_coords, stores, channels, chunk_lines
            ).withColumn("run_no", lit(run_no))
        )
        updated_stores = scans.filter("at_time = n_times - 1")

        time_index = col("at_time")
        axis = concat("axis", lit("_geostationary"))
        idx = col("idx")
        scan_coords = scan_coords.join(scans, scan_key)
        labels = [
            _get_existing_labels(stores, updated_stores),
            each(scans, *(label(name, name, time_index) for name in _PER_SCAN_ARRAYS)),
            scan_coords.select(*label(axis, "coordinate", idx), time_index),
        ]
        earliest_values = min_by("values", coalesce(time_index, lit(-1))).alias(
            "values"
        )
        contents = [
            _split_lines_by_chunk(
                look_up(
                    lines.drop(*_PLACEMENT_COLUMNS),
                    scans.select(*scan_key, *_PLACEMENT_COLUMNS),
                    scan_key,
                ),
                normalise,
            ),
            scan_coords.select(
                placed(
                    concat(axis, lit("_coordinates")),
                    array("coordinate"),
                    time_index,
                    idx,
                )
            ),
            union_all(labels).groupBy("store", "array", "i0").agg(earliest_values),
        ]
        attr_map = map_from_entries(
            collect_list(struct("attr_key", "attr_value"))
        ).alias("attributes")
        product_attrs = (
            product_attrs.join(
                updated_stores.select("store", "product_id"), "product_id"
            )
            .groupBy("store")
            .agg(attr_map)
        )
        return extend_stores(
            _arrays(updated_stores, channels), contents, root, product_attrs
        )


def _read_store_metadata(scans: DataFrame, root: str) -> DataFrame:
    """Return each month's ``store`` name, chunk shape and 1-D arrays. The last two are empty for a new store."""

    def read_metadata(month: dict) -> Iterator[dict]:
        folder = posixpath.dirname(month["name"])
        # Match by prefix: the name ends with the satellite, but a collection keeps its store if the satellite changes.
        prefix = re.escape(f"{month['partition_month']:%Y-%m}_{month['channel_group']}")
        existing = [
            name
            for name in storage.list_folder(storage.below(root, folder))
            if re.match(rf"{prefix}[_.]", name)
        ]
        name = f"{folder}/{min(existing)}" if existing else month["name"]
        store = StoredArrays(storage.below(root, name))
        vectors = {
            vector: store.vector(vector)
            for vector in (*_PER_SCAN_ARRAYS, _Y, _X, "variable")
        }
        yield {
            "store": name,
            "chunks": store.arrays.get("data", {}).get("chunks"),
            **vectors,
        }

    store_name = names.image_store_name(
        translate("satellite", "/", "_"), "channel_group", "partition_month"
    )
    months = scans.groupBy(*_MONTH_KEY).agg(F.min("satellite").alias("satellite"))
    months = months.withColumn("name", concat_ws("/", "collection_id", store_name))
    metadata_schema = f"""
        store string, chunks array<int>, time array<bigint>, product_id array<bigint>, run_no array<bigint>,
        {_Y} array<double>, {_X} array<double>, variable array<string>"""
    return per_file(spread(months), _MONTH_KEY, metadata_schema, read_metadata)


def _get_existing_labels(stores: DataFrame, updated_stores: DataFrame) -> DataFrame:
    """Return the channel names of the stores being updated, plus the existing values of their other 1-D arrays."""
    vectors = (
        placed(name, col(name).cast("array<string>"))
        for name in (*_PER_SCAN_ARRAYS, _Y, _X)
    )
    existing_vectors = each(
        null_safe_semi_join(stores, updated_stores, ["store"]), *vectors
    )
    all_vectors = existing_vectors.union(
        updated_stores.select(placed("variable", col("variables")))
    )
    values = all_vectors.select("store", "array", posexplode("values")).dropna()
    return values.select(label(col("array"), "col", col("pos")))


def _assign_time_indices(
    new_scans: DataFrame,
    scan_coords: DataFrame,
    stores: DataFrame,
    channels: Sequence[Channel],
    chunk_lines: int,
) -> DataFrame:
    """Add each new scan's time index (``at_time``) and its store's new shape. A month has at most 8,928 scan times."""
    axis_lengths = (
        F.max(when(col("axis") == axis, col("idx") + 1).otherwise(0)).alias(f"n_{axis}")
        for axis in "yx"
    )
    scans = new_scans.join(
        scan_coords.groupBy(*_MONTH_KEY, "scan_time").agg(*axis_lengths),
        [*_MONTH_KEY, "scan_time"],
    )
    groups = lit([channel.channel_group for channel in channels]).cast("array<string>")
    group_variables = F.filter(
        imagery.channel_names(channels),
        lambda _, index: groups[index] == col("channel_group"),
    )
    stores = stores.select(
        *_MONTH_KEY,
        *(
            "store",
            col("chunks").alias("stored_chunks"),
            array_union("variable", group_variables).alias("variables"),
        ),
        *(size(vector).alias(f"stored_{vector}") for vector in ("time", _Y, _X)),
    )
    # Channels are stacked by pixel position, so drop multi-channel scans that have no positions.
    scans = scans.join(stores, list(_MONTH_KEY)).filter(
        "n_x > 0 OR size(variables) = 1"
    )
    store_window = Window.partitionBy("store")
    shape_columns = {
        "at_time": col("stored_time")
        + row_number().over(store_window.orderBy("scan_time"))
        - 1,
        "n_times": col("stored_time") + count("*").over(store_window),
        "height": greatest(f"stored_{_Y}", F.max("n_y").over(store_window)),
        "width": greatest(f"stored_{_X}", F.max("n_x").over(store_window)),
    }

    def get_chunk_size(axis: int, length_column: str, max_size: int) -> Column:
        clamped_size = least(
            greatest(length_column, lit(_SHORTEST_CHUNK_SIDE)), lit(max_size)
        )
        return coalesce(get("stored_chunks", axis), clamped_size).cast("int")

    return scans.withColumns(shape_columns).withColumns(
        {
            "chunk_height": get_chunk_size(1, "height", chunk_lines),
            "chunk_width": get_chunk_size(2, "width", _LONGEST_CHUNK_LINE),
        }
    )


def _split_lines_by_chunk(
    lines: DataFrame, normalise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split lines at chunk boundaries and return the normalised segments with their positions in ``data``."""
    chunk_starts = when(
        size("pixels") > 0, sequence(lit(0), size("pixels") - 1, col("chunk_width"))
    )
    segments = lines.select("*", explode_outer(chunk_starts).alias("start")).filter(
        "start IS NOT NULL"
    )
    segments = normalise(
        segments.withColumn(
            "pixels", F.slice("pixels", col("start") + 1, "chunk_width")
        )
    )
    channel_index = array_position("variables", col("variable")) - 1
    return segments.select(
        placed(
            "data",
            col("pixels"),
            col("at_time"),
            col("y_idx"),
            col("start"),
            channel_index,
        )
    )


def _arrays(stores: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    time = Axis("time", col("n_times"))
    variable = Axis("variable", size("variables"))
    y = Axis(_Y, col("height"))
    x = Axis(_X, col("width"))
    image_axes = y.growing(col("chunk_height")), x.growing(col("chunk_width"))
    max_name_length = max(len(channel.variable) for channel in (*channels, *CHANNELS))
    return each(
        stores,
        describe("data", "<f2", time.growing(1), *image_axes, variable.growing(1)),
        describe("variable", f"<U{max_name_length}", variable),
        *(
            describe(name, "<i8", time.growing(_VECTOR_CHUNK_SIZE))
            for name in _PER_SCAN_ARRAYS
        ),
        *(
            describe(axis.name, "<f8", axis.growing(_VECTOR_CHUNK_SIZE))
            for axis in (y, x)
        ),
        *(
            describe(
                f"{axis.name}_coordinates",
                "<f8",
                time.growing(1),
                axis.growing(_VECTOR_CHUNK_SIZE),
            )
            for axis in (y, x)
        ),
    )


def summarise_stores(spark: SparkSession, root: str) -> DataFrame:
    """Return ``time_index``, lineage, ``n_values`` and ``value_sum`` per scan and variable stored under ``root``."""

    def list_scans(row: dict) -> Iterator[dict]:
        store = StoredArrays(row["location"])
        for time_index, values in enumerate(zip(*map(store.vector, _PER_SCAN_ARRAYS))):
            yield {"time_index": time_index, **dict(zip(_PER_SCAN_ARRAYS, values))}

    def compute_scan_stats(scan: dict) -> Iterator[dict]:
        store = StoredArrays(scan["location"])
        for variable_index, variable in enumerate(store.vector("variable")):
            totals = {"variable": variable, "n_values": 0, "value_sum": 0.0}
            for chunk_indices in itertools.product(
                store.chunk_numbers("data", 1), store.chunk_numbers("data", 2)
            ):
                if (
                    chunk := store.chunk(
                        "data", scan["time_index"], *chunk_indices, variable_index
                    )
                ) is not None:
                    valid_values = chunk[~np.isnan(chunk)]
                    totals["n_values"] += len(valid_values)
                    totals["value_sum"] += valid_values.sum(dtype=np.float64)
            yield totals

    stores = spread(list_stores(spark, root))
    scans = per_file(
        stores,
        ["location"],
        "time_index int, time bigint, product_id bigint, run_no int",
        list_scans,
    )
    image_stats = per_file(
        spread(scans),
        scans.columns,
        "variable string, n_values bigint, value_sum double",
        compute_scan_stats,
    )
    path_pattern = r"([^/]+)/([\d-]+)_([^_./]+)[^/]*\z"
    return image_stats.select(
        regexp_extract("location", path_pattern, 1)
        .cast("bigint")
        .alias("collection_id"),
        regexp_extract("location", path_pattern, 3).alias("channel_group"),
        regexp_extract("location", path_pattern, 2)
        .cast("date")
        .alias("partition_month"),
        times.from_micros(expr("time DIV 1000")).alias("scan_time"),
        *("variable", "time_index", "run_no", "product_id", "n_values", "value_sum"),
    )
