"""Satellite catalogue operations: product selection per scan, time range search and gap detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    pmod,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from skyframe import presets
from skyframe.functions import times
from skyframe.functions.numbers import floor_div, inclusive_range
from skyframe.operators.relational import (
    with_preceding_count,
    expand_range,
    find_gaps,
    adaptive_lookup_join,
    null_safe_semi_join,
    never_broadcast,
    null_safe_anti_join,
)

SCAN = ("collection_id", "scan_time")


def with_scan_time(products: DataFrame) -> DataFrame:
    """Add the ``scan_time`` that a product is stored under, and its ``partition_month``."""
    timestamped = products.withColumn("scan_time", times.scan_time("sensing_end"))
    return timestamped.withColumn("partition_month", times.month_of("scan_time"))


def with_data_file(products: DataFrame) -> DataFrame:
    """Add ``n_data_files``, ``accepted`` (exactly one data file) and ``data_file`` (null unless accepted)."""
    data_files = F.filter(
        coalesce("entries", array()), lambda entry: entry.endswith(".nat")
    )
    file_count = size(data_files)
    return products.withColumns(
        {
            "n_data_files": file_count,
            "accepted": file_count == 1,
            "data_file": when(file_count == 1, get(data_files, 0)),
        }
    )


def first_product_per_scan(products: DataFrame, *columns: str) -> DataFrame:
    """Return the ID and ``columns`` of each scan's earliest product by ``sensing_start``, dropping reissues."""
    earliest = F.min(struct("sensing_start", "product_id", *columns)).alias("first")
    key = [*SCAN, "partition_month"]
    return (
        with_scan_time(products)
        .groupBy(*key)
        .agg(earliest)
        .select(*key, "first.*")
        .drop("sensing_start")
    )


def choose_products(products: DataFrame) -> DataFrame:
    """Select the product to archive for each scan: the earliest with exactly one data file."""
    return first_product_per_scan(
        with_data_file(products).filter("accepted"), "satellite", "data_file"
    )


def filter_by_product_ids(products: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Return the products whose ``product_id`` appears in ``stored_records``, without shuffling the catalogue."""
    return adaptive_lookup_join(
        products,
        stored_records.select("product_id").distinct(),
        ["product_id"],
        "left_semi",
    )


def filter_by_scans(products: DataFrame, scans: DataFrame) -> DataFrame:
    """Return all products for ``scans``, including reissues. A time range filter is pushed down to the table scan."""
    margin = times.SCAN_GRID_MINUTES * times.MINUTE
    bounds = times.add_micros(F.min("scan_time"), -margin), times.add_micros(
        F.max("scan_time"), margin
    )
    start, end = (
        lit(text).cast("timestamp_ntz")
        for text in scans.agg(*(b.cast("string") for b in bounds)).first()
    )
    candidates = with_scan_time(products.filter(col("sensing_end").between(start, end)))
    return adaptive_lookup_join(candidates, scans.select(*SCAN), SCAN, "left_semi")


def new_scans(products: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Return the scans to download, skipping those with any ``product_id`` (even a reissue) in ``stored_products``."""
    stored_scans = with_scan_time(
        null_safe_semi_join(products, stored_products, ["product_id"])
    )
    return null_safe_anti_join(choose_products(products), stored_scans, SCAN)


def _merge_with_bounds(
    requests: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rank each collection's products by start time, and compute the rank range of each request's window.

    Window bounds are unioned and sorted with the products, so a bound's rank is the number of preceding
    products. Unlike a range join, this adds no cost when many requests target the same large collection.
    """
    entries = products.select("collection_id", "sensing_start", "product_id").distinct()
    bounds = requests.filter("collection_id IS NOT NULL AND start_at < end_at").select(
        "collection_id",
        "request_id",
        explode(array("start_at", "end_at")).alias("sensing_start"),
    )
    is_product = col("product_id").isNotNull()
    merged = with_preceding_count(
        entries.unionByName(bounds, allowMissingColumns=True),
        group=["collection_id"],
        order=["sensing_start", "product_id", "request_id"],
        name="rank",
        counted=is_product,
    )
    rank_ranges = (
        merged.filter(~is_product)
        .groupBy("request_id", "collection_id")
        .agg(
            F.min("rank").alias("first_rank"),
            (F.max("rank") - F.min("rank")).alias("n_found"),
        )
    )
    return merged.filter(is_product).drop("request_id"), rank_ranges


def search(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return each request's products, numbered from 1 by ascending start time, with the total in ``n_results``."""
    ranked_products, rank_ranges = _merge_with_bounds(requests, products)
    first_rank = col("first_rank")
    return (
        never_broadcast(
            expand_range(
                rank_ranges, first_rank, first_rank + col("n_found") - 1, "rank"
            )
        )
        .join(ranked_products, ["collection_id", "rank"])
        .select(
            "request_id",
            "product_id",
            "sensing_start",
            (col("rank") - first_rank + 1).cast("int").alias("position"),
            col("n_found").cast("int").alias("n_results"),
        )
    )


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("start_at < end_at AND period_mins > 0")


def completeness(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the product count in each requested window with the count expected from its cadence."""
    requests = _filter_valid_requests(requests)
    _, rank_ranges = _merge_with_bounds(requests, products)
    duration = times.to_micros("end_at") - times.to_micros("start_at")
    return (
        requests.select(
            "request_id",
            floor_div(duration, times.minutes(col("period_mins"))).alias("n_expected"),
        )
        .join(rank_ranges.select("request_id", "n_found"), "request_id", "left")
        .fillna({"n_found": 0})
        .withColumn("found_share", try_divide("n_found", "n_expected"))
    )


def match_wanted_times(requests: DataFrame, products: DataFrame) -> DataFrame:
    """For each requested timestamp, count the products within one period on either side and find the nearest.

    Requests with the same collection, period and phase share a time grid. Products are aggregated once per
    grid, at their two adjacent grid points, and requests are then joined to those points.
    """
    grid_key = ["collection_id", "period", "phase"]
    start = col("start")
    end = col("end")
    period = col("period")
    sensing_time = col("at")
    request_ranges = (
        _filter_valid_requests(requests)
        .select(
            "request_id",
            "collection_id",
            times.to_micros("start_at").alias("start"),
            times.to_micros("end_at").alias("end"),
            times.minutes(col("period_mins")).alias("period"),
        )
        .withColumn("phase", pmod(start, period))
    )
    days = inclusive_range(
        floor_div(start - period, times.DAY), floor_div(end + period, times.DAY)
    )
    grid_days = request_ranges.select(*grid_key, explode(days).alias("day")).distinct()
    products_by_time = (
        products.groupBy("collection_id", times.to_micros("sensing_start").alias("at"))
        .agg(
            count_distinct("product_id").alias("n_products"),
            F.min("product_id").alias("product_id"),
        )
        .withColumn("day", floor_div(sensing_time, times.DAY))
    )
    floored_time = sensing_time - pmod(sensing_time - col("phase"), period)
    grid_points = (
        products_by_time.join(never_broadcast(grid_days), ["collection_id", "day"])
        .withColumn("wanted", explode(array(floored_time, floored_time + period)))
        .groupBy(*grid_key, "wanted")
        .agg(
            F.sum("n_products").alias("n_products"),
            F.min(struct(F.abs(sensing_time - col("wanted")), "product_id"))[
                "product_id"
            ].alias("nearest_product_id"),
        )
    )
    return (
        expand_range(request_ranges, lit(0), floor_div(end - start - 1, period), "tick")
        .withColumn("wanted", start + col("tick") * period)
        .join(grid_points, [*grid_key, "wanted"], "left")
        .select(
            "request_id",
            times.from_micros("wanted").alias("wanted_time"),
            coalesce("n_products", lit(0)).cast("int").alias("n_products"),
            "nearest_product_id",
        )
    )


def compute_cadences(products: DataFrame) -> DataFrame:
    """Return each collection's scan interval in minutes."""
    is_rapid_scan = col("satellite") == presets.RAPID_SCAN_SATELLITE
    cadence = when(is_rapid_scan, presets.RAPID_SCAN_MINUTES).otherwise(
        presets.FULL_SCAN_MINUTES
    )
    return products.groupBy("collection_id").agg(F.min(cadence).alias("cadence"))


def find_outages(products: DataFrame) -> DataFrame:
    """Find gaps between consecutive scans that exceed the cadence, and count the missing scans in each."""

    def to_scan_time(slot_col: str) -> Column:
        return times.slot_start(slot_col, times.SCAN_GRID_MINUTES)

    gap_minutes = (col("after") - col("before")) * times.SCAN_GRID_MINUTES
    return (
        find_gaps(products, ["collection_id"], times.scan_number("sensing_end"))
        .join(compute_cadences(products), "collection_id")
        .select(
            "collection_id",
            to_scan_time("before").alias("last_before"),
            to_scan_time("after").alias("first_after"),
            floor_div(gap_minutes - 1, col("cadence")).alias("n_missing"),
        )
        .filter("n_missing > 0")
    )


def hourly_batches(products: DataFrame) -> DataFrame:
    """Assign each month's scans to write batches sized for one hour of scans, flagging a partial final batch.

    The window runs over distinct scan times, so each monthly partition has at most 8,928 rows.
    """
    month_window = Window.partitionBy("collection_id", "partition_month").orderBy(
        "scan_time"
    )
    full_month_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    index = col("index")
    batch_size = floor_div(lit(60), col("cadence"))
    return (
        with_scan_time(products)
        .select(*SCAN, "partition_month")
        .distinct()
        .withColumns(
            {
                "index": row_number().over(month_window) - 1,
                "n_scans": count("*").over(full_month_window),
            }
        )
        .join(compute_cadences(products), "collection_id")
        .select(
            *SCAN,
            "partition_month",
            floor_div(index, batch_size).cast("int").alias("batch_no"),
            (index % batch_size).cast("int").alias("position"),
            (index - index % batch_size + batch_size > col("n_scans")).alias(
                "is_short"
            ),
        )
    )
