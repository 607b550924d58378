"""General-purpose DataFrame operations that tolerate data skew."""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyframe.functions.numbers import inclusive_range
from skyframe.session import parallelism
from skyframe.workspace import materialize, ship_package

_RANGE_BLOCK = 4096
_BROADCAST_BYTES = 64 << 20
_MAX_CACHED_KEYS = 200_000
_CONVERTED_ROWS, _CONVERTED_BYTES = 512, 1 << 20


def create_local_table(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of job arguments from dicts. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_bounded(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a configuration table to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )


def only(rows: DataFrame, **allowed: Iterable | None) -> DataFrame:
    """Keep rows where each named column has one of its allowed values. ``None`` disables that column's filter."""
    for name, values in allowed.items():
        if values is not None:
            rows = rows.where(col(name).isin(list(values)))
    return rows


def look_up(
    rows: DataFrame, others: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits skewed partitions, unless an aggregation before or after the join
    reuses its shuffle. A null-safe join's shuffle is never reused, so it can always be split.
    """
    key_aliases = {name: f"_{name}" for name in key}
    condition = functools.reduce(
        operator.and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()),
    )
    return rows.join(others.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def adaptive_lookup_join(
    rows: DataFrame,
    others: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    before_join: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run ``look_up``, broadcasting the lookup table when it is small enough, to avoid shuffling wide ``rows``.

    ``others`` should hold scalars and numeric arrays. Its size is estimated first, so it is computed twice. Up to
    64 MB it is broadcast; otherwise both sides are shuffled. For inner and semi joins, the range of its first key
    column also prunes the scan of ``rows``. ``before_join`` can further filter the remaining rows.
    """
    column_sizes = [
        octet_length(name)
        for name, dtype in others.dtypes
        if dtype in ("string", "binary")
    ]
    column_sizes += [
        8 * array_size(name)
        for name, dtype in others.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = sum(
        (coalesce(size, lit(0)) for size in column_sizes),
        lit(8 * (len(others.columns) + len(key) + 2)),
    )
    # Collect the bounds as strings so that timestamps round-trip regardless of the driver's time zone.
    n_bytes, *bounds = others.agg(
        F.sum(row_bytes), F.min(key[0]).cast("string"), F.max(key[0]).cast("string")
    ).first()
    if how in ("inner", "left_semi"):
        low, high = (
            lit(bound).cast(others.schema[key[0]].dataType) for bound in bounds
        )
        rows = rows.where(col(key[0]).between(low, high) | isnull(key[0]))
    rows = before_join(rows) if before_join else rows
    return look_up(
        rows,
        broadcast(others) if (n_bytes or 0) <= _BROADCAST_BYTES else others,
        key,
        how,
    )


def deduplicate_within_partitions(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows whose key was recently seen in the same partition, to reduce skew in a later shuffle.

    Some duplicates may remain. Only the keys are sent to Python, where they are held in a bounded cache.
    """

    def is_first_occurrence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_row_by_key, row_ids = {}, itertools.count()
        for keys in batches:
            if len(first_row_by_key) > _MAX_CACHED_KEYS:
                first_row_by_key.clear()
            indexed_keys = zip(
                zip(*(field.to_pylist() for field in keys.flatten())), row_ids
            )
            yield pa.array(
                [
                    first_row_by_key.setdefault(value, row_id) == row_id
                    for value, row_id in indexed_keys
                ],
                pa.bool_(),
            )

    return rows.where(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(struct(*key))
    )


def null_safe_semi_join(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key occurs in ``others``, using null-safe equality."""
    return look_up(rows, others.select(*key).distinct(), key, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key does not occur in ``others``, using null-safe equality."""
    return look_up(rows, others.select(*key).distinct(), key, "left_anti")


def get_latest_records(
    rows: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the row with the highest ``version_cols`` per key (nulls sort lowest), plus any ``extra_aggs``.

    Uses an aggregate rather than a window, so partial aggregation leaves one row per key and task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *version_cols)]
    latest = rows.groupBy(*key).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_best"), *extra_aggs
    )
    columns = [
        name if name in key else col("_best")[name].alias(name) for name in rows.columns
    ]
    return latest.select(*columns, *latest.columns[len(key) + 1 :])


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluated once. Catalyst would inline a plain projection into every later filter on it."""
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across the cluster before a step that expands each row into many."""
    return rows.repartition(parallelism(rows.sparkSession))


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded data. Spark estimates size from the source files, ignoring ``explode``."""
    return rows.hint("merge")


def expand_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Repeat each row for every integer in ``first..last``, inclusive. Long ranges are split across tasks."""
    block_starts = when(first <= last, sequence(first, last, lit(_RANGE_BLOCK)))
    blocks = spread(
        rows.select("*", last.alias("_last"), explode(block_starts).alias("_first"))
    )
    numbers = inclusive_range(
        col("_first"), least(col("_first") + (_RANGE_BLOCK - 1), col("_last"))
    )
    return blocks.select(*rows.columns, explode(numbers).alias(name))


def with_preceding_count(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    counted: Column | None = None,
) -> DataFrame:
    """Add a running count of the preceding rows in each group, optionally only those matching ``counted``.

    A window would sort a whole group in one task. Instead, the data is range-partitioned evenly, counted within
    each partition, and offset by the totals of earlier partitions. ``group`` must not be null, and
    ``order`` must be unique within a group.
    """
    partitioned = rows.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    partitioned = materialize(
        partitioned.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    frame = (Window.unboundedPreceding, -1)
    if counted is None:
        size = count("*")
        origin = F.min("_serial")
        local_index = col("_serial")
    else:
        partition_window = (
            Window.partitionBy(*group, "_slice").orderBy("_serial").rowsBetween(*frame)
        )
        size = count_if(counted)
        origin = lit(0)
        local_index = count_if(counted).over(partition_window)
    partition_totals = partitioned.groupBy(*group, "_slice").agg(
        size.alias("_size"), origin.alias("_origin")
    )
    preceding_total = F.sum("_size").over(
        Window.partitionBy(*group).orderBy("_slice").rowsBetween(*frame)
    )
    offsets = partition_totals.select(
        *group,
        "_slice",
        (coalesce(preceding_total, lit(0)) - col("_origin")).alias("_offset"),
    )
    return (
        partitioned.withColumn("_local", local_index)
        .join(materialize(offsets), [*group, "_slice"])
        .select(*rows.columns, (col("_offset") + col("_local")).alias(name))
    )


def find_gaps(rows: DataFrame, series: Sequence[str], tick: Column) -> DataFrame:
    """Find gaps in each series of integer ticks, returning the ticks ``before`` and ``after`` each gap.

    Ticks are aggregated into 64-bit masks before the shuffle, so the window over a series processes at most
    one row per 64 ticks of its time range, regardless of the input row count.
    """
    masks = (
        rows.select(*series, tick.alias("_tick"))
        .groupBy(*series, expr("_tick & -64").alias("_base"))
        .agg(expr("bit_or(shiftleft(1L, int(_tick & 63)))").alias("_mask"))
    )

    def highest_tick(mask: Column) -> Column:
        return col("_base") + length(F.bin(mask)) - 1

    previous_tick = lag(highest_tick(col("_mask"))).over(
        Window.partitionBy(*series).orderBy("_base")
    )
    lower_bits = expr("_mask & ~shiftleft(-1L, _bit)")
    return (
        masks.withColumn("_previous", previous_tick)
        .withColumn("_bit", explode(inclusive_range(0, 63)))
        .where("getbit(_mask & ~shiftleft(_mask, 1), _bit) = 1")
        .select(
            *series,
            when(lower_bits != 0, highest_tick(lower_bits))
            .otherwise(col("_previous"))
            .alias("before"),
            (col("_base") + col("_bit")).alias("after"),
        )
        .where("after - before > 1")
    )


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield a batch's rows as dicts within a task. Converts in small chunks, as dicts use far more memory."""

    def to_list(column: pa.Array) -> list:
        # NumPy conversion is much faster, but would turn nulls in numeric columns into NaN.
        is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(
            column.type
        )
        if column.type in (pa.string(), pa.binary()) or (
            is_numeric and not column.null_count
        ):
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    names = batch.schema.names
    chunk_size = min(
        len(batch) * _CONVERTED_BYTES // (batch.nbytes + 1) + 1, _CONVERTED_ROWS
    )
    for start in range(0, len(batch), chunk_size):
        yield from (
            dict(zip(names, row))
            for row in zip(*map(to_list, batch.slice(start, chunk_size).columns))
        )


def map_batches(
    rows: DataFrame,
    passthrough_cols: Sequence[str],
    added_schema: str,
    func: Callable[[pa.RecordBatch], Iterable[tuple[Sequence[int], dict]]],
) -> DataFrame:
    """Apply ``func`` to Arrow batches, returning ``passthrough_cols`` and the columns declared in ``added_schema``.

    ``func`` yields pairs of source row indices (one per output row) and added columns.
    NaN in the added columns is converted to null.
    """
    added_fields = StructType.fromDDL(added_schema)
    added_arrow_schema = to_arrow_schema(added_fields)
    output_names = [*passthrough_cols, *added_fields.names]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_indices, columns in func(batch):
                source_indices = pa.array(source_indices, pa.int64())
                passthrough_arrays = [
                    batch[name].take(source_indices) for name in passthrough_cols
                ]
                added_arrays = [
                    pa.array(columns[field.name], field.type, from_pandas=True)
                    for field in added_arrow_schema
                ]
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + added_arrays, output_names
                )

    ship_package(rows.sparkSession)
    return rows.mapInArrow(
        process_partition,
        StructType(
            [rows.schema[name] for name in passthrough_cols] + added_fields.fields
        ),
    )


def map_partitions_with_log(
    rows: DataFrame,
    log_schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
) -> DataFrame:
    """Apply ``func`` to each partition's batches and stream out the ``log_schema`` rows that it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(log_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in itertools.batched(func(batches), _CONVERTED_ROWS):
            yield pa.RecordBatch.from_pylist(list(entries), arrow_schema)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, log_schema)
