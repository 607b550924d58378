"""Diff two versions of a large table without shuffling the buckets that match."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, xxhash64

from skyframe.operators.relational import expand_range, look_up, union_all
from skyframe.workspace import materialize


def surplus(
    source: DataFrame,
    target: DataFrame,
    bucket_exprs: Sequence[Column],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return the ``source`` rows missing from ``target``, as a null-safe multiset difference (``EXCEPT ALL``).

    Rows are compared on the columns of ``target``; other columns pass through. ``bucket_exprs`` are expressions over
    the compared columns that split both tables into buckets. A first pass compares each bucket's row count and
    checksum, ``materialize_fn`` stores the result, and only mismatched buckets are shuffled. Choose expressions that
    concentrate the differences in few buckets.

    Duplicate rows are shuffled as a single count, then redistributed across the cluster when expanded for output.
    """
    key = target.columns
    bucket_cols = {f"_block{index}": expr for index, expr in enumerate(bucket_exprs)}
    signed_rows = union_all(
        df.withColumn("_sign", lit(sign)) for df, sign in ((source, 1), (target, -1))
    ).withColumns(bucket_cols)
    signed_hash = xxhash64(*key, *map(isnull, key)).cast("decimal(20, 0)") * col(
        "_sign"
    )
    has_mismatch = (F.max("_sign") > 0) & (
        (F.sum("_sign") != 0) | (F.sum(signed_hash) != 0)
    )
    mismatched_buckets = materialize_fn(
        signed_rows.groupBy(*bucket_cols)
        .agg(has_mismatch.alias("_differs"))
        .filter("_differs")
        .select(*bucket_cols)
    )

    signed_counts = (
        look_up(signed_rows, mismatched_buckets, list(bucket_cols), "left_semi")
        .groupBy(*source.columns, "_sign")
        .agg(F.sum("_sign").alias("_count"))
    )
    # The target count is negative and sorts first, so it cancels that many source rows with the same key.
    passthrough_cols = [name for name in source.columns if name not in key]
    running_total = F.sum("_count").over(
        Window.partitionBy(*key).orderBy("_sign", *passthrough_cols)
    )
    missing_counts = signed_counts.withColumn(
        "_owed", least("_count", running_total)
    ).filter("_owed > 0")
    return expand_range(missing_counts, lit(1), col("_owed"), "_copy").select(
        *source.columns
    )
