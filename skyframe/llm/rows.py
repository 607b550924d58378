"""Helpers for adding result columns to document tables that may have extra columns and duplicate ids."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyframe.llm.arrays import run_offsets
from skyframe.workspace import materialize, ship_package

BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and, since texts vary in size, cap Arrow batches by bytes unless a cap is already set."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def batch_slices(values: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices of whole rows that start within ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length
        if isinstance(values, (pa.ListArray, pa.LargeListArray))
        else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    bounds = run_offsets((np.cumsum(lengths) - lengths) // size).tolist()
    return map(slice, bounds, bounds[1:])


def text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().int}"


def add_computed_columns(
    df: DataFrame, output_ddl: str, func: Callable[..., dict], *inputs: Column
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``func`` to Arrow arrays of ``inputs``.

    Only the input columns are sent to Python, in batches of a few megabytes. No shuffle is required.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in batch_slices(batch.field(0)):
                result = func(*batch[row_slice].flatten())
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )

    prepare_workers(df.sparkSession)
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for every filter on its result.
    udf = arrow_udf(compute, schema).asNondeterministic()
    temp_col = temp_column_name()
    computed_df = df.withColumn(temp_col, udf(struct(*inputs)))
    return computed_df.withColumns(
        {field: col(temp_col)[field] for field in schema.names}
    ).drop(temp_col)


def attach(df: DataFrame, results_df: DataFrame, **key: Column) -> DataFrame:
    """Left join the non-key columns of ``results_df``, which must have at most one row per key, onto ``df``.

    ``key`` maps each join key column of ``results_df`` to an expression on ``df``. Unmatched rows get nulls. The
    join is null-safe, and adaptive query execution can split skewed keys.
    """
    result_col = temp_column_name()
    key_cols = {name: temp_column_name() for name in key}
    join_conditions = [
        col(key_cols[name]).eqNullSafe(col(result_col)[name]) for name in key
    ]
    return (
        df.withColumns({key_cols[name]: value for name, value in key.items()})
        .join(results_df.select(struct("*").alias(result_col)), join_conditions, "left")
        .withColumns(
            {
                name: col(result_col)[name]
                for name in results_df.columns
                if name not in key
            }
        )
        .drop(result_col, *key_cols.values())
    )


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents with a 64-bit surrogate key per distinct (id, text) pair. ``key`` names its column in ``rows``.

    The key is the id itself, which compresses well. If the id is null or shared by different texts, a hash is used.
    """

    rows: DataFrame
    key: str
    n_bytes: int
    ids_repeat: bool

    @classmethod
    def of(cls, documents: DataFrame) -> KeyedDocuments:
        doc_id = col("doc_id").cast("long")
        text_hash = xxhash64("text")
        id_stats_df = documents.groupBy(doc_id.alias("id")).agg(
            (F.min(text_hash) != F.max(text_hash)).alias("shared"),
            F.sum(octet_length("text")).alias("n_bytes"),
            (count("*") > 1).alias("repeats"),
        )
        agg_exprs = F.sum("n_bytes").alias("n_bytes"), bool_or("repeats").alias(
            "repeats"
        )
        summary_df = materialize(
            id_stats_df.groupBy(when(col("shared"), col("id")).alias("id")).agg(
                *agg_exprs
            )
        )
        n_bytes, has_duplicate_ids, n_conflicts = summary_df.agg(
            *agg_exprs, count("id")
        ).first()
        key = temp_column_name()
        conflicts_df = summary_df.where("id IS NOT NULL").select(
            "id", lit(True).alias(key)
        )
        flagged_df = (
            attach(documents, conflicts_df, id=doc_id)
            if n_conflicts
            else documents.withColumn(key, lit(False))
        )
        key_expr = when(col(key) | doc_id.isNull(), xxhash64(doc_id, "text")).otherwise(
            doc_id
        )
        return cls(
            flagged_df.withColumn(key, key_expr),
            key,
            n_bytes or 0,
            bool(has_duplicate_ids),
        )

    def texts(self) -> DataFrame:
        """Select only the ``key``, ``doc_id`` and ``text`` columns."""
        return self.rows.select(
            col(self.key).alias("key"), col("doc_id").cast("long"), text().alias("text")
        )

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Left join ``results_df`` onto the documents by ``key`` and drop the surrogate key."""
        return attach(self.rows, results_df, key=col(self.key)).drop(self.key)
