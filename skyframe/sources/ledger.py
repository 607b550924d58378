"""Track the inputs that a step has processed, so that later runs can read incrementally.

An input is identified by a file's path, size and modification time, plus the indices of the rows passed to the run.
Tracking is therefore independent of event dates and arrival order, and processing part of a file does not cause the
next run to skip the rest. Identifying inputs reads only metadata, never data columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from skyframe.operators.relational import null_safe_anti_join
from skyframe.sources.archive import Archive, Layout
from skyframe.workspace import scratch

_INPUTS_LAYOUT = Layout(
    "file string, file_bytes bigint, modified_micros bigint, n_rows bigint, positions bigint"
)
# Maximum number of paths in a file filter. If there are more new files than this, all files are read.
_MOST_NAMED_FILES = 10_000


class InputLedger:
    """A ledger of the ``inputs`` processed by one step, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.inputs = Archive(spark, root, _INPUTS_LAYOUT)

    @contextmanager
    def unseen(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows of unprocessed inputs, and mark those inputs as processed if the block succeeds.

        Rows that are not read directly from Parquet files are never recorded, so the step must be idempotent.
        """
        current_inputs = _summarize_input_files(df)
        if current_inputs is None or not self.inputs.folders():
            yield df
            if current_inputs is not None:
                self.inputs.append(current_inputs)
            return
        with scratch(df.sparkSession) as materialize:
            new_inputs = materialize(
                null_safe_anti_join(
                    current_inputs, self.inputs.read(), current_inputs.columns
                )
            )
            new_paths = [
                row.file
                for row in new_inputs.select("file")
                .limit(_MOST_NAMED_FILES + 1)
                .collect()
            ]
            yield (
                df
                if len(new_paths) > _MOST_NAMED_FILES
                else df.filter(col("_metadata.file_path").isin(new_paths))
            )
            if new_paths:
                self.inputs.append(new_inputs)


def _summarize_input_files(df: DataFrame) -> DataFrame | None:
    try:
        row_metadata = df.select(
            df.metadataColumn("_metadata").alias("origin")
        ).selectExpr(
            "origin.file_path AS file",
            "origin.file_size AS file_bytes",
            "unix_micros(origin.file_modification_time) AS modified_micros",
            "origin.row_index",
        )
    except AnalysisException:
        # This metadata is unavailable for non-Parquet sources, and after a union or an aggregation.
        return None
    aggregates = count("*").alias("n_rows"), bit_xor(xxhash64("row_index")).alias(
        "positions"
    )
    return row_metadata.groupBy("file", "file_bytes", "modified_micros").agg(
        *aggregates
    )
