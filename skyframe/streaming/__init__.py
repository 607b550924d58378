"""Structured Streaming jobs that keep tables up to date as data arrives.

Each job takes a streaming ``DataFrame`` and a root path, and starts a query. With ``every=None`` the query
processes all available data and stops; with a trigger interval such as ``"1 minute"`` it keeps running.
Checkpoints are stored under the root and every sink is idempotent, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyframe import storage
from skyframe.sources.archive import Archive
from skyframe.sources.reports import Reports
from skyframe.workspace import scratch


@dataclass(frozen=True)
class LiveTable:
    """An archive and the streaming query that writes to it."""

    query: StreamingQuery
    archive: Archive

    def finished(self) -> DataFrame:
        """Wait for the query to terminate, raising if it failed, and read the table."""
        self.query.awaitTermination()
        return self.archive.read()


def start_archive_stream(
    archive: Archive,
    stream: DataFrame,
    write_batch: Callable[[DataFrame], object],
    every: str | None,
    mode: str = "append",
    set_aside: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> LiveTable:
    """Start a query that writes each non-empty micro-batch of ``stream`` to ``archive`` using ``write_batch``.

    ``set_aside`` maps each quarantine name to a function that selects the rows to quarantine from a batch.
    """
    reports = Reports(archive.spark, archive.root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sinks read a batch several times, so materialize it to avoid recomputation and repeated state updates.
        with scratch(archive.spark) as materialize_temp:
            batch_df = materialize_temp(batch_df)
            if not batch_df.isEmpty():
                for name, quarantine_filter in (set_aside or {}).items():
                    reports.quarantine_batch(
                        name, quarantine_filter(batch_df), batch_id
                    )
                write_batch(batch_df)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", storage.join(archive.root, "_progress")
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return LiveTable(
        writer.foreachBatch(process_batch).trigger(**trigger).start(), archive
    )
