"""Report and quarantine tables that a job writes alongside its archive."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyframe import storage
from skyframe.sources.archive import Archive, Layout

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reports:
    """Named tables stored under ``{root}/_reports``. Read one with ``reports[name]``."""

    spark: SparkSession
    root: str

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write this run's version of a report and read it back. Earlier versions are retained on disk as history."""
        table = self._table(name, df.schema)
        written = table.replace(df)
        log.info("wrote the report %r below %s", name, self.root)
        return table.read(written)

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Append rejected rows to a quarantine table. Reruns do not append the same rows again."""
        self._table(name, df.schema).append_new(df, df.columns)
        log.info("updated the quarantine %r below %s", name, self.root)

    def quarantine_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Quarantine a micro-batch. Replays are detected by batch ID, so rows identical to earlier ones are kept."""
        if not df.isEmpty():
            self._table(name, df.schema).append_batch(df, batch_id)

    def get(self, name: str) -> DataFrame | None:
        """Return a report, or ``None`` if no run has written it."""
        table = self._table(name, StructType())
        folders = table.folders()
        return table.read(folders, extra_columns=True) if folders else None

    def names(self) -> list[str]:
        """List the names of existing report and quarantine tables."""
        folders = storage.HadoopPath(
            self.spark, storage.join(self.root, "_reports", "*")
        ).matches()
        return [folder.rsplit("/", 1)[1] for folder in folders]

    def __getitem__(self, name: str) -> DataFrame:
        report = self.get(name)
        if report is None:
            raise KeyError(f"no report {name!r} below {self.root}")
        return report

    def _table(self, name: str, schema: StructType) -> Archive:
        return Archive(
            self.spark, storage.join(self.root, "_reports", name), Layout(schema)
        )
