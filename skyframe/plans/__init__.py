"""Batch jobs. Each takes its inputs and an output root, is safe to rerun, and writes reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from skyframe.sources.archive import Archive, Layout
from skyframe.sources.reports import Reports


@dataclass(frozen=True)
class JobOutput:
    """The archive and reports that a job writes under its output root."""

    archive: Archive
    reports: Reports

    @classmethod
    def at(cls, spark: SparkSession, root: str, layout: Layout) -> JobOutput:
        archive = Archive(spark, root, layout)
        return cls(archive, Reports(spark, archive.root))
