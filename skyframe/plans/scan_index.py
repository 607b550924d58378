"""An index of the scans in an archive of lines, so that a job can resume without reading the data files.

Each entry references the write that contains its scan and is valid only while that write is active. The index is
therefore written before the lines are committed, and stays consistent if a job is interrupted at any point.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyframe import storage
from skyframe.operators.relational import create_local_table, null_safe_semi_join
from skyframe.sources.archive import Archive, Layout


@dataclass(frozen=True)
class ScanIndex:
    """Scan index for ``lines``, an archive or archive view whose partition columns include ``partition_month``."""

    lines: Archive

    def add(self, scans: DataFrame, write_id: str) -> None:
        """Append index entries for the scans in a pending write."""
        self._entries().append(
            scans.select(*self._key(), lit(write_id).alias("written_by"))
        )

    def stored(self) -> DataFrame:
        """Return the partition values and ``scan_time`` of every stored scan.

        Falls back to reading the data files for unindexed writes, such as streaming writes.
        """
        folders = self.lines.folders()
        partition_columns = self.lines.layout.partition_by
        if not folders:
            return self.lines.read(folders).select(self._key())
        months = {
            folder.partition[partition_columns.index("partition_month")]
            for folder in folders
        }
        active_writes = (
            {"written_by": write_id}
            for write_id in {folder.write_id for folder in folders}
        )
        entries = self._entries().within(partition_month=months).read()
        entries = null_safe_semi_join(
            entries,
            create_local_table(self.lines.spark, active_writes, "written_by string"),
            ["written_by"],
        )
        indexed_write_ids = {
            row.written_by for row in entries.select("written_by").distinct().collect()
        }
        unindexed_lines = self.lines.read(
            [folder for folder in folders if folder.write_id not in indexed_write_ids]
        )
        entries = null_safe_semi_join(
            entries, self.lines.partitions(folders), partition_columns
        )
        return entries.select(self._key()).union(
            unindexed_lines.select(self._key()).distinct()
        )

    def _key(self) -> list[str]:
        return [*self.lines.layout.partition_by, "scan_time"]

    def _entries(self) -> Archive:
        key_schema = ", ".join(
            f"{name} {self.lines.schema[name].dataType.simpleString()}"
            for name in self._key()
        )
        layout = Layout(f"{key_schema}, written_by string", ("partition_month",))
        return Archive(
            self.lines.spark, storage.join(self.lines.root, "_scans"), layout
        )
