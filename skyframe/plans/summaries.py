"""Incrementally updated summary tables that handle late-arriving and duplicate input."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyframe.operators.relational import null_safe_semi_join
from skyframe.session import run_concurrently
from skyframe.sources.archive import Archive
from skyframe.workspace import scratch


@dataclass(frozen=True)
class IncrementalSummary:
    """A summary ``table`` with one row per ``group`` of ``facts``. ``summarise`` must ignore duplicate facts.

    Facts are persisted as Parquet instead of streaming state, so they need no watermark and are not held in memory.
    Each batch rereads only the fact partitions that it affects.
    """

    facts: Archive
    table: Archive
    group: tuple[str, ...]
    summarise: Callable[[DataFrame], DataFrame]

    def add(self, batch: DataFrame) -> None:
        """Append a batch of facts and recompute the affected groups.

        The summary update is idempotent: replaying a batch changes no rows, except to complete an interrupted call.
        """
        facts = self.facts.around(batch)
        existing_facts = facts.read_near(batch, self.group)
        affected_facts = (
            batch
            if existing_facts is None
            else batch.unionByName(
                null_safe_semi_join(existing_facts, batch, self.group)
            )
        )
        run_concurrently(
            self.table.spark,
            lambda: facts.append(batch),
            lambda: self._refresh(affected_facts),
        )

    def _refresh(self, facts: DataFrame) -> None:
        with scratch(self.table.spark) as materialize:
            self.table.upsert(materialize(self.summarise(facts)), self.group)
