"""Transports for the solar meter API, which returns one CSV response per time slot."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession

from skyframe.operators import meter_requests
from skyframe.operators.relational import create_local_table
from skyframe.presets import METER_API_URL, SYSTEMS_ENDPOINT
from skyframe.sources.landing import per_file
from skyframe.sources.transports import HttpTransport
from skyframe.workspace import materialize

# Connection failures (None) and these server errors are transient, so they are retried.
_TRANSIENT_STATUSES = (None, 500, 502, 503, 504)


class MeterTransport(Protocol):
    """Interface for executing planned meter API requests."""

    def answer(self, slots: DataFrame) -> DataFrame:
        """Add each slot's final ``status`` and ``body``; both are null if there was no response."""


@dataclass(frozen=True)
class ReplayTransport:
    """Replays the latest recorded response for each slot."""

    replies: DataFrame

    def answer(self, slots: DataFrame) -> DataFrame:
        latest_responses = meter_requests.get_latest_responses(
            self.replies, "status", "body"
        )
        return slots.join(
            latest_responses, list(meter_requests.SLOT_KEY), "left"
        ).select(*slots.columns, "status", "body")


@dataclass(frozen=True)
class MeterApi:
    """Calls the provider from the executors. Credentials are never written to tables or logs."""

    user_id: str
    api_key: str = field(repr=False)
    base_url: str = METER_API_URL
    retries: int = 10
    http: HttpTransport = HttpTransport()

    def answer(self, slots: DataFrame) -> DataFrame:
        return per_file(
            slots.repartition(self.http.concurrency),
            slots.columns,
            "status int, body string",
            self._call,
        )

    def systems(self, spark: SparkSession) -> DataFrame:
        """Fetch the current list of systems. Raises on failure, as readings cannot be matched to systems without it."""
        response = materialize(
            self.answer(
                create_local_table(
                    spark, [{"endpoint": SYSTEMS_ENDPOINT}], "endpoint string"
                )
            )
        )
        failure = meter_requests.unusable_replies(response).select("reason").first()
        if failure:
            raise RuntimeError(
                f"the meter API gave no list of systems: {failure.reason}"
            )
        return meter_requests.parse_system_records(response).drop(
            "endpoint", "status", "record_no"
        )

    def _call(self, slot: dict):
        bounds = {"start_at": slot.get("slot_start"), "end_at": slot.get("slot_end")}
        query = {name: time.isoformat() for name, time in bounds.items() if time}
        url = f"{self.base_url}/{slot['endpoint']}?{urlencode({**query, 'user_id': self.user_id, 'key': self.api_key})}"
        for attempt in range(1, self.retries + 2):
            status, content, _ = self.http.get_whole(url, attempt)
            if status not in _TRANSIENT_STATUSES:
                break
        yield {
            "status": status,
            "body": None if content is None else content.decode(errors="replace"),
        }
