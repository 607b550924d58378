"""Queries over meter API requests and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyframe.operators import meter_requests
from skyframe.presets import SYSTEMS_ENDPOINT
from skyframe.sources.meter_api import ReplayTransport
from skyframe.sources.reports import Reports
from skyframe.sources.tables import Tables
from skyframe.workspace import materialize, make_unique_location


def request_validate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each meter request's first validation error, or the endpoint to call if it is valid."""
    requests = Tables(spark, data_dir).requests("pv_readings")
    return meter_requests.validate(requests, strict).select(
        "request_id", "error", "endpoint"
    )


def time_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand valid meter requests into time slots, one per API call."""
    requests = Tables(spark, data_dir).requests("pv_readings")
    return meter_requests.plan_slots(requests).select(
        "request_id", "slot_start", "slot_end"
    )


def response_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as usable, an HTTP error, an API error with status 200, or empty."""
    outcome = meter_requests.outcome().alias("outcome")
    return Tables(spark, data_dir)["pv_responses"].select(
        "response_id", "request_id", outcome
    )


def csv_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed readings from successful responses, reporting responses that yield none as ``unusable_replies``."""
    responses = meter_requests.filter_reading_responses(
        Tables(spark, data_dir)["pv_responses"]
    )
    responses = responses.select("response_id", "status", "body")
    unusable_responses = meter_requests.unusable_replies(responses).select(
        "response_id", "reason"
    )
    Reports(spark, make_unique_location(spark, "meter-replies")).write(
        "unusable_replies", unusable_responses
    )
    return meter_requests.parse_reading_records(responses).drop("status")


def pv_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slots that have no usable response yet, so that a restart refetches only those."""
    tables = Tables(spark, data_dir)
    return meter_requests.plan_refetch(
        tables.requests("pv_readings"), tables["pv_responses"]
    )


def meter_readings_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API's readings, across all owners, for each request whose slots all succeeded."""
    tables = Tables(spark, data_dir)
    slots = meter_requests.plan_slots(tables.requests("pv_readings"))
    slot_results = materialize(ReplayTransport(tables["pv_responses"]).answer(slots))
    return meter_requests.exclude_failed_requests(
        slot_results, meter_requests.failed_slots(slot_results)
    )


def system_metadata_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed system records from every system list returned by the API."""
    responses = Tables(spark, data_dir)["pv_responses"].filter(
        col("endpoint") == SYSTEMS_ENDPOINT
    )
    return meter_requests.parse_system_records(
        responses.select("response_id", "status", "body")
    ).drop("status")
