"""Validate meter API requests, plan API calls, and classify and parse the responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    assert_true,
    coalesce,
    col,
    count,
    format_string,
    get,
    greatest,
    lit,
    nullif,
    posexplode_outer,
    transform,
    when,
)

from skyframe.functions import csv_text, times
from skyframe.functions.numbers import parse_finite
from skyframe.operators.relational import (
    computed_once,
    expand_range,
    get_latest_records,
    null_safe_anti_join,
)
from skyframe.presets import METER_ENDPOINTS, METER_API_ERRORS

SLOT_KEY = ("request_id", "slot_start")


def validate(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``error`` (the first failed validation rule) and ``endpoint`` (null for invalid requests).

    ``submitted_at`` is used as the current time. With ``strict``, an invalid request raises when evaluated.
    """
    start = col("start_at")
    end = col("end_at")
    now = col("submitted_at")
    endpoint = coalesce(
        *(
            when(col("period_mins") == mins, name)
            for mins, name in METER_ENDPOINTS.items()
        )
    )
    error = (
        when(start.isNull() | end.isNull(), "missing_bound")
        .when(start > now, "start_in_future")
        .when(end > now, "end_in_future")
        .when(end <= start, "end_not_after_start")
        .when(endpoint.isNull(), "bad_period")
    )
    if strict:
        message = format_string("invalid meter request %d: %s", "request_id", error)
        requests = requests.filter(assert_true(error.isNull(), message).isNull())
    return requests.withColumns(
        {"error": error, "endpoint": when(error.isNull(), endpoint)}
    )


def plan_slots(requests: DataFrame) -> DataFrame:
    """Expand each valid request into one API call per slot (at least one), rounding bounds up to slot boundaries."""
    period = col("period_mins")
    first_slot = times.next_slot_number("start_at", period)
    last_slot = greatest(first_slot, times.next_slot_number("end_at", period) - 1)
    bounds = (
        validate(requests)
        .filter("error IS NULL")
        .select(
            "request_id",
            period,
            "endpoint",
            first_slot.alias("first"),
            last_slot.alias("last"),
        )
    )
    return expand_range(bounds, col("first"), col("last"), "slot").select(
        "request_id",
        period,
        "endpoint",
        times.slot_start("slot", period).alias("slot_start"),
        times.slot_start(col("slot") + 1, period).alias("slot_end"),
    )


def outcome() -> Column:
    """Classify a response by its ``status`` and ``body`` as ``ok`` or the first matching error."""
    body = col("body")
    result = when(~col("status").eqNullSafe(200), "http_error")
    for error_name, error_text in METER_API_ERRORS.items():
        result = result.when(body.contains(error_text), error_name)
    return result.when(body.rlike(r"(?U)\S"), "ok").otherwise("empty")


def filter_successful_responses(replies: DataFrame) -> DataFrame:
    """Return the responses whose outcome is ``ok``."""
    return replies.filter(outcome() == "ok")


def unusable_replies(replies: DataFrame) -> DataFrame:
    """Return failed or malformed responses, with ``reason`` set to their outcome or ``broken_quoting``."""
    quoting_error = when(~csv_text.is_well_quoted(col("body")), "broken_quoting")
    reason = coalesce(nullif(outcome(), lit("ok")), quoting_error)
    return computed_once(replies, reason=reason).filter("reason IS NOT NULL")


def filter_reading_responses(replies: DataFrame) -> DataFrame:
    """Return responses from the meter reading endpoints, adding each endpoint's ``period_mins``."""
    period = coalesce(
        *(when(col("endpoint") == name, mins) for mins, name in METER_ENDPOINTS.items())
    )
    return replies.filter(col("endpoint").isin(*METER_ENDPOINTS.values())).withColumn(
        "period_mins", period
    )


def get_latest_responses(replies: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of each slot's latest response, with the response count in ``n_replies``."""
    order_by = ["attempt", "response_id"]
    return get_latest_records(
        replies.select(*SLOT_KEY, *order_by, *columns),
        SLOT_KEY,
        order_by,
        count("*").alias("n_replies"),
    )


def plan_refetch(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the slots to refetch on restart: ``unanswered`` slots and those whose latest response ``failed``."""
    latest_responses = get_latest_responses(
        replies, "status", (outcome() == "ok").alias("good")
    )
    return (
        plan_slots(requests)
        .join(latest_responses, list(SLOT_KEY), "left")
        .filter(~col("good").eqNullSafe(True))
        .select(
            *SLOT_KEY,
            when(col("good").isNull(), "unanswered")
            .otherwise("failed")
            .alias("reason"),
            coalesce("n_replies", lit(0)).cast("int").alias("n_replies"),
            col("status").alias("last_status"),
        )
    )


def parse_csv_records(replies: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Explode ``body`` into one row per CSV record, with ``record_no`` and the requested fields as strings.

    Field positions come from each body's own header. Fields that are absent, empty or beyond the end of
    a truncated record are null.
    """
    passthrough_cols = [name for name in replies.columns if name != "body"]
    header = transform(csv_text.split_fields(get("_records", 0)), csv_text.field_text)
    positions = {
        f"_at_{name}": array_position("_header", name).cast("int") - 1
        for name in field_names
    }
    records = (
        replies.select(
            *passthrough_cols, csv_text.split_records(col("body")).alias("_records")
        )
        .withColumn("_header", header)
        .withColumns(positions)
        .select(
            *passthrough_cols,
            *positions,
            posexplode_outer("_records").alias("record_no", "_record"),
        )
        .filter("record_no > 0")
    )
    return computed_once(records, _fields=csv_text.split_fields(col("_record"))).select(
        *passthrough_cols,
        "record_no",
        *(
            csv_text.field_text(get("_fields", f"_at_{name}")).alias(name)
            for name in field_names
        ),
    )


def parse_reading_records(replies: DataFrame) -> DataFrame:
    """Parse typed meter readings from successful responses. ``date`` and ``note`` remain raw strings."""
    records = parse_csv_records(
        filter_successful_responses(replies),
        ["ss_id", "date", "energy_wh", "voltage", "note"],
    )
    return _typed(records, ["energy_wh", "voltage"])


def failed_slots(slot_responses: DataFrame) -> DataFrame:
    """Return the slots whose response was unsuccessful, with their ``outcome``."""
    return slot_responses.select(
        *SLOT_KEY, "status", outcome().alias("outcome")
    ).filter("outcome != 'ok'")


def exclude_failed_requests(
    slot_responses: DataFrame, failures: DataFrame
) -> DataFrame:
    """Parse the readings of requests with no ``failed_slots``. One failed slot excludes the whole request."""
    successful = null_safe_anti_join(slot_responses, failures, ["request_id"])
    return parse_reading_records(
        successful.select("request_id", "period_mins", "slot_start", "status", "body")
    ).drop("status")


def parse_system_records(replies: DataFrame) -> DataFrame:
    """Parse typed system records from successful system list responses."""
    records = parse_csv_records(
        filter_successful_responses(replies),
        ["ss_id", "owner_name", "latitude", "longitude", "kwp"],
    )
    return _typed(records, ["latitude", "longitude", "kwp"])


def _typed(records: DataFrame, numbers: Sequence[str]) -> DataFrame:
    numeric_cols = {name: parse_finite(name) for name in numbers}
    return records.withColumns(
        {"ss_id": col("ss_id").try_cast("bigint"), **numeric_cols}
    )
