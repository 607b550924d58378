"""Jobs that download raw provider files: full manifests and the weekly air-quality archive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from skyframe import presets
from skyframe.operators import manifests
from skyframe.operators.relational import create_local_table, never_broadcast
from skyframe.sources.landing import fetch_files
from skyframe.sources.reports import Reports
from skyframe.sources.tables import SCHEMAS
from skyframe.sources.transports import CamsTransport, Transport
from skyframe.workspace import scratch


def download_manifest(
    manifest: DataFrame,
    transport: Transport,
    root: str,
    listing: DataFrame | None = None,
) -> Reports:
    """Download a manifest's files to their target paths under ``root`` and write the ``fetch_log`` report.

    A file is skipped if ``listing`` shows it at one of the storage sites, or an earlier run downloaded it.
    The log has one row per request and file, but a file shared by several requests is fetched only once.
    """
    spark = manifest.sparkSession
    listing = (
        create_local_table(spark, [], SCHEMAS["stored_files"])
        if listing is None
        else listing
    )
    reports = Reports(spark, root)
    key = ["request_id", "url", "target"]
    with scratch(spark) as materialize:
        files = materialize(manifests.with_listed_size(manifest, listing))
        pending = files.filter("listed_bytes IS NULL")
        fetched = pending.select(key).join(
            fetch_files(pending, transport, root, name="target"), ["url", "target"]
        )
        skipped = files.filter("listed_bytes IS NOT NULL").select(
            *key, lit("skipped").alias("outcome"), col("listed_bytes").alias("n_bytes")
        )
        reports.write(
            "fetch_log", skipped.unionByName(fetched, allowMissingColumns=True)
        )
    return reports


def probe_runs(requests: DataFrame, transport: Transport) -> DataFrame:
    """Check how much of each requested model run is available from the provider, without storing any files."""
    manifest = manifests.forecast_manifest(requests)
    fetch_log = fetch_files(manifest.select("url"), transport, expand=True)
    return (
        never_broadcast(manifest)
        .join(fetch_log, "url")
        .groupBy("request_id", "job")
        .agg(*manifests.fetch_log_aggregates())
    )


def build_cams_archive(
    requests: DataFrame,
    transport: Transport,
    root: str,
    listing: DataFrame | None = None,
) -> Reports:
    """Download each requested week's air-quality files. In the ``weeks`` report, ``ok`` is false if a week has none."""
    manifest = manifests.cams_manifest(requests)
    reports = download_manifest(manifest, transport, root, listing)
    is_stored = col("outcome") != "failed"
    sorted_targets = sort_array(
        collect_list(when(is_stored, struct("mention", "target")))
    )["target"]
    outcomes = ("skipped", "fetched", "failed")
    counts = (
        count_if(col("outcome") == name).cast("int").alias(f"n_{name}")
        for name in outcomes
    )
    weekly_summary = (
        reports["fetch_log"]
        .join(
            never_broadcast(manifest.select("request_id", "url", "mention")),
            ["request_id", "url"],
        )
        .groupBy("request_id")
        .agg(
            *counts,
            array_join(sorted_targets, ", ").alias("files"),
            coalesce(F.sum("n_bytes"), lit(0)).alias("partition_size"),
            F.max(is_stored).alias("ok"),
        )
    )
    reports.write("weeks", weekly_summary)
    return reports


def archive_cams_weeks(
    spark: SparkSession,
    weeks: Iterable[dt.date],
    root: str,
    variables: Iterable[str] = presets.CAMS_VARIABLES,
    transport: Transport = CamsTransport(),
) -> Reports:
    """Run ``build_cams_archive`` for the weeks containing the given dates. Weeks start on Sunday."""
    week_starts = {
        dt.datetime.combine(day, dt.time()) - dt.timedelta(days=day.isoweekday() % 7)
        for day in weeks
    }
    common_fields = {
        "job": "cams",
        "base_url": presets.CAMS_DATASET,
        "folder": "",
        "variables": list(variables),
    }
    requests = (
        {
            "request_id": int(f"{start:%Y%m%d}"),
            "start_at": start,
            "end_at": start + dt.timedelta(days=7),
            **common_fields,
        }
        for start in week_starts
    )
    return build_cams_archive(
        create_local_table(spark, requests, SCHEMAS["build_requests"]), transport, root
    )
