"""Input tables and their declared schemas. All timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyframe import storage

SCHEMAS = {
    # The provider's list of PV systems; a system may be listed several times.
    "pv_systems": """
        ss_id bigint, owner_name string, latitude double, longitude double, kwp double, orientation double,
        tilt double""",
    # Raw meter readings; `date` is the slot start time as an unvalidated string.
    "pv_readings": "ss_id bigint, period_mins int, date string, energy_wh double, received_at timestamp_ntz",
    # Raw meter API responses, one row per attempt.
    "pv_responses": """
        response_id bigint, request_id bigint, endpoint string, slot_start timestamp_ntz, attempt int,
        status int, received_at timestamp_ntz, body string""",
    # The scan catalogue. Rows with the same product_id are duplicates.
    "sat_products": """
        product_id bigint, collection_id bigint, satellite string, sub_lon double, sensing_start timestamp_ntz,
        sensing_end timestamp_ntz, published_at timestamp_ntz, entries array<string>,
        attrs struct<
            platform_name: string, start_time: timestamp_ntz, corrected: boolean,
            orbital_parameters: struct<actual_longitude: double, actual_latitude: double, actual_altitude: double>>,
        channel_attrs array<struct<variable: string, name: string, value: string>>""",
    # Decoded scans, one row per image line. Rows with the same product_id, variable and y_idx are duplicates.
    "sat_lines": """
        product_id bigint, variable string, y_idx int, y double, x_first double, x_step double,
        acq_time timestamp_ntz, pixels array<float>""",
    # The imager's channels, with their stacking order and normalisation bounds.
    "sat_channels": "variable string, channel_group string, ordinal int, minimum double, maximum double",
    # Decoded forecast values; `delivery` increases when the provider reissues a run.
    "nwp_fields": """
        cell_id bigint, model string, init_time timestamp_ntz, step_hours int, member int, variable string,
        level_type string, level double, step_type string, value float, delivery int, received_at timestamp_ntz""",
    # The forecast grid.
    "grid_cells": "cell_id bigint, latitude double, longitude double",
    # Archive definitions, with their schedules and bounding boxes.
    "datasets": """
        dataset string, unit string, start_date date, offset_hours int, lag_windows int, model string,
        summarised boolean, min_lon double, min_lat double, max_lon double, max_lat double""",
    # The arguments that jobs were submitted with; unused arguments are null.
    "build_requests": """
        request_id bigint, job string, dataset string, submitted_at timestamp_ntz, start_at timestamp_ntz,
        end_at timestamp_ntz, period_mins int, collection_id bigint, base_url string, folder string,
        steps array<int>, variables array<string>, level_variables array<string>""",
    # Provider responses, one row per URL and download attempt.
    "provider_files": "url string, attempt int, status int, served_at timestamp_ntz, content binary",
    # Satellite provider responses, one row per attempt to download a product's data file.
    "scan_files": "product_id bigint, attempt int, status int, served_at timestamp_ntz, content binary",
    # A file listing of the storage sites.
    "stored_files": "path string, n_bytes bigint, modified_at timestamp_ntz",
}


@dataclass(frozen=True)
class Tables:
    """Reads input tables from a folder in which each is a Parquet file or directory named ``{table}.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            storage.join(self.folder, f"{name}.parquet")
        )

    def requests(self, *jobs: str) -> DataFrame:
        """Return the build requests for the given jobs."""
        return self["build_requests"].filter(col("job").isin(*jobs))

    def stream(self, name: str, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
        """Read a table as a file stream, with a soft limit of ``max_bytes_per_trigger`` per micro-batch."""
        # The streaming file source rejects a single file path, but accepts a glob pattern that matches one.
        pattern = storage.join(self.folder, f"{{{name}.parquet}}")
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(pattern)
        )
