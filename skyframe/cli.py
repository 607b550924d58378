"""Command-line interface with one subcommand per archive job, intended to be run by a scheduler."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyframe import presets
from skyframe.functions.times import as_utc, time_literal
from skyframe.operators import imagery
from skyframe.operators.regridding import RegularGrid
from skyframe.operators.relational import only
from skyframe.plans import (
    downloads,
    exports,
    forecast_archives,
    image_stores,
    meter_archives,
    meter_publishing,
    regridded_runs,
    run_archives,
    run_stores,
    scan_archives,
    scan_ingest,
)
from skyframe.queries.registry import all_queries
from skyframe.session import build_session
from skyframe.sources import landing, native_scans, packed_scans
from skyframe.sources.archive import Archive
from skyframe.sources.grib2 import decode_grib2
from skyframe.sources.grid_files import decode_json_lines, read_folder
from skyframe.sources.meter_api import MeterApi
from skyframe.sources.reports import Reports
from skyframe.sources.tables import Tables
from skyframe.sources.transports import HttpTransport

_DECODERS = {"grib2": decode_grib2, "json": decode_json_lines}
_SCAN_DECODERS = {"native": native_scans.decode, "packed": packed_scans.decode}
_RUN_LAYOUTS = {"icon": run_archives.ICON_RUNS, "gfs": run_archives.GFS_RUNS}


def _month(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y-%m").date()


def _moment(text: str) -> dt.datetime:
    return as_utc(dt.datetime.fromisoformat(text))


def _utc_now() -> dt.datetime:
    return as_utc(dt.datetime.now(dt.timezone.utc))


def _chunks(text: str) -> presets.RunChunks:
    limits = (limit.split("=") for limit in text.split(","))
    return presets.RunChunks(
        **{axis: None if size == "all" else int(size) for axis, size in limits}
    )


def _grid(text: str) -> RegularGrid:
    latitude, longitude, step, n_latitudes, n_longitudes = text.split(",")
    return RegularGrid(
        float(latitude),
        float(longitude),
        float(step),
        int(n_latitudes),
        int(n_longitudes),
    )


_OPTIONS = {
    "--tables": {"required": True, "help": "folder of input tables"},
    "--root": {
        "required": True,
        "help": "where to write, on any store that Spark can reach",
    },
    "--source": {"required": True, "help": "root of the archive to read"},
    "--owner": {"default": presets.DEFAULT_OWNER, "help": "whose systems to keep"},
    "--period": {
        "type": int,
        "nargs": "+",
        "choices": list(presets.METER_ENDPOINTS),
        "help": "minutes; default both",
    },
    "--month": {
        "type": _month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "default all",
    },
    "--year": {"type": int, "nargs": "+", "help": "default all"},
    "--start": {
        "type": _moment,
        "required": True,
        "help": "ISO time; UTC unless it has an offset",
    },
    "--end": {"type": _moment, "required": True, "help": "ISO time, not included"},
    "--as-of": {"type": _moment, "help": "ISO time to run as if it were; default now"},
    "--crop": {
        "choices": list(presets.AREAS),
        "help": "keep only the pixels that cover this area",
    },
    "--grid-coordinates": {
        "action": "store_true",
        "help": "also store British National Grid coordinates",
    },
    "--scan-format": {
        "choices": list(_SCAN_DECODERS),
        "default": "native",
        "help": "of the provider's scan files",
    },
    "--collection": {"type": int, "nargs": "+", "help": "default all"},
    "--channel-group": {"choices": ["nonhrv", "hrv"], "default": "nonhrv"},
    "--validate": {"action": "store_true", "help": "also report missing pixels"},
    "--dataset": {"nargs": "+", "help": "default all"},
    "--model": {"choices": list(_RUN_LAYOUTS), "required": True},
    "--area": {"choices": ["eu", "global"], "required": True},
    "--date": {
        "type": dt.date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    },
    "--run": {
        "type": int,
        "nargs": "+",
        "default": presets.RUN_HOURS,
        "metavar": "HOUR",
        "help": "default all four",
    },
    "--week": {
        "type": dt.date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "any day of each week",
    },
    "--base-url": {"help": "where to fetch from, such as a mirror"},
    "--concurrency": {
        "type": int,
        "default": HttpTransport.concurrency,
        "help": "most requests at once",
    },
    "--format": {
        "choices": list(_DECODERS),
        "default": "grib2",
        "help": "of the provider's grid files",
    },
    "--publish-to": {"help": "root of the area's shared store"},
    "--remove-landed": {
        "action": "store_true",
        "help": "remove the files that this call lands once they are stored",
    },
    "--chunks": {
        "type": _chunks,
        "default": presets.RunChunks(),
        "metavar": "AXIS=N,...",
        "help": "of ICON stores",
    },
    "--grid": {
        "type": _grid,
        "default": RegularGrid(),
        "help": "LAT,LON,STEP,ROWS,COLUMNS; default the world",
    },
    "--max-km": {
        "type": float,
        "default": presets.REGRID_MAX_KM,
        "help": "how far a grid point's cell may be",
    },
    "--sites": {
        "required": True,
        "help": "Parquet table of site_id, latitude and longitude",
    },
    "--folder": {"required": True, "help": "where the files are"},
    "--on-error": {
        "choices": ["skip", "fail"],
        "default": "skip",
        "help": "what a bad file does",
    },
    "--only-group": {"choices": ["nonhrv", "hrv"], "help": "default all channels"},
    "--name": {"required": True, "help": "as listed in the README"},
}


def _show_reports(reports: Reports, *failure_dfs: DataFrame) -> int:
    """Show the first rows of each report. Return exit status 1 if any of ``failure_dfs`` is non-empty, else 0."""
    for name in reports.names():
        print(name)
        reports[name].show(truncate=120)
    return int(not all(df.isEmpty() for df in failure_dfs))


def meter_months(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive one owner's meter readings by month, building only completed months not yet archived."""
    tables = Tables(spark, args.tables)
    inputs = tables["pv_readings"], tables["pv_systems"]
    settings = args.root, args.owner, args.period, args.month, args.as_of or _utc_now()
    return _show_reports(
        meter_archives.build_monthly_archive(*inputs, *settings).reports
    )


def meter_catch_up(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append late-arriving readings to existing monthly meter archives."""
    tables = Tables(spark, args.tables)
    inputs = tables["pv_readings"], tables["pv_systems"]
    return _show_reports(
        meter_archives.append_missing_readings(
            *inputs, args.root, args.owner, args.period, args.month
        ).reports
    )


def meter_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill the meter months due under each dataset's schedule, as plain Parquet with their published names."""
    tables = Tables(spark, args.tables)
    inputs = tables["datasets"], tables["pv_readings"], tables["pv_systems"]
    meter_publishing.backfill(*inputs, args.root, args.as_of or _utc_now(), args.owner)
    return _show_reports(Reports(spark, args.root))


def meter_publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish a monthly meter archive as plain Parquet by month and year, replacing only what changed."""
    scope = args.period, args.month or (), args.year or ()
    meter_publishing.publish_archive(spark, args.source, args.root, *scope).show(
        truncate=60
    )
    return 0


def meter_years(spark: SparkSession, args: argparse.Namespace) -> int:
    """Combine monthly meter archives into yearly archives."""
    return _show_reports(
        meter_archives.build_yearly_archive(
            spark, args.source, args.root, args.period, args.year
        ).reports
    )


def meter_fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive a time window of readings from the meter API, authenticating with METER_API_USER and METER_API_KEY."""
    api = MeterApi(
        os.environ["METER_API_USER"],
        os.environ["METER_API_KEY"],
        args.base_url or presets.METER_API_URL,
        http=HttpTransport(args.concurrency),
    )
    periods = args.period or presets.METER_ENDPOINTS
    requests = meter_archives.build_window_requests(
        spark, args.start, args.end, periods, _utc_now()
    )
    reports = meter_archives.ingest_requested_readings(
        requests, api, api.systems(spark), args.root, args.owner
    ).reports
    return _show_reports(reports, reports["rejected"], reports["failed_slots"])


def scans(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append new satellite scans to monthly archives, from decoded tables or native files at --base-url."""
    tables = Tables(spark, args.tables)
    products = tables["sat_products"]
    channels = imagery.read_channels(tables["sat_channels"])
    settings = args.root, channels, args.channel_group, args.collection, args.month
    options = {
        "validate": args.validate,
        "area": args.crop,
        "grid_coordinates": args.grid_coordinates,
    }
    if not args.base_url:
        return _show_reports(
            scan_archives.build_scan_archive(
                products, tables["sat_lines"], *settings, **options
            ).reports
        )
    source = (HttpTransport(args.concurrency), args.base_url)
    decoder = _SCAN_DECODERS[args.scan_format]
    reports = scan_archives.download_scans(
        products, *source, *settings, decoder, **options
    ).reports
    return _show_reports(reports, reports["bad_files"])


def scans_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Decode a directory of scan files into calibrated scan lines."""
    products = Tables(spark, args.tables)["sat_products"]
    decoder = _SCAN_DECODERS[args.scan_format]
    files = scan_ingest.list_scan_files(args.folder, products)
    reports = scan_ingest.ingest_scans(
        files, products, args.root, decoder, args.only_group
    ).reports
    return _show_reports(reports, reports["bad_files"])


def scans_validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report missing pixels in the monthly satellite archives."""
    scan_archives.validate_scan_archive(
        spark, args.source, collections=args.collection, months=args.month
    ).show()
    return 0


def scans_export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally export archived satellite scans to monthly Zarr stores."""
    archive = Archive(spark, args.source, scan_archives.NORMALISED_LAYOUT)
    lines = archive.within(
        collection_id=args.collection, partition_month=args.month
    ).read()
    attributes = (
        scan_archives.open_attributes_archive(spark, args.source)
        .within(partition_month=args.month)
        .read()
    )
    image_stores.export_images(lines, attributes, presets.CHANNELS, args.root).show(
        truncate=60
    )
    return 0


def icon(spark: SparkSession, args: argparse.Namespace) -> int:
    """Download, combine and publish a day's ICON runs, each as a zipped Zarr cube."""
    requests = run_archives.icon_requests(
        spark, args.area, args.date, args.run, args.base_url or presets.ICON_URL
    )
    transport = HttpTransport(args.concurrency)
    decoder = _DECODERS[args.format]
    settings = args.root, args.publish_to, decoder, not args.remove_landed
    reports = run_archives.build_icon_archives(
        requests, transport, *settings, folder=None, chunks=args.chunks
    ).reports
    publish_failures = (
        [reports["published"].filter("outcome = 'failed'")] if args.publish_to else []
    )
    failed_runs = reports["runs"].filter(
        "status NOT IN ('stored', 'not_yet_available')"
    )
    return _show_reports(
        reports,
        failed_runs,
        landing.unreadable(reports["bad_files"]),
        *publish_failures,
    )


def icon_regrid(spark: SparkSession, args: argparse.Namespace) -> int:
    """Regrid a day's archived global ICON runs onto a regular grid."""
    init_times = [
        time_literal(dt.datetime.combine(args.date, dt.time(hour))) for hour in args.run
    ]
    blocks = only(
        Archive(spark, args.source, run_archives.ICON_RUNS).read(), init_time=init_times
    )
    reports = regridded_runs.regrid_runs(
        blocks, args.root, args.grid, args.max_km
    ).reports
    return _show_reports(reports, reports["runs"].filter("n_points = 0")) or int(
        reports["runs"].isEmpty()
    )


def gfs(spark: SparkSession, args: argparse.Namespace) -> int:
    """Download and combine a day's GFS runs."""
    requests = run_archives.gfs_requests(
        spark, args.date, args.run, args.base_url or presets.GFS_URL
    )
    transport = HttpTransport(args.concurrency)
    reports = run_archives.build_gfs_archives(
        requests, transport, args.root, _DECODERS[args.format]
    ).reports
    return _show_reports(reports, reports["conflicts"], reports["bad_files"])


def runs_export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export archived ICON or GFS runs as Zarr stores."""
    blocks = Archive(spark, args.source, _RUN_LAYOUTS[args.model]).read()
    exports.export_runs(blocks, args.root, chunks=args.chunks).show(truncate=60)
    return 0


def site_series(spark: SparkSession, args: argparse.Namespace) -> int:
    """Extract per-site forecast time series from all run stores under --source and write them as Parquet."""
    series = run_stores.site_series(
        run_stores.list_stores(spark, args.source), spark.read.parquet(args.sites)
    )
    series.write.parquet(args.root)
    return 0


def grids_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Decode a directory of grid files, message by message."""
    files = read_folder(spark, args.folder)
    reports = run_archives.ingest_grids(
        files, args.root, _DECODERS[args.format], args.on_error
    ).reports
    return _show_reports(reports, reports["skipped"])


def forecast_runs(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive decoded forecasts by run, with each delivery superseding earlier ones."""
    forecast_archives.write_deliveries(
        Tables(spark, args.tables)["nwp_fields"], args.root
    ).summary().show(truncate=60)
    return 0


def forecast_reissues(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report the changes that reissues made to archived runs. Exit with status 1 if any reissue dropped points."""
    report = forecast_archives.report_reissue_changes(spark, args.source)
    return _show_reports(Reports(spark, args.source), report.filter("n_dropped > 0"))


def forecast_months(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive decoded forecasts by dataset and month."""
    tables = Tables(spark, args.tables)
    inputs = tables["nwp_fields"], tables["grid_cells"], tables["datasets"]
    return _show_reports(
        forecast_archives.build_monthly_archives(
            *inputs, args.root, args.dataset, args.month
        ).reports
    )


def ensemble_months(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive the ensemble mean and standard deviation by dataset and month."""
    tables = Tables(spark, args.tables)
    inputs = tables["nwp_fields"], tables["grid_cells"], tables["datasets"]
    return _show_reports(
        forecast_archives.build_ensemble_archives(
            *inputs, args.root, args.dataset, args.month
        ).reports
    )


def forecasts_export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export decoded forecast runs as Zarr stores."""
    tables = Tables(spark, args.tables)
    exports.export_forecasts(
        tables["nwp_fields"], tables["grid_cells"], args.root
    ).show(truncate=60)
    return 0


def air_quality(spark: SparkSession, args: argparse.Namespace) -> int:
    """Download CAMS air-quality forecasts for the given weeks."""
    reports = downloads.archive_cams_weeks(spark, args.week, args.root)
    return _show_reports(reports, reports["weeks"].filter("NOT ok"))


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a registered query on the input tables and write its result as Parquet."""
    queries = all_queries()
    if args.name not in queries:
        raise SystemExit(
            f"unknown query {args.name!r}; choose from {', '.join(sorted(queries))}"
        )
    queries[args.name](spark, args.tables).write.parquet(args.root)
    return 0


_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], int], str] = {
    meter_months: "--tables --root --owner --period --month --as-of",
    meter_catch_up: "--tables --root --owner --period --month",
    meter_backfill: "--tables --root --owner --as-of",
    meter_publish: "--source --root --period --month --year",
    meter_years: "--source --root --period --year",
    meter_fetch: "--root --start --end --owner --period --base-url --concurrency",
    scans: """--tables --root --channel-group --collection --month --validate --crop --grid-coordinates
        --base-url --concurrency --scan-format""",
    scans_ingest: "--tables --folder --root --scan-format --only-group",
    scans_validate: "--source --collection --month",
    scans_export: "--source --root --collection --month",
    icon: "--root --area --date --run --publish-to --chunks --remove-landed --base-url --concurrency --format",
    icon_regrid: "--source --root --date --run --grid --max-km",
    gfs: "--root --date --run --base-url --concurrency --format",
    runs_export: "--source --root --model --chunks",
    site_series: "--source --sites --root",
    grids_ingest: "--folder --root --format --on-error",
    forecast_runs: "--tables --root",
    forecast_reissues: "--source",
    forecast_months: "--tables --root --dataset --month",
    ensemble_months: "--tables --root --dataset --month",
    forecasts_export: "--tables --root",
    air_quality: "--root --week",
    query: "--name --tables --root",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(prog="skyframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyframe").setLevel(logging.INFO)
    return args.command(SparkSession.getActiveSession() or build_session(), args)
