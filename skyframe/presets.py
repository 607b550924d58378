"""Provider-specific constants: endpoints, available data and naming conventions."""

from __future__ import annotations

from dataclasses import dataclass

# ---- Solar meters ----

DEFAULT_OWNER = "Passiv"
METER_API_URL = "https://api.pvlive.uk/rawdata/api/v4"
# Reading endpoints keyed by meter period in minutes, and the endpoint that lists systems.
METER_ENDPOINTS = {5: "reading_integrated_5mins", 30: "reading_integrated"}
SYSTEMS_ENDPOINT = "owner_system_params_rounded"
# Error messages that the meter API returns with HTTP 200, in order of precedence.
METER_API_ERRORS = {
    "invalid_key": "Your api key is not valid",
    "no_access": "Your account does not give access",
    "missing_user_id": "Missing user id",
    "missing_key": "Missing api key",
}
# Monthly meter archives start at 12:00 on the 1st.
METER_MONTH_OFFSET_HOURS = 12

# ---- Satellite imagery ----


@dataclass(frozen=True)
class Channel:
    """An imager channel and its bounds for min-max normalisation to [0, 1]."""

    variable: str
    channel_group: str
    minimum: float
    maximum: float


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box with inclusive bounds, in degrees or geostationary metres."""

    min_x: float
    min_y: float
    max_x: float
    max_y: float


# Imager channels in stacking order, with the normalisation bounds used by existing archives.
CHANNELS = (
    Channel("IR_016", "nonhrv", -2.5118103, 69.60857),
    Channel("IR_039", "nonhrv", -64.83977, 339.15588),
    Channel("IR_087", "nonhrv", 63.404694, 340.26526),
    Channel("IR_097", "nonhrv", 2.844452, 317.86752),
    Channel("IR_108", "nonhrv", 199.10002, 313.2767),
    Channel("IR_120", "nonhrv", -17.254883, 315.99194),
    Channel("IR_134", "nonhrv", -26.29155, 274.82297),
    Channel("VIS006", "nonhrv", -1.1009827, 93.786545),
    Channel("VIS008", "nonhrv", -2.4184198, 101.34922),
    Channel("WV_062", "nonhrv", 199.57048, 249.91806),
    Channel("WV_073", "nonhrv", 198.95093, 286.96323),
    Channel("HRV", "hrv", -1.2278595, 103.90016),
)
# The rapid-scan satellite scans every 5 minutes, the others every 15.
RAPID_SCAN_SATELLITE = "seviri"
RAPID_SCAN_MINUTES = 5
FULL_SCAN_MINUTES = 15
SCAN_FETCH_ATTEMPTS = 6
# Named crop areas in longitude and latitude. The rapid-scan area is the whole image.
AREAS = {"UK": BoundingBox(-16, 45, 10, 62), "RSS": None}
# The image region checked for missing pixels, in geostationary metres.
QUALITY_REGION = BoundingBox(-996_133.85, 4_512_606.3, -480_064.6, 5_058_679.8)
MAX_MISSING_PERCENT = 5
# Maximum line width in existing stores.
STORE_WIDTH = 5548
# Channel attributes that describe decoder internals and are not stored.
EXCLUDED_ATTRIBUTES = ("area", "_satpy_id")

# ---- Weather forecasts ----

RUN_HOURS = (0, 6, 12, 18)
FETCH_ATTEMPTS = 5
PUBLISH_ATTEMPTS = 51

GFS_URL = "https://data.rda.ucar.edu/ds084.1"
GFS_STEPS = tuple(range(0, 82, 3))

ICON_URL = "https://opendata.dwd.de/weather/nwp"
# Maximum distance from a point on the regular global grid to its nearest source cell.
REGRID_MAX_KM = 20.0


@dataclass(frozen=True)
class RunChunks:
    """Maximum steps, rows, columns, unstructured cells and levels per ICON store chunk; ``None`` means no limit."""

    step: int | None = 37
    latitude: int | None = 326
    longitude: int | None = 350
    values: int | None = 122_500
    level: int | None = None

    def __post_init__(self):
        if any(limit is not None and limit < 1 for limit in vars(self).values()):
            raise ValueError("a chunk needs at least one element along each axis")


@dataclass(frozen=True)
class IconModel:
    """The file locations of an ICON configuration, and the steps, variables and levels in a complete archive."""

    folder: str
    prefix: str
    steps: tuple[int, ...]
    single_level: tuple[str, ...]
    pressure_level: tuple[str, ...]
    levels: tuple[int, ...]
    coordinates: tuple[str, ...] = ()


# Single-level variables archived for both configurations, followed by the global-only variables.
_ICON_SINGLE_LEVEL = tuple("""
    alb_rad alhfl_s ashfl_s asob_s asob_t aswdifd_s aswdifu_s aswdir_s athb_s athb_t aumfl_s avmfl_s
    cape_con cape_ml clch clcl clcm clct clct_mod cldepth h_snow hbas_con htop_con htop_dc hzerocl pmsl ps
    qv_2m qv_s rain_con rain_gsp relhum_2m rho_snow runoff_g runoff_s snow_con snow_gsp snowlmt
    synmsg_bt_cl_ir10.8 t_2m t_g t_snow tch tcm td_2m tmax_2m tmin_2m tot_prec tqc tqi u_10m v_10m vmax_10m
    w_snow ww z0
    """.split())
_ICON_GLOBAL_ONLY = tuple(
    "c_t_lk fr_ice freshsnw h_ice h_ml_lk t_ice t_s tqr tqs tqv w_so".split()
)

ICON_MODELS = {
    "icon_eu": IconModel(
        folder="icon-eu/grib",
        prefix="icon-eu_europe_regular-lat-lon",
        steps=tuple(range(79)),
        single_level=_ICON_SINGLE_LEVEL,
        pressure_level=("clc", "fi", "omega", "relhum", "t", "u", "v"),
        levels=(
            50,
            70,
            100,
            150,
            200,
            250,
            300,
            400,
            500,
            600,
            700,
            775,
            800,
            825,
            850,
            875,
            900,
            925,
            950,
            1000,
        ),
    ),
    "icon_global": IconModel(
        folder="icon/grib",
        prefix="icon_global_icosahedral",
        steps=tuple(range(73)),
        single_level=_ICON_SINGLE_LEVEL + _ICON_GLOBAL_ONLY,
        pressure_level=("fi", "relhum", "t", "u", "v"),
        levels=(
            30,
            50,
            70,
            100,
            150,
            200,
            250,
            300,
            400,
            500,
            600,
            700,
            800,
            850,
            900,
            925,
            950,
            1000,
        ),
        coordinates=("clat", "clon"),
    ),
}

# ---- Air quality ----

CAMS_DATASET = "cams-europe-air-quality-forecast"
# Pollutant and pollen variables to archive.
CAMS_VARIABLES = tuple("""
    alder_pollen ammonia birch_pollen carbon_monoxide dust grass_pollen nitrogen_dioxide nitrogen_monoxide
    non_methane_vocs olive_pollen ozone particulate_matter_10um particulate_matter_2.5um peroxyacyl_nitrates
    pm10_wildfires ragweed_pollen secondary_inorganic_aerosol sulphur_dioxide
    """.split())
CAMS_LAST_LEAD_HOUR = 96
# Heights above ground, in metres.
CAMS_LEVELS = (0, 50, 250, 500, 1000, 3000, 5000)
