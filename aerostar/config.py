"""Fixed vocabularies, thresholds and defaults of the warehouse."""

from __future__ import annotations

import re

# Lines per logical batch: the unit of key assignment and of accept/reject.
BATCH_SIZE = 100

# A band column's whole name must match this pattern.
BAND_PATTERN = re.compile(r"^AOD_(\d+)nm$")

# Value that the station export uses for "missing" in every numeric column.
MISSING_SENTINEL = -999.0

# Angstrom exponent thresholds of the particle type labels.
FINE_MIN_ANGSTROM = 1.5
COARSE_MAX_ANGSTROM = 1.0

# The seven daily weather measures, in the order the warehouse stores them.
WEATHER_MEASURES = [
    "temperature_2m_mean",
    "shortwave_radiation_sum",
    "relative_humidity_2m_mean",
    "wind_speed_10m_max",
    "wind_direction_10m_dominant",
    "et0_fao_evapotranspiration",
    "sunshine_duration",
]

# Weather variables the dashboards offer for one-variable charts (no wind direction).
CLIMATE_VARIABLES = [
    "temperature_2m_mean",
    "relative_humidity_2m_mean",
    "wind_speed_10m_max",
    "shortwave_radiation_sum",
    "et0_fao_evapotranspiration",
    "sunshine_duration",
]

# Envelope types that end a stream partition.
END_OF_STREAM_TYPES = ["sentinel", "end", "end_of_stream"]

# Batch gate: mean of the five suite scores must reach this share.
BATCH_GATE_THRESHOLD = 0.85
# Batch job gate over the enriched fine-particle table.
JOB_GATE_THRESHOLD = 0.90

# Years the static fine-particle dashboard keeps.
FINE_YEAR_FROM = 2015
FINE_YEAR_TO = 2024

# Target of the fine-particle sample collector.
FINE_SAMPLE_TARGET = 5000

# Column names of the station export (plain names) and the names the
# export header uses (as they appear in topic messages).
EXPORT_SITE = "AERONET_Site"
EXPORT_COLUMNS_PLAIN = {
    "date": "Date_dd_mm_yyyy",
    "time": "Time_hh_mm_ss",
    "water": "Precipitable_Water_cm",
    "angstrom": "Angstrom_Exponent_440_870",
    "lat": "Site_Latitude_Degrees",
    "lon": "Site_Longitude_Degrees",
    "elev": "Site_Elevation_m",
}
EXPORT_COLUMNS_HEADER = {
    "date": "Date(dd:mm:yyyy)",
    "time": "Time(hh:mm:ss)",
    "water": "Precipitable_Water(cm)",
    "angstrom": "440-870_Angstrom_Exponent",
    "lat": "Site_Latitude(Degrees)",
    "lon": "Site_Longitude(Degrees)",
    "elev": "Site_Elevation(m)",
}

# Bands of the station export, in header order (descending wavelength).
EXPORT_BAND_WAVELENGTHS = [
    1640, 1020, 870, 865, 779, 675, 667, 620, 560, 555, 551,
    532, 531, 510, 500, 490, 443, 440, 412, 400, 380, 340,
]


def band_column(wavelength: int) -> str:
    return f"AOD_{wavelength}nm"


def band_wavelength(name: str) -> int | None:
    m = BAND_PATTERN.match(name)
    return int(m.group(1)) if m else None


def find_band_columns(columns: list[str]) -> list[str]:
    """Band columns among ``columns``, in their given order."""
    return [c for c in columns if BAND_PATTERN.match(c)]
