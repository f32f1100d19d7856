"""The analysis warehouse built from a folder of source tables.

``build_warehouse`` keys the station export, attaches weather and exposes the
star schema plus the two dashboard views.  Dimension joins run on wide lines
(one per reading) before the bands are unpivoted into facts, so the large
joins see several times fewer rows than the fact table has.

The build is memoized per Spark application and folder: the dashboards ask
many questions of one warehouse, as a team would after a nightly load.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar import config
from aerostar.functions import scalars as S
from aerostar.operators.weather import WeatherRun, enrich, weather_answers
from aerostar.plans.star_build import (
    DIM_DATE_COLUMNS, DIM_SITE_COLUMNS, FACT_COLUMNS, KeyedLines, key_lines, unpivot_facts,
)
from aerostar.session import cut_lineage
from aerostar.sources.paths import version
from aerostar.sources.station_export import typed_wide_rows

M = config.WEATHER_MEASURES

STAR_COLUMNS = [
    *FACT_COLUMNS, "id_weather", "is_enriched",
    "Date", "Year", "Month", "Day", "Day_of_Year",
    "AERONET_Site", "Latitude", "Longitude", "Elevation", "Country", "Continent",
    "Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol",
    "Weather_Date", "Weather_Latitude", "Weather_Longitude", *M,
    "Particle_group", "Measurement_DateTime",
]

FINE_STAR_COLUMNS = [
    "Fact_ID", "Date", "Year", "Month", "Day", "AERONET_Site", "Latitude", "Longitude",
    "Particle_type", "AOD_Value", "Angstrom_Exponent", "Precipitable_Water", "id_weather", *M,
]

ENRICHED_FACT_COLUMNS = [*FACT_COLUMNS, "id_weather", "is_enriched"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


@dataclass
class Warehouse:
    keyed: KeyedLines
    weather: WeatherRun

    @property
    def lines(self) -> DataFrame:
        """Keyed lines with weather ids and measures."""
        return self.weather.lines

    @property
    def dim_date(self) -> DataFrame:
        return self.keyed.dim_date

    @property
    def dim_site(self) -> DataFrame:
        return self.keyed.dim_site

    @property
    def dim_wavelength(self) -> DataFrame:
        return self.keyed.dim_wavelength

    @property
    def dim_weather(self) -> DataFrame:
        """The weather dimension with the batch that introduced each row."""
        return self.weather.new_dim_weather

    def facts(self, extra: list[str] | None = None) -> DataFrame:
        """Facts with weather id and enriched flag (plus ``extra`` line columns)."""
        f = unpivot_facts(self.lines, self.keyed.bands, self.dim_wavelength,
                          ["id_weather", "is_enriched", *(extra or [])])
        return f.select(*ENRICHED_FACT_COLUMNS, *(extra or []))

    def star(self) -> DataFrame:
        return star_view(self.lines, self.keyed.bands, self.dim_date, self.dim_site, self.dim_wavelength)

    def fine_star(self, year_from: int = config.FINE_YEAR_FROM, year_to: int = config.FINE_YEAR_TO) -> DataFrame:
        return fine_star_view(self.lines, self.keyed.bands, self.dim_date, self.dim_site, self.dim_wavelength,
                              year_from, year_to)


def _line_facts_core(lines: DataFrame) -> DataFrame:
    """Line columns that belong to facts, without the raw site and date attributes."""
    return lines.drop("AERONET_Site", "Date", "Latitude", "Longitude", "Elevation", "site_lat", "site_lon")


def star_view(lines: DataFrame, bands: list[str], dim_date: DataFrame, dim_site: DataFrame,
              dim_wavelength: DataFrame) -> DataFrame:
    """Every fact left-joined to its date, site, wavelength and weather rows; ``lines`` carry the weather."""
    core = _line_facts_core(lines)
    # One row per observed calendar day: bounded by the span of the data.
    d = F.broadcast(dim_date.select(*DIM_DATE_COLUMNS))
    s = dim_site.select(*DIM_SITE_COLUMNS)
    wide = core.join(d, "id_date", "left").join(s, "id_site", "left")
    # A weather row's key is the date and position by which the line found it.
    for name, value in (("Weather_Date", F.col("Date")), ("Weather_Latitude", F.col("lat_e6") / F.lit(1e6)),
                        ("Weather_Longitude", F.col("lon_e6") / F.lit(1e6))):
        wide = wide.withColumn(name, F.when(F.col("id_weather").isNotNull(), value))
    keep = ["id_weather", "is_enriched", "Date", "Year", "Month", "Day", "Day_of_Year",
            "AERONET_Site", "Latitude", "Longitude", "Elevation", "Country", "Continent",
            "Weather_Date", "Weather_Latitude", "Weather_Longitude", *M]
    facts = unpivot_facts(wide, bands, dim_wavelength.select("id_wavelength", "Wavelength_nm"), keep)
    wl = F.broadcast(dim_wavelength.select("id_wavelength", "Spectral_Band", "Sensitive_Aerosol"))
    return (
        facts.join(wl, "id_wavelength", "left")
        .withColumn("Particle_group", S.particle_group("Particle_type"))
        .withColumn("Measurement_DateTime", S.measurement_timestamp("Date", "Time"))
        .select(*STAR_COLUMNS)
    )


def fine_star_view(lines: DataFrame, bands: list[str], dim_date: DataFrame, dim_site: DataFrame,
                   dim_wavelength: DataFrame, year_from: int = config.FINE_YEAR_FROM,
                   year_to: int = config.FINE_YEAR_TO) -> DataFrame:
    """Fine facts inner-joined to date (years in range), site and weather rows; ``lines`` carry the weather."""
    core = _line_facts_core(lines).filter((F.col("Particle_type") == "fine") & F.col("id_weather").isNotNull())
    d = F.broadcast(dim_date.filter(F.col("Year").between(year_from, year_to))
                    .select("id_date", "Date", "Year", "Month", "Day"))
    s = dim_site.select("id_site", "AERONET_Site", "Latitude", "Longitude")
    wide = core.join(d, "id_date").join(s, "id_site")
    keep = ["Date", "Year", "Month", "Day", "AERONET_Site", "Latitude", "Longitude", "id_weather", *M]
    facts = unpivot_facts(wide, bands, dim_wavelength.select("id_wavelength", "Wavelength_nm"), keep)
    return facts.select(*FINE_STAR_COLUMNS)


_CACHE: dict = {}


def build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Key the export, attach weather, and return the warehouse (memoized)."""
    key = (spark.sparkContext.applicationId, *(version(spark, table_path(data_dir, name))
                                               for name in ("station_days", "country_shapes", "weather_daily")))
    if key in _CACHE:
        return _CACHE[key]
    wide, bands = typed_wide_rows(spark, table_path(data_dir, "station_days"))
    shapes = spark.read.parquet(table_path(data_dir, "country_shapes"))
    keyed = key_lines(wide, bands, shapes)
    answers = weather_answers(spark.read.parquet(table_path(data_dir, "weather_daily")))
    # With the weather on the lines, the many views of the star need not join it again.
    run = enrich(keyed.lines, answers, measures=M)
    run.lines = cut_lineage(run.lines)
    run.dim_weather = run.new_dim_weather.drop("new_in_batch")
    wh = Warehouse(keyed, run)
    _CACHE[key] = wh
    return wh
