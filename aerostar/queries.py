"""Named queries over a folder of source tables.

Each function takes a SparkSession and the folder holding ``station_days``,
``country_shapes``, ``weather_daily`` and ``obs_messages`` (one Parquet file
each) and returns a lazy DataFrame.  They are the entry points a scheduler or
a dashboard backend calls; the work itself lives in the modules they import.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from aerostar import config
from aerostar.operators import geo as G
from aerostar.operators import quality as Qy
from aerostar.operators.weather import DIM_WEATHER_COLUMNS, weather_answers
from aerostar.plans import analytics as A
from aerostar.plans import fine_job as FJ
from aerostar.plans import gating as GT
from aerostar.plans import loading as L
from aerostar.plans.star_build import (
    DIM_DATE_COLUMNS, DIM_SITE_COLUMNS, DIM_WAVELENGTH_COLUMNS, FACT_COLUMNS, facts_of,
)
from aerostar.plans.star_build import long_readings as _long_readings
from aerostar.plans.stored_star import read_star, store_star
from aerostar.plans.warehouse import build_warehouse, table_path
from aerostar.sources.export import export_csv, read_csv
from aerostar.sources.station_export import typed_wide_rows as _typed
from aerostar.sources.store import TableStore, default_output_root


def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(spark, data_dir).star()


def _fine(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(spark, data_dir).fine_star()


# Views of the warehouse.

def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact joined to its date, site, wavelength and weather rows."""
    return _star(spark, data_dir)


def fine_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine facts with date (2015-2024), site and weather, inner-joined."""
    return _fine(spark, data_dir)


# Live dashboard (all particle types).

def aod_trend_by_group(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """Mean AOD per month and particle group: the dashboard's main series."""
    return A.aod_trend_by_group(_star(spark, data_dir), grain)


def aod_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    return A.aod_histogram(_star(spark, data_dir), bins)


def aod_box_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.aod_box_by_group(_star(spark, data_dir))


def aod_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.aod_spectrum(_star(spark, data_dir))


def site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.site_means(_star(spark, data_dir))


def country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.country_means(_star(spark, data_dir))


def site_climate_means(spark: SparkSession, data_dir: str, v: str = "temperature_2m_mean") -> DataFrame:
    return A.site_climate_means(_star(spark, data_dir), v)


def continent_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.continent_group_means(_star(spark, data_dir))


def climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.climate_correlation(_star(spark, data_dir))


def monthly_aod_climate(spark: SparkSession, data_dir: str, v: str = "temperature_2m_mean") -> DataFrame:
    return A.monthly_aod_climate(_star(spark, data_dir), v)


def group_continent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.group_continent_summary(_star(spark, data_dir))


def dashboard_filter(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """The star under the live dashboard's filters (no filter by default)."""
    return A.dashboard_filter(_star(spark, data_dir), **filters)


def stored_star(spark: SparkSession, data_dir: str, out_dir: str | None = None, **filters) -> DataFrame:
    """Store the star by month, site and wavelength, and read it back under the given filters (none by default)."""
    store = TableStore(spark, out_dir or default_output_root(spark, "stored_star", data_dir))
    store_star(store, _star(spark, data_dir))
    return read_star(store, **filters)


def dashboard_export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, **filters) -> DataFrame:
    """Export the filtered star as gzip-compressed CSV, replacing an earlier export; returns the rows read back from it."""
    rows = dashboard_filter(spark, data_dir, **filters)
    path = _store(spark, data_dir, "dashboard", out_dir).path("aod_filtered_data.csv")
    export_csv(rows, path, compressed=True)
    return read_csv(spark, path, rows.schema)


def fine_climate_scatter(spark: SparkSession, data_dir: str, x: str = "temperature_2m_mean",
                         colour: str = "Year") -> DataFrame:
    """Fine AOD against one weather or column variable, coloured by year or site."""
    return A.fine_climate_scatter(_fine(spark, data_dir), x, colour)


def scatter_points(spark: SparkSession, data_dir: str, x: str = "Angstrom_Exponent") -> DataFrame:
    return A.scatter_points(_star(spark, data_dir), x)


def site_map_points(spark: SparkSession, data_dir: str, v: str = "temperature_2m_mean") -> DataFrame:
    return A.site_map_points(A.site_climate_means(_star(spark, data_dir), v), v)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.filter_domains(_star(spark, data_dir), _fine(spark, data_dir))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.kpi_overview(_star(spark, data_dir))


def approx_aod_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_aod_quantiles(_star(spark, data_dir))


# Static dashboard (weather-enriched fine particles).

def fine_year_site_filter(spark: SparkSession, data_dir: str, year_from: int | None = None,
                          year_to: int | None = None, sites: list[str] | None = None) -> DataFrame:
    return A.fine_year_site_filter(_fine(spark, data_dir), year_from, year_to, sites)


def fine_aod_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fine_aod_p90(_fine(spark, data_dir))


def approx_fine_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_fine_p90(_fine(spark, data_dir))


def kpi_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.kpi_fine(_fine(spark, data_dir))


def fine_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fine_daily_mean(_fine(spark, data_dir))


def fine_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fine_site_profile(_fine(spark, data_dir))


def climate_heatmap(spark: SparkSession, data_dir: str, x: str = "temperature_2m_mean",
                    y: str = "relative_humidity_2m_mean", nx: int = 10, ny: int = 10) -> DataFrame:
    return A.climate_heatmap(_fine(spark, data_dir), x, y, nx, ny)


def high_low_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.high_low_split(_fine(spark, data_dir))


def climate_box_high_low(spark: SparkSession, data_dir: str, v: str = "temperature_2m_mean") -> DataFrame:
    return A.climate_box_high_low(_fine(spark, data_dir), v)


def monthly_resample(spark: SparkSession, data_dir: str, v: str = "temperature_2m_mean") -> DataFrame:
    return A.monthly_resample(_fine(spark, data_dir), v)


# Sites over time.


# Reading and keying the station export.

def _wh(spark: SparkSession, data_dir: str):
    return build_warehouse(spark, data_dir)


def typed_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed export lines with source order, batch number and particle type."""
    return _typed(spark, table_path(data_dir, "station_days"))[0]


def long_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station line and measured wavelength."""
    wide, bands = _typed(spark, table_path(data_dir, "station_days"))
    return _long_readings(wide, bands)


def shape_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.shape_parts(spark.read.parquet(table_path(data_dir, "country_shapes")))


def site_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and continent of every valid site position."""
    return _wh(spark, data_dir).dim_site.select("Latitude", "Longitude", "Country", "Continent").distinct()


def dim_site_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_site.select(*DIM_SITE_COLUMNS)


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_date.select(*DIM_DATE_COLUMNS)


def dim_wavelength_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_wavelength.select(*DIM_WAVELENGTH_COLUMNS)


def resolved_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with gap-free ids and surrogate keys to date, site and wavelength."""
    return facts_of(_wh(spark, data_dir).keyed)


def fine_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return L.fine_denormalized(facts_of(wh.keyed), wh.dim_date, wh.dim_site, wh.dim_wavelength)


# Weather.

def weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).weather.keys.select(
        "Date", "lat_e6", "lon_e6", "first_fact_id", "first_batch", "n_facts")


def dim_weather_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_weather.select(
        "id_weather", "Date", "Latitude", "Longitude", "new_in_batch", *config.WEATHER_MEASURES)


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its weather id and enriched flag."""
    return _wh(spark, data_dir).facts()


# Quality rules and the batch gate.

def rule_results_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    bt = GT.warehouse_batch_tables(_wh(spark, data_dir))
    return GT.rule_results(bt, ["dim_date", "dim_site", "dim_wavelength"])


def rule_results_fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    bt = GT.warehouse_batch_tables(_wh(spark, data_dir))
    return GT.rule_results(bt, ["fact", "dim_weather"])


def batch_suite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return GT.suite_scores(GT.warehouse_batch_tables(_wh(spark, data_dir)))


def batch_gate_verdicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether each batch may enter the warehouse, kept as a table."""
    found = GT.verdicts(GT.warehouse_batch_tables(_wh(spark, data_dir)))
    return _replaced(_store(spark, data_dir, "gate", out_dir), "verdicts", found)


def _accepted_facts(wh) -> DataFrame:
    bt = GT.warehouse_batch_tables(wh)
    acc = GT.verdicts(bt).filter("accepted").select("batch_no")
    return wh.facts(extra=["batch_no"]).join(acc, "batch_no", "left_semi")


# Loads into a table store.

def _store(spark: SparkSession, data_dir: str, job: str, out_dir: str | None) -> TableStore:
    return TableStore(spark, out_dir or default_output_root(spark, job, data_dir))


def _replaced(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace one table of the store, and return it."""
    rows = store.replace(name, df)
    store.commit()
    return rows


def station_days_to_star(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the whole export into the star schema; returns the fact table."""
    store = _store(spark, data_dir, "star", out_dir)
    wide, bands = _typed(spark, table_path(data_dir, "station_days"))
    shapes = spark.read.parquet(table_path(data_dir, "country_shapes"))
    L.load_star(wide, bands, shapes, store)
    return store.read("fact").select(*FACT_COLUMNS)


def star_incremental_upsert(spark: SparkSession, data_dir: str, k: int = 3,
                            out_dir: str | None = None) -> DataFrame:
    """Load batches before ``k`` in one run and the rest in a second run; returns dim_site."""
    from pyspark.sql import functions as F

    store = _store(spark, data_dir, f"upsert_k{k}", out_dir)
    wide, bands = _typed(spark, table_path(data_dir, "station_days"))
    shapes = spark.read.parquet(table_path(data_dir, "country_shapes"))
    L.load_star(wide.filter(F.col("batch_no") < k), bands, shapes, store)
    L.load_star(wide.filter(F.col("batch_no") >= k), bands, shapes, store)
    return store.read("dim_site").select(*DIM_SITE_COLUMNS)


def _gated_load(spark: SparkSession, data_dir: str, store: TableStore, first_lines: int | None = None) -> None:
    wide, bands = _typed(spark, table_path(data_dir, "station_days"))
    if first_lines is not None:
        wide = wide.where(wide["src_seq"] < first_lines)
    L.gated_load(wide, bands, spark.read.parquet(table_path(data_dir, "country_shapes")),
                 weather_answers(spark.read.parquet(table_path(data_dir, "weather_daily"))), store)


def station_days_gated_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load admitted batches with weather; returns the warehouse fact table."""
    store = _store(spark, data_dir, "gated", out_dir)
    _gated_load(spark, data_dir, store)
    return store.read("fact")


def grown_export_load(spark: SparkSession, data_dir: str, n_first: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Load the export when it had ``n_first`` lines (by default a third), and again when it has all.

    Returns the warehouse's facts with the number of the load that brought them.
    """
    if n_first is None:
        n_first = spark.read.parquet(table_path(data_dir, "station_days")).count() // 3
    store = _store(spark, data_dir, f"grown_{n_first}", out_dir)
    if not store.committed():
        _gated_load(spark, data_dir, store, n_first)
    _gated_load(spark, data_dir, store)
    return store.read("fact", load_no=True)


# Upkeep of a loaded warehouse.


# The fine-particle batch job.

def _fine_input(spark: SparkSession, data_dir: str):
    wh = _wh(spark, data_dir)
    fine = L.fine_denormalized(facts_of(wh.keyed), wh.dim_date, wh.dim_site, wh.dim_wavelength)
    answers = weather_answers(spark.read.parquet(table_path(data_dir, "weather_daily")))
    return wh, fine, answers


def merge_fine_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fine rows with their daily weather, staged as files and written as CSV too."""
    _, fine, answers = _fine_input(spark, data_dir)
    return FJ.staged_merge(fine, answers, _store(spark, data_dir, "merge", out_dir))[0]


def dim_static_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the static weather dimension and replace its table."""
    _, fine, answers = _fine_input(spark, data_dir)
    dim = FJ.dim_static_weather(FJ.merge_fine_weather(fine, answers), answers)
    return _replaced(_store(spark, data_dir, "static_weather", out_dir), "dim_estatic", dim)


def _facts_with_key(wh) -> DataFrame:
    f = facts_of(wh.keyed, ["Date", "site_lat", "site_lon"])
    return f.withColumnRenamed("site_lat", "Latitude").withColumnRenamed("site_lon", "Longitude")


def reload_static_weather(spark: SparkSession, data_dir: str, store: TableStore, since: str | None = None) -> None:
    """Rebuild the static weather dimension and the facts' keys into it; ``since`` limits the weather that is known."""
    wh, fine, answers = _fine_input(spark, data_dir)
    if since is not None:
        answers = answers.where(answers["Date"] >= since)
    FJ.reload_static_weather(FJ.dim_static_weather(FJ.merge_fine_weather(fine, answers), answers), _facts_with_key(wh),
                             store)


def backfill_estatic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite all facts with the id of their static weather row; returns their ids and keys."""
    store = _store(spark, data_dir, "backfill", out_dir)
    reload_static_weather(spark, data_dir, store)
    return store.read("fact").select("Fact_ID", "Particle_type", "id_estatic")


def fine_enriched_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fine, answers = _fine_input(spark, data_dir)
    return FJ.fine_enriched_gate(FJ.merge_fine_weather(fine, answers))


def fine_weather_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the fine-particle weather job; returns the merged rows that the gate judged, loaded or not."""
    wh, fine, answers = _fine_input(spark, data_dir)
    store = _store(spark, data_dir, "fine_job", out_dir)
    try:
        return FJ.run_fine_weather_job(fine, answers, _facts_with_key(wh), store)
    except FJ.GateRefused as refusal:
        # The gate stopped the load; the merged rows it judged are still the job's output.
        import logging
        logging.getLogger(__name__).warning("fine weather job refused: %s", refusal)
        return FJ.merge_fine_weather(fine, answers)


def fine_weather_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the static weather from complete fine rows, set the others aside, and key all facts."""
    wh, fine, answers = _fine_input(spark, data_dir)
    facts = FJ.load_complete_rows(fine, answers, _facts_with_key(wh), _store(spark, data_dir, "clean_load", out_dir))
    return facts.select("Fact_ID", "Particle_type", "id_estatic", "quarantined")


# The streaming chain over the input topic.

_STREAMS: dict = {}


def live_dashboard(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Every figure of the live dashboard, as (figure, row) JSON lines."""
    return A.live_dashboard(_star(spark, data_dir), **filters)


def fine_dashboard(spark: SparkSession, data_dir: str, year_from: int | None = None, year_to: int | None = None,
                   sites: list[str] | None = None) -> DataFrame:
    """Every figure of the static fine-particle dashboard, as (figure, row) JSON lines."""
    return A.fine_dashboard(_fine(spark, data_dir), year_from, year_to, sites)
