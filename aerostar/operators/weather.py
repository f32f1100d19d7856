"""Daily weather: keys, cached lookups, the incremental weather dimension.

A fact's weather key is (its date, its site's latitude and longitude in whole
micro-degrees).  Keys are deduplicated before any lookup, looked up once, and
remembered whether the lookup succeeded or failed, so that a key is never
asked for twice, across runs and stream micro-batches alike.  The provider is
the ``weather_daily`` table of answers: a lookup is an equi-join on the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import config
from aerostar.functions import scalars as S
from aerostar.operators.ordering import rank_unique
from aerostar.session import cut_lineage

KEY = ["Date", "lat_e6", "lon_e6"]
M = config.WEATHER_MEASURES
DIM_WEATHER_COLUMNS = ["id_weather", "Date", "Latitude", "Longitude", *M]


def weather_answers(weather_daily: DataFrame) -> DataFrame:
    """Provider answers keyed by (Date, lat_e6, lon_e6); duplicate answers collapse to one."""
    keyed = weather_daily.select(
        F.col("obs_date").alias("Date"),
        S.micro_degrees("latitude").alias("lat_e6"),
        S.micro_degrees("longitude").alias("lon_e6"),
        *M,
    )
    # All answers for one key are identical, so any aggregate returns them.
    return keyed.groupBy(*KEY).agg(*[F.max(m).alias(m) for m in M])


def line_weather_keys(lines: DataFrame) -> DataFrame:
    """Keyed lines with their weather key (NULL without a date or a site)."""
    has_key = F.col("Date").isNotNull() & F.col("id_site").isNotNull()
    return (
        lines.withColumn("lat_e6", F.when(has_key, S.micro_degrees("site_lat")))
        .withColumn("lon_e6", F.when(has_key, S.micro_degrees("site_lon")))
    )


def weather_keys(lines: DataFrame) -> DataFrame:
    """Distinct keys that facts need, with first fact id, first batch and fact count."""
    return (
        line_weather_keys(lines)
        .filter(F.col("lat_e6").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.min("first_fact_id").alias("first_fact_id"),
            F.min("batch_no").alias("first_batch"),
            F.sum("n_facts").cast("long").alias("n_facts"),
        )
    )


def lookup_keys(keys: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per key: found, and the answer's measures (NULL when not found)."""
    a = answers.withColumn("__found", F.lit(True))
    return keys.join(a, KEY, "left").select(
        *keys.columns, F.coalesce(F.col("__found"), F.lit(False)).alias("found"), *M
    )


def numbered_answers(found: DataFrame, last_id: int = 0) -> DataFrame:
    """Weather rows of answered keys, numbered after ``last_id`` in order of first use."""
    return rank_unique(found, "first_fact_id", "id_weather", last_id + 1).select(
        "id_weather", "Date",
        (F.col("lat_e6") / F.lit(1e6)).alias("Latitude"),
        (F.col("lon_e6") / F.lit(1e6)).alias("Longitude"),
        F.col("first_batch").alias("new_in_batch"),
        *M, "lat_e6", "lon_e6",
    )


def attach_ids(lines: DataFrame, dim_weather: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Keyed lines with ``id_weather`` and ``is_enriched``, and with the ``measures`` of their weather row."""
    ids = dim_weather.select("Date", F.col("lat_e6").alias("__lat"), F.col("lon_e6").alias("__lon"), "id_weather",
                             *(measures or []))
    # Hashing the short weather rows spares sorting the long lines, which would not fit in memory.
    ids = ids.hint("shuffle_hash")
    # Lines without a key match nothing; a latitude beyond the pole spreads them over the tasks.
    nowhere = F.lit(1_000_000_000) + F.pmod(F.col("src_seq"), F.lit(4096))
    return (
        line_weather_keys(lines)
        .withColumn("__lat", F.coalesce(F.col("lat_e6"), nowhere))
        .withColumn("__lon", F.coalesce(F.col("lon_e6"), F.lit(0)))
        .join(ids, ["Date", "__lat", "__lon"], "left").drop("__lat", "__lon")
        .withColumn("is_enriched", F.col("id_weather").isNotNull().cast("int"))
    )


@dataclass
class WeatherState:
    """Tried keys (found or not) and the weather dimension of earlier runs."""

    cache: DataFrame | None = None        # Date, lat_e6, lon_e6, first_batch, found, measures
    dim_weather: DataFrame | None = None  # id_weather, Date, Latitude, Longitude, lat_e6, lon_e6, measures
    max_weather_id: int = 0


@dataclass
class WeatherRun:
    keys: DataFrame          # keys used in this run, with first_fact_id, first_batch, n_facts
    new_lookups: DataFrame   # keys tried for the first time in this run
    new_dim_weather: DataFrame  # id_weather, Date, Latitude, Longitude, new_in_batch, measures, lat_e6, lon_e6
    dim_weather: DataFrame   # all weather rows, with lat_e6 and lon_e6
    lines: DataFrame         # keyed lines plus lat_e6, lon_e6, id_weather, is_enriched


def enrich(lines: DataFrame, answers: DataFrame, prior: WeatherState | None = None,
           measures: list[str] | None = None) -> WeatherRun:
    """Look up new keys once, number new weather rows, and attach ids to lines (plus ``measures`` of the weather)."""
    prior = prior or WeatherState()
    keys = weather_keys(lines)
    new_keys = keys if prior.cache is None else keys.join(prior.cache.select(*KEY), KEY, "left_anti")
    looked = cut_lineage(lookup_keys(new_keys.select(*KEY, "first_batch", "first_fact_id"), answers))
    new_dim = numbered_answers(looked.filter("found"), prior.max_weather_id)
    new_dim = cut_lineage(new_dim)
    dim_cols = ["id_weather", "Date", "Latitude", "Longitude", *M, "lat_e6", "lon_e6"]
    dim_all = new_dim.select(*dim_cols)
    if prior.dim_weather is not None:
        dim_all = prior.dim_weather.select(*dim_cols).unionByName(dim_all)
    new_lookups = looked.select(*KEY, "first_batch", "found", *M)
    return WeatherRun(keys, new_lookups, new_dim, dim_all, attach_ids(lines, dim_all, measures))
