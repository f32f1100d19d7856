"""Loading the star schema into a table store, in one run or several.

``load_star`` and ``gated_load`` take in the export's lines that no load has seen yet: an export
may have grown at its end since the last load.  New lines form batches of their own, numbered on
from those before, so a short batch at the end of a load is never filled up or judged again.
Lines are keyed against the dimensions and id high-water marks already stored.  A rerun, or a rerun
after a stop anywhere in a load, therefore ends with the same ids and rows as an uninterrupted run.

``load_batches`` scores every batch and loads only the admitted ones.  The stream uses it too.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import config
from aerostar.operators.weather import WeatherState, enrich
from aerostar.plans.gating import batch_tables, verdicts
from aerostar.plans.metrics import batch_metrics
from aerostar.plans.star_build import (
    DIM_DATE_COLUMNS, DIM_SITE_COLUMNS, DIM_WAVELENGTH_COLUMNS, FACT_COLUMNS, DimState, KeyedLines,
    fid_column, key_lines, unpivot_facts,
)
from aerostar.plans.warehouse import ENRICHED_FACT_COLUMNS
from aerostar.sources.store import TableStore

M = config.WEATHER_MEASURES

# What loads count: the next batch and line, and the highest id of each table.
PROGRESS = ["next_batch", "next_seq", "Fact_ID", "id_date", "id_site", "id_wavelength", "id_weather"]

FINE_COLUMNS = [
    *FACT_COLUMNS, "Date", "Year", "Month", "Day", "Day_of_Year",
    "AERONET_Site", "Latitude", "Longitude", "Elevation", "Country", "Continent",
    "Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol",
]


def fine_denormalized(facts: DataFrame, dim_date: DataFrame, dim_site: DataFrame,
                      dim_wavelength: DataFrame) -> DataFrame:
    """Fine facts with their date, site and wavelength attributes inlined (left joins)."""
    f = facts.filter(F.col("Particle_type") == "fine")
    return (
        f.join(F.broadcast(dim_date.select(*DIM_DATE_COLUMNS)), "id_date", "left")
        .join(dim_site.select(*DIM_SITE_COLUMNS), "id_site", "left")
        .join(F.broadcast(dim_wavelength.select(*DIM_WAVELENGTH_COLUMNS)), "id_wavelength", "left")
        .select(*FINE_COLUMNS, *[c for c in facts.columns if c not in FINE_COLUMNS])
    )


def stored_state(store: TableStore) -> DimState:
    return DimState(
        dim_date=store.read("dim_date"),
        dim_site=store.read("dim_site"),
        dim_wavelength=store.read("dim_wavelength"),
        max_fact_id=store.max_of("fact", "Fact_ID"),
        max_date_id=store.max_of("dim_date", "id_date"),
        max_site_id=store.max_of("dim_site", "id_site"),
        max_wavelength_id=store.max_of("dim_wavelength", "id_wavelength"),
    )


def unseen_lines(wide: DataFrame, lines: int, batches: int) -> DataFrame:
    """The typed lines after the first ``lines``, in batches numbered from ``batches``."""
    batch = F.lit(batches) + F.floor((F.col("src_seq") - lines) / config.BATCH_SIZE)
    return wide.where(F.col("src_seq") >= lines).withColumn("batch_no", batch.cast("long"))


def load_star(wide: DataFrame, bands: list[str], shapes: DataFrame, store: TableStore) -> KeyedLines:
    """Insert-only load of the lines of ``wide`` that the store has not seen yet."""
    wide = unseen_lines(wide, store.max_of("loaded_batches", "next_line"), store.max_of("loaded_batches", "next_batch"))
    keyed = key_lines(wide, bands, shapes, stored_state(store))
    store.append_new("dim_wavelength", keyed.new_dim_wavelength.select(*DIM_WAVELENGTH_COLUMNS), "id_wavelength")
    store.append_new("dim_date", keyed.new_dim_date.select(*DIM_DATE_COLUMNS), "id_date")
    store.append_new("dim_site", keyed.new_dim_site.select(*DIM_SITE_COLUMNS), "id_site")
    facts = unpivot_facts(keyed.lines, bands, keyed.dim_wavelength).select(*FACT_COLUMNS)
    store.append("fact", facts)
    store.append("fine_particles", fine_denormalized(facts, keyed.dim_date, keyed.dim_site, keyed.dim_wavelength))
    store.append("loaded_batches", wide.groupBy("batch_no").agg(
        (F.max("src_seq") + 1).alias("next_line"), (F.max("batch_no") + 1).alias("next_batch")))
    store.commit()
    return keyed


class Load(Protocol):
    """Where one load reads what earlier loads stored and writes its own rows."""

    def read(self, name: str) -> DataFrame | None: ...

    def append(self, name: str, df: DataFrame) -> DataFrame: ...


@dataclass
class LoadedBatches:
    """What one load made of its lines: all facts with ``batch_no``, dimensions, and the highest ids given out."""

    keyed: KeyedLines
    facts: DataFrame
    new_weather: DataFrame
    used_ids: dict[str, int]


def load_batches(wide: DataFrame, bands: list[str], shapes: DataFrame, answers: DataFrame, threshold: float,
                 used_ids: dict[str, int], load: Load, known: str = "", loaded: str = "wh_") -> LoadedBatches:
    """Key the lines, attach weather, score every batch, and load the admitted ones whole.

    ``used_ids`` holds the highest id of each table so far.  Tables named with the prefix ``known``
    hold the dimension rows of all batches, those with ``loaded`` the rows that admitted facts use.
    A weather key that an earlier load tried is not looked up again.
    """
    prior = DimState(load.read(f"{known}dim_date"), load.read(f"{known}dim_site"), load.read(f"{known}dim_wavelength"),
                     used_ids["Fact_ID"], used_ids["id_date"], used_ids["id_site"], used_ids["id_wavelength"])
    keyed = key_lines(wide, bands, shapes, prior)
    load.append(f"{known}dim_wavelength", keyed.new_dim_wavelength.select(*DIM_WAVELENGTH_COLUMNS))
    load.append(f"{known}dim_date", keyed.new_dim_date.select(*DIM_DATE_COLUMNS))
    load.append(f"{known}dim_site", keyed.new_dim_site.select(*DIM_SITE_COLUMNS))

    # Both tables are stored by date, so only the files of these lines' dates are read.
    days = F.col("Date").between(*map(F.lit, keyed.lines.agg(F.min("Date"), F.max("Date")).first()))
    cache, weather = load.read("weather_cache"), load.read(f"{known}dim_weather")
    tried = WeatherState(cache and cache.where(days), weather and weather.where(days), used_ids["id_weather"])
    run = enrich(keyed.lines, answers, tried)
    lines = load.append("lines", run.lines)
    load.append("weather_cache", run.new_lookups.orderBy("Date"))
    new_weather = load.append(f"{known}dim_weather", run.new_dim_weather.orderBy("Date"))
    all_weather = new_weather if tried.dim_weather is None else tried.dim_weather.unionByName(new_weather)

    def facts_of(lines: DataFrame) -> DataFrame:
        facts = unpivot_facts(lines, bands, keyed.dim_wavelength, ["id_weather", "is_enriched", "batch_no"])
        return facts.select(*ENRICHED_FACT_COLUMNS, "batch_no")

    tables = batch_tables(lines, bands, keyed.dim_date, keyed.dim_site, keyed.dim_wavelength, new_weather)
    accepted = load.append("verdicts", verdicts(tables, threshold)).filter("accepted").select("batch_no")
    admitted = load.append(f"{loaded}fact", facts_of(lines.join(accepted, "batch_no", "left_semi")).drop("batch_no"))

    def used(dim: DataFrame, key: str, name: str) -> None:
        ids = admitted.select(key).filter(F.col(key).isNotNull()).distinct()
        rows, have = dim.join(ids, key, "left_semi"), load.read(name)
        if have is not None:
            rows = rows.join(have.select(key), key, "left_anti")
        load.append(name, rows.dropDuplicates())

    used(keyed.dim_date.select(*DIM_DATE_COLUMNS), "id_date", f"{loaded}dim_date")
    used(keyed.dim_site.select(*DIM_SITE_COLUMNS), "id_site", f"{loaded}dim_site")
    used(keyed.dim_wavelength.select(*DIM_WAVELENGTH_COLUMNS), "id_wavelength", f"{loaded}dim_wavelength")
    used(all_weather.select("id_weather", "Date", "Latitude", "Longitude", *M), "id_weather", f"{loaded}dim_weather")
    load.append("batch_metrics", batch_metrics(lines, bands, new_weather))

    last_fact = lines.select(F.array_max(F.array(*map(fid_column, bands))).alias("Fact_ID"))
    given = {"Fact_ID": last_fact, "id_date": keyed.new_dim_date, "id_site": keyed.new_dim_site,
             "id_wavelength": keyed.new_dim_wavelength, "id_weather": new_weather}
    highest = {key: df.agg(F.max(key)).first()[0] for key, df in given.items()}
    return LoadedBatches(keyed, facts_of(lines), new_weather, {k: top for k, top in highest.items() if top is not None})


def gated_load(wide: DataFrame, bands: list[str], shapes: DataFrame, answers: DataFrame, store: TableStore,
               threshold: float = config.BATCH_GATE_THRESHOLD) -> None:
    """Score the batches of the lines that the store has not seen yet, and load the admitted ones with weather.

    The warehouse is in the tables fact, dim_date, dim_site, dim_wavelength and dim_weather.  Stored
    rows never change, and lines of rejected batches are not tried again.
    """
    used = {name: store.max_of("progress", name) for name in PROGRESS}
    wide = unseen_lines(wide, used["next_seq"], used["next_batch"])
    end = wide.agg(F.max("src_seq") + 1, F.max("batch_no") + 1).first()
    if end[0] is None and store.committed():
        return
    done = load_batches(wide, bands, shapes, answers, threshold, used, store, known="known_", loaded="")
    used |= done.used_ids | {"next_seq": end[0] or 0, "next_batch": end[1] or 0}
    store.append("progress", store.spark.createDataFrame([tuple(used.values())], ", ".join(f"{c} long" for c in used)))
    store.commit()
