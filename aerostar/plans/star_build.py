"""Keying: from typed wide readings to surrogate keys and fact ids.

All keying happens on wide lines, which are several times fewer than facts:
a line's facts are its non-missing band cells, and they share its date, site
and weather key.  Fact ids are gap-free and ordered by (batch, band column
position, source order).  They are computed without moving the fact table:

* per-batch band counts (one small aggregate) give every batch and band its
  starting id through a two-level running sum;
* a window partitioned by ``batch_no`` (100 lines each, never skewed) gives
  each cell its rank within its band and batch.

Dimensions are merged insert-only: keys already known keep their row and id;
new keys are numbered after the stored maximum, ordered by the batch that
first used them and then by the key.  A load split over several runs (or a
stream split over several micro-batches) therefore yields the same ids as one
run over everything.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar import config
from aerostar.functions import scalars as S
from aerostar.operators.geo import site_country
from aerostar.operators.ordering import block_offsets, number_by_batch, tasks_for
from aerostar.session import cut_lineage

DIM_DATE_COLUMNS = ["id_date", "Date", "Year", "Month", "Day", "Day_of_Year"]
DIM_SITE_COLUMNS = ["id_site", "AERONET_Site", "Latitude", "Longitude", "Elevation", "Country", "Continent"]
DIM_WAVELENGTH_COLUMNS = ["id_wavelength", "Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol"]
FACT_COLUMNS = [
    "Fact_ID", "id_date", "id_wavelength", "id_site", "Time", "Particle_type",
    "AOD_Value", "Precipitable_Water", "Angstrom_Exponent",
]


def fid_column(band: str) -> str:
    return f"__fid_{band}"


@dataclass
class DimState:
    """Dimensions and id high-water marks left by earlier runs."""

    dim_date: DataFrame | None = None
    dim_site: DataFrame | None = None
    dim_wavelength: DataFrame | None = None
    max_fact_id: int = 0
    max_date_id: int = 0
    max_site_id: int = 0
    max_wavelength_id: int = 0


@dataclass
class KeyedLines:
    """Result of keying one run of wide readings."""

    lines: DataFrame
    bands: list[str]
    dim_date: DataFrame
    dim_site: DataFrame
    dim_wavelength: DataFrame
    new_dim_date: DataFrame
    new_dim_site: DataFrame
    new_dim_wavelength: DataFrame
    extra: dict = field(default_factory=dict)


def _calendar(df: DataFrame) -> DataFrame:
    return df.select(
        "id_date", "Date",
        F.year("Date").alias("Year"), F.month("Date").alias("Month"),
        F.dayofmonth("Date").alias("Day"), F.dayofyear("Date").alias("Day_of_Year"),
    )


def assign_fact_ids(wide: DataFrame, bands: list[str], start: int = 0) -> DataFrame:
    """Keep lines with at least one band value and add per-band fact ids.

    Adds ``n_facts``, ``first_fact_id`` and one ``__fid_<band>`` column per band
    (NULL where the band is missing).
    """
    present = [F.when(F.col(b).isNotNull(), 1).otherwise(0) for b in bands]
    lines = wide.withColumn("n_facts", sum(present[1:], present[0])).filter(F.col("n_facts") > 0)

    counts = lines.groupBy("batch_no").agg(*[F.count(b).alias(f"__c{i}") for i, b in enumerate(bands)])
    counts = counts.withColumn("__tot", sum((F.col(f"__c{i}") for i in range(1, len(bands))), F.col("__c0")))
    counts = block_offsets(counts, "batch_no", "__tot", "__before")
    base = F.lit(start) + F.col("__before")
    bases = []
    for i in range(len(bands)):
        bases.append(base.alias(f"__b{i}"))
        base = base + F.col(f"__c{i}")
    counts = counts.select("batch_no", *bases)

    w = Window.partitionBy("batch_no").orderBy("src_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = lines.repartition(tasks_for(wide), "batch_no").select("*", *[F.count(b).over(w).alias(f"__r{i}") for i, b in enumerate(bands)])
    joined = ranked.join(counts, "batch_no", "left")
    fids = [
        F.when(F.col(b).isNotNull(), F.col(f"__b{i}") + F.col(f"__r{i}")).cast("long").alias(fid_column(b))
        for i, b in enumerate(bands)
    ]
    out = joined.select(*lines.columns, *fids)
    return out.withColumn("first_fact_id", F.least(*[F.col(fid_column(b)) for b in bands]))


def key_lines(wide: DataFrame, bands: list[str], shapes: DataFrame,
              prior: DimState | None = None) -> KeyedLines:
    """Assign fact ids and resolve date, site and wavelength keys of wide readings."""
    prior = prior or DimState()
    lat_r, lon_r = S.repaired_lat_lon("Latitude", "Longitude")
    lines = assign_fact_ids(wide, bands, prior.max_fact_id)
    lines = lines.withColumn("__lat", lat_r).withColumn("__lon", lon_r)
    lines = lines.withColumn("__valid", S.valid_position("__lat", "__lon"))
    lines = cut_lineage(lines)

    # Wavelengths: first batch in which each band column has a value.
    firsts = lines.agg(*[F.min(F.when(F.col(b).isNotNull(), F.col("batch_no"))).alias(b) for b in bands])
    wl = firsts.select(F.inline(F.array(*[
        F.struct(F.lit(float(config.band_wavelength(b))).alias("Wavelength_nm"), F.col(b).alias("first_batch"))
        for b in bands
    ]))).filter(F.col("first_batch").isNotNull())
    if prior.dim_wavelength is not None:
        wl = wl.join(prior.dim_wavelength.select("Wavelength_nm"), "Wavelength_nm", "left_anti")
    new_wl = number_by_batch(wl, "first_batch", [F.col("Wavelength_nm")], "id_wavelength", prior.max_wavelength_id)
    new_wl = new_wl.select(
        "id_wavelength", "Wavelength_nm",
        S.spectral_band_col("Wavelength_nm").alias("Spectral_Band"),
        S.sensitive_aerosol_col("Wavelength_nm").alias("Sensitive_Aerosol"),
    )

    # Dates: every observed date, NULL included, by first batch then date.
    dates = lines.groupBy("Date").agg(F.min("batch_no").alias("first_batch"))
    if prior.dim_date is not None:
        pd_ = prior.dim_date.select(F.col("Date").alias("__d"))
        dates = dates.join(pd_, dates["Date"].eqNullSafe(pd_["__d"]), "left_anti")
    new_dates = _calendar(number_by_batch(dates, "first_batch", [F.col("Date").asc_nulls_last()],
                                          "id_date", prior.max_date_id))

    # Sites: one row per name having a valid position; the earliest valid line wins.
    sites = lines.filter("__valid").groupBy("AERONET_Site").agg(
        F.min_by(F.struct(F.col("__lat").alias("Latitude"), F.col("__lon").alias("Longitude"),
                          F.col("Elevation").alias("Elevation")), F.col("src_seq")).alias("p"),
        F.min("batch_no").alias("first_batch"),
    ).select("AERONET_Site", "p.*", "first_batch")
    if prior.dim_site is not None:
        sites = sites.join(prior.dim_site.select("AERONET_Site"), "AERONET_Site", "left_anti")
    sites = cut_lineage(sites)
    countries = site_country(sites, shapes)
    sites = sites.join(countries, ["Latitude", "Longitude"], "left")
    new_sites_all = number_by_batch(sites, "first_batch", [F.col("AERONET_Site")], "id_site", prior.max_site_id)
    new_sites_all = cut_lineage(new_sites_all)
    new_sites = new_sites_all.select(*DIM_SITE_COLUMNS)

    new_wl = cut_lineage(new_wl)
    new_dates = cut_lineage(new_dates)

    def _union(p, n):
        return n if p is None else p.select(*n.columns).unionByName(n)

    dim_date = _union(prior.dim_date, new_dates)
    dim_site = _union(prior.dim_site, new_sites)
    dim_wl = _union(prior.dim_wavelength, new_wl)

    # Resolve keys on lines.  Prior sites were first valid before this run.
    site_keys = new_sites_all.select("AERONET_Site", "id_site", "first_batch", "Latitude", "Longitude")
    if prior.dim_site is not None:
        site_keys = prior.dim_site.select(
            "AERONET_Site", "id_site", F.lit(-1).cast("long").alias("first_batch"), "Latitude", "Longitude"
        ).unionByName(site_keys)
    site_keys = site_keys.withColumnRenamed("Latitude", "site_lat").withColumnRenamed("Longitude", "site_lon")
    date_keys = dim_date.select(F.col("Date").alias("__d"), "id_date")

    keyed = (
        lines.join(F.broadcast(date_keys), lines["Date"].eqNullSafe(date_keys["__d"]), "left")
        .drop("__d")
        .join(site_keys, "AERONET_Site", "left")
    )
    applies = F.col("first_batch") <= F.col("batch_no")
    keyed = (
        keyed.withColumn("id_site", F.when(applies, F.col("id_site")))
        .withColumn("site_lat", F.when(applies, F.col("site_lat")))
        .withColumn("site_lon", F.when(applies, F.col("site_lon")))
        .drop("first_batch", "__lat", "__lon", "__valid")
    )
    return KeyedLines(keyed, bands, dim_date, dim_site, dim_wl, new_dates, new_sites, new_wl)


def unpivot_facts(lines: DataFrame, bands: list[str], dim_wavelength: DataFrame,
                  keep: list[str] | None = None) -> DataFrame:
    """One row per non-missing band cell of each keyed line, with its fact id.

    Negative AOD becomes 0.  ``keep`` lists extra line columns to carry.
    """
    keep = keep or []
    cells = F.array(*[
        F.struct(
            F.lit(float(config.band_wavelength(b))).alias("Wavelength_nm"),
            F.col(b).alias("__v"),
            F.col(fid_column(b)).alias("Fact_ID"),
        )
        for b in bands
    ])
    present = F.filter(cells, lambda c: c["__v"].isNotNull())
    long = lines.select(
        "id_date", "id_site", "Time", "Particle_type", "Precipitable_Water", "Angstrom_Exponent",
        *keep, F.inline(present),
    )
    wl = F.broadcast(dim_wavelength.select("Wavelength_nm", "id_wavelength"))
    return long.join(wl, "Wavelength_nm", "left").withColumn("AOD_Value", S.clip_negative("__v")).drop("__v")


def facts_of(keyed: KeyedLines, extra: list[str] | None = None) -> DataFrame:
    """The fact table of keyed lines (nine fact columns plus ``extra``)."""
    facts = unpivot_facts(keyed.lines, keyed.bands, keyed.dim_wavelength, extra)
    return facts.select(*FACT_COLUMNS, *(extra or []))


LONG_COLUMNS = [
    "src_seq", "batch_no", "AERONET_Site", "Date", "Time", "Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol",
    "AOD_Value", "Particle_type", "Angstrom_Exponent", "Precipitable_Water", "Latitude", "Longitude", "Elevation",
]


def long_readings(wide: DataFrame, bands: list[str]) -> DataFrame:
    """One row per non-missing band cell of each typed line, negatives clipped to 0.

    Band labels are literals per band, folded into the plan as constants.
    """
    cells = F.array(*[
        F.struct(
            F.lit(float(config.band_wavelength(b))).alias("Wavelength_nm"),
            S.spectral_band_col(F.lit(config.band_wavelength(b))).alias("Spectral_Band"),
            S.sensitive_aerosol_col(F.lit(config.band_wavelength(b))).alias("Sensitive_Aerosol"),
            F.col(b).alias("__v"),
        )
        for b in bands
    ])
    keep = [c for c in LONG_COLUMNS if c not in ("Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol", "AOD_Value")]
    out = wide.select(*keep, F.inline(F.filter(cells, lambda c: c["__v"].isNotNull())))
    return out.withColumn("AOD_Value", S.clip_negative("__v")).select(*LONG_COLUMNS)
