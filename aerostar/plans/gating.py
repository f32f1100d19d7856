"""Per-batch quality scoring and the admission gate.

For every logical batch the five tables it would load are assembled as
(batch_no, row) tables: its facts, the date, site and wavelength rows those
facts use, and the weather rows new in that batch.  The rule suites are then
evaluated for all batches in one pass each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import config
from aerostar.operators import quality as Qy
from aerostar.plans.star_build import DIM_DATE_COLUMNS, DIM_SITE_COLUMNS, DIM_WAVELENGTH_COLUMNS, unpivot_facts
from aerostar.plans.warehouse import Warehouse

M = config.WEATHER_MEASURES


@dataclass
class BatchTables:
    batches: DataFrame        # batch_no of every batch with facts, with n_facts
    fact: DataFrame           # with the rows of a batch in one task
    dim_date: DataFrame
    dim_site: DataFrame
    dim_wavelength: DataFrame
    dim_weather: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"fact": self.fact, "dim_date": self.dim_date, "dim_site": self.dim_site,
                "dim_wavelength": self.dim_wavelength, "dim_weather": self.dim_weather}


def batch_tables(lines: DataFrame, bands: list[str], dim_date: DataFrame, dim_site: DataFrame,
                 dim_wavelength: DataFrame, new_dim_weather: DataFrame) -> BatchTables:
    """Tables per batch from keyed lines with weather ids."""
    # Lines are fewer than facts: brought together by batch, they spare the facts a shuffle.
    facts = unpivot_facts(lines.repartition("batch_no"), bands, dim_wavelength, ["id_weather", "is_enriched", "batch_no"])
    batches = lines.groupBy("batch_no").agg(F.sum("n_facts").cast("long").alias("n_facts"))
    used_dates = lines.select("batch_no", "id_date").distinct()
    d = used_dates.join(F.broadcast(dim_date.select(*DIM_DATE_COLUMNS)), "id_date").select(
        "batch_no", "id_date", F.date_format("Date", "yyyy-MM-dd").alias("Date"),
        "Year", "Month", "Day", "Day_of_Year")
    used_sites = lines.filter(F.col("id_site").isNotNull()).select("batch_no", "id_site").distinct()
    s = used_sites.join(dim_site.select(*DIM_SITE_COLUMNS), "id_site").select("batch_no", *DIM_SITE_COLUMNS)
    present = lines.groupBy("batch_no").agg(*[F.count(b).alias(b) for b in bands])
    wl_used = present.select("batch_no", F.inline(F.array(*[
        F.struct(F.lit(float(config.band_wavelength(b))).alias("Wavelength_nm"), (F.col(b) > 0).alias("__u"))
        for b in bands]))).filter("__u").drop("__u")
    w = wl_used.join(F.broadcast(dim_wavelength.select(*DIM_WAVELENGTH_COLUMNS)), "Wavelength_nm").select(
        "batch_no", *DIM_WAVELENGTH_COLUMNS)
    weather = new_dim_weather.select(F.col("new_in_batch").alias("batch_no"), "id_weather", "Date",
                                     "Latitude", "Longitude", *M)
    return BatchTables(batches, facts, d, s, w, weather)


def warehouse_batch_tables(wh: Warehouse) -> BatchTables:
    return batch_tables(wh.lines, wh.keyed.bands, wh.dim_date, wh.dim_site, wh.dim_wavelength, wh.dim_weather)


def rule_results(bt: BatchTables, tables: list[str], suites: dict = Qy.BATCH_SUITES) -> DataFrame:
    # A batch is small: with its rows in one task, all its rules are checked in one pass.
    rows = bt.as_dict()
    parts = [Qy.evaluate(rows[t] if t == "fact" else rows[t].repartition("batch_no"), t, suites[t]) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suite_scores(bt: BatchTables, suites: dict = Qy.BATCH_SUITES) -> DataFrame:
    res = rule_results(bt, list(suites), suites)
    return Qy.suite_scores(res, bt.batches.select("batch_no"), suites)


def verdicts(bt: BatchTables, threshold: float = config.BATCH_GATE_THRESHOLD,
             suites: dict = Qy.BATCH_SUITES) -> DataFrame:
    """(batch_no, score, accepted, n_facts) for every batch with facts."""
    g = Qy.gate(suite_scores(bt, suites), suites, threshold)
    return g.join(bt.batches, "batch_no").select("batch_no", "score", "accepted", "n_facts")

