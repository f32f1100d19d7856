"""Batch job over fine particles: weather merge, 30-rule gate, static weather reload.

The job enriches every fine-particle row with the daily weather of its date
and rounded position, stages each step as files, refuses to load when the
enriched table scores below 90% on its rule suite, and otherwise replaces the
static weather dimension and recomputes every fact's ``id_estatic``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import config
from aerostar.functions import scalars as S
from aerostar.operators import quality as Qy
from aerostar.operators.ordering import number_by_batch
from aerostar.operators.weather import KEY
from aerostar.plans.star_build import FACT_COLUMNS
from aerostar.session import cut_lineage
from aerostar.sources.export import export_csv
from aerostar.sources.store import TableStore

M = config.WEATHER_MEASURES
REQUIRED_COLUMNS = ["Date", "Latitude", "Longitude"]
DIM_STATIC_COLUMNS = ["id_estatic", "Date", "Latitude", "Longitude", *M]


class JobRefused(RuntimeError):
    """The job stopped before loading anything."""


class GateRefused(JobRefused):
    """The enriched table passed too few rules."""


def _keyed(df: DataFrame) -> DataFrame:
    return (df.withColumn("lat_e6", S.micro_degrees("Latitude"))
            .withColumn("lon_e6", S.micro_degrees("Longitude")))


def merge_fine_weather(fine: DataFrame, answers: DataFrame) -> DataFrame:
    """Fine rows left-joined to the weather answer of (Date, rounded position)."""
    cols = fine.columns
    return _keyed(fine).join(answers, KEY, "left").select(*cols, *M)


def dim_static_weather(merged: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct answered keys of the merged rows, numbered by (Date, Latitude, Longitude)."""
    keys = _keyed(merged).filter(F.col("lat_e6").isNotNull() & F.col("Date").isNotNull()).select(*KEY).distinct()
    rows = keys.join(answers, KEY, "inner").distinct()
    # Number within a day's belt of a hundredth of a degree: few positions share one.
    day = F.datediff("Date", F.lit("0001-01-01").cast("date")).cast("long")
    belt = F.floor((F.col("lat_e6") + 90_000_000) / 10_000)
    rows = rows.withColumn("__belt", day * 18_001 + belt)
    numbered = number_by_batch(rows, "__belt", [F.col("lat_e6"), F.col("lon_e6")], "id_estatic")
    return numbered.select(
        "id_estatic", "Date",
        (F.col("lat_e6") / F.lit(1e6)).alias("Latitude"), (F.col("lon_e6") / F.lit(1e6)).alias("Longitude"), *M)


def with_static_weather(facts_with_key: DataFrame, dim_static: DataFrame) -> DataFrame:
    """All facts with ``id_estatic``: the static weather row of fine facts, NULL for all others.

    ``facts_with_key`` carries the facts with Date and the site's Latitude and
    Longitude.  Earlier values never survive: the column is recomputed for every fact.
    """
    found = _keyed(facts_with_key).join(_keyed(dim_static).select(*KEY, "id_estatic"), KEY, "left")
    return found.withColumn("id_estatic", F.when(F.col("Particle_type") == "fine", F.col("id_estatic")))


def fine_enriched_gate(merged: DataFrame, threshold: float = config.JOB_GATE_THRESHOLD) -> DataFrame:
    return Qy.table_score(merged, Qy.SUITE_FINE_ENRICHED, threshold)


def staged_merge(fine: DataFrame, answers: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The merged rows and the answers, with every step written to a staging folder and the merged rows also as CSV."""
    staging = f"{store.root}/staging/{uuid.uuid4().hex}"

    def staged(name: str, df: DataFrame) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{staging}/{name}")
        return df.sparkSession.read.parquet(f"{staging}/{name}")

    fine, answers = staged("raw", fine), staged("weather", answers)
    merged = staged("merged", merge_fine_weather(fine, answers))
    export_csv(merged, f"{staging}/merged_csv", compressed=True)
    return merged, answers


def run_fine_weather_job(fine: DataFrame, answers: DataFrame, facts_with_key: DataFrame,
                         store: TableStore, threshold: float = config.JOB_GATE_THRESHOLD) -> DataFrame:
    """Run the whole job and return the merged rows.

    Raises ``JobRefused`` before it writes anything when a required column or every
    weather answer is missing, and ``GateRefused`` before any load when the rules fail.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in fine.columns]
    if missing:
        raise JobRefused(f"fine-particle input lacks required columns {missing}")
    keys = _keyed(fine).filter(F.col("lat_e6").isNotNull() & F.col("Date").isNotNull()).select(*KEY).distinct()
    looked = keys.join(answers, KEY, "inner")
    if looked.isEmpty():
        raise JobRefused("no weather key got an answer")

    merged, looked = staged_merge(fine, looked, store)
    verdict = fine_enriched_gate(merged, threshold).first()
    if not verdict["passed"]:
        raise GateRefused(f"enriched fine table passed {verdict['n_passed']} of {verdict['n_rules']} rules")
    reload_static_weather(dim_static_weather(merged, looked), facts_with_key, store)
    return merged


def reload_static_weather(dim: DataFrame, facts_with_key: DataFrame, store: TableStore) -> None:
    """Replace the static weather dimension, and with it the facts, whose ``id_estatic`` refers to it.

    Readers see both change at once.  A stop on the way leaves both as they were; the job then starts anew.
    """
    facts = with_static_weather(facts_with_key, store.replace("dim_estatic", dim))
    store.replace("fact", facts.select(*FACT_COLUMNS, "id_estatic"))
    store.commit()


def load_complete_rows(fine: DataFrame, answers: DataFrame, facts_with_key: DataFrame, store: TableStore,
                       threshold: float = config.JOB_GATE_THRESHOLD) -> DataFrame:
    """Reload the static weather dimension from the fine rows that have every value, and return all facts.

    Rows that lack a value which the rules require go to the table ``quarantine``.  The facts
    get ``id_estatic`` and, if fine, whether their row was set aside.  Raises ``JobRefused``
    without any complete row and ``GateRefused`` when the complete ones fail the rules, both
    before anything is written.
    """
    required = [rule.column for rule in Qy.SUITE_FINE_ENRICHED if rule.kind == "not_null"]
    merged = cut_lineage(merge_fine_weather(fine, answers).withColumn(
        "__complete", F.forall(F.array(*[F.col(c).isNotNull() for c in required]), lambda has: has)))
    complete = merged.where("__complete").drop("__complete")
    if complete.isEmpty():
        raise JobRefused("no fine-particle row is complete")
    verdict = fine_enriched_gate(complete, threshold).first()
    if not verdict["passed"]:
        raise GateRefused(f"complete fine rows passed {verdict['n_passed']} of {verdict['n_rules']} rules")
    aside = store.replace("quarantine", merged.where("not __complete").drop("__complete"))
    dim = store.replace("dim_estatic", dim_static_weather(complete, answers))
    facts = with_static_weather(facts_with_key, dim).join(
        aside.select("Fact_ID", F.lit(True).alias("__aside")), "Fact_ID", "left")
    quarantined = F.when(F.col("Particle_type") == "fine", F.coalesce("__aside", F.lit(False)))
    loaded = store.replace("fact", facts.select(*FACT_COLUMNS, "id_estatic", quarantined.alias("quarantined")))
    store.commit()
    return loaded
