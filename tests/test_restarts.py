"""Loads that stop halfway, streams that start without readings, and jobs that must refuse."""

import os

import pytest
from pyspark.sql import functions as F

from aerostar.operators.weather import KEY
from aerostar.plans import fine_job as J
from aerostar.plans.loading import FINE_COLUMNS, load_star
from aerostar.plans.warehouse import table_path
from aerostar.sources.station_export import typed_wide_rows
from aerostar.sources.store import TableStore, default_output_root


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def export(spark, sf0001):
    wide, bands = typed_wide_rows(spark, table_path(sf0001, "station_days"))
    return wide.filter("batch_no < 2"), bands, spark.read.parquet(table_path(sf0001, "country_shapes"))


def test_a_load_stopped_after_any_table_leaves_no_trace(spark, export, scratch, monkeypatch):
    wide, bands, shapes = export
    whole = TableStore(spark, f"{scratch}/whole")
    load_star(wide, bands, shapes, whole)
    broken, append = TableStore(spark, f"{scratch}/broken"), TableStore.append
    for last in ("dim_date", "fact", "loaded_batches"):
        def stopping(self, name, df):
            append(self, name, df)
            if name == last:
                raise Stop
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(TableStore, "append", stopping)
            load_star(wide, bands, shapes, broken)
        assert broken.read("fact") is None
    load_star(wide, bands, shapes, broken)
    for name in ("fact", "dim_site", "dim_date", "dim_wavelength", "loaded_batches"):
        a, b = whole.read(name), broken.read(name)
        assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()


def test_folders_with_the_same_last_name_have_outputs_of_their_own(spark):
    assert default_output_root(spark, "star", "/a/d") != default_output_root(spark, "star", "/b/d")
    assert default_output_root(spark, "star", "/a/d/") == default_output_root(spark, "star", "/a/d")


@pytest.fixture(scope="module")
def fine(spark):
    """Two made-up fine-particle rows with every attribute, and the facts that they come from."""
    rows = [(k, k, 1, 1, "12:00:00", "fine", 0.2, 1.0, 1.7, f"2020-01-0{k}", 2020, 1, k, k, "Here", 10.5, 20.5, 5.0,
             "Land", "Africa", 500.0, "VIS", "fine-sensitive") for k in (1, 2)]
    table = spark.createDataFrame(rows, FINE_COLUMNS).withColumn("Date", F.to_date("Date"))
    return table, table.select(*J.FACT_COLUMNS, "Date", "Latitude", "Longitude")


def test_the_fine_job_loads_clean_rows_and_backfills(spark, fine, scratch):
    table, facts = fine
    answers = J._keyed(table).select(*KEY, *(F.lit(20.0).alias(m) for m in J.M)).where("Date = '2020-01-01'")
    store = TableStore(spark, f"{scratch}/job")
    J.run_fine_weather_job(table, answers, facts, store, threshold=0.5)
    assert store.read("dim_estatic").count() == 1
    assert {r["Fact_ID"]: r["id_estatic"] for r in store.read("fact").collect()} == {1: 1, 2: None}


def test_the_fine_job_refuses_before_it_writes(spark, fine, scratch):
    table, facts = fine
    answers = J._keyed(table).select(*KEY, *(F.lit(20.0).alias(m) for m in J.M))
    for rows, known in ((table, answers.limit(0)), (table.drop("Latitude"), answers)):
        with pytest.raises(J.JobRefused) as refusal:
            J.run_fine_weather_job(rows, known, facts, TableStore(spark, f"{scratch}/refused"))
        assert refusal.type is J.JobRefused
    assert not os.path.exists(f"{scratch}/refused")
    with pytest.raises(J.GateRefused):
        J.run_fine_weather_job(table, answers, facts, TableStore(spark, f"{scratch}/gated"), threshold=1.1)
    assert TableStore(spark, f"{scratch}/gated").read("fact") is None
