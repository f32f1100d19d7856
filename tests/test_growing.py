"""Exports that grow between loads, and tables that are replaced while others read them."""

import pytest
from pyspark.sql import functions as F

from aerostar import config
from aerostar import queries as Q
from aerostar.operators.weather import weather_answers
from aerostar.plans import fine_job, loading
from aerostar.plans.loading import gated_load, load_star
from aerostar.plans.warehouse import table_path
from aerostar.sources.station_export import typed_wide_rows
from aerostar.sources.store import TableStore


class Stop(Exception):
    pass


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


@pytest.fixture(scope="module")
def export(spark, sf0001):
    wide, bands = typed_wide_rows(spark, table_path(sf0001, "station_days"))
    return (wide.where("src_seq < 330").cache(), bands, spark.read.parquet(table_path(sf0001, "country_shapes")),
            weather_answers(spark.read.parquet(table_path(sf0001, "weather_daily"))))


def cells(wide, bands):
    return sum(wide.agg(*[F.count(b) for b in bands]).first())


def test_added_lines_are_loaded_once_and_ids_stay(spark, export, scratch):
    wide, bands, shapes, _ = export
    store, earlier = TableStore(spark, scratch), None
    for lines in (150, 250, 330, 330):
        load_star(wide.where(F.col("src_seq") < lines), bands, shapes, store)
        facts = store.read("fact")
        assert facts.count() == facts.agg(F.max("Fact_ID")).first()[0] == cells(wide.where(F.col("src_seq") < lines), bands)
        if earlier is not None:
            assert earlier.exceptAll(facts).isEmpty()
        earlier = facts
    # Loads of 150, 100 and 80 lines: the short batch of 50 lines is never filled up.
    assert store.read("loaded_batches").select("batch_no").distinct().count() == 4
    for name, key in (("dim_date", "id_date"), ("dim_site", "id_site"), ("dim_wavelength", "id_wavelength")):
        ids = [r[0] for r in store.read(name).select(key).collect()]
        assert sorted(ids) == [*range(1, len(ids) + 1)]


def test_a_gated_load_takes_up_where_the_last_one_ended(spark, export, scratch, monkeypatch):
    wide, bands, shapes, answers = export
    asked = []
    monkeypatch.setattr(loading, "enrich", lambda *a, real=loading.enrich: asked.append(real(*a)) or asked[-1])
    store = TableStore(spark, scratch)
    gated_load(wide.where("src_seq < 150"), bands, shapes, answers, store, threshold=0)
    tables = ("fact", "dim_date", "dim_site", "dim_wavelength", "dim_weather", "verdicts")
    first = {name: store.read(name) for name in tables}
    gated_load(wide, bands, shapes, answers, store, threshold=0)
    for name in tables:
        assert first[name].exceptAll(store.read(name)).isEmpty()
        assert name == "dim_wavelength" or first[name].count() < store.read(name).count()
    assert store.read("fact").count() == cells(wide, bands)
    assert [r["batch_no"] for r in store.read("verdicts").orderBy("batch_no").collect()] == [0, 1, 2, 3]
    assert asked[1].new_lookups.join(asked[0].new_lookups, ["Date", "lat_e6", "lon_e6"]).isEmpty()
    facts, loads = store.read("fact"), store.committed()
    gated_load(wide, bands, shapes, answers, store, threshold=0)
    assert store.committed() == loads == 2 and same(store.read("fact"), facts)
    # A load that admits nothing still counts its lines as seen.
    strict = TableStore(spark, f"{scratch}/strict")
    for _ in range(2):
        gated_load(wide, bands, shapes, answers, strict, threshold=1.1)
    assert strict.read("fact").count() == 0 and strict.read("verdicts").count() == 4


def test_two_loads_of_full_batches_equal_one(spark, sf0001, scratch):
    grown = Q.grown_export_load(spark, sf0001, config.BATCH_SIZE * 2, f"{scratch}/grown")
    whole = Q.station_days_gated_load(spark, sf0001, f"{scratch}/whole")
    assert same(grown.drop("load_no"), whole) and {r[0] for r in grown.select("load_no").distinct().collect()} == {1, 2}


def test_a_stopped_reload_leaves_dimension_and_facts_as_they_were(spark, scratch, monkeypatch):
    # Made-up facts and weather: the second reload renumbers the dimension.
    facts = spark.createDataFrame([(k, 1, 1, 1, "12:00:00", "fine", 0.1, 1.0, 1.7, f"2020-01-0{k}", 1.0, 2.0) for k in (1, 2, 3)],
                                  [*fine_job.FACT_COLUMNS, "Date", "Latitude", "Longitude"]).withColumn("Date", F.to_date("Date"))

    def dim(*days):
        rows = [(k, f"2020-01-0{day}", 1.0, 2.0) for k, day in enumerate(days, 1)]
        return spark.createDataFrame(rows, "id_estatic long, Date string, Latitude double, Longitude double").withColumn(
            "Date", F.to_date("Date"))

    def keyed_days(store):
        at = store.snapshot()
        return {r["Fact_ID"]: r["day"] for r in at.read("fact").join(at.read("dim_estatic"), "id_estatic", "left").select(
            "Fact_ID", F.dayofmonth("Date").alias("day")).collect()}

    store, append = TableStore(spark, scratch), TableStore.append
    fine_job.reload_static_weather(dim(2, 3), facts, store)
    assert keyed_days(store) == {1: None, 2: 2, 3: 3}
    reader = store.snapshot()
    for last in ("dim_estatic", "fact"):
        def stopping(self, name, df):
            rows = append(self, name, df)
            if name == last:
                raise Stop
            return rows
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(TableStore, "append", stopping)
            fine_job.reload_static_weather(dim(1, 2), facts, TableStore(spark, scratch))
        assert keyed_days(store) == {1: None, 2: 2, 3: 3}
    assert len(store.unread_folders()) == 3
    fine_job.reload_static_weather(dim(1, 2), facts, TableStore(spark, scratch))
    assert keyed_days(store) == {1: 1, 2: 2, 3: None}
    assert keyed_days(reader) == {1: None, 2: 2, 3: 3}  # who began before sees the old tables
    assert len(store.unread_folders()) == 5
