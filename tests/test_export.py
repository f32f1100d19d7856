"""CSV exports come back as they were, whatever their text holds."""

from pathlib import Path

from aerostar import config
from aerostar import queries as Q
from aerostar.plans.analytics import fine_climate_scatter
from aerostar.plans.warehouse import table_path
from aerostar.sources.export import export_csv, read_csv
from aerostar.sources.station_export import read_station_csv, typed_wide_rows, typed_wide_rows_from_export


def same_rows(a, b):
    return a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()


def test_a_csv_export_is_typed_as_its_table(spark, sf0001, scratch):
    path = table_path(sf0001, "station_days")
    wide = spark.read.parquet(path)
    for k, plain in config.EXPORT_COLUMNS_PLAIN.items():
        wide = wide.withColumnRenamed(plain, config.EXPORT_COLUMNS_HEADER[k])
    export_csv(wide.repartitionByRange(3, "line_no").sortWithinPartitions("line_no").drop("line_no"), f"{scratch}/csv")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000")  # several tasks read each file
    try:
        want, _ = typed_wide_rows(spark, path)
        for line_breaks in (True, False):
            got = typed_wide_rows_from_export(*read_station_csv(spark, f"{scratch}/csv", line_breaks))
            assert got.count() == want.count() > 0
            assert got.select(*want.columns).exceptAll(want).isEmpty()
    finally:
        spark.conf.set(size, before)


def test_csv_round_trip(spark, scratch):
    texts = ["", None, " outer ", 'say "hi", ok', "Łódź\\", "\\", '"', ",", "null", "a;b", "two\nlines", "\n", "a\r\nb", "\r"]
    rows = spark.createDataFrame([(k, t, 0.1 * k if k % 2 else None) for k, t in enumerate(texts)], "k int, t string, x double")
    export_csv(rows, f"{scratch}/t.csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/t.csv", rows.schema).collect())) == sorted(map(tuple, rows.collect()))
    export_csv(rows.limit(0), f"{scratch}/t.csv")
    assert read_csv(spark, f"{scratch}/t.csv", rows.schema).count() == 0
    assert [r[0] for r in spark.read.text(f"{scratch}/t.csv").collect()] == ["k,t,x"]


def test_the_dashboard_export_takes_no_more_room_than_its_table(spark, sf0001, scratch):
    def size(folder):
        return sum(f.stat().st_size for f in Path(folder).rglob("part-*"))

    star = Q.star_view(spark, sf0001)
    assert same_rows(Q.dashboard_export_csv(spark, sf0001, scratch), star)
    star.write.option("compression", "none").parquet(f"{scratch}/table")
    assert 0 < size(f"{scratch}/aod_filtered_data.csv") < 1.5 * size(f"{scratch}/table")


def test_fine_scatter_keeps_rows_with_a_value(spark):
    rows = [(1, 20.5, 0.3, 2015, "A"), (2, None, 0.4, 2015, "A"), (3, 20.5, 0.3, 2016, " B")]
    fine = spark.createDataFrame(rows, "Fact_ID long, temperature_2m_mean double, AOD_Value double, Year int, AERONET_Site string")
    assert sorted(map(tuple, fine_climate_scatter(fine).collect())) == [(1, 20.5, 0.3, "2015"), (3, 20.5, 0.3, "2016")]
    assert [r["colour"] for r in fine_climate_scatter(fine, colour="AERONET_Site").orderBy("Fact_ID").collect()] == ["A", " B"]


def test_a_site_name_may_hold_a_line_break(spark, scratch):
    header = [config.EXPORT_SITE, *config.EXPORT_COLUMNS_HEADER.values(), "AOD_500nm"]
    names = ["Up\nHill", "Plain", 'The "Hut",\nvalley']
    rows = spark.createDataFrame([(n, "1:2:2020", "12:00:00", 1.0, 1.6, 10.0, 20.0, 5.0, 0.1 * k) for k, n in enumerate(names)],
                                 header)
    export_csv(rows.coalesce(1), f"{scratch}/csv")
    got, bands = read_station_csv(spark, f"{scratch}/csv")
    assert [(r["line_no"], r["AERONET_Site"]) for r in got.orderBy("line_no").collect()] == [*enumerate(names)]
    assert bands == ["AOD_500nm"]
