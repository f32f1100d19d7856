"""The stored star: the same rows as a plain filter gives, from few files."""

import pytest
from pyspark.sql import functions as F

from aerostar.plans.analytics import dashboard_filter
from aerostar.plans.stored_star import read_star, store_star
from aerostar.sources.store import TableStore


@pytest.fixture(scope="module")
def star(spark):
    """Two years of daily readings at five sites, the first of which holds a third of all; some lack a date or a site."""
    n = F.col("Fact_ID")
    return spark.range(12_000).withColumnRenamed("id", "Fact_ID").select(
        n, F.when(n % 97 > 0,
                          F.date_add(F.lit("2020-01-01").cast("date"), (n % 731).cast("int"))).alias("Date"),
        F.when(n % 3 == 0, "A").when(n % 89 > 0, F.substring(F.lit("BCDE"), (n % 4 + 1).cast("int"), F.lit(1))).alias("AERONET_Site"),
        F.element_at(F.array(F.lit(440.0), F.lit(500.0), F.lit(870.0)), (n % 7 % 3 + 1).cast("int")).alias("Wavelength_nm"),
        (n / 1e4).alias("AOD_Value"), F.lit("fine").alias("Particle_group"), F.lit(1).alias("is_enriched"))


def by_id(rows):
    return sorted(rows, key=lambda r: r["Fact_ID"])


def files_read(df):
    """Run a plan that only scans, and return its rows and how many files it opened."""
    rows = df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return rows, scan.metrics().apply("numFiles").value()


def test_filters_give_the_same_rows_from_few_files(spark, star, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError):
        read_star(store)
    store_star(store, star)
    whole, files = files_read(read_star(store))
    assert by_id(whole) == by_id(star.collect()) and files >= 25
    found, few = files_read(read_star(store, ["B"], "2020-03-10", "2020-04-02", wavelengths=[500.0]))
    expected = dashboard_filter(star, "2020-03-10", "2020-04-02", wavelengths=[500.0]).where("AERONET_Site = 'B'")
    assert found and by_id(found) == by_id(expected.collect()) and few <= 4
    store_star(store, star.limit(10))
    assert read_star(store).count() == 10


def test_site_and_wavelength_reach_the_files(spark, star, tmp_path, capsys):
    store = TableStore(spark, str(tmp_path / "store"))
    store_star(store, star)
    read_star(store, ["B"], wavelengths=[500.0]).explain()
    pushed = capsys.readouterr().out.split("PushedFilters: ")[1].split("]")[0]
    assert "AERONET_Site" in pushed and "Wavelength_nm" in pushed
