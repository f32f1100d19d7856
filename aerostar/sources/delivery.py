"""Taking in delivered CSV files of fine-particle rows, each whole or not at all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.session import cut_lineage
from aerostar.sources.export import csv_header, read_csv
from aerostar.sources.paths import exists
from aerostar.sources.store import TableStore

_LONG, _INT, _DOUBLE, _TEXT = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
FINE_ROWS = T.StructType([T.StructField(name, kind) for name, kind in {
    "Fact_ID": _LONG, "id_date": _LONG, "id_wavelength": _LONG, "id_site": _LONG, "Time": _TEXT, "Particle_type": _TEXT,
    "AOD_Value": _DOUBLE, "Precipitable_Water": _DOUBLE, "Angstrom_Exponent": _DOUBLE,
    "Date": T.DateType(), "Year": _INT, "Month": _INT, "Day": _INT, "Day_of_Year": _INT,
    "AERONET_Site": _TEXT, "Latitude": _DOUBLE, "Longitude": _DOUBLE, "Elevation": _DOUBLE, "Country": _TEXT,
    "Continent": _TEXT, "Wavelength_nm": _DOUBLE, "Spectral_Band": _TEXT, "Sensitive_Aerosol": _TEXT,
}.items()])
REQUIRED = ["Date", "Latitude", "Longitude"]
STAGED = "fine_delivery"
_UNPARSED = "_corrupt_record"


def _typed(spark: SparkSession, name: str, path: str, header: list[str]) -> DataFrame:
    """A file's rows with its name and whether each is broken; columns are found by their names in the header."""
    text = [T.StructField(c, T.StringType()) for c in [*header, _UNPARSED]]
    raw = read_csv(spark, path, T.StructType(text))
    value = {f.name: F.col(f"`{f.name}`") if f.name in header else F.lit(None).cast("string") for f in FINE_ROWS}
    typed = [value[f.name].try_cast(f.dataType) for f in FINE_ROWS]
    misfits = [value[f.name].isNotNull() & t.isNull() for f, t in zip(FINE_ROWS, typed)]
    return raw.select(F.lit(name).alias("file"), *[t.alias(f.name) for f, t in zip(FINE_ROWS, typed)],
                      reduce(lambda a, b: a | b, misfits, F.col(_UNPARSED).isNotNull()).alias("broken"))


def take_in_files(spark: SparkSession, files: dict[str, str], store: TableStore) -> DataFrame:
    """Replace the staged table by the rows of the announced files, given as name and path, and report on each file.

    ``status`` is 'absent'; 'unreadable' when a row has more or fewer fields than the header or a value that
    does not fit its column; 'missing_columns' without a date or position column; else 'loaded'.  One bad file
    does not keep the others out.  A path may also be a folder of CSV files with one header.
    """
    headers = {name: csv_header(spark, path) for name, path in files.items() if exists(spark, path)}
    none = spark.createDataFrame([], T.StructType([T.StructField("file", T.StringType()), *FINE_ROWS,
                                                   T.StructField("broken", T.BooleanType())]))
    # Text with line breaks can only be parsed from a file's start: parse each file once.
    rows = cut_lineage(reduce(DataFrame.unionAll, [
        _typed(spark, name, files[name], header) for name, header in headers.items() if header], none))
    announced = spark.createDataFrame(
        [(name, name in headers, set(REQUIRED) <= set(headers.get(name, []))) for name in files],
        "file string, present boolean, complete boolean")
    status = (F.when(~F.col("present"), "absent").when(F.col("broken"), "unreadable")
              .when(~F.col("complete"), "missing_columns").otherwise("loaded"))
    report = cut_lineage(announced.join(rows.groupBy("file").agg(F.max("broken").alias("broken")), "file", "left")
                         .select("file", status.alias("status")))
    loaded = report.where("status = 'loaded'")
    staged = store.replace(STAGED, rows.join(F.broadcast(loaded), "file", "left_semi").drop("broken"))
    store.commit()
    sums = staged.groupBy("file").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("AOD_Value").alias("total_aod"))
    return report.join(sums, "file", "left").na.fill(0, ["n_rows", "total_aod"])
