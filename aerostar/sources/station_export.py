"""The wide station export: declared schema, typing and source order.

The export has one row per site and day with one ``AOD_<n>nm`` column per
wavelength.  Band columns are found by name pattern; everything else is read
under a declared schema.  Source order is fixed once, as ``src_seq``, from the
export's line number, and ``batch_no`` groups 100 consecutive lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar import config
from aerostar.functions import scalars as S
from aerostar.operators.ordering import rank_positions
from aerostar.session import cut_lineage

# Non-band columns of the export, with their declared types.
EXPORT_CORE_FIELDS = [
    T.StructField("line_no", T.LongType(), False),
    T.StructField("AERONET_Site", T.StringType(), True),
    T.StructField("Date_dd_mm_yyyy", T.StringType(), True),
    T.StructField("Time_hh_mm_ss", T.StringType(), True),
    T.StructField("Day_of_Year", T.IntegerType(), True),
    T.StructField("Precipitable_Water_cm", T.DoubleType(), True),
    T.StructField("Angstrom_Exponent_440_870", T.DoubleType(), True),
    T.StructField("Site_Latitude_Degrees", T.DoubleType(), True),
    T.StructField("Site_Longitude_Degrees", T.DoubleType(), True),
    T.StructField("Site_Elevation_m", T.DoubleType(), True),
]

# Columns of a typed wide reading that precede the band columns.
TYPED_CORE = [
    "AERONET_Site", "Date", "Time", "Precipitable_Water", "Angstrom_Exponent",
    "Particle_type", "Latitude", "Longitude", "Elevation",
]


def export_schema(band_columns: list[str]) -> T.StructType:
    return T.StructType(EXPORT_CORE_FIELDS + [T.StructField(b, T.DoubleType(), True) for b in band_columns])


def read_station_export(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read the export under a declared schema; returns it and its band columns.

    Only the file footer is consulted to discover which band columns exist.
    """
    bands = config.find_band_columns(spark.read.parquet(path).columns)
    return spark.read.schema(export_schema(bands)).parquet(path), bands


def read_station_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> tuple[DataFrame, list[str]]:
    """Read the export as CSV files with a header; returns it and its band columns.

    Values stay text until they are typed; an empty site name or time is empty text.
    ``line_no`` counts lines in the order of file names and of lines in each file.
    Text may hold line breaks.  For one very large file known to have none, turn ``line_breaks``
    off: Spark can then split the file among tasks.
    """
    raw = spark.read.options(header=True, escape='"', multiLine=line_breaks).csv(path)
    bands = config.find_band_columns(raw.columns)
    named = {config.EXPORT_SITE: config.EXPORT_SITE} | {
        header: config.EXPORT_COLUMNS_PLAIN[k] for k, header in config.EXPORT_COLUMNS_HEADER.items()}
    # Tasks read pieces of files in any order, but a piece's lines in theirs.
    piece = ["__file", "__start"]
    raw = raw.na.fill("", [config.EXPORT_SITE, config.EXPORT_COLUMNS_HEADER["time"]])
    rows = cut_lineage(raw.select(
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__row"),
        *[F.col(f"`{header}`").alias(plain) for header, plain in named.items()], *bands))
    pieces = rows.groupBy(*piece).agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    line_no = F.col("__before") + F.col("__row") - F.col("__first")
    return rows.join(pieces, piece).select(line_no.alias("line_no"), *named.values(), *bands), bands


def typed_columns(site, date, time, water, angstrom, lat, lon, elev, band_values: dict[str, object]) -> list:
    """Select list of a typed wide reading from raw column expressions."""
    ae = S.missing_to_null(angstrom)
    return [
        site.alias("AERONET_Site"),
        date.alias("Date"),
        time.alias("Time"),
        S.missing_to_null(water).alias("Precipitable_Water"),
        ae.alias("Angstrom_Exponent"),
        S.particle_type(ae).alias("Particle_type"),
        S.missing_to_null(lat).alias("Latitude"),
        S.missing_to_null(lon).alias("Longitude"),
        S.missing_to_null(elev).alias("Elevation"),
    ] + [S.missing_to_null(v).alias(b) for b, v in band_values.items()]


def typed_wide_rows_from_export(raw: DataFrame, bands: list[str],
                                batch_size: int = config.BATCH_SIZE) -> DataFrame:
    """Typed wide readings with ``src_seq`` (0-based rank of line_no) and ``batch_no``."""
    P = config.EXPORT_COLUMNS_PLAIN
    typed = raw.select(
        F.col("line_no"),
        *typed_columns(
            F.col(config.EXPORT_SITE), S.parse_day_month_year(F.col(P["date"])), F.col(P["time"]),
            F.col(P["water"]), F.col(P["angstrom"]), F.col(P["lat"]), F.col(P["lon"]), F.col(P["elev"]),
            {b: F.col(b) for b in bands},
        ),
    )
    ranked = rank_positions(typed, "line_no", "src_seq")
    return ranked.select(
        "src_seq",
        F.expr(f"src_seq div {int(batch_size)}").cast("long").alias("batch_no"),
        *TYPED_CORE,
        *bands,
    )


def typed_wide_rows(spark: SparkSession, station_days_path: str,
                    batch_size: int = config.BATCH_SIZE) -> tuple[DataFrame, list[str]]:
    raw, bands = read_station_export(spark, station_days_path)
    return typed_wide_rows_from_export(raw, bands, batch_size), bands
