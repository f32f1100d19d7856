"""Exporting result tables as files for people to open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FORMAT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str, single_file: bool = False, compressed: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header row.

    ``single_file`` gathers the rows into one file; use it only for results of
    a known small size (a filtered selection, a sample), never for whole tables.
    ``compressed`` writes ``.csv.gz`` files.  Wide tables that repeat a reading's values for
    every wavelength take many times their stored size as plain text.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_FORMAT, nullValue="", emptyValue='""').csv(
        path, compression="gzip" if compressed else None)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported table back unchanged: an empty field is NULL, and ``""`` is empty text.

    Text may hold line breaks, so each file is read as a whole; an export has many files.
    """
    return spark.read.schema(schema).options(**_FORMAT, nullValue="\0", emptyValue="", multiLine=True, lineSep="\n").csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The column names in a CSV file's first row; none if the file is empty."""
    return spark.read.options(**_FORMAT, multiLine=True, lineSep="\n").csv(path).columns
