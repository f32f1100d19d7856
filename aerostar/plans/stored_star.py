"""The joined star as a stored table, laid out so that filters skip most of its files.

Each month of readings has a folder.  Within it, rows are sorted by site and wavelength and
cut into files of about equal size, so a busy site fills several files and a filter on sites
or wavelengths passes over the others by the ranges that Parquet keeps of every column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.plans.analytics import dashboard_filter
from aerostar.sources.store import TableStore

TABLE = "star"
ORDER = ["month_no", "AERONET_Site", "Wavelength_nm", "Fact_ID"]


def _month_no(date: str | dt.date) -> int:
    year, month = str(date).split("-")[:2]
    return int(year) * 100 + int(month)


def store_star(store: TableStore, star: DataFrame) -> None:
    """Replace the stored star; readers see the new one when all of it is written.

    Readings without a date are kept in a folder of their own.
    """
    numbered = star.withColumn("month_no", F.year("Date") * 100 + F.month("Date"))
    store.replace(TABLE, numbered.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER), folders_by="month_no")
    store.commit()


def read_star(store: TableStore, sites: list[str] | None = None, start: str | dt.date | None = None,
              end: str | dt.date | None = None, **filters) -> DataFrame:
    """The stored star under the live dashboard's filters and a list of sites; an absent or empty list means no filter.

    Dates are given as dates or as ``yyyy-mm-dd``; as in the dashboard, they count only if both are given.
    """
    star = store.read(TABLE)
    if star is None:
        raise ValueError(f"no star is stored in {store.root}")
    if start is not None and end is not None:
        star = star.where(F.col("month_no").between(_month_no(start), _month_no(end)))
    if sites:
        star = star.where(F.col("AERONET_Site").isin(list(sites)))
    return dashboard_filter(star, start, end, **filters).drop("month_no")
