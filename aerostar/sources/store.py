"""A folder of Parquet tables used as the warehouse and as job state.

A load writes its rows of every table to folders of its own and becomes visible as a whole
when ``commit`` records it: the record is the only thing that readers follow.  A load that stopped
halfway is never read.  A load adds rows to a table or replaces it; a replaced table's old rows
stay on disk for readers that began before, and ``unread_folders`` lists what may be deleted.
"""

from __future__ import annotations

import copy
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.session import checkpoint_dir
from aerostar.sources.paths import folder_key, subfolders


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._run = f"r{uuid.uuid4().hex[:16]}"
        self._replaced: list[str] = []
        self._seen: list | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _raw(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def _loads(self) -> list:
        """One record for each finished load, oldest first."""
        if self._seen is not None:
            return self._seen
        done = self._raw("commits")
        return done.orderBy("load_no").collect() if done is not None else []

    def committed(self) -> int:
        """The number of the last load that finished."""
        return max((load["load_no"] for load in self._loads()), default=0)

    def snapshot(self) -> TableStore:
        """The store as it is now: loads that finish later stay unseen, so its tables belong together."""
        fixed = copy.copy(self)
        fixed._seen = self._loads()
        return fixed

    def _runs(self, name: str) -> list[str]:
        """The runs whose rows make up the table now."""
        loads = self._loads()
        since = max((load["load_no"] for load in loads if name in load["replaced"]), default=0)
        return [f"{load['load_no']}-{load['run']}" for load in loads if load["load_no"] >= since]

    def read(self, name: str, load_no: bool = False) -> DataFrame | None:
        """The table's rows, if asked for with the number of the load that brought them; None if there is no table."""
        df, runs = self._raw(name), self._runs(name)
        if df is None or not runs:
            return None
        found = df.where(F.col("load").isin(runs))
        return found.withColumn("load_no", F.split_part("load", F.lit("-"), F.lit(1)).cast("int")).drop("load") \
            if load_no else found.drop("load")

    def latest(self, name: str) -> DataFrame | None:
        """The rows that the last finished load wrote, for tables that each load writes whole."""
        found = self.read(name, load_no=True)
        if found is None:
            return None
        return found.where(F.col("load_no") == F.lit(found.agg(F.max("load_no")).first()[0])).drop("load_no")

    def append(self, name: str, df: DataFrame, folders_by: str | None = None) -> DataFrame:
        """Add rows to the load under way, and return them as stored.

        ``folders_by`` names a column whose values get folders of their own; it must stay the same for a table.
        """
        path = f"{self.path(name)}/load={self.committed() + 1}-{self._run}"
        df.write.mode("overwrite").option("compression", "zstd").partitionBy(*([folders_by] if folders_by else [])).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, name: str, df: DataFrame, **layout) -> DataFrame:
        """Have the load under way replace the table, and return the new rows; readers see them after ``commit``.

        ``layout`` is passed to ``append``.
        """
        self._replaced.append(name)
        return self.append(name, df, **layout)

    def commit(self) -> None:
        """Finish the load under way: all its tables change at once."""
        done = self.spark.createDataFrame([(self.committed() + 1, self._run, self._replaced)],
                                          "load_no long, run string, replaced array<string>")
        done.coalesce(1).write.mode("append").parquet(self.path("commits"))
        self._replaced = []

    def unread_folders(self) -> list[str]:
        """Folders of stopped loads and of replaced rows.  Delete them when no load runs and no reader is older."""
        return sorted(folder for name in subfolders(self.spark, self.root) if not name.endswith("/commits")
                      for folder in subfolders(self.spark, name)
                      if "/load=" in folder and folder.rsplit("/load=", 1)[1] not in self._runs(name.rsplit("/", 1)[1]))

    def max_of(self, name: str, column: str) -> int:
        """Largest value of ``column`` (0 when the table is absent or empty): an id high-water mark."""
        df = self.read(name)
        if df is None:
            return 0
        v = df.agg(F.max(column)).first()[0]
        return int(v) if v is not None else 0

    def append_new(self, name: str, df: DataFrame, key: str) -> None:
        """Append rows whose ``key`` is not stored yet."""
        have = self.read(name)
        if have is not None:
            df = df.join(have.select(key).distinct(), key, "left_anti")
        self.append(name, df)


def default_output_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job writes when no folder is given: the session's configured warehouse
    folder, else a folder under the shared checkpoint directory."""
    base = spark.conf.get("spark.aerostar.warehouse.dir", None) or f"{checkpoint_dir(spark)}/aerostar"
    return f"{base}/{folder_key(spark, data_dir)}/{job}"
