"""Session helpers: a tuned local session and lineage cutting.

On a cluster the session is given; the library only reads its settings.  The
checkpoint folder comes from the session (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "aerostar") -> SparkSession:
    """A local session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    A local session without one gets a fresh temporary folder.  On a cluster the
    setting is required, because executors see no machine-local folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerostar-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def remove_at_end(spark: SparkSession, path: str) -> None:
    """Have a folder that this session wrote removed when its JVM ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder.

    Writing the table computes the plan once (``checkpoint()`` on an
    unpersisted plan computes it twice), survives executor loss, and gives
    adaptive execution exact sizes for the next stage.  The table is removed
    when the session's JVM ends.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/aerostar-tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    remove_at_end(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
