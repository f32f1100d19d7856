"""Facts about paths that hold for every store Spark can read, local or remote."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(at)


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _located(spark, path)
    return files.exists(at)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, at = _located(spark, path)
    return files.exists(at) and files.getFileStatus(at).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly inside ``path``; none if it does not exist."""
    files, at = _located(spark, path)
    return [f.getPath().toString() for f in files.listStatus(at) if f.isDirectory()] if files.exists(at) else []


def version(spark: SparkSession, path: str) -> tuple:
    """The full path with its size and latest change; a table with other data has another version."""
    files, at = _located(spark, path)
    if not files.exists(at):
        return str(at), None, None
    found = [files.getFileStatus(at), *files.listStatus(at)]
    return str(at), sum(f.getLen() for f in found), max(f.getModificationTime() for f in found)


def folder_key(spark: SparkSession, path: str) -> str:
    """A short name for a folder that differs for folders with the same last name."""
    at = str(_located(spark, path)[1])
    return f"{at.rsplit('/', 1)[-1]}-{hashlib.sha256(at.encode()).hexdigest()[:12]}"
