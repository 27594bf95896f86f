"""Versioned tables for micro-batch sinks.

A ``foreachBatch`` sink writes each batch's output to its own folder named
``v<batch id>-<token>``.  A folder counts only once Spark's writer has
committed it (it holds ``_SUCCESS``), so a batch replayed after a failure
sees its earlier output and skips the write, and a write that died half way
is ignored and redone under a new token.  Nothing is ever deleted.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(conf)


def _folders(spark: SparkSession, root: str, pattern: str = "v*") -> list[tuple[int, str]]:
    """(version, folder) of every version folder, finished or not, newest first."""
    jvm, path, fs = _fs(spark, root)
    found = []
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, pattern)) or []:
        head = status.getPath().getName()[1:].split("-", 1)[0]
        if status.isDirectory() and head.isdigit():
            found.append((int(head), status.getPath().toString()))
    return sorted(found, reverse=True)


def _finished(spark: SparkSession, folder: str) -> bool:
    _, path, fs = _fs(spark, os.path.join(folder, "_SUCCESS"))
    return fs.exists(path)


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions under ``root``: version number -> folder."""
    return {v: folder for v, folder in _folders(spark, root) if _finished(spark, folder)}


def latest(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """(version, folder) of the newest committed version, or of the newest below ``before``.

    Looks into no older version than the one it returns.
    """
    for version, folder in _folders(spark, root):
        if (before is None or version < before) and _finished(spark, folder):
            return version, folder
    return None


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write one version unless it is already committed; return its folder."""
    name = f"v{version:012d}-"
    for _, folder in _folders(df.sparkSession, root, name + "*"):
        if _finished(df.sparkSession, folder):
            return folder
    folder = os.path.join(root, name + uuid.uuid4().hex[:8])
    df.write.parquet(folder)
    return folder


def read_all(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Union of every committed version (optionally only those below ``before``)."""
    versions = committed(spark, root)
    paths = [p for v, p in sorted(versions.items()) if before is None or v < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed version (optionally the newest below ``before``)."""
    found = latest(spark, root, before)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[1])


def keep_settings(spark: SparkSession, state_dir: str, **settings) -> None:
    """Store the settings a state was built with, or refuse to go on with others."""
    root = os.path.join(state_dir, "settings")
    given = json.dumps(settings, sort_keys=True)
    stored = read_latest(spark, root, "settings string").first()
    if stored is None:
        write_version(spark.createDataFrame([(given,)], "settings string"), root, 0)
    elif stored["settings"] != given:
        raise ValueError(f"{state_dir} was built with {stored['settings']}, not with {given}")
