"""Raw point files: parsing, quarantine and a stored point table.

Landed CSV point files arrive as rows of (file_name, line_no, set_id, line).
A line is a point of its set when, stripped of outer ASCII white space, it
splits on commas into exactly ``dims`` fields that are each, stripped, a
finite decimal number.  White-space-only lines are skipped.  Every other
line is quarantined with a reason: ``unknown_set`` when its set is not
registered, ``field_count`` when the number of fields is wrong, ``bad_number``
otherwise.

Parsing is a projection with higher-order array functions, so it runs inside
the scan without Python.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.functions.columns import parse_decimal, strip_line
from rarefield.session import stable

UNKNOWN_SET = "unknown_set"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"


def parse_lines(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """Parse every line against its set's dimension.

    Returns (file_name, line_no, set_id, dims, line, coords, reason) for every
    non-blank line; ``coords`` is null and ``reason`` set for a reject.
    """
    dims = sets.select("set_id", "dims")
    stripped = strip_line(F.col("line"))
    fields = F.split(stripped, ",", -1)
    values = F.transform(fields, lambda f: parse_decimal(f))
    reason = (
        F.when(F.col("dims").isNull(), F.lit(UNKNOWN_SET))
        .when(F.size(fields) != F.col("dims"), F.lit(FIELD_COUNT))
        .when(F.exists(values, lambda v: v.isNull()), F.lit(BAD_NUMBER))
    )
    return (
        lines.join(dims, "set_id", "left")
        .where(stripped != "")
        .select(
            "file_name",
            "line_no",
            "set_id",
            "dims",
            "line",
            values.alias("_values"),
            reason.alias("reason"),
        )
        .select(
            "file_name",
            "line_no",
            "set_id",
            "dims",
            "line",
            F.when(F.col("reason").isNull(), F.col("_values")).alias("coords"),
            "reason",
        )
    )


def read_point_csv(spark: SparkSession, path: str, set_id: int = 0, dims: int = 2) -> DataFrame:
    """Headerless CSV point files as parsed lines of one set.

    Lines are read with the text source, so files are split across tasks as
    usual.  ``line_no`` is a position that is unique within the read and
    rises through each file (it is not a dense line number).  The result has
    the shape of :func:`parse_lines`; take :func:`typed_points` or
    :func:`typed_vectors` of it, and :func:`rejects` for the quarantine.
    """
    if int(dims) != dims or dims < 1:
        raise ValueError(f"dims must be an integer >= 1, got {dims!r}")
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.lit(int(set_id)).cast("bigint").alias("set_id"),
        F.col("value").alias("line"),
    )
    sets = spark.createDataFrame([(int(set_id), int(dims))], "set_id bigint, dims int")
    return parse_lines(lines, sets)


def typed_points(parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, set_id, x, y) of the valid planar lines."""
    return parsed.where(F.col("reason").isNull() & (F.col("dims") == 2)).select(
        "file_name",
        "line_no",
        "set_id",
        F.col("coords")[0].alias("x"),
        F.col("coords")[1].alias("y"),
    )


def typed_vectors(parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, set_id, coords) of the valid lines of spatial sets."""
    return parsed.where(F.col("reason").isNull() & (F.col("dims") > 2)).select(
        "file_name", "line_no", "set_id", "coords"
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, set_id, line, reason) of the quarantined lines."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "set_id", "line", "reason"
    )


REJECTS_SCHEMA = "file_name string, line_no bigint, set_id bigint, line string, reason string"


def quarantine(spark: SparkSession, folder: str, rejected: DataFrame) -> int:
    """Append rejected lines not yet quarantined; returns how many were added."""
    batches = _committed_batches(spark, folder)
    if batches:
        known = spark.read.schema(REJECTS_SCHEMA).parquet(*batches).select("file_name", "line_no")
        rejected = rejected.join(known, ["file_name", "line_no"], "left_anti")
    rejected = stable(rejected.dropDuplicates(["file_name", "line_no"]))
    added = rejected.count()
    if added:
        rejected.write.parquet(os.path.join(folder, f"batch-{uuid.uuid4().hex}"))
    return added


# ---------------------------------------------------------------------------
# Stored point table


def _committed_batches(spark: SparkSession, store: str) -> list[str]:
    """Batch folders of a store whose write finished (they hold _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        path = status.getPath()
        if status.isDirectory() and path.getName().startswith("batch-"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                done.append(path.toString())
    return sorted(done)


STORE_SCHEMA = (
    "file_name string, line_no bigint, set_id bigint, x double, y double, point_id bigint, "
    "version bigint"
)


def _stored_rows(spark: SparkSession, store: str) -> DataFrame:
    batches = _committed_batches(spark, store)
    if not batches:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*batches)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored points: (file_name, line_no, set_id, x, y, point_id), each line as last merged."""
    row = F.max_by(F.struct("set_id", "x", "y", "point_id"), "version").alias("row")
    lines = _stored_rows(spark, store).groupBy("file_name", "line_no").agg(row)
    return lines.select("file_name", "line_no", "row.*")


def merge_points(spark: SparkSession, store: str, points: DataFrame) -> int:
    """Upsert typed points (file_name, line_no, set_id, x, y) into the store.

    New lines get fresh ids above the largest stored one.  A stored line keeps
    its id and takes changed values.  New and changed rows are checkpointed
    first so that their numbering is fixed even if a task is retried.  Each
    merge writes one new batch folder; a folder only counts once its write has
    committed, so a merge that stopped half way is simply redone.  Returns the
    number of rows added or changed.
    """
    values = ["set_id", "x", "y"]
    old = read_store(spark, store).select(
        "file_name", "line_no", F.struct(*values).alias("_old"), "point_id"
    )
    rows = points.dropDuplicates(["file_name", "line_no"]).join(old, ["file_name", "line_no"], "left")
    rows = rows.where(F.col("point_id").isNull() | (F.col("_old") != F.struct(*values)))
    rows = rows.withColumn("_part", F.spark_partition_id())
    rows = stable(rows.withColumn("_at", F.monotonically_increasing_id()))
    top = _stored_rows(spark, store).agg(F.max("point_id"), F.max("version")).first()
    running = 0 if top[0] is None else int(top[0]) + 1
    version = 0 if top[1] is None else int(top[1]) + 1
    starts, added = [], 0
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("first"))
    for r in sizes.orderBy("_part").collect():
        starts.append((r["_part"], running + added - r["first"]))
        added += r["n"]
    if added == 0:
        return 0
    # One row per partition of the merge.
    offsets = F.broadcast(spark.createDataFrame(starts, "_part int, _offset bigint"))
    # Rows left after the filter are numbered without gaps inside a partition.
    new_id = F.col("_offset") + F.col("_at")
    rows.join(offsets, "_part").select(
        "file_name",
        "line_no",
        *values,
        F.coalesce("point_id", new_id).alias("point_id"),
        F.lit(version).cast("bigint").alias("version"),
    ).write.parquet(os.path.join(store, f"batch-{uuid.uuid4().hex}"))
    return added
