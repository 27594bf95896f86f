"""Grid cell sizes kept current as points arrive.

Two forms:

* ``run_cell_stream`` is a Structured Streaming query.  Cell sizes are a
  streaming aggregation whose state lives in Spark's checkpointed state
  store, so a restart resumes without counting a point twice.  After every
  micro-batch the sink recomputes the neighbourhoods from the cell table and
  writes the set's sure and uncertain counts as a new committed version.
* ``merge_daily_loads`` keeps stored cell counts of every load (a calendar day
  of ``loaded_at``, UTC).  A load is counted again only when its points have
  changed since, so late days and late points of a known day are taken in, and
  reruns and restarts write nothing twice.  The cell table is the sum over loads.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.functions.columns import CELL_SIDE_DIVISOR
from rarefield.operators import grid
from rarefield.sources.tables import point_validity, usable_points
from rarefield.streaming import ledger

POINTS_SCHEMA = (
    "point_id bigint, set_id bigint, x double, y double, source_file string, "
    "row_in_file bigint, loaded_at timestamp"
)
COUNTS_SCHEMA = "set_id bigint, sure_outliers bigint, uncertain_points bigint"
LOAD_SCHEMA = (
    "set_id bigint, i bigint, j bigint, size bigint, last_loaded_at timestamp, "
    "load_day int, load_rows bigint, load_sum decimal(38,0), d double"
)
CELL_COLUMNS = ("set_id", "i", "j", "size", "last_loaded_at")
# A load's versions are numbered load_day * REVISIONS + revision.
REVISIONS = 1_000_000


def read_point_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(POINTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _cells_of(points: DataFrame, d: float) -> DataFrame:
    side = F.lit(float(d) / CELL_SIDE_DIVISOR)
    return usable_points(points).select(
        "set_id",
        grid.cell_of("x", side).alias("i"),
        grid.cell_of("y", side).alias("j"),
    )


def run_cell_stream(
    spark: SparkSession, source: DataFrame, state_dir: str, d: float = 1.0, m: int = 10, once: bool = True
):
    """Maintain per-set sure and uncertain counts over a stream of points.

    Returns a function reading the latest counts, and the query.
    """
    grid.check_distance(d)
    grid.check_count("m", m, 0)
    ledger.keep_settings(spark, state_dir, d=float(d), m=int(m))
    counts_dir = os.path.join(state_dir, "counts")
    cells = _cells_of(source, d).groupBy("set_id", "i", "j").agg(F.count(F.lit(1)).alias("size"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = grid.outlier_counts_from_cells(grid.cell_neighborhoods(batch), m).select(
            "set_id", "sure_outliers", "uncertain_points"
        )
        ledger.write_version(counts, counts_dir, batch_id)

    writer = (
        cells.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()

    def latest() -> DataFrame:
        return ledger.read_latest(spark, counts_dir, COUNTS_SCHEMA)

    return latest, query


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    session_tz = F.current_timezone()
    return F.to_date(F.to_utc_timestamp(ts, session_tz))


def _newest_loads(spark: SparkSession, store_dir: str) -> dict[int, tuple[int, str]]:
    """Load day -> (version, folder) of its newest committed counts."""
    newest: dict[int, tuple[int, str]] = {}
    for version, folder in sorted(ledger.committed(spark, store_dir).items()):
        newest[version // REVISIONS] = (version, folder)
    return newest


def _in_day(day: int) -> F.Column:
    """Whether ``loaded_at`` lies in a UTC day, as a range that the file reader can use."""
    if not day:
        return F.col("loaded_at").isNull()
    start = datetime.strptime(str(day), "%Y%m%d").replace(tzinfo=timezone.utc)
    end = start + timedelta(days=1)
    return (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))


def merge_daily_loads(spark: SparkSession, points: DataFrame, store_dir: str, d: float = 1.0) -> DataFrame:
    """Bring the stored cell counts up to date with ``points``, one load day after the other.

    A day is counted when it is new or when its number of usable points or
    their checksum differs from what was stored; its new counts replace the old
    ones.  Points without ``loaded_at`` form a load of their own.  A store built
    with another ``d`` is refused.  Returns (set_id, i, j, size, last_loaded_at).
    """
    grid.check_distance(d)
    side = F.lit(float(d) / CELL_SIDE_DIVISOR)
    usable = points.where(point_validity(F.col("x"), F.col("y")))
    day = F.date_format(utc_day(F.col("loaded_at")), "yyyyMMdd").cast("int")
    checksum = F.xxhash64("point_id", "set_id", "x", "y", "loaded_at").cast("decimal(20,0)")
    loads = {
        r["day"]: (r["n"], r["total"])
        for r in usable.groupBy(F.coalesce(day, F.lit(0)).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(checksum).cast("decimal(38,0)").alias("total"))
        .collect()  # one row per day
    }
    stored = _newest_loads(spark, store_dir)
    known = {}
    if stored:
        merged = spark.read.schema(LOAD_SCHEMA).parquet(*[folder for _, folder in stored.values()])
        for r in merged.select("load_day", "load_rows", "load_sum", "d").distinct().collect():
            if r["d"] != float(d):
                raise ValueError(f"{store_dir} holds cells for d={r['d']}, not d={float(d)}")
            known[r["load_day"]] = (r["load_rows"], r["load_sum"])
    for load, (rows, total) in sorted(loads.items()):
        if known.get(load) == (rows, total):
            continue
        counts = (
            usable.where(_in_day(load))
            .groupBy(
                "set_id",
                grid.cell_of("x", side).alias("i"),
                grid.cell_of("y", side).alias("j"),
            )
            .agg(F.count(F.lit(1)).alias("size"), F.max("loaded_at").alias("last_loaded_at"))
            .withColumns(
                {
                    "load_day": F.lit(load),
                    "load_rows": F.lit(rows).cast("bigint"),
                    "load_sum": F.lit(total).cast("decimal(38,0)"),
                    "d": F.lit(float(d)),
                }
            )
        )
        version = stored[load][0] + 1 if load in stored else load * REVISIONS
        ledger.write_version(counts, store_dir, version)
    folders = [folder for load, (_, folder) in _newest_loads(spark, store_dir).items() if load in loads]
    if not folders:
        return spark.createDataFrame([], LOAD_SCHEMA).select(*CELL_COLUMNS)
    return (
        spark.read.schema(LOAD_SCHEMA)
        .parquet(*folders)
        .groupBy("set_id", "i", "j")
        .agg(F.sum("size").alias("size"), F.max("last_loaded_at").alias("last_loaded_at"))
    )
