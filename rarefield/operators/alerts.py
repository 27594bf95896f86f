"""Outlier alerts that follow the loads of a growing point table.

A point raises an alert when at most ``m`` points of its own load and all earlier
ones lie within ``d`` of it, itself included.  Later loads may bring neighbours and
explain an alert away.

Only points with few known points in their own grid cell can raise one, at most
``m`` of each cell, because the whole cell lies within ``d``.  So the comparison
with the 7x7 cells around them stays linear in the points, however dense a cell is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefield.functions.columns import CELL_SIDE_DIVISOR
from rarefield.operators.grid import cell_of, check_count, check_distance

#: Columns of the alerts that a store keeps.
ALERTS_SCHEMA = (
    "point_id bigint, set_id bigint, x double, y double, load_date date,"
    " ball_at_load bigint, ball_now bigint"
)
_CELL = ["set_id", "i", "j"]


def _in_cells(points: DataFrame, d: float) -> DataFrame:
    side = F.lit(float(d) / CELL_SIDE_DIVISOR)
    return points.withColumn("i", cell_of("x", side)).withColumn("j", cell_of("y", side))


def _neighbours(askers: DataFrame, targets: DataFrame, d: float) -> DataFrame:
    """(point_id, at_load, now): targets within ``d`` of each asker, by its load and in all."""
    offset = F.explode(F.sequence(F.lit(-3), F.lit(3)))
    around = (
        _in_cells(askers, d)
        .withColumn("di", offset)
        .withColumn("dj", offset)
        .withColumn("i", F.col("i") + F.col("di"))
        .withColumn("j", F.col("j") + F.col("dj"))
        .select(*_CELL, "point_id", "x", "y", "load_date")
    )
    found = _in_cells(targets, d).groupBy(*_CELL, "x", "y", "load_date").agg(F.count("*").alias("w"))
    found = found.select(
        *_CELL, F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("load_date").alias("day"), "w"
    )
    dx, dy = F.col("x") - F.col("qx"), F.col("y") - F.col("qy")
    return (
        around.hint("merge")
        .join(found.hint("merge"), _CELL)
        .where(F.sqrt(dx * dx + dy * dy) <= float(d))
        .groupBy("point_id")
        .agg(
            F.coalesce(F.sum(F.when(F.col("day") <= F.col("load_date"), F.col("w"))), F.lit(0)).alias(
                "at_load"
            ),
            F.sum("w").alias("now"),
        )
    )


def update_alerts(
    alerts: DataFrame, new: DataFrame, known: DataFrame, d: float, m: int
) -> DataFrame:
    """Alerts after the loads ``new`` have joined; ``known`` holds them and all earlier ones.

    ``new`` and ``known`` are (point_id, set_id, x, y, load_date).  Loads may come in
    any order: one that is older than a stored alert counts for it as well.
    """
    check_distance(d)
    check_count("m", m, 0)
    grown = alerts.join(_neighbours(alerts, new, d), "point_id", "left").select(
        *alerts.columns[:5],
        (F.col("ball_at_load") + F.coalesce("at_load", F.lit(0))).alias("ball_at_load"),
        (F.col("ball_now") + F.coalesce("now", F.lit(0))).alias("ball_now"),
    )
    # Known points of a cell up to each load.
    cells = _in_cells(known, d).groupBy(*_CELL, "load_date").agg(F.count("*").alias("loaded"))
    upto = Window.partitionBy(*_CELL).orderBy("load_date")
    sparse = cells.withColumn("upto", F.sum("loaded").over(upto)).where(F.col("upto") <= int(m))
    candidates = _in_cells(new, d).join(sparse, [*_CELL, "load_date"], "left_semi")
    candidates = candidates.select("point_id", "set_id", "x", "y", "load_date")
    raised = candidates.join(_neighbours(candidates, known, d), "point_id").select(
        *candidates.columns, F.col("at_load").alias("ball_at_load"), F.col("now").alias("ball_now")
    )
    return grown.unionByName(raised).where(F.col("ball_at_load") <= int(m))
