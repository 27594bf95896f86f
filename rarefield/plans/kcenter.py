"""k-center jobs over the stored ``points`` and ``vectors`` tables.

Farthest-first traversal over every usable point of a set, the composable
two-round form over shards, nearest-center assignment, covering radii, and
outlier counts with the threshold set to a set's covering radius.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarefield.operators import exact, grid
from rarefield.operators import kcenter as kc
from rarefield.session import work_dir
from rarefield.sources.tables import load_usable_points, load_usable_vectors


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable points keyed by point_id with their coordinates as an array."""
    return load_usable_points(spark, tables_dir).select(
        "set_id", "x", "y", F.col("point_id").alias("key"), F.array("x", "y").alias("coords")
    )


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_usable_vectors(spark, tables_dir).select(
        "set_id", "dims", F.col("vec_id").alias("key"), "coords"
    )


def _traversal_centers(spark: SparkSession, pts: DataFrame, k: int):
    trav = kc.farthest_first(pts.select("set_id", "key", "coords"), ["set_id"], k)
    return trav, kc.centers_frame(spark, trav, pts.select("set_id", "key", "coords"))


def _last_radius(spark: SparkSession, trav: kc.Traversal) -> DataFrame:
    """(set_id, centers, radius, farthest_key) from a finished traversal."""
    rows = [
        (group[0], len(trav.centers[group]), radii[-1], trav.farthest.get(group))
        for group, radii in trav.radii.items()
    ]
    schema = "set_id bigint, centers int, radius double, farthest_key bigint"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Planar points


def farthest_first_centers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """k centers per set by farthest-first traversal over all usable points."""
    _, centers = _traversal_centers(spark, _points(spark, tables_dir), k)
    return centers.select(
        "set_id",
        "center_rank",
        F.col("key").alias("point_id"),
        F.col("coords")[0].alias("x"),
        F.col("coords")[1].alias("y"),
        "added_distance",
    )


def traversal_radius_profile(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Covering radius of each set after each step of the traversal."""
    trav, _ = _traversal_centers(spark, _points(spark, tables_dir), k)
    return kc.radius_profile(spark, trav, T.LongType())


def kcenter_coreset(spark: SparkSession, tables_dir: str, k: int = 10, shards: int = 16) -> DataFrame:
    """Round one: the traversal inside each of L shards of every set."""
    coreset, _ = kc.two_round(_points(spark, tables_dir), k, shards)
    return coreset.select(
        "set_id",
        "shard",
        "center_rank",
        F.col("key").alias("point_id"),
        F.col("coords")[0].alias("x"),
        F.col("coords")[1].alias("y"),
    )


def kcenter_centers(spark: SparkSession, tables_dir: str, k: int = 10, shards: int = 16) -> DataFrame:
    """Final k centers per set from the two-round composable traversal."""
    _, centers = kc.two_round(_points(spark, tables_dir), k, shards)
    return centers.select(
        "set_id",
        "center_rank",
        F.col("key").alias("point_id"),
        F.col("coords")[0].alias("x"),
        F.col("coords")[1].alias("y"),
    )


def nearest_center(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Distance from each usable point to its nearest farthest-first center."""
    trav, _ = _traversal_centers(spark, _points(spark, tables_dir), k)
    return trav.assigned.select(
        F.col("key").alias("point_id"), "set_id", "center_rank", "distance"
    )


def covering_radius(spark: SparkSession, tables_dir: str, k: int = 10, shards: int = 16) -> DataFrame:
    """Round three: largest distance from any usable point to its nearest
    two-round center."""
    pts = _points(spark, tables_dir)
    _, centers = kc.two_round(pts, k, shards)
    return kc.covering_radius(pts, centers).select("set_id", "centers", "radius")


def kcenter_outlier_counts(
    spark: SparkSession, tables_dir: str, k: int = 10, shards: int = 16, m: int = 10
) -> DataFrame:
    """Grid outlier counts per set with d equal to its two-round covering radius."""
    grid.check_count("m", m, 0)
    pts = _points(spark, tables_dir)
    _, centers = kc.two_round(pts, k, shards)
    # One row per set: computed once and kept as a local table.
    radii = spark.createDataFrame(
        kc.covering_radius(pts, centers).select("set_id", "radius").collect(),
        "set_id bigint, radius double",
    )
    points = load_usable_points(spark, tables_dir)
    counts = grid.approx_outlier_counts(points, radii.withColumnRenamed("radius", "d"), m)
    return radii.join(counts, "set_id", "left").select(
        "set_id", "radius", "sure_outliers", "uncertain_points"
    )


def kcenter_exact_outlier_count(
    spark: SparkSession, tables_dir: str, k: int = 10, m: int = 10
) -> DataFrame:
    """Exact outliers per set with d equal to its farthest-first covering radius."""
    grid.check_count("m", m, 0)
    trav, _ = _traversal_centers(spark, _points(spark, tables_dir), k)
    radii = _last_radius(spark, trav).select("set_id", "radius")
    points = load_usable_points(spark, tables_dir)
    counts = exact.exact_outlier_count(points, radii.withColumnRenamed("radius", "d"), m)
    return radii.join(counts.select("set_id", "outliers"), "set_id", "left").select(
        "set_id",
        "radius",
        F.when(F.col("radius") > 0, F.col("outliers")).alias("outliers"),
    )


def center_cluster_sizes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Members and reach of each farthest-first center's cluster."""
    trav, _ = _traversal_centers(spark, _points(spark, tables_dir), k)
    return (
        trav.assigned.groupBy("set_id", "center_rank")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.max("distance").alias("max_distance"),
            F.avg("distance").alias("mean_distance"),
        )
    )


def kcenter_without_outliers(
    spark: SparkSession,
    tables_dir: str,
    d: float = 10.0,
    m: int = 10,
    k: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """k centers per set after its exact outliers are dropped.

    A few strays would otherwise become centers and inflate the radius.  Writes
    ``outliers`` (set_id, point_id, x, y, ball_size) to ``output_dir``.  Returns
    one row per center with its members (itself included) and the largest distance
    of one.  A set of outliers alone has no centers.
    """
    grid.check_count("k", k, 1)
    out = output_dir or work_dir(spark, "kcenter-without-outliers")
    points = load_usable_points(spark, tables_dir)
    exact.exact_outliers(points, d, m).write.parquet(os.path.join(out, "outliers"))
    dropped = spark.read.parquet(os.path.join(out, "outliers"))
    kept = points.join(dropped.select("point_id"), "point_id", "left_anti").select(
        "set_id", F.col("point_id").alias("key"), F.array("x", "y").alias("coords")
    )
    trav, centers = _traversal_centers(spark, kept, k)
    clusters = trav.assigned.groupBy("set_id", "center_rank").agg(
        F.count(F.lit(1)).alias("members"), F.max("distance").alias("max_distance")
    )
    return centers.join(clusters, ["set_id", "center_rank"]).select(
        "set_id",
        "center_rank",
        F.col("key").alias("point_id"),
        F.col("coords")[0].alias("x"),
        F.col("coords")[1].alias("y"),
        "members",
        "max_distance",
    )


# ---------------------------------------------------------------------------
# Vectors


def vector_farthest_first(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    _, centers = _traversal_centers(spark, _vectors(spark, tables_dir), k)
    return centers.select(
        "set_id", "center_rank", F.col("key").alias("vec_id"), "added_distance"
    )


def vector_kcenter_centers(
    spark: SparkSession, tables_dir: str, k: int = 10, shards: int = 16
) -> DataFrame:
    _, centers = kc.two_round(_vectors(spark, tables_dir), k, shards)
    return centers.select("set_id", "center_rank", F.col("key").alias("vec_id"))


def vector_covering_radius(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Covering radius of each spatial set's farthest-first centers and the
    lowest vec_id attaining it."""
    trav, _ = _traversal_centers(spark, _vectors(spark, tables_dir), k)
    return _last_radius(spark, trav).select(
        "set_id", "centers", "radius", F.col("farthest_key").alias("farthest_vec_id")
    )


def vector_nearest_center(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    trav, _ = _traversal_centers(spark, _vectors(spark, tables_dir), k)
    return trav.assigned.select(
        F.col("key").alias("vec_id"), "set_id", "center_rank", "distance"
    )
