"""Exact distance-based outliers.

``ball_size(p)`` is the number of usable points of p's set within Euclidean
distance ``d`` of p, p itself and equal locations included.  A point is a
(d, m)-outlier when ``ball_size <= m``.

The all-pairs loop is replaced by a grid equi-join that stays exact:

* Equal locations are collapsed first into one row with a weight, so
  repeated coordinates and reloaded rows cost nothing extra.
* Locations are compared tile by tile (see :mod:`rarefield.operators.tiles`).
  Areas that lie wholly within ``d`` are counted without looking at their
  points, so only the points along the circle are compared.

For the outlier listings only locations in cells of the grid approximation with
``n3 <= m`` can be outliers (the 3x3 block is inside the disc), so only they
are measured at all.  Vectors with more than ``m`` neighbours in their own tile
are settled there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefield.functions.columns import CELL_SIDE_DIVISOR
from rarefield.operators import grid
from rarefield.operators.grid import Threshold, check_count, with_threshold
from rarefield.operators.tiles import Tiles, within
from rarefield.session import stable

def location_weights(points: DataFrame) -> DataFrame:
    """(set_id, x, y, w): distinct locations and how many points sit there."""
    return points.groupBy("set_id", "x", "y").agg(F.count(F.lit(1)).alias("w"))


def located_locations(locs: DataFrame, d: Threshold) -> DataFrame:
    """Distinct locations with the grid cell (i, j) and threshold ``_d`` of each."""
    side = F.col("_d") / F.lit(CELL_SIDE_DIVISOR)
    return (
        with_threshold(locs, d)
        .withColumn("i", grid.cell_of("x", side))
        .withColumn("j", grid.cell_of("y", side))
    )


def _counted(tiles: Tiles, enough: int | None = None, **asked) -> DataFrame:
    """(set_id, coords, w, c): points within reach of the askers, in parts for each tile."""

    def answer(tile, coords, reach):
        return {"c": pa.array(within(tile, coords, reach, enough))}

    return tiles.search(answer, "c bigint", **asked)


def location_ball_sizes(
    locs: DataFrame, d: Threshold, probe_cells: DataFrame | None = None
) -> DataFrame:
    """Ball size of distinct locations: (set_id, x, y, w, ball_size).

    ``locs`` is a materialised table (set_id, x, y, w).  When ``probe_cells``
    (set_id, i, j) is given, only locations in those cells are measured.
    """
    coords = F.array("x", "y").alias("coords")
    tiles = Tiles(locs.where("set_id IS NOT NULL").select("set_id", coords, "w"))
    located = located_locations(locs, d)
    if probe_cells is not None:
        cell = ["set_id", "i", "j"]
        located = located.join(probe_cells.select(*cell), cell, "left_semi")
    askers = located.where("set_id IS NOT NULL").select("set_id", coords, "w", F.col("_d").alias("reach"))
    if probe_cells is None:
        counts = _counted(tiles, home=askers, away=askers)
    else:
        counts = _counted(tiles, away=askers, to="all")
    x, y = F.col("coords")[0].alias("x"), F.col("coords")[1].alias("y")
    return (
        counts.select("set_id", x, y, "w", "c")
        .groupBy("set_id", "x", "y")
        .agg(F.first("w").alias("w"), F.sum("c").alias("ball_size"))
    )


def ball_sizes(points: DataFrame, d: Threshold) -> DataFrame:
    """Exact ball size of every usable point: (point_id, set_id, ball_size)."""
    grid.check_distance(d)
    balls = location_ball_sizes(stable(location_weights(points)), d)
    return points.join(balls.drop("w"), ["set_id", "x", "y"]).select(
        "point_id", "set_id", "ball_size"
    )


def _candidate_cells(located: DataFrame, m: int) -> DataFrame:
    """Cells whose 3x3 block holds at most m points: only they can hold outliers."""
    cells = located.groupBy("set_id", "i", "j").agg(F.sum("w").alias("size"))
    return grid.cell_neighborhoods(cells).where(F.col("n3") <= int(m))


def outlier_locations(locs: DataFrame, d: Threshold, m: int) -> DataFrame:
    """Locations whose ball size is at most m: (set_id, x, y, w, ball_size)."""
    check_count("m", m, 0)
    candidates = _candidate_cells(located_locations(locs, d), m)
    balls = location_ball_sizes(locs, d, probe_cells=candidates)
    return balls.where(F.col("ball_size") <= int(m))


def exact_outliers(points: DataFrame, d: Threshold, m: int) -> DataFrame:
    """All exact outliers: (point_id, set_id, x, y, ball_size)."""
    grid.check_distance(d)
    found = outlier_locations(stable(location_weights(points)), d, m).drop("w")
    return points.join(found, ["set_id", "x", "y"]).select(
        "point_id", "set_id", "x", "y", "ball_size"
    )


def exact_outlier_count(points: DataFrame, d: Threshold, m: int) -> DataFrame:
    """(set_id, valid_points, outliers) per set with usable points."""
    grid.check_distance(d)
    locs = stable(location_weights(points))
    totals = locs.groupBy("set_id").agg(F.sum("w").alias("valid_points"))
    found = (
        outlier_locations(locs, d, m)
        .groupBy("set_id")
        .agg(F.sum("w").alias("outliers"))
    )
    return totals.join(found, "set_id", "left").select(
        "set_id",
        "valid_points",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def top_outliers(points: DataFrame, d: Threshold, m: int, k: int) -> DataFrame:
    """Per set the first k outliers by (ball_size, point_id):
    (set_id, rank, point_id, x, y, ball_size)."""
    check_count("k", k, 1)
    found = exact_outliers(points, d, m)
    w = Window.partitionBy("set_id").orderBy("ball_size", "point_id")
    return (
        found.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(k))
        .select(
            "set_id",
            F.col("rank").cast("int").alias("rank"),
            "point_id",
            "x",
            "y",
            "ball_size",
        )
    )


# ---------------------------------------------------------------------------
# Vectors of any dimension


def vector_weights(vectors: DataFrame) -> DataFrame:
    """(set_id, dims, coords, w): distinct vectors and their multiplicity."""
    return vectors.groupBy("set_id", "dims", "coords").agg(
        F.count(F.lit(1)).alias("w")
    )


def _few_at_distances(locs: DataFrame, ds: tuple[float, ...], enough: int) -> DataFrame:
    """(set_id, coords, w, d, ball_size) with ball sizes up to ``enough``, from one search for all distances."""
    ds = tuple(sorted(float(d) for d in ds))
    names = [f"c{k}" for k in range(len(ds))]

    def counted(tiles: Tiles, least: int, **asked) -> DataFrame:
        def answer(tile, coords, reach):
            found = np.zeros((len(ds), len(coords)), dtype=np.int64)
            for k in reversed(range(len(ds))):
                rows = np.flatnonzero(reach >= ds[k])
                if k + 1 < len(ds):
                    # Who has no neighbours here within a distance has none within a shorter one.
                    alone = (reach[rows] >= ds[k + 1]) & (found[k + 1, rows] <= least)
                    found[k, rows[alone]] = found[k + 1, rows[alone]]
                    rows = rows[~alone]
                if len(rows):
                    found[k, rows] = within(tile, coords[rows], np.full(len(rows), ds[k]), enough)
            return {name: pa.array(c) for name, c in zip(names, found)}

        return tiles.search(answer, ", ".join(f"{name} bigint" for name in names), **asked)

    locs = locs.where("set_id IS NOT NULL").select("set_id", "coords", "w", F.lit(ds[-1]).alias("reach"))
    tiles = Tiles(locs)
    few = stable(counted(tiles, 1, home=locs).where(F.col(names[0]) <= int(enough)))
    # The widest distance at which a vector can still have few neighbours.
    reach = F.coalesce(*[F.when(F.col(c) <= int(enough), F.lit(d)) for c, d in reversed(list(zip(names, ds)))])
    visits = counted(tiles, 0, away=few.select("set_id", "coords", "w", reach.alias("reach")))
    sizes = F.array(*[F.struct(F.lit(d).alias("d"), F.sum(c).alias("ball_size")) for c, d in zip(names, ds)])
    return (
        few.unionByName(visits)
        .groupBy("set_id", "coords")
        .agg(F.first("w").alias("w"), sizes.alias("sizes"))
        .select("set_id", "coords", "w", F.inline("sizes"))
        .where(F.col("ball_size") <= int(enough))
    )


def vector_location_ball_sizes(
    locs: DataFrame, d: Threshold | tuple[float, ...], enough: int | None = None
) -> DataFrame:
    """(set_id, coords, w, ball_size) for distinct vectors, given as a materialised table.

    With ``enough``, vectors with more neighbours than that are left out.  Then ``d`` may be
    several distances, and the result has a column ``d``.
    """
    if isinstance(d, tuple):
        return _few_at_distances(locs, d, enough)
    locs = with_threshold(locs.where("set_id IS NOT NULL"), d).select(
        "set_id", "coords", "w", F.col("_d").alias("reach")
    )
    tiles = Tiles(locs)
    if enough is None:
        counts = _counted(tiles, home=locs, away=locs)
    else:
        few = stable(_counted(tiles, enough, home=locs).where(F.col("c") <= int(enough)))
        askers = with_threshold(few, d).select("set_id", "coords", "w", F.col("_d").alias("reach"))
        counts = few.unionByName(_counted(tiles, enough, away=askers))
    balls = counts.groupBy("set_id", "coords").agg(F.first("w").alias("w"), F.sum("c").alias("ball_size"))
    return balls if enough is None else balls.where(F.col("ball_size") <= int(enough))


def _vector_balls(vectors: DataFrame, d: Threshold, enough: int | None = None) -> DataFrame:
    grid.check_distance(d)
    balls = vector_location_ball_sizes(stable(vector_weights(vectors)), d, enough)
    # Sorting by a hash first spares the join most comparisons of whole vectors.
    key = F.xxhash64("set_id", "coords").alias("key")
    return (
        vectors.select(key, "vec_id", "set_id", "coords")
        .join(balls.select(key, "set_id", "coords", "ball_size"), ["key", "set_id", "coords"])
        .select("vec_id", "set_id", "ball_size")
    )


def vector_ball_sizes(vectors: DataFrame, d: Threshold) -> DataFrame:
    """(vec_id, set_id, ball_size) for every usable vector."""
    return _vector_balls(vectors, d)


def vector_exact_outliers(vectors: DataFrame, d: Threshold, m: int) -> DataFrame:
    """(vec_id, set_id, ball_size) for usable vectors with ball_size <= m."""
    check_count("m", m, 0)
    return _vector_balls(vectors, d, int(m))


def vector_exact_outlier_count(vectors: DataFrame, d: Threshold, m: int) -> DataFrame:
    """(set_id, valid_vectors, outliers)."""
    check_count("m", m, 0)
    grid.check_distance(d)
    locs = stable(vector_weights(vectors))
    totals = with_threshold(locs, d).groupBy("set_id").agg(F.sum("w").alias("valid_vectors"))
    found = vector_location_ball_sizes(locs, d, int(m)).groupBy("set_id").agg(F.sum("w").alias("outliers"))
    return totals.join(found, "set_id", "left").select(
        "set_id", "valid_vectors", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")
    )


def vector_top_outliers(vectors: DataFrame, d: Threshold, m: int, k: int) -> DataFrame:
    """(set_id, rank, vec_id, ball_size): first k vector outliers per set."""
    check_count("k", k, 1)
    found = vector_exact_outliers(vectors, d, m)
    w = Window.partitionBy("set_id").orderBy("ball_size", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(k))
        .select("set_id", F.col("rank").cast("int").alias("rank"), "vec_id", "ball_size")
    )
