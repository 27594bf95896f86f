"""Exact nearest-neighbour distances by a search that grows with each point's surroundings.

The critical distance of a point is the distance to its (m+1)-th nearest point,
itself counted as the first.  Up to that threshold the point is an outlier.

Each set is cut into tiles of about equally many locations.  A location searches in
two steps:

1. In its own tile, whose (m+1)-th nearest point bounds the radius.
2. If that radius crosses the tile's border, in all tiles within it.  Only the
   ``m + 1`` nearest points of each tile leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefield.operators.exact import location_weights
from rarefield.operators.grid import check_count
from rarefield.operators.tiles import Tile, Tiles, nearest
from rarefield.session import stable


def critical_distances(points: DataFrame, m: int) -> DataFrame:
    """(point_id, set_id, critical_distance) of every usable point.

    ``points`` is (point_id, set_id, x, y).  The distance is 0 where more than
    ``m`` points share the location, and null in a set of at most ``m`` points.
    """
    check_count("m", m, 0)
    m = int(m)

    def radius(tile: Tile, coords: np.ndarray, reach: np.ndarray) -> dict[str, pa.Array]:
        found = np.full(len(coords), np.inf)
        for rows, distance, w in nearest(tile, coords, reach, m):
            passed = np.cumsum(w, axis=1) > m
            full = passed[:, -1]
            found[rows[full]] = distance[full, passed[full].argmax(axis=1)]
        return {"reach": pa.array(found)}

    def candidates(tile: Tile, coords: np.ndarray, reach: np.ndarray) -> dict[str, pa.Array]:
        lists = [((), ())] * len(coords)
        for rows, distance, w in nearest(tile, coords, reach, m):
            for row, near, weights in zip(rows, distance, w):
                within = near <= reach[row]
                lists[row] = near[within], weights[within]
        distances, weights = zip(*lists)
        return {"distance": pa.array(distances, pa.list_(pa.float64())), "c": pa.array(weights, pa.list_(pa.int64()))}

    locs = stable(
        location_weights(points.where("set_id IS NOT NULL")).select("set_id", F.array("x", "y").alias("coords"), "w")
    )
    tiles = Tiles(locs)
    first = stable(tiles.search(radius, "reach double", home=locs.withColumn("reach", F.lit(float("inf")))))
    around = tiles.search(candidates, "distance array<double>, c array<bigint>", away=first, to="border")

    key = ["set_id", "x", "y"]
    at = F.col("coords")[0].alias("x"), F.col("coords")[1].alias("y")
    near = Window.partitionBy(*key).orderBy("distance").rowsBetween(Window.unboundedPreceding, 0)
    merged = (
        around.select("set_id", *at, F.inline(F.arrays_zip("distance", "c")))
        .withColumn("upto", F.sum("c").over(near))
        .where(F.col("upto") > m)
        .select(*key, "distance")
    )
    # The search around can only shorten a distance found in the own tile.
    critical = (
        first.select("set_id", *at, F.col("reach").alias("distance"))
        .unionByName(merged)
        .groupBy(*key)
        .agg(F.min("distance").alias("distance"))
        .select(*key, F.when(F.col("distance") < float("inf"), F.col("distance")).alias("critical_distance"))
    )
    return points.join(critical, key, "left").select("point_id", "set_id", "critical_distance")
