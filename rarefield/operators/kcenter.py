"""k-center clustering by farthest-first traversal, and its composable
two-round form.

A traversal of a group of points starts at the point with the lowest order
key, then repeatedly adds the point farthest from its nearest chosen center
(ties to the lowest order key) until it has k centers or every point sits on
a center.  It is a 2-approximation of the best k-center radius.  Running it
inside L shards and again over the union of their centers (the coreset) is a
4-approximation that needs only two rounds over the data.

``farthest_first`` works on groups of any size.  All groups advance together, one
distributed pass per center.  Each point carries the distance to its nearest center
so far, so a pass measures only the centers chosen since that was last stored, at
most eight.  A partial aggregate keeps the farthest point per group before the
shuffle, and only one row per group reaches the driver per step.

``traverse_groups`` works on many groups that each fit in a task, such as shards: a
group is traversed inside one task, so the number of jobs does not depend on k.

Points are rows of (group columns..., key, coords) where ``key`` is any
orderable column that is unique within the input (a point id, or a struct of
file name and line number) and ``coords`` an array of doubles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarefield.functions.columns import squared_distance
from rarefield.operators.grid import check_count
from rarefield.session import broadcast_if_small, stable

# A centers table is broadcast only when it has at most this many rows;
# beyond that it is joined by a shuffle.
_BROADCAST_CENTER_ROWS = 200_000


# Centers that a pass measures before the distances are stored again.
_RECENT = 8


@dataclass
class Traversal:
    """Result of a traversal: centers and the radius profile per group."""

    group_cols: list[str]
    centers: dict = field(default_factory=dict)  # group -> [(key, coords, added)]
    radii: dict = field(default_factory=dict)  # group -> [radius after c centers]
    farthest: dict = field(default_factory=dict)  # group -> key attaining the last radius
    #: (group..., key, coords, center_rank, distance) of every point, ties to the lowest rank.
    assigned: DataFrame | None = None


def _nearest_expr(centers_col: str) -> F.Column:
    """struct(dist2, rank) of the nearest center, ties to the lowest rank."""
    return F.array_min(
        F.transform(
            F.col(centers_col),
            lambda c: F.struct(
                squared_distance(F.col("coords"), c["coords"]).alias("d2"),
                c["rank"].alias("rank"),
            ),
        )
    )


def _recent_frame(
    spark: SparkSession, trav: Traversal, types: dict, groups: set, stored: int, dims: int
) -> DataFrame:
    """One row per given group with its centers after the first ``stored`` ones.

    Column ``c{r}_{d}`` holds coordinate d of center ``stored + r``, or null when
    the group has fewer; plain double columns keep the distance computation
    inside generated code.
    """
    slots = [f"c{r}_{d}" for r in range(_RECENT) for d in range(dims)]
    schema = T.StructType(
        [T.StructField(c, types[c]) for c in trav.group_cols]
        + [T.StructField(c, T.DoubleType()) for c in slots]
    )
    rows = []
    for group in groups:
        recent = [coords for _, coords, _ in trav.centers[group][stored : stored + _RECENT]]
        recent += [[]] * (_RECENT - len(recent))
        values = [float(c[d]) if d < len(c) else None for c in recent for d in range(dims)]
        rows.append((*group, *values))
    return spark.createDataFrame(rows, schema)


def _with_distances(
    points: DataFrame, recent: DataFrame, group_cols: list[str], dims: int
) -> DataFrame:
    """Add ``d0`` .. ``d7``, the squared distances to the recent centers, or null.

    Squared differences are added in coordinate order.  Every pass has the same
    expression, so its generated code is compiled once.
    """
    squares = []
    for r in range(_RECENT):
        terms = " + ".join(
            f"coalesce((try_element_at(coords, {d + 1}) - c{r}_{d}) * "
            f"(try_element_at(coords, {d + 1}) - c{r}_{d}), 0.0D)"
            for d in range(dims)
        )
        squares.append(f"CASE WHEN c{r}_0 IS NOT NULL THEN 0.0D + {terms} END AS d{r}")
    own = [*group_cols, "key", "coords", "near", "rank"]
    return points.join(recent, group_cols, "left").selectExpr(*own, *squares)


_NEAREST = "least(near, " + ", ".join(f"d{r}" for r in range(_RECENT)) + ")"


def _stored_nearest(measured: DataFrame, group_cols: list[str], stored: int) -> DataFrame:
    """Fold the recent distances into ``near`` and ``rank``, ties to the lowest rank."""
    found = [F.struct("near", "rank")] + [
        F.struct(F.col(f"d{r}").alias("near"), F.lit(stored + r + 1).alias("rank"))
        for r in range(_RECENT)
    ]
    nearest = F.array_min(F.filter(F.array(*found), lambda center: center["near"].isNotNull()))
    return measured.select(*group_cols, "key", "coords", nearest.alias("nearest")).select(
        *group_cols, "key", "coords", "nearest.near", "nearest.rank"
    )


def farthest_first(points: DataFrame, group_cols: list[str], k: int) -> Traversal:
    """Traverse every group; returns the chosen centers and radius profile.

    ``radii[g][c-1]`` is the covering radius of group g with its first c
    centers, for c = 1 .. number of centers.
    """
    check_count("k", k, 1)
    spark = points.sparkSession
    base = points.select(
        *group_cols,
        "key",
        "coords",
        F.lit(None).cast("double").alias("near"),
        F.lit(None).cast("int").alias("rank"),
    )
    parallelism = spark.sparkContext.defaultParallelism
    if base.rdd.getNumPartitions() < parallelism:
        base = base.repartition(parallelism)
    base = stable(base).persist()
    types = {f.name: f.dataType for f in base.schema.fields}

    trav = Traversal(group_cols=list(group_cols))
    first = base.groupBy(*group_cols).agg(F.min(F.struct("key", "coords")).alias("s"))
    for row in first.collect():
        group = tuple(row[c] for c in group_cols)
        trav.centers[group] = [(row["s"]["key"], list(row["s"]["coords"]), None)]
        trav.radii[group] = []
    dims = max((len(c[0][1]) for c in trav.centers.values()), default=1)

    def measured(groups: set, stored: int) -> DataFrame:
        recent = _recent_frame(spark, trav, types, groups, stored, dims)
        if len(groups) <= _BROADCAST_CENTER_ROWS:
            recent = F.broadcast(recent)
        return _with_distances(base, recent, group_cols, dims)

    active, chosen, stored = set(trav.centers), 1, 0
    while active:
        if chosen - stored > _RECENT:
            folded = _stored_nearest(measured(set(trav.centers), stored), group_cols, stored)
            folded = stable(folded).persist()
            base.unpersist()
            base, stored = folded, stored + _RECENT
        best = (
            measured(active, stored)
            .select(*group_cols, "key", "coords", F.expr(f"sqrt({_NEAREST})").alias("dist"))
            .groupBy(*group_cols)
            .agg(F.min(F.struct((-F.col("dist")).alias("neg"), "key", "coords")).alias("b"))
            .collect()
        )
        still = set()
        for row in best:
            group = tuple(row[c] for c in group_cols)
            if group not in active:
                continue
            radius = -row["b"]["neg"]
            trav.radii[group].append(radius)
            trav.farthest[group] = row["b"]["key"]
            if radius > 0 and len(trav.centers[group]) < k:
                trav.centers[group].append(
                    (row["b"]["key"], list(row["b"]["coords"]), radius)
                )
                still.add(group)
        active, chosen = still, chosen + 1
    last = _stored_nearest(measured(set(trav.centers), stored), group_cols, stored)
    trav.assigned = last.select(
        *group_cols,
        "key",
        "coords",
        F.col("rank").alias("center_rank"),
        F.sqrt("near").alias("distance"),
    )
    base.unpersist()
    return trav


def centers_frame(spark: SparkSession, trav: Traversal, points: DataFrame) -> DataFrame:
    """(group..., center_rank, key, coords, added_distance) of a traversal."""
    fields = {f.name: f.dataType for f in points.schema.fields}
    schema = T.StructType(
        [T.StructField(c, fields[c]) for c in trav.group_cols]
        + [
            T.StructField("center_rank", T.IntegerType()),
            T.StructField("key", fields["key"]),
            T.StructField("coords", fields["coords"]),
            T.StructField("added_distance", T.DoubleType()),
        ]
    )
    rows = [
        (*group, r + 1, key, coords, added)
        for group, chosen in trav.centers.items()
        for r, (key, coords, added) in enumerate(chosen)
    ]
    return spark.createDataFrame(rows, schema)


def radius_profile(spark: SparkSession, trav: Traversal, group_type: T.DataType) -> DataFrame:
    """(group, centers, radius) for c = 1 .. number of centers."""
    schema = T.StructType(
        [T.StructField(trav.group_cols[0], group_type)]
        + [T.StructField("centers", T.IntegerType()), T.StructField("radius", T.DoubleType())]
    )
    rows = [
        (group[0], c + 1, radius)
        for group, radii in trav.radii.items()
        for c, radius in enumerate(radii)
    ]
    return spark.createDataFrame(rows, schema)


def shard_of(key: F.Column, shards: int) -> F.Column:
    """Fixed shard of a point: a hash of its key modulo the shard count."""
    return F.pmod(F.xxhash64(key), F.lit(int(shards))).cast("int")


def traverse_groups(points: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Traverse every group inside one task: up to k of its points, in order.

    Returns (group..., center_rank, key, coords, added_distance).  A task holds the
    coordinates of one group at a time, so shards must grow in number with the data.
    """
    check_count("k", k, 1)
    columns = [*group_cols, "key", "coords"]
    # The window sorts by the key, whatever its type, in the groups' own partitions.
    by_key = Window.partitionBy(*group_cols).orderBy("key")
    ordered = points.select(*columns, F.row_number().over(by_key).alias("place"))

    def traverse(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        coords = group["coords"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        nearest = np.full(len(group), np.inf)
        chosen, added = [0], [None]
        while True:
            squares = np.zeros(len(group))
            for column, center in zip(coords.T, coords[chosen[-1]]):
                squares += (column - center) ** 2
            nearest = np.minimum(nearest, np.sqrt(squares))
            farthest = int(nearest.argmax())
            if nearest[farthest] <= 0 or len(chosen) >= k:
                break
            chosen.append(farthest)
            added.append(float(nearest[farthest]))
        ranks = pa.array(range(1, len(chosen) + 1), pa.int32())
        rows = group.select(columns).take(pa.array(chosen))
        return rows.append_column("center_rank", ranks).append_column(
            "added_distance", pa.array(added, pa.float64())
        )

    schema = T.StructType([points.schema[c] for c in columns])
    schema = schema.add("center_rank", "integer").add("added_distance", "double")
    found = ordered.groupBy(*group_cols).applyInArrow(traverse, schema)
    return found.select(*group_cols, "center_rank", "key", "coords", "added_distance")


def two_round(points: DataFrame, k: int, shards: int) -> tuple[DataFrame, DataFrame]:
    """Composable traversal per set: (coreset, centers).

    Round 1 traverses each shard of a set and keeps its centers as the coreset
    (set_id, shard, center_rank, key, coords).  Round 2 traverses the at most
    ``shards * k`` points of a set's coreset and gives its final centers (set_id,
    center_rank, key, coords).
    """
    check_count("shards", shards, 1)
    sharded = points.select(
        "set_id", shard_of(F.col("key"), shards).alias("shard"), "key", "coords"
    )
    coreset = stable(traverse_groups(sharded, ["set_id", "shard"], k).drop("added_distance"))
    centers = traverse_groups(coreset.select("set_id", "key", "coords"), ["set_id"], k)
    return coreset, stable(centers.drop("added_distance"))


def nearest_center(points: DataFrame, centers: DataFrame) -> DataFrame:
    """(set_id, key, center_rank, distance) for every point.

    ``centers`` is (set_id, center_rank, coords); ties go to the lowest rank.
    The centers are gathered into one array per set and joined on set_id.
    """
    per_set = centers.groupBy("set_id").agg(
        F.collect_list(
            F.struct(F.col("center_rank").alias("rank"), F.col("coords"))
        ).alias("_centers")
    )
    near = _nearest_expr("_centers")
    # One row per set, so it is broadcast when small: the points are never
    # shuffled by set_id, which may hold a large share of them.
    return points.join(broadcast_if_small(per_set), "set_id").select(
        "set_id",
        "key",
        near["rank"].cast("int").alias("center_rank"),
        F.sqrt(near["d2"]).alias("distance"),
    )


def covering_radius(points: DataFrame, centers: DataFrame) -> DataFrame:
    """(set_id, centers, radius, farthest_key): largest nearest-center distance
    and the lowest key attaining it."""
    counts = centers.groupBy("set_id").agg(F.count(F.lit(1)).cast("int").alias("centers"))
    far = (
        nearest_center(points, centers)
        .groupBy("set_id")
        .agg(F.min(F.struct((-F.col("distance")).alias("neg"), "key")).alias("b"))
        .select("set_id", (-F.col("b.neg")).alias("radius"), F.col("b.key").alias("farthest_key"))
    )
    return counts.join(far, "set_id")
