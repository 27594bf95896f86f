"""Distance-outlier jobs over the stored ``points``, ``vectors`` and
``point_sets`` tables.

Each function takes a SparkSession and the folder holding the tables, plus
the job's parameters with their usual defaults, and returns a DataFrame.
The ``*_SQL`` constants state the same results for DuckDB over the same
tables, as an independent check with the default parameters: they measure
every pair of points instead of using the grid.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.operators import alerts, exact, grid, nearest
from rarefield.session import broadcast_if_small, stable, work_dir
from rarefield.sources.tables import (
    load_usable_points,
    load_usable_vectors,
    table,
    vector_problem,
    vectors_with_dims,
)
from rarefield.streaming import ledger

# ---------------------------------------------------------------------------
# Exact outliers of planar points


def ball_sizes(spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 10) -> DataFrame:
    """Exact neighbour count within d of every usable point."""
    grid.check_count("m", m, 0)
    return exact.ball_sizes(load_usable_points(spark, tables_dir), d)


def exact_outliers(spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 10) -> DataFrame:
    """Every usable point with at most m points within d, itself included."""
    return exact.exact_outliers(load_usable_points(spark, tables_dir), d, m)


def exact_outlier_count(spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 10) -> DataFrame:
    """Per set: usable points and exact outliers."""
    return exact.exact_outlier_count(load_usable_points(spark, tables_dir), d, m)


def top_outliers(
    spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 10, k: int = 20
) -> DataFrame:
    """Per set, the first k exact outliers by ball size, then point id."""
    return exact.top_outliers(load_usable_points(spark, tables_dir), d, m, k)


_USABLE_POINTS_SQL = """
usable AS (
    SELECT point_id, set_id, x, y
    FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
)"""

_PAIR_BALLS_SQL = (
    "WITH"
    + _USABLE_POINTS_SQL
    + """,
balls AS (
    SELECT a.point_id, a.set_id, a.x, a.y, count(*)::BIGINT AS ball_size
    FROM usable a JOIN usable b
      ON a.set_id = b.set_id
     AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= CAST('1.0' AS DOUBLE)
    GROUP BY a.point_id, a.set_id, a.x, a.y
)"""
)

BALL_SIZES_SQL = _PAIR_BALLS_SQL + "\nSELECT point_id, set_id, ball_size FROM balls"

EXACT_OUTLIERS_SQL = (
    _PAIR_BALLS_SQL + "\nSELECT point_id, set_id, x, y, ball_size FROM balls WHERE ball_size <= 10"
)

EXACT_OUTLIER_COUNT_SQL = (
    _PAIR_BALLS_SQL
    + """
SELECT set_id, count(*)::BIGINT AS valid_points,
       count(*) FILTER (WHERE ball_size <= 10)::BIGINT AS outliers
FROM balls GROUP BY set_id"""
)

TOP_OUTLIERS_SQL = (
    _PAIR_BALLS_SQL
    + """
SELECT set_id, rank, point_id, x, y, ball_size FROM (
    SELECT set_id, point_id, x, y, ball_size,
           CAST(row_number() OVER (PARTITION BY set_id ORDER BY ball_size, point_id) AS INTEGER) AS rank
    FROM balls WHERE ball_size <= 10)
WHERE rank <= 20"""
)


# ---------------------------------------------------------------------------
# Exact outliers of vectors


def vector_ball_sizes(spark: SparkSession, tables_dir: str, d: float = 5.0, m: int = 10) -> DataFrame:
    """Exact neighbour count within d of every usable vector."""
    grid.check_count("m", m, 0)
    return exact.vector_ball_sizes(load_usable_vectors(spark, tables_dir), d)


def vector_exact_outliers(spark: SparkSession, tables_dir: str, d: float = 5.0, m: int = 10) -> DataFrame:
    return exact.vector_exact_outliers(load_usable_vectors(spark, tables_dir), d, m)


def vector_exact_outlier_count(
    spark: SparkSession, tables_dir: str, d: float = 5.0, m: int = 10
) -> DataFrame:
    return exact.vector_exact_outlier_count(load_usable_vectors(spark, tables_dir), d, m)


def vector_top_outliers(
    spark: SparkSession, tables_dir: str, d: float = 5.0, m: int = 10, k: int = 20
) -> DataFrame:
    return exact.vector_top_outliers(load_usable_vectors(spark, tables_dir), d, m, k)


_VECTOR_BALLS_SQL = """
WITH usable AS (
    SELECT v.vec_id, v.set_id, list_transform(v.coords, lambda e: e + 0.0) AS coords
    FROM vectors v JOIN point_sets s ON v.set_id = s.set_id
    WHERE v.coords IS NOT NULL AND len(v.coords) = s.dims
      AND list_bool_and(list_transform(v.coords, lambda e: e IS NOT NULL AND isfinite(e)))
),
balls AS (
    SELECT a.vec_id, a.set_id, count(*)::BIGINT AS ball_size
    FROM usable a JOIN usable b
      ON a.set_id = b.set_id
     AND sqrt(list_reduce(list_transform(list_zip(a.coords, b.coords),
                                         lambda p: (p[1] - p[2]) * (p[1] - p[2])),
                          lambda s, t: s + t, 0.0)) <= CAST('5.0' AS DOUBLE)
    GROUP BY a.vec_id, a.set_id
)"""

VECTOR_BALL_SIZES_SQL = _VECTOR_BALLS_SQL + "\nSELECT vec_id, set_id, ball_size FROM balls"

VECTOR_EXACT_OUTLIERS_SQL = (
    _VECTOR_BALLS_SQL + "\nSELECT vec_id, set_id, ball_size FROM balls WHERE ball_size <= 10"
)

VECTOR_EXACT_OUTLIER_COUNT_SQL = (
    _VECTOR_BALLS_SQL
    + """
SELECT set_id, count(*)::BIGINT AS valid_vectors,
       count(*) FILTER (WHERE ball_size <= 10)::BIGINT AS outliers
FROM balls GROUP BY set_id"""
)

VECTOR_TOP_OUTLIERS_SQL = (
    _VECTOR_BALLS_SQL
    + """
SELECT set_id, rank, vec_id, ball_size FROM (
    SELECT set_id, vec_id, ball_size,
           CAST(row_number() OVER (PARTITION BY set_id ORDER BY ball_size, vec_id) AS INTEGER) AS rank
    FROM balls WHERE ball_size <= 10)
WHERE rank <= 20"""
)


VECTOR_SWEEP_DISTANCES = (2.0, 5.0, 10.0, 20.0)


def vector_outlier_parameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact vector outlier counts per spatial set over a grid of (d, m).

    The ball sizes of the distinct vectors are measured in one search for all d, as far as
    the largest m asks, and every m is read off them:
    (set_id, d, m, valid_vectors, exact_outliers).
    """
    locs = stable(exact.vector_weights(load_usable_vectors(spark, tables_dir)))
    totals = locs.groupBy("set_id").agg(F.sum("w").alias("valid_vectors"))
    ds = F.explode(F.array(*[F.lit(float(d)) for d in VECTOR_SWEEP_DISTANCES])).alias("d")
    ms = F.explode(F.array(*[F.lit(int(m)).cast("bigint") for m in SWEEP_COUNTS])).alias("m")
    found = (
        exact.vector_location_ball_sizes(locs, VECTOR_SWEEP_DISTANCES, max(SWEEP_COUNTS))
        .select("set_id", "w", "d", "ball_size", ms)
        .where(F.col("ball_size") <= F.col("m"))
        .groupBy("set_id", "d", "m")
        .agg(F.sum("w").alias("exact_outliers"))
    )
    return (
        totals.select("set_id", "valid_vectors", ds)
        .select("set_id", "d", "valid_vectors", ms)
        .join(found, ["set_id", "d", "m"], "left")
        .select(
            "set_id", "d", "m", "valid_vectors",
            F.coalesce("exact_outliers", F.lit(0)).cast("bigint").alias("exact_outliers"),
        )
    )


VECTOR_OUTLIER_PARAMETER_SWEEP_SQL = """
WITH usable AS (
    SELECT v.vec_id, v.set_id, list_transform(v.coords, lambda e: e + 0.0) AS coords
    FROM vectors v JOIN point_sets s ON v.set_id = s.set_id
    WHERE v.coords IS NOT NULL AND len(v.coords) = s.dims
      AND list_bool_and(list_transform(v.coords, lambda e: e IS NOT NULL AND isfinite(e)))
),
ds AS (
    SELECT unnest([CAST('2.0' AS DOUBLE), CAST('5.0' AS DOUBLE), CAST('10.0' AS DOUBLE),
                   CAST('20.0' AS DOUBLE)]) AS d
),
ms AS (SELECT unnest([1, 5, 10, 50])::BIGINT AS m),
balls AS (
    SELECT ds.d, a.vec_id, a.set_id, count(*) AS ball_size
    FROM ds, usable a JOIN usable b
      ON a.set_id = b.set_id
     AND sqrt(list_reduce(list_transform(list_zip(a.coords, b.coords),
                                         lambda p: (p[1] - p[2]) * (p[1] - p[2])),
                          lambda s, t: s + t, 0.0)) <= ds.d
    GROUP BY ds.d, a.vec_id, a.set_id
)
SELECT b.set_id, b.d, ms.m, count(*)::BIGINT AS valid_vectors,
       count(*) FILTER (WHERE b.ball_size <= ms.m)::BIGINT AS exact_outliers
FROM balls b, ms GROUP BY b.set_id, b.d, ms.m"""


# ---------------------------------------------------------------------------
# Grid approximation


def assign_cells(spark: SparkSession, tables_dir: str, d: float = 1.0) -> DataFrame:
    return grid.assign_cells(load_usable_points(spark, tables_dir), d)


def cell_sizes(spark: SparkSession, tables_dir: str, d: float = 1.0) -> DataFrame:
    return grid.cell_sizes(load_usable_points(spark, tables_dir), d)


def cell_neighborhoods(spark: SparkSession, tables_dir: str, d: float = 1.0) -> DataFrame:
    return grid.neighborhoods(load_usable_points(spark, tables_dir), d).select(
        "set_id", "i", "j", "size", "n3", "n7"
    )


def classify_points(spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 10) -> DataFrame:
    return grid.classify_points(load_usable_points(spark, tables_dir), d, m)


def approx_outlier_counts(
    spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 10
) -> DataFrame:
    return grid.approx_outlier_counts(load_usable_points(spark, tables_dir), d, m)


def smallest_cells(spark: SparkSession, tables_dir: str, d: float = 1.0, k: int = 20) -> DataFrame:
    return grid.smallest_cells(load_usable_points(spark, tables_dir), d, k)


def largest_cells(spark: SparkSession, tables_dir: str, d: float = 1.0, k: int = 20) -> DataFrame:
    return grid.largest_cells(load_usable_points(spark, tables_dir), d, k)


def cell_size_histogram(spark: SparkSession, tables_dir: str, d: float = 1.0) -> DataFrame:
    return grid.cell_size_histogram(load_usable_points(spark, tables_dir), d)


_CELLS_SQL = (
    "WITH"
    + _USABLE_POINTS_SQL
    + """,
assigned AS (
    SELECT point_id, set_id, x, y,
           CAST(floor(x / (CAST('1.0' AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) AS i,
           CAST(floor(y / (CAST('1.0' AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) AS j
    FROM usable
),
cells AS (
    SELECT set_id, i, j, count(*)::BIGINT AS size FROM assigned GROUP BY set_id, i, j
),
blocks AS (
    SELECT a.set_id, a.i, a.j, a.size,
           sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END)::BIGINT AS n3,
           sum(b.size)::BIGINT AS n7
    FROM cells a JOIN cells b
      ON a.set_id = b.set_id
     AND b.i BETWEEN a.i - 3 AND a.i + 3
     AND b.j BETWEEN a.j - 3 AND a.j + 3
    GROUP BY a.set_id, a.i, a.j, a.size
)"""
)

ASSIGN_CELLS_SQL = _CELLS_SQL + "\nSELECT point_id, set_id, i, j FROM assigned"

CELL_SIZES_SQL = _CELLS_SQL + "\nSELECT set_id, i, j, size FROM cells"

CELL_NEIGHBORHOODS_SQL = _CELLS_SQL + "\nSELECT set_id, i, j, size, n3, n7 FROM blocks"

CLASSIFY_POINTS_SQL = (
    _CELLS_SQL
    + """
SELECT p.point_id, p.set_id, p.i, p.j,
       CASE WHEN b.n7 <= 10 THEN 'sure' WHEN b.n3 <= 10 THEN 'uncertain' ELSE 'inlier' END AS class
FROM assigned p JOIN blocks b USING (set_id, i, j)"""
)

APPROX_OUTLIER_COUNTS_SQL = (
    _CELLS_SQL
    + """
SELECT set_id,
       coalesce(sum(size) FILTER (WHERE n7 <= 10), 0)::BIGINT AS sure_outliers,
       coalesce(sum(size) FILTER (WHERE n3 <= 10 AND n7 > 10), 0)::BIGINT AS uncertain_points
FROM blocks GROUP BY set_id"""
)

SMALLEST_CELLS_SQL = (
    _CELLS_SQL
    + """
SELECT set_id, rank, i, j, size FROM (
    SELECT set_id, i, j, size,
           CAST(row_number() OVER (PARTITION BY set_id ORDER BY size, i, j) AS INTEGER) AS rank
    FROM cells)
WHERE rank <= 20"""
)

LARGEST_CELLS_SQL = (
    _CELLS_SQL
    + """
SELECT set_id, rank, i, j, size FROM (
    SELECT set_id, i, j, size,
           CAST(row_number() OVER (PARTITION BY set_id ORDER BY size DESC, i, j) AS INTEGER) AS rank
    FROM cells)
WHERE rank <= 20"""
)

CELL_SIZE_HISTOGRAM_SQL = (
    _CELLS_SQL
    + """
SELECT set_id, size, count(*)::BIGINT AS cells, (count(*) * size)::BIGINT AS points
FROM cells GROUP BY set_id, size"""
)


# ---------------------------------------------------------------------------
# Exact and grid side by side


def outlier_report(spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 10) -> DataFrame:
    """Per set: usable points, exact outliers, sure and uncertain counts."""
    points = load_usable_points(spark, tables_dir)
    approx = grid.outlier_counts_from_cells(grid.neighborhoods(points, d), m)
    exact_counts = exact.exact_outlier_count(points, d, m).select("set_id", "outliers")
    return approx.join(exact_counts, "set_id").select(
        "set_id",
        "total_points",
        F.col("outliers").alias("exact_outliers"),
        "sure_outliers",
        "uncertain_points",
    )


def grid_vs_exact_flags(spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 10) -> DataFrame:
    """Per point: grid bounds, exact ball size, class and outlier flag."""
    grid.check_count("m", m, 0)
    points = load_usable_points(spark, tables_dir)
    grid.check_distance(d)
    locs = stable(exact.location_weights(points))
    sizes = exact.located_locations(locs, d).groupBy("set_id", "i", "j").agg(F.sum("w").alias("size"))
    cells = grid.cell_neighborhoods(sizes).select("set_id", "i", "j", "n3", "n7")
    # A point takes its ball size along to its cell, so no table of all points is joined by id.
    balls = exact.location_ball_sizes(locs, d).drop("w")
    sized = points.select("point_id", "set_id", "x", "y").join(balls, ["set_id", "x", "y"])
    return exact.located_locations(sized, d).join(cells, ["set_id", "i", "j"]).select(
        "point_id",
        "set_id",
        "n3",
        "n7",
        "ball_size",
        grid.cell_class(F.lit(int(m))).alias("class"),
        (F.col("ball_size") <= int(m)).alias("is_outlier"),
    )


def resolve_uncertain_points(
    spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 10
) -> DataFrame:
    """Sure and uncertain points with their exact ball sizes.

    Only points in cells with n3 <= m are measured, which is exactly the set
    of sure and uncertain points.
    """
    grid.check_count("m", m, 0)
    points = load_usable_points(spark, tables_dir)
    locs = stable(exact.location_weights(points))
    located = exact.located_locations(locs, d)
    cells = grid.cell_neighborhoods(located.groupBy("set_id", "i", "j").agg(F.sum("w").alias("size")))
    candidates = grid.classify_cells(cells.where(F.col("n3") <= int(m)), m)
    balls = exact.location_ball_sizes(locs, d, probe_cells=candidates).drop("w")
    labelled = grid.assign_cells(points, d).join(
        candidates.select("set_id", "i", "j", "class"), ["set_id", "i", "j"]
    )
    with_xy = labelled.join(points.select("point_id", "x", "y"), "point_id")
    return with_xy.join(balls, ["set_id", "x", "y"]).select(
        "point_id",
        "set_id",
        "class",
        "ball_size",
        (F.col("ball_size") <= int(m)).alias("is_outlier"),
    )


SWEEP_DISTANCES = (0.5, 1.0, 2.0, 4.0)
SWEEP_COUNTS = (1, 5, 10, 50)


def outlier_parameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, sure and uncertain counts per set over a grid of (d, m).

    For each d the exact ball sizes are measured once (for points in cells
    with n3 at most the largest m) and every m is read off them.
    """
    points = load_usable_points(spark, tables_dir)
    locs = stable(exact.location_weights(points))
    top_m = max(SWEEP_COUNTS)
    ms = F.explode(F.array(*[F.lit(int(m)).cast("bigint") for m in SWEEP_COUNTS]))
    parts = []
    for d in SWEEP_DISTANCES:
        located = exact.located_locations(locs, d)
        cells = grid.cell_neighborhoods(
            located.groupBy("set_id", "i", "j").agg(F.sum("w").alias("size"))
        )
        balls = exact.location_ball_sizes(
            locs, d, probe_cells=cells.where(F.col("n3") <= top_m)
        )
        per_m_exact = (
            balls.select("set_id", "w", "ball_size", ms.alias("m"))
            .where(F.col("ball_size") <= F.col("m"))
            .groupBy("set_id", "m")
            .agg(F.sum("w").alias("exact_outliers"))
        )
        per_m_grid = (
            cells.select("set_id", "size", "n3", "n7", ms.alias("m"))
            .groupBy("set_id", "m")
            .agg(
                F.sum(F.when(F.col("n7") <= F.col("m"), F.col("size")).otherwise(0)).alias("sure_outliers"),
                F.sum(
                    F.when((F.col("n3") <= F.col("m")) & (F.col("n7") > F.col("m")), F.col("size")).otherwise(0)
                ).alias("uncertain_points"),
            )
        )
        parts.append(
            per_m_grid.join(per_m_exact, ["set_id", "m"], "left").select(
                "set_id",
                F.lit(float(d)).alias("d"),
                "m",
                F.coalesce("exact_outliers", F.lit(0)).cast("bigint").alias("exact_outliers"),
                F.col("sure_outliers").cast("bigint").alias("sure_outliers"),
                F.col("uncertain_points").cast("bigint").alias("uncertain_points"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


OUTLIER_REPORT_SQL = (
    _CELLS_SQL
    + """,
balls AS (
    SELECT a.point_id, a.set_id, count(*) AS ball_size
    FROM usable a JOIN usable b
      ON a.set_id = b.set_id
     AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= CAST('1.0' AS DOUBLE)
    GROUP BY a.point_id, a.set_id
),
exact_counts AS (
    SELECT set_id, count(*) FILTER (WHERE ball_size <= 10) AS exact_outliers FROM balls GROUP BY set_id
),
grid_counts AS (
    SELECT set_id, sum(size) AS total_points,
           coalesce(sum(size) FILTER (WHERE n7 <= 10), 0) AS sure_outliers,
           coalesce(sum(size) FILTER (WHERE n3 <= 10 AND n7 > 10), 0) AS uncertain_points
    FROM blocks GROUP BY set_id
)
SELECT g.set_id, g.total_points::BIGINT AS total_points, e.exact_outliers::BIGINT AS exact_outliers,
       g.sure_outliers::BIGINT AS sure_outliers, g.uncertain_points::BIGINT AS uncertain_points
FROM grid_counts g JOIN exact_counts e USING (set_id)"""
)

GRID_VS_EXACT_FLAGS_SQL = (
    _CELLS_SQL
    + """,
balls AS (
    SELECT a.point_id, count(*)::BIGINT AS ball_size
    FROM usable a JOIN usable b
      ON a.set_id = b.set_id
     AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= CAST('1.0' AS DOUBLE)
    GROUP BY a.point_id
)
SELECT p.point_id, p.set_id, b.n3, b.n7, x.ball_size,
       CASE WHEN b.n7 <= 10 THEN 'sure' WHEN b.n3 <= 10 THEN 'uncertain' ELSE 'inlier' END AS class,
       x.ball_size <= 10 AS is_outlier
FROM assigned p JOIN blocks b USING (set_id, i, j) JOIN balls x USING (point_id)"""
)

RESOLVE_UNCERTAIN_POINTS_SQL = (
    _CELLS_SQL
    + """,
balls AS (
    SELECT a.point_id, count(*)::BIGINT AS ball_size
    FROM usable a JOIN usable b
      ON a.set_id = b.set_id
     AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= CAST('1.0' AS DOUBLE)
    GROUP BY a.point_id
)
SELECT p.point_id, p.set_id,
       CASE WHEN b.n7 <= 10 THEN 'sure' ELSE 'uncertain' END AS class,
       x.ball_size, x.ball_size <= 10 AS is_outlier
FROM assigned p JOIN blocks b USING (set_id, i, j) JOIN balls x USING (point_id)
WHERE b.n3 <= 10"""
)


# ---------------------------------------------------------------------------
# Validation and profiling


def invalid_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points whose coordinates cannot be used for distances."""
    points = table(spark, tables_dir, "points").select("point_id", "set_id", "x", "y")
    missing = F.col("x").isNull() | F.col("y").isNull()
    unusable = missing | F.isnan("x") | F.isnan("y") | (F.abs("x") == float("inf")) | (
        F.abs("y") == float("inf")
    )
    return points.where(unusable).select(
        "point_id",
        "set_id",
        "x",
        "y",
        F.when(missing, F.lit("missing")).otherwise(F.lit("not_finite")).alias("problem"),
    )


def invalid_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors that are missing, of the wrong length, or hold unusable elements."""
    vectors = vectors_with_dims(spark, tables_dir)
    problem = vector_problem(F.col("coords"), F.col("dims"))
    return vectors.select(
        "vec_id", "set_id", F.size("coords").alias("length"), problem.alias("problem")
    ).where(F.col("problem").isNotNull()).select(
        "vec_id",
        "set_id",
        F.when(F.col("length") >= 0, F.col("length")).cast("int").alias("length"),
        "problem",
    )


def daily_outlier_alerts(
    spark: SparkSession,
    tables_dir: str,
    d: float = 10.0,
    m: int = 10,
    store_dir: str | None = None,
) -> DataFrame:
    """Outliers of each day's load among the points loaded until then.

    The store keeps the alerts and the days they cover.  A run compares only the
    loads of new days with their surroundings, so running again adds nothing, and
    later loads update ``still_outlier``.  Returns (point_id, set_id, load_date,
    ball_at_load, still_outlier).
    """
    grid.check_distance(d)
    grid.check_count("m", m, 0)
    store = store_dir or work_dir(spark, "outlier-alerts")
    ledger.keep_settings(spark, store, d=float(d), m=int(m))
    folder = os.path.join(store, "alerts")
    points = load_usable_points(spark, tables_dir, F.to_date("loaded_at").alias("load_date"))
    version = max(ledger.committed(spark, folder), default=-1) + 1
    stored = ledger.read_latest(spark, folder, alerts.ALERTS_SCHEMA)
    # A row without a point marks a day that the alerts cover.
    days = stored.where("point_id IS NULL").select("load_date")
    new_days = points.select("load_date").distinct().join(days, "load_date", "left_anti")
    new_days = stable(new_days)
    if not new_days.isEmpty():
        fresh = points.join(broadcast_if_small(new_days), "load_date", "left_semi")
        updated = alerts.update_alerts(stored.where("point_id IS NOT NULL"), fresh, points, d, m)
        covered = days.unionByName(new_days)
        updated = updated.unionByName(covered, allowMissingColumns=True)
        ledger.write_version(updated, folder, version)
        stored = ledger.read_latest(spark, folder, alerts.ALERTS_SCHEMA)
    return stored.where("point_id IS NOT NULL").select(
        "point_id",
        "set_id",
        "load_date",
        "ball_at_load",
        (F.col("ball_now") <= int(m)).alias("still_outlier"),
    )


DAILY_OUTLIER_ALERTS_SQL = """
WITH p AS (
    SELECT point_id, set_id, x, y, CAST(loaded_at AS DATE) AS load_date FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
)
SELECT a.point_id, a.set_id, a.load_date,
       count(*) FILTER (b.load_date <= a.load_date) AS ball_at_load, count(*) <= 10 AS still_outlier
FROM p a JOIN p b
  ON a.set_id = b.set_id
 AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 10.0::DOUBLE
GROUP BY a.point_id, a.set_id, a.load_date
HAVING ball_at_load <= 10"""


def critical_distances(spark: SparkSession, tables_dir: str, m: int = 10) -> DataFrame:
    """For every usable point, the distance up to which it is an outlier."""
    return nearest.critical_distances(load_usable_points(spark, tables_dir), m)


CRITICAL_DISTANCES_SQL = """
WITH p AS (
    SELECT point_id, set_id, x, y FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
)
SELECT a.point_id, a.set_id,
       list_sort(list(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))))[11] AS critical_distance
FROM p a JOIN p b ON a.set_id = b.set_id
GROUP BY a.point_id, a.set_id"""


def point_set_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: rows, usable points, bounding box and distinct locations."""
    raw = table(spark, tables_dir, "points").select("set_id", "x", "y")
    usable = load_usable_points(spark, tables_dir)
    rows = raw.groupBy("set_id").agg(F.count(F.lit(1)).alias("rows"))
    locs = exact.location_weights(usable)
    box = locs.groupBy("set_id").agg(
        F.sum("w").alias("valid_points"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.count(F.lit(1)).alias("distinct_locations"),
    )
    return rows.join(box, "set_id", "left").select(
        "set_id",
        "rows",
        F.coalesce("valid_points", F.lit(0)).cast("bigint").alias("valid_points"),
        "min_x",
        "max_x",
        "min_y",
        "max_y",
        F.coalesce("distinct_locations", F.lit(0)).cast("bigint").alias("distinct_locations"),
    )


INVALID_POINTS_SQL = """
SELECT point_id, set_id, x, y,
       CASE WHEN x IS NULL OR y IS NULL THEN 'missing' ELSE 'not_finite' END AS problem
FROM points
WHERE x IS NULL OR y IS NULL OR NOT isfinite(x) OR NOT isfinite(y)"""

INVALID_VECTORS_SQL = """
SELECT v.vec_id, v.set_id, CAST(len(v.coords) AS INTEGER) AS length,
       CASE WHEN v.coords IS NULL THEN 'missing'
            WHEN len(v.coords) <> s.dims THEN 'wrong_length'
            ELSE 'bad_element' END AS problem
FROM vectors v LEFT JOIN point_sets s ON v.set_id = s.set_id
WHERE v.coords IS NULL OR len(v.coords) <> s.dims
   OR NOT list_bool_and(list_transform(v.coords, lambda e: e IS NOT NULL AND isfinite(e)))"""

POINT_SET_EXTENT_SQL = (
    "WITH"
    + _USABLE_POINTS_SQL
    + """
SELECT r.set_id, r.rows, coalesce(u.valid_points, 0)::BIGINT AS valid_points,
       u.min_x, u.max_x, u.min_y, u.max_y,
       coalesce(u.distinct_locations, 0)::BIGINT AS distinct_locations
FROM (SELECT set_id, count(*)::BIGINT AS rows FROM points GROUP BY set_id) r
LEFT JOIN (
    SELECT set_id, count(*) AS valid_points, min(x) AS min_x, max(x) AS max_x,
           min(y) AS min_y, max(y) AS max_y, count(DISTINCT (x + 0.0, y + 0.0)) AS distinct_locations
    FROM usable GROUP BY set_id) u USING (set_id)"""
)

OUTLIER_PARAMETER_SWEEP_SQL = (
    "WITH"
    + _USABLE_POINTS_SQL
    + """,
ds AS (
    SELECT unnest([CAST('0.5' AS DOUBLE), CAST('1.0' AS DOUBLE), CAST('2.0' AS DOUBLE), CAST('4.0' AS DOUBLE)]) AS d
),
ms AS (SELECT unnest([1, 5, 10, 50])::BIGINT AS m),
balls AS (
    SELECT ds.d, a.set_id, a.point_id, count(*) AS ball_size
    FROM ds, usable a JOIN usable b
      ON a.set_id = b.set_id
     AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= ds.d
    GROUP BY ds.d, a.set_id, a.point_id
),
cells AS (
    SELECT ds.d, set_id, CAST(floor(x / (ds.d / (2 * sqrt(2)))) AS BIGINT) AS i,
           CAST(floor(y / (ds.d / (2 * sqrt(2)))) AS BIGINT) AS j, count(*) AS size
    FROM ds, usable GROUP BY ds.d, set_id, i, j
),
blocks AS (
    SELECT a.d, a.set_id, a.size,
           sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END) AS n3,
           sum(b.size) AS n7
    FROM cells a JOIN cells b
      ON a.d = b.d AND a.set_id = b.set_id
     AND b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
    GROUP BY a.d, a.set_id, a.i, a.j, a.size
),
exact_counts AS (
    SELECT b.d, b.set_id, ms.m, count(*) FILTER (WHERE b.ball_size <= ms.m) AS exact_outliers
    FROM balls b, ms GROUP BY b.d, b.set_id, ms.m
),
grid_counts AS (
    SELECT c.d, c.set_id, ms.m,
           coalesce(sum(c.size) FILTER (WHERE c.n7 <= ms.m), 0) AS sure_outliers,
           coalesce(sum(c.size) FILTER (WHERE c.n3 <= ms.m AND c.n7 > ms.m), 0) AS uncertain_points
    FROM blocks c, ms GROUP BY c.d, c.set_id, ms.m
)
SELECT g.set_id, g.d, g.m, e.exact_outliers::BIGINT AS exact_outliers,
       g.sure_outliers::BIGINT AS sure_outliers, g.uncertain_points::BIGINT AS uncertain_points
FROM grid_counts g JOIN exact_counts e USING (d, set_id, m)"""
)
