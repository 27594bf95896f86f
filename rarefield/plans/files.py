"""Jobs that start from raw point files (the ``point_lines`` table).

The ``*_run`` functions are whole jobs, over the stored table or over a folder of
plain text files: they validate their parameters, quarantine bad lines, write their tables to an
output folder and return the per-set report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefield.operators import exact, grid
from rarefield.operators import kcenter as kc
from rarefield.session import stable, work_dir
from rarefield.sources import point_files as pf
from rarefield.sources.tables import table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table(spark, tables_dir, "point_lines").select("file_name", "line_no", "set_id", "line")
    sets = table(spark, tables_dir, "point_sets").select("set_id", "dims")
    return pf.parse_lines(lines, sets)


def read_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed points of the planar sets' files.

    Writes to ``output_dir``: ``points`` and ``rejected_lines`` (quarantine,
    with the reason).  Returns the written points.
    """
    out = output_dir or work_dir(spark, "read-points")
    parsed = _parsed(spark, tables_dir).where((F.col("dims") == 2) | F.col("dims").isNull())
    pf.rejects(parsed).write.parquet(os.path.join(out, "rejected_lines"))
    pf.typed_points(parsed).write.parquet(os.path.join(out, "points"))
    return spark.read.parquet(os.path.join(out, "points"))


def rejected_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of any set's files that are not valid points, with the reason."""
    return pf.rejects(_parsed(spark, tables_dir))


def read_vectors(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed coordinate arrays of the spatial sets' files.

    Writes ``rejected_lines`` (quarantine, with the reason) to ``output_dir``.
    """
    out = output_dir or work_dir(spark, "read-vectors")
    parsed = _parsed(spark, tables_dir).where((F.col("dims") > 2) | F.col("dims").isNull())
    pf.rejects(parsed).write.parquet(os.path.join(out, "rejected_lines"))
    return pf.typed_vectors(parsed)


def load_point_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the planar point files into a point store and return the store.

    Lines already in the store keep their ids, so rerunning adds nothing.
    Rejected lines are written beside the store.
    """
    store = store or work_dir(spark, "point-store")
    parsed = _parsed(spark, tables_dir).where((F.col("dims") == 2) | F.col("dims").isNull())
    parsed = stable(parsed)
    pf.quarantine(spark, store + "-rejects", pf.rejects(parsed))
    pf.merge_points(spark, store, pf.typed_points(parsed))
    return pf.read_store(spark, store)


_LINES_SQL = """
WITH parsed AS (
    SELECT l.file_name, l.line_no, l.set_id, l.line, s.dims,
           trim(l.line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS stripped
    FROM point_lines l LEFT JOIN point_sets s ON l.set_id = s.set_id
),
split AS (
    SELECT *, string_split(stripped, ',') AS fields FROM parsed WHERE stripped <> ''
),
checked AS (
    SELECT *,
           list_transform(fields, lambda f:
               CASE WHEN regexp_full_match(trim(f, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                           '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(f, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
                    THEN TRY_CAST(trim(f, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
               END) AS vals
    FROM split
),
classified AS (
    SELECT *,
           CASE WHEN dims IS NULL THEN 'unknown_set'
                WHEN len(fields) <> dims THEN 'field_count'
                WHEN list_bool_or(list_transform(vals, lambda v: v IS NULL)) THEN 'bad_number' END AS reason
    FROM checked
)"""

READ_POINTS_SQL = (
    _LINES_SQL
    + """
SELECT file_name, line_no, set_id, vals[1] AS x, vals[2] AS y
FROM classified WHERE reason IS NULL AND dims = 2"""
)

REJECTED_POINT_LINES_SQL = (
    _LINES_SQL + "\nSELECT file_name, line_no, set_id, line, reason FROM classified WHERE reason IS NOT NULL"
)

READ_VECTORS_SQL = (
    _LINES_SQL
    + """
SELECT file_name, line_no, set_id, vals AS coords FROM classified WHERE reason IS NULL AND dims > 2"""
)


# ---------------------------------------------------------------------------
# Whole jobs


def _line_points(parsed: DataFrame) -> DataFrame:
    """Valid planar lines as points keyed by (file_name, line_no)."""
    return pf.typed_points(parsed).select("file_name", "line_no", "set_id", "x", "y")


def outlier_detection_run(
    spark: SparkSession,
    tables_dir: str,
    d: float = 1.0,
    m: int = 10,
    k: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Distance-outlier job over raw planar point files.

    Writes to ``output_dir``: ``rejected_lines`` (quarantine), ``report``
    (per set: total_points, exact_outliers, sure_outliers,
    uncertain_points, rejected_lines), ``top_outliers`` (first k exact
    outliers per set by ball size, file_name, line_no) and
    ``smallest_cells`` (k smallest non-empty cells per set).  Returns the
    report.
    """
    _check_outlier_settings(d, m, k)
    out = output_dir or work_dir(spark, "outlier-run")
    parsed = stable(_parsed(spark, tables_dir).where(F.col("dims") == 2))
    # A set whose lines are all blank has a row too.
    planar = table(spark, tables_dir, "point_sets").where("dims = 2").select("set_id")
    lines = table(spark, tables_dir, "point_lines").select("set_id").distinct()
    return _report_outliers(parsed, planar.join(lines, "set_id", "left_semi"), d, m, k, out)


def point_folder_outlier_run(
    spark: SparkSession,
    path: str,
    d: float = 10.0,
    m: int = 10,
    k: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Distance-outlier job over a file or folder of plain ``x,y`` text lines.

    All files together are one point set.  Writes the tables of
    :func:`outlier_detection_run` to ``output_dir``, with set_id 0, and returns one
    row: total_points, rejected_lines, exact_outliers, sure_outliers and
    uncertain_points.  A folder without valid lines gives zeros.
    """
    _check_outlier_settings(d, m, k)
    out = output_dir or work_dir(spark, "point-folder-outliers")
    only = spark.createDataFrame([(0,)], "set_id bigint")
    report = _report_outliers(stable(pf.read_point_csv(spark, path)), only, d, m, k, out)
    return report.select(
        "total_points", "rejected_lines", "exact_outliers", "sure_outliers", "uncertain_points"
    )


def _check_outlier_settings(d: float, m: int, k: int) -> None:
    grid.check_distance(d)
    grid.check_count("m", m, 0)
    grid.check_count("k", k, 1)


def _report_outliers(
    parsed: DataFrame, sets: DataFrame, d: float, m: int, k: int, out: str
) -> DataFrame:
    """Write the tables of the outlier jobs to ``out`` and return the written report."""
    spark = parsed.sparkSession
    rejected = pf.rejects(parsed)
    rejected.write.parquet(os.path.join(out, "rejected_lines"))

    points = _line_points(parsed)
    locs = stable(exact.location_weights(points))
    located = exact.located_locations(locs, d)
    cells = grid.cell_neighborhoods(
        located.groupBy("set_id", "i", "j").agg(F.sum("w").alias("size"))
    )
    approx = grid.outlier_counts_from_cells(cells, m)
    found = exact.outlier_locations(locs, d, m)
    exact_counts = found.groupBy("set_id").agg(F.sum("w").alias("exact_outliers"))
    rejects_per_set = rejected.groupBy("set_id").agg(F.count(F.lit(1)).alias("rejected_lines"))
    report = (
        sets.join(approx, "set_id", "left")
        .join(exact_counts, "set_id", "left")
        .join(rejects_per_set, "set_id", "left")
        .select(
            "set_id",
            F.coalesce("total_points", F.lit(0)).cast("bigint").alias("total_points"),
            F.coalesce("exact_outliers", F.lit(0)).cast("bigint").alias("exact_outliers"),
            F.coalesce("sure_outliers", F.lit(0)).cast("bigint").alias("sure_outliers"),
            F.coalesce("uncertain_points", F.lit(0)).cast("bigint").alias("uncertain_points"),
            F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
        )
    )
    report.write.parquet(os.path.join(out, "report"))

    listed = points.join(found.drop("w"), ["set_id", "x", "y"])
    order = Window.partitionBy("set_id").orderBy("ball_size", "file_name", "line_no")
    listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(k)).select(
        "set_id", F.col("rank").cast("int").alias("rank"), "file_name", "line_no", "x", "y", "ball_size"
    ).write.parquet(os.path.join(out, "top_outliers"))
    grid.ranked_cells(cells.select("set_id", "i", "j", "size"), k, largest=False).write.parquet(
        os.path.join(out, "smallest_cells")
    )
    return spark.read.parquet(os.path.join(out, "report"))


def kcenter_outlier_run(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    shards: int = 16,
    m: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """k-center job over raw planar point files.

    Points are ordered by (file_name, line_no) and sharded by a hash of it.
    Writes to ``output_dir``: ``rejected_lines``, ``centers`` (set_id,
    center_rank, file_name, line_no, x, y) and ``report`` (set_id,
    total_points, centers, radius, sure_outliers, uncertain_points; the
    counts are null when the radius is 0).  Returns the report.
    """
    _check_center_settings(k, shards, m)
    out = output_dir or work_dir(spark, "kcenter-run")
    parsed = stable(_parsed(spark, tables_dir).where(F.col("dims") == 2))
    return _report_centers(parsed, k, shards, m, out)


def point_folder_kcenter_run(
    spark: SparkSession,
    path: str,
    k: int = 10,
    shards: int = 16,
    m: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """k-center job over a file or folder of plain ``x,y`` text lines.

    All files together are one point set.  Writes the tables of
    :func:`kcenter_outlier_run` to ``output_dir``, with set_id 0, and returns one
    row: total_points, centers (x, y) in the order chosen, radius, sure_outliers and
    uncertain_points.  Without valid lines there are no centers and no radius.
    """
    _check_center_settings(k, shards, m)
    out = output_dir or work_dir(spark, "point-folder-centers")
    report = _report_centers(stable(pf.read_point_csv(spark, path)), k, shards, m, out)
    chosen = spark.read.parquet(os.path.join(out, "centers")).groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("center_rank", F.struct("x", "y").alias("at")))).alias("c")
    )  # at most k rows
    none = F.array().cast("array<struct<x:double,y:double>>")
    only = spark.createDataFrame([(0,)], "set_id bigint")
    return (
        only.join(report.drop("centers"), "set_id", "left")
        .join(chosen, "set_id", "left")
        .select(
            F.coalesce("total_points", F.lit(0)).cast("bigint").alias("total_points"),
            F.coalesce("c.at", none).alias("centers"),
            "radius",
            "sure_outliers",
            "uncertain_points",
        )
    )


def _check_center_settings(k: int, shards: int, m: int) -> None:
    grid.check_count("k", k, 1)
    grid.check_count("shards", shards, 1)
    grid.check_count("m", m, 0)


def _report_centers(parsed: DataFrame, k: int, shards: int, m: int, out: str) -> DataFrame:
    """Write the tables of the k-center jobs to ``out`` and return the written report."""
    spark = parsed.sparkSession
    pf.rejects(parsed).write.parquet(os.path.join(out, "rejected_lines"))

    points = _line_points(parsed)
    keyed = points.select(
        "set_id",
        F.struct("file_name", "line_no").alias("key"),
        F.array("x", "y").alias("coords"),
    )
    _, final = kc.two_round(keyed, k, shards)
    centers = final.select(
        "set_id",
        "center_rank",
        F.col("key.file_name").alias("file_name"),
        F.col("key.line_no").alias("line_no"),
        F.col("coords")[0].alias("x"),
        F.col("coords")[1].alias("y"),
    )
    centers.write.parquet(os.path.join(out, "centers"))
    written = spark.read.parquet(os.path.join(out, "centers")).select(
        "set_id", "center_rank", F.array("x", "y").alias("coords")
    )
    # One row per set: computed once and kept as a local table.
    radii = spark.createDataFrame(
        kc.covering_radius(keyed, written).select("set_id", "centers", "radius").collect(),
        "set_id bigint, centers int, radius double",
    )
    usable = points.select("set_id", "x", "y", F.lit(0).cast("bigint").alias("point_id"))
    counts = grid.approx_outlier_counts(usable, radii.select("set_id", F.col("radius").alias("d")), m)
    totals = points.groupBy("set_id").agg(F.count(F.lit(1)).alias("total_points"))
    report = (
        totals.join(radii, "set_id", "left")
        .join(counts, "set_id", "left")
        .select(
            "set_id",
            "total_points",
            "centers",
            "radius",
            F.when(F.col("radius") > 0, F.col("sure_outliers")).alias("sure_outliers"),
            F.when(F.col("radius") > 0, F.col("uncertain_points")).alias("uncertain_points"),
        )
    )
    report.write.parquet(os.path.join(out, "report"))
    return spark.read.parquet(os.path.join(out, "report"))


OUTLIER_DETECTION_RUN_SQL = (
    _LINES_SQL
    + """,
pts AS (
    SELECT set_id, file_name, line_no, vals[1] AS x, vals[2] AS y
    FROM classified WHERE reason IS NULL AND dims = 2
),
balls AS (
    SELECT a.set_id, a.file_name, a.line_no, count(*) AS ball_size
    FROM pts a JOIN pts b
      ON a.set_id = b.set_id
     AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= CAST('1.0' AS DOUBLE)
    GROUP BY a.set_id, a.file_name, a.line_no
),
cells AS (
    SELECT set_id, CAST(floor(x / (CAST('1.0' AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) AS i,
           CAST(floor(y / (CAST('1.0' AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) AS j, count(*) AS size
    FROM pts GROUP BY ALL
),
blocks AS (
    SELECT a.set_id, a.size,
           sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END) AS n3,
           sum(b.size) AS n7
    FROM cells a JOIN cells b
      ON a.set_id = b.set_id AND b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
    GROUP BY a.set_id, a.i, a.j, a.size
)
SELECT s.set_id,
       coalesce((SELECT count(*) FROM pts p WHERE p.set_id = s.set_id), 0)::BIGINT AS total_points,
       coalesce((SELECT count(*) FROM balls b WHERE b.set_id = s.set_id AND b.ball_size <= 10), 0)::BIGINT
           AS exact_outliers,
       coalesce((SELECT sum(size) FROM blocks c WHERE c.set_id = s.set_id AND c.n7 <= 10), 0)::BIGINT
           AS sure_outliers,
       coalesce((SELECT sum(size) FROM blocks c WHERE c.set_id = s.set_id AND c.n3 <= 10 AND c.n7 > 10), 0)::BIGINT
           AS uncertain_points,
       coalesce((SELECT count(*) FROM classified j WHERE j.set_id = s.set_id AND j.reason IS NOT NULL), 0)::BIGINT
           AS rejected_lines
FROM (SELECT set_id FROM point_sets WHERE dims = 2 AND set_id IN (SELECT set_id FROM point_lines)) s"""
)
