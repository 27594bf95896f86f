"""Grid approximation of distance-based outliers.

The plane is cut into square cells of side ``d / (2*sqrt(2))``, so a cell's
diagonal is ``d/2``.  Every point of the 3x3 block around a point's cell lies
within ``d`` of it, and nothing farther than the 7x7 block can.  Hence, with
``n3`` and ``n7`` the point totals of those blocks,
``n3 <= |B(p, d)| <= n7``: a cell with ``n7 <= m`` holds only outliers, a
cell with ``n3 > m`` holds none, and the rest are uncertain.

All operators take usable points ``(point_id, set_id, x, y)`` and a
threshold ``d`` that is either one number or a DataFrame ``(set_id, d)``
giving each set its own threshold.  Sets never interact.

Plan shape: one projection, one hash aggregate per cell (partial aggregation
runs before the shuffle), and one more that gathers the cells in squares, in
which the neighbourhoods are summed.  Only cells, never points, are shuffled
after the first aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Union

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefield.functions.columns import CELL_SIDE_DIVISOR

Threshold = Union[float, int, DataFrame]

SURE = "sure"
UNCERTAIN = "uncertain"
INLIER = "inlier"


def check_distance(d: Threshold) -> None:
    if isinstance(d, DataFrame):
        return
    if not float(d) > 0.0 or float(d) == float("inf"):
        raise ValueError(f"distance threshold d must be a finite number > 0, got {d!r}")


def check_count(name: str, value: int, low: int) -> None:
    if int(value) != value or value < low:
        raise ValueError(f"{name} must be an integer >= {low}, got {value!r}")


# A per-set threshold table is gathered and broadcast when it has at most
# this many rows.
_BROADCAST_THRESHOLD_ROWS = 100_000


def with_threshold(points: DataFrame, d: Threshold) -> DataFrame:
    """Attach the threshold as column ``_d``.

    A per-set threshold table has one row per set.  When it is small it is
    computed once, gathered and broadcast, so the points are never shuffled by
    set_id (one set may hold a large share of them); a larger table is joined
    normally and left to adaptive execution.  Sets without a positive
    threshold drop out.
    """
    if isinstance(d, DataFrame):
        per_set = d.select(
            F.col("set_id").cast("bigint").alias("set_id"), F.col("d").cast("double").alias("_d")
        ).where(F.col("_d") > 0)
        rows = per_set.limit(_BROADCAST_THRESHOLD_ROWS + 1).collect()
        if len(rows) <= _BROADCAST_THRESHOLD_ROWS:
            small = points.sparkSession.createDataFrame(rows, "set_id bigint, _d double")
            return points.join(F.broadcast(small), "set_id")
        return points.join(per_set, "set_id")
    check_distance(d)
    return points.withColumn("_d", F.lit(float(d)))


# From this index on, neighbouring doubles lie more than a thousand cells apart.
FAR_CELL = 2**62


def cell_index(coord: F.Column, side: F.Column) -> F.Column:
    """Cell index along one axis, rounding towards minus infinity.

    Coordinates too far out for an index of their own get a hashed one beyond
    ``FAR_CELL``: equal coordinates share it, different ones are never
    neighbours, and adding a neighbour's offset cannot overflow.
    """
    index = coord / side
    hashed = F.xxhash64(coord).bitwiseAND(F.lit(2**61 - 1)) + F.lit(FAR_CELL)
    return (
        F.when(index >= float(FAR_CELL), hashed)
        .when(index <= -float(FAR_CELL), -hashed)
        .otherwise(F.floor(index).cast("bigint"))
    )


def cell_of(coord: str, side: F.Column) -> F.Column:
    return cell_index(F.col(coord), side)


def assign_cells(points: DataFrame, d: Threshold) -> DataFrame:
    """Cell (i, j) of every usable point: (point_id, set_id, i, j)."""
    with_d = with_threshold(points, d)
    side = F.col("_d") / F.lit(CELL_SIDE_DIVISOR)
    return with_d.select(
        "point_id",
        "set_id",
        cell_of("x", side).alias("i"),
        cell_of("y", side).alias("j"),
    )


def cell_sizes(points: DataFrame, d: Threshold) -> DataFrame:
    """Points per non-empty cell: (set_id, i, j, size)."""
    return assign_cells(points, d).groupBy("set_id", "i", "j").agg(
        F.count(F.lit(1)).alias("size")
    )


# Cells along the side of the squares in which neighbourhoods are summed, with the rim of
# three cells that the outermost 7x7 blocks reach.
_SQUARE = 16
_RIMMED = _SQUARE + 6


def _block_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set_id, i, j, size, n3, n7) of the cells of each square, whose rim is given as well."""
    for batch in batches:
        cells = batch["cells"]
        square = cells.value_parent_indices().to_numpy()
        i, j, size = (column.to_numpy() for column in cells.flatten().flatten())
        low_i, low_j = (batch[c].to_numpy()[square] * _SQUARE - 3 for c in ("si", "sj"))
        row, column = i - low_i, j - low_j
        sizes = np.zeros((batch.num_rows, _RIMMED, _RIMMED), dtype=np.int64)
        sizes[square, row, column] = size
        own = (np.minimum(row, column) >= 3) & (np.maximum(row, column) < _SQUARE + 3)
        at = square[own], row[own] - 3, column[own] - 3
        n7 = sliding_window_view(sliding_window_view(sizes, 7, 1).sum(-1), 7, 2).sum(-1)[at]
        inner = sizes[:, 2:-2, 2:-2]
        n3 = sliding_window_view(sliding_window_view(inner, 3, 1).sum(-1), 3, 2).sum(-1)[at]
        sets = batch["set_id"].take(pa.array(square[own]))
        columns = [sets, *(pa.array(c) for c in (i[own], j[own], size[own], n3, n7))]
        yield pa.RecordBatch.from_arrays(columns, names=["set_id", "i", "j", "size", "n3", "n7"])


def cell_neighborhoods(cells: DataFrame) -> DataFrame:
    """Size, n3 and n7 of every non-empty cell.

    Takes (set_id, i, j, size) and returns (set_id, i, j, size, n3, n7).
    The cells are gathered in squares, each with the rim of cells around it, so a
    cell is shuffled once or, near an edge, with up to three neighbouring squares.
    """
    bits = _SQUARE.bit_length() - 1

    def squares(index: str) -> F.Column:
        ends = F.array(*[F.shiftright(F.col(index) + F.lit(k), bits) for k in (-3, 3)])
        return F.explode(F.array_distinct(ends))

    return (
        cells.select("set_id", "i", "j", F.col("size").cast("bigint").alias("size"))
        .withColumn("si", squares("i"))
        .withColumn("sj", squares("j"))
        .groupBy("set_id", "si", "sj")
        .agg(F.collect_list(F.struct("i", "j", "size")).alias("cells"))
        .mapInArrow(_block_sums, "set_id bigint, i bigint, j bigint, size bigint, n3 bigint, n7 bigint")
    )


def neighborhoods(points: DataFrame, d: Threshold) -> DataFrame:
    """Cell neighbourhoods straight from usable points."""
    return cell_neighborhoods(cell_sizes(points, d))


def cell_class(m_col: F.Column) -> F.Column:
    return (
        F.when(F.col("n7") <= m_col, F.lit(SURE))
        .when(F.col("n3") <= m_col, F.lit(UNCERTAIN))
        .otherwise(F.lit(INLIER))
    )


def classify_cells(cells: DataFrame, m: int) -> DataFrame:
    """Add the class of each cell given its n3 and n7."""
    check_count("m", m, 0)
    return cells.withColumn("class", cell_class(F.lit(int(m))))


def classify_points(points: DataFrame, d: Threshold, m: int) -> DataFrame:
    """Class of every usable point: (point_id, set_id, i, j, class)."""
    check_count("m", m, 0)
    cells = classify_cells(neighborhoods(points, d), m).select(
        "set_id", "i", "j", "class"
    )
    return assign_cells(points, d).join(cells, ["set_id", "i", "j"]).select(
        "point_id", "set_id", "i", "j", "class"
    )


def outlier_counts_from_cells(cells: DataFrame, m: int) -> DataFrame:
    """(set_id, total_points, sure_outliers, uncertain_points) from neighbourhoods."""
    check_count("m", m, 0)
    mm = F.lit(int(m))
    return cells.groupBy("set_id").agg(
        F.sum("size").alias("total_points"),
        F.coalesce(F.sum(F.when(F.col("n7") <= mm, F.col("size"))), F.lit(0)).alias(
            "sure_outliers"
        ),
        F.coalesce(
            F.sum(
                F.when((F.col("n3") <= mm) & (F.col("n7") > mm), F.col("size"))
            ),
            F.lit(0),
        ).alias("uncertain_points"),
    )


def approx_outlier_counts(points: DataFrame, d: Threshold, m: int) -> DataFrame:
    """Sure and uncertain point counts per set: (set_id, sure_outliers, uncertain_points)."""
    return outlier_counts_from_cells(neighborhoods(points, d), m).select(
        "set_id", "sure_outliers", "uncertain_points"
    )


def ranked_cells(cells: DataFrame, k: int, largest: bool) -> DataFrame:
    """First k cells per set by size (ascending, or descending), then i, j.

    The window sorts only cells, and a filter on the rank lets Spark keep a
    per-partition top-k before the sort.
    """
    check_count("k", k, 1)
    size_order = F.col("size").desc() if largest else F.col("size").asc()
    w = Window.partitionBy("set_id").orderBy(size_order, F.col("i"), F.col("j"))
    return (
        cells.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(k))
        .select("set_id", F.col("rank").cast("int").alias("rank"), "i", "j", "size")
    )


def smallest_cells(points: DataFrame, d: Threshold, k: int) -> DataFrame:
    return ranked_cells(cell_sizes(points, d), k, largest=False)


def largest_cells(points: DataFrame, d: Threshold, k: int) -> DataFrame:
    return ranked_cells(cell_sizes(points, d), k, largest=True)


def cell_size_histogram(points: DataFrame, d: Threshold) -> DataFrame:
    """(set_id, size, cells, points): how many cells, and points, have each size."""
    return (
        cell_sizes(points, d)
        .groupBy("set_id", "size")
        .agg(F.count(F.lit(1)).alias("cells"))
        .select(
            "set_id", "size", "cells", (F.col("cells") * F.col("size")).alias("points")
        )
    )
