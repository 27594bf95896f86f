"""Neighbour searches in tiles: each set is cut into regions of about equally many locations.

A location is compared with the others of its tile, and visits those tiles that its
search reaches across the border.  A task holds one tile and answers visitors batch
by batch, so neither a crowded area nor a large set has to fit into memory.  What is
shuffled are the locations and the few visits at the borders, never pairs.

Within a tile the locations are ordered in small boxes.  Boxes out of reach are
skipped and boxes wholly within reach are counted without a look at their locations.
Distances are rounded alike for boxes and locations, so these shortcuts are exact.

Locations are (set_id, coords, w): distinct coordinates and how many points sit there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Locations of a tile, and of a box within it.
_TILE = 20_000
_BOX = 48
# Locations that are counted at once.
_BLOCK = 200
# Axes along which boxes are cut.
_CUT = 3
# Boxes whose locations are compared with a block at once.
_LOT = 25
# A search for enough neighbours pauses after so many of the closest boxes.
_CLOSEST = (4, 20, 100)
# Up to this part of all pairs, those within reach are measured one by one.
_FEW = 0.01
# Locations of a tile among those that the borders are laid by.
_SAMPLED = 64

_ROW = "set_id bigint, tile int, visits boolean, coords array<double>, w bigint, reach double"

# A tile's number, or (axis, border, tree below the border, tree from the border on).
Tree = int | tuple


def _halves(coords: np.ndarray) -> tuple[int, float] | None:
    """The axis along which most of the locations spread widest, and its middle."""
    ordered = np.sort(coords, axis=0)
    n = len(ordered)
    with np.errstate(over="ignore"):
        spread = ordered[n - 1 - n // 10] - ordered[n // 10]
        if not spread.any():
            spread = ordered[-1] - ordered[0]
    axis = int(np.argmax(spread))
    along = ordered[:, axis]
    later = along[along > along[0]]
    return (axis, float(max(along[n // 2], later[0]))) if len(later) else None


def _tree(coords: np.ndarray, numbers: Iterator[int]) -> Tree:
    cut = _halves(coords) if len(coords) > _SAMPLED else None
    if cut is None:
        return next(numbers)
    above = coords[:, cut[0]] >= cut[1]
    return *cut, _tree(coords[~above], numbers), _tree(coords[above], numbers)


def _reached(tree: Tree, coords: np.ndarray, reach: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
    """(tile, rows): the locations that come within ``reach`` of each tile."""
    if isinstance(tree, int):
        yield tree, rows
        return
    axis, border, below, above = tree
    at, far = coords[rows, axis], reach[rows]
    for side, there in ((below, at - far < border), (above, at + far >= border)):
        if there.any():
            yield from _reached(side, coords, reach, rows[there])


def _positions(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Coordinates of rows of one set, one line each."""
    coords = rows["coords"]
    if isinstance(coords, pa.ChunkedArray):
        coords = coords.combine_chunks()
    return coords.flatten().to_numpy().reshape(rows.num_rows, -1)


def _distance(gaps: Iterable[np.ndarray]) -> np.ndarray:
    """Euclidean length of differences given axis by axis, which are overwritten."""
    total = None
    with np.errstate(over="ignore"):
        for gap in gaps:
            gap *= gap
            total = gap if total is None else np.add(total, gap, out=total)
    return np.sqrt(total, out=total)


def _boxes(coords: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Row numbers in groups of up to ``size`` close locations.

    Only the few axes with the widest spread are cut.  Boxes halved once along each of many axes
    would all touch one another; boxes that are thin along some of them leave most others out of reach.
    """
    axes = np.arange(coords.shape[1])
    if len(axes) > _CUT and len(coords) > size:
        tenth = len(coords) // 10
        ordered = np.partition(coords, [tenth, len(coords) - 1 - tenth], axis=0)
        with np.errstate(over="ignore"):
            axes = np.argsort(ordered[tenth] - ordered[len(coords) - 1 - tenth])[:_CUT]
    return _parts(coords[:, axes], np.arange(len(coords)), size)


def _parts(there: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    if len(rows) <= size:
        yield rows
        return
    with np.errstate(over="ignore"):
        axis = int(np.argmax(there.max(axis=0) - there.min(axis=0)))
    order = np.argpartition(there[:, axis], len(rows) // 2)
    for half in np.split(order, [len(rows) // 2]):
        yield from _parts(there[half], rows[half], size)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Tile:
    """The locations of one tile, ordered in boxes."""

    def __init__(self, coords: np.ndarray, w: np.ndarray):
        boxes = list(_boxes(coords, _BOX))
        order = np.concatenate(boxes)
        self.sizes = np.array([len(box) for box in boxes])
        starts = np.cumsum(self.sizes) - self.sizes
        self.axes, self.w = np.ascontiguousarray(coords[order].T), w[order]
        self.low = np.minimum.reduceat(self.axes, starts, axis=1)
        self.high = np.maximum.reduceat(self.axes, starts, axis=1)
        self.weights = np.add.reduceat(self.w, starts)
        self.starts = starts
        with np.errstate(over="ignore"):
            squares = (self.axes * self.axes).sum(axis=0)
            self.factors = np.column_stack([-2.0 * self.axes.T, np.ones(len(squares)), squares])
        self.widest = squares.max()

    def bounds(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest distance that locations of each box can have from those of a block."""
        low, high = block.min(axis=0)[:, None], block.max(axis=0)[:, None]
        with np.errstate(over="ignore"):
            before, behind = self.low - high, low - self.high
            near = np.maximum(np.maximum(before, behind), 0.0)
            far = np.maximum(-before, -behind)
        return _distance(near), _distance(far)

    def distances(self, block: np.ndarray, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances of a block's locations from those in the chosen boxes, and these' weights."""
        chosen = np.flatnonzero(np.repeat(boxes, self.sizes))
        with np.errstate(over="ignore"):
            gaps = (block[:, k, None] - axis[chosen] for k, axis in enumerate(self.axes))
            return _distance(gaps), self.w[chosen]

    def count(self, block: np.ndarray, boxes: np.ndarray, reach: float) -> np.ndarray:
        """Points in the boxes, given by number, within ``reach`` of each location of a block.

        Products of matrices give the squares of all distances, but for a rounding error below
        ``slack``.  Pairs that are so close to the border are measured one by one.
        """
        found = np.zeros(len(block))
        with np.errstate(over="ignore", invalid="ignore"):
            squares = (block * block).sum(axis=1)
            slack = 8 * self.factors.shape[1] * np.finfo(float).eps * (squares.max() + self.widest + reach * reach)
            low, high = reach * reach - slack, reach * reach + slack
            factors = np.column_stack([block, squares, np.ones(len(block))])
            for lot in np.split(boxes, range(_LOT, len(boxes), _LOT)):
                chosen = _ranges(self.starts[lot], self.sizes[lot])
                away = factors @ self.factors[chosen].T
                close = away <= high if np.isfinite(high) else np.ones(away.shape, dtype=bool)
                n_close = np.count_nonzero(close)
                if not n_close:
                    continue
                w = self.w[chosen].astype(np.float64)
                if n_close > _FEW * close.size:
                    sure = away <= low
                    found += sure @ w
                    close ^= sure
                # Few of the rows have such pairs, so that most need no second look.
                rows = np.flatnonzero(close.any(axis=1))
                row, there = np.nonzero(close[rows])
                row = rows[row]
                gaps = (block[row, k] - axis[chosen[there]] for k, axis in enumerate(self.axes))
                near = _distance(gaps) <= reach
                found += np.bincount(row[near], w[there[near]], minlength=len(block))
        return found.astype(np.int64)


def within(tile: Tile, coords: np.ndarray, reach: np.ndarray, enough: int | None) -> np.ndarray:
    """Points of a tile within ``reach``, which is the same for all.  More than ``enough`` need not be exact."""
    found = np.zeros(len(coords), dtype=np.int64)
    for rows in _boxes(coords, _BLOCK):
        near, far = tile.bounds(coords[rows])
        inside = far <= reach[0]
        found[rows] = tile.weights[inside].sum()
        boxes = np.flatnonzero((near <= reach[0]) & ~inside)
        if enough is None:
            lots = [boxes]
        else:  # The closest boxes settle most locations of a crowd.
            lots = np.split(boxes[np.argsort(far[boxes])], _CLOSEST)
        for lot in lots:
            if enough is not None:
                rows = rows[found[rows] <= enough]
            if len(rows) and len(lot):
                found[rows] += tile.count(coords[rows], np.sort(lot), reach[0])
    return found


def nearest(tile: Tile, coords: np.ndarray, reach: np.ndarray, m: int) -> Iterator[tuple]:
    """(rows, distances, weights) of the ``m + 1`` nearest locations of a tile, in order.

    Locations beyond ``reach`` may be missing.
    """
    for rows in _boxes(coords, _BOX):
        block = coords[rows]
        near, far = tile.bounds(block)
        # The nearest boxes with more than m points bound the search for the whole block.
        order = np.argsort(far)
        full = np.flatnonzero(np.cumsum(tile.weights[order]) > m)
        bound = reach[rows].max()
        if len(full) and far[order[full[0]]] < bound:
            bound = far[order[full[0]]]
            closest = np.zeros(len(far), dtype=bool)
            closest[order[: full[0] + 1]] = True
            distance, _ = tile.distances(block, closest)
            if distance.shape[1] > m:
                bound = np.partition(distance, m, axis=1)[:, m].max()
        distance, w = tile.distances(block, near <= bound)
        if len(w) > m + 1:
            first = np.argpartition(distance, m, axis=1)[:, : m + 1]
            distance, w = np.take_along_axis(distance, first, axis=1), w[first]
        else:
            w = np.broadcast_to(w, distance.shape)
        order = np.argsort(distance, axis=1)
        yield rows, np.take_along_axis(distance, order, axis=1), np.take_along_axis(w, order, axis=1)


class Tiles:
    """The tiles of all sets of a table of locations."""

    def __init__(self, locs: DataFrame):
        # The borders follow a part of the locations; where they run changes no result.
        part = F.pmod(F.xxhash64("set_id", "coords"), F.lit(_TILE // _SAMPLED)) == 0
        sample = locs.where(part).select("set_id", "coords").toArrow()
        sets = sample["set_id"].to_numpy()
        self.trees: dict[int, Tree] = {}
        self.number = 1
        for set_id in np.unique(sets).tolist():
            numbers = count()
            self.trees[set_id] = _tree(_positions(sample.filter(pa.array(sets == set_id))), numbers)
            self.number += next(numbers)
        self.locs = locs

    def _dealt(self, rows: DataFrame, to: str) -> DataFrame:
        """Each location in its own tile (``home``) or as a visitor in those within its ``reach``.

        Visits go to the ``other`` tiles, to ``all``, or from the ``border`` to all: from
        locations that reach other tiles as well.
        """
        trees = self.trees

        def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = batch["set_id"].to_numpy()
                for set_id in np.unique(sets).tolist():
                    mine = batch.filter(pa.array(sets == set_id))
                    coords, every = _positions(mine), np.arange(mine.num_rows)
                    tree, home = trees.get(set_id, 0), np.zeros(mine.num_rows, dtype=np.int32)
                    for tile, there in _reached(tree, coords, np.zeros(len(every)), every):
                        home[there] = tile
                    dealt = [(home, every)]
                    if to != "home":
                        reached = _reached(tree, coords, mine["reach"].to_numpy(), every)
                        dealt = [(np.full(len(there), tile, dtype=np.int32), there) for tile, there in reached]
                    if dealt:
                        tiles, there = (np.concatenate(column) for column in zip(*dealt))
                        if to == "other":
                            kept = tiles != home[there]
                        elif to == "border":
                            kept = np.bincount(there)[there] > 1
                        else:
                            kept = slice(None)
                        tiles, there = tiles[kept], there[kept]
                        out = mine.take(pa.array(there))
                        yield pa.RecordBatch.from_arrays(
                            [out["set_id"], pa.array(tiles), pa.array(np.full(len(there), to != "home")),
                             out["coords"], out["w"], out["reach"]],
                            names=["set_id", "tile", "visits", "coords", "w", "reach"],
                        )

        return rows.select("set_id", "coords", "w", "reach").mapInArrow(deal, _ROW)

    def search(
        self,
        answer: Callable[[Tile, np.ndarray, np.ndarray], dict[str, pa.Array]],
        schema: str,
        home: DataFrame | None = None,
        away: DataFrame | None = None,
        to: str = "other",
    ) -> DataFrame:
        """Answers to locations (set_id, coords, w, reach) from the tiles.

        ``home``, when given, is the whole table and asks in its own tiles; ``away`` asks in
        tiles within its reach: the ``other`` ones, ``all``, or all for those at a ``border``.
        ``answer`` gets a tile, coordinates and reaches, and returns the columns of ``schema``
        that follow set_id, coords and w.
        """
        asked = home is not None
        rows = self._dealt(home if asked else self.locs.withColumn("reach", F.lit(0.0)), "home")
        if away is not None:
            rows = rows.unionByName(self._dealt(away, to))

        def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                if batch.num_rows:
                    keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("set_id", "tile", "visits")])
                    starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
                    for start, end in zip(starts, starts[1:]):
                        yield *keys[:, start].tolist(), batch.slice(start, end - start)

        def answered(tile: Tile, rows: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch]:
            columns = {name: rows[name] for name in ("set_id", "coords", "w")}
            columns |= answer(tile, _positions(rows), rows["reach"].to_numpy())
            yield from pa.table(columns).to_batches()

        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, of_tile in groupby(runs(batches), key=lambda run: run[:2]):
                tile = None
                for visits, parts in groupby(of_tile, key=lambda run: run[2]):
                    if not visits:
                        own = pa.Table.from_batches([part[3] for part in parts])
                        tile = Tile(_positions(own), own["w"].to_numpy())
                        if asked:
                            yield from answered(tile, own)
                    elif tile is not None:
                        for part in parts:
                            yield from answered(tile, part[3])

        # As many partitions as tiles, up to a number that keeps all cores busy: the work of a
        # tile is more than its few bytes tell.
        usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitions = min(self.number + len(self.trees), max(4 * usual, self.number // 8))
        return (
            rows.repartition(partitions, "set_id", "tile")
            .sortWithinPartitions("set_id", "tile", "visits")
            .mapInArrow(work, f"set_id bigint, coords array<double>, w bigint, {schema}")
        )
