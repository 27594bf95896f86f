"""Searches over many small tiles against distances between all pairs."""

import numpy as np
import pytest

from oracle import check
from rarefield.operators import exact, nearest, tiles
from rarefield.plans import outliers

POINTS = "point_id bigint, set_id bigint, x double, y double"


@pytest.fixture(scope="module")
def crowd(spark):
    """Made-up points: two crowds, strays, repeats and a small set."""
    draw = np.random.default_rng(8)
    rows = [(1, x, y) for x, y in np.concatenate([draw.normal(0, 1, (900, 2)), draw.normal(5, 0.2, (600, 2))]).tolist()]
    rows += [(1, 40.0 * k, -30.0) for k in range(6)] + [(1, 0.5, 0.5)] * 12 + [(2, float(k), 0.0) for k in range(9)]
    rows = [(k, *row) for k, row in enumerate(rows)]
    ids, sets, x, y = (np.array(column) for column in zip(*rows))
    away = np.sqrt((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2)
    return spark.createDataFrame(rows, POINTS), np.where(sets[:, None] == sets, away, np.inf)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "_TILE", 100)
    monkeypatch.setattr(tiles, "_SAMPLED", 10)
    monkeypatch.setattr(tiles, "_BOX", 8)


@pytest.mark.parametrize("d", [0.05, 0.7, 6.0])
def test_balls_across_tiles(crowd, small_tiles, d):
    points, away = crowd
    sizes = dict(enumerate((away <= d).sum(axis=1).tolist()))
    few = {k: n for k, n in sizes.items() if n <= 7}
    assert {r["point_id"]: r["ball_size"] for r in exact.ball_sizes(points, d).collect()} == sizes
    assert {r["point_id"]: r["ball_size"] for r in exact.exact_outliers(points, d, 7).collect()} == few
    vectors = points.selectExpr("point_id AS vec_id", "set_id", "2 AS dims", "array(x, y) AS coords")
    assert {r["vec_id"]: r["ball_size"] for r in exact.vector_ball_sizes(vectors, d).collect()} == sizes
    assert {r["vec_id"]: r["ball_size"] for r in exact.vector_exact_outliers(vectors, d, 7).collect()} == few


@pytest.mark.parametrize("m", [0, 10, 150])
def test_critical_distances_across_tiles(crowd, small_tiles, m):
    points, away = crowd
    found = {r["point_id"]: r["critical_distance"] for r in nearest.critical_distances(points, m).collect()}
    expected = np.sort(away, axis=1)[:, m]
    assert found == {k: None if np.isinf(v) else v for k, v in enumerate(expected.tolist())}


def test_only_visits_are_shuffled(crowd, small_tiles):
    """Far fewer rows move than there are neighbours."""
    points, away = crowd
    locs = points.groupBy("set_id", "x", "y").count().selectExpr("set_id", "array(x, y) coords", "count w", "0.7D reach")
    cut = tiles.Tiles(locs)
    assert cut.number > 5
    visits = cut._dealt(locs, "other").count()
    assert 0 < visits < 6 * locs.count() < (away <= 0.7).sum() / 10


@pytest.fixture(scope="module")
def wide(spark):
    """Made-up vectors of five coordinates: a crowd, repeats and strays."""
    draw = np.random.default_rng(3)
    coords = np.concatenate([draw.normal(0, 1, (700, 5)), draw.normal(9, 4, (60, 5)), np.ones((12, 5))])
    gaps = np.sqrt(((coords[:, None] - coords) ** 2).sum(axis=2))
    rows = [(k, 1, 5, c) for k, c in enumerate(coords.tolist())]
    vectors = spark.createDataFrame(rows, "vec_id bigint, set_id bigint, dims int, coords array<double>")
    return vectors, dict(enumerate((gaps <= 1.5).sum(axis=1).tolist()))


def test_wide_vector_balls(wide, small_tiles):
    vectors, sizes = wide
    assert {r["vec_id"]: r["ball_size"] for r in exact.vector_ball_sizes(vectors, 1.5).collect()} == sizes


def test_wide_vector_outlier_count(wide, small_tiles):
    vectors, sizes = wide
    few = sum(n <= 4 for n in sizes.values())
    assert [tuple(r) for r in exact.vector_exact_outlier_count(vectors, 1.5, 4).collect()] == [(1, len(sizes), few)]
    assert exact.vector_exact_outlier_count(vectors, 1.5, 0).first()["outliers"] == 0


def test_crowded_vectors_are_settled_at_home(wide, small_tiles):
    """Vectors with enough neighbours in their tile visit no other, and the rest stay exact."""
    vectors, sizes = wide
    found = {r["vec_id"]: r["ball_size"] for r in exact.vector_exact_outliers(vectors, 1.5, 4).collect()}
    assert found == {k: n for k, n in sizes.items() if n <= 4}


def test_wide_vector_top_outliers(wide, small_tiles):
    vectors, sizes = wide
    top = exact.vector_top_outliers(vectors, 1.5, 4, 9).orderBy("rank").collect()
    assert [(r["ball_size"], r["vec_id"]) for r in top] == sorted((n, k) for k, n in sizes.items() if n <= 4)[:9]


def test_stored_vector_sweep_across_tiles(spark, tiny, small_tiles):
    check(spark, tiny, outliers.vector_outlier_parameter_sweep, outliers.VECTOR_OUTLIER_PARAMETER_SWEEP_SQL)


def test_stored_flags_across_tiles(spark, tiny, small_tiles):
    check(spark, tiny, outliers.grid_vs_exact_flags, outliers.GRID_VS_EXACT_FLAGS_SQL)


@pytest.mark.parametrize("stray", [50.0, 1e9, 1e300])
def test_counts_are_exact_at_the_border(stray):
    """Many pairs lie at distance 5 exactly, and a stray far away makes products inexact."""
    coords = np.array([(x, y, 0.0) for x in range(30) for y in range(30)] + [(stray, 0.0, 0.0)])
    w = np.arange(len(coords)) % 3 + 1
    with np.errstate(over="ignore"):
        near = np.sqrt(((coords[:, None] - coords) ** 2).sum(axis=2)) <= 5.0
    found = tiles.within(tiles.Tile(coords, w), coords, np.full(len(coords), 5.0), None)
    assert found.tolist() == (near @ w).tolist()


def test_closest_boxes_settle_a_crowd(monkeypatch):
    """Locations with enough neighbours nearby are not compared with all others in reach."""
    coords = np.random.default_rng(5).normal(0, 1, (6000, 4))
    tile, compared, count = tiles.Tile(coords, np.ones(6000, dtype=np.int64)), [], tiles.Tile.count

    def counted(self, block, boxes, reach):
        compared.append(len(block) * self.sizes[boxes].sum())
        return count(self, block, boxes, reach)

    monkeypatch.setattr(tiles.Tile, "count", counted)
    reach = np.full(len(coords), 1.5)
    every = tiles.within(tile, coords, reach, None)
    whole = sum(compared)
    compared.clear()
    some = tiles.within(tile, coords, reach, 5)
    assert sum(compared) < whole / 4
    assert np.array_equal(some[every <= 5], every[every <= 5]) and (some[every > 5] > 5).all()


def test_boxes_of_wide_vectors_are_thin(monkeypatch):
    """With many coordinates, most locations of a tile are still out of reach of a block."""
    coords = np.random.default_rng(6).normal(0, 22, (20_000, 8))
    tile, compared, count = tiles.Tile(coords, np.ones(20_000, dtype=np.int64)), [], tiles.Tile.count

    def counted(self, block, boxes, reach):
        compared.append(len(block) * self.sizes[boxes].sum())
        return count(self, block, boxes, reach)

    monkeypatch.setattr(tiles.Tile, "count", counted)
    found = tiles.within(tile, coords, np.full(20_000, 5.0), 10)
    assert sum(compared) < 20_000**2 / 5
    some = slice(0, 20_000, 100)
    near = np.sqrt(((coords[some, None] - coords) ** 2).sum(axis=2)) <= 5.0
    assert np.array_equal(found[some], near.sum(axis=1))


def test_join_of_vectors_sorts_by_hash(wide):
    """Whole vectors are compared only where their hashes are equal."""
    vectors, _ = wide
    plan = exact.vector_top_outliers(vectors, 1.5, 4, 9)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [key#" in plan


@pytest.mark.parametrize("enough", [0, 4, 60])
def test_several_distances_in_one_search(wide, small_tiles, enough):
    vectors, _ = wide
    locs = exact.vector_weights(vectors).localCheckpoint()
    ds = (0.5, 1.5, 4.0)
    found = exact.vector_location_ball_sizes(locs, ds, enough).collect()
    sizes = {(r["d"], tuple(r["coords"])): (r["w"], r["ball_size"]) for r in found}
    assert len(sizes) == len(found)
    expected = {}
    for d in ds:
        for r in exact.vector_location_ball_sizes(locs, d).where(f"ball_size <= {enough}").collect():
            expected[d, tuple(r["coords"])] = r["w"], r["ball_size"]
    assert sizes == expected
