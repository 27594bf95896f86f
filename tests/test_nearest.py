"""Critical distances and dense balls against distances between all pairs."""

import numpy as np
import pytest

from oracle import check
from rarefield.operators import exact, nearest
from rarefield.plans import outliers

POINTS = "point_id bigint, set_id bigint, x double, y double"


@pytest.fixture(scope="module")
def crowd(spark):
    """Made-up points: a dense square, strays beside it, repeats and two small sets."""
    draw = np.random.default_rng(4)
    rows = [(1, x, y) for x, y in draw.random((1500, 2)).tolist()]
    rows += [(1, 3.0 + k, 0.5) for k in range(4)] + [(1, 0.5, 0.5)] * 12 + [(1, 8000.0, -7000.0)]
    rows += [(2, -1.0, 4.0)] * 3 + [(3, float(k % 5), float(k // 5)) for k in range(25)]
    rows = [(k, *row) for k, row in enumerate(rows)]
    return spark.createDataFrame(rows, POINTS), rows


def all_distances(rows):
    ids, sets, x, y = (np.array(column) for column in zip(*rows))
    away = np.sqrt((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2)
    return ids, np.where(sets[:, None] == sets, away, np.inf)


@pytest.mark.parametrize("m", [0, 2, 3, 30])
def test_critical_distances_equal_all_pairs(crowd, m):
    points, rows = crowd
    ids, away = all_distances(rows)
    found = {r["point_id"]: r["critical_distance"] for r in nearest.critical_distances(points, m).collect()}
    expected = np.sort(away, axis=1)[:, m]
    assert found == {int(k): None if np.isinf(v) else v for k, v in zip(ids, expected)}


@pytest.mark.parametrize("d", [0.3, 2.5])
def test_dense_balls_equal_all_pairs(crowd, d):
    points, rows = crowd
    ids, away = all_distances(rows)
    sizes = {int(k): int(n) for k, n in zip(ids, (away <= d).sum(axis=1))}
    assert {r["point_id"]: r["ball_size"] for r in exact.ball_sizes(points, d).collect()} == sizes
    few = {r["point_id"]: r["ball_size"] for r in exact.exact_outliers(points, d, 5).collect()}
    assert few == {k: n for k, n in sizes.items() if n <= 5}


def test_no_points(spark):
    assert nearest.critical_distances(spark.createDataFrame([], POINTS), 3).count() == 0


def test_stored_points_match_sql(spark, tiny):
    check(spark, tiny, outliers.critical_distances, outliers.CRITICAL_DISTANCES_SQL)
