"""Grid approximation and exact outliers: a hand-worked golden, the laws that
tie them together, and DuckDB all-pairs checks on stored tables."""

import pytest

from oracle import check
from rarefield.operators import exact, grid
from rarefield.plans import outliers

# Hand-made points for d = 1, with the cell, block totals and ball worked out.
GOLDEN = [
    # id, x, y, i, j, size, n3, n7, ball
    (1, 0.1, 0.1, 0, 0, 3, 4, 4, 4),
    (2, 0.1, 0.1, 0, 0, 3, 4, 4, 4),
    (3, 0.2, 0.3, 0, 0, 3, 4, 4, 4),
    (4, -0.1, 0.1, -1, 0, 1, 4, 4, 4),
    (5, 5.0, 5.0, 14, 14, 1, 1, 2, 2),
    (6, 6.0, 5.0, 16, 14, 1, 1, 3, 3),
    (7, 7.0, 5.0, 19, 14, 1, 1, 2, 2),
    (8, 20.0, 20.0, 56, 56, 1, 1, 1, 1),
    (9, -10.0, -10.0, -29, -29, 1, 1, 1, 1),
    (10, 30.0, 0.0, 84, 0, 1, 1, 2, 1),
    (11, 31.05, 0.0, 87, 0, 1, 1, 2, 1),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(
        [(g[0], 1, g[1], g[2]) for g in GOLDEN], "point_id bigint, set_id bigint, x double, y double"
    )


def test_golden_cells_and_blocks(golden):
    cells = {(r["point_id"]): (r["i"], r["j"]) for r in grid.assign_cells(golden, 1.0).collect()}
    assert cells == {g[0]: (g[3], g[4]) for g in GOLDEN}
    blocks = {
        (r["i"], r["j"]): (r["size"], r["n3"], r["n7"]) for r in grid.neighborhoods(golden, 1.0).collect()
    }
    for g in GOLDEN:
        assert blocks[(g[3], g[4])] == (g[5], g[6], g[7])


def test_golden_ball_sizes(golden):
    balls = {r["point_id"]: r["ball_size"] for r in exact.ball_sizes(golden, 1.0).collect()}
    assert balls == {g[0]: g[8] for g in GOLDEN}


@pytest.mark.parametrize(
    "m, listed, sure, uncertain",
    [(1, [8, 9, 10, 11], 2, 5), (2, [8, 9, 10, 11, 5, 7], 6, 1)],
)
def test_golden_outliers(golden, m, listed, sure, uncertain):
    top = exact.top_outliers(golden, 1.0, m, 20).orderBy("rank").collect()
    assert [r["point_id"] for r in top] == listed
    counts = grid.approx_outlier_counts(golden, 1.0, m).collect()[0]
    assert (counts["sure_outliers"], counts["uncertain_points"]) == (sure, uncertain)
    total = exact.exact_outlier_count(golden, 1.0, m).collect()[0]
    assert (total["valid_points"], total["outliers"]) == (11, len(listed))


def test_bad_parameters(golden):
    with pytest.raises(ValueError):
        grid.cell_sizes(golden, 0.0)
    with pytest.raises(ValueError):
        grid.approx_outlier_counts(golden, 1.0, -1)
    with pytest.raises(ValueError):
        exact.top_outliers(golden, 1.0, 1, 0)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "point_id bigint, set_id bigint, x double, y double")
    assert exact.exact_outlier_count(empty, 1.0, 3).count() == 0
    assert grid.approx_outlier_counts(empty, 1.0, 3).count() == 0


@pytest.mark.parametrize("d", [0.5, 3.0])
def test_grid_bounds_hold(spark, tiny, d):
    flags = outliers.grid_vs_exact_flags(spark, tiny, d=d, m=5).toPandas()
    assert (flags.n3 <= flags.ball_size).all() and (flags.ball_size <= flags.n7).all()
    assert flags[flags["class"] == "sure"].is_outlier.all()
    assert not flags[flags["class"] == "inlier"].is_outlier.any()


def test_report_law_and_partitioning(spark, tiny):
    rows = outliers.outlier_report(spark, tiny, d=2.0, m=5).collect()
    for r in rows:
        assert r["sure_outliers"] <= r["exact_outliers"] <= r["sure_outliers"] + r["uncertain_points"]
    points = outliers.load_usable_points(spark, tiny)
    a = exact.ball_sizes(points, 2.0).toPandas().sort_values("point_id").reset_index(drop=True)
    b = exact.ball_sizes(points.repartition(13), 2.0).toPandas().sort_values("point_id").reset_index(drop=True)
    assert a.equals(b)


PLANAR = [
    "ball_sizes", "exact_outliers", "exact_outlier_count", "top_outliers", "assign_cells",
    "cell_sizes", "cell_neighborhoods", "classify_points", "approx_outlier_counts",
    "smallest_cells", "largest_cells", "outlier_report", "grid_vs_exact_flags",
    "cell_size_histogram", "resolve_uncertain_points", "invalid_points", "point_set_extent",
]
VECTOR = [
    "vector_ball_sizes", "vector_exact_outliers", "vector_exact_outlier_count",
    "vector_top_outliers", "invalid_vectors",
]


@pytest.mark.parametrize("name", PLANAR + VECTOR)
def test_matches_all_pairs_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, getattr(outliers, name), getattr(outliers, name.upper() + "_SQL"))


def test_sweep_matches_sql(spark, tiny):
    check(spark, tiny, outliers.outlier_parameter_sweep, outliers.OUTLIER_PARAMETER_SWEEP_SQL)


def test_vector_sweep_matches_sql(spark, tiny):
    check(spark, tiny, outliers.vector_outlier_parameter_sweep, outliers.VECTOR_OUTLIER_PARAMETER_SWEEP_SQL)


def test_far_coordinates_keep_their_neighbours(spark):
    rows = [(1, 1e300, 0.1), (2, 1e300, 0.9), (3, -1e300, 0.1), (4, 1.7e308, 0.1), (5, 1.6e308, 0.1), (6, 0.1, 1e300)]
    points = spark.createDataFrame(
        [(k, 1, x, y) for k, x, y in rows], "point_id bigint, set_id bigint, x double, y double"
    )
    balls = {r["point_id"]: r["ball_size"] for r in exact.ball_sizes(points, 1.0).collect()}
    assert balls == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1}
    counts = grid.approx_outlier_counts(points, 1.0, 1).collect()[0]
    assert counts["sure_outliers"] == 4
    assert exact.exact_outlier_count(points, 1.0, 1).collect()[0]["outliers"] == 4
    vectors = points.selectExpr("point_id AS vec_id", "set_id", "2 AS dims", "array(x, y) AS coords")
    balls = {r["vec_id"]: r["ball_size"] for r in exact.vector_ball_sizes(vectors, 1.0).collect()}
    assert balls == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1}


def test_neighbourhoods_shuffle_few_copies_of_a_cell(spark):
    """A cell is gathered with its square and the next ones, not with each of 49 cells."""
    rows = [(1, i, j, i * 100 + j + 1) for i in range(-20, 20) for j in range(-20, 20)]
    cells = spark.createDataFrame(rows, "set_id bigint, i bigint, j bigint, size bigint")
    sizes = {(i, j): n for _, i, j, n in rows}

    def block(i, j, k):
        return sum(sizes.get((i + a, j + b), 0) for a in range(-k, k + 1) for b in range(-k, k + 1))

    found = grid.cell_neighborhoods(cells)
    assert {tuple(r) for r in found.collect()} == {(1, i, j, n, block(i, j, 1), block(i, j, 3)) for _, i, j, n in rows}
    assert "sequence(-3" not in found._jdf.queryExecution().toString()
