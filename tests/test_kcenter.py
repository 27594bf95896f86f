"""Farthest-first traversal against a brute-force NumPy traversal, the
hand-worked golden, and the laws of the two-round method."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rarefield.operators import kcenter as kc
from rarefield.plans import kcenter as plans


def brute_traversal(ids, coords, k):
    order = np.argsort(ids, kind="stable")
    ids, coords = ids[order], coords[order]
    chosen, added = [0], [None]
    nearest = np.sqrt(((coords - coords[0]) ** 2).sum(1))
    radii = []
    while True:
        r = nearest.max()
        radii.append(r)
        if r <= 0 or len(chosen) >= k:
            break
        i = int(np.flatnonzero(nearest == r)[0])
        chosen.append(i)
        added.append(r)
        nearest = np.minimum(nearest, np.sqrt(((coords - coords[i]) ** 2).sum(1)))
    return [int(ids[c]) for c in chosen], added, radii, nearest


def usable_points(tables_dir):
    return duckdb.sql(
        f"SELECT point_id, set_id, x + 0.0 AS x, y + 0.0 AS y FROM '{tables_dir}/points.parquet' "
        "WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)"
    ).df()


def test_golden(spark):
    pts = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 10.0, 0.0), (4, 10.0, 1.0), (5, 0.0, 8.0), (6, 5.0, 4.0)],
        "key bigint, x double, y double",
    ).select(F.lit(1).cast("bigint").alias("set_id"), "key", F.array("x", "y").alias("coords"))
    trav = kc.farthest_first(pts, ["set_id"], 3)
    assert [c[0] for c in trav.centers[(1,)]] == [1, 4, 5]
    assert trav.radii[(1,)][-1] == pytest.approx(34 ** 0.5, abs=1e-12)


def test_degenerate_groups(spark):
    same = spark.createDataFrame(
        [(1, 7, 2.0, 2.0), (1, 3, 2.0, 2.0), (2, 5, 0.0, 0.0)], "set_id bigint, key bigint, x double, y double"
    ).select("set_id", "key", F.array("x", "y").alias("coords"))
    trav = kc.farthest_first(same, ["set_id"], 4)
    assert [c[0] for c in trav.centers[(1,)]] == [3]
    assert trav.radii[(1,)] == [0.0]
    with pytest.raises(ValueError):
        kc.farthest_first(same, ["set_id"], 0)


def test_traversal_matches_brute_force(spark, tiny):
    got = plans.farthest_first_centers(spark, tiny, k=6).toPandas()
    profile = plans.traversal_radius_profile(spark, tiny, k=6).toPandas()
    nearest = plans.nearest_center(spark, tiny, k=6).toPandas()
    pts = usable_points(tiny)
    for set_id, g in pts.groupby("set_id"):
        ids, added, radii, dist = brute_traversal(g.point_id.values, g[["x", "y"]].values, 6)
        mine = got[got.set_id == set_id].sort_values("center_rank")
        assert list(mine.point_id) == ids
        assert np.allclose(mine.added_distance.fillna(-1).values, [-1 if a is None else a for a in added])
        prof = profile[profile.set_id == set_id].sort_values("centers")
        assert list(prof.radius) == radii
        mine_near = nearest[nearest.set_id == set_id].set_index("point_id").distance
        order = np.argsort(g.point_id.values, kind="stable")
        assert np.allclose(mine_near.loc[g.point_id.values[order]].values, dist)


def test_two_round_laws(spark, tiny):
    one = plans.kcenter_centers(spark, tiny, k=5, shards=1).toPandas()
    fft = plans.farthest_first_centers(spark, tiny, k=5).toPandas()
    assert one.sort_values(["set_id", "center_rank"]).point_id.tolist() == fft.sort_values(
        ["set_id", "center_rank"]
    ).point_id.tolist()
    coreset = plans.kcenter_coreset(spark, tiny, k=5, shards=4).toPandas()
    assert (coreset.groupby(["set_id", "shard"]).size() <= 5).all()
    radius = plans.covering_radius(spark, tiny, k=5, shards=4).toPandas().set_index("set_id")
    centers = plans.kcenter_centers(spark, tiny, k=5, shards=4).toPandas()
    pts = usable_points(tiny)
    for set_id, g in pts.groupby("set_id"):
        c = centers[centers.set_id == set_id][["x", "y"]].values
        assert len(c) == len({tuple(v) for v in c}) <= 5
        d = np.sqrt(((g[["x", "y"]].values[:, None, :] - c[None, :, :]) ** 2).sum(2)).min(1)
        assert radius.loc[set_id, "radius"] == pytest.approx(d.max(), rel=1e-12)
        _, _, radii, _ = brute_traversal(g.point_id.values, g[["x", "y"]].values, 5)
        assert radius.loc[set_id, "radius"] >= radii[-1] / 2 - 1e-9


def test_cluster_sizes_cover_all_points(spark, tiny):
    sizes = plans.center_cluster_sizes(spark, tiny, k=4).toPandas()
    pts = usable_points(tiny)
    assert sizes.groupby("set_id").members.sum().to_dict() == pts.groupby("set_id").size().to_dict()


def test_vectors_match_brute_force(spark, tiny):
    got = plans.vector_farthest_first(spark, tiny, k=4).toPandas()
    radius = plans.vector_covering_radius(spark, tiny, k=4).toPandas().set_index("set_id")
    vec = duckdb.sql(
        f"SELECT v.vec_id, v.set_id, v.coords FROM '{tiny}/vectors.parquet' v "
        f"JOIN '{tiny}/point_sets.parquet' s USING (set_id) WHERE v.coords IS NOT NULL "
        "AND len(v.coords) = s.dims "
        "AND list_bool_and(list_transform(v.coords, lambda e: e IS NOT NULL AND isfinite(e)))"
    ).df()
    for set_id, g in vec.groupby("set_id"):
        coords = np.stack(g.coords.values)
        ids, _, radii, dist = brute_traversal(g.vec_id.values, coords, 4)
        assert got[got.set_id == set_id].sort_values("center_rank").vec_id.tolist() == ids
        assert radius.loc[set_id, "radius"] == pytest.approx(radii[-1], rel=1e-12)
        order = np.argsort(g.vec_id.values, kind="stable")
        far = g.vec_id.values[order][int(np.flatnonzero(dist == dist.max())[0])]
        assert radius.loc[set_id, "farthest_vec_id"] == far


def in_order(group):
    group = group.sort_values("key")
    return group.key.to_numpy(), np.stack(group.coords.to_numpy())


def two_round_centers(group, k):
    """Keys and coordinates of the traversal over the centers of all shards."""
    chosen = []
    for _, shard in group.groupby("shard"):
        chosen += brute_traversal(*in_order(shard), k)[0]
    union = group[group.key.isin(chosen)]
    keys = brute_traversal(*in_order(union), k)[0]
    return keys, np.stack(union.set_index("key").coords.loc[keys].to_numpy())


def distances(coords, centers):
    return np.sqrt(((coords[:, None, :] - centers[None, :, :]) ** 2).sum(2))


def keyed_rows(df, shards):
    return df.select("set_id", "key", "coords", kc.shard_of(F.col("key"), shards).alias("shard")).toPandas()


def test_vector_centers_match_brute_force(spark, tiny):
    final = plans.vector_kcenter_centers(spark, tiny, k=4, shards=3).toPandas()
    nearest = plans.vector_nearest_center(spark, tiny, k=4).toPandas().set_index("vec_id")
    for set_id, group in keyed_rows(plans._vectors(spark, tiny), 3).groupby("set_id"):
        mine = final[final.set_id == set_id].sort_values("center_rank")
        assert list(mine.vec_id) == two_round_centers(group, 4)[0]
        keys, coords = in_order(group)
        centers = coords[np.searchsorted(keys, brute_traversal(keys, coords, 4)[0])]
        away = distances(coords, centers)
        assert np.allclose(nearest.loc[keys].distance, away.min(1))
        assert list(nearest.loc[keys].center_rank) == list(away.argmin(1) + 1)


def test_outlier_counts_at_the_covering_radius(spark, tiny):
    grid_counts = plans.kcenter_outlier_counts(spark, tiny, k=6, shards=3, m=5).toPandas().set_index("set_id")
    exact_counts = plans.kcenter_exact_outlier_count(spark, tiny, k=6, m=5).toPandas().set_index("set_id")
    for set_id, group in keyed_rows(plans._points(spark, tiny), 3).groupby("set_id"):
        keys, coords = in_order(group)
        radius = distances(coords, two_round_centers(group, 6)[1]).min(1).max()
        row = grid_counts.loc[set_id]
        assert row.radius == pytest.approx(radius, abs=1e-12)
        if radius > 0:
            cells = np.floor(coords / (row.radius / (2 * np.sqrt(2))))
            apart = np.abs(cells[:, None, :] - cells[None, :, :]).max(2)
            n3, n7 = (apart <= 1).sum(1), (apart <= 3).sum(1)
            assert row.sure_outliers == (n7 <= 5).sum()
            assert row.uncertain_points == ((n3 <= 5) & (n7 > 5)).sum()
        radius = brute_traversal(keys, coords, 6)[2][-1]
        row = exact_counts.loc[set_id]
        assert row.radius == pytest.approx(radius, abs=1e-12)
        if radius > 0:
            assert row.outliers == ((distances(coords, coords) <= row.radius).sum(1) <= 5).sum()


def test_centers_without_outliers(spark, tiny, tmp_path):
    found = plans.kcenter_without_outliers(spark, tiny, d=30.0, m=3, k=4, output_dir=str(tmp_path)).toPandas()
    dropped = spark.read.parquet(f"{tmp_path}/outliers").toPandas()
    for set_id, g in usable_points(tiny).groupby("set_id"):
        coords = g[["x", "y"]].values
        few = (distances(coords, coords) <= 30.0).sum(1) <= 3
        assert set(dropped[dropped.set_id == set_id].point_id) == set(g.point_id[few])
        mine = found[found.set_id == set_id].sort_values("center_rank")
        if few.all():
            assert mine.empty
            continue
        ids, _, _, _ = brute_traversal(g.point_id.values[~few], coords[~few], 4)
        assert list(mine.point_id) == ids
        away = distances(coords[~few], mine[["x", "y"]].values)
        assert list(mine.members) == list(np.bincount(away.argmin(1), minlength=len(ids)))
        reach = [away.min(1)[away.argmin(1) == c].max() for c in range(len(ids))]
        assert np.allclose(mine.max_distance, reach)


def test_more_centers_than_a_pass_measures(spark, tiny):
    got = plans.farthest_first_centers(spark, tiny, k=20).toPandas()
    near = plans.center_cluster_sizes(spark, tiny, k=20).toPandas()
    for set_id, g in usable_points(tiny).groupby("set_id"):
        ids, _, _, dist = brute_traversal(g.point_id.values, g[["x", "y"]].values, 20)
        assert got[got.set_id == set_id].sort_values("center_rank").point_id.tolist() == ids
        mine = near[near.set_id == set_id]
        assert mine.members.sum() == len(g) and mine.max_distance.max() == pytest.approx(dist.max())
