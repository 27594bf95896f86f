"""Raw point files: line validation, quarantine reasons and the point store."""

import pytest
from pyspark.sql import functions as F

from oracle import check
from rarefield.plans import files
from rarefield.sources import point_files as pf

# Made-up file lines for the test, good and bad.
LINES = [
    ("a.csv", 1, 1, "1.5,2"),
    ("a.csv", 2, 1, " 1e-3 , +2.50 \r"),
    ("a.csv", 3, 1, "x,y"),
    ("a.csv", 4, 1, "﻿x,y"),
    ("a.csv", 5, 1, "   "),
    ("a.csv", 6, 1, "1.0;2.0"),
    ("a.csv", 7, 1, "nan,1.0"),
    ("a.csv", 8, 1, "1,2,3"),
    ("a.csv", 9, 1, "1,"),
    ("a.csv", 10, 1, "−1.25,4.0"),
    ("a.csv", 11, 1, "0x1p3,2.0"),
    ("a.csv", 12, 1, "1,5e999"),
    ("a.csv", 13, 1, "1.5,2"),
    ("b.csv", 1, 2, "1,2,3"),
    ("b.csv", 2, 2, "1,2"),
]
EXPECTED_REASONS = {
    3: "bad_number", 4: "bad_number", 6: "field_count", 7: "bad_number", 8: "field_count",
    9: "bad_number", 10: "bad_number", 11: "bad_number", 12: "bad_number",
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, set_id bigint, line string")
    sets = spark.createDataFrame([(1, 2), (2, 3)], "set_id bigint, dims int")
    return pf.parse_lines(lines, sets).cache()


def test_points_and_rejects(parsed):
    pts = {r["line_no"]: (r["x"], r["y"]) for r in pf.typed_points(parsed).collect()}
    assert pts == {1: (1.5, 2.0), 2: (0.001, 2.5), 13: (1.5, 2.0)}
    rej = {(r["file_name"], r["line_no"]): r["reason"] for r in pf.rejects(parsed).collect()}
    assert rej == {**{("a.csv", k): v for k, v in EXPECTED_REASONS.items()}, ("b.csv", 2): "field_count"}
    vec = pf.typed_vectors(parsed).collect()
    assert [(r["line_no"], list(r["coords"])) for r in vec] == [(1, [1.0, 2.0, 3.0])]


def test_store_keeps_ids(spark, tmp_path):
    store = str(tmp_path / "store")
    first = spark.createDataFrame(
        [("f1", i, 1, float(i), 0.0) for i in range(1, 50)], "file_name string, line_no bigint, set_id bigint, x double, y double"
    )
    assert pf.merge_points(spark, store, first.repartition(3)) == 49
    before = {(r["file_name"], r["line_no"]): r["point_id"] for r in pf.read_store(spark, store).collect()}
    assert len(set(before.values())) == 49
    again = first.unionByName(
        spark.createDataFrame([("f2", 1, 1, 9.0, 9.0)], "file_name string, line_no bigint, set_id bigint, x double, y double")
    )
    assert pf.merge_points(spark, store, again.repartition(5)) == 1
    after = {(r["file_name"], r["line_no"]): r["point_id"] for r in pf.read_store(spark, store).collect()}
    assert {k: after[k] for k in before} == before
    assert len(set(after.values())) == 50
    assert pf.merge_points(spark, store, again) == 0
    corrected = again.withColumn("x", F.when(F.col("line_no") == 7, 70.5).otherwise(F.col("x")))
    assert pf.merge_points(spark, store, corrected) == 1
    rows = {(r["file_name"], r["line_no"]): r for r in pf.read_store(spark, store).collect()}
    assert {k: r["point_id"] for k, r in rows.items()} == after
    assert rows["f1", 7]["x"] == 70.5 and rows["f1", 8]["x"] == 8.0


@pytest.mark.parametrize("name", ["read_points", "rejected_point_lines", "read_vectors", "outlier_detection_run"])
def test_matches_sql(spark, odd, name):
    check(spark, odd, getattr(files, name), getattr(files, name.upper() + "_SQL"))


def test_jobs_validate_and_write(spark, tiny, tmp_path):
    with pytest.raises(ValueError):
        files.outlier_detection_run(spark, tiny, d=-1.0)
    with pytest.raises(ValueError):
        files.kcenter_outlier_run(spark, tiny, shards=0)
    out = str(tmp_path / "kc")
    report = files.kcenter_outlier_run(spark, tiny, k=4, shards=3, output_dir=out).toPandas()
    centers = spark.read.parquet(out + "/centers").toPandas()
    pts = files.read_points(spark, tiny).toPandas()
    import numpy as np

    for r in report.itertuples():
        c = centers[centers.set_id == r.set_id][["x", "y"]].values
        p = pts[pts.set_id == r.set_id][["x", "y"]].values
        d = np.sqrt(((p[:, None, :] - c[None, :, :]) ** 2).sum(2)).min(1)
        assert r.radius == pytest.approx(d.max(), rel=1e-12)
        assert r.total_points == len(p) and r.centers == len(c) <= 4


def test_loader_rerun_changes_nothing(spark, tiny, tmp_path):
    store = str(tmp_path / "points")
    first = files.load_point_files(spark, tiny, store=store).toPandas()
    rejects = spark.read.parquet(*pf._committed_batches(spark, store + "-rejects")).count()
    again = files.load_point_files(spark, tiny, store=store).toPandas()
    assert len(again) == len(first)
    assert again.sort_values(["file_name", "line_no"]).point_id.tolist() == first.sort_values(
        ["file_name", "line_no"]
    ).point_id.tolist()
    assert spark.read.parquet(*pf._committed_batches(spark, store + "-rejects")).count() == rejects


def test_csv_files(spark, tmp_path):
    # A made-up headerless point file with a comment, a blank line, a CR and a header.
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text("1.5,2\n# exported\n\n3,4\r\nx,y\n-1e1, +0.5\n")
    parsed = pf.read_point_csv(spark, str(folder), set_id=3)
    pts = sorted((r["x"], r["y"]) for r in pf.typed_points(parsed).collect())
    assert pts == [(-10.0, 0.5), (1.5, 2.0), (3.0, 4.0)]
    assert sorted(r["reason"] for r in pf.rejects(parsed).collect()) == ["bad_number", "field_count"]
    with pytest.raises(ValueError):
        pf.read_point_csv(spark, str(folder), dims=0)


def test_readers_write_points_and_quarantine(spark, tmp_path):
    """Made-up lines, among them a set with only blank lines and an unregistered set."""
    folder = str(tmp_path)
    lines = [*LINES, ("c.csv", 1, 3, " \t"), ("d.csv", 1, 99, "1,2")]
    spark.createDataFrame(
        lines, "file_name string, line_no bigint, set_id bigint, line string"
    ).write.parquet(folder + "/point_lines.parquet")
    spark.createDataFrame([(1, 2), (2, 3), (3, 2)], "set_id bigint, dims int").write.parquet(
        folder + "/point_sets.parquet"
    )
    assert files.read_points(spark, folder, folder + "/p").count() == 3
    assert spark.read.parquet(folder + "/p/points").count() == 3
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in spark.read.parquet(folder + "/p/rejected_lines").collect()}
    assert bad == {**{("a.csv", k): v for k, v in EXPECTED_REASONS.items()}, ("d.csv", 1): "unknown_set"}
    assert files.read_vectors(spark, folder, folder + "/v").count() == 1
    assert spark.read.parquet(folder + "/v/rejected_lines").count() == 2
    report = files.outlier_detection_run(spark, folder).collect()
    assert {r["set_id"]: r["total_points"] for r in report} == {1: 3, 3: 0}


def test_folder_jobs_take_a_path(spark, tmp_path):
    """Two made-up files with one cluster, two strays and three bad lines."""
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("x,y\n0,0\n 1 , 0\r\n\n0,1\n100,100\n")
    (folder / "b.csv").write_text("1,1\n1;1\n-300,0\n1,1,1\n")
    out = str(tmp_path / "outliers")
    row = files.point_folder_outlier_run(spark, str(folder), d=2.0, m=1, k=1, output_dir=out).first()
    assert tuple(row) == (6, 3, 2, 2, 0)
    rejects = spark.read.parquet(f"{out}/rejected_lines").collect()
    assert sorted((r["file_name"][-5:], r["line"], r["reason"]) for r in rejects) == [
        ("a.csv", "x,y", "bad_number"),
        ("b.csv", "1,1,1", "field_count"),
        ("b.csv", "1;1", "field_count"),
    ]
    assert [r["ball_size"] for r in spark.read.parquet(f"{out}/top_outliers").collect()] == [1]
    assert spark.read.parquet(f"{out}/smallest_cells").count() == 1

    row = files.point_folder_kcenter_run(spark, str(folder), k=3, shards=2, m=1).first()
    centers = {tuple(c) for c in row["centers"]}
    assert row["total_points"] == 6 and len(centers) == 3 and {(100, 100), (-300, 0)} <= centers
    assert row["radius"] <= 2**0.5
    row = files.point_folder_kcenter_run(spark, str(folder / "a.csv"), k=9, shards=2).first()
    assert len(row["centers"]) == 4 and row["radius"] == 0 and row["sure_outliers"] is None
    with pytest.raises(ValueError):
        files.point_folder_outlier_run(spark, str(folder), d=0)


def test_folder_jobs_without_valid_lines(spark, tmp_path):
    (tmp_path / "bad.txt").write_text("no point\n")
    assert tuple(files.point_folder_outlier_run(spark, str(tmp_path)).first()) == (0, 1, 0, 0, 0)
    assert tuple(files.point_folder_kcenter_run(spark, str(tmp_path)).first()) == (0, [], None, None, None)
