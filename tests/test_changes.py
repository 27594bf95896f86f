"""Jobs that follow growing tables: item windows and daily outlier alerts."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from oracle import check
from rarefield.operators import frequent as fq
from rarefield.plans import frequent, outliers


def test_windows_match_sql(spark, tiny, odd):
    for folder in (tiny, odd):
        check(spark, folder, frequent.frequent_item_changes, frequent.FREQUENT_ITEM_CHANGES_SQL)


def test_windows_with_a_far_position(spark):
    """Made-up items; one seq lies far from all others."""
    draw = np.random.default_rng(8)
    seqs = [*range(0, 1990, 2), 2**62]
    items = dict(zip(seqs, draw.integers(0, 6, len(seqs)).tolist()))
    table = spark.createDataFrame([(1, s, i) for s, i in items.items()], "stream_id long, seq long, item long")
    numbered = fq.stream_positions(table.repartition(7)).orderBy("seq").collect()
    assert [r["position"] for r in numbered] == list(range(1, len(seqs) + 1))
    expected, before = set(), Counter()
    for k in range(len(seqs) // 40):
        now = Counter(items[s] for s in sorted(seqs)[40 * k : 40 * (k + 1)])
        for item in range(6):
            if (now[item] >= 8) != (before[item] >= 8):
                change = "entered" if now[item] >= 8 else "left"
                expected.add((1, k + 1, item, change, now[item], before[item]))
        before = now
    assert {tuple(r) for r in fq.frequent_item_changes(table, 40, 0.2).collect()} == expected


def test_alerts_match_sql(spark, tiny):
    check(spark, tiny, outliers.daily_outlier_alerts, outliers.DAILY_OUTLIER_ALERTS_SQL)


def test_alerts_do_not_depend_on_the_order_of_loads(spark, tmp_path):
    """Made-up loads of three days; the second comes last."""
    draw = np.random.default_rng(6)
    start = datetime(2026, 2, 1, 12)
    rows = [
        (k, 1 + k % 2, float(x), float(y), start + timedelta(days=k % 3))
        for k, (x, y) in enumerate(draw.normal(0, 3, (300, 2)).round(1))
    ]
    points = spark.createDataFrame(rows, "point_id long, set_id long, x double, y double, loaded_at timestamp")
    day = F.dayofmonth("loaded_at")
    loads = [points.where(day == 1), points.where(day != 2), points]
    for k, load in enumerate(loads):
        load.write.parquet(str(tmp_path / f"{k}/points.parquet"))

    def run(k, store):
        found = outliers.daily_outlier_alerts(spark, str(tmp_path / str(k)), 1.0, 4, str(tmp_path / store))
        return sorted(map(tuple, found.collect()))

    steps = [run(k, "steps") for k in range(3)]
    assert steps[-1] == run(2, "steps") == run(2, "whole")
    assert {r[0] for r in steps[0]} - {r[0] for r in steps[-1]} == set()
    kept = {r[0] for r in steps[-1] if r[4]}
    exact = outliers.exact_outliers(spark, str(tmp_path / "2"), 1.0, 4).collect()
    assert kept == {r["point_id"] for r in exact} and kept < {r[0] for r in steps[-1]}
