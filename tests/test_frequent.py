"""Frequent items: the hand-worked stream, DuckDB checks, the sampling laws,
and the bucketed prefix search forced through several refinement passes."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import check
from rarefield.operators import frequent as fq
from rarefield.plans import frequent as plans

WORKED = [1, 2, 1, 3, 1, 2, 4, 1, 5, 2, 9, 9]


@pytest.fixture(scope="module")
def worked(spark):
    return spark.createDataFrame(
        [(7, 100 + 3 * i, v) for i, v in enumerate(WORKED)], "stream_id bigint, seq bigint, item bigint"
    )


def test_worked_example(worked):
    n, phi, eps, delta = 10, 0.3, 0.1, 0.1
    cut = fq.prefix_cutoffs(worked, n)
    prefix = fq.first_n(worked, n, cut)
    counts = {r["item"]: r["freq"] for r in fq.item_counts(prefix).collect()}
    assert counts == {1: 4, 2: 3, 3: 1, 4: 1, 5: 1}
    truth = sorted(r["item"] for r in fq.frequent_items(fq.item_counts(prefix), n, phi).collect())
    assert truth == [1, 2]
    sample = fq.reservoir_sample(prefix, cut, phi, seed=3).collect()
    assert len(sample) == 4 and len({r["seq"] for r in sample}) == 4
    assert fq.sticky_rate(n, phi, eps, delta) == 1.0
    sticky = {r["item"]: r["est_freq"] for r in fq.sticky_counts(prefix, n, phi, eps, delta, 1).collect()}
    assert sticky == counts


def test_parameters_are_checked(worked):
    with pytest.raises(ValueError):
        fq.prefix_cutoffs(worked, 0)
    with pytest.raises(ValueError):
        fq.check_sticky(0.1, 0.2, 0.1)
    with pytest.raises(ValueError):
        fq.check_phi(0.0)


def test_prefix_search_with_tiny_buckets(spark, tiny, monkeypatch):
    """Force the counting search through several passes and compare it with a
    plain per-stream ranking."""
    monkeypatch.setattr(fq, "_SEARCH_BUCKETS", 4)
    monkeypatch.setattr(fq, "_RANKED_RANGE", 8)
    items = fq.typed_items(plans.table(spark, tiny, "item_events")).cache()
    for n in (1, 7, 100, 10_000):
        got = {r["stream_id"]: (r["items_seen"], r["cutoff_seq"]) for r in fq.prefix_cutoffs(items, n).collect()}
        ranked = items.withColumn("r", F.row_number().over(Window.partitionBy("stream_id").orderBy("seq")))
        want = {
            r["stream_id"]: (r["seen"], r["cut"])
            for r in ranked.where(F.col("r") <= n)
            .groupBy("stream_id")
            .agg(F.count(F.lit(1)).alias("seen"), F.max("seq").alias("cut"))
            .collect()
        }
        assert got == want


def test_sampling_laws(spark, tiny):
    n, phi = 200, 0.07
    job = plans.Prefix(spark, tiny, n)
    counts = job.counts().toPandas().set_index(["stream_id", "item"]).freq
    sample = job.sample(phi, 5).toPandas()
    seen = job.cutoffs.toPandas().set_index("stream_id").items_seen
    prefix = job.prefix.toPandas().set_index(["stream_id", "seq"]).item
    m = math.ceil(1 / phi)
    for stream_id, g in sample.groupby("stream_id"):
        assert len(g) == min(m, seen[stream_id]) and g.seq.is_unique
        assert all(prefix[(stream_id, s)] == i for s, i in zip(g.seq, g.item))
    sticky = job.sticky(phi, 0.03, 0.1, 5).toPandas()
    for r in sticky.itertuples():
        assert 1 <= r.est_freq <= counts[(r.stream_id, r.item)]
    other = job.sample(phi, 6).toPandas()
    assert set(map(tuple, other[["stream_id", "seq"]].values)) != set(map(tuple, sample[["stream_id", "seq"]].values))


def test_reservoir_inclusion_is_uniform(spark):
    """Every position of a 40-item prefix is sampled about m/L of the time.

    The priority hash covers the stream id, so 300 streams of the same 40
    positions are 300 independent draws made in one job.
    """
    trials = 300
    items = spark.createDataFrame(
        [(t, s, s % 5) for t in range(trials) for s in range(40)], "stream_id bigint, seq bigint, item bigint"
    )
    cut = fq.prefix_cutoffs(items, 40)
    sample = fq.reservoir_sample(items, cut, 0.1, 11).toPandas()
    assert len(sample) == trials * 10
    assert (sample.groupby("stream_id").size() == 10).all()
    hits = sample.groupby("seq").size()
    expected = trials * 10 / 40
    assert len(hits) == 40
    assert (abs(hits - expected) < 5 * math.sqrt(expected)).all()


NAMES = [
    "item_counts", "frequent_items", "first_n_items", "prefix_cutoff", "frequent_items_whole_stream",
    "reservoir_sample", "reservoir_frequent_items", "sticky_counts", "sticky_frequent_items",
    "label_estimates", "missed_frequent_items", "frequent_items_report", "read_items",
    "rejected_item_payloads", "redelivered_items", "late_items", "item_stream_quality",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, getattr(plans, name), getattr(plans, name.upper() + "_SQL"))


def test_samples_do_not_depend_on_partitioning(spark, tiny):
    items = fq.typed_items(plans.table(spark, tiny, "item_events"))
    results = []
    for parts in (1, 7):
        spread = items.repartition(parts)
        cut = fq.prefix_cutoffs(spread, 300)
        prefix = fq.first_n(spread, 300, cut)
        sample = sorted(map(tuple, fq.reservoir_sample(prefix, cut, 0.05, 9).collect()))
        sticky = sorted(map(tuple, fq.sticky_counts(prefix, 300, 0.05, 0.02, 0.1, 9).collect()))
        results.append((sample, sticky))
    assert results[0] == results[1]


def test_prefix_reads_only_the_head_of_each_stream(spark, tmp_path, monkeypatch):
    """Made-up records: many copies at the start of one stream, rejected payloads, one far seq."""
    monkeypatch.setattr(fq, "_SEARCH_BUCKETS", 16)
    rows = [(1, s, str(s % 7)) for s in range(3000)] + [(1, 2**62, "5")]
    rows += [(2, s, str(s)) for s in range(50) for _ in range(60 if s < 9 else 1)]
    rows += [(3, s, "4" if s % 2 else "bad") for s in range(-400, 400)]
    rows += [(4, 8, "1"), (4, 9, None), (5, 1, "x")]
    events = spark.createDataFrame(rows, "stream_id bigint, seq bigint, payload string")
    events = events.withColumn("received_at", F.lit("2024-01-01").cast("timestamp"))
    events.write.parquet(str(tmp_path / "item_events.parquet"))
    job = plans.Prefix(spark, str(tmp_path), 20)
    want = {}
    for stream, seq, payload in rows:
        if payload not in (None, "bad", "x"):
            want.setdefault(stream, {})[seq] = int(payload)
    got = {}
    for r in job.prefix.collect():
        got.setdefault(r["stream_id"], []).append((r["seq"], r["item"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v.items())[:20] for k, v in want.items()}
    assert job.items.count() < 1500


def test_read_items_writes_both_tables(spark, tiny, tmp_path):
    out = str(tmp_path / "items")
    items = plans.read_items(spark, tiny, out)
    assert spark.read.parquet(out + "/items").count() == items.count() > 0
    rejected = plans.rejected_item_payloads(spark, tiny)
    assert spark.read.parquet(out + "/rejected_payloads").exceptAll(rejected).count() == 0
    assert spark.read.parquet(out + "/rejected_payloads").count() == rejected.count()
