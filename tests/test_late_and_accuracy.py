"""Late records and repeated sampling.  All records here are made up for the tests."""

from datetime import datetime, timedelta

import pytest

from oracle import check
from rarefield.operators import frequent as fq
from rarefield.operators.accuracy import reservoir_runs, sampling_accuracy, sticky_runs
from rarefield.operators.arrival import late_impact, late_records
from rarefield.plans import frequent

SCHEMA = "stream_id long, seq long, item long, received_at timestamp"
START = datetime(2026, 3, 1)


def _records(spark, rows):
    """Rows are (stream_id, seq, item, second of arrival)."""
    rows = [(s, q, i, None if t is None else START + timedelta(seconds=t)) for s, q, i, t in rows]
    return spark.createDataFrame(rows, SCHEMA)


def test_jobs_match_sql(spark, tiny, odd):
    for folder in (tiny, odd):
        check(spark, folder, frequent.stream_late_impact, frequent.STREAM_LATE_IMPACT_SQL)
    check(spark, tiny, frequent.sampling_accuracy, frequent.SAMPLING_ACCURACY_SQL)


def test_late_impact_of_single_streams(spark):
    rows = [(1, q, q % 3, q) for q in range(10)]  # in order
    rows += [(2, q, q % 3, 0) for q in range(10)] + [(2, 2**62, 1, 0)]  # all at once, one far position
    rows += [(3, q, q, 100 if q == 1 else q) for q in range(10)] * 2  # one late item, all delivered twice
    rows += [(4, 0, 5, 2), (4, 1, 6, 1)]  # fewer than n items
    # Every position is sampled, and every item is admitted at once.
    found = late_impact(_records(spark, rows), 4, 0.2, 0.1, 0.1, 1).collect()
    got = {r["stream_id"]: tuple(r)[1:] for r in found}
    assert got == {
        1: (0, 0, False, False),
        2: (0, 0, False, False),
        3: (1, 1, True, True),
        4: (1, 0, False, False),
    }
    assert late_impact(_records(spark, []), 4, 0.2, 0.1, 0.1, 1).count() == 0


def test_late_records_with_a_far_position(spark):
    rows = [(1, q, 0, 50 if q == 3 else q) for q in range(40)] + [(1, 2**62, 0, 41)]
    late = late_records(_records(spark, rows).repartition(5)).collect()
    assert [(r["seq"], r["delay_us"]) for r in late] == [(3, 46_000_000)]


def test_runs_equal_single_samples(spark):
    n, phi, epsilon, delta = 400, 0.1, 0.05, 0.1
    rows = [(s, q, q * q % (7 + s), None) for s in (1, 2) for q in range(n)] + [(3, 1, 1, None)]
    prefix = _records(spark, rows).drop("received_at")
    cutoffs = fq.prefix_cutoffs(prefix, n)
    several = {tuple(r) for r in reservoir_runs(prefix, cutoffs, phi, 3).collect()}
    sticky = {tuple(r) for r in sticky_runs(prefix, n, phi, epsilon, delta, 3).collect()}
    truth = {tuple(r) for r in fq.frequent_items(fq.item_counts(prefix), n, phi).select("stream_id", "item").collect()}
    expected, failed = {}, {}
    for run in (1, 2, 3):
        one = fq.reservoir_items(fq.reservoir_sample(prefix, cutoffs, phi, run))
        table = fq.sticky_counts(prefix, n, phi, epsilon, delta, run)
        for method, found, all_runs in (
            ("reservoir", one, several),
            ("sticky", fq.sticky_frequent_items(table, n, phi, epsilon), sticky),
        ):
            items = {(r["stream_id"], r["item"]) for r in found.collect()}
            assert {(s, i) for s, r, i in all_runs if r == run} == items
            for stream in (1, 2, 3):
                missed = {t for t in truth if t[0] == stream} - items
                wrong = {i for i in items if i[0] == stream} - truth
                key = (stream, method)
                sums = expected.get(key, (0, 0))
                expected[key] = (sums[0] + len(missed), sums[1] + len(wrong))
                failed[key] = failed.get(key, 0) + bool(missed)
    rows = sampling_accuracy(prefix, cutoffs, n, phi, epsilon, delta, 3).collect()
    assert len(rows) == 6
    for r in rows:
        key = (r["stream_id"], r["method"])
        assert (r["mean_missed"], r["mean_false"]) == pytest.approx([x / 3 for x in expected[key]])
        assert r["failed_runs"] == failed[key] and r["runs"] == 3
        assert r["truly_frequent"] == len([t for t in truth if t[0] == r["stream_id"]])
    with pytest.raises(ValueError):
        sampling_accuracy(prefix, cutoffs, n, phi, epsilon, delta, 0)
