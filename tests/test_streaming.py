"""Streaming jobs give the table results however the input is split into
micro-batches, and a stopped job resumes without losing or repeating rows."""

import os
import shutil

import duckdb
import pytest

from oracle import assert_same, duck
from rarefield.plans import frequent, outliers, streams
from rarefield.streaming import items as si


def _split(src_dir, name, order, parts, dest):
    """Write a table as several files in arrival order, as a landing folder would get them."""
    target = os.path.join(dest, f"{name}.parquet")
    os.makedirs(target)
    src = os.path.join(src_dir, f"{name}.parquet")
    total = duckdb.sql(f"SELECT count(*) FROM '{src}'").fetchall()[0][0]
    for k in range(parts):
        lo, hi = total * k // parts, total * (k + 1) // parts
        duckdb.sql(
            f"COPY (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS r "
            f"FROM '{src}') WHERE r > {lo} AND r <= {hi}) TO '{target}/part-{k}.parquet' (FORMAT PARQUET)"
        )
    return target


@pytest.fixture(scope="module")
def landing(spark, tiny, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("landing"))
    for name in ("point_sets", "streams"):
        shutil.copy(os.path.join(tiny, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    _split(tiny, "item_events", "received_at, stream_id, seq", 4, dest)
    _split(tiny, "points", "loaded_at, point_id", 3, dest)
    return dest


def test_item_streams_equal_tables(spark, tiny, landing, tmp_path):
    table_items = frequent.read_items(spark, tiny).toPandas()
    got = streams.stream_read_items(spark, landing, state_dir=str(tmp_path / "a"), max_files_per_trigger=1)
    assert_same(got.toPandas(), table_items)
    for fn, ref, kw in [
        (streams.stream_item_counts, frequent.item_counts, {"n": 150}),
        (streams.stream_reservoir, frequent.reservoir_sample, {"n": 150, "phi": 0.1, "seed": 4}),
        (streams.stream_sticky, frequent.sticky_counts, {"n": 150, "phi": 0.1, "epsilon": 0.05, "seed": 4}),
    ]:
        state = str(tmp_path / fn.__name__)
        got = fn(spark, landing, state_dir=state, max_files_per_trigger=2, **kw).toPandas()
        assert_same(got, ref(spark, tiny, **kw).toPandas())


def test_stream_restart_resumes(spark, tiny, landing, tmp_path):
    """Run over the first files, stop, add the rest, run again on the same state."""
    partial = str(tmp_path / "partial")
    os.makedirs(os.path.join(partial, "item_events.parquet"))
    src = os.path.join(landing, "item_events.parquet")
    parts = sorted(p for p in os.listdir(src) if p.startswith("part-"))
    for p in parts[:2]:
        shutil.copy(os.path.join(src, p), os.path.join(partial, "item_events.parquet", p))
    state = str(tmp_path / "state")
    streams.stream_item_counts(spark, partial, n=150, state_dir=state, max_files_per_trigger=1)
    for p in parts[2:]:
        shutil.copy(os.path.join(src, p), os.path.join(partial, "item_events.parquet", p))
    # A file already consumed arrives again under a new name.
    shutil.copy(os.path.join(src, parts[0]), os.path.join(partial, "item_events.parquet", "again-0.parquet"))
    got = streams.stream_item_counts(spark, partial, n=150, state_dir=state, max_files_per_trigger=1)
    assert_same(got.toPandas(), frequent.item_counts(spark, tiny, n=150).toPandas())
    items = streams.stream_read_items(spark, partial, state_dir=str(tmp_path / "items"))
    assert items.count() == frequent.read_items(spark, tiny).count()


def test_payloads_before_the_cutoff_are_quarantined(spark, tmp_path):
    """A late item moves the cutoff of stream 1 down, past a stored reject."""
    batches = [
        [(1, 5, None, "4"), (1, 6, None, "x"), (1, 9, None, "4"), (1, 12, None, "y"), (2, 1, None, None)],
        [(1, 6, None, "x"), (1, 8, None, "z"), (2, 70, None, "1.5")],
        [(1, 7, None, "4")],
    ]
    sink = si.ItemStreamSink(spark, str(tmp_path / "state"), 2)
    for batch_id, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, si.ITEM_EVENTS_SCHEMA), batch_id)
        if batch_id == 1:
            assert {r["seq"] for r in sink.rejects().where("stream_id = 1").collect()} == {6, 8}
    found = sorted((r["stream_id"], r["seq"], r["payload"]) for r in sink.rejects().collect())
    assert found == [(1, 6, "x"), (2, 1, None), (2, 70, "1.5")]


def test_replayed_batch_is_skipped(spark, tmp_path):
    batch = spark.createDataFrame(
        [(1, 5, None, " 4"), (1, 2, None, "4"), (1, 9, None, "x")], si.ITEM_EVENTS_SCHEMA
    )
    table = si.ItemStreamSink(spark, str(tmp_path / "table"))
    table(batch, 0)
    table(batch, 0)
    assert table.items().count() == 2 and table.rejects().count() == 1
    sink = si.ItemStreamSink(spark, str(tmp_path / "s"), n=3)
    sink(batch, 0)
    sink(batch, 0)
    assert sorted(r["seq"] for r in sink.prefix().collect()) == [2, 5]
    late = spark.createDataFrame([(1, 1, None, "8"), (1, 3, None, "8")], si.ITEM_EVENTS_SCHEMA)
    sink(late, 1)
    assert sorted(r["seq"] for r in sink.prefix().collect()) == [1, 2, 3]
    assert {r["item"]: r["freq"] for r in sink.counts().collect()} == {4: 1, 8: 2}


def test_complete_streams_store_nothing_more(spark, tmp_path):
    sink = si.ItemStreamSink(spark, str(tmp_path / "s"), n=3)

    def arrive(batch_id, *seqs):
        rows = [(1, seq, None, str(seq)) for seq in seqs]
        sink(spark.createDataFrame(rows, si.ITEM_EVENTS_SCHEMA), batch_id)
        written = [p for p in tmp_path.rglob("*.parquet") if "settings" not in str(p)]
        return sorted(r["seq"] for r in sink.prefix().collect()), len(written)

    seqs, files = arrive(0, *range(10, 60), 10, 11)
    assert seqs == [10, 11, 12]
    # Later records and copies of known ones.
    assert arrive(1, *range(60, 90), 10, 11, 12) == ([10, 11, 12], files)
    seqs, more = arrive(2, 70, 4, 4)
    assert seqs == [4, 10, 11] and more > files
    with pytest.raises(ValueError):
        si.ItemStreamSink(spark, str(tmp_path / "s"), n=4)


def test_text_records_as_a_stream(spark, tmp_path):
    """Lines made up for the test: position and item, separated by a comma."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("3,7\n1,7\n2,x\n4,9\n")
    source = si.read_item_stream(
        spark,
        str(tmp_path / "in"),
        source_format="text",
        columns={
            "stream_id": "1",
            "seq": "split(value, ',')[0]",
            "payload": "split(value, ',')[1]",
            "received_at": "null",
        },
    )
    sink, _ = si.run_item_stream(spark, source, str(tmp_path / "state"), n=2)
    assert [tuple(r) for r in sink.counts().collect()] == [(1, 7, 2)]


def test_cell_streams_equal_tables(spark, tiny, landing, tmp_path):
    got = streams.stream_approx_outlier_counts(
        spark, landing, d=2.0, m=4, state_dir=str(tmp_path / "c"), max_files_per_trigger=1
    )
    assert_same(got.toPandas(), outliers.approx_outlier_counts(spark, tiny, d=2.0, m=4).toPandas())
    store = str(tmp_path / "cells")
    first = streams.incremental_cell_sizes(spark, tiny, store_dir=store).toPandas()
    again = streams.incremental_cell_sizes(spark, tiny, store_dir=store).toPandas()
    assert_same(again, first)
    assert_same(first, duck(tiny, streams.INCREMENTAL_CELL_SIZES_SQL))


def test_stream_run_matches_sql(spark, tiny):
    got = streams.frequent_items_stream_run(spark, tiny).toPandas()
    assert_same(got, duck(tiny, streams.FREQUENT_ITEMS_STREAM_RUN_SQL))


def test_cell_store_takes_in_late_loads(spark, tmp_path):
    """Points made up for the test: a late day, a late point of a known day, a repeat, a restart."""
    from datetime import datetime

    from rarefield.streaming.cells import merge_daily_loads

    store = str(tmp_path / "cells")
    schema = "point_id long, set_id long, x double, y double, loaded_at timestamp"

    def total(rows, d=1.0):
        cells = merge_daily_loads(spark, spark.createDataFrame(rows, schema), store, d).collect()
        return sum(r["size"] for r in cells), len(cells)

    rows = [(1, 1, 0.1, 0.1, datetime(2026, 2, 3)), (2, 1, 0.1, 0.1, datetime(2026, 2, 5, 23))]
    assert total(rows) == (2, 1)
    rows.append((3, 1, 0.1, 0.1, datetime(2026, 2, 1)))
    assert total(rows) == (3, 1)
    rows.append((4, 1, 9.0, 0.1, datetime(2026, 2, 3, 12)))
    rows.append((5, 1, 9.0, 0.1, None))
    assert total(rows) == (5, 2)
    versions = sorted(p.name for p in tmp_path.glob("cells/v*"))
    assert total(rows) == (5, 2)
    assert versions == sorted(p.name for p in tmp_path.glob("cells/v*"))
    with pytest.raises(ValueError):
        total(rows, d=2.0)
