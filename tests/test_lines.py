"""Streams of plain text lines.  All lines here are made up for the test."""

import os

import numpy as np
import pytest

from rarefield.plans.streams import text_stream_frequent_items_run
from rarefield.streaming import lines as sl

LINES = ["5", " 5\t", "x", "", "+5", "7.0", "-3", "5", "5", "99999999999999999999", "6", "5"]


def _land(folder, number, lines):
    """Write a file that arrives ``number`` seconds after the first."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{'zyxwvu'[number]}.txt")
    with open(path, "w") as out:
        out.write("".join(line + "\n" for line in lines))
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def _stored(sink):
    items = sorted((r["seq"], r["item"]) for r in sink.prefix().collect())
    return items, sorted(tuple(r) for r in sink.rejects().collect())


@pytest.mark.parametrize("n", [1, 6, 100])
def test_batch_splits_store_the_same(spark, tmp_path, n):
    parts = [LINES[:1], LINES[1:6], [], LINES[6:]]
    for k, part in enumerate(parts):
        _land(str(tmp_path / "in"), k, part)
    expected_items, expected_rejects = [], []
    for line_no, line in enumerate(LINES, 1):
        if len(expected_items) == n:
            break
        if line in ("x", "", "7.0", "99999999999999999999"):
            expected_rejects.append((line_no, line))
        else:
            expected_items.append((len(expected_items) + 1, int(line)))
    for files in (1, 2, 9):
        source = sl.read_text_lines(spark, str(tmp_path / "in"), files)
        sink = sl.run_line_stream(spark, source, str(tmp_path / f"state-{files}"), n)
        assert _stored(sink) == (expected_items, expected_rejects)
        assert sink.complete == (n < 100)


def test_restart_goes_on_where_it_stopped(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    for k, items in enumerate([[1, 2], [2, 2], [3, 2]]):
        _land(folder, k, map(str, items))
        source = sl.read_text_lines(spark, folder)
        sink = sl.run_line_stream(spark, source, state, 5)
        assert sink.complete == (k == 2)
    assert _stored(sink)[0] == list(enumerate([1, 2, 2, 2, 3], 1))
    written = sorted(tmp_path.rglob("*"))
    _land(folder, 3, ["9"])
    again = sl.run_line_stream(spark, sl.read_text_lines(spark, folder), state, 5)
    assert _stored(again) == _stored(sink)
    assert len(sorted(tmp_path.rglob("*"))) == len(written) + 1


def test_interrupted_batch_is_repeated(spark, tmp_path):
    """The first attempt stored its items but not yet what it had seen."""
    state = str(tmp_path / "state")
    sink = sl.LineStreamSink(spark, state, 4)
    first = spark.createDataFrame([("1",), ("a",), ("2",)], "value string").coalesce(1)
    second = spark.createDataFrame([("b",), ("3",), ("4",), ("5",)], "value string").coalesce(1)
    sink(first, 0)
    os.remove(next((tmp_path / "state" / "seen").rglob("_SUCCESS")))
    for batch_id, batch in enumerate([first, second]):
        sl.LineStreamSink(spark, state, 4)(batch, batch_id)
    assert _stored(sink) == ([(1, 1), (2, 2), (3, 3), (4, 4)], [(2, "a"), (4, "b")])


def test_continuous_run_stops_after_the_last_item(spark, tmp_path):
    draw = np.random.default_rng(3)
    items = draw.choice([7, 8, 9], 60, p=[0.6, 0.3, 0.1]).tolist()
    _land(str(tmp_path / "in"), 0, map(str, items))
    found = text_stream_frequent_items_run(
        spark,
        sl.read_text_lines(spark, str(tmp_path / "in")),
        n=50,
        phi=0.25,
        epsilon=0.2,
        state_dir=str(tmp_path / "state"),
        once=False,
    )
    exact = {(r["item"], r["estimate"]) for r in found.collect() if r["method"] == "exact"}
    assert exact == {(k, items[:50].count(k)) for k in (7, 8, 9) if items[:50].count(k) >= 12.5}
    with pytest.raises(ValueError):
        text_stream_frequent_items_run(spark, None, n=0)


def test_folder_without_items(spark, tmp_path):
    _land(str(tmp_path / "in"), 0, ["", "none"])
    source = sl.read_text_lines(spark, str(tmp_path / "in"))
    found = text_stream_frequent_items_run(spark, source, n=3, state_dir=str(tmp_path / "state"))
    assert found.columns == ["method", "item", "estimate", "truly_frequent"] and found.count() == 0


def test_long_files_are_numbered_in_blocks(spark, tmp_path, monkeypatch):
    """Only blocks up to the n-th item are sorted, however long their file is."""
    monkeypatch.setattr(sl, "_BLOCK_BITS", 3)
    _land(str(tmp_path / "in"), 0, ["x" if k % 5 == 0 else str(k) for k in range(1000)])
    _land(str(tmp_path / "in"), 1, map(str, range(1000, 1100)))
    joined = []
    monkeypatch.setattr(sl, "broadcast_if_small", lambda blocks: joined.append(blocks.count()) or blocks)
    for n, blocks in ((20, 4), (850, 132)):
        sink = sl.run_line_stream(spark, sl.read_text_lines(spark, str(tmp_path / "in")), str(tmp_path / f"{n}"), n)
        items = [k for k in range(1100) if k % 5 or k >= 1000][:n]
        assert _stored(sink) == (list(enumerate(items, 1)), [(k + 1, "x") for k in range(0, min(items[-1], 1000), 5)])
        assert joined.pop() == blocks


def test_methods_join_by_stream(spark, tmp_path):
    _land(str(tmp_path / "in"), 0, LINES)
    found = text_stream_frequent_items_run(spark, sl.read_text_lines(spark, str(tmp_path / "in")), n=6)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
