"""Streaming jobs over the stored ``item_events`` and ``points`` tables.

Each job reads its table through Spark's streaming file source with a
declared schema, runs until everything available is processed, and returns
its final result.  The state and checkpoints of a run live in a fresh folder
under the session's checkpoint folder unless ``state_dir`` is given; giving
the same ``state_dir`` again resumes the same job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rarefield.operators import frequent as fq
from rarefield.session import work_dir
from rarefield.sources.tables import table
from rarefield.streaming import cells as sc
from rarefield.streaming import items as si
from rarefield.streaming import ledger
from rarefield.streaming import lines as sl
from rarefield.plans.frequent import PREFIX_ITEMS_SQL


def _item_sink(spark, tables_dir, state_dir, n, name, max_files_per_trigger=None):
    state = state_dir or work_dir(spark, name)
    source = si.read_item_stream(
        spark, si.table_path(tables_dir, "item_events"), max_files_per_trigger
    )
    sink, _ = si.run_item_stream(spark, source, state, n)
    return sink


def stream_read_items(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed, de-duplicated items table built by a restartable stream."""
    return _item_sink(spark, tables_dir, state_dir, None, "stream-read-items", max_files_per_trigger).items()


def stream_item_counts(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Exact item counts over each stream's first n items, kept per micro-batch."""
    return _item_sink(spark, tables_dir, state_dir, n, "stream-item-counts", max_files_per_trigger).counts()


def stream_reservoir(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    seed: int = 42,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reservoir sample of each stream's first n positions, from the stream state."""
    fq.check_phi(phi)
    sink = _item_sink(spark, tables_dir, state_dir, n, "stream-reservoir", max_files_per_trigger)
    prefix = sink.prefix()
    return fq.reservoir_sample(prefix, fq.prefix_cutoffs(prefix, n), phi, seed)


def stream_sticky(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sticky-sampling table of each stream's first n items, from the stream state."""
    fq.check_sticky(phi, epsilon, delta)
    sink = _item_sink(spark, tables_dir, state_dir, n, "stream-sticky", max_files_per_trigger)
    return fq.sticky_counts(sink.prefix(), n, phi, epsilon, delta, seed)


def frequent_items_stream_run(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Whole streaming job: exact, reservoir and sticky frequent items of each
    stream's first n items, labelled against the truth.

    Also writes ``report`` (per stream and method: items_seen,
    structure_size, reported, correct) into the state folder, one version
    per state of the prefix, and ``rejects``, the payloads before each stream's
    n-th item that give none.
    """
    fq.check_n(n)
    fq.check_sticky(phi, epsilon, delta)
    state = state_dir or work_dir(spark, "frequent-items-stream")
    sink = _item_sink(spark, tables_dir, state, n, "frequent-items-stream", max_files_per_trigger)
    cutoffs, _, counts, truth, sample, sticky, sticky_reported = si.prefix_results(
        sink, phi, epsilon, delta, seed
    )
    prefix_version = ledger.latest(spark, sink.prefix_dir)
    if prefix_version:
        ledger.write_version(
            fq.report(cutoffs, counts, truth, sample, sticky, sticky_reported),
            os.path.join(state, "report"),
            prefix_version[0],
        )
    return si.labelled_estimates(sink, phi, epsilon, delta, seed)


def text_stream_frequent_items_run(
    spark: SparkSession,
    source: DataFrame,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
    state_dir: str | None = None,
    once: bool = True,
) -> DataFrame:
    """Frequent items among the first n integers of a stream of text lines.

    ``source`` is any streaming DataFrame with one line per row in ``value``;
    :func:`rarefield.streaming.lines.read_text_lines` reads a folder of text files.
    Lines that hold no integer are skipped and stored in ``rejects`` in the
    state folder.  The run stops after the n-th item, or with ``once`` when no
    more lines are there; the same ``state_dir`` goes on where a run stopped.

    Returns (method, item, estimate, truly_frequent) for the exact, the
    reservoir and the sticky method; without any item, no rows.
    """
    fq.check_n(n)
    fq.check_sticky(phi, epsilon, delta)
    sink = sl.run_line_stream(spark, source, state_dir or work_dir(spark, "text-stream"), n, once)
    return si.labelled_estimates(sink, phi, epsilon, delta, seed).drop("stream_id")


def stream_approx_outlier_counts(
    spark: SparkSession,
    tables_dir: str,
    d: float = 1.0,
    m: int = 10,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sure and uncertain counts per set maintained over a stream of points."""
    state = state_dir or work_dir(spark, "stream-cells")
    source = sc.read_point_stream(spark, si.table_path(tables_dir, "points"), max_files_per_trigger)
    latest, _ = sc.run_cell_stream(spark, source, state, d, m)
    return latest()


def incremental_cell_sizes(
    spark: SparkSession, tables_dir: str, d: float = 1.0, store_dir: str | None = None
) -> DataFrame:
    """Stored cell table kept current by merging each day's load in order."""
    store = store_dir or work_dir(spark, "cell-store")
    points = table(spark, tables_dir, "points")
    return sc.merge_daily_loads(spark, points, store, d)



INCREMENTAL_CELL_SIZES_SQL = """
SELECT set_id,
       CAST(floor((x + 0.0) / (CAST('1.0' AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) AS i,
       CAST(floor((y + 0.0) / (CAST('1.0' AS DOUBLE) / (2 * sqrt(2)))) AS BIGINT) AS j,
       count(*)::BIGINT AS size, max(loaded_at) AS last_loaded_at
FROM points
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY ALL"""

FREQUENT_ITEMS_STREAM_RUN_SQL = (
    PREFIX_ITEMS_SQL
    + """
SELECT stream_id, 'exact' AS method, item, freq AS estimate, true AS truly_frequent FROM truth
UNION ALL
SELECT DISTINCT s.stream_id, 'reservoir', s.item, NULL::BIGINT, c.freq >= 10000 * CAST('0.05' AS DOUBLE)
FROM sample s JOIN counts c USING (stream_id, item)
UNION ALL
SELECT r.stream_id, 'sticky', r.item, r.est_freq, c.freq >= 10000 * CAST('0.05' AS DOUBLE)
FROM sticky_reported r JOIN counts c USING (stream_id, item)"""
)
