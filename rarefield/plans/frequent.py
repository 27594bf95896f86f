"""Frequent-item jobs over the stored ``item_events`` table.

The head of each stream is typed once per job and checkpointed, because the
prefix search, the exact counts and both samplers all read it.  The ``*_SQL`` constants
state the same results for DuckDB with the default parameters
(n = 10000, phi = 0.05, epsilon = 0.02, delta = 0.1, seed = 42); they use a
plain window per stream, which is fine for a check but not for a cluster.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.operators import frequent as fq
from rarefield.operators.accuracy import sampling_accuracy as measure_accuracy
from rarefield.operators.arrival import late_impact, late_records
from rarefield.session import stable, work_dir
from rarefield.sources.tables import table


class Prefix:
    """Typed items at the start of each stream, the per-stream cutoffs and the prefix."""

    def __init__(self, spark: SparkSession, tables_dir: str, n: int):
        fq.check_n(n)
        self.n = int(n)
        events = table(spark, tables_dir, "item_events")
        self.items = fq.stream_heads(fq.item_records(events), self.n)
        self.cutoffs = stable(fq.prefix_cutoffs(self.items, self.n))
        self.prefix = fq.first_n(self.items, self.n, self.cutoffs)

    def counts(self) -> DataFrame:
        return fq.item_counts(self.prefix)

    def truth(self, phi: float) -> DataFrame:
        return fq.frequent_items(self.counts(), self.n, phi)

    def sample(self, phi: float, seed: int) -> DataFrame:
        return fq.reservoir_sample(self.prefix, self.cutoffs, phi, seed)

    def sticky(self, phi: float, epsilon: float, delta: float, seed: int) -> DataFrame:
        return fq.sticky_counts(self.prefix, self.n, phi, epsilon, delta, seed)


# ---------------------------------------------------------------------------
# Prefix and exact counts


def item_counts(spark: SparkSession, tables_dir: str, n: int = 10000) -> DataFrame:
    """Exact count of every distinct item in each stream's first n items."""
    return Prefix(spark, tables_dir, n).counts()


def frequent_items(spark: SparkSession, tables_dir: str, n: int = 10000, phi: float = 0.05) -> DataFrame:
    """Items making up at least phi of each stream's first n items."""
    fq.check_phi(phi)
    return Prefix(spark, tables_dir, n).truth(phi)


def first_n_items(spark: SparkSession, tables_dir: str, n: int = 10000) -> DataFrame:
    """Each stream's first n items with their position in stream order."""
    prefix = Prefix(spark, tables_dir, n).prefix
    return fq.prefix_positions(prefix).select("stream_id", "seq", "position", "item")


def prefix_cutoff(spark: SparkSession, tables_dir: str, n: int = 10000) -> DataFrame:
    """Where each stream's first n items end, and when they had all arrived."""
    job = Prefix(spark, tables_dir, n)
    streams = table(spark, tables_dir, "item_events").select("stream_id").distinct()
    arrived = job.prefix.groupBy("stream_id").agg(F.max("received_at").alias("last_at"))
    complete = F.coalesce(F.col("items_seen"), F.lit(0)) == job.n
    return (
        streams.join(job.cutoffs, "stream_id", "left")
        .join(arrived, "stream_id", "left")
        .select(
            "stream_id",
            F.coalesce(F.col("items_seen"), F.lit(0)).cast("bigint").alias("items_seen"),
            complete.alias("complete"),
            "cutoff_seq",
            F.when(complete, F.col("last_at")).alias("completed_at"),
        )
    )


def frequent_items_whole_stream(spark: SparkSession, tables_dir: str, phi: float = 0.05) -> DataFrame:
    """Exact frequent items over every item of each stream."""
    items = fq.typed_items(table(spark, tables_dir, "item_events"))
    return fq.whole_stream_frequent_items(items, phi)


PREFIX_ITEMS_SQL = """
WITH records AS (
    SELECT DISTINCT stream_id, seq, received_at, payload FROM item_events
),
typed AS (
    SELECT stream_id, seq, received_at, payload,
           CASE WHEN regexp_full_match(trim(payload, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS item
    FROM records
),
items AS (
    SELECT stream_id, seq, received_at, item FROM typed WHERE item IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY seq) AS position FROM items
),
prefix AS (
    SELECT stream_id, seq, received_at, item, position FROM ranked WHERE position <= 10000
),
counts AS (
    SELECT stream_id, item, count(*)::BIGINT AS freq FROM prefix GROUP BY stream_id, item
),
truth AS (
    SELECT stream_id, item, freq FROM counts WHERE freq >= 10000 * CAST('0.05' AS DOUBLE)
),
sample AS (
    SELECT stream_id, seq, item FROM (
        SELECT stream_id, seq, item,
               row_number() OVER (PARTITION BY stream_id ORDER BY
                   ('0x' || substr(md5('42:reservoir:' || stream_id || ':' || seq), 1, 13))::BIGINT, seq) AS r
        FROM prefix)
    WHERE r <= 20
),
coins AS (
    SELECT stream_id, seq, item,
           ('0x' || substr(md5('42:sticky:' || stream_id || ':' || seq), 1, 13))::BIGINT::DOUBLE
               / 4503599627370496.0
           < least(1.0, ln(1.0 / (CAST('0.1' AS DOUBLE) * CAST('0.05' AS DOUBLE)))
                        / CAST('0.02' AS DOUBLE) / 10000) AS admit
    FROM prefix
),
admitted AS (
    SELECT stream_id, item, min(seq) AS since FROM coins WHERE admit GROUP BY stream_id, item
),
sticky AS (
    SELECT p.stream_id, p.item, count(*)::BIGINT AS est_freq
    FROM prefix p JOIN admitted a ON p.stream_id = a.stream_id AND p.item = a.item AND p.seq >= a.since
    GROUP BY p.stream_id, p.item
),
sticky_reported AS (
    SELECT stream_id, item, est_freq FROM sticky
    WHERE est_freq >= (CAST('0.05' AS DOUBLE) - CAST('0.02' AS DOUBLE)) * 10000
),
reported AS (
    SELECT DISTINCT stream_id, 'reservoir' AS method, item FROM sample
    UNION ALL
    SELECT stream_id, 'sticky' AS method, item FROM sticky_reported
)"""

ITEM_COUNTS_SQL = PREFIX_ITEMS_SQL + "\nSELECT stream_id, item, freq FROM counts"

FREQUENT_ITEMS_SQL = PREFIX_ITEMS_SQL + "\nSELECT stream_id, item, freq FROM truth"

FIRST_N_ITEMS_SQL = (
    PREFIX_ITEMS_SQL + "\nSELECT stream_id, seq, position::BIGINT AS position, item FROM prefix"
)

PREFIX_CUTOFF_SQL = (
    PREFIX_ITEMS_SQL
    + """
SELECT s.stream_id, coalesce(p.items_seen, 0)::BIGINT AS items_seen,
       coalesce(p.items_seen, 0) = 10000 AS complete, p.cutoff_seq,
       CASE WHEN p.items_seen = 10000 THEN p.last_at END AS completed_at
FROM (SELECT DISTINCT stream_id FROM item_events) s
LEFT JOIN (SELECT stream_id, count(*) AS items_seen, max(seq) AS cutoff_seq,
                  max(received_at) AS last_at
           FROM prefix GROUP BY stream_id) p USING (stream_id)"""
)

FREQUENT_ITEMS_WHOLE_STREAM_SQL = (
    PREFIX_ITEMS_SQL
    + """
SELECT c.stream_id, c.item, c.freq, c.freq::DOUBLE / t.total::DOUBLE AS share
FROM (SELECT stream_id, item, count(*)::BIGINT AS freq FROM items GROUP BY stream_id, item) c
JOIN (SELECT stream_id, count(*) AS total FROM items GROUP BY stream_id) t USING (stream_id)
WHERE c.freq >= t.total::DOUBLE * CAST('0.05' AS DOUBLE)"""
)


# ---------------------------------------------------------------------------
# Sampling


def frequent_item_changes(
    spark: SparkSession, tables_dir: str, n: int = 1000, phi: float = 0.05
) -> DataFrame:
    """Items that become or stop being frequent from one window of n items to the next."""
    items = fq.typed_items(table(spark, tables_dir, "item_events"))
    return fq.frequent_item_changes(items, n, phi)


FREQUENT_ITEM_CHANGES_SQL = """
WITH typed AS (
    SELECT DISTINCT stream_id, seq, trim(payload, ' ' || chr(9) || chr(10) || chr(13)) AS p
    FROM item_events
),
items AS (
    SELECT stream_id, seq, TRY_CAST(p AS BIGINT) AS item FROM typed
    WHERE regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL
),
numbered AS (
    SELECT stream_id, item, count(*) OVER (PARTITION BY stream_id) // 1000 AS complete,
           (row_number() OVER (PARTITION BY stream_id ORDER BY seq) - 1) // 1000 + 1 AS window_no
    FROM items
),
counts AS (
    SELECT stream_id, window_no, item, count(*) AS freq FROM numbered
    WHERE window_no <= complete GROUP BY ALL
),
both_sides AS (
    SELECT coalesce(a.stream_id, b.stream_id) AS stream_id,
           coalesce(a.window_no, b.window_no + 1) AS window_no, coalesce(a.item, b.item) AS item,
           coalesce(a.freq, 0) AS freq, coalesce(b.freq, 0) AS previous_freq
    FROM counts a FULL JOIN counts b
      ON a.stream_id = b.stream_id AND a.item = b.item AND a.window_no = b.window_no + 1
)
SELECT stream_id, window_no, item,
       CASE WHEN freq >= 1000 * CAST('0.05' AS DOUBLE) THEN 'entered' ELSE 'left' END AS change,
       freq, previous_freq
FROM both_sides
WHERE (freq >= 1000 * CAST('0.05' AS DOUBLE)) <> (previous_freq >= 1000 * CAST('0.05' AS DOUBLE))
  AND window_no <= (SELECT max(c.window_no) FROM counts c WHERE c.stream_id = both_sides.stream_id)"""


def reservoir_sample(
    spark: SparkSession, tables_dir: str, n: int = 10000, phi: float = 0.05, seed: int = 42
) -> DataFrame:
    """Uniform sample of ceil(1/phi) positions of each stream's first n items."""
    return Prefix(spark, tables_dir, n).sample(phi, seed)


def reservoir_frequent_items(
    spark: SparkSession, tables_dir: str, n: int = 10000, phi: float = 0.05, seed: int = 42
) -> DataFrame:
    """Distinct items of each stream's reservoir sample."""
    return fq.reservoir_items(Prefix(spark, tables_dir, n).sample(phi, seed))


def sticky_counts(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Sticky-sampling table of each stream's first n items."""
    return Prefix(spark, tables_dir, n).sticky(phi, epsilon, delta, seed)


def sticky_frequent_items(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Admitted items whose count since admission reaches (phi - epsilon) n."""
    table_ = Prefix(spark, tables_dir, n).sticky(phi, epsilon, delta, seed)
    return fq.sticky_frequent_items(table_, n, phi, epsilon)


def _estimates(job: Prefix, phi: float, epsilon: float, delta: float, seed: int):
    sample = job.sample(phi, seed)
    sticky = job.sticky(phi, epsilon, delta, seed)
    sticky_reported = fq.sticky_frequent_items(sticky, job.n, phi, epsilon)
    reported = fq.reported_items(fq.reservoir_items(sample), sticky_reported)
    return sample, sticky, sticky_reported, reported


def label_estimates(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Each item reported by the reservoir or sticky method, marked '+' if truly frequent."""
    job = Prefix(spark, tables_dir, n)
    _, _, _, reported = _estimates(job, phi, epsilon, delta, seed)
    return fq.label_estimates(reported, job.truth(phi))


def missed_frequent_items(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Truly frequent items a sampling method failed to report."""
    job = Prefix(spark, tables_dir, n)
    _, _, _, reported = _estimates(job, phi, epsilon, delta, seed)
    return fq.missed_items(reported, job.truth(phi))


def frequent_items_report(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Per stream and method: items seen, structure size, reported and correct."""
    job = Prefix(spark, tables_dir, n)
    sample, sticky, sticky_reported, _ = _estimates(job, phi, epsilon, delta, seed)
    return fq.report(job.cutoffs, job.counts(), job.truth(phi), sample, sticky, sticky_reported)


RESERVOIR_SAMPLE_SQL = PREFIX_ITEMS_SQL + "\nSELECT stream_id, seq, item FROM sample"

RESERVOIR_FREQUENT_ITEMS_SQL = (
    PREFIX_ITEMS_SQL + "\nSELECT stream_id, item, count(*)::BIGINT AS sampled FROM sample GROUP BY stream_id, item"
)

STICKY_COUNTS_SQL = PREFIX_ITEMS_SQL + "\nSELECT stream_id, item, est_freq FROM sticky"

STICKY_FREQUENT_ITEMS_SQL = PREFIX_ITEMS_SQL + "\nSELECT stream_id, item, est_freq FROM sticky_reported"

LABEL_ESTIMATES_SQL = (
    PREFIX_ITEMS_SQL
    + """
SELECT r.stream_id, r.method, r.item, CASE WHEN t.item IS NULL THEN '-' ELSE '+' END AS label
FROM reported r LEFT JOIN truth t ON r.stream_id = t.stream_id AND r.item = t.item"""
)

MISSED_FREQUENT_ITEMS_SQL = (
    PREFIX_ITEMS_SQL
    + """
SELECT t.stream_id, 'reservoir' AS method, t.item, t.freq FROM truth t
WHERE NOT EXISTS (SELECT 1 FROM reported r
                  WHERE r.stream_id = t.stream_id AND r.method = 'reservoir' AND r.item = t.item)
UNION ALL
SELECT t.stream_id, 'sticky' AS method, t.item, t.freq FROM truth t
WHERE NOT EXISTS (SELECT 1 FROM reported r
                  WHERE r.stream_id = t.stream_id AND r.method = 'sticky' AND r.item = t.item)"""
)

FREQUENT_ITEMS_REPORT_SQL = (
    PREFIX_ITEMS_SQL
    + """,
seen AS (SELECT stream_id, count(*) AS items_seen FROM prefix GROUP BY stream_id),
per_method AS (
    SELECT stream_id, 'exact' AS method,
           (SELECT count(*) FROM counts c WHERE c.stream_id = s.stream_id) AS structure_size,
           (SELECT count(*) FROM truth t WHERE t.stream_id = s.stream_id) AS reported,
           (SELECT count(*) FROM truth t WHERE t.stream_id = s.stream_id) AS correct
    FROM seen s
    UNION ALL
    SELECT stream_id, 'reservoir',
           (SELECT count(*) FROM sample x WHERE x.stream_id = s.stream_id),
           (SELECT count(DISTINCT item) FROM sample x WHERE x.stream_id = s.stream_id),
           (SELECT count(DISTINCT x.item) FROM sample x JOIN truth t USING (stream_id, item)
             WHERE x.stream_id = s.stream_id)
    FROM seen s
    UNION ALL
    SELECT stream_id, 'sticky',
           (SELECT count(*) FROM sticky x WHERE x.stream_id = s.stream_id),
           (SELECT count(*) FROM sticky_reported x WHERE x.stream_id = s.stream_id),
           (SELECT count(*) FROM sticky_reported x JOIN truth t USING (stream_id, item)
             WHERE x.stream_id = s.stream_id)
    FROM seen s
)
SELECT p.stream_id, p.method, s.items_seen::BIGINT AS items_seen,
       p.structure_size::BIGINT AS structure_size, p.reported::BIGINT AS reported,
       p.correct::BIGINT AS correct
FROM per_method p JOIN seen s USING (stream_id)"""
)


# ---------------------------------------------------------------------------
# Typing, quarantine and delivery audits


def read_items(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated items keyed by (stream_id, seq).

    Writes to ``output_dir``: ``items`` and ``rejected_payloads`` (quarantine).
    Returns the written items.
    """
    out = output_dir or work_dir(spark, "read-items")
    events = table(spark, tables_dir, "item_events")
    fq.rejected_payloads(events).write.parquet(os.path.join(out, "rejected_payloads"))
    fq.typed_items(events).write.parquet(os.path.join(out, "items"))
    return spark.read.parquet(os.path.join(out, "items"))


def rejected_item_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream records whose payload is not an integer item."""
    return fq.rejected_payloads(table(spark, tables_dir, "item_events")).select(
        "stream_id", "seq", "payload", "received_at"
    )


def redelivered_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions delivered more than once."""
    events = table(spark, tables_dir, "item_events").select("stream_id", "seq")
    return (
        events.groupBy("stream_id", "seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        table(spark, tables_dir, "item_events")
        .select("stream_id", "seq", "received_at")
        .dropDuplicates(["stream_id", "seq"])
    )


def late_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrived after a higher position of the same stream."""
    return late_records(_positions(spark, tables_dir))


def item_stream_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: volume, redeliveries, unparsable payloads, late arrivals, time range."""
    events = table(spark, tables_dir, "item_events")
    rows = events.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    records = fq.typed_records(events)
    positions = records.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("item").isNull()).alias("rejected_positions"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )
    late = late_records(records).groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("late_positions")
    )
    return rows.join(positions, "stream_id").join(late, "stream_id", "left").select(
        "stream_id",
        "rows",
        "positions",
        (F.col("rows") - F.col("positions")).alias("redelivered_rows"),
        "rejected_positions",
        F.coalesce("late_positions", F.lit(0)).cast("bigint").alias("late_positions"),
        "min_seq",
        "max_seq",
        "first_received_at",
        "last_received_at",
    )


def sampling_accuracy(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    runs: int = 50,
) -> DataFrame:
    """How reliably both sampling methods find the frequent items, over many seeds."""
    job = Prefix(spark, tables_dir, n)
    return measure_accuracy(job.prefix, job.cutoffs, n, phi, epsilon, delta, runs)


def stream_late_impact(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10000,
    phi: float = 0.05,
    epsilon: float = 0.02,
    delta: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """What late records change in each stream's first n items and in their samples."""
    records = fq.item_records(table(spark, tables_dir, "item_events"))
    return late_impact(records, n, phi, epsilon, delta, seed)


SAMPLING_ACCURACY_SQL = (
    PREFIX_ITEMS_SQL
    + """,
tries AS (
    SELECT stream_id, seq, item, run,
           ('0x' || substr(md5(run || ':reservoir:' || stream_id || ':' || seq), 1, 13))::BIGINT AS priority,
           ('0x' || substr(md5(run || ':sticky:' || stream_id || ':' || seq), 1, 13))::BIGINT::DOUBLE
               / 4503599627370496.0
           < least(1.0, ln(1.0 / (CAST('0.1' AS DOUBLE) * CAST('0.05' AS DOUBLE)))
                        / CAST('0.02' AS DOUBLE) / 10000) AS admit
    FROM prefix, (SELECT unnest(range(1, 51)) AS run)
),
found AS (
    SELECT DISTINCT stream_id, run, 'reservoir' AS method, item FROM (
        SELECT *, row_number() OVER (PARTITION BY stream_id, run ORDER BY priority, seq) AS r FROM tries)
    WHERE r <= 20
    UNION ALL
    SELECT stream_id, run, 'sticky', item FROM (
        SELECT *, bool_or(admit) OVER (PARTITION BY stream_id, run, item ORDER BY seq) AS counted FROM tries)
    WHERE counted GROUP BY ALL
    HAVING count(*) >= (CAST('0.05' AS DOUBLE) - CAST('0.02' AS DOUBLE)) * 10000
),
per_run AS (
    SELECT s.stream_id, m.method, r.run,
           (SELECT count(*) FROM truth t WHERE t.stream_id = s.stream_id) AS expected,
           count(t.item) AS hits, count(f.item) AS reported
    FROM (SELECT DISTINCT stream_id FROM prefix) s
    CROSS JOIN (VALUES ('reservoir'), ('sticky')) m(method)
    CROSS JOIN (SELECT unnest(range(1, 51)) AS run) r
    LEFT JOIN found f ON f.stream_id = s.stream_id AND f.method = m.method AND f.run = r.run
    LEFT JOIN truth t ON t.stream_id = f.stream_id AND t.item = f.item
    GROUP BY ALL
)
SELECT stream_id, method, 50::BIGINT AS runs, any_value(expected)::BIGINT AS truly_frequent,
       sum(expected - hits)::DOUBLE / 50 AS mean_missed, sum(reported - hits)::DOUBLE / 50 AS mean_false,
       count(*) FILTER (hits < expected)::BIGINT AS failed_runs
FROM per_run GROUP BY stream_id, method"""
)

STREAM_LATE_IMPACT_SQL = (
    PREFIX_ITEMS_SQL
    + """,
arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY received_at, seq) AS place,
           min(received_at) OVER (PARTITION BY stream_id ORDER BY seq DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < received_at AS late
    FROM ranked
),
both_prefixes AS (
    SELECT 'seq' AS side, position AS place, stream_id, seq, item FROM arrivals WHERE position <= 10000
    UNION ALL
    SELECT 'arrival', place, stream_id, seq, item FROM arrivals WHERE place <= 10000
),
draws AS (
    SELECT *, row_number() OVER (PARTITION BY side, stream_id ORDER BY
                  ('0x' || substr(md5('42:reservoir:' || stream_id || ':' || seq), 1, 13))::BIGINT, seq) AS r,
           bool_or(('0x' || substr(md5('42:sticky:' || stream_id || ':' || seq), 1, 13))::BIGINT::DOUBLE
                   / 4503599627370496.0
                   < least(1.0, ln(1.0 / (CAST('0.1' AS DOUBLE) * CAST('0.05' AS DOUBLE)))
                                / CAST('0.02' AS DOUBLE) / 10000))
               OVER (PARTITION BY side, stream_id, item ORDER BY place) AS counted
    FROM both_prefixes
),
samples AS (
    SELECT stream_id, list(seq ORDER BY seq) FILTER (side = 'seq') AS a,
           list(seq ORDER BY seq) FILTER (side = 'arrival') AS b
    FROM draws WHERE r <= 20 GROUP BY stream_id
),
tables AS (
    SELECT stream_id, item, count(*) FILTER (side = 'seq') AS a, count(*) FILTER (side = 'arrival') AS b
    FROM draws WHERE counted GROUP BY stream_id, item
)
SELECT stream_id, count(*) FILTER (late AND position <= 10000)::BIGINT AS late_positions,
       count(*) FILTER (place <= 10000 AND position > 10000)::BIGINT AS displaced_positions,
       (SELECT s.a <> s.b FROM samples s WHERE s.stream_id = arrivals.stream_id) AS sample_changed,
       coalesce((SELECT bool_or(t.a <> t.b) FROM tables t WHERE t.stream_id = arrivals.stream_id), false)
           AS sticky_changed
FROM arrivals GROUP BY stream_id"""
)

READ_ITEMS_SQL = PREFIX_ITEMS_SQL + "\nSELECT stream_id, seq, item, received_at FROM items"

REJECTED_ITEM_PAYLOADS_SQL = (
    PREFIX_ITEMS_SQL + "\nSELECT stream_id, seq, payload, received_at FROM typed WHERE item IS NULL"
)

REDELIVERED_ITEMS_SQL = """
SELECT stream_id, seq, count(*)::BIGINT AS copies
FROM item_events GROUP BY stream_id, seq HAVING count(*) > 1"""

_LATE_SQL = """
WITH positions AS (
    SELECT DISTINCT stream_id, seq, received_at FROM item_events
),
overtaken AS (
    SELECT stream_id, seq, received_at,
           min(received_at) OVER (PARTITION BY stream_id ORDER BY seq DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken_at
    FROM positions
),
late AS (
    SELECT stream_id, seq, received_at, overtaken_at,
           (epoch_us(received_at) - epoch_us(overtaken_at))::BIGINT AS delay_us
    FROM overtaken WHERE overtaken_at < received_at
)"""

LATE_ITEMS_SQL = _LATE_SQL + "\nSELECT * FROM late"

ITEM_STREAM_QUALITY_SQL = (
    _LATE_SQL
    + """,
typed AS (
    SELECT DISTINCT stream_id, seq, payload,
           regexp_full_match(coalesce(trim(payload, ' ' || chr(9) || chr(13) || chr(10)), ''), '[+-]?[0-9]+')
           AND TRY_CAST(trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL AS ok
    FROM item_events
)
SELECT r.stream_id, r.rows::BIGINT AS rows, p.positions::BIGINT AS positions,
       (r.rows - p.positions)::BIGINT AS redelivered_rows,
       p.rejected_positions::BIGINT AS rejected_positions,
       coalesce(l.late_positions, 0)::BIGINT AS late_positions,
       p.min_seq, p.max_seq, r.first_received_at, r.last_received_at
FROM (SELECT stream_id, count(*) AS rows, min(received_at) AS first_received_at,
             max(received_at) AS last_received_at FROM item_events GROUP BY stream_id) r
JOIN (SELECT stream_id, count(*) AS positions, count(*) FILTER (WHERE NOT ok) AS rejected_positions,
             min(seq) AS min_seq, max(seq) AS max_seq FROM typed GROUP BY stream_id) p USING (stream_id)
LEFT JOIN (SELECT stream_id, count(*) AS late_positions FROM late GROUP BY stream_id) l USING (stream_id)"""
)
