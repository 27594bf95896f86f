"""Arrival order of stream records against their stream order.

Streams are ordered by ``seq``, but records may be received late.  The
operators here find late records and measure what a job would get that took
records as they arrive.  No stream is ever sorted in one task: records are cut
into sorted ranges of about equal size, wherever their seqs or times lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefield.operators import frequent as fq
from rarefield.session import broadcast_if_small, stable

# Records without an arrival time count as received last.
_NEVER = 2**63 - 1


def late_records(records: DataFrame) -> DataFrame:
    """(stream_id, seq, received_at, overtaken_at, delay_us) for positions that
    arrived after some higher position of their stream.

    overtaken_at is a suffix minimum over seq.  It is built from a minimum
    per sorted range, a suffix minimum over the (few) ranges, and a suffix
    minimum inside each range.
    """
    ranged = stable(
        records.select("stream_id", "seq", "received_at")
        .repartitionByRange("stream_id", "seq")
        .withColumn("b", F.spark_partition_id())
    )
    per_range = ranged.groupBy("stream_id", "b").agg(F.min("received_at").alias("first"))
    later = Window.partitionBy("stream_id").orderBy(F.col("b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_ranges = per_range.select("stream_id", "b", F.min("first").over(later).alias("after"))
    inside = Window.partitionBy("stream_id", "b").orderBy(F.col("seq").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    overtaken = F.least(F.min("received_at").over(inside), F.col("after"))
    return (
        ranged.join(later_ranges, ["stream_id", "b"])
        .withColumn("overtaken_at", overtaken)
        .where(F.col("overtaken_at") < F.col("received_at"))
        .select(
            "stream_id",
            "seq",
            "received_at",
            "overtaken_at",
            (F.unix_micros("received_at") - F.unix_micros("overtaken_at")).alias("delay_us"),
        )
    )


def arrival_prefix(records: DataFrame, n: int) -> DataFrame:
    """The n items of each stream that were received first, with their ``position`` in that order.

    Items received at the same time go by ``seq``.  ``records`` may hold copies.
    """
    time = F.coalesce(F.unix_micros("received_at"), F.lit(_NEVER))
    heads = fq.stream_heads(records.withColumn("received_us", time), n, by="received_us")
    return fq.stream_positions(heads, "received_us", "seq").where(F.col("position") <= int(n))


def _streams_that_differ(a: DataFrame, b: DataFrame, key: str, amount: F.Column) -> DataFrame:
    """Streams in which ``amount`` differs for some key; a missing key counts as 0."""
    sides = a.select("stream_id", key, amount.alias("x")).unionByName(
        b.select("stream_id", key, (-amount).alias("x"))
    )
    changed = sides.groupBy("stream_id", key).agg(F.sum("x").alias("x")).where("x <> 0")
    return changed.select("stream_id").distinct()


def late_impact(
    records: DataFrame, n: int, phi: float, epsilon: float, delta: float, seed: int
) -> DataFrame:
    """What changes when each stream's first n items are taken by arrival instead of by ``seq``.

    ``records`` are (stream_id, seq, item, received_at), copies included.
    Returns one row per stream:

    * late_positions: the first n items by ``seq`` that were received after an
      item of higher ``seq``;
    * displaced_positions: items among the first n to arrive that are not among
      the first n by ``seq``;
    * sample_changed, sticky_changed: whether the reservoir sample or the sticky
      table differs.  A position keeps its random draws in both orders.

    Without late items nothing differs; an empty table gives no rows.
    """
    fq.check_sticky(phi, epsilon, delta)
    heads = fq.stream_heads(records, n)
    cutoffs = stable(fq.prefix_cutoffs(heads, n))
    by_seq = stable(fq.first_n(heads, n, cutoffs))
    by_arrival = stable(arrival_prefix(records, n))
    ends = broadcast_if_small(cutoffs.select("stream_id", "cutoff_seq"))

    # Of the items behind the prefix, only the first to arrive can matter.
    behind = (
        records.join(ends, "stream_id")
        .where("seq > cutoff_seq")
        .groupBy("stream_id")
        .agg(F.min_by("seq", "received_at").alias("seq"), F.min("received_at").alias("received_at"))
        .where(F.col("received_at").isNotNull())
    )
    known = by_seq.select("stream_id", "seq", "received_at").unionByName(behind)
    late = late_records(known).join(ends, "stream_id").where("seq <= cutoff_seq")
    displaced = by_arrival.join(ends, "stream_id").where("seq > cutoff_seq")

    samples = [fq.reservoir_sample(prefix, cutoffs, phi, seed) for prefix in (by_seq, by_arrival)]
    sticky = [
        fq.sticky_counts(prefix, n, phi, epsilon, delta, seed, order)
        for prefix, order in ((by_seq, "seq"), (by_arrival, "position"))
    ]
    sample_changed = _streams_that_differ(*samples, "seq", F.lit(1))
    sticky_changed = _streams_that_differ(*sticky, "item", F.col("est_freq"))

    result = cutoffs.select("stream_id")
    for found, name in ((late, "late_positions"), (displaced, "displaced_positions")):
        result = result.join(found.groupBy("stream_id").agg(F.count(F.lit(1)).alias(name)), "stream_id", "left")
    for found, name in ((sample_changed, "sample_changed"), (sticky_changed, "sticky_changed")):
        result = result.join(found.withColumn(name, F.lit(True)), "stream_id", "left")
    return result.na.fill(0).na.fill(False)
