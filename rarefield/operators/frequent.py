"""Frequent items of item streams: exact counts, reservoir sampling and sticky
sampling, all over the first n items of each stream.

Stream records are typed once: each payload that is an integer becomes an
item, copies of a (stream_id, seq) position collapse to one, and positions
are ordered by ``seq``, not by arrival.

Scale notes
-----------
* Only the head of each stream is de-duplicated and stored: a counting pass
  gives a position somewhat beyond the n-th item, and a filter on it stands
  before the first shuffle.
* The prefix of n items per stream is found without sorting a stream in one
  task: a counting search narrows each stream's seq range bucket by bucket
  (4096 buckets per pass, partial aggregates only) until the n-th item lies
  in a range of at most 65,536 positions, and only that range is ranked.
* The reservoir keeps the ``m`` prefix positions with the lowest hash
  priority.  Priorities are uniform, so a threshold slightly above ``m/L``
  keeps a little more than m candidates per stream; only those are ranked.
  If a stream ever falls short the threshold grows and the filter reruns.
* Randomness is a hash of (seed, tag, stream_id, seq), so a run is
  repeatable on any partitioning and the streaming form gives the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefield.functions.columns import parse_item, uniform
from rarefield.session import broadcast_if_small, stable

_SEARCH_BUCKETS = 4096
_RANKED_RANGE = 1 << 16

RESERVOIR = "reservoir"
STICKY = "sticky"
EXACT = "exact"


# ---------------------------------------------------------------------------
# Parameters


def check_n(n: int) -> None:
    if int(n) != n or n < 1:
        raise ValueError(f"n must be an integer >= 1, got {n!r}")


def check_phi(phi: float) -> None:
    if not 0.0 < float(phi) <= 1.0:
        raise ValueError(f"phi must lie in (0, 1], got {phi!r}")


def check_sticky(phi: float, epsilon: float, delta: float) -> None:
    check_phi(phi)
    if not 0.0 < float(epsilon) < float(phi):
        raise ValueError(f"epsilon must lie in (0, phi), got {epsilon!r}")
    if not 0.0 < float(delta) < 1.0:
        raise ValueError(f"delta must lie in (0, 1), got {delta!r}")


def reservoir_size(phi: float) -> int:
    """m = ceil(1/phi)."""
    return math.ceil(1.0 / float(phi))


def sticky_rate(n: int, phi: float, epsilon: float, delta: float) -> float:
    """Admission probability min(1, r/n) with r = ln(1/(delta*phi))/epsilon."""
    r = math.log(1.0 / (float(delta) * float(phi))) / float(epsilon)
    return min(1.0, r / n)


# ---------------------------------------------------------------------------
# Typing


def typed_records(events: DataFrame) -> DataFrame:
    """One row per (stream_id, seq): (stream_id, seq, payload, received_at, item)."""
    return (
        events.select("stream_id", "seq", "payload", "received_at")
        .dropDuplicates(["stream_id", "seq"])
        .withColumn("item", parse_item(F.col("payload")))
    )


def item_records(events: DataFrame) -> DataFrame:
    """(stream_id, seq, item, received_at) of every record with an item, copies included."""
    return events.select(
        "stream_id", "seq", parse_item(F.col("payload")).alias("item"), "received_at"
    ).where(F.col("item").isNotNull())


def typed_items(events: DataFrame) -> DataFrame:
    """(stream_id, seq, item, received_at) for positions whose payload is an item."""
    return item_records(events).dropDuplicates(["stream_id", "seq"])


def rejected_payloads(events: DataFrame) -> DataFrame:
    """(stream_id, seq, payload, received_at) for positions without an item."""
    return (
        events.select("stream_id", "seq", "payload", "received_at")
        .where(parse_item(F.col("payload")).isNull())
        .dropDuplicates(["stream_id", "seq"])
    )


# ---------------------------------------------------------------------------
# Prefix of the first n items


def _range_size(lo: str, hi: str) -> F.Column:
    return F.col(hi).cast("decimal(21,0)") - F.col(lo).cast("decimal(21,0)") + F.lit(1)


def _head_bounds(records: DataFrame, rows: int) -> DataFrame:
    """(stream_id, bound, last) per stream: at least ``rows`` records lie at or
    below ``bound``, or it is the stream's last seq.

    Ranges are narrowed until no more than four times as many records lie
    below the bound, or the range is a single seq.
    """
    bounds = stable(
        records.groupBy("stream_id").agg(
            F.min("seq").alias("lo"),
            F.max("seq").alias("bound"),
            F.count(F.lit(1)).alias("upto"),
            F.lit(0).cast("bigint").alias("before"),
            F.max("seq").alias("last"),
        )
    )
    wide = (F.col("upto") > 4 * rows) & (F.col("lo") < F.col("bound"))
    while not (search := bounds.where(wide)).isEmpty():
        width = F.floor(_range_size("lo", "bound") / F.lit(_SEARCH_BUCKETS)) + F.lit(1)
        search = search.withColumn("width", width.cast("decimal(21,0)")).drop("upto")
        bucket = (F.col("seq").cast("decimal(21,0)") - F.col("lo")) / F.col("width")
        counted = (
            records.select("stream_id", "seq")
            .join(broadcast_if_small(search), "stream_id")
            .where(F.col("seq").between(F.col("lo"), F.col("bound")))
            .groupBy(*search.columns, F.floor(bucket).cast("bigint").alias("b"))
            .agg(F.count(F.lit(1)).alias("cnt"))
        )
        upto = F.col("before") + F.sum("cnt").over(Window.partitionBy("stream_id").orderBy("b"))
        start = F.col("lo") + F.col("b") * F.col("width")
        end = F.least(F.col("bound").cast("decimal(21,0)"), start + F.col("width") - 1)
        narrowed = (
            counted.withColumn("upto", upto)
            .where((F.col("upto") >= rows) & (F.col("upto") - F.col("cnt") < rows))
            .select(
                "stream_id",
                start.cast("bigint").alias("lo"),
                end.cast("bigint").alias("bound"),
                "upto",
                (F.col("upto") - F.col("cnt")).alias("before"),
                "last",
            )
        )
        bounds = stable(bounds.where(~wide).unionByName(narrowed))
    return bounds.select("stream_id", "bound", "last")


def stream_heads(records: DataFrame, n: int, by: str = "seq") -> DataFrame:
    """The distinct items at the start of each stream: the first n and some more.

    ``by`` names the bigint column whose order counts.  ``records`` may hold
    copies.  Where copies leave a stream with fewer than n
    items although more follow, the heads are taken again with a higher bound.
    """
    check_n(n)
    rows = 2 * int(n)
    places = records.select("stream_id", F.col(by).alias("seq"))
    while True:
        bounds = stable(_head_bounds(places, rows))
        head = records.join(broadcast_if_small(bounds), "stream_id").where(F.col(by) <= F.col("bound"))
        head = stable(head.dropDuplicates(["stream_id", "seq"]))
        short = head.where("bound < last").groupBy("stream_id").count().where(F.col("count") < n)
        if short.isEmpty():
            return head.drop("bound", "last")
        rows *= 4


def prefix_cutoffs(items: DataFrame, n: int) -> DataFrame:
    """(stream_id, items_seen, cutoff_seq) per stream with items.

    cutoff_seq is the seq of the stream's n-th item, or its last item when it
    has fewer than n.
    """
    check_n(n)
    stats = items.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("c"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
    )
    search = stats.where(F.col("c") > int(n)).select(
        "stream_id", "lo", "hi", F.lit(int(n)).cast("bigint").alias("need")
    )
    seqs = items.select("stream_id", "seq")
    while True:
        widest, streams = search.agg(
            F.max(_range_size("lo", "hi")), F.count(F.lit(1))
        ).first()
        if widest is None or widest <= _RANKED_RANGE:
            break
        width = F.floor(_range_size("lo", "hi") / F.lit(_SEARCH_BUCKETS)) + F.lit(1)
        scoped = search.withColumn("width", width.cast("decimal(21,0)"))
        counted = (
            seqs.join(broadcast_if_small(scoped, streams), "stream_id")
            .where(F.col("seq").between(F.col("lo"), F.col("hi")))
            .withColumn(
                "b",
                F.floor(
                    (F.col("seq").cast("decimal(21,0)") - F.col("lo")) / F.col("width")
                ).cast("bigint"),
            )
            .groupBy("stream_id", "lo", "hi", "need", "width", "b")
            .agg(F.count(F.lit(1)).alias("cnt"))
        )
        order = Window.partitionBy("stream_id").orderBy("b").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cum = counted.withColumn("cum", F.sum("cnt").over(order))
        search = cum.where(
            (F.col("cum") - F.col("cnt") < F.col("need")) & (F.col("cum") >= F.col("need"))
        ).select(
            "stream_id",
            (F.col("lo") + F.col("b") * F.col("width")).cast("bigint").alias("lo"),
            F.least(
                F.col("hi").cast("decimal(21,0)"),
                F.col("lo") + (F.col("b") + 1) * F.col("width") - 1,
            ).cast("bigint").alias("hi"),
            (F.col("need") - (F.col("cum") - F.col("cnt"))).alias("need"),
        )
        search = search.cache()
    ranked = (
        seqs.join(broadcast_if_small(search, streams or 0), "stream_id")
        .where(F.col("seq").between(F.col("lo"), F.col("hi")))
        .withColumn("r", F.row_number().over(Window.partitionBy("stream_id").orderBy("seq")))
        .where(F.col("r") == F.col("need"))
        .select("stream_id", F.col("seq").alias("found"))
    )
    return stats.join(ranked, "stream_id", "left").select(
        "stream_id",
        F.least(F.col("c"), F.lit(int(n))).cast("bigint").alias("items_seen"),
        F.coalesce(F.col("found"), F.col("hi")).alias("cutoff_seq"),
    )


def first_n(items: DataFrame, n: int, cutoffs: DataFrame | None = None) -> DataFrame:
    """Items of each stream's prefix: the n items of lowest seq."""
    if cutoffs is None:
        cutoffs = prefix_cutoffs(items, n)
    ends = broadcast_if_small(cutoffs.select("stream_id", "cutoff_seq"))
    return items.join(ends, "stream_id").where(
        F.col("seq") <= F.col("cutoff_seq")
    ).drop("cutoff_seq")


def prefix_positions(prefix: DataFrame) -> DataFrame:
    """Add the 1-based position of each prefix item within its stream.

    Positions are numbered inside seq buckets of bounded size and offset by
    the item counts of the earlier buckets, so no stream is sorted whole in
    one task.
    """
    stats = prefix.groupBy("stream_id").agg(
        F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("c")
    )
    width = (
        F.floor(_range_size("lo", "hi") / F.greatest(F.lit(1), F.ceil(F.col("c") / F.lit(_RANKED_RANGE // 4))))
        + F.lit(1)
    ).cast("decimal(21,0)")
    bucketed = prefix.join(stats.withColumn("width", width), "stream_id").withColumn(
        "b",
        F.floor((F.col("seq").cast("decimal(21,0)") - F.col("lo")) / F.col("width")).cast("bigint"),
    )
    sizes = bucketed.groupBy("stream_id", "b").agg(F.count(F.lit(1)).alias("cnt"))
    offsets = sizes.withColumn(
        "offset",
        F.sum("cnt").over(
            Window.partitionBy("stream_id").orderBy("b").rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        - F.col("cnt"),
    ).drop("cnt")
    local = Window.partitionBy("stream_id", "b").orderBy("seq")
    return (
        bucketed.join(offsets, ["stream_id", "b"])
        .withColumn("position", F.col("offset") + F.row_number().over(local))
        .drop("lo", "hi", "c", "width", "b", "offset")
    )


def stream_positions(items: DataFrame, *order: str) -> DataFrame:
    """Add the 1-based position of every item in its whole stream.

    Items stand in the order of the columns ``order``, by default ``seq``.
    They are cut into sorted ranges of about equal size, wherever their seqs
    lie, and numbered from the counts of the earlier ranges.  A long stream
    spreads over many tasks.
    """
    keys = ["stream_id", *(order or ["seq"])]
    placed = stable(
        items.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
    )
    earlier = Window.partitionBy("stream_id").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = placed.groupBy("stream_id", "_part").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_items")
    )
    parts = parts.select(
        "stream_id",
        "_part",
        (F.coalesce(F.sum("_items").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    return (
        placed.join(broadcast_if_small(stable(parts)), ["stream_id", "_part"])
        .withColumn("position", F.col("_place") + F.col("_shift"))
        .drop("_place", "_part", "_shift")
    )


# ---------------------------------------------------------------------------
# Exact counts


def item_counts(prefix: DataFrame) -> DataFrame:
    """(stream_id, item, freq) over the prefix."""
    return prefix.groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("freq"))


def frequent_items(counts: DataFrame, n: int, phi: float) -> DataFrame:
    """Items with freq >= n*phi (in double, with the declared n)."""
    check_n(n)
    check_phi(phi)
    return counts.where(F.col("freq") >= F.lit(float(n) * float(phi)))


def whole_stream_frequent_items(items: DataFrame, phi: float) -> DataFrame:
    """(stream_id, item, freq, share) with freq >= N*phi over every item."""
    check_phi(phi)
    counts = item_counts(items)
    totals = counts.groupBy("stream_id").agg(F.sum("freq").alias("N"))
    return (
        counts.join(totals, "stream_id")
        .where(F.col("freq") >= F.col("N").cast("double") * F.lit(float(phi)))
        .select(
            "stream_id",
            "item",
            "freq",
            (F.col("freq").cast("double") / F.col("N").cast("double")).alias("share"),
        )
    )


def frequent_item_changes(items: DataFrame, n: int, phi: float) -> DataFrame:
    """Items that are frequent in one window of n items but not in the window before, or the reverse.

    Windows are consecutive blocks of exactly n items of a stream, numbered from 1;
    an unfinished last block is left out, and before the first nothing is frequent.
    Returns (stream_id, window_no, item, change, freq, previous_freq), where
    ``change`` is ``entered`` or ``left``.
    """
    check_n(n)
    check_phi(phi)
    numbered = stream_positions(items)
    window_no = (F.floor((F.col("position") - 1) / int(n)) + 1).cast("bigint")
    full = numbered.groupBy("stream_id").agg(F.floor(F.max("position") / int(n)).alias("full"))
    counts = (
        numbered.groupBy("stream_id", window_no.alias("window_no"), "item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    # Each count speaks for its own window and, as the previous one, for the next.
    zero = F.lit(0).cast("bigint")
    both = F.inline(
        F.array(
            F.struct(F.col("window_no").alias("w"), F.col("freq").alias("now"), zero.alias("old")),
            F.struct((F.col("window_no") + 1).alias("w"), zero.alias("now"), F.col("freq").alias("old")),
        )
    )
    least = F.lit(float(n) * float(phi))
    entered, stayed = F.col("freq") >= least, F.col("previous_freq") >= least
    return (
        counts.select("stream_id", "item", both)
        .groupBy("stream_id", F.col("w").alias("window_no"), "item")
        .agg(F.sum("now").alias("freq"), F.sum("old").alias("previous_freq"))
        .where(entered != stayed)
        .join(broadcast_if_small(full), "stream_id")
        .where(F.col("window_no") <= F.col("full"))
        .select(
            "stream_id",
            "window_no",
            "item",
            F.when(entered, "entered").otherwise("left").alias("change"),
            "freq",
            "previous_freq",
        )
    )


# ---------------------------------------------------------------------------
# Reservoir sampling


def reservoir_sample(prefix: DataFrame, cutoffs: DataFrame, phi: float, seed: int) -> DataFrame:
    """(stream_id, seq, item): min(m, L) prefix positions of lowest priority.

    Every subset of that size is equally likely, as with a reservoir of m
    slots filled over the stream.
    """
    check_phi(phi)
    m = reservoir_size(phi)
    spare = m + 8.0 * math.sqrt(m) + 32.0
    keyed = prefix.withColumn(
        "prio", uniform(seed, RESERVOIR, F.col("stream_id"), F.col("seq"))
    )
    lengths = cutoffs.select("stream_id", "items_seen")
    scale = 1.0
    while True:
        taus = lengths.select(
            "stream_id",
            "items_seen",
            F.least(F.lit(1.0), F.lit(spare * scale) / F.col("items_seen")).alias("tau"),
        )
        candidates = keyed.join(broadcast_if_small(taus), "stream_id").where(
            (F.col("prio") <= F.col("tau")) | (F.col("tau") >= 1.0)
        )
        short = (
            candidates.groupBy("stream_id")
            .agg(F.count(F.lit(1)).alias("got"))
            .join(taus, "stream_id", "right")
            .where(F.coalesce(F.col("got"), F.lit(0)) < F.least(F.col("items_seen"), F.lit(m)))
            .count()
        )
        if short == 0:
            break
        scale *= 4.0
    order = Window.partitionBy("stream_id").orderBy("prio", "seq")
    return (
        candidates.withColumn("r", F.row_number().over(order))
        .where(F.col("r") <= m)
        .select("stream_id", "seq", "item")
    )


def reservoir_items(sample: DataFrame) -> DataFrame:
    """(stream_id, item, sampled): distinct sampled items."""
    return sample.groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("sampled"))


# ---------------------------------------------------------------------------
# Sticky sampling


def sticky_counts(
    prefix: DataFrame,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    seed: int,
    order: str = "seq",
) -> DataFrame:
    """(stream_id, item, est_freq): items admitted over the prefix in the order of
    the column ``order``, counted from the admitting occurrence on.

    Each occurrence flips its own repeatable coin, so an item is admitted at
    its first occurrence whose coin succeeds.
    """
    check_n(n)
    check_sticky(phi, epsilon, delta)
    rate = sticky_rate(n, phi, epsilon, delta)
    coin = uniform(seed, STICKY, F.col("stream_id"), F.col("seq")) < F.lit(rate)
    admitted = (
        prefix.where(coin if rate < 1.0 else F.lit(True))
        .groupBy("stream_id", "item")
        .agg(F.min(order).alias("since"))
    )
    return (
        prefix.join(admitted, ["stream_id", "item"])
        .where(F.col(order) >= F.col("since"))
        .groupBy("stream_id", "item")
        .agg(F.count(F.lit(1)).alias("est_freq"))
    )


def sticky_frequent_items(table: DataFrame, n: int, phi: float, epsilon: float) -> DataFrame:
    return table.where(F.col("est_freq") >= F.lit((float(phi) - float(epsilon)) * float(n)))


# ---------------------------------------------------------------------------
# Comparison with the truth


def reported_items(reservoir: DataFrame, sticky_reported: DataFrame, *more: str) -> DataFrame:
    """(stream_id, method, item, more...) for both sampling methods."""
    return reservoir.select("stream_id", F.lit(RESERVOIR).alias("method"), "item", *more).unionByName(
        sticky_reported.select("stream_id", F.lit(STICKY).alias("method"), "item", *more)
    )


def label_estimates(reported: DataFrame, truth: DataFrame) -> DataFrame:
    """(stream_id, method, item, label): '+' when truly frequent, else '-'."""
    marks = truth.select("stream_id", "item", F.lit(True).alias("_true"))
    return reported.join(marks, ["stream_id", "item"], "left").select(
        "stream_id",
        "method",
        "item",
        F.when(F.col("_true"), F.lit("+")).otherwise(F.lit("-")).alias("label"),
    )


def missed_items(reported: DataFrame, truth: DataFrame) -> DataFrame:
    """(stream_id, method, item, freq): truly frequent items a method missed."""
    expected = truth.select(
        "stream_id",
        "item",
        "freq",
        F.explode(F.array(F.lit(RESERVOIR), F.lit(STICKY))).alias("method"),
    )
    return expected.join(reported, ["stream_id", "method", "item"], "left_anti").select(
        "stream_id", "method", "item", "freq"
    )


def report(
    cutoffs: DataFrame,
    counts: DataFrame,
    truth: DataFrame,
    sample: DataFrame,
    sticky: DataFrame,
    sticky_reported: DataFrame,
) -> DataFrame:
    """(stream_id, method, items_seen, structure_size, reported, correct)."""
    marks = truth.select("stream_id", "item", F.lit(1).alias("_t"))
    seen = cutoffs.select("stream_id", "items_seen")

    def tally(df: DataFrame, method: str, size_col: F.Column, reported_df: DataFrame) -> DataFrame:
        size = df.groupBy("stream_id").agg(size_col.alias("structure_size"))
        rep = (
            reported_df.select("stream_id", "item").distinct()
            .join(marks, ["stream_id", "item"], "left")
            .groupBy("stream_id")
            .agg(
                F.count(F.lit(1)).alias("reported"),
                F.count("_t").alias("correct"),
            )
        )
        return (
            seen.join(size, "stream_id", "left")
            .join(rep, "stream_id", "left")
            .select(
                "stream_id",
                F.lit(method).alias("method"),
                "items_seen",
                F.coalesce("structure_size", F.lit(0)).cast("bigint").alias("structure_size"),
                F.coalesce("reported", F.lit(0)).cast("bigint").alias("reported"),
                F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
            )
        )

    return (
        tally(counts, EXACT, F.count(F.lit(1)), truth)
        .unionByName(tally(sample, RESERVOIR, F.count(F.lit(1)), sample))
        .unionByName(tally(sticky, STICKY, F.count(F.lit(1)), sticky_reported))
    )
