"""How reliably the sampling methods find frequent items.

A single run of a sampling method says little about its error.  Here many
seeded runs are drawn in the same pass over the prefix: each item meets the
coins of all runs at once, and only the few rows that win one are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefield.functions.columns import uniform
from rarefield.operators import frequent as fq
from rarefield.session import broadcast_if_small, stable


def _each_run(prefix: DataFrame, runs: int) -> DataFrame:
    return prefix.select(
        "stream_id", "seq", "item", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run")
    )


def reservoir_runs(prefix: DataFrame, cutoffs: DataFrame, phi: float, runs: int) -> DataFrame:
    """(stream_id, run, item): distinct sampled items of the reservoirs with seeds 1 to ``runs``."""
    m = fq.reservoir_size(phi)
    lengths = cutoffs.select("stream_id", "items_seen")
    wanted = lengths.agg(F.sum(F.least("items_seen", F.lit(m)))).first()[0] or 0
    priority = uniform(F.col("run"), fq.RESERVOIR, F.col("stream_id"), F.col("seq"))
    order = Window.partitionBy("stream_id", "run").orderBy("priority", "seq")
    # A few more than m positions lie below this priority; more are let in where they do not.
    spare = m + 8.0 * math.sqrt(m) + 32.0
    while True:
        limits = lengths.select("stream_id", (F.lit(spare) / F.col("items_seen")).alias("limit"))
        sampled = stable(
            _each_run(prefix, runs)
            .withColumn("priority", priority)
            .join(broadcast_if_small(limits), "stream_id")
            .where(F.col("priority") <= F.col("limit"))
            .withColumn("r", F.row_number().over(order))
            .where(F.col("r") <= m)
            .select("stream_id", "run", "item")
        )
        if sampled.count() == wanted * runs:
            return sampled.distinct()
        spare *= 4.0


def sticky_runs(
    prefix: DataFrame, n: int, phi: float, epsilon: float, delta: float, runs: int
) -> DataFrame:
    """(stream_id, run, item): items reported by sticky sampling with seeds 1 to ``runs``.

    An estimate never exceeds the true count, so only items whose count reaches
    the reporting limit take part: at most 1 / (phi - epsilon) in a stream.
    """
    able = fq.sticky_frequent_items(
        fq.item_counts(prefix).withColumnRenamed("freq", "est_freq"), n, phi, epsilon
    )
    able = broadcast_if_small(stable(able.select("stream_id", "item")))
    occurrences = prefix.join(able, ["stream_id", "item"]).select("stream_id", "seq", "item")
    coin = uniform(F.col("run"), fq.STICKY, F.col("stream_id"), F.col("seq"))
    rate = fq.sticky_rate(n, phi, epsilon, delta)
    admitted = stable(
        _each_run(occurrences, runs)
        .where(coin < F.lit(rate))
        .groupBy("stream_id", "item", "run")
        .agg(F.min("seq").alias("since"))
    )
    estimates = (
        occurrences.join(broadcast_if_small(admitted), ["stream_id", "item"])
        .where(F.col("seq") >= F.col("since"))
        .groupBy("stream_id", "run", "item")
        .agg(F.count(F.lit(1)).alias("est_freq"))
    )
    return fq.sticky_frequent_items(estimates, n, phi, epsilon).drop("est_freq")


def sampling_accuracy(
    prefix: DataFrame,
    cutoffs: DataFrame,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    runs: int,
) -> DataFrame:
    """Misses and false reports of both sampling methods over the seeds 1 to ``runs``.

    ``prefix`` holds each stream's first n items and ``cutoffs`` their number.
    Returns per stream and method: runs, truly_frequent (number of such items),
    mean_missed and mean_false (items a run fails to report, or reports wrongly,
    on average) and failed_runs (runs that miss at least one item).
    """
    fq.check_n(n)
    fq.check_sticky(phi, epsilon, delta)
    if int(runs) != runs or runs < 1:
        raise ValueError(f"runs must be an integer >= 1, got {runs!r}")
    runs = int(runs)
    # The prefix is small but meets every run's draws, so it is spread over all cores.
    cores = prefix.sparkSession.sparkContext.defaultParallelism
    prefix = stable(prefix.select("stream_id", "seq", "item").repartition(max(cores, prefix.rdd.getNumPartitions())))
    truth = stable(fq.frequent_items(fq.item_counts(prefix), n, phi).select("stream_id", "item"))
    expected = (
        cutoffs.select("stream_id")
        .join(truth.groupBy("stream_id").agg(F.count(F.lit(1)).alias("truly_frequent")), "stream_id", "left")
        .na.fill(0)
    )
    found = fq.reported_items(
        reservoir_runs(prefix, cutoffs, phi, runs),
        sticky_runs(prefix, n, phi, epsilon, delta, runs),
        "run",
    )
    per_run = (
        found.join(truth.withColumn("true", F.lit(1)), ["stream_id", "item"], "left")
        .groupBy("stream_id", "method", "run")
        .agg(F.count("true").alias("hits"), F.count(F.lit(1)).alias("reported"))
    )
    per_method = (
        per_run.join(expected, "stream_id")
        .groupBy("stream_id", "method")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("reported").alias("reported"),
            F.count_if(F.col("hits") == F.col("truly_frequent")).alias("whole"),
        )
    )
    methods = F.explode(F.array(F.lit(fq.RESERVOIR), F.lit(fq.STICKY)))
    return (
        expected.withColumn("method", methods)
        .join(per_method, ["stream_id", "method"], "left")
        .na.fill(0)
        .select(
            "stream_id",
            "method",
            F.lit(runs).cast("bigint").alias("runs"),
            "truly_frequent",
            ((F.col("truly_frequent") * runs - F.col("hits")) / runs).alias("mean_missed"),
            ((F.col("reported") - F.col("hits")) / runs).alias("mean_false"),
            F.when(F.col("truly_frequent") > 0, runs - F.col("whole")).otherwise(0).alias("failed_runs"),
        )
    )
