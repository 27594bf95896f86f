"""Item streams as Structured Streaming queries.

Raw item records are read as a stream with a declared schema.  A
``foreachBatch`` sink then does one of two jobs, and writes each batch's
result as one committed version (see :mod:`rarefield.streaming.ledger`).

* Without ``n`` it appends the typed items and the quarantined payloads.
  Redelivered copies are dropped by Spark's streaming deduplication on
  (stream_id, seq), whose keys live in the checkpointed state store.
* With ``n`` it keeps the **prefix state** and its running exact counts: for
  every stream, its items of lowest seq seen so far, at most n of them.
  Copies are found in the prefix itself, so nothing else is stored.  A record
  beyond the cutoff of a stream that has n items can never enter, because a
  cutoff only moves down; it is dropped first, and once all streams are
  complete nothing more is written.  A late record with a lower seq still
  enters and pushes out the highest position, so results follow seq order,
  not arrival order.  Payloads before the cutoff that give no item go to
  quarantine.

Reservoir and sticky results are computed from the prefix state with the
same operators as the table jobs, so the stream gives exactly the rows the
table gives for the same seed, however the input is cut into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.functions.columns import parse_item
from rarefield.operators import frequent as fq
from rarefield.session import broadcast_if_small, stable
from rarefield.streaming import ledger

ITEM_EVENTS_SCHEMA = "stream_id bigint, seq bigint, received_at timestamp, payload string"
ITEMS_SCHEMA = "stream_id bigint, seq bigint, item bigint, received_at timestamp"
REJECTS_SCHEMA = "stream_id bigint, seq bigint, payload string, received_at timestamp"
COUNTS_SCHEMA = "stream_id bigint, item bigint, freq bigint"


def table_path(tables_dir: str, name: str) -> str:
    """Source path of a stored table for the streaming file source.

    The file source lists folders; a one-character glob makes it accept a
    table stored as a single file as well as one stored as a folder.
    """
    file_name = f"{name}.parquet"
    return os.path.join(tables_dir, file_name[:-1] + "[" + file_name[-1] + "]")


def read_item_stream(
    spark: SparkSession,
    path: str | None,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
    options: dict | None = None,
    columns: dict[str, str] | None = None,
    schema: str = ITEM_EVENTS_SCHEMA,
) -> DataFrame:
    """Raw item records as a streaming DataFrame with a declared schema.

    Any streaming source works (``source_format`` with its ``options``); file
    sources take ``path``, and those without a fixed schema ``schema``.
    ``columns`` gives the columns of ``ITEM_EVENTS_SCHEMA`` as SQL expressions
    over the source's own; a column left out is read by its name.  A message
    queue, for example, has ``{"stream_id": "partition", "seq": "offset",
    "received_at": "timestamp", "payload": "value"}``.
    """
    reader = spark.readStream.format(source_format)
    if source_format in ("parquet", "json", "csv", "orc"):
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    stream = reader.load(path) if path is not None else reader.load()
    record = [field.split() for field in ITEM_EVENTS_SCHEMA.split(", ")]
    columns = columns or {}
    return stream.select(
        *[F.expr(columns.get(name, name)).cast(kind).alias(name) for name, kind in record]
    )


def _before_cutoff(records: DataFrame, cut: DataFrame) -> DataFrame:
    return (
        records.join(cut, "stream_id", "left")
        .where(F.col("cutoff_seq").isNull() | (F.col("seq") < F.col("cutoff_seq")))
        .drop("cutoff_seq")
    )


class ItemStreamSink:
    """State tables of one item-stream job and the per-batch update."""

    def __init__(self, spark: SparkSession, state_dir: str, n: int | None = None):
        if n is not None:
            fq.check_n(n)
        self.spark = spark
        self.n = None if n is None else int(n)
        ledger.keep_settings(spark, state_dir, n=self.n)
        self.items_dir = os.path.join(state_dir, "items")
        self.rejects_dir = os.path.join(state_dir, "rejects")
        self.prefix_dir = os.path.join(state_dir, "prefix")
        self.counts_dir = os.path.join(state_dir, "counts")

    # -- per batch ----------------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        typed = batch.select(
            "stream_id", "seq", "received_at", "payload", parse_item(F.col("payload")).alias("item")
        )
        items = typed.where(F.col("item").isNotNull()).select(
            "stream_id", "seq", "item", "received_at"
        )
        rejects = typed.where(F.col("item").isNull()).select(
            "stream_id", "seq", "payload", "received_at"
        )
        if self.n is None:
            ledger.write_version(items, self.items_dir, batch_id)
            ledger.write_version(rejects, self.rejects_dir, batch_id)
        else:
            self._advance_prefix(items, batch_id)
            self._quarantine(rejects, batch_id)

    def _complete(self, prefix: DataFrame) -> DataFrame:
        """(stream_id, cutoff_seq) of the streams that have their n items."""
        cut = fq.prefix_cutoffs(prefix, self.n).where(F.col("items_seen") >= self.n)
        return broadcast_if_small(stable(cut.select("stream_id", "cutoff_seq")))

    def _quarantine(self, rejects: DataFrame, batch_id: int) -> None:
        """Store payloads without an item that lie before their stream's cutoff."""
        if rejects.isEmpty():
            return
        before = _before_cutoff(rejects, self._complete(self.prefix()))
        if not before.isEmpty():
            ledger.write_version(before, self.rejects_dir, batch_id)

    def _advance_prefix(self, items: DataFrame, batch_id: int) -> None:
        spark = self.spark
        previous = ledger.read_latest(spark, self.prefix_dir, ITEMS_SCHEMA, before=batch_id)
        open_items = _before_cutoff(items, self._complete(previous))
        if open_items.isEmpty():
            return
        # Only the heads of the new records can enter, whatever the batch holds.
        position = ["stream_id", "seq"]
        heads = fq.stream_heads(open_items, self.n)
        fresh = stable(heads.join(previous.select(*position), position, "left_anti"))
        if fresh.isEmpty():
            return
        prefix = fq.first_n(previous.unionByName(fresh), self.n)
        ledger.write_version(prefix, self.prefix_dir, batch_id)
        current = ledger.read_latest(spark, self.prefix_dir, ITEMS_SCHEMA)
        ledger.write_version(fq.item_counts(current), self.counts_dir, batch_id)

    # -- results ------------------------------------------------------------

    def items(self) -> DataFrame:
        return ledger.read_all(self.spark, self.items_dir, ITEMS_SCHEMA)

    def rejects(self) -> DataFrame:
        """Payloads without an item, each position once.

        With ``n``, only those before the n-th item of their stream.
        """
        found = ledger.read_all(self.spark, self.rejects_dir, REJECTS_SCHEMA)
        if self.n is None:
            return found
        # A late item moves a cutoff down, past payloads stored before.
        found = _before_cutoff(found, self._complete(self.prefix()))
        return found.dropDuplicates(["stream_id", "seq"])

    def prefix(self) -> DataFrame:
        return ledger.read_latest(self.spark, self.prefix_dir, ITEMS_SCHEMA)

    def counts(self) -> DataFrame:
        return ledger.read_latest(self.spark, self.counts_dir, COUNTS_SCHEMA)


def run_item_stream(
    spark: SparkSession,
    source: DataFrame,
    state_dir: str,
    n: int | None = None,
    once: bool = True,
):
    """Start the item-stream job on a streaming DataFrame of raw records.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running and the query handle is
    returned.  The Spark checkpoint lives in ``state_dir/checkpoint``.
    """
    sink = ItemStreamSink(spark, state_dir, n)
    if n is None:
        source = source.dropDuplicates(["stream_id", "seq"])
    writer = source.writeStream.foreachBatch(sink).option(
        "checkpointLocation", os.path.join(state_dir, "checkpoint")
    )
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return sink, query
    return sink, writer.start()


def prefix_results(sink: ItemStreamSink, phi: float, epsilon: float, delta: float, seed: int):
    """(cutoffs, prefix, counts, truth, sample, sticky, sticky_reported) of the
    sink's current prefix state."""
    prefix = sink.prefix()
    cutoffs = fq.prefix_cutoffs(prefix, sink.n)
    counts = fq.item_counts(prefix)
    truth = fq.frequent_items(counts, sink.n, phi)
    sample = fq.reservoir_sample(prefix, cutoffs, phi, seed)
    sticky = fq.sticky_counts(prefix, sink.n, phi, epsilon, delta, seed)
    sticky_reported = fq.sticky_frequent_items(sticky, sink.n, phi, epsilon)
    return cutoffs, prefix, counts, truth, sample, sticky, sticky_reported


def labelled_estimates(sink: ItemStreamSink, phi: float, epsilon: float, delta: float, seed: int) -> DataFrame:
    """(stream_id, method, item, estimate, truly_frequent) for the three methods."""
    _, _, counts, truth, sample, sticky, sticky_reported = prefix_results(
        sink, phi, epsilon, delta, seed
    )
    marks = counts.select(
        "stream_id", "item", (F.col("freq") >= F.lit(float(sink.n) * float(phi))).alias("truly_frequent")
    )
    exact = truth.select("stream_id", F.lit(fq.EXACT).alias("method"), "item", F.col("freq").alias("estimate"))
    reservoir = fq.reservoir_items(sample).select(
        "stream_id",
        F.lit(fq.RESERVOIR).alias("method"),
        "item",
        F.lit(None).cast("bigint").alias("estimate"),
    )
    stick = sticky_reported.select(
        "stream_id", F.lit(fq.STICKY).alias("method"), "item", F.col("est_freq").alias("estimate")
    )
    return (
        exact.unionByName(reservoir)
        .unionByName(stick)
        .join(marks, ["stream_id", "item"], "left")
        .select(
            "stream_id",
            "method",
            "item",
            "estimate",
            F.coalesce(F.col("truly_frequent"), F.lit(False)).alias("truly_frequent"),
        )
    )
