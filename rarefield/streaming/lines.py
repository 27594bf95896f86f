"""A stream of plain text lines, one integer each, taken in the order of arrival.

Such lines carry neither a key nor a position, so the job numbers them itself.
A batch is cut into the pieces in which its source delivers it (the splits of
its files, or the partitions of any other source), and these into blocks of some
thousand lines.  Counts per block tell where the n-th item lies; only blocks up to
there are numbered, each on its own, so a long file does not fill a task.

Every batch stores its numbered lines under its batch id, and then how many
lines and items have been seen.  A batch that is repeated after a stop starts
from the numbers of the batch before it, so lines are neither lost nor counted
twice.  Once the n-th item is stored, the query ends and later runs read nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefield.functions.columns import parse_item
from rarefield.operators import frequent as fq
from rarefield.session import broadcast_if_small, stable
from rarefield.streaming import ledger

NUMBERED_SCHEMA = "line_no bigint, item_no bigint, item bigint"
REJECTS_SCHEMA = "line_no bigint, line string"
SEEN_SCHEMA = "lines bigint, items bigint"

# A block has up to two to the power of this many lines.
_BLOCK_BITS = 14


def read_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Lines of the text files in a folder, and of those that land there later.

    Returns (value, piece).  Pieces sort by the time and name of their file and their
    place in it, which is the order in which the file source hands files out.
    """
    return (
        spark.readStream.option("maxFilesPerTrigger", int(max_files_per_trigger))
        .text(path)
        .select(
            "value",
            F.struct(
                "_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start"
            ).alias("piece"),
        )
    )


class LineStreamSink:
    """Stored state of one stream of lines: its first n items and the lines rejected among them."""

    def __init__(self, spark: SparkSession, state_dir: str, n: int):
        fq.check_n(n)
        self.spark = spark
        self.n = int(n)
        ledger.keep_settings(spark, state_dir, n=self.n)
        self.items_dir = os.path.join(state_dir, "items")
        self.rejects_dir = os.path.join(state_dir, "rejects")
        self.seen_dir = os.path.join(state_dir, "seen")
        self.complete = self._seen()[1] >= self.n

    def _seen(self, before: int | None = None) -> tuple[int, int]:
        """Lines and items stored so far, or before a batch."""
        row = ledger.read_latest(self.spark, self.seen_dir, SEEN_SCHEMA, before).first()
        return (row["lines"], row["items"]) if row else (0, 0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines, items = self._seen(before=batch_id)
        if items < self.n:
            numbered = self._number(batch, lines, items)
            taken = numbered.where(F.col("item").isNotNull())
            rejected = numbered.where(F.col("item").isNull())
            ledger.write_version(taken.select("line_no", "item_no", "item"), self.items_dir, batch_id)
            ledger.write_version(rejected.select("line_no", "line"), self.rejects_dir, batch_id)
            last = numbered.agg(F.max("line_no"), F.max("item_no")).first()
            lines, items = max(lines, last[0] or 0), max(items, last[1] or 0)
            seen = self.spark.createDataFrame([(lines, items)], SEEN_SCHEMA)
            ledger.write_version(seen, self.seen_dir, batch_id)
        self.complete = items >= self.n

    def _number(self, batch: DataFrame, lines: int, items: int) -> DataFrame:
        """(line_no, item_no, item, line) of the batch's lines up to the n-th item.

        item_no counts the items up to and including the line.
        """
        piece = F.col("piece") if "piece" in batch.columns else F.spark_partition_id()
        typed = batch.select(
            piece.alias("piece"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
            parse_item(F.col("value")).alias("item"),
        )
        # Places count the rows of a partition, so a block is a run of lines that follow each other.
        typed = typed.withColumn("block", F.shiftright("place", _BLOCK_BITS))
        # One row per block, so a window over all of them stays small.
        earlier = Window.orderBy("piece", "block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = (
            typed.groupBy("piece", "block")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("item").alias("items"))
            .select(
                "piece",
                "block",
                (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + lines).alias("lines_before"),
                (F.coalesce(F.sum("items").over(earlier), F.lit(0)) + items).alias("items_before"),
            )
            .where(F.col("items_before") < self.n)
        )
        # Every block has lines, so the number of those before it is its own.
        upto = Window.partitionBy("lines_before").orderBy("place").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        item_no = F.col("items_before") + F.count("item").over(upto)
        numbered = (
            typed.join(broadcast_if_small(stable(blocks)), ["piece", "block"])
            .withColumn("line_no", F.col("lines_before") + F.row_number().over(upto))
            .withColumn("item_no", item_no)
            .where(
                (F.col("item_no") < self.n) | ((F.col("item_no") == self.n) & F.col("item").isNotNull())
            )
        )
        return stable(numbered.select("line_no", "item_no", "item", "line"))

    def prefix(self) -> DataFrame:
        """The first n items as one stream, (stream_id, seq, item), ``seq`` counting them from 1."""
        stored = ledger.read_all(self.spark, self.items_dir, NUMBERED_SCHEMA)
        one = F.lit(0).cast("bigint").alias("stream_id")
        # Materialised, because a constant key would turn later joins by stream into loops over pairs.
        return stable(stored.select(one, F.col("item_no").alias("seq"), "item"))

    def rejects(self) -> DataFrame:
        """(line_no, line) of the lines before the n-th item that give no item."""
        return ledger.read_all(self.spark, self.rejects_dir, REJECTS_SCHEMA)


def run_line_stream(spark: SparkSession, source: DataFrame, state_dir: str, n: int, once: bool = True):
    """Read lines until the n-th item; return the sink with what was stored.

    ``source`` is a streaming DataFrame with the lines in ``value`` and, if it
    has one, their order of arrival in ``piece``.  With ``once`` the run also
    ends when no more lines are there; otherwise it waits for them.
    """
    sink = LineStreamSink(spark, state_dir, n)
    if sink.complete:
        return sink
    writer = source.writeStream.foreachBatch(sink).option(
        "checkpointLocation", os.path.join(state_dir, "checkpoint")
    )
    query = (writer.trigger(availableNow=True) if once else writer).start()
    while not query.awaitTermination(0.2):
        if sink.complete:
            query.stop()
    return sink
