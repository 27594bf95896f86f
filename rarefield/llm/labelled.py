"""Labelled documents for the classifiers: held-out folds and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` folds, by the CRC-32 of its id.

    A document without an id belongs to no fold.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int
) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out fold, as (doc_id, text, label).

    The sample is the same for every partitioning.  A document that is stored
    or labelled more than once counts once; unlabelled ones never count.
    """
    marks = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .where(~in_fold(F.col("doc_id"), folds, held_out))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most `rows` ids and labels
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
    )


def train_on_sample(
    sample: DataFrame, train: Callable[[pa.Array, list[int]], bytes]
) -> bytes | None:
    """Run ``train(texts, labels)`` in one Spark task over a bounded sample.

    Returns the packed model, or None when the sample has no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            table = table.sort_by("doc_id")
            model = train(table["text"], table["label"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return bytes(found[0]["model"]) if found else None
