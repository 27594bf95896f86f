"""Exact deduplication by sorting the normalised contents.

Sampled splitters range-partition the texts, each task sorts its range
(spilling to disk where needed), and equal texts stand next to each other.  A
window over neighbouring rows then compares whole texts and finds the one that
stays.  Texts that hold a noticeable share of all rows are cut into slices, so
that no task receives a whole hot group; the few first rows of the slices are
compared once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefield.session import broadcast_if_small, stable
from rarefield.sources.tables import table

#: White space that does not count when texts are compared.
IGNORED = " \t\n\x0b\f\r"
# Rows of one hot text that a task gets, and how many of them a sample shows on average.
SLICE_ROWS = 2_000
SLICE_SAMPLES = 10
# Characters of a text that its range is chosen by.
HEAD_CHARS = 32


def normalised(text: Column) -> Column:
    """A text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), IGNORED, "")


def _hot_texts(rows: DataFrame, slice_rows: int) -> DataFrame:
    """Hashes of texts with many copies and the number of slices for each.

    The sample grows with the table, so a text with more than a few times
    ``slice_rows`` copies is found whatever its share of all rows.  One that the sample
    misses is only a little larger; it costs balance, never a wrong result.
    """
    share = min(1.0, SLICE_SAMPLES / slice_rows)
    in_slice = share * slice_rows
    seen = rows.select("row.text").sample(share, seed=11)
    return (
        seen.groupBy(F.xxhash64(normalised(F.col("text"))).alias("_hash"))
        .count()
        .where(F.col("count") >= 2 * in_slice)
        .select("_hash", F.ceil(F.col("count") / in_slice).alias("_slices"))
    )


def sorted_runs(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every document with what its run of equal texts says about it.

    Returns row (all columns of the document), content (the normalised text),
    slice (null for ordinary texts), keep (chars, doc_id of the run's best
    row), copies (rows in the run) and first (true for one row of the run).
    """
    rows = docs.select(F.struct("*").alias("row"))
    hot = broadcast_if_small(stable(_hot_texts(rows, slice_rows)))
    sliced = (
        rows.withColumn("_hash", F.xxhash64(normalised(F.col("row.text"))))
        .join(hot, "_hash", "left")
        .select("row", F.pmod(F.xxhash64(F.monotonically_increasing_id()), "_slices").alias("slice"))
    )
    # Splitters come from the first characters and a hash, so they stay short however long
    # the texts are; the text itself crosses the network once.
    content = normalised(F.col("row.text"))
    runs = (
        sliced.withColumn("slice", F.coalesce("slice", F.lit(-1)))
        .withColumn("head", F.left(content, F.lit(HEAD_CHARS)))
        .withColumn("hash", F.xxhash64(content))
        .repartitionByRange("head", "hash", "slice")
        .withColumn("content", content)
    )
    chars = F.coalesce(F.length("row.text"), F.lit(0))
    order = Window.partitionBy("head", "hash", "slice", "content").orderBy(
        chars.desc(), F.col("row.doc_id").asc_nulls_last()
    )
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.struct(chars.alias("chars"), F.col("row.doc_id").alias("doc_id"))
    return runs.select(
        "row",
        "content",
        F.when(F.col("slice") >= 0, F.col("slice")).alias("slice"),
        F.first(best).over(whole).alias("keep"),
        F.count("*").over(whole).alias("copies"),
        (F.row_number().over(order) == 1).alias("first"),
    )


def _preference() -> Column:
    """The smallest value marks the slice of a hot text that holds the row to keep."""
    doc_id = F.col("keep.doc_id")
    return F.struct(-F.col("keep.chars"), doc_id.isNull(), doc_id, "slice")


def exact_copies(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The decision on every document: doc_id, keep_id, group_size, kept, text_sha256.

    Of documents with the same text apart from white space, the one with the
    most characters stays, then the one with the smallest doc_id (a missing id
    comes last); of rows that tie even then, exactly one is kept.  Empty and
    null texts are equal to each other.  A text with many copies is sorted in
    slices of about ``slice_rows`` rows.
    """
    runs = stable(
        sorted_runs(docs.select("doc_id", "text"), slice_rows).select(
            F.col("row.doc_id").alias("doc_id"),
            F.sha2("content", 256).alias("text_sha256"),
            "slice",
            "keep",
            "copies",
            "first",
        )
    )
    firsts = runs.where(F.col("first") & F.col("slice").isNotNull())
    best = F.min_by(F.struct("keep.doc_id", "slice"), _preference())
    merged = firsts.groupBy("text_sha256").agg(best.alias("_best"), F.sum("copies").alias("_size"))
    merged = broadcast_if_small(stable(merged))
    hot = F.col("slice").isNotNull()
    return runs.join(merged, "text_sha256", "left").select(
        "doc_id",
        F.when(hot, F.col("_best.doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.when(hot, F.col("_size")).otherwise(F.col("copies")).alias("group_size"),
        (F.col("first") & (~hot | (F.col("slice") == F.col("_best.slice")))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    The same document stays as in ``exact_copies``.
    """
    firsts = sorted_runs(docs, slice_rows).where("first")
    ordinary = firsts.where(F.col("slice").isNull())
    hot = firsts.where(F.col("slice").isNotNull()).groupBy("content")
    hot = hot.agg(F.min_by("row", _preference()).alias("row"))
    return ordinary.select("row.*").unionByName(hot.select("row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents, one row per document."""
    return exact_copies(table(spark, tables_dir, "documents"))


DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, coalesce(length(text), 0) AS chars,
           translate(coalesce(text, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '')
               AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST)
"""
