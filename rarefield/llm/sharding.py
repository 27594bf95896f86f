"""Sharding by weighted rendezvous hashing.

Every shard draws a score for a record from the record's key, and the highest
score wins.  A further shard can only win records for itself, so growing from
n to n+1 equal shards moves about 1/(n+1) of the records and no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefield.session import stable
from rarefield.sources.tables import table


def _score(key: Column, shard: int, weight: float) -> Column:
    """A draw whose chance of being the highest is proportional to the weight."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.lit(-float(weight)) / F.log(draw)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a key, from 0, with shares in proportion to ``weights``.

    Equal scores go to the lower shard.  All null keys share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    best = F.greatest(
        *[
            F.struct(_score(key, k, w).alias("score"), F.lit(-k).alias("shard"))
            for k, w in enumerate(weights)
        ],
        F.struct(F.lit(-1.0).alias("score"), F.lit(0).alias("shard")),
    )
    return (-best["shard"]).cast("int")


def number_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """Add ``slot``: the position of a row in its shard, gapless from 0.

    Slots follow the stored order of the rows.  Each task numbers its own rows
    of a shard and adds what earlier tasks hold, so that a large shard is never
    sorted in one place.  Ties cannot occur and repeated rows get slots of
    their own.
    """
    placed = stable(rows.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_part", shard)
        .agg(F.count("*").alias("_rows"))
        .select("_part", shard, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    own = F.row_number().over(Window.partitionBy("_part", shard).orderBy("_place"))
    return (
        placed.withColumn("_own", own)
        .join(offsets, ["_part", shard])
        .withColumn("slot", (F.col("_before") + F.col("_own") - 1).cast("long"))
        .drop("_place", "_part", "_own", "_before")
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Assign every document to one of equal shards by its doc_id alone.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, law, shard, slot
    and grown_shard, the shard if there were one more.  A null text counts as
    empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_slots(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
