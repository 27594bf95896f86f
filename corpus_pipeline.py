"""From raw documents to a tokenised training mix, in five stages.

Each stage is a function of (spark, docs, sf_dir), where ``docs`` is what the
stage before it kept and ``sf_dir`` holds the stored tables.  ``run`` applies
all stages to the documents table and writes each result, so that a stage reads
stored rows and a lost executor never repeats the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.llm.exact_dedup import drop_exact_copies
from rarefield.llm.mixing import draw_mix
from rarefield.llm.near_dedup import drop_near_copies
from rarefield.llm.quality import keep_good_documents
from rarefield.llm.tokens import default_rank_file, token_codec
from rarefield.session import work_dir
from rarefield.sources.tables import table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    return keep_good_documents(docs, table(spark, sf_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with the same text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    return drop_near_copies(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics are evened out."""
    return draw_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and decode them again.

    Returns doc_id, source, lang, token_ids (packed 32-bit integers) and
    decoded_sha256 over the bytes that the ids stand for, which is the digest of
    the text itself.
    """
    encode, decode = token_codec(spark, default_rank_file())
    encoded = docs.select("doc_id", "source", "lang", encode("text").alias("token_ids"))
    return encoded.withColumn("decoded_sha256", F.sha2(decode("token_ids"), 256))


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the tokenised mix."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
