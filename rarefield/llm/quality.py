"""Quality scores: a supervised model of averaged subword vectors.

Every word, every run of three and of four bytes, and every immediate
repetition of a word is hashed to a learned vector.  A document is the mean of
its vectors, and a softmax layer turns the mean into class probabilities.
Because the output is linear in the mean, the vectors are multiplied with the
output layer once after training, and scoring averages one number per class.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.llm.labelled import in_fold, labelled_sample, train_on_sample
from rarefield.llm.text import WHITE, blocks, mix, owners, span_hashes, word_spans
from rarefield.sources.tables import table

SLOT_BITS = 18
#: Slot of "the same word again"; hashed features never use it.
REPEAT = 1 << SLOT_BITS


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every feature of a block."""
    starts, ends, bounds = word_spans(data, offsets)
    words, text = span_hashes(data, starts, ends), owners(bounds)
    again = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    flat = np.where(WHITE[data], np.uint8(0x20), data).astype(np.uint64)
    where, slots = [text, text[1:][again]], [words >> np.uint64(64 - SLOT_BITS)]
    slots.append(np.full(int(again.sum()), REPEAT, np.uint64))
    gram = flat
    for size in range(2, 5):
        gram = (gram[:-1] << np.uint64(8)) | flat[size - 1 :]
        if size >= 3 and len(gram):
            whole = owner[: len(gram)] == owner[size - 1 :]
            where.append(owner[: len(gram)][whole])
            slots.append(mix(gram[whole] + np.uint64(size)) >> np.uint64(64 - SLOT_BITS))
    return np.concatenate(where), np.concatenate(slots).astype(np.int64)


def _train(dims: int, steps: int, rate: float):
    def train(texts: pa.Array, labels: list[int]) -> bytes:
        examples = []
        for data, offsets in blocks(texts):
            text, slot = _features(data, offsets)
            both, counts = np.unique((text << (SLOT_BITS + 1)) | slot, return_counts=True)
            text, slot = both >> (SLOT_BITS + 1), both & ((1 << (SLOT_BITS + 1)) - 1)
            cuts = np.searchsorted(text, np.arange(1, len(offsets) - 1))
            examples += zip(np.split(slot, cuts), np.split(counts, cuts), strict=True)
        classes = sorted(set(labels))
        random = np.random.default_rng(7)
        vectors = random.uniform(-1 / dims, 1 / dims, (REPEAT + 1, dims)).astype(np.float32)
        output = np.zeros((dims, len(classes)), np.float32)
        bias = np.zeros(len(classes), np.float32)
        for step in range(steps):
            if step % len(examples) == 0:
                order = random.permutation(len(examples))
            k = order[step % len(examples)]
            slots, counts = examples[k]
            if not len(slots):
                continue
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ vectors[slots]
            logits = mean @ output + bias
            chance = np.exp(logits - logits.max())
            chance /= chance.sum()
            chance[classes.index(labels[k])] -= 1
            chance *= rate * (1 - step / steps)
            # The mean spreads a step thinly over many features; the norm restores its length.
            vectors[slots] -= np.outer(share / np.dot(share, share), output @ chance)
            output -= np.outer(mean, chance)
            bias -= chance
        packed = io.BytesIO()
        np.savez(packed, table=vectors @ output, bias=bias, classes=np.array(classes))
        return packed.getvalue()

    return train


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    folds: int = 4,
    held_out: int = 2,
    rows: int = 8_000,
    dims: int = 8,
    steps: int = 8_000,
    rate: float = 0.1,
) -> bytes | None:
    """Learn from at most ``rows`` labelled documents outside the held-out fold.

    ``steps`` documents are visited in shuffled rounds over the sample.  Returns
    the packed model, or None without labels.
    """
    sample = labelled_sample(docs, labels, label, folds, held_out, rows)
    return train_on_sample(sample, _train(dims, steps, rate))


def quality_score(spark: SparkSession, model: bytes | None, good: int = 1):
    """A column function from text to the probability of the class ``good``.

    A null or empty text is scored by the class frequencies alone.  Without a
    model nothing speaks against a document and every score is 1.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if shared.value is not None:
            with np.load(io.BytesIO(shared.value)) as stored:
                table, bias, classes = stored["table"], stored["bias"], stored["classes"]
        for texts in batches:
            scores = [np.empty(0)]
            if shared.value is None:
                scores.append(np.ones(len(texts)))
            for data, offsets in blocks(texts) if shared.value is not None else ():
                text, slot = _features(data, offsets)
                n = len(offsets) - 1
                size = np.maximum(np.bincount(text, minlength=n), 1)
                logits = np.stack(
                    [np.bincount(text, column[slot], n) / size for column in table.T], axis=1
                )
                logits += bias
                chance = np.exp(logits - logits.max(axis=1, keepdims=True))
                scores.append(chance[:, classes == good].sum(axis=1) / chance.sum(axis=1))
            yield pa.array(np.concatenate(scores), pa.float64())

    return score


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, least: float = 0.7, **training: float
) -> DataFrame:
    """The documents whose quality score is at least ``least``, with all their columns."""
    score = quality_score(docs.sparkSession, train_quality(docs, labels, **training))
    return docs.where(score(docs["text"]) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fold.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7).
    """
    docs = table(spark, tables_dir, "documents")
    score = quality_score(spark, train_quality(docs, table(spark, tables_dir, "labels")))
    return docs.select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
