"""Toxicity scores: sparse logistic regression over hashed word n-grams.

Features are the distinct words, neighbouring pairs and pairs with one word
between them, hashed into a fixed number of slots.  Only the beginning of a word
counts, so that a word is known whatever its ending.  FTRL-proximal learning
gives every slot its own learning rate, and its L1 term keeps the weights of
uninformative slots at exactly zero.  What is left is small enough to
broadcast, and scoring looks only at features with a weight.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.llm.labelled import in_fold, labelled_sample, train_on_sample
from rarefield.llm.text import (
    LOWER,
    NOT_LETTER,
    blocks,
    join_hashes,
    owners,
    span_hashes,
    word_spans,
)
from rarefield.sources.tables import table

SLOT_BITS = 20
#: Bytes of a word that tell it from others.
WORD_START = 5


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every word, pair and skip-pair of a block."""
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, NOT_LETTER)
    words = span_hashes(data, starts, np.minimum(ends, starts + WORD_START))
    text = owners(bounds)
    pairs = text[:-1] == text[1:]
    skips = text[:-2] == text[2:]
    gap = np.full(1, 0x5BD1E995, np.uint64)
    hashes = [
        words,
        join_hashes(words[:-1], words[1:])[pairs],
        join_hashes(words[:-2], gap, words[2:])[skips],
    ]
    where = [text, text[:-1][pairs], text[:-2][skips]]
    slots = np.concatenate(hashes) >> np.uint64(64 - SLOT_BITS)
    return np.concatenate(where), slots.astype(np.int64)


def _distinct(text: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each slot once per text, ordered by text."""
    both = np.unique((text << SLOT_BITS) | slot)
    return both >> SLOT_BITS, both & ((1 << SLOT_BITS) - 1)


class FtrlProximal:
    """Per-coordinate follow-the-regularised-leader for logistic regression."""

    def __init__(self, alpha: float, beta: float, l1: float, l2: float) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << SLOT_BITS) + 1)  # the last coordinate is the intercept
        self.n = np.zeros((1 << SLOT_BITS) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * self.l1 - z
        return np.where(
            np.abs(z) <= self.l1, 0.0, pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        rate_change = (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha
        self.z[at] += error - rate_change * w
        self.n[at] = n + error * error


def _train(alpha: float, beta: float, l1: float, l2: float, epochs: int):
    def train(texts: pa.Array, labels: list[int]) -> bytes:
        examples = []
        for data, offsets in blocks(texts):
            text, slot = _distinct(*_features(data, offsets))
            cuts = np.searchsorted(text, np.arange(1, len(offsets) - 1))
            examples += np.split(slot, cuts)
        model = FtrlProximal(alpha, beta, l1, l2)
        order = np.random.default_rng(7)
        for _ in range(epochs):
            for k in order.permutation(len(examples)):
                model.learn(np.append(examples[k], 1 << SLOT_BITS), labels[k])
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights)
        packed = io.BytesIO()
        np.savez(packed, slots=kept.astype(np.int32), weights=weights[kept].astype(np.float32))
        return packed.getvalue()

    return train


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    folds: int = 5,
    held_out: int = 0,
    rows: int = 16_000,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 6.0,
    l2: float = 0.1,
    epochs: int = 4,
) -> bytes | None:
    """Learn from at most ``rows`` labelled documents outside the held-out fold.

    Returns the packed weights that are not zero, or None without labels.
    """
    sample = labelled_sample(docs, labels, label, folds, held_out, rows)
    return train_on_sample(sample, _train(alpha, beta, l1, l2, epochs))


def toxicity_score(spark: SparkSession, model: bytes | None):
    """A column function from text to the probability of being toxic.

    A null or empty text gets the probability of a text without known words.
    Without a model nothing is known to be toxic and every score is 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros((1 << SLOT_BITS) + 1)
        if shared.value is None:
            table[-1] = -np.inf
        else:
            with np.load(io.BytesIO(shared.value)) as stored:
                table[stored["slots"]] = stored["weights"]
        for texts in batches:
            scores = [np.empty(0)]
            for data, offsets in blocks(texts):
                text, slot = _features(data, offsets)
                known = table[slot] != 0
                text, slot = _distinct(text[known], slot[known])
                total = np.bincount(text, table[slot], len(offsets) - 1) + table[-1]
                with np.errstate(over="ignore"):
                    scores.append(1 / (1 + np.exp(-total)))
            yield pa.array(np.concatenate(scores), pa.float64())

    return score


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5).
    """
    docs = table(spark, tables_dir, "documents")
    score = toxicity_score(spark, train_toxicity(docs, table(spark, tables_dir, "labels")))
    return docs.select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
