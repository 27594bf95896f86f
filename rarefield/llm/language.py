"""Language identification of documents that may mix languages.

Byte trigrams of the labelled documents give each language a distribution.
For a new document every word has a likelihood under each language, and
expectation-maximisation finds the proportions of the languages that explain
the words best.  The language set is the one with the best likelihood after a
penalty for every further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefield.llm.labelled import in_fold
from rarefield.llm.text import LOWER, NOT_LETTER, blocks, mix, owners, word_spans
from rarefield.sources.tables import table

SLOT_BITS = 15
#: Answer for a text without letters.
UNDETERMINED = "und"
_ANY_LETTER = regex.compile(r"\p{L}")


def _trigrams(data: np.ndarray, offsets: np.ndarray):
    """Slots of the trigrams of all words, and where each word and text begins.

    A word is a run of letters with one space on each side, so a word of n
    bytes has n trigrams.
    """
    starts, ends, bounds = word_spans(data, offsets, NOT_LETTER)
    flat = np.full(len(data) + 2, 0x20, np.uint64)
    flat[1:-1] = np.where(NOT_LETTER[data], np.uint8(0x20), LOWER[data])
    # A byte of the neighbouring text never counts as part of a word.
    before, after = flat[:-2].copy(), flat[2:].copy()
    before[starts] = 0x20
    after[ends - 1] = 0x20
    letters = ~NOT_LETTER[data]
    gram = (before[letters] << np.uint64(16)) | (flat[1:-1][letters] << np.uint64(8)) | after[letters]
    slots = (mix(gram) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    first = np.concatenate(([0], np.cumsum(ends - starts)))
    return slots, first, bounds


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of one task per language, as (lang, slot, n)."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch["lang"].to_pylist()
        row = 0
        for data, offsets in blocks(batch["text"]):
            slots, first, bounds = _trigrams(data, offsets)
            for k in range(len(offsets) - 1):
                found = counts.setdefault(langs[row + k], np.zeros(1 << SLOT_BITS, np.int64))
                mine = slots[first[bounds[k]] : first[bounds[k + 1]]]
                np.add.at(found, mine, 1)
            row += len(offsets) - 1
    for lang, found in counts.items():
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(slots)), pa.array(slots), pa.array(found[slots])],
            ["lang", "slot", "n"],
        )


def train_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of their trigrams, from (text, lang).

    Every given document counts; rows without a language are left out.  The
    result has one column per language and a fixed number of slots.
    """
    counts = (
        docs.select("text", "lang")
        .where(F.col("lang").isNotNull())
        .mapInArrow(_count_trigrams, "lang string, slot long, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # at most one row per language and slot
    )
    langs = sorted(set(counts["lang"].to_pylist()))
    totals = np.full((1 << SLOT_BITS, len(langs)), 0.5)
    column = {lang: k for k, lang in enumerate(langs)}
    at = np.array([column[lang] for lang in counts["lang"].to_pylist()], np.int64)
    totals[counts["slot"].to_numpy(), at] += counts["n"].to_numpy()
    return langs, np.log(totals / totals.sum(axis=0)).astype(np.float32)


def _mixture(
    word_odds: np.ndarray, text: np.ndarray, share: np.ndarray, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of every text by expectation-maximisation, and its log-likelihood.

    ``share`` holds the starting proportions; a language that starts at zero
    stays out.
    """
    n = len(share)
    words = np.maximum(np.bincount(text, minlength=n), 1)[:, None]
    for _ in range(rounds):
        belongs = word_odds * share[text]
        belongs /= belongs.sum(axis=1, keepdims=True)
        share = np.stack([np.bincount(text, column, n) for column in belongs.T], axis=1) / words
    fit = np.log((word_odds * share[text]).sum(axis=1))
    return share, np.bincount(text, fit, n)


def _choose(
    slots: np.ndarray, first: np.ndarray, bounds: np.ndarray, logs: np.ndarray
) -> np.ndarray:
    """Shares of the chosen language set of every text; zeros for a text without words."""
    n, langs = len(bounds) - 1, logs.shape[1]
    if not len(slots):
        return np.zeros((n, langs))
    text = owners(bounds)
    odds = np.stack([np.add.reduceat(logs[:, k][slots], first[:-1]) for k in range(langs)], axis=1)
    # Relative to the best language, and never so low that one odd word decides.
    odds = np.exp(np.maximum(odds - odds.max(axis=1, keepdims=True), -12.0)).astype(np.float64)
    share, _ = _mixture(odds, text, np.full((n, langs), 1 / langs), 6)
    ranks = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    penalty = 2.0 * np.log(np.maximum(np.diff(bounds), 2))
    best, best_fit = np.zeros((n, langs)), np.full(n, -np.inf)
    for size in range(1, langs + 1):
        start = np.where(ranks < size, np.maximum(share, 1e-3), 0.0)
        start /= start.sum(axis=1, keepdims=True)
        refit, fit = _mixture(odds, text, start, 0 if size == 1 else 4)
        fit = fit - size * penalty
        better = fit > best_fit
        best[better], best_fit[better] = refit[better], fit[better]
    best[np.diff(bounds) == 0] = 0
    return best


def language_mixture(spark: SparkSession, model: tuple[list[str], np.ndarray]):
    """A column function from text to (lang, share, languages).

    ``languages`` lists the chosen set, of any size, from the largest share
    down; ``lang`` is its first and ``share`` that language's part of the
    words.  A null text, a text without letters and every text of an empty
    model are undetermined with share 0.
    """
    shared = spark.sparkContext.broadcast(model)
    result = "lang string, share double, languages array<string>"

    @F.arrow_udf(result)
    def identify(texts: pa.Array) -> pa.Array:
        langs, logs = shared.value
        shares = [np.zeros((0, max(len(langs), 1)))]
        for data, offsets in blocks(texts):
            if langs:
                shares.append(_choose(*_trigrams(data, offsets), logs))
            else:
                shares.append(np.zeros((len(offsets) - 1, 1)))
        share = np.concatenate(shares)
        order = np.argsort(-share, axis=1, kind="stable")
        has_letter = [bool(_ANY_LETTER.search(text.as_py() or "")) for text in texts]
        top = np.where(has_letter, share.max(axis=1, initial=0.0), 0.0)
        sets = [
            [langs[k] for k in row[: int((part > 0).sum())]] if value > 0 else []
            for row, part, value in zip(order, share, top, strict=True)
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array([s[0] if s else UNDETERMINED for s in sets], pa.string()),
                pa.array(top, pa.float64()),
                pa.array(sets, pa.list_(pa.string())),
            ],
            ["lang", "share", "languages"],
        )

    return identify


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold.

    Returns doc_id, held_out, lang_pred, score (that language's share of the
    words) and languages, the whole chosen set.
    """
    docs = table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    identify = language_mixture(spark, train_languages(docs.where(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), identify("text").alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.share").alias("score"),
        F.col("found.languages").alias("languages"),
    )
