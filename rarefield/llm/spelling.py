"""Grouping of spelling variants in the vocabulary of a corpus.

Two words are near when one inserted, deleted or replaced character turns one
into the other.  A rare word near a much more frequent one is taken for a variant
of it.

Near words are found with full-text indexes of the vocabulary.  One error leaves
either the first or the second half of a word intact.  The second half is matched
exactly in an index that reads words backward, and the match is extended over the
first half, allowing one error; the first half is matched in a second index that
reads the words forward.  A match is an interval of suffix ranks, so its size does
not matter.

A word and a near one also share their first or their last ``EDGE`` characters.
The vocabulary is dealt by these edges into blocks of bounded size, and each block
has an index of its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefield.session import broadcast_if_small, stable

#: Shortest words that are compared; their halves have at least ``EDGE`` characters.
SHORTEST = 7
EDGE = 3
#: Words of ASCII letters and the characters from U+00C0 to U+00FF, which are two bytes each.
WORD = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF]){%d,}" % SHORTEST)
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Characters of the words in one block of the vocabulary.
BLOCK_CHARS = 250_000
#: A word is a variant of a near one that is this many times as frequent.
RATIO = 10


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) of all words of at least ``SHORTEST`` letters in column ``text``.

    Only A to Z become small letters.  Each task adds up its own words first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(found.keys(), pa.binary()).cast(pa.string())
            out = [words, pa.array(found.values(), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(out, ["word", "n"])

        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                found.update(WORD.findall((text.as_py() or b"").lower()))
                if len(found) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    counted = texts.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """Suffix ranks of distinct words, each followed by a delimiter.

    A search begins with all delimiters, ranks 0 to the number of words, and
    ``extend`` puts one more character in front.
    """

    def __init__(self, words: list[np.ndarray]) -> None:
        self.words = len(words)
        last = np.cumsum([len(word) + 1 for word in words]) - 1
        text = np.full(last[-1] + 1, -1, np.int64)
        letters = np.ones(len(text), bool)
        letters[last] = False
        text[letters] = np.concatenate(words)
        # The delimiters differ and sort before all letters, in the order of the words.
        rank = text + self.words
        rank[last] = np.arange(self.words)
        rank = np.unique(rank, return_inverse=True)[1]
        reach, self.size = 1, len(text)
        while rank.max() + 1 < self.size:  # compare twice as many characters in each round
            after = np.zeros(self.size, np.int64)
            after[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (self.size + 1) + after, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank)
        self.word = np.searchsorted(last, order)
        self.letters = np.unique(text[letters])
        #: What stands before each suffix; -1 at the start of a word.
        self.before = text[order - 1]
        # A search in the sorted pairs of character and rank counts earlier occurrences.
        self._pairs = np.sort((self.before + 1) * self.size + np.arange(self.size))

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Rank intervals with ``letter`` in front; an interval may be empty."""
        first = (letter + 1) * self.size
        return np.searchsorted(self._pairs, first + low), np.searchsorted(self._pairs, first + high)

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that begins within each interval, or -1."""
        start = self._pairs[np.searchsorted(self._pairs, low)]
        return np.where(start < high, self.word[start % self.size], -1)

    def fronts(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for the letters that may stand before each interval.

        Narrow intervals are read suffix by suffix; for wide ones every letter of
        the index is tried.
        """
        width = high - low
        wide = width > len(self.letters)
        narrow, wide = np.flatnonzero(~wide), np.flatnonzero(wide)
        of = np.repeat(narrow, width[narrow])
        first = np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow])
        letter = self.before[low[of] + np.arange(len(of)) - first]
        of, letter = np.unique(np.stack([of, letter])[:, letter >= 0], axis=1)
        return (
            np.concatenate([of, np.repeat(wide, len(self.letters))]),
            np.concatenate([letter, np.tile(self.letters, len(wide))]),
        )


def one_error_in_front(
    queries: list[np.ndarray], own: np.ndarray, exact: np.ndarray, index: WordIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (query, word of the index) with exactly one error between them.

    The last ``exact`` characters of a query match as they are; the error lies
    before them.  ``own`` is a query's own place in the index, or -1.
    """
    sizes = np.array([len(word) for word in queries])
    ends = np.cumsum(sizes)
    text = np.concatenate(queries).astype(np.int64)
    # One row for each way still followed: query, characters left, interval, error made.
    ways = (
        np.arange(len(queries)),
        sizes,
        np.zeros(len(queries), np.int64),
        np.full(len(queries), index.words),
        np.zeros(len(queries), bool),
    )
    found = []
    while len(ways[0]):
        query, left, low, high, wrong = ways
        done = wrong & (left == 0)
        found.append(np.stack([query[done], index.whole_words(low[done], high[done])]))
        # Where a query meets only itself, no near word is left to find.
        alone = ~wrong & (high - low == 1) & (index.word[low] == own[query])
        query, left, low, high, wrong = (c[~done & ~alone] for c in ways)
        letter = text[ends[query] - sizes[query] + left - 1]

        free = ~wrong & (sizes[query] - left >= exact[query])
        at, other = index.fronts(low[free], high[free])
        at = np.flatnonzero(free)[at]
        new_low, new_high = index.extend(other, low[at], high[at])
        changed = (left[at] > 0) & (other != letter[at])
        lost, on = free & (left > 0), left > 0
        next_low, next_high = index.extend(letter[on], low[on], high[on])
        ways = [
            (query[at], left[at], new_low, new_high, True),  # the word has a further letter
            (query[at][changed], left[at][changed] - 1, new_low[changed], new_high[changed], True),
            (query[lost], left[lost] - 1, low[lost], high[lost], True),  # it lacks this letter
            (query[on], left[on] - 1, next_low, next_high, wrong[on]),
        ]
        ways = [(*way[:4], np.broadcast_to(way[4], len(way[0]))) for way in ways]
        ways = tuple(np.concatenate(column) for column in zip(*ways))
        ways = tuple(column[ways[3] > ways[2]] for column in ways)
    query, word = np.unique(np.concatenate(found, axis=1), axis=1)
    other = (word >= 0) & (word != own[query])
    return query[other], word[other]


def _near_in_block(rows: pa.Table) -> pa.Table:
    """Near words (word, near, near_n) that share the half on the block's side."""
    forward = rows["side"][0].as_py() == "head"
    words = [np.frombuffer(w.encode("utf-32-le"), "<u4") for w in rows["word"].to_pylist()]
    words = [word[::-1] for word in words] if forward else words
    indexed, asked = (np.flatnonzero(rows[c]) for c in ("indexed", "asked"))
    if len(indexed) and len(asked):
        place = np.full(len(words), -1)
        place[indexed] = np.arange(len(indexed))
        sizes = np.array([len(words[k]) for k in asked])
        exact = sizes // 2 if forward else sizes - sizes // 2
        index = WordIndex([words[k] for k in indexed])
        query, word = one_error_in_front([words[k] for k in asked], place[asked], exact, index)
        query, near = asked[query], indexed[word]
    else:
        query = near = np.empty(0, np.int64)
    columns = [rows["word"].take(query), rows["word"].take(near), rows["n"].take(near)]
    return pa.table(columns, ["word", "near", "near_n"])


def near_words(words: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All near words of every word: (word, near, near_n), some pairs twice.

    ``words`` is (word, n) with distinct words of at least ``SHORTEST``
    characters.  An edge that fills more than one block is cut into slices, and
    every slice of queries meets every slice of the index.
    """
    edges = F.array(
        F.struct(F.lit("head").alias("side"), F.left("word", F.lit(EDGE)).alias("edge")),
        F.struct(F.lit("tail").alias("side"), F.right("word", F.lit(EDGE)).alias("edge")),
    )
    dealt = words.select("word", "n", F.inline(edges))
    sizes = stable(dealt.groupBy("side", "edge").agg(F.sum(F.length("word") + 1).alias("chars")))
    total = sizes.agg(F.sum("chars")).first()[0] or 0
    slices = F.ceil(F.col("chars") / block_chars).cast("int")
    shared = F.pmod(F.xxhash64("edge"), F.lit(total // 2 // block_chars + 1)).cast("string")
    blocks = sizes.select(
        "side",
        "edge",
        slices.alias("slices"),
        F.when(slices > 1, F.concat(F.lit("edge "), "edge")).otherwise(shared).alias("block"),
    )
    own = F.pmod(F.xxhash64("word"), "slices").cast("int")
    return (
        dealt.join(broadcast_if_small(blocks), ["side", "edge"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            "side",
            "block",
            "word",
            "n",
            F.explode(
                F.when(
                    F.col("own") == F.col("other"),
                    F.array(_role("own", "own", True, True)),
                ).otherwise(
                    F.array(_role("own", "other", True, False), _role("other", "own", False, True))
                )
            ).alias("role"),
        )
        .select("side", "block", "word", "n", "role.*")
        .groupBy("side", "block", "index_slice", "query_slice")
        .applyInArrow(_near_in_block, "word string, near string, near_n long")
    )


def _role(index_slice: str, query_slice: str, indexed: bool, asked: bool) -> F.Column:
    return F.struct(
        F.col(index_slice).alias("index_slice"),
        F.col(query_slice).alias("query_slice"),
        F.lit(indexed).alias("indexed"),
        F.lit(asked).alias("asked"),
    )


def spelling_variants(
    texts: DataFrame, ratio: int = RATIO, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Words that occur at least twice in column ``text``, with their variants' forms.

    Returns word, form, root, n, n_near and form_n.  ``n`` counts occurrences and
    ``n_near`` the near words.  ``form`` is the most frequent near word (of equals
    the first in code-point order) if it is at least ``ratio`` times as frequent,
    and null otherwise.  ``root`` is where forms lead in the end.  A null text has
    no words.
    """
    words = stable(count_words(texts).where(F.col("n") >= 2))
    best = (
        near_words(words, block_chars)
        .groupBy("word")
        .agg(
            F.count_distinct("near").alias("n_near"),
            F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"),
        )
    )
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    out = stable(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        )
    )
    return out.join(_roots(out, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(out: DataFrame, ratio: int) -> DataFrame:
    """(word, root) of the words with a form.

    Frequencies grow by ``ratio`` from form to form, so a chain is short, and each
    round doubles the steps taken.
    """
    links = out.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    top = out.agg(F.max("n")).first()[0] or 1
    steps, longest = 1, math.log(top, ratio)
    while steps < longest:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stable(
            links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        )
        steps *= 2
    return links
