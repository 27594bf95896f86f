"""Spelling variants against comparisons of all pairs; the words are made up."""

import random

import pytest

from rarefield.llm.spelling import near_words, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("block_chars", [60, 100_000])
def test_near_words_equal_all_pairs(spark, block_chars):
    draw = random.Random(3)
    words = {"aaaaaaa", "aaaaaaaa", "abababab", "babababa", "éléphant", "elephant", "x" * 3000}
    words |= {"x" * 1500 + "y" + "x" * 1499, "straße" * 2}
    while len(words) < 220:
        word = "".join(draw.choices("abé", k=draw.choice([7, 8, 9])))
        words |= {word, word[:3] + word[4:] if len(word) > 7 else word + "a"}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = {(r["word"], r["near"]) for r in near_words(table, block_chars).collect()}
    assert found == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_forms_lead_to_the_root(spark):
    counts = {"government": 400, "goverment": 40, "govermnt": 4, "govermen": 3, "Government": 1}
    texts = [(" ".join([word] * n), k) for k, (word, n) in enumerate(counts.items())]
    texts += [("singular. short words", 9), (None, 10), ("", 11)]
    table = spark.createDataFrame(texts, "text string, n long")  # n clashes with a result column
    rows = {r["word"]: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert rows == {
        "government": (None, "government", 401, 1, None),
        "goverment": ("government", "government", 40, 3, 401),
        "govermnt": ("goverment", "government", 4, 1, 40),
        "govermen": ("goverment", "government", 3, 1, 40),
    }


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
