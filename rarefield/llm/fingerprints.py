"""Document fingerprints that scale with the document.

A fingerprint keeps every five-word shingle hash below a fixed threshold, so a
document with ten times the shingles keeps ten times the hashes.  Two
fingerprints are samples of the same hash range whatever the sizes, which makes
their overlap an unbiased estimate of similarity and of containment, and the
fingerprint of several documents together is the union of theirs.

The smallest hash of all is stored beside the sample.  Two short documents may
both have an empty sample; their smallest hashes then agree with a chance equal
to their similarity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
#: Share of all shingle hashes that a fingerprint keeps.
KEPT_SHARE = 0.25
_WHITE = r"[\x20\x09-\x0D]+"
_LOWEST = -(2**63)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, even inside other lambdas."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """Distinct hashes of all runs of ``words`` words, in small letters.

    A shorter text is a single run, and a text without words has none.  A null
    text counts as empty.
    """
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _WHITE, " "))
    hashes = F.transform(F.split(spaced, " "), lambda word: F.xxhash64(word))

    def runs(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - words, F.lit(0)))
        return F.transform(
            starts, lambda k: F.xxhash64(*[F.get(tokens, k + j) for j in range(words)])
        )

    none = F.array().cast("array<bigint>")
    return F.when(spaced == "", none).otherwise(F.array_distinct(_with(hashes, runs)))


def fingerprint(text: Column, share: float = KEPT_SHARE, words: int = WORDS) -> Column:
    """Struct of ``kept``, the sorted shingle hashes below the threshold, and ``least``.

    ``least`` is the smallest hash of all, and null for a text without words.
    """
    limit = F.lit(min(_LOWEST + int(share * 2**64), 2**63 - 1))

    def sketch(hashes: Column) -> Column:
        kept = F.array_sort(F.filter(hashes, lambda h: h <= limit))
        return F.struct(kept.alias("kept"), F.array_min(hashes).alias("least"))

    return _with(shingle_hashes(text, words), sketch)


def as_string(print_: Column) -> Column:
    """All hashes of a fingerprint as one string, the smallest of all first."""
    hashes = F.concat(F.array(print_["least"]), print_["kept"])
    return F.array_join(F.transform(hashes, F.hex), " ")


def merged(left: Column, right: Column) -> Column:
    """Fingerprint of two documents taken together."""
    return F.struct(
        F.array_sort(F.array_union(left["kept"], right["kept"])).alias("kept"),
        F.least(left["least"], right["least"]).alias("least"),
    )


def _shared_part(left: Column, right: Column, shared: Column, total: Column) -> Column:
    same = left["least"].eqNullSafe(right["least"]).cast("double")
    return F.when(total == 0, same).otherwise(shared / total)


def similarity(left: Column, right: Column) -> Column:
    """Estimated share of common shingles among all shingles of both documents.

    Two documents without words are alike; one without words and one with
    words share nothing.
    """
    shared = F.size(F.array_intersect(left["kept"], right["kept"]))
    total = F.size(left["kept"]) + F.size(right["kept"]) - shared
    return _shared_part(left, right, shared, total)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too.

    A part without words is contained in everything.  A part with an empty sample
    counts as contained only where both have the same smallest hash.
    """
    shared = F.size(F.array_intersect(part["kept"], whole["kept"]))
    found = _shared_part(part, whole, shared, F.size(part["kept"]))
    return F.when(part["least"].isNull(), 1.0).otherwise(found)
