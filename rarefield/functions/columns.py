"""Column expressions shared by the operators.

Everything here builds JVM-side expressions, so the operators stay inside
whole-stage code generation and never call back into Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest finite double; a value strictly between -MAX and MAX is finite.
# Spark orders NaN above every number, so NaN fails the upper bound too.
_MAX_DOUBLE = 1.7976931348623157e308

# Characters stripped from both ends of an item payload: space, tab, CR, LF.
PAYLOAD_WHITESPACE = " \t\r\n"

# ASCII white space stripped from point-file lines and their fields:
# space, tab, LF, vertical tab, form feed, CR.
LINE_WHITESPACE = " \t\n\u000b\u000c\r"

# A signed decimal integer made only of ASCII digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A finite decimal number: optional sign, digits, an optional point with
# optional fraction digits, and an optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# Grid cells of side d / (2 * sqrt(2)) have a diagonal of d / 2.
CELL_SIDE_DIVISOR = 2 * math.sqrt(2)


def is_finite(c: Column) -> Column:
    """True when the double is neither null, NaN nor infinite."""
    return c.isNotNull() & (c >= -_MAX_DOUBLE) & (c <= _MAX_DOUBLE)


def parse_item(payload: Column) -> Column:
    """Integer item of a stream payload, or null when the payload is not one.

    The payload is stripped of outer space, tab, CR and LF; what is left must
    be an optional ASCII sign and ASCII digits within the signed 64-bit range.
    """
    stripped = F.btrim(payload, F.lit(PAYLOAD_WHITESPACE))
    return F.when(stripped.rlike(INTEGER_PATTERN), stripped.try_cast("bigint"))


def strip_line(c: Column) -> Column:
    """Strip outer ASCII white space."""
    return F.btrim(c, F.lit(LINE_WHITESPACE))


def parse_decimal(field: Column) -> Column:
    """Nearest double of a decimal field, or null when it is no finite number."""
    stripped = strip_line(field)
    value = stripped.try_cast("double")
    return F.when(stripped.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def uniform(seed: int | Column, tag: str, *cols: Column) -> Column:
    """Repeatable uniform double in [0, 1) from a seed, a tag and key columns.

    The first 13 hex digits (52 bits) of the MD5 of "seed:tag:key:..." are
    divided by 2**52.  Equal inputs give equal values on any partitioning,
    and any engine with MD5 can reproduce them.
    """
    first = seed.cast("string") if isinstance(seed, Column) else F.lit(str(int(seed)))
    text = F.concat_ws(":", first, F.lit(tag), *[c.cast("string") for c in cols])
    digits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return digits.cast("double") / F.lit(float(2 ** 52))


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared coordinate differences of two equal-length arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda u, v: (u - v) * (u - v)),
        F.lit(0.0),
        lambda acc, t: acc + t,
    )
