"""Vectorised word hashing of whole Arrow batches.

The functions here run inside Spark tasks.  They read the bytes of a batch of
texts in place and hash every word with array operations, so that a task never
loops over words or characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

_BYTE = np.arange(256)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))
_LETTER = ((_BYTE | 0x20) >= 0x61) & ((_BYTE | 0x20) <= 0x7A) | (_BYTE >= 0x80)
#: Everything but ASCII letters and the bytes of other scripts.
NOT_LETTER = ~_LETTER
#: ASCII capitals become small letters, other bytes stay.
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE | 0x20, _BYTE).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length-1) modulo 2**64, kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hashes(*parts: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes; the order counts."""
    out = parts[0]
    for part in parts[1:]:
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + part)
    return out


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in order, as (bytes, offsets) of blocks; a null counts as empty."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(raw, pa.ChunkedArray):
        raw = raw.combine_chunks()
    if not len(raw):
        return
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(raw):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(raw))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the range of words of every text.

    ``gaps`` marks the bytes that separate words.  A word never reaches from
    one text into the next.
    """
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, from running sums of a polynomial."""
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))
    np.cumsum(terms, out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(raw ^ (ends - starts).astype(np.uint64))


def owners(bounds: np.ndarray) -> np.ndarray:
    """For every word, the position of its text in the block."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
