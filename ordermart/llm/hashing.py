"""Vectorised hashes of words, shingles and byte ranges of many texts at once.

The bytes of a block of texts get a running sum of ``table[byte] *
BASE**position`` modulo 2**64.  The hash of any byte range is then one
subtraction and one multiplication, so all words or windows of a block are
hashed in a few numpy calls.  Equal ranges have equal hashes in every process.
Memory is about 60 bytes per byte of a block, or of one text longer than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed together up to about this many bytes.
BLOCK = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_TABLE = np.random.Generator(np.random.PCG64(20_240_607)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_TABLE = _TABLE[LOWER]
_powers = {BASE: np.ones(1, dtype=np.uint64), INVERSE: np.ones(1, dtype=np.uint64)}


class Texts(NamedTuple):
    """Consecutive texts of a batch: text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, size: int = BLOCK) -> Iterator[Texts]:
    """The bytes of a string or binary column, in blocks; a null text is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2**64, kept for later calls."""
    if len(_powers[base]) < n:
        factors = np.full(1 << max(12, int(n - 1).bit_length()), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running hash of a byte array; entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_TABLE if lower else _TABLE)[data] * powers(BASE, len(data))[:len(data)], out=out[1:])
    return out


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end), whatever their position."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def word_bounds(texts: Texts, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word of a block.

    Words are runs of the bytes that ``inside`` marks; by default all that
    aren't ASCII white space.  No word crosses from one text into the next.
    """
    if inside is None:
        inside = ~SPACE[texts.data]
    if not len(inside):
        return (np.empty(0, dtype=np.int64),) * 3
    cut = np.zeros(len(inside) + 1, dtype=bool)
    cut[texts.bounds] = True
    start = np.flatnonzero(inside & (cut[:-1] | np.concatenate(([True], ~inside[:-1]))))
    end = np.flatnonzero(inside & (cut[1:] | np.concatenate((~inside[1:], [True])))) + 1
    return start, end, np.searchsorted(texts.bounds, start, side="right") - 1


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, ignoring the case of A-Z, and where each text's words
    begin (one entry more than texts)."""
    start, end, owner = word_bounds(texts)
    h = range_hashes(prefix_sums(texts.data, lower=True), start, end)
    return h, np.searchsorted(owner, np.arange(len(texts.bounds)))


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of all runs of ``size`` words.

    A shorter text counts as one shingle, its whole word sequence; a text
    without words has none.
    """
    words, begin = word_hashes(texts)

    def joined(words: np.ndarray, width: int) -> np.ndarray:
        n = max(0, len(words) - width + 1)
        h = np.full(n, width, dtype=np.uint64)
        for i in range(width):
            h = h * np.uint64(BASE) + words[i:i + n]
        return mix(h)

    whole = joined(words, size)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        if b - a >= size:
            own = np.sort(whole[a:b - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            yield joined(words[a:b], b - a) if b > a else words[:0]
