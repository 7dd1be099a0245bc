"""Word splitting and hashing over Arrow text columns, without a Python loop per word.

Texts arrive as Arrow string arrays. They are cut into slices of bounded size, and each slice
is handled as one byte array: separators split words, and a word's 64-bit hash is read off a
running polynomial sum, so the cost is a few array passes per byte whatever the word lengths.
A slice never splits a text, so it is as large as its longest text at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are handled together.
SLICE_BYTES = 1 << 18

#: ASCII white space, the only separators of plain words.
WHITE_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20_111).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z

class TextSlice(NamedTuple):
    """Some consecutive texts: rows ``first`` to ``first + len(offsets) - 1`` of the batch."""

    first: int
    data: np.ndarray  # uint8, all texts after one another
    offsets: np.ndarray  # int64, where each text starts, and the end


class Words(NamedTuple):
    """Words of a slice, in order."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # byte position of the first character
    ends: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's prime and of its inverse."""
    found = []
    for base in (_PRIME, _INVERSE):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


#: Enough for a slice; longer texts have their own made, and let go of.
_SLICE_POWERS = _powers(SLICE_BYTES + 1)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Slices of a string column; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first : last + 1]
        yield TextSlice(first, data[own[0] : own[-1]], own - own[0])
        first = last


def split_words(part: TextSlice, separators: bytes = WHITE_SPACE) -> Words:
    """The words of a slice with their hashes; A-Z count as a-z, other characters as they are."""
    data, offsets = part.data, part.offsets
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    word = inside.take(data)
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = word[:-1]
    text_starts = offsets[:-1][offsets[:-1] < n]
    before[text_starts] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty(n, dtype=bool)
    after[-1] = False
    after[:-1] = word[1:]
    after[text_starts[text_starts > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    up, down = (steps[:n] for steps in (_SLICE_POWERS if n <= SLICE_BYTES else _powers(n)))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES.take(data) * up, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
