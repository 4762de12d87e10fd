"""Words of Arrow text columns as NumPy arrays.

A word is a maximal run of characters other than the blank and the control
characters 9 to 13, the separators that ASCII calls white space.  All of them
are single bytes in UTF-8, so texts are handled as bytes and never decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, which bounds memory
# and keeps the arrays of a block in the processor's cache.  A longer text
# makes a block of its own.
BLOCK_BYTES = 1 << 20

_U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """An order-dependent hash of every ``size`` consecutive values."""
    n = max(len(values) - size + 1, 0)
    out = np.zeros(n, _U64)
    for i in range(size):
        out = (out ^ values[i:i + n]) * _U64(0x9E3779B97F4A7C15)
        out ^= out >> _U64(29)
    return mix(out)


def _is_break() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


BREAKS = _is_break()
_CODES = mix(np.arange(1, 257, dtype=_U64) * _U64(_MULTIPLIER))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


class _Powers:
    """Powers of the hash multiplier and of its inverse, made as far as needed."""

    up = np.ones(1, _U64)
    down = np.ones(1, _U64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 4096)
            for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
                steps = np.full(size, base, _U64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down


@dataclass
class Words:
    """The words of a block of texts.

    ``first[i]:first[i + 1]`` are the words of the block's text ``i``;
    ``begin`` and ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    fold_case: bool

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
        up, down = _Powers.upto(len(self.data))
        sums = np.zeros(len(self.data) + 1, _U64)
        np.cumsum((_FOLDED if self.fold_case else _CODES)[self.data] * up, out=sums[1:])
        return mix((sums[self.end] - sums[self.begin]) * down[self.begin])

    def owner(self) -> np.ndarray:
        """For each word, the index of its text in the block."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size
            else np.zeros(0, np.uint8)), offsets


def word_blocks(texts: pa.Array, fold_case: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Split a text column into words, block by block.

    Yields ``(row, row_after, words)`` for consecutive rows of the column.
    """
    data, offsets = text_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        after = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        after = min(max(after, row + 1), rows)
        block = data[offsets[row]:offsets[after]]
        edges = offsets[row:after + 1] - offsets[row]
        blank = BREAKS[block]
        opens, closes = np.ones(len(block), bool), np.ones(len(block), bool)
        opens[1:], closes[:-1] = blank[:-1], blank[1:]
        opens[edges[edges < len(block)]] = True
        closes[edges[edges > 0] - 1] = True
        begin, end = np.flatnonzero(~blank & opens), np.flatnonzero(~blank & closes) + 1
        yield row, after, Words(block, begin, end, np.searchsorted(begin, edges), fold_case)
        row = after
