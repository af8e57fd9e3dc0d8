"""Word spans and span hashes of many texts at once, for use inside Arrow tasks.

Words are runs of bytes other than space and the control characters 9 to 13.  These separators
are single bytes in UTF-8, so words, lines and windows can be found in the raw text buffer of
an Arrow column without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the output (a bijection)."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size + BLOCK_BYTES, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


class Block:
    """Consecutive texts: their bytes, and where each begins and ends."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.rows = len(bounds) - 1

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of true bytes; runs end where a text ends."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(inside))]
        before[edges], after[edges - 1] = False, False
        return np.nonzero(inside & ~before)[0], np.nonzero(inside & ~after)[0] + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(_IS_WORD[self.data])

    def prefix(self, lower: bool = False) -> np.ndarray:
        """Running sums from which ``hashes`` takes the hash of any span."""
        values = (_VALUES[_LOWER] if lower else _VALUES)[self.data]
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values * _tables(len(self.data))[0][:len(self.data)], out=out[1:])
        return out


def hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand."""
    inverse = _tables(len(prefix))[1]
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(_U))


def first_of_run(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    return np.r_[True, values[1:] != values[:-1]][:len(values)]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = mix(total + words[i:i + count])
    return total


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts of about ``limit`` bytes; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first]:offsets[last]],
                    (offsets[first:last + 1] - offsets[first]).astype(np.int64))
        first = last
