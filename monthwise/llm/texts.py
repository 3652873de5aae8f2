"""Words and 64-bit names of byte ranges for many texts at once, in NumPy.

Tasks cut their Arrow batches into blocks of a few megabytes, so that memory is
bounded by the block, or by one text where a single text is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _byte_table(ranges: list[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words that end at blanks, tabs and line breaks only.
UNSPACED = ~_byte_table([(0x20, 0x20), (0x09, 0x0D)])
#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = _byte_table([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, to be summed up by :func:`prefix_sums`."""
    return _BYTE_VALUES[data]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base modulo 2^64, and their inverses."""
    global _powers, _inverse_powers
    if len(_powers) < size:
        steps = np.full(max(size, 2 * len(_powers)), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE_BASE
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers[:size], _inverse_powers[:size]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``values``; :func:`window_names` reads ranges off it."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def window_names(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit names of the ranges ``[start, end)``: equal content has equal names."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def range_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit names of sorted, disjoint byte ranges of ``data``."""
    names = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _CHUNK_BYTES, "right")))
        base = starts[low]
        sums = prefix_sums(byte_values(data[base : ends[high - 1]]))
        names[low:high] = window_names(sums, starts[low:high] - base, ends[low:high] - base)
        low = high
    return mixed(names + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Consecutive texts of a batch, as bytes with a line break after each."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks; a null text counts as an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        rows = texts.slice(first, last - first).cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"\n".join([row or b"" for row in rows]) + b"\n", np.uint8)
        yield Block(first, data, ends[first:last] - sizes[first:last] - before, ends[first:last] - 1 - before)
        first = last


@dataclass
class Words:
    """Byte ranges of all words of a block; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words_of(data: np.ndarray, text_starts: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The maximal runs of ``word_bytes``; the line break after each text ends its last word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    change = np.diff(inside)
    starts = np.flatnonzero(change == 1)
    return Words(starts, np.flatnonzero(change == -1), np.append(np.searchsorted(starts, text_starts), len(starts)))


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over ``first[i]`` to ``first[i + 1]`` for every text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[first])


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for each i, ``counts[i]`` numbers each."""
    total = int(counts.sum())
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(total)


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def packed(values: np.ndarray, ascending: bool = False) -> bytes:
    """Integers as bytes that compress well: all lowest bytes first, then the next ones.

    ``ascending`` values are stored as their steps, which are smaller.
    """
    if ascending and len(values):
        values = np.append(values[:1], values[1:] - values[:-1])
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    """The integers of type ``kind`` that :func:`packed` turned into ``data``."""
    size = np.dtype(kind).itemsize
    values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ascending else values
