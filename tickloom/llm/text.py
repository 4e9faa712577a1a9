"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Texts arrive in Python workers as Arrow arrays. The helpers here view their
bytes as numpy arrays without making Python strings, and hash words or byte
ranges with prefix sums, so the cost per byte does not depend on word or text
lengths. Work proceeds in chunks of whole texts, which bounds memory by the
chunk size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: An odd multiplier and its inverse modulo 2**64, for polynomial hashes.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


@dataclass
class Chunk:
    """Some consecutive texts of a batch: rows ``first`` to ``last``."""

    first: int
    last: int
    data: np.ndarray      # uint8
    offsets: np.ndarray   # int64, last - first + 1 of them, from 0

    @property
    def n(self) -> int:
        return self.last - self.first


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``size`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        start = offsets[first]
        yield Chunk(first, last, data[start:offsets[last]], offsets[first:last + 1] - start)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _powers(1 << max(int(n - 1).bit_length(), 16), base)[:n]


@lru_cache(maxsize=2)
def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; A-Z share those of a-z if folded."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def space_table() -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(SPACES)] = True
    return table


class RangeHasher:
    """Hashes any byte range of an array in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        terms = byte_values(fold_case)[data]
        terms *= powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.inverse = powers(len(data) + 1, BASE_INVERSE)

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = (ends - starts).astype(np.uint64)
        return mix(self.raw(starts, ends) + length * np.uint64(0xA0761D6478BD642F))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of ranges in ascending order, as ``RangeHasher`` gives them.

    Long texts are taken in pieces, so memory doesn't grow by several numbers a byte."""
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + CHUNK_BYTES, "right")))
        hasher = RangeHasher(data[begin:ends[last - 1]], fold_case)
        hashes[first:last] = hasher(starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return hashes


def word_spans(chunk: Chunk, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words (runs without white space, or without the
    bytes that ``breaks`` marks), and for each text the index of its first
    word (with the total count last)."""
    inside = ~(space_table() if breaks is None else breaks)[chunk.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = chunk.offsets[:-1]
    edges = edges[edges < len(inside)]
    starts[edges] = inside[edges]
    edges = chunk.offsets[1:]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, chunk.offsets)
