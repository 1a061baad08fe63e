"""Vectorised hashing of texts held in Arrow batches.

Texts are handled as UTF-8 bytes in blocks of whole documents, so working
arrays stay small whatever the size of a batch. Hashes of any span come from
prefix sums modulo 2^64: a span's sum, divided by the power of its position,
depends only on its content.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 18
SPACES = b" \t\n\v\f\r"


class Block(NamedTuple):
    """Consecutive documents of a batch: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte spans, hashes, and where each document's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text or binary column into blocks of whole rows of about ``limit`` bytes; NULL is empty.

    Memory of earlier batches is handed back first, as later stages reuse the workers.
    """
    pa.default_memory_pool().release_unused()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, index, values = texts.buffers()
    offsets = np.frombuffer(index, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2^64, at least ``size`` of them."""
    return _powers(base, max(1 << 16, 1 << int(size).bit_length()))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed pseudo-random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values times the powers of their positions, from an empty prefix on."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values))[:len(values)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Content hash of each span of the sequence that ``sums`` was made of."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts])


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Content hash of every run of ``size`` consecutive values."""
    count = max(0, len(values) - size + 1)
    sums = prefix_sums(values)
    return mix((sums[size:size + count] - sums[:count]) * powers(BASE_INVERSE, count)[:count])


def split_words(block: Block, lower: bool = False) -> Words:
    """Words between ASCII white space, optionally with A-Z lower-cased; they never cross documents."""
    data = block.data
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    white = np.zeros(256, bool)
    white[list(SPACES)] = True
    space = white[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[block.offsets] = True
    before = np.concatenate(([True], space[:-1])) | cut[:-1] if len(data) else space
    after = np.concatenate((space[1:], [True])) | cut[1:] if len(data) else space
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    hashes = span_hashes(prefix_sums(byte_values()[data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every window of ``width`` consecutive values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    low, span = values, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:count], low[width - span:width - span + count])


def gathered(batches: Iterator[pa.RecordBatch], columns: int) -> list[np.ndarray]:
    """The numeric columns of all batches of a partition, joined."""
    parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
    return [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(columns)]


def window_places(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value of every window of ``width`` consecutive values."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)

    def lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[a] <= values[b], a, b)

    low, span = np.arange(len(values)), 1
    while span * 2 <= width:
        low = lower(low[:-span], low[span:])
        span *= 2
    return lower(low[:count], low[width - span:width - span + count])
