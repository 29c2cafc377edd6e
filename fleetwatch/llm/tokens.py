"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with NumPy.

A word is a maximal run of bytes outside a set of ASCII separators, after A-Z
are lower-cased. Bytes from 0x80 up always belong to words, so UTF-8 text can be
cut bytewise. A batch is worked through in blocks of about ``BLOCK_BYTES``, and
a longer text in pieces, which bounds a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_bytes(separators) -> np.ndarray:
    """Lookup table: True for bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are separated by white space.
SPACED = word_bytes([0x20, *range(0x09, 0x0E)])
#: Words hold ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = word_bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """Words of consecutive rows: ``data[start[i]:end[i]]`` is word i of row ``row[i]``."""

    first: int
    rows: int
    data: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, UTF-8 bytes) of a string column; a null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of fewer than 2^16 rows that hold about ``size`` bytes, or one longer row."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, side="right")) - 1)
        b = min(b, n, a + 0xFFFF)
        yield a, b
        a = b


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            out = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                out.append(np.multiply.accumulate(steps))
            cls.up, cls.down = out
        return cls.up, cls.down


def _hash_piece(low: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    up, down = _Powers.upto(len(low) + 1)
    total = np.zeros(len(low) + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * up[: len(low)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words(column: pa.Array, is_word: np.ndarray) -> Iterator[Words]:
    """The words of each row, block by block; all words of a row lie in one block."""
    offsets, data = text_buffers(column)
    for a, b in row_blocks(offsets):
        low = LOWER[data[offsets[a] : offsets[b]]]
        bounds = offsets[a : b + 1] - offsets[a]
        inside = is_word[low]
        edge = np.zeros(len(low) + 1, dtype=bool)
        edge[bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(low) else inside
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate((inside[1:], [False])) if len(low) else inside
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        if len(low) <= 2 * BLOCK_BYTES:
            hashes = _hash_piece(low, start, end) if len(low) else np.empty(0, np.uint64)
        else:
            parts, i = [], 0
            while i < len(start):
                j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, side="right")))
                s, e = start[i], end[j - 1]
                parts.append(_hash_piece(low[s:e], start[i:j] - s, end[i:j] - s))
                i = j
            hashes = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        row = np.searchsorted(bounds, start, side="right") - 1
        yield Words(a, b - a, low, hashes, row, start, end)


def windows(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    n = len(h) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += h[k : k + n]
    return mix(out)
