"""Vectorised splitting and hashing of Arrow text columns inside tasks.

Texts are handled in pieces of about 260,000 characters, so memory does
not depend on the batch.  Spans are code-point positions within a piece.
Hashes have 64 bits: among n different strings a clash has a chance of
about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Piece:
    """Consecutive rows of a text column: all code points, and where each row begins (and the last ends)."""

    first_row: int
    chars: np.ndarray
    rows: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _letters(fold: bool) -> np.ndarray:
    """A fixed random 64-bit value per code point; with ``fold``, A-Z share those of a-z."""
    table = mix(np.arange(1, 0x110001, dtype=np.uint64) * _BASE)
    if fold:
        table[65:91] = table[97:123]
    return table


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, PIECE * 2)
        _POWERS[:] = [np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, _BASE_INVERSE)]
    return _POWERS[0][:n], _POWERS[1]


def pieces(column: pa.Array, size: int = PIECE) -> Iterator[Piece]:
    """Split a string column into pieces of about ``size`` characters; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        raw = b"" if data is None else memoryview(data)[offsets[first]:offsets[last]]
        chars = np.frombuffer(str(raw, "utf-8").encode("utf-32-le"), np.uint32)
        yield Piece(first, chars, ends[first:last + 1] - ends[first])
        first = last


def words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the runs without blank, tab or line-end characters."""
    chars, rows = piece.chars, piece.rows
    solid = (chars != 32) & (chars - np.uint32(9) > 4)
    if not len(chars):
        return (np.empty(0, np.int64),) * 3
    edge = np.zeros(len(chars) + 1, bool)
    edge[rows] = True
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(rows, starts, "right") - 1


def hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of every span of ``chars``."""
    up, down = _powers(len(chars))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(_letters(fold)[chars] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def windows(hashed: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every k consecutive words of one row, and the position of each first word."""
    n = len(hashed) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * _BASE + hashed[j:j + n]
    at = np.flatnonzero(rows[:n] == rows[k - 1:])
    return mix(total[at]), at


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions ``start, start + 1, ...`` of the given counts, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def shingles(piece: Piece, k: int, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the k-word shingles of every row, and where each row's shingles begin (and the last end).

    A row of fewer words has one shingle, all its words; a row without words has none.
    """
    starts, ends, rows = words(piece)
    hashed = hashes(piece.chars, starts, ends, fold)
    found, at = windows(hashed, rows, k)
    owners = rows[at]
    counts = np.bincount(rows, minlength=len(piece.rows) - 1)
    for short in range(1, k):
        part = np.flatnonzero(counts[rows] == short)
        if len(part):
            few, few_at = windows(hashed[part], rows[part], short)
            found, owners = np.concatenate([found, mix(few + np.uint64(short))]), np.concatenate([owners, rows[part][few_at]])
    order = np.argsort(owners, kind="stable")
    return found[order], np.searchsorted(owners[order], np.arange(len(piece.rows)))
