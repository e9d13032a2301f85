"""Character n-gram models with interpolated modified Kneser-Ney smoothing.

Characters are reduced to a small alphabet, so a model of four characters
is one table of bounded size, whatever it was trained on.  A word that
repeats the one before it counts as a single special character, one for a
short word used twice and one for longer words and longer runs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.codepoints import Piece, hashes, pieces, words
from punctus.llm.columns import map_arrow

ORDER = 4
# 0 text start, 1-26 a-z, 27-32 accented a e i o u and any other accented letter, then the classes named here.
CAPITAL, DIGIT, BLANK, LINE, STOP, COMMA, MARK, SYMBOL, OTHER_LETTER, TWICE, REPEAT = range(33, 44)
SYMBOLS = 44
SHORT_WORD = 3


@cache
def alphabet() -> np.ndarray:
    """The symbol of every code point."""
    table = np.full(0x110000, OTHER_LETTER, np.uint8)
    for i in range(0x250):
        c = chr(i)
        base = unicodedata.normalize("NFD", c)[0]
        if c.isupper():
            table[i] = CAPITAL
        elif c.isalpha():
            table[i] = ord(c) - 96 if c.isascii() else 27 + max(0, "aeiou".find(base)) if base in "aeiou" else 32
        else:
            table[i] = DIGIT if c.isdigit() else BLANK if c in " \t" else LINE if c in "\r\n" else STOP if c == "." else \
                COMMA if c == "," else MARK if c in "'\"-:;?!()" else SYMBOL
    return table


def marked(piece: Piece, out: np.ndarray, start: int, twice: int, repeat: int) -> tuple[np.ndarray, np.ndarray]:
    """All rows' symbols, each row after ORDER - 1 text starts; and where each row begins (and the last ends).

    ``out`` has the symbol of every character; the others stand for text starts and repeated words.
    """
    starts, ends, rows = words(piece)
    hashed = hashes(piece.chars, starts, ends)
    again = np.flatnonzero((hashed[1:] == hashed[:-1]) & (rows[1:] == rows[:-1])) + 1
    kept = np.ones(len(piece.chars) + 1, bool)
    if len(again):
        long_run = np.append(False, (np.diff(again) == 1)) | (ends[again] - starts[again] > SHORT_WORD)
        gaps = ends[again - 1]  # the blank before the word and the word become one symbol
        out[gaps] = np.where(long_run, repeat, twice)
        inside = np.zeros(len(piece.chars) + 1, np.int32)
        inside[gaps + 1] += 1
        inside[ends[again]] -= 1
        kept = np.cumsum(inside) == 0
    row_at = np.concatenate([[0], np.cumsum(kept[:-1])])[piece.rows]
    out = np.insert(out[kept[:-1]], np.repeat(row_at[:-1], ORDER - 1), start)
    return out, row_at + np.arange(len(row_at)) * (ORDER - 1)


def whole_grams(found: np.ndarray, row_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a gram of one row begins at each symbol but the last few; and where each row's grams begin (and the last end)."""
    inside = np.ones(len(found), bool)
    inside[(row_at[1:, None] - np.arange(1, ORDER)).ravel()] = False
    return inside[:len(found) - ORDER + 1], row_at - np.arange(len(row_at)) * (ORDER - 1)


def grams(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The number of every ORDER-gram, and where each row's begin (and the last end)."""
    found, row_at = marked(piece, alphabet()[piece.chars], 0, TWICE, REPEAT)
    if len(found) < ORDER:
        return np.empty(0, np.int32), np.zeros(len(row_at), np.int64)
    numbers = np.zeros(len(found) - ORDER + 1, np.int32)
    for i in range(ORDER):
        numbers = numbers * SYMBOLS + found[i:i + len(numbers)]
    inside, row_at = whole_grams(found, row_at)
    return numbers[inside], row_at


def count_grams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each ORDER-gram occurs in all documents.  Tasks count first; the sums are formed in shards."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** ORDER, np.int32)
        for batch in batches:
            part = np.concatenate([np.empty(0, np.int32), *(grams(p)[0] for p in pieces(batch.column(0)))])
            total += np.bincount(part, minlength=len(total)).astype(np.int32)
        used = np.flatnonzero(total)
        for i in range(0, len(used), 1 << 16):
            some = used[i:i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some].astype(np.int64))],
                                             names=["gram", "n"])

    rows = map_arrow(docs.select(text), count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(SYMBOLS ** ORDER, np.int64)
    out[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return out


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Bits that each ORDER-gram's last symbol costs after the others.  Without counts all symbols cost the same."""
    orders = [counts.reshape((SYMBOLS,) * ORDER)]
    while orders[-1].ndim > 1:
        orders.append((orders[-1] > 0).sum(axis=0))  # in how many contexts the shorter one occurs
    lower = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    for n in reversed(orders):
        once, twice, thrice, four = (max(1, int((n == i).sum())) for i in (1, 2, 3, 4))
        y = once / (once + 2 * twice)
        discounts = np.clip([0, 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice],
                            [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9]).astype(np.float32)
        cut = discounts[np.minimum(n, 3)]
        total = np.maximum(n.sum(axis=-1, keepdims=True), 1).astype(np.float32)
        spare = np.where(n.sum(axis=-1, keepdims=True) > 0, cut.sum(axis=-1, keepdims=True) / total, 1)
        lower = ((n - cut) / total + spare * lower).astype(np.float32)
    return -np.log2(lower).reshape(-1)
