"""N-gram models of all characters, of any script, with interpolated modified Kneser-Ney smoothing.

Counts and costs are tables that grow with the text, dealt and joined by
gram.  Digits count as one character.  Repeated words are marked as in
:mod:`punctus.llm.characters`, whose smaller models fit in one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctus.llm.characters import ORDER, marked, whole_grams
from punctus.llm.codepoints import Piece, mix, pieces
from punctus.llm.columns import map_arrow
from punctus.llm.filters import texts_of
from punctus.llm.storage import written

# Code points that no text uses: before the first character, and for repeated words.
START, TWICE, REPEAT = 0x10FFFD, 0x10FFFE, 0x10FFFF
_STEP = np.uint64(0x9E3779B97F4A7C15)


def grams(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The characters of every gram, one gram a line, and where each row's begin (and the last end)."""
    chars = np.maximum(piece.chars, 1)
    chars[(chars >= 48) & (chars < 58)] = 48
    found, row_at = marked(piece, chars, START, TWICE, REPEAT)
    if len(found) < ORDER:
        return np.empty((0, ORDER), np.uint32), np.zeros(len(row_at), np.int64)
    inside, row_at = whole_grams(found, row_at)
    return np.lib.stride_tricks.sliding_window_view(found, ORDER)[inside], row_at


def gram_hashes(lines: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every gram."""
    out = np.zeros(len(lines), np.uint64)
    for i in range(ORDER):
        out = out * _STEP + lines[:, i]
    return mix(out)


def gram_texts(lines: np.ndarray) -> pa.Array:
    """The grams as strings."""
    return pa.array(np.ascontiguousarray(lines, np.uint32).view(f"U{ORDER}").ravel(), pa.string())


def gram_lines(texts: pa.ChunkedArray) -> np.ndarray:
    """The inverse of :func:`gram_texts`."""
    return np.array(texts.to_pylist(), f"U{ORDER}").view(np.uint32).reshape(-1, ORDER)


def count_grams(docs: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(gram, n): how often each gram occurs in all documents, or in those whose doc_id is in ``wanted``.

    Tasks count first; the sums are formed by gram.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                lines, _ = grams(piece)
                _, first, n = np.unique(gram_hashes(lines), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([gram_texts(lines[first]), pa.array(n.astype(np.int64))], names=["gram", "n"])

    schema = "gram string, n long"
    counted = map_arrow(docs.select("text"), count, schema) if wanted is None else texts_of(docs, wanted, count, schema)
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(orders: list[DataFrame]) -> list[tuple[int, Column]]:
    """Per table of ``orders``: its rows, and what is taken off a count ``n``, from how many grams occur once to four times."""
    tables = [counts.agg(F.lit(i).alias("i"), F.count(F.lit(1)), *[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)])
              for i, counts in enumerate(orders)]
    out = []
    for _, size, *few in sorted(reduce(DataFrame.union, tables).collect()):
        once, twice, thrice, four = (max(1, x) for x in few)
        y = once / (once + 2 * twice)
        one, two, more = (min(max(cut, 0.1), most) for cut, most in (
            (1 - 2 * y * twice / once, 0.95), (2 - 3 * y * thrice / twice, 1.9), (3 - 4 * y * four / thrice, 2.9)))
        out.append((size, F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)))
    return out


def kneser_ney(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """(gram, bits): what the last character of every gram of ``asked`` costs after the others.

    ``counts`` (gram, n) are those of the text to learn from.  All characters
    that it lacks count as one.  Without counts nothing costs anything.

    The tables of every shorter length are written, not derived anew wherever
    they are used: one plan of all lengths would fill the driver's memory.
    """
    orders = [counts.select("gram", "n")]
    for size in range(ORDER - 1, 0, -1):  # in how many contexts the shorter gram occurs
        orders.append(written(orders[-1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.count(F.lit(1)).alias("n"))))
    discounts = _discounts(orders)
    found = asked.sparkSession.range(1).select(F.lit("").alias("gram"), F.lit(1 / (discounts[-1][0] + 1)).alias("p"))
    for size, (known, (_, cut)) in enumerate(zip(reversed(orders), reversed(discounts)), 1):
        known = known.withColumn("cut", cut)
        context = F.substring("gram", 1, size - 1).alias("context")
        contexts = known.groupBy(context).agg(F.sum("n").alias("total"), F.sum("cut").alias("spare"))
        wanted = asked.select(F.substring("gram", ORDER - size + 1, size).alias("gram")).distinct()
        shorter = found.select(F.col("gram").alias("ending"), F.col("p").alias("lower"))
        found = (wanted.join(known, "gram", "left")
                 .select("gram", "n", "cut", context, F.substring("gram", 2, size - 1).alias("ending"))
                 .join(contexts, "context", "left").join(shorter, "ending")
                 .select("gram", F.when(F.col("total").isNull(), F.col("lower")).otherwise(
                     (F.coalesce(F.col("n") - F.col("cut"), F.lit(0.0)) + F.col("spare") * F.col("lower")) / F.col("total"))
                     .alias("p")))
        if size < ORDER:
            found = written(found)
    return found.select("gram", (-F.log2("p")).alias("bits"))
