"""Finding benchmark passages in documents.

Windows of an item's size class slide over every document and get SimHash
fingerprints.  Benchmark fingerprints are indexed by four blocks of bits, so
every one within RADIUS bits of a window is found.  Where one matches, the
document's stretch as long as the item is compared with it by weighted
shingles; shingles that many items share count less, down to half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.codepoints import hashes, pieces, ranges, windows, words
from punctus.llm.columns import map_arrow

RADIUS = 3  # one less than the blocks: some block of a near fingerprint is then equal
BLOCKS, BLOCK_BITS = 4, 16
# Window sizes in words.  An item that a document repeats with few changes has an unchanged stretch of such a size.
SIZES = (15, 30)
ITEMS_AT_ONCE = 20_000  # items that tasks hold at a time; more are searched for in several passes


def window_size(n_words: int) -> int:
    """The size of the windows that are compared with parts of an item of ``n_words`` words."""
    return n_words if n_words < SIZES[0] else SIZES[0] if n_words < 2 * SIZES[1] else SIZES[1]


def fingerprints(hashed: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of every ``size`` consecutive words: each bit is the majority of the words' bits."""
    bits = np.unpackbits(hashed.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((len(hashed) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=ones[1:])
    return np.packbits(2 * (ones[size:] - ones[:-size]) > size, axis=1).view("<u8").reshape(-1)


def shingle_set(hashed: np.ndarray, k: int) -> np.ndarray:
    """The distinct shingles of ``k`` words, or of all words if there are fewer."""
    return np.unique(windows(hashed, np.zeros(len(hashed), np.int64), min(k, len(hashed)))[0])


def common_shingles(benchmark: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several items have, in order, and how many do."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                starts, ends, rows = words(piece)
                hashed = hashes(piece.chars, starts, ends, True)
                sets = [shingle_set(hashed[rows == row], k) for row in np.unique(rows)]
                found = np.concatenate([np.empty(0, np.uint64), *sets])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    counts = map_arrow(benchmark.select("text"), cut, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
    several = counts.where("n > 1").toArrow()
    found = several["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], several["n"].to_numpy()[order]


@dataclass
class ItemIndex:
    """Fingerprints of parts of all items by window size, and the items' weighted shingles."""

    k: int
    ids: list[int] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    shingles: list[np.ndarray] = field(default_factory=list)
    by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]] = field(default_factory=dict)
    weights: list[np.ndarray] = field(default_factory=list)

    @staticmethod
    def of(items: list[tuple[int, str]], k: int, common: np.ndarray, items_with: np.ndarray) -> ItemIndex:
        """The index of ``items``; ``common`` are the shingles that several items of the whole benchmark have, in order."""
        index, parts = ItemIndex(k), {}
        for piece in pieces(pa.array([text for _, text in items], pa.string())):
            starts, ends, rows = words(piece)
            hashed = hashes(piece.chars, starts, ends, True)
            for row in np.unique(rows):
                own = hashed[rows == row]
                size = window_size(len(own))
                prints = fingerprints(own, size)
                for offset in {*range(0, len(prints), (size + 1) // 2), len(prints) - 1}:
                    parts.setdefault(size, []).append((prints[offset], len(index.ids), offset))
                index.ids.append(items[piece.first_row + row][0])
                index.lengths.append(len(own))
                index.shingles.append(shingle_set(own, k))
                counts = np.ones(len(index.shingles[-1]))
                _, at, known = np.intersect1d(index.shingles[-1], common, assume_unique=True, return_indices=True)
                counts[at] = items_with[known]
                index.weights.append((1 + 1 / counts) / 2)
        for size, found in parts.items():
            prints, item, offset = (np.array(c) for c in zip(*found))
            prints = prints.astype(np.uint64)
            orders = [np.argsort(block(prints, b), kind="stable") for b in range(BLOCKS)]
            index.by_size[size] = (prints, item, offset, orders)
        return index

    def similarity(self, i: int, stretch: np.ndarray) -> float:
        """Weighted Jaccard similarity with item i.  Shingles that it lacks weigh as much as its own do on average."""
        shared = np.isin(self.shingles[i], stretch, assume_unique=True)
        weights = self.weights[i]
        return float(weights[shared].sum() / (weights.sum() + weights.mean() * (len(stretch) - shared.sum())))

    def search(self, hashed: np.ndarray, rows: np.ndarray, least: float) -> dict[tuple[int, int], tuple[float, int]]:
        """By (row, item): the highest similarity of at least ``least``, and the word where that stretch begins."""
        out: dict[tuple[int, int], tuple[float, int]] = {}
        tried = set()
        for size, (prints, item, offset, orders) in self.by_size.items():
            if len(hashed) < size:
                continue
            seen = fingerprints(hashed, size)
            inside = rows[:len(seen)] == rows[size - 1:]
            for b, order in enumerate(orders):
                own, theirs = block(seen, b), block(prints, b)[order]
                some = np.zeros(1 << BLOCK_BITS, bool)
                some[theirs] = True
                at = np.flatnonzero(some[own] & inside)
                low, high = np.searchsorted(theirs, own[at], "left"), np.searchsorted(theirs, own[at], "right")
                at, match = np.repeat(at, high - low), order[ranges(low, high - low)]
                near = np.bitwise_count(seen[at] ^ prints[match]) <= RADIUS
                tried |= set(zip(item[match[near]].tolist(), (at[near] - offset[match[near]]).tolist(), rows[at[near]].tolist()))
        for i, start, row in tried:
            first, last = np.searchsorted(rows, [row, row + 1])
            similarity = self.similarity(i, shingle_set(hashed[max(first, start):min(last, start + self.lengths[i])], self.k))
            if similarity >= least and (similarity, first - start) > out.get((row, i), (0.0, 0)):
                out[row, i] = (similarity, int(first - start))
        return out


def block(prints: np.ndarray, b: int) -> np.ndarray:
    """Bits ``b * BLOCK_BITS`` and on of every fingerprint."""
    return (prints >> np.uint64(b * BLOCK_BITS) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, k: int = 5, least: float = 0.8, text: str = "text",
                         doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, item_id, similarity, start_word) for every benchmark item that a document holds.

    Words are split at white space and lower-cased (A-Z); similarity is the
    weighted Jaccard similarity of ``k``-word shingles.  Each pair appears
    once, with its best stretch.  Items and documents without words match nothing.
    Exact copies of an item count once; an item_id with several texts gives a row for each.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, similarity double, start_word long"
    found = spark.createDataFrame([], schema)

    def search_all(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemIndex.of(items, k, *common))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for piece in pieces(batch.column(1)):
                    starts, ends, rows = words(piece)
                    hits = index.search(hashes(piece.chars, starts, ends, True), rows, least)
                    ids = batch.column(0).slice(piece.first_row)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([row for row, _ in hits], pa.int64())),
                         pa.array([index.ids[i] for _, i in hits], pa.int64()),
                         pa.array([similarity for similarity, _ in hits.values()], pa.float64()),
                         pa.array([max(0, -start) for _, start in hits.values()], pa.int64())],
                        names=["doc_id", "item_id", "similarity", "start_word"])
        return map_arrow(docs.select(F.col(doc_id).alias("doc_id"), text), run, schema)

    benchmark = benchmark.where("text is not null").select("item_id", "text").distinct()
    common = common_shingles(benchmark, k)
    items: list[tuple[int, str]] = []
    for row in benchmark.toLocalIterator():
        items.append((row.item_id, row.text))
        if len(items) == ITEMS_AT_ONCE:
            found, items = found.union(search_all(items)), []
    return (found.union(search_all(items)) if items else found).withColumnRenamed("doc_id", doc_id)
