"""A bit array of fixed size that tells tasks which keys may occur in another table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.columns import map_arrow
from punctus.llm.storage import short_lived_shuffles

# 16 MB, whatever the number of keys.  Keys that share a bit with a wanted one pass too; users check or tolerate them.
FILTER_BITS = 1 << 27
BITS_PER_KEY = 512  # a filter of few keys is cut down to this: one in 512 other keys passes it


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of all values of ``keys``, a table of one long column."""
    bit = F.expr(f"`{keys.columns[0]}` & {FILTER_BITS - 1}L") + 1
    with short_lived_shuffles(keys.sparkSession):
        rows = (keys.groupBy(F.bitmap_bucket_number(bit).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow())
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, bits in zip(rows["part"].to_pylist(), rows["bits"].to_pylist()):
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def smallest(bits: np.ndarray) -> np.ndarray:
    """The filter ``bits`` folded in half as often as its keys allow."""
    keys = int(np.bitwise_count(bits).sum(dtype=np.int64))
    while len(bits) > 4096 and BITS_PER_KEY * keys <= 4 * len(bits):
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    return bits


@contextmanager
def shared_filter(keys: DataFrame) -> Iterator[Broadcast[np.ndarray]]:
    """The filter of ``keys``, a table of one column of hashes, for queries that run within.

    Every machine keeps a copy of what tasks share on its disk; these are removed at the end.
    """
    shared = keys.sparkSession.sparkContext.broadcast(smallest(key_filter(keys)))
    try:
        yield shared
    finally:
        shared.destroy()


def may_occur(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each key passes the filter."""
    bit = keys.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def texts_of(docs: DataFrame, wanted: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
             schema: str | None = None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) whose doc_id is in ``wanted``, found without shuffling all texts.

    Only ids are shuffled, to mark the bits of wanted and of other documents.
    Texts are joined just where a bit stands for both kinds.  With ``run``
    and its ``schema``, the result is what it makes of these rows, in the same
    Python process: a step of its own would take a second one for every task.
    """
    docs, wanted = docs.select("doc_id", "text").where("doc_id is not null"), wanted.select("doc_id").where("doc_id is not null")
    inside = key_filter(wanted)
    outside = key_filter(docs.select("doc_id").join(wanted, "doc_id", "left_anti"))
    shared = docs.sparkSession.sparkContext.broadcast((inside, outside))

    def chosen(batches: Iterator[pa.RecordBatch], doubtful: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy().astype(np.int64)
            yield batch.filter(pa.array(may_occur(ids, shared.value[0]) & (may_occur(ids, shared.value[1]) == doubtful)))

    sure = map_arrow(docs, lambda batches: run(chosen(batches, False)), schema or docs.schema)
    if not (inside & outside).any():
        return sure
    doubtful = map_arrow(docs, lambda batches: chosen(batches, True), docs.schema).join(wanted, "doc_id", "left_semi")
    return sure.union(map_arrow(doubtful, run, schema or docs.schema))
