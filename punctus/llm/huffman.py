"""Token ids in files: canonical Huffman codes of limited length, decoded from a table.

A folder holds ``codebook`` (the code length of every id, which fixes all
codes), ``ids`` (one row per document in ascending ``doc_id`` order) and
``parts`` (how many ids lie before each part).  A document's codes begin on
a byte.  Every ``BLOCK`` ids a checkpoint notes the bit offset, so blocks
decode independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.llm.bpe import WordEncoder, WordTable, build_word_table, tokenizer_text, word_counts
from punctus.llm.columns import binary, map_arrow
from punctus.llm.storage import discard, short_lived_shuffles, written

BLOCK = 256
LONGEST_CODE = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for ids with the given positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids need codes longer than {longest} bits")
    order = np.argsort(counts, kind="stable")
    weights = merged = counts[order].astype(np.float64)
    levels = [np.ones(n, bool)]
    for _ in range(longest - 1):
        both = np.concatenate([weights, merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        levels.append(by_weight < n)
    lengths, take = np.zeros(n, np.uint8), max(1, 2 * (n - 1))
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (min(take, len(single)) - singles)
    return lengths


class Codebook:
    """Codes by id, and the table that maps the next ``longest`` bits to an id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.longest = lengths, int(lengths.max())
        order = np.lexsort((np.arange(len(lengths)), lengths))
        spans = np.int64(1) << (self.longest - lengths[order].astype(np.int64))
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = firsts >> (self.longest - lengths[order].astype(np.int64))
        self.id_at = np.zeros(1 << self.longest, np.uint32)
        self.id_at[:spans.sum()] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray, row_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all rows, each from a byte on: the bytes, where rows begin in them, and every id's bit offset."""
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        row_bytes = (np.diff(ends[row_at]) + 7) // 8
        byte_at = np.concatenate([[0], np.cumsum(row_bytes)])
        in_row = ends[:-1] - np.repeat(ends[row_at[:-1]], np.diff(row_at))
        bits = in_row + np.repeat(byte_at[:-1] * 8, np.diff(row_at))
        out = np.zeros(int(byte_at[-1]) // 8 + 2, np.uint64)
        if len(ids):
            word, room = bits >> 6, 64 - (bits & 63) - sizes
            codes = self.codes[ids]
            over = np.flatnonzero(room < 0)
            whole = codes << np.maximum(room, 0).astype(np.uint64)
            whole[over] = codes[over] >> (-room[over]).astype(np.uint64)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[firsts]] = np.add.reduceat(whole, firsts)
            out[word[over] + 1] += codes[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").view(np.uint8)[:byte_at[-1]], byte_at, in_row

    def decode(self, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all blocks, one after the other: block i has ``counts[i]`` ids from bit ``offsets[i]`` on."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        ahead = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        order = np.argsort(-counts, kind="stable")
        at, left = offsets[order].copy(), counts[order]
        begins = (np.cumsum(counts) - counts)[order]
        out = np.empty(int(counts.sum()), np.uint32)
        for step in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -step, "left"))
            now = at[:live]
            ids = self.id_at[ahead[now >> 3] << (now & 7).astype(np.uint32) >> np.uint32(32 - self.longest)]
            out[begins[:live] + step] = ids
            now += self.lengths[ids]
        return out


def id_counts(words: DataFrame, tokenizer_json: str) -> np.ndarray:
    """How often each id occurs in all documents, from the (word, n) counts; every id counts once more."""
    empty = WordTable.of(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = WordEncoder(tokenizer_json, empty), np.zeros(1, np.int64)
        for batch in batches:
            ids = [encoder.encode_word(w) for w in batch.column(0).to_pylist()]
            times = np.repeat(batch.column(1).to_numpy(), [len(i) for i in ids])
            new = np.bincount(np.array([i for word in ids for i in word], np.int64), times).astype(np.int64)
            if len(new) > len(total):
                total, new = new, total
            total[:len(new)] += new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counted = map_arrow(words, count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    from tokenizers import Tokenizer
    out = np.ones(Tokenizer.from_str(tokenizer_json).get_vocab_size(), np.int64)
    out[counted["id"].to_numpy()] += counted["n"].to_numpy()
    return out


def write_ids(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of every ``text`` and then ``end_id`` to ``folder``, in ascending ``doc_id`` order.

    A null text has no ids but the last.  Documents with the same ``doc_id`` are all kept, in any order.
    """
    spark, tokenizer_json = docs.sparkSession, tokenizer_text(tokenizer_path)
    words = written(word_counts(docs, least=1))
    counts = id_counts(words, tokenizer_json)
    counts[end_id] += docs.count()
    lengths = code_lengths(counts)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array(sorted(set(docs.stat.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts))))
    shared = spark.sparkContext.broadcast((tokenizer_json, build_word_table(words, tokenizer_json), lengths, bounds))
    discard(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, codes = WordEncoder(*shared.value[:2]), Codebook(shared.value[2])
        for batch in batches:
            first = 0
            for ids, row_at in encoder.encode(batch.column(1)):
                n = len(row_at) - 1
                ids, row_at = np.insert(ids, row_at[1:], end_id), row_at + np.arange(n + 1)
                data, byte_at, bits = codes.encode(ids, row_at)
                blocks = -(-np.diff(row_at) // BLOCK)
                block_at = np.concatenate([[0], np.cumsum(blocks)])
                starts = np.repeat(row_at[:-1] - block_at[:-1] * BLOCK, blocks) + np.arange(block_at[-1]) * BLOCK
                doc_ids = batch.column(0).slice(first, n)
                part = np.searchsorted(shared.value[3], doc_ids.to_numpy(), "left")
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(part.astype(np.int32)), pa.array(np.diff(row_at)), binary(data, byte_at),
                     binary(bits[starts].astype("<i8").view(np.uint8), block_at * 8)],
                    names=["doc_id", "part", "n_tokens", "codes", "checkpoints"])
                first += n

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            ends = total + np.cumsum(batch.column("n_tokens").to_numpy())
            if len(ends):
                starts, total = ends - batch.column("n_tokens").to_numpy(), int(ends[-1])
                yield batch.append_column("start_in_part", pa.array(starts))

    schema = "doc_id long, part int, n_tokens long, codes binary, checkpoints binary"
    rows = (map_arrow(docs.select("doc_id", "text"), encode, schema)
            .repartitionById(len(bounds) + 1, "part").sortWithinPartitions("doc_id"))
    with short_lived_shuffles(spark):
        map_arrow(rows, place, schema + ", start_in_part long").write.parquet(f"{folder}/ids")
    shared.destroy()
    spark.createDataFrame(pa.table({"id": np.arange(len(lengths)), "bits": lengths.astype(np.int32)})) \
        .coalesce(1).write.parquet(f"{folder}/codebook")
    totals = dict(spark.read.parquet(f"{folder}/ids").groupBy("part").agg(F.sum("n_tokens")).collect())
    before, offsets = 0, []
    for part in sorted(totals):
        offsets.append((part, before))
        before += totals[part]
    spark.createDataFrame(offsets, "part int, before long").coalesce(1).write.parquet(f"{folder}/parts")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in ``folder``; ids are binary, four little-endian bytes each."""
    book = spark.read.parquet(f"{folder}/codebook").toArrow()
    lengths = np.zeros(book.num_rows, np.uint8)
    lengths[book["id"].to_numpy()] = book["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(shared.value)
        for batch in batches:
            sizes = pc.binary_length(batch.column("codes")).to_numpy().astype(np.int64)
            counts = batch.column("n_tokens").to_numpy()
            data = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8)
            marks = np.frombuffer(b"".join(batch.column("checkpoints").to_pylist()), "<i8")
            blocks = -(-counts // BLOCK)
            offsets = marks + np.repeat((np.cumsum(sizes) - sizes) * 8, blocks)
            in_block = np.full(len(marks), BLOCK)
            in_block[np.cumsum(blocks) - 1] = counts - (blocks - 1) * BLOCK
            ids = codes.decode(data, offsets, in_block)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                 binary(ids, np.concatenate([[0], np.cumsum(counts)]) * 4)],
                names=["doc_id", "start", "n_tokens", "ids"])

    rows = (spark.read.parquet(f"{folder}/ids").join(spark.read.parquet(f"{folder}/parts"), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "codes", "checkpoints"))
    return map_arrow(rows, decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files_report(docs: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Write the ids of ``docs`` to ``folder`` and read them back: position, number and checksum per document."""
    write_ids(docs, folder, tokenizer_path)
    return read_ids(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
