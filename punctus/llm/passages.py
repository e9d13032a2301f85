"""Removing passages that repeat across or within documents.

A window of consecutive words is repeated when the same words also start
earlier: in a document with a smaller ``doc_id``, or before it in the same
one.  Each window is known by an anchor, the short phrase in it with the
smallest hash, which depends on its words only.

1. Anchors are counted over all documents; those used more than once mark
   where passages may recur.
2. The stretches of text around them go to the shard of their anchor.
3. Each shard compiles Aho-Corasick automata of its recurring windows, a few
   thousand stretches at a time, and streams all its stretches through them.

A frequent phrase between ever different words would fill its shard with
stretches that share no window.  Windows of such hot anchors are dealt by their
own hash instead, and an aggregation finds where each is used first.  All their
other uses are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.codepoints import Piece, hashes, mix, pieces, ranges, windows, words
from punctus.llm.columns import binary, map_arrow
from punctus.llm.filters import key_filter, may_occur
from punctus.llm.storage import written

ANCHOR = 6
STRETCHES = 1 << 13


def _at_once(size: int) -> int:
    """Stretches that a search adds, and the most it carries over: their words together have a character each."""
    return max(1, min(STRETCHES, (1 << 18) // size))


def _anchors(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and their rows; every window's first word; and its anchor's hash and position."""
    starts, ends, rows = words(piece)
    hashed = hashes(piece.chars, starts, ends)
    width = size - ANCHOR + 1
    if len(hashed) < size:
        none = np.empty(0, np.int64)
        return hashed, rows, none, none.view(np.uint64), none
    phrases = np.zeros(len(hashed) - ANCHOR + 1, np.uint64)
    phrases[:] = windows(hashed, np.zeros(len(hashed), np.int64), ANCHOR)[0]
    best = phrases[:len(phrases) - width + 1].copy()
    where = np.arange(len(best))
    for i in range(1, width):
        other = phrases[i:i + len(best)]
        less = other < best
        best[less] = other[less]
        where[less] = np.flatnonzero(less) + i
    at = np.flatnonzero(rows[:len(best)] == rows[size - 1:])
    return hashed, rows, at, best[at], where[at]


def _chosen(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows (doc, part, text) that the filter of documents lets pass."""
    for batch in batches:
        yield batch.filter(pa.array(may_occur(batch.column(0).to_numpy(), wanted)))


def _recurring_anchors(docs: DataFrame, size: int, wanted: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """The filters of all anchors that occur at least twice, and of the hot ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chosen(batches, wanted.value):
            for piece in pieces(batch.column(2)):
                _, _, _, anchor, where = _anchors(piece, size)
                found, n = np.unique(anchor[np.diff(where, prepend=-1) != 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["anchor", "n"])

    counts = map_arrow(docs, count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    counts = written(counts.where("n > 1"))
    return key_filter(counts.select("anchor")), key_filter(counts.where(F.col("n") > _at_once(size)).select("anchor"))


def _stretches(docs: DataFrame, size: int, wanted: Broadcast, recurring: np.ndarray, hot: Broadcast) -> DataFrame:
    """(anchor, doc, part, at, words): consecutive windows of one recurring anchor, from word ``at`` on, as word hashes.

    Hot anchors are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(recurring)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chosen(batches, wanted.value):
            ids, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for piece in pieces(batch.column(2)):
                hashed, rows, at, anchor, where = _anchors(piece, size)
                kept = np.flatnonzero(may_occur(anchor, shared.value) & ~may_occur(anchor, hot.value))
                at, anchor, where = at[kept], anchor[kept], where[kept]
                firsts = np.flatnonzero(np.diff(where, prepend=-1) != 0)
                lengths = np.diff(np.append(firsts, len(at))) + size - 1
                row = rows[at[firsts]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[firsts].view(np.int64)), pa.array(ids[piece.first_row + row]),
                     pa.array(parts[piece.first_row + row]),
                     pa.array(at[firsts] - np.searchsorted(rows, row)),
                     binary(hashed[ranges(at[firsts], lengths)], np.concatenate([[0], np.cumsum(lengths)]) * 8)],
                    names=["anchor", "doc", "part", "at", "words"])

    return map_arrow(docs, cut, "anchor long, doc long, part long, at long, words binary")


def _hot_firsts(docs: DataFrame, size: int, wanted: Broadcast, hot: Broadcast) -> DataFrame:
    """(doc, part, firsts): the first words of the windows with a hot anchor that occur nowhere earlier."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chosen(batches, wanted.value):
            ids, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for piece in pieces(batch.column(2)):
                hashed, rows, at, anchor, _ = _anchors(piece, size)
                kept = np.flatnonzero(may_occur(anchor, hot.value))
                row = rows[at[kept]]
                h1, h2 = (windows(h, rows, size)[0][kept].view(np.int64) for h in (hashed, mix(hashed + np.uint64(1))))
                doc, part, place = ids[piece.first_row + row], parts[piece.first_row + row], at[kept] - np.searchsorted(rows, row)
                order = np.lexsort((place, part, doc, h2, h1))  # of a window's uses here, only the first can be the first of all
                h1, h2, doc, part, place = (c[order] for c in (h1, h2, doc, part, place))
                new = (np.diff(h1, prepend=0) != 0) | (np.diff(h2, prepend=0) != 0)
                new[:1] = True
                yield pa.RecordBatch.from_arrays([pa.array(c[new]) for c in (h1, h2, doc, part, place)],
                                                 names=["h1", "h2", "doc", "part", "at"])

    found = map_arrow(docs, cut, "h1 long, h2 long, doc long, part long, at long")
    return (found.groupBy("h1", "h2").agg(F.min(F.struct("doc", "part", "at")).alias("first")).select("first.*")
            .groupBy("doc", "part").agg(F.collect_list("at").alias("firsts")))


def _repeats(lengths: np.ndarray, hashed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For stretches in order: the stretch and offset of every window that an earlier one of them has too."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    seen, at = windows(hashed, owner, size)
    _, first, n = np.unique(seen, return_index=True, return_counts=True)
    patterns = at[first[n > 1]]
    if not len(patterns):
        return patterns, patterns
    letters = np.unique(hashed, return_inverse=True)[1] + 256  # a character for each different word
    letters[letters >= 0xD800] += 0x800
    plain = letters.astype("<u4").tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, start in enumerate(patterns.tolist()):
        automaton.add_word(plain[start:start + size], i)
    automaton.make_automaton()
    apart = np.insert(letters, np.cumsum(lengths)[:-1], 10).astype("<u4").tobytes().decode("utf-32-le")
    found = np.array(list(automaton.iter(apart)), np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1
    later = np.ones(len(found), bool)
    later[np.unique(found[:, 1], return_index=True)[1]] = False
    starts = found[later, 0] - size + 1
    stretch = np.searchsorted(begins, starts, "right") - 1
    return stretch, starts - begins[stretch]


def _repeated_ranges(stretches: DataFrame, size: int) -> DataFrame:
    """(doc, part, begin, end): the words that repeated windows cover."""
    step = _at_once(size)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None  # stretches of the last anchor that hold the first use of a window
        last = np.full((4, 1), -1)
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                part = pa.Table.from_batches([batch.slice(i, step)])
                # Rows that repeat a document bring its stretches again.
                place = np.stack([part[c].to_numpy() for c in ("anchor", "doc", "part", "at")])
                part = part.filter(pa.array((np.diff(place, axis=1, prepend=last) != 0).any(axis=0)))
                last = place[:, -1:]
                if not part.num_rows:
                    continue
                old = 0 if carried is None else carried.num_rows
                part = part if carried is None else pa.concat_tables([carried, part]).combine_chunks()
                lengths = pc.binary_length(part["words"]).to_numpy().astype(np.int64) // 8
                hashed = np.frombuffer(b"".join(part["words"].to_pylist()), np.uint64)
                stretch, offset = _repeats(lengths, hashed, size)
                anchor = part["anchor"].to_numpy()
                news = np.bincount(stretch, minlength=len(lengths)) < lengths - size + 1
                carried = part.filter(pa.array(news & (anchor == anchor[-1])))
                fresh = stretch >= old
                stretch, offset = stretch[fresh], offset[fresh]
                firsts = np.flatnonzero((np.diff(stretch, prepend=-1) != 0) | (np.diff(offset, prepend=-1) != 1))
                lasts = np.append(firsts[1:], len(stretch)) - 1 if len(stretch) else firsts
                doc, text, at = (part[c].to_numpy()[stretch[firsts]] for c in ("doc", "part", "at"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(text), pa.array(at + offset[firsts]), pa.array(at + offset[lasts] + size)],
                    names=["doc", "part", "begin", "end"])

    sorted_rows = stretches.repartition("anchor").sortWithinPartitions("anchor", "doc", "part", "at")
    return map_arrow(sorted_rows, locate, "doc long, part long, begin long, end long")


def remove_repeated_passages(docs: DataFrame, size: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document.

    Words are split at white space.  Each word covered by a repeated window
    of ``size`` words goes; the others are joined by one blank.  A null text
    counts as empty.  Every input row gives one row: rows that repeat an id
    and text get the same result, and texts that share an id are ordered by hash.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.select("doc", F.xxhash64("text").alias("part"), "text")
    # All windows of a later copy of a whole text are repeated: only first copies need a search.
    key = ["part", F.crc32(F.col("text").cast("binary")).alias("h2"), F.length("text").alias("n")]
    firsts = written(docs.select("doc", *key).groupBy("part", "h2", "n").agg(F.min("doc").alias("doc")).select("doc", "part"))
    context = docs.sparkSession.sparkContext
    wanted = context.broadcast(key_filter(firsts.select("doc")))
    recurring, frequent = _recurring_anchors(docs, size, wanted)
    hot = context.broadcast(frequent)
    found = _repeated_ranges(_stretches(docs, size, wanted, recurring, hot), size)
    covered = written(found.groupBy("doc", "part").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")))
    some_hot = bool(frequent.any())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                starts, ends, rows = words(piece)
                n = len(piece.rows) - 1
                some = batch.slice(piece.first_row, n)
                word_at = np.searchsorted(rows, np.arange(n + 1))
                counts = np.diff(word_at)
                lists = some.column(3)
                owner = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
                spans = lists.flatten()
                depth = np.zeros(len(starts) + 1, np.int64)
                np.add.at(depth, word_at[owner] + spans.field("begin").to_numpy(), 1)
                np.add.at(depth, word_at[owner] + spans.field("end").to_numpy(), -1)
                if some_hot:
                    _, _, at, anchor, _ = _anchors(piece, size)
                    lists = some.column(4)
                    owner = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
                    again = np.zeros(len(starts), bool)
                    again[at[may_occur(anchor, hot.value)]] = True
                    again[word_at[owner] + lists.flatten().to_numpy()] = False
                    depth[:-1] += again
                    depth[size:] -= again[:max(0, len(depth) - size)]
                copy = ~some.column(2).to_numpy(zero_copy_only=False) & (counts >= size)
                left = (np.cumsum(depth)[:-1] == 0) & ~np.repeat(copy, counts)
                starts, lengths = starts[left], (ends - starts)[left] + 1
                chars = piece.chars[np.minimum(ranges(starts, lengths), len(piece.chars) - 1)]
                closes = np.cumsum(lengths)
                chars[closes - 1] = 32
                row_words = np.concatenate([[0], np.cumsum(left)])[word_at]
                at = np.concatenate([[0], closes])[row_words].tolist()
                whole = chars.tobytes().decode("utf-32-le")
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(counts), pa.array(counts - np.diff(row_words)),
                     pa.array([whole[a:max(a, b - 1)] for a, b in zip(at[:-1], at[1:])], pa.string())],
                    names=["doc", "n_words", "n_removed", "kept"])

    known = firsts.withColumn("first", F.lit(True)).join(covered, ["doc", "part"], "left")
    columns = ["doc", "text", F.coalesce("first", F.lit(False)).alias("first"), "ranges"]
    if some_hot:
        known = known.join(written(_hot_firsts(docs, size, wanted, hot)), ["doc", "part"], "left")
        columns.append("firsts")
    # What is known of the documents grows with them, so it is never broadcast; the texts are shuffled once.
    joined = docs.hint("merge").join(known, ["doc", "part"], "left").select(*columns)
    return (map_arrow(joined, keep, "doc long, n_words long, n_removed long, kept string")
            .withColumnRenamed("doc", doc_id))


def repeated_passages_report(docs: DataFrame) -> DataFrame:
    """Per document: number of words, of removed words, and a digest of the text that is left."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
