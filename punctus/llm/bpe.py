"""Byte-level BPE through a table of distinct words.

Spark counts the words of all documents.  The most frequent ones form a
table of bounded size in which each is encoded once; inside tasks the ids
are put back by word position.  Words outside the table are encoded where
they stand.  Decoding joins the table's ids with the id-to-piece table.

Ids equal those of the tokenizers library for the same tokenizer file
without added special tokens.  A null or empty text has no ids.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.codepoints import PIECE, Piece, hashes, pieces, ranges
from punctus.llm.columns import Added, binary, map_arrow, with_arrow_columns
from punctus.llm.storage import written

# Most words that the table may hold, and the slots they are spread over: about 50 MB in a task.
TABLE_WORDS = 1 << 19
SLOT_BITS = 21


@cache
def _classes() -> np.ndarray:
    """Class of every code point: 1 letter, 2 number, 3 white space, 0 anything else."""
    every = "".join(map(chr, range(0xD800))) + "?" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    out = np.zeros(0x110000, np.uint8)
    for value, pattern in ((1, r"\p{L}+"), (2, r"\p{N}+"), (3, r"\s+")):
        for m in regex.finditer(pattern, every):
            out[m.start():m.end()] = value
    return out


def split_pieces(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts a byte-level tokenizer encodes on their own.

    Parts are runs of letters, of numbers or of other characters, each with
    one blank before it; white space up to the last character before a
    part; and the English endings 's 't 're 've 'm 'll 'd.
    """
    chars, rows = piece.chars, piece.rows
    n = len(chars)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = _classes()[chars]
    fresh = np.ones(n, bool)  # a run of one class begins
    fresh[1:] = kind[1:] != kind[:-1]
    edge = np.zeros(n + 1, bool)
    edge[rows] = True
    fresh |= edge[:-1]
    space = kind == 3
    start = fresh.copy()
    leads = np.zeros(n, bool)  # white space right before a part of the same row
    leads[:-1] = space[:-1] & ~space[1:] & ~edge[1:-1]
    start |= leads
    start[1:] &= ~(leads[:-1] & (chars[:-1] == 32))
    quotes = np.flatnonzero((chars == 39) & start)
    if len(quotes):
        ahead = np.zeros(n + 3, np.uint32)
        ahead[:n] = chars
        row_end = rows[np.searchsorted(rows, quotes, "right")]
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (quotes + 1 < row_end)
        long = (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
                ) & (quotes + 2 < row_end)
        for at, size in ((quotes[short], 2), (quotes[long], 3)):
            start[at + 1] = False
            after = at[at + size < n] + size
            start[after[kind[after] == 1]] = True
    starts = np.flatnonzero(start)
    return starts, np.append(starts[1:], n)


@dataclass(frozen=True)
class WordTable:
    """Words by hash with their ids.  A word has one possible slot; where two meet, the more frequent one has it."""

    keys: np.ndarray
    begins: np.ndarray
    counts: np.ndarray
    ids: np.ndarray

    @staticmethod
    def of(hashed: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> WordTable:
        """From words in order of rising frequency, their numbers of ids, and all ids one after the other."""
        keys, slot = np.zeros(1 << SLOT_BITS, np.uint64), hashed >> np.uint64(64 - SLOT_BITS)
        begins, sizes = np.zeros(len(keys), np.int32), np.zeros(len(keys), np.int32)
        keys[slot], begins[slot], sizes[slot] = hashed, np.cumsum(counts) - counts, counts
        return WordTable(keys, begins, sizes, ids)

    def __reduce__(self) -> tuple[Callable[..., WordTable], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tasks are sent the words only, not the empty slots: every machine keeps a copy on its disk."""
        used = np.flatnonzero(self.counts)
        counts = self.counts[used]
        return WordTable.of, (self.keys[used], counts, self.ids[ranges(self.begins[used], counts)])


class WordEncoder:
    """Encodes text columns in a task: table lookups by word hash, the tokenizer for the rest."""

    def __init__(self, tokenizer_json: str, table: WordTable):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.to_symbols = dict(enumerate(byte_symbols()))
        self.table = table

    def encode_word(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.to_symbols))]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For consecutive rows: all ids (32 bits), and where each row's ids begin (and the last end)."""
        for piece in pieces(column):
            starts, ends = split_pieces(piece)
            hashed = hashes(piece.chars, starts, ends)
            slot = hashed >> np.uint64(64 - SLOT_BITS)
            known = self.table.keys[slot] == hashed
            counts, begins = self.table.counts[slot], self.table.begins[slot]
            ids, rest = self.table.ids, np.flatnonzero(~known)
            if len(rest):
                text = piece.chars.tobytes().decode("utf-32-le")
                _, first, back = np.unique(hashed[rest], return_index=True, return_inverse=True)
                new = [self.encode_word(text[starts[i]:ends[i]]) for i in rest[first]]
                sizes = np.fromiter(map(len, new), np.int32, len(new))
                counts[rest], begins[rest] = sizes[back], (len(ids) + np.cumsum(sizes) - sizes)[back]
                ids = np.concatenate([ids, np.fromiter((i for word in new for i in word), np.uint32)])
            word_ends = np.concatenate([[0], np.cumsum(counts)])
            row_at = word_ends[np.searchsorted(starts, piece.rows)]
            yield from self._with_special(piece, ids[ranges(begins, counts)], row_at)

    def _with_special(self, piece: Piece, ids: np.ndarray, row_at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode rows that spell out a special token through the library, which reads it as that token."""
        odd = set()
        for token in self.special:
            marks = np.flatnonzero(piece.chars[:len(piece.chars) - len(token) + 1] == ord(token[0]))
            marks = marks[piece.chars[marks + 1] == ord(token[1])] if len(token) > 1 else marks
            odd |= {int(r) for r in np.searchsorted(piece.rows, marks, "right") - 1}
        if not odd:
            yield ids, row_at
            return
        parts = []
        for r in range(len(row_at) - 1):
            part = ids[row_at[r]:row_at[r + 1]]
            if r in odd:
                row = piece.chars[piece.rows[r]:piece.rows[r + 1]].tobytes().decode("utf-32-le")
                part = np.array(self.tokenizer.encode(row, add_special_tokens=False).ids, np.uint32)
            parts.append(part)
        yield np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content without truncation and padding, to be sent to tasks."""
    with open(path, encoding="utf-8") as f:
        return json.dumps(json.load(f) | {"truncation": None, "padding": None})


def word_counts(docs: DataFrame, text: str = "text", least: int = 2) -> DataFrame:
    """(word, n) for the words of all documents, counted first inside each piece of text.

    A word used less than ``least`` times in a piece isn't counted there: it is far from the head of a word table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                starts, ends = split_pieces(piece)
                _, first, n = np.unique(hashes(piece.chars, starts, ends), return_index=True, return_counts=True)
                first, n = first[n >= least], n[n >= least]
                whole = piece.chars.tobytes().decode("utf-32-le")
                words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n)], names=["word", "n"])

    return map_arrow(docs.select(text), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_word_table(counts: DataFrame, tokenizer_json: str, most: int = TABLE_WORDS) -> WordTable:
    """Encode each of the at most ``most`` most frequent words of (word, n) once.

    Rarer words are left out from the count on at which the table would be too long.
    """
    room, least = most, 1 << 62
    for size in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        room -= size["count"]
        if room < 0:
            break
        least = size["n"]
    empty = WordTable.of(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint32))

    def start() -> Callable[[pa.Array], Added]:
        encoder = WordEncoder(tokenizer_json, empty)

        def encode(column: pa.Array) -> Added:
            words = column.to_pylist()
            ids = [encoder.encode_word(w) for w in words]
            chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
            ends = np.cumsum([0, *map(len, words)])
            yield len(words), [pa.array(hashes(chars, ends[:-1], ends[1:]).view(np.int64)),
                               pa.array(ids, pa.list_(pa.int32()))]
        return encode

    rows = with_arrow_columns(counts.where(F.col("n") >= least), "word", "hash long, ids array<int>", start, False)
    table = rows.toArrow().sort_by([("n", "ascending"), ("hash", "ascending")]).combine_chunks()
    if not len(table):
        return empty
    ids = table["ids"].combine_chunks()
    return WordTable.of(table["hash"].to_numpy().view(np.uint64), pc.list_value_length(ids).to_numpy().astype(np.int64),
                        ids.flatten().to_numpy().astype(np.uint32))


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids",
           table: WordTable | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in column ``ids``: binary, four little-endian bytes for each.

    The word table is built from all of ``docs`` unless given.
    """
    tokenizer_json = tokenizer_text(tokenizer_path)
    if table is None:
        table = build_word_table(written(word_counts(docs, text)), tokenizer_json)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, table))

    def start() -> Callable[[pa.Array], Added]:
        encoder = WordEncoder(*shared.value)

        def run(column: pa.Array) -> Added:
            for found, row_at in encoder.encode(column):
                yield len(row_at) - 1, [binary(found, row_at * 4)]
        return run

    return with_arrow_columns(docs, text, f"`{ids}` binary", start)


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``ids`` spell, special tokens included; bytes that aren't UTF-8 are replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(id_pieces(tokenizer_text(tokenizer_path)))

    def start() -> Callable[[pa.Array], Added]:
        data, begins, counts = shared.value

        def run(column: pa.Array) -> Added:
            column = pc.fill_null(column, b"")
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))])
            first = 0
            while first < len(column):  # about as many ids as a piece has characters
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + 4 * PIECE, "right")) - 1)
                found = np.frombuffer(b"".join(column.slice(first, last - first).to_pylist()), np.uint32)
                sizes = counts[found]
                size_ends = np.concatenate([[0], np.cumsum(sizes)])
                row_at = size_ends[(ends[first:last + 1] - ends[first]) // 4]
                out = binary(data[ranges(begins[found], sizes)], row_at)
                try:
                    out = out.cast(pa.string())
                except pa.ArrowInvalid:
                    out = pa.array([b.decode("utf-8", "replace") for b in out.to_pylist()], pa.string())
                yield last - first, [out]
                first = last
        return run

    return with_arrow_columns(encoded, ids, f"`{text}` string", start)


def id_pieces(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id-to-piece table: all pieces' bytes, and by id where its piece begins and how long it is."""
    tokenizer = json.loads(tokenizer_json)
    to_byte = {c: i for i, c in enumerate(byte_symbols())}
    pieces_by_id = {i: bytes(to_byte[c] for c in piece) for piece, i in tokenizer["model"]["vocab"].items()}
    pieces_by_id |= {t["id"]: t["content"].encode() for t in tokenizer["added_tokens"]}
    every = [pieces_by_id.get(i, b"") for i in range(max(pieces_by_id) + 1)]
    counts = np.array([len(p) for p in every], np.int64)
    return np.frombuffer(b"".join(every), np.uint8), np.cumsum(counts) - counts, counts


def encoding_report(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: number of ids, digests of the ids and of the text decoded from them."""
    encoded = encode(docs.select("doc_id", "text"), tokenizer_path).drop("text")
    return decode(encoded, tokenizer_path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
