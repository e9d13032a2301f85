"""Byte-level BPE in Spark's own functions, from a file of ranked byte strings.

Spark counts the words of all texts.  Higher-order functions fold the ranked
merges over the bytes of each frequent word once; the results form a table
of bounded size, from which tasks put texts together.  Words outside the
table take the same fold where they stand.  Decoding joins the ids' byte
strings.

Texts are split like those of other byte-level tokenizers: into runs of
letters, of numbers or of other characters, each with one blank before it,
white space, and English endings.  Ids equal those of the tiktoken library
for the same ranks and this split, without special tokens.  A null or empty text has no ids.  Rows keep
all their columns; repeated rows are encoded like any others.

Inside the fold a word is a string with one character, its *sign*, for each
token, so that merging a pair everywhere is one replacement in a string.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.llm.bpe import SLOT_BITS, TABLE_WORDS, WordTable, split_pieces, word_counts
from punctus.llm.codepoints import hashes, pieces, ranges
from punctus.llm.columns import Added, with_arrow_columns
from punctus.llm.storage import written

# Text in this encoding has one character for each byte.
BYTES = "ISO-8859-1"

# The sign of id 0.  From here on every character takes four bytes in UTF-8, and signs sort like ids.
FIRST_SIGN = 0x10000


# Stands among signs for a word that is still to be encoded.
GAP = " "


def sign(token_id: int) -> str:
    return chr(FIRST_SIGN + token_id)


@dataclass(frozen=True)
class Lookup:
    """A constant map from text to text, split by hash so that finding a key takes the same time at any size.

    A session variable holds it, because Spark sends its value to tasks as
    one block of memory.  Plans keep the value that they were built with.
    """

    variable: str
    size: int

    @staticmethod
    def of(spark: SparkSession, variable: str, entries: Mapping[str, str]) -> Lookup:
        size = max(1, len(entries))
        buckets: list[dict[str, str]] = [{} for _ in range(size)]
        for key, value in entries.items():
            buckets[zlib.crc32(key.encode()) % size][key] = value
        set_variable(spark, variable, buckets, "array<map<string, string>>")
        return Lookup(variable, size)

    def get(self, key: Column) -> Column:
        """The value of ``key``, null if there is none."""
        bucket = F.element_at(F.col(self.variable), (F.crc32(key.cast("binary")) % self.size + 1).cast("int"))
        return F.try_element_at(bucket, key)


def set_variable(spark: SparkSession, name: str, value: object, kind: str) -> None:
    """Give the session variable ``name`` a value of SQL type ``kind``."""
    spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {kind}")
    row = spark.createDataFrame([(value,)], f"value {kind}")
    spark.sql(f"SET VAR {name} = (SELECT value FROM {{row}})", row=row)


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranked byte strings of a file with lines of base64 text and rank; ranks are the ids."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merged_pairs(ranks: Mapping[bytes, int]) -> dict[str, str]:
    """For the sign of every token of several bytes, the signs of the two tokens it is merged from.

    Raises an error if a token can't be reached by merges in order of rank,
    or only by a later merge: such ranks don't come from byte-pair training.
    """
    pairs = {}
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        least = -1
        while len(parts) > 1:
            least, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks) + 1), i) for i in range(len(parts) - 1))
            if least >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(token) > 1:
            if len(parts) != 2:
                raise ValueError(f"no merges of lower rank lead to token {rank}")
            pairs[sign(rank)] = "".join(sign(ranks[p]) for p in parts)
    return pairs


class Merges:
    """The ranked merges of one file as constant maps of a session."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        pairs = merged_pairs(ranks)
        self.pair_of = Lookup.of(spark, "bpe_pair_of_sign", pairs)
        self.sign_of = Lookup.of(spark, "bpe_sign_of_pair", {pair: merged for merged, pair in pairs.items()})
        self.byte_signs = "".join(sign(ranks[bytes([b])]) for b in range(256))

    def fold(self, word: Column) -> Column:
        """The signs of the tokens of ``word``.

        Every round finds the neighbours whose merge has the lowest rank and
        merges them wherever they occur, from left to right.  Later merges
        have higher ranks, so the order equals that of single merges.
        """
        def one_round(state: Column, _: Column) -> Column:
            signs = state["signs"]
            at = F.sequence(F.lit(1), F.octet_length(signs) - 7, F.lit(4))
            pairs = F.transform(at, lambda i: self.sign_of.get(F.substring(signs.cast("binary"), i, F.lit(8)).cast("string")))
            return F.when(F.octet_length(signs) >= F.when(state["open"], 8), F.element_at(F.transform(
                F.array(F.array_min(pairs)), lambda least: F.struct(
                    F.when(least.isNull(), signs).otherwise(F.replace(signs, self.pair_of.get(least), least)).alias("signs"),
                    least.isNotNull().alias("open"))), 1)).otherwise(state)

        every_byte = "".join(map(chr, range(256)))
        signs = F.translate(F.decode(word.cast("binary"), BYTES), every_byte, self.byte_signs)
        begin = F.struct(signs.alias("signs"), F.lit(True).alias("open"))
        return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), begin, one_round, lambda state: state["signs"])


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The at most ``most`` most frequent words of (word, n); equally frequent ones are all in or all out."""
    room, least = most, 1 << 62
    for size in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        room -= size["count"]
        if room < 0:
            break
        least = size["n"]
    return counts.where(F.col("n") >= least)


def word_table(words: DataFrame) -> WordTable:
    """The table of (word, n, signs), a number of rows that a task can hold."""
    rows = words.toArrow().sort_by([("n", "ascending"), ("word", "ascending")])
    spelt = rows["word"].to_pylist()
    ends = np.cumsum([0, *map(len, spelt)])
    hashed = hashes(np.frombuffer("".join(spelt).encode("utf-32-le"), np.uint32), ends[:-1], ends[1:])
    signs = rows["signs"].to_pylist()
    return WordTable.of(hashed, np.fromiter(map(len, signs), np.int64, len(signs)),
                        np.frombuffer("".join(signs).encode("utf-32-le"), np.uint32))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids",
           most_words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with the token ids of ``text`` in column ``ids`` (an array), which replaces one of that name."""
    spark = docs.sparkSession
    merges = Merges(spark, read_ranks(ranks_path))
    frequent = frequent_words(written(word_counts(docs, text, least=1)), most_words)
    shared = spark.sparkContext.broadcast(word_table(frequent.withColumn("signs", merges.fold(F.col("word")))))

    def start() -> Callable[[pa.Array], Added]:
        table = shared.value
        signs_and_gap = np.append(table.ids, np.uint32(ord(GAP)))

        def run(column: pa.Array) -> Added:
            for piece in pieces(column):
                starts, ends = split_pieces(piece)
                hashed = hashes(piece.chars, starts, ends)
                slot = hashed >> np.uint64(64 - SLOT_BITS)
                known = table.keys[slot] == hashed
                counts = np.where(known, table.counts[slot], 1)
                signs = signs_and_gap[ranges(np.where(known, table.begins[slot], len(table.ids)), counts)]
                first_word = np.searchsorted(starts, piece.rows)
                sign_ends = np.concatenate([[0], np.cumsum(counts)])[first_word]
                rest = np.flatnonzero(~known)
                whole = piece.chars.tobytes().decode("utf-32-le")
                words = pa.array([whole[a:b] for a, b in zip(starts[rest].tolist(), ends[rest].tolist())], pa.string())
                spelt = [signs[a:b].tobytes().decode("utf-32-le") for a, b in zip(sign_ends, sign_ends[1:])]
                yield len(piece.rows) - 1, [pa.array(spelt, pa.string()), pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(rest, first_word), pa.int32()), words)]
        return run

    named = with_arrow_columns(docs, text, "_signs string, _rest array<string>", start)
    filled = F.zip_with(F.split("_signs", GAP), F.transform("_rest", merges.fold), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    complete = named.withColumn("_signs", F.array_join(filled, "")).drop("_rest")
    return with_arrow_columns(complete, "_signs", f"`{ids}` array<int>", lambda: ids_of_signs, keep_column=False)


def ids_of_signs(column: pa.Array) -> Added:
    """The ids that strings of signs stand for."""
    for piece in pieces(column):
        found = (piece.chars - np.uint32(FIRST_SIGN)).astype(np.int32)
        yield len(piece.rows) - 1, [pa.ListArray.from_arrays(pa.array(piece.rows, pa.int32()), pa.array(found))]


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` spell in column ``decoded``."""
    by_id = {rank: token.decode(BYTES) for token, rank in read_ranks(ranks_path).items()}
    set_variable(encoded.sparkSession, "bpe_bytes_of_id", [by_id.get(i, "") for i in range(max(by_id) + 1)], "array<string>")
    spelt = F.array_join(F.transform(ids, lambda i: F.element_at(F.col("bpe_bytes_of_id"), i + 1)), "")
    return encoded.withColumn(decoded, F.encode(spelt, BYTES))


def encoding_report(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of ids, digests of the ids in decimal and of the bytes decoded from them."""
    encoded = encode(docs.select("doc_id", "text"), ranks_path).drop("text")
    return decode(encoded, ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
