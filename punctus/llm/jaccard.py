"""All pairs of documents with similar word shingles, without comparing all pairs.

Documents with equal shingle sets are merged first.  Two sets can reach the
similarity only if they share one of their rarest shingles, so only
documents that do are compared.  Within such a group, ordered by set size,
hashed bitmaps bound the overlap from above, tile by tile; pairs that may
reach the threshold are decided by intersecting their sorted sets.  A
shared shingle's place in both sets bounds the overlap too, as if it were the
first one shared: for that one the bound holds, so no link is lost.

Copies of one text form groups of any size.  Each member is first compared
with the next larger one, and what that links becomes one class.  Two classes
need only one link to merge, so each shingle then gives just the likeliest
pairs that would connect its classes.  Shingles whose pairs all held are
done; for the others, all pairs between the classes left are compared in the
end.  No link between different classes is lost, so components are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.codepoints import pieces, ranges, shingles
from punctus.llm.columns import Added, binary, map_arrow, with_arrow_columns
from punctus.llm.components import connected_components
from punctus.llm.filters import may_occur, shared_filter
from punctus.llm.storage import discard, written

# Shingles are counted by bucket of their hash; their levels are one 1 MB array, whatever the corpus.
BUCKETS = 1 << 20
BITMAP_WORDS = 32  # with a few hundred shingles few share a bit, so the bound is close to the true overlap
TILE = 1 << 18
MERGES = 1  # rounds that join classes by few pairs before all pairs left are compared


def bucket_counts(docs: DataFrame, k: int, text: str) -> np.ndarray:
    """Level of frequency (0 to 255) of each bucket of shingles over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                total += np.bincount(shingles(piece, k, True)[0] & np.uint64(BUCKETS - 1), minlength=BUCKETS)
        used = np.flatnonzero(total)
        for i in range(0, len(used), 1 << 16):
            part = used[i:i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], names=["bucket", "n"])

    counts = map_arrow(docs.select(text), count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.uint8)
    out[counts["bucket"].to_numpy()] = np.minimum(255, 8 * np.log2(1 + counts["n"].to_numpy()))
    return out


def ordered_set(found: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The distinct shingles, rare ones first: the level of frequency stands in their highest bits."""
    return np.unique(levels[found & np.uint64(BUCKETS - 1)].astype(np.uint64) << np.uint64(56) | found >> np.uint64(8))


def bitmap(elements: np.ndarray) -> np.ndarray:
    """A bit for the hash of every element."""
    bits = np.zeros(BITMAP_WORDS * 64, np.uint8)
    bits[elements & np.uint64(BITMAP_WORDS * 64 - 1)] = 1
    return np.packbits(bits).view(np.uint64)


def shingle_sets(docs: DataFrame, k: int, text: str, added: str,
                 columns: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """``docs`` without ``text`` but with the columns that ``columns`` makes of the documents' raw shingles."""
    def start() -> Callable[[pa.Array], Added]:
        def run(column: pa.Array) -> Added:
            for piece in pieces(column):
                found, row_at = shingles(piece, k, True)
                yield len(row_at) - 1, columns([found[a:b] for a, b in zip(row_at[:-1], row_at[1:])])
        return run
    return with_arrow_columns(docs, text, added, start, False)


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *(a.nbytes for a in arrays)])
    return binary(np.concatenate([np.empty(0, np.uint64), *arrays]), ends)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted batches where the key changes, so that every key's rows come together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (rest and rest[-1].column(0)[-1].as_py() != keys[0]):
            whole = pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
            yield whole
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _near_enough(n1: np.ndarray, n2: np.ndarray, overlap: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (n1 + n2 - overlap)


def _by_key(rows: DataFrame) -> DataFrame:
    return rows.select("key", *[c for c in rows.columns if c != "key"]).repartition("key").sortWithinPartitions("key", "n", "doc")


def _first_copies(sketches: DataFrame, firsts: Broadcast[np.ndarray]) -> DataFrame:
    """(key, place, n, doc) for every key of the documents that pass the filter ``firsts``.

    A few others may pass; they are copies and link with their first copy.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_occur(batch.column(3).to_numpy(), firsts.value)))
            counts = pc.list_value_length(batch.column(2)).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).flatten(), pa.array(ranges(np.zeros(len(counts), np.int64), counts).astype(np.int32)),
                 *(pa.array(np.repeat(batch.column(i).to_numpy(), counts)) for i in (1, 0))], names=["key", "place", "n", "doc"])
    return map_arrow(sketches.select("doc", "n", "keys", F.xxhash64("doc")), run, "key long, place int, n long, doc long")


def _shared_keys(keys: DataFrame, percent: int) -> DataFrame:
    """The rows whose key several documents have, with the next larger document of the key as ``next``.

    It is null where the sizes rule the similarity out.  They then do so for
    all smaller documents of the key with all larger ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            key, n, doc = (table[c].to_numpy() for c in ("key", "n", "doc"))
            near = (key[1:] == key[:-1]) & _near_enough(n[:-1], n[1:], n[:-1], percent)
            following = pa.array(np.append(doc[1:], 0), mask=~np.append(near, False))
            kept = pa.array(np.append(near, False) | np.insert(near, 0, False))
            yield from table.append_column("next", following).filter(kept).to_batches()
    return map_arrow(_by_key(keys), run, "key long, place int, n long, doc long, next long")


def _with_keys(shared: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``shared`` with one of ``keys``, found without a shuffle; a few others may pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_occur(batch.column(0).to_numpy(), wanted.value)))

    with shared_filter(keys) as wanted:
        return written(map_arrow(shared, run, shared.schema))


def _undecided_keys(shared: DataFrame, apart: DataFrame) -> DataFrame:
    """Keys with neighbours among the pairs ``apart`` (a, b).  In all others every document is in one class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).filter(pa.array(may_occur(batch.column(1).to_numpy(), wanted.value)))
            yield pa.RecordBatch.from_arrays([found.unique()], names=["key"])
    pair = F.xxhash64(F.least("doc", "next"), F.greatest("doc", "next"))
    with shared_filter(apart.select(F.xxhash64("a", "b"))) as wanted:
        return written(map_arrow(shared.where("next is not null").select("key", pair.alias("pair")), run, "key long"))


def _shortcuts(shared: DataFrame, neighbours: DataFrame, links: DataFrame) -> DataFrame:
    """(a, b): links from the first document of each chain of linked neighbours to all others of the chain.

    A key that many documents share links them one after the other.  Such
    chains take many rounds to follow; with these links, two steps lead from
    any member to any other.  A chain may be cut in parts, as its own links stay.
    """
    failed = neighbours.join(links, ["a", "b"], "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, doc, following, pair = (column.to_numpy() for column in batch.columns)
            if not len(key):
                continue
            goes_on = (key[1:] == key[:-1]) & (following[:-1] == doc[1:]) & ~may_occur(pair[:-1], unlinked.value)
            starts = np.flatnonzero(np.insert(~goes_on, 0, True))
            sizes = np.diff(np.append(starts, len(key)))
            head = np.repeat(doc[starts], sizes)
            far = np.arange(len(key)) - np.repeat(starts, sizes) > 1
            yield pa.RecordBatch.from_arrays([pa.array(head[far]), pa.array(doc[far])], names=["a", "b"])
    pair = F.xxhash64(F.least("doc", "next"), F.greatest("doc", "next"))
    # Without a next document the own one stands there; it never follows in the same key but as a repeated row.
    rows = shared.select("key", "doc", F.coalesce("next", "doc").alias("next"), pair.alias("pair"))
    with shared_filter(failed.select(F.xxhash64("a", "b"))) as unlinked:
        return written(map_arrow(rows, run, "a long, b long").where("a <> b").distinct())


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose documents are in different classes."""
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"class_{side}")), side, "left")
    return pairs.where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).drop("class_a", "class_b")


def _overlap_bound(n1: np.ndarray, n2: np.ndarray, bits1: np.ndarray, bits2: np.ndarray) -> np.ndarray:
    """The most elements that two sets can share: each differing bit stands for at least one that they don't."""
    differing = np.bitwise_count(bits1 ^ bits2).sum(axis=1).astype(np.int64)
    return np.minimum((n1 + n2 - differing) // 2, np.minimum(n1, n2))


def _bits(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITMAP_WORDS)


def _promising(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bitmaps allow the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n1, n2 = batch.column(2).to_numpy(), batch.column(4).to_numpy()
            most = _overlap_bound(n1, n2, _bits(batch.column(3)), _bits(batch.column(5)))
            yield batch.select(["a", "b"]).filter(pa.array(_near_enough(n1, n2, most, percent)))

    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc").alias(side), F.col("n").alias(f"n_{side}"),
                                           F.col("bits").alias(f"bits_{side}")), side)
    return map_arrow(pairs.select("a", "b", "n_a", "bits_a", "n_b", "bits_b"), run, "a long, b long").distinct()


def _connecting(a: np.ndarray, b: np.ndarray, parents: dict[int, int]) -> list[int]:
    """Numbers of those links a-b that connect what ``parents``, which it updates, holds as separate."""
    def root(x: int) -> int:
        while (up := parents.setdefault(x, x)) != x:
            parents[x] = parents[up]
            x = up
        return x

    out = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parents[x] = y
            out.append(i)
    return out


def _other_pairs(keys: DataFrame, percent: int, every: bool) -> DataFrame:
    """(key, a, b): documents of one key but different classes whose bitmaps allow the similarity.

    Unless ``every`` pair is asked for, a key gives only as many as connect
    its classes: fewer than it has classes, however large they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            key, n, doc, group, place = (table[c].to_numpy() for c in ("key", "n", "doc", "class", "place"))
            bits = _bits(table["bits"])
            edges = np.flatnonzero(np.diff(key, prepend=key[0] - 1, append=key[-1] + 1))
            for first, last in zip(edges[:-1], edges[1:]):
                part = slice(first, last)
                for a, b in tiles(n[part], doc[part], group[part], (n - place)[part], bits[part]):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), key[first])), pa.array(np.minimum(a, b)),
                                                      pa.array(np.maximum(a, b))], names=["key", "a", "b"])

    def tiles(n: np.ndarray, doc: np.ndarray, group: np.ndarray, rest: np.ndarray,
              bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        kinds, sizes = np.unique(group, return_counts=True)
        if len(kinds) < 2:
            return
        largest = kinds[np.argmax(sizes)]
        probes = np.flatnonzero(group != largest)
        height = max(1, TILE // len(n))
        parents: dict[int, int] = {}
        for i in range(0, len(probes), height):
            rows = probes[i:i + height]
            low = int(np.searchsorted(n, n[rows[0]] * percent // 100))
            high = int(np.searchsorted(n, n[rows[-1]] * 100 // percent + 1, "right"))
            left, right = np.nonzero((group[rows, None] != group[None, low:high]) &
                                     ((group[None, low:high] == largest) | (rows[:, None] < np.arange(low, high))))
            left, right = rows[left], right + low
            early = _near_enough(n[left], n[right], np.minimum(rest[left], rest[right]), percent)
            left, right = left[early], right[early]
            most = _overlap_bound(n[left], n[right], bits[left], bits[right])
            good = _near_enough(n[left], n[right], most, percent)
            left, right = left[good], right[good]
            if not every:
                order = np.argsort((n[left] + n[right]) / np.maximum(1, most[good]), kind="stable")  # likeliest first
                left, right = left[order], right[order]
                some = _connecting(group[left], group[right], parents)
                left, right = left[some], right[some]
            yield doc[left], doc[right]
    return map_arrow(keys, run, "key long, a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the similarity, by exact intersection of their sets.

    Texts are joined and their sets formed after that: a set takes more than twice the room of its compressed text.
    """
    pairs = written(pairs)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc", "text"]).filter(pa.array(may_occur(batch.column(2).to_numpy(), wanted.value)))

    with shared_filter(pairs.select(F.xxhash64("a")).union(pairs.select(F.xxhash64("b")))) as wanted:
        texts = written(map_arrow(docs.select("doc", "text", F.xxhash64("doc")), collect, "doc long, text string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = pa.concat_arrays([batch.column(2), batch.column(3)]).dictionary_encode()
            sets, good = [], []
            for piece in pieces(distinct.dictionary):
                found, row_at = shingles(piece, k, True)
                sets += [np.unique(found[a:b]) for a, b in zip(row_at[:-1], row_at[1:])]
            for x, y in distinct.indices.to_numpy().reshape(2, -1).T:
                both = np.sort(np.concatenate([sets[x], sets[y]]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    joined = (pairs.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("y")), "b")
              .join(texts.select(F.col("doc").alias("a"), F.col("text").alias("x")), "a"))
    linked = written(map_arrow(joined.select("a", "b", "x", "y"), run, "a long, b long"))
    discard(pairs, texts)
    return linked


def near_duplicate_groups(docs: DataFrame, k: int = 5, percent: int = 80, text: str = "text",
                          doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Texts are lower-cased (A-Z) and split at white space.  Two documents link
    when their sets of k-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; a component is named after its smallest ``doc_id``.
    Texts without words, and null texts, link with nothing.  Rows that repeat
    a ``doc_id`` with the same text are kept.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(bucket_counts(docs, k, "text"))

    def sketch(found: list[np.ndarray]) -> list[pa.Array]:
        sets = [ordered_set(f, levels.value) for f in found]
        keys = [s[:len(s) - (percent * len(s) + 99) // 100 + 1] if len(s) else s for s in sets]
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([np.bitwise_xor.reduce(s * (s | np.uint64(1)), initial=np.uint64(0)) for s in sets],
                                  np.uint64).view(np.int64)),
                _packed([bitmap(s) for s in sets]),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)))]

    sketches = written(shingle_sets(docs, k, "text", "n long, digest long, bits binary, keys array<long>", sketch))
    levels.destroy()
    classes = written(sketches.where("n > 0").groupBy("n", "digest").agg(F.min("doc").alias("class")))
    with shared_filter(classes.select(F.xxhash64("class"))) as firsts:
        shared = written(_shared_keys(_first_copies(sketches, firsts), percent))
    neighbours = written(shared.where("next is not null").select(F.least("doc", "next").alias("a"), F.greatest("doc", "next").alias("b"))
                         .where("a <> b").distinct())
    bits = sketches.select("doc", "n", "bits").dropDuplicates(["doc"])
    links = _linked(_promising(neighbours, bits, percent), docs, k, percent)
    shortcuts = _shortcuts(shared, neighbours, links)
    groups = connected_components(links.union(shortcuts))
    undecided = _undecided_keys(shared, _apart(neighbours, groups))
    rows = _with_keys(shared.drop("next"), undecided)
    discard(links, shortcuts, neighbours, undecided, shared)
    for every in [False] * MERGES + [True]:
        mixed = rows.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("class", F.coalesce("component", "doc"))
        several = mixed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        mixed = mixed.drop("component").join(several.select("key"), "key", "left_semi").join(bits.select("doc", "bits"), "doc")
        tried = written(_other_pairs(_by_key(mixed), percent, every))
        links = _linked(tried.select("a", "b").distinct(), docs, k, percent)
        groups = connected_components(groups.toDF("a", "b").union(links))
        discard(links)
        if every:
            break
        # Where all pairs tried are in one class now, no other pair of the key can join two.
        apart = written(_apart(tried, groups).select("key"))
        if apart.isEmpty():
            break
        former, rows = rows, _with_keys(rows, apart)
        discard(former, tried, apart)
    return (sketches.join(classes, ["n", "digest"], "left")
            .join(groups.withColumnRenamed("node", "class"), "class", "left")
            .select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "class", "doc").alias("component_id")))
