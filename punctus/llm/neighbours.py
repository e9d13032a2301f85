"""Nearest vectors by inner product through balanced posting lists.

Centroids are fitted on a bounded sample.  Every vector goes to the list of
its nearest centroid and, near a boundary, to those about as close.  A
query finds its nearest centroids by walking a neighbour graph that each
task keeps in memory, and searches the lists whose distance isn't much above
the smallest.  How many lists that takes grows with the table: it is measured
on some queries, whose true neighbours a scan of all vectors finds.  Long lists
are searched in parts, so no task gets a whole hot list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctus.llm.columns import map_arrow
from punctus.llm.storage import written

SAMPLE = 50_000  # most vectors that centroids are fitted on
LIST_LENGTH = 500  # vectors per list aimed at; MAX_LISTS bounds what tasks hold of the centroids
MAX_LISTS = 1 << 15
LINKS, BEAM = 16, 64
COPIES, BOUNDARY = 4, 1.05  # most lists of a vector, and how much farther than the nearest they may be
LISTS_SEARCHED, SEARCH_RATIO = 32, 1.5  # the same for the lists that a query searches, unless RECALL takes more
RECALL, TRIAL_QUERIES = 0.93, 256  # share of true neighbours to find, somewhat above 0.9 as few queries are tried


@dataclass
class CentroidGraph:
    """Centroids, each linked with its nearest others and with some random ones."""

    points: np.ndarray
    links: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, lists: int, seed: int = 7) -> CentroidGraph:
        """k-means in which a centroid's distance grows with the number of vectors it has, so lists stay balanced."""
        draw = np.random.default_rng(seed)
        points = sample[draw.choice(len(sample), min(lists, len(sample)), replace=False)]
        load = np.ones(len(points))
        for _ in range(10):
            sums, counts = np.zeros_like(points), np.zeros(len(points))
            for part in np.array_split(sample, len(sample) // 2048 + 1):
                distances = (points ** 2).sum(axis=1) - 2 * part @ points.T + 1
                nearest = np.argmin(distances + 0.05 * np.abs(distances).mean() * np.log(load), axis=1)
                np.add.at(sums, nearest, part)
                counts += np.bincount(nearest, minlength=len(points))
            used = counts > 0
            points[used] = sums[used] / counts[used, None]
            load = np.maximum(1, counts)
        links = np.empty((len(points), min(2 * LINKS, len(points))), np.int64)
        links[:] = draw.integers(0, len(points), links.shape)
        near = min(LINKS, len(points))
        for first in range(0, len(points), 1024):
            part = points[first:first + 1024]
            distances = (points ** 2).sum(axis=1) - 2 * part @ points.T
            links[first:first + 1024, :near] = np.argpartition(distances, near - 1, axis=1)[:, :near]
        return CentroidGraph(points, links)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """The distance of every vector to every centroid."""
        squares = (vectors ** 2).sum(axis=1)[:, None] + (self.points ** 2).sum(axis=1) - 2 * vectors @ self.points.T
        return np.sqrt(np.maximum(0, squares))

    def nearest(self, vectors: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, centroid) for at most ``most`` close centroids, none farther than ``ratio`` times the nearest."""
        if most > BEAM:  # a walk this wide would visit most centroids
            distances = self.distances(vectors)
            order = np.argsort(distances, axis=1)[:, :most]
            close = np.take_along_axis(distances, order, axis=1)
            vector, rank = np.nonzero(close <= ratio * close[:, :1] + 1e-9)
            return vector, order[vector, rank]
        width = min(BEAM, len(self.points))
        entries = np.linspace(0, len(self.points) - 1, width).astype(np.int64)
        beam = np.tile(entries, (len(vectors), 1))
        sizes = (self.points ** 2).sum(axis=1)
        own = (vectors ** 2).sum(axis=1)[:, None]
        while True:
            reached = np.sort(np.concatenate([beam, self.links[beam[:, :LINKS]].reshape(len(beam), -1)], axis=1), axis=1)
            distances = own + sizes[reached] - 2 * np.einsum("qd,qcd->qc", vectors, self.points[reached])
            distances[:, 1:][reached[:, 1:] == reached[:, :-1]] = np.inf
            order = np.argsort(distances, axis=1, kind="stable")[:, :width]
            new = np.take_along_axis(reached, order, axis=1)
            if (new == beam).all():
                break
            beam = new
        close = np.sqrt(np.maximum(0, np.take_along_axis(distances, order, axis=1)[:, :most]))
        vector, rank = np.nonzero(np.isfinite(close) & (close <= ratio * close[:, :1] + 1e-9))
        return vector, beam[vector, rank]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def _lists(rows: DataFrame, graph: CentroidGraph, longest: float, query: bool, limits: tuple[int, float]) -> DataFrame:
    """``rows`` (id, vector) once for each list it belongs to or searches."""
    shared = rows.sparkSession.sparkContext.broadcast(graph)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                vectors = _matrix(part.column(1))
                # One more dimension makes all vectors equally long: the largest inner product is then the nearest.
                extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1)))
                at, found = shared.value.nearest(np.column_stack([vectors, extra]), *limits)
                yield pa.RecordBatch.from_arrays([pa.array(found), *part.take(pa.array(at)).columns], names=["list", "id", "vector"])
    return map_arrow(rows, run, "list long, id long, vector binary")


def _true_neighbours(candidates: DataFrame, ids: np.ndarray, matrix: np.ndarray, k: int) -> DataFrame:
    """(query, id): the ``k`` nearest candidates of a few queries, by a scan of all."""
    shared = candidates.sparkSession.sparkContext.broadcast((ids, matrix))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, asked = shared.value
        best, found = np.full((len(own), k), -np.inf), np.zeros((len(own), k), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                some = part.column(0).to_numpy()
                scores = asked @ _matrix(part.column(1)).T
                scores[own[:, None] == some[None, :]] = -np.inf
                scores = np.concatenate([best, scores], axis=1)
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                found = np.take_along_axis(np.concatenate([found, np.broadcast_to(some, (len(own), len(some)))], axis=1), top, axis=1)
                best = np.take_along_axis(scores, top, axis=1)
        query, at = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found[query, at]), pa.array(best[query, at])],
                                         names=["query", "id", "score"])

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (map_arrow(candidates, scan, "query long, id long, score double")
            .withColumn("r", F.row_number().over(by_score)).where(F.col("r") <= k).select("query", "id"))


def _search_limits(candidates: DataFrame, postings: DataFrame, wanted: DataFrame, graph: CentroidGraph, k: int) -> tuple[int, float]:
    """How many lists queries search, and up to which ratio of distances, to find RECALL of their true neighbours."""
    trial = wanted.orderBy(F.xxhash64("id"), "id").limit(TRIAL_QUERIES).toArrow()
    if not trial.num_rows:
        return LISTS_SEARCHED, SEARCH_RATIO
    matrix = _matrix(trial["vector"])
    true = _true_neighbours(candidates, trial["id"].to_numpy(), matrix, k)
    held = postings.select("list", "id").join(F.broadcast(true), "id").select("query", "id", "list").toArrow()
    if not held.num_rows:
        return LISTS_SEARCHED, SEARCH_RATIO
    query, vector, lists = (held[c].to_numpy() for c in ("query", "id", "list"))
    distances = graph.distances(np.column_stack([matrix, np.zeros(len(matrix))]))
    ranks = np.argsort(np.argsort(distances, axis=1), axis=1)[query, lists] + 1
    pair = np.unique(np.stack([query, vector]), axis=1, return_inverse=True)[1].reshape(-1)

    def needed(ranks: np.ndarray) -> float:
        first = np.full(pair.max() + 1, np.inf)
        np.minimum.at(first, pair, ranks)  # a neighbour is found in the first of its lists
        return np.sort(first)[int(np.ceil(RECALL * len(first))) - 1]

    close = distances[query, lists] <= SEARCH_RATIO * distances.min(axis=1)[query]
    most, ratio = needed(np.where(close, ranks, np.inf)), SEARCH_RATIO
    if np.isinf(most):
        most, ratio = needed(ranks.astype(float)), np.inf
    return max(LISTS_SEARCHED, int(most)), ratio


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product for every query.

    Both tables have vec_id and embedding; a query's own row is no candidate.
    Ties go to the smaller vec_id.  Vectors that are null, zero, of another
    length than most, or hold null or non-finite components take no part.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(i, np.array(v, np.float64)) for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    if v and None not in v]
            kept = [(i, v) for i, v in kept if np.isfinite(v).all() and v.any()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in kept], pa.int64()), pa.array([v.astype("<f8").tobytes() for _, v in kept], pa.binary()),
                 pa.array([float(np.linalg.norm(v)) for _, v in kept], pa.float64())], names=["id", "vector", "norm"])

    packed = written(map_arrow(vectors.select("vec_id", "embedding"), pack, "id long, vector binary, norm double"))
    schema = "query_id long, rank int, vec_id long, score double"
    size = packed.groupBy(F.length("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    packed = packed.where(F.length("vector") == size["size"])
    longest, n = packed.agg(F.max("norm"), F.count("*")).first()
    # Of equal vectors, only the k + 1 smallest ids can be among the nearest of any query.
    equal = Window.partitionBy("vector").orderBy("id")
    candidates = written(packed.withColumn("r", F.row_number().over(equal)).where(F.col("r") <= k + 1).select("id", "vector"))
    n = candidates.count()
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < min(1.0, SAMPLE / n) * (1 << 20)
    sample = _matrix(candidates.where(part).orderBy("id").limit(2 * SAMPLE).toArrow()["vector"])
    sample = np.column_stack([sample, np.sqrt(np.maximum(0, longest ** 2 - (sample ** 2).sum(axis=1)))])
    graph = CentroidGraph.fit(sample, int(np.clip(n // LIST_LENGTH, 1, MAX_LISTS)))

    postings = written(_lists(candidates, graph, longest, False, (COPIES, BOUNDARY)))
    parts = postings.groupBy("list").agg(F.ceil(F.count("*") / (8 * LIST_LENGTH)).cast("long").alias("parts"))
    wanted = packed.join(queries.select(F.col("vec_id").alias("id")).distinct(), "id", "left_semi").select("id", "vector")
    limits = _search_limits(candidates, postings, wanted, graph, k)
    searched = (_lists(wanted, graph, longest, True, limits).join(parts, "list")
                .select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "vector"))
    listed = postings.join(parts, "list").select("list", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "vector")

    def compare(lists: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if lists.num_rows and asked.num_rows:
            ids, matrix = lists["id"].to_numpy(), _matrix(lists["vector"])
            for first in range(0, asked.num_rows, 1024):
                some = asked.slice(first, 1024)
                own = some["id"].to_numpy()
                scores = np.einsum("qd,cd->qc", _matrix(some["vector"]), matrix)
                scores[own[:, None] == ids[None, :]] = -np.inf
                order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]
                best = np.take_along_axis(scores, order, axis=1)
                query, rank = np.nonzero(np.isfinite(best))
                out.append(pa.table({"query_id": own[query], "vec_id": ids[order[query, rank]], "score": best[query, rank]}))
        empty = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]).empty_table()
        return pa.concat_tables([empty, *out])

    found = (listed.groupBy("list", "part").cogroup(searched.groupBy("list", "part"))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    # Finds of one vector in several lists share their dense rank, so tasks can drop all below the k-th before the shuffle.
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.dense_rank().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score").distinct())
