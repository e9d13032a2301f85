"""Toxicity of text whose words may be disguised.

Words written with digits or signs for letters, stretched by repetition, or
spaced out are restored first: every character opens a few readings, and the
Viterbi path through them is the likeliest one under a character model of
all documents.  The restored words are then scored by how much more often
they occur in toxic than in other labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.characters import CAPITAL, DIGIT, ORDER, OTHER_LETTER, SYMBOLS, alphabet, count_grams, kneser_ney
from punctus.llm.codepoints import Piece, hashes, pieces, words
from punctus.llm.columns import Added, map_arrow, with_arrow_columns
from punctus.llm.storage import written

# Letters that digits and signs stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
            "!": "i", "|": "il", "€": "e", "+": "t"}
SEPARATORS = ".-_*~ "
SUBSTITUTED, DROPPED = 2.0, 1.0  # bits that a substitution, and a dropped repetition or separator, cost
PREFIXES = (4, 5)  # stems that stand for words not seen in training
MAX_LABELLED = 200_000  # most labelled documents that the word weights are learnt from
PRIOR_DOCS = 2.0

LEAST_EVIDENCE = 1.0
STRONGEST = 3  # words whose evidence makes a document's score


def restore(word: str, costs: np.ndarray) -> str:
    """The likeliest plain reading of a disguised word."""
    paths: dict[tuple[int, str], tuple[float, str]] = {(0, ""): (0.0, "")}
    table = alphabet()

    for i, c in enumerate(word):
        nexts: dict[tuple[int, str], tuple[float, str]] = {}

        def offer(state: int, last: str, cost: float, text: str) -> None:
            if cost < nexts.get((state, last), (np.inf, ""))[0]:
                nexts[state, last] = (cost, text)

        options = [(c, 0.0), *((r, SUBSTITUTED) for r in READINGS.get(c, ""))]
        repeated = i > 0 and word[i - 1] == c
        for (state, last), (cost, text) in paths.items():
            if c in SEPARATORS or repeated:
                offer(state, last, cost + DROPPED, text)
            for reading, extra in options:
                gram = state * SYMBOLS + int(table[ord(reading)])
                offer(gram % SYMBOLS ** (ORDER - 1), reading, cost + extra + float(costs[gram]), text + reading)
        paths = nexts
    return min(paths.values())[1]


def _disguised(piece: Piece, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words with a letter and, inside, a digit or sign or the same letter three times."""
    chars = piece.chars
    kind = alphabet()[chars]
    letter = (kind >= 1) & (kind <= CAPITAL)
    odd = ~letter
    odd[2:] |= (chars[2:] == chars[1:-1]) & (chars[1:-1] == chars[:-2])
    sums = np.concatenate([[0], np.cumsum(odd)])
    letters = np.concatenate([[0], np.cumsum(letter)])
    return (sums[ends] > sums[starts]) & (letters[ends] > letters[starts])


def _features(piece: Piece, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all restored words and their stems, the row of each, and the number of its word."""
    starts, ends, rows = words(piece)
    kind = alphabet()[piece.chars]
    solid = np.flatnonzero((kind >= 1) & (kind <= DIGIT) | (kind == OTHER_LETTER))
    # Signs around a word are punctuation, but for those that stand for a letter before it.
    last = np.searchsorted(solid, ends, "left") - 1
    first = np.searchsorted(solid, starts, "left")
    good = np.flatnonzero(last >= first) if len(solid) else np.empty(0, np.int64)
    starts, ends, rows = starts[good], solid[last[good]] + 1, rows[good]
    lead = np.isin(piece.chars[starts], [ord(c) for c in READINGS])
    starts = np.where(lead, starts, solid[first[good]]) if len(good) else starts
    found = [hashes(piece.chars, starts, ends, True)]
    found += [hashes(piece.chars, starts, np.minimum(ends, starts + n), True) for n in PREFIXES]
    owner, number = [rows] * len(found), [np.arange(len(rows))] * len(found)
    text, new = None, []
    for i in np.flatnonzero(_disguised(piece, starts, ends)):
        text = text or piece.chars.tobytes().decode("utf-32-le")
        new.append((int(rows[i]), text[starts[i]:ends[i]]))
    alone = np.flatnonzero(ends - starts == 1)
    runs = np.split(alone, np.flatnonzero((np.diff(alone) != 1) | (np.diff(rows[alone]) != 0)) + 1)
    for run in runs:
        if len(run) > 2:
            text = text or piece.chars.tobytes().decode("utf-32-le")
            new.append((int(rows[run[0]]), " ".join(text[starts[i]] for i in run)))
    if new:
        known: dict[str, list[str]] = {}
        plain = []
        for row, word in new:
            if word not in known:
                known[word] = restore(word.lower(), costs).split()
            plain += [(row, w) for w in known[word]]
        chars = np.frombuffer("".join(w for _, w in plain).encode("utf-32-le"), np.uint32)
        closes = np.cumsum([len(w) for _, w in plain])
        begins = closes - [len(w) for _, w in plain]
        for n in (1 << 30, *PREFIXES):
            found.append(hashes(chars, begins, np.minimum(closes, begins + n), True))
            owner.append(np.array([row for row, _ in plain], np.int64))
            number.append(len(rows) + np.arange(len(plain)))
    return np.concatenate(found), np.concatenate(owner), np.concatenate(number)


@dataclass
class ToxicityModel:
    """The character model, the evidence of words by their hash, and how a document's evidence becomes a score."""

    costs: np.ndarray
    words: np.ndarray
    evidence: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def total(self, piece: Piece) -> np.ndarray:
        """For every row, the summed evidence of its STRONGEST words."""
        found, rows, number = _features(piece, self.costs)
        if not len(self.words) or not len(found):
            return np.zeros(len(piece.rows) - 1)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        hit = np.flatnonzero(self.words[at] == found)
        order = hit[np.lexsort((-self.evidence[at[hit]], number[hit], rows[hit]))]
        order = order[np.diff(number[order], prepend=-1) != 0]  # the strongest evidence of each word
        order = order[np.lexsort((-self.evidence[at[order]], rows[order]))]
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order = order[rank < STRONGEST]
        return np.bincount(rows[order], self.evidence[at[order]], minlength=len(piece.rows) - 1).astype(np.float64)


def _evidence(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    """``docs`` without ``text`` but with its summed ``evidence``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], Added]:
        def run(column: pa.Array) -> Added:
            for piece in pieces(column):
                total = shared.value.total(piece)
                yield len(total), [pa.array(total, pa.float64())]
        return run
    return with_arrow_columns(docs, text, "evidence double", start, False)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from all ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most about MAX_LABELLED labels are used, few enough to be broadcast.
    Three in four give the words' evidence, the others the scale of the score.
    """
    costs = kneser_ney(count_grams(docs))
    share = MAX_LABELLED / max(1, labels.count())
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    labels = labels.where(part < share * (1 << 20)).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), (part % 4 == 0).alias("scale"))
    labelled = written(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").drop("doc_id"))
    shared = docs.sparkSession.sparkContext.broadcast(costs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for piece in pieces(batch.column(0)):
                found, rows, _ = _features(piece, shared.value)
                order = np.lexsort((found, rows))
                found, rows = found[order], rows[order]
                new = (np.diff(rows, prepend=-1) != 0) | np.insert(found[1:] != found[:-1], 0, True)[:len(found)]
                found, labels = found[new], toxic[piece.first_row + rows[new]]
                word, at = np.unique(found, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(np.bincount(at, labels, len(word)).astype(np.int64)),
                     pa.array(np.bincount(at, minlength=len(word)))], names=["word", "toxic", "n"])

    learnt = labelled.where("not scale").select("text", "toxic")
    sizes = learnt.groupBy("toxic").count().collect()
    toxic_docs, clean_docs = (sum(r["count"] for r in sizes if r["toxic"] == label) for label in (1, 0))
    ratio = F.log((F.col("toxic") / (toxic_docs + 1)) / ((F.col("n") - F.col("toxic") + PRIOR_DOCS) / (clean_docs + 1)))
    words_found = (map_arrow(learnt, count, "word long, toxic long, n long").groupBy("word")
                   .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where("toxic > 1")
                   .select("word", ratio.alias("evidence")).where(F.col("evidence") > LEAST_EVIDENCE).toArrow())
    hashed = words_found["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashed)
    model = ToxicityModel(costs, hashed[order], words_found["evidence"].to_numpy()[order])
    scale = _evidence(labelled.where("scale").select("text", "toxic"), model, "text").toArrow()
    model.slope, model.offset = _logistic(scale["evidence"].to_numpy(), scale["toxic"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, kept finite by a small penalty.

    One clean text without evidence is added, so nothing counts as toxic where there are no labels.
    """
    x, y = np.append(x, 0.0), np.append(y, 0)
    design = np.stack([x, np.ones(len(x))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on).

    Null and empty texts score like a text without any known word.
    """
    score = 1 / (1 + F.exp(-(F.col("evidence") * model.slope + model.offset)))
    return (_evidence(docs, model, text).withColumn("score", score)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("evidence"))
