"""Quality of text by its perplexity under a character model of trusted text.

A document is accepted unless its perplexity exceeds that of nearly all
trusted documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.codepoints import pieces
from punctus.llm.columns import map_arrow
from punctus.llm.gram_tables import count_grams, gram_hashes, gram_lines, gram_texts, grams, kneser_ney
from punctus.llm.storage import written

# Share of trusted documents that a threshold accepts, and how far above their perplexity it lies, in bits.
QUANTILE, MARGIN = 0.99, 0.15
# A text's mean cost is formed with so many characters of average cost added, as few characters prove little.
PRIOR_CHARACTERS = 60
# Costs of so many grams at most are sent to all tasks.  Texts are joined with the costs of all rarer ones.
FREQUENT = 1 << 19


def _frequent(costs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and costs of the grams that occur most often."""
    level = F.floor(F.log2("n")).cast("int")
    room, least = FREQUENT, 64
    for row in costs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.level
    rows = costs.where(level >= least).select("gram", "bits").toArrow()
    hashed = gram_hashes(gram_lines(rows["gram"]))
    order = np.argsort(hashed)
    return hashed[order], rows["bits"].to_numpy()[order]


def with_perplexity(docs: DataFrame, costs: DataFrame, usual: float, text: str = "text") -> DataFrame:
    """``docs`` with column ``bits``: the mean bits a character, the logarithm of the perplexity.

    ``costs`` (gram, n, bits) holds every gram of ``docs`` and how often it
    occurs there.  ``usual`` is the mean of trusted text, and the value of
    empty and null texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(costs))
    key = F.xxhash64(F.coalesce(text, F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, bits = shared.value
        for batch in batches:
            for piece in pieces(batch.column(1)):
                lines, row_at = grams(piece)
                wanted = gram_hashes(lines)
                at = np.minimum(np.searchsorted(hashed, wanted), max(0, len(hashed) - 1))
                known = hashed[at] == wanted if len(hashed) else np.zeros(len(wanted), bool)
                total = np.concatenate([[0], np.cumsum(np.where(known, bits[at], 0) if len(bits) else np.zeros(len(wanted)))])
                rare_at = np.concatenate([[0], np.cumsum(~known)])[row_at].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first_row, len(row_at) - 1), pa.array(np.diff(row_at)),
                     pa.array(np.diff(total[row_at])), pa.ListArray.from_arrays(pa.array(rare_at), gram_texts(lines[~known]))],
                    names=["key", "grams", "bits", "rare"])

    found = written(map_arrow(docs.select(key.alias("key"), text), run, "key long, grams long, bits double, rare array<string>"))
    rare = found.select("key", F.explode("rare").alias("gram")).join(costs.select("gram", "bits"), "gram")
    parts = found.select("key", F.lit(1).alias("texts"), "grams", "bits").union(
        rare.select("key", F.lit(0), F.lit(0).cast("long"), "bits"))
    # Copies of a text add up to a multiple of its sums.
    means = parts.groupBy(F.col("key").alias("_key")).agg(
        ((F.sum("bits") / F.sum("texts") + PRIOR_CHARACTERS * usual) / (F.sum("grams") / F.sum("texts") + PRIOR_CHARACTERS))
        .alias("bits"))
    return docs.drop("bits").withColumn("_key", key).join(means, "_key").drop("_key")


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with ``bits``, the ``most`` allowed in the document's language, and ``accepted``.

    ``docs`` needs doc_id, text and lang; ``trusted`` holds the doc_id of
    trusted documents.  A model of other languages says nothing about a language
    without trusted documents, so all of its documents are accepted, as are
    empty texts.
    """
    trusted = trusted.select("doc_id").distinct()
    counts, asked = written(count_grams(docs, trusted)), written(count_grams(docs))
    costs = written(asked.join(kneser_ney(counts, asked), "gram"))
    usual = counts.join(costs.drop("n"), "gram").agg(F.sum(F.col("n") * F.col("bits")) / F.sum("n")).first()[0] or 0.0
    scored = with_perplexity(docs.drop("most", "accepted"), costs, usual)
    language = F.coalesce("lang", F.lit(""))
    sample = written(scored.select("doc_id", language.alias("l"), "bits")).join(trusted, "doc_id", "left_semi")
    limits = {r.l: r.most + MARGIN for r in
              sample.groupBy("l").agg(F.percentile_approx("bits", QUANTILE, 10_000).alias("most")).collect()}
    most = F.lit(float("inf"))
    for name, limit in limits.items():
        most = F.when(language == name, F.lit(limit)).otherwise(most)
    return scored.withColumn("most", most).withColumn("accepted", F.col("bits") <= F.col("most"))
