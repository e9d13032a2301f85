"""Leaked credentials: fixed patterns, and character Markov models that tell random strings from identifiers.

Two first-order character models, one of random strings and one of
ordinary identifiers, are counted from labelled samples.  A long string is
reported when its mean log-likelihood ratio per character pair exceeds a
threshold.  Main path: built-in SQL functions only.  A null or empty text
has no spans.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.spans import Kind, merged_spans, spans_text, with_spans

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

_ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")

BASE_KINDS = [
    Kind("assign", _ASSIGN, "char_length(regexp_extract({m}, " + "{assign}" + ", 1)) >= 6"),
    Kind("access", r"AKIA[A-Z0-9]{16,}+"),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
]

# Strings the models judge: long enough for a stable mean over character pairs.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
THRESHOLD = 0.5


def _base_kinds() -> list[Kind]:
    from punctus.functions.text import sql_literal
    return [Kind(k.name, k.pattern, k.confirm.replace("{assign}", sql_literal(_ASSIGN))) for k in BASE_KINDS]


def train_string_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from ``samples`` (value string, random boolean).

    Entry ``i * len(ALPHABET) + j`` compares how likely character j follows
    character i in random strings and in identifiers.  Pairs are smoothed by
    how often j occurs at all, and that by one count for every character, so
    without random samples that model is uniform.  The driver
    receives at most two counts per pair of the alphabet.
    """
    n = len(ALPHABET)
    pairs = samples.select("random", F.explode(F.expr(
        "transform(sequence(1, greatest(char_length(value) - 1, 1)), i -> substring(value, i, 2))")).alias("pair"))
    counts = [[[0] * n for _ in range(n)] for _ in range(2)]
    for row in pairs.groupBy("random", "pair").count().where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect():
        counts[int(row["random"])][ALPHABET.index(row["pair"][0])][ALPHABET.index(row["pair"][1])] += row["count"]

    def log_probabilities(pair_counts: list[list[int]]) -> list[float]:
        seen = [1 + sum(row[j] for row in pair_counts) for j in range(n)]
        return [math.log((row[j] + n * seen[j] / sum(seen)) / (sum(row) + n)) for row in pair_counts for j in range(n)]

    usual, random = map(log_probabilities, counts)
    return [r - u for r, u in zip(random, usual)]


def labelled_strings(docs: DataFrame, max_docs: int = 20_000, text: str = "text") -> DataFrame:
    """Labelled samples from at most about ``max_docs`` documents.

    Values behind fixed secret patterns are random strings, other words of
    at least eight letters are identifiers.
    """
    every = max(1, docs.count() // max_docs)
    part = docs.where(F.pmod(F.xxhash64(text), F.lit(every)) == 0).select(F.col(text).alias("t"))
    secret = F.concat(F.regexp_extract_all("t", F.lit(_ASSIGN), F.lit(1)),
                      F.regexp_extract_all("t", F.lit(BASE_KINDS[1].pattern), F.lit(0)),
                      F.regexp_extract_all("t", F.lit(BASE_KINDS[2].pattern), F.lit(0)))
    usual = F.regexp_extract_all("t", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{8,}+(?![0-9+/=])"), F.lit(0))
    return (part.select(F.explode(secret).alias("value")).where("char_length(value) >= 16")
            .select("value", F.lit(True).alias("random"))
            .union(part.select(F.explode(usual).alias("value")).select("value", F.lit(False).alias("random"))))


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``assign, access, hex, random`` (arrays of ``struct<s, e, m>``) and ``found``.

    ``random`` holds strings the models call random that no fixed pattern
    covers.  Columns of ``docs`` with one of these names are replaced.
    """
    names = [k.name for k in BASE_KINDS] + ["random"]
    clean = docs.drop(*names, "found", "_body", "_llr").withColumn("_body", F.coalesce(F.col(text), F.lit("")))
    spans = with_spans(clean, "_body", [*_base_kinds(), Kind("random", CANDIDATE)])
    n = len(ALPHABET)
    spans = spans.withColumn("_llr", F.lit(model))
    covered = " or ".join(f"exists({k.name}, y -> y.s < x.e and x.s < y.e)" for k in BASE_KINDS)
    mean = f"""aggregate(sequence(1, char_length(x.m) - 1), 0D, (t, i) -> t + element_at(_llr,
        {n} * (instr('{ALPHABET}', substring(x.m, i, 1)) - 1) + instr('{ALPHABET}', substring(x.m, i + 1, 1))))
        / (char_length(x.m) - 1)"""
    return (spans.withColumn("random", F.expr(
                f"filter(random, x -> case when {covered} then false else {mean} > {threshold}D end)"))
            .withColumn("found", merged_spans(names)).drop("_body", "_llr"))


def secrets_report(docs: DataFrame, model: list[float]) -> DataFrame:
    """Per document: counts per fixed pattern, a digest of their spans, and all spans."""
    found = find_secrets(docs.select("doc_id", "text"), model)
    base = [k.name for k in BASE_KINDS]
    return (found.withColumn("_base", merged_spans(base))
            .select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
                    F.sha2(spans_text("_base"), 256).alias("base_sha256"), spans_text("found").alias("spans")))
