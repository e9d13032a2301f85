"""How document filters overlap: what each removes alone, in every order, and its fair share.

Documents are counted by the set of filters they fail.  From these counts
the number that each *coalition* of filters removes is tabulated, 32 numbers
for five filters, and all figures follow from them:

* what a filter removes at a step is the difference between the coalition
  of the filters so far and the one before it;
* its Shapley value, the mean of that difference over all orders, solves a
  constrained least-squares problem: of all additive models whose shares add
  up to what all filters remove, the one nearest to the coalitions' numbers,
  weighted by the Shapley kernel.  The normal equations are solved in exact
  fractions.

Only counts leave the tasks, so a hot part or a text with many copies needs
no special care.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctus.llm.storage import written

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"


def shapley_weights(players: int) -> list[list[int]]:
    """By player, the factor of each coalition's value in the sum of the player's shares over all orders.

    Coalitions are bit sets.  The shares ``x`` minimise the sum of ``k(S) *
    (v(S) - x(S))**2`` over all proper coalitions ``S``, with kernel ``k(S) =
    (n - 1) / (comb(n, |S|) * |S| * (n - |S|))``, where ``x`` sums to
    ``v(all)``.  As ``x`` depends linearly on ``v``, the equations are solved
    once with all coalitions' values as right-hand sides.
    """
    n, full = players, (1 << players) - 1
    size = n + 1  # the shares and the multiplier of the constraint
    rows = [[Fraction(0)] * (size + full + 1) for _ in range(size)]
    for coalition in range(1, full):
        members = [i for i in range(n) if coalition >> i & 1]
        kernel = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            rows[i][size + coalition] += kernel
            for j in members:
                rows[i][j] += kernel
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][size + full] = Fraction(1)
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    weights = [[x * factorial(n) for x in row[size:]] for row in rows[:n]]
    assert all(x.denominator == 1 for row in weights for x in row)
    return [[int(x) for x in row] for row in weights]


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) for every document; bit i of ``fails`` is set if it fails the i-th filter.

    A: under 200 words.  B: under half of the words are different.  C: over
    3% of the characters are capitals A-Z.  D: holds any of ``#$%&*|``.
    E: the same text has a smaller doc_id.  A null text counts as empty.  A
    document without doc_id is no copy, and repeated rows aren't copies of
    each other.  ``part`` is the language, empty if null.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    n_words, distinct = F.size("_words"), F.size(F.array_distinct("_words"))
    capitals = F.octet_length(F.regexp_replace("_text", "[^A-Z]+", ""))
    tests = [n_words < 200, distinct * 100 < n_words * 50, capitals * F.lit(100) > F.char_length("_text") * 3,
             F.col("_text").rlike("[#$%&*|]")]
    fails = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("_text"), words.alias("_words"))
    judged = written(texts.select("doc_id", "part", fails.alias("fails"), F.unhex(F.sha2("_text", 256)).alias("digest")))
    # Joined by document, not by text, so that many copies of one text don't meet in a task.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", F.when(
        F.col("doc_id").isNotNull() & F.col("is_first").isNull(), F.col("fails") + 16).otherwise(F.col("fails")).alias("fails"))


def audit_filters(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there.

    ``judged`` has ``part``, ``fails`` (a bit for each letter of
    ``filters``), and the flags ``good`` and ``toxic``; null flags are false.
    ``shapley`` is the sum over all orders of what the filter removes.
    """
    count_by = [F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    cells = judged.groupBy("part", "fails").agg(*count_by)
    everyone = (1 << len(filters)) - 1

    def removed(counted: str) -> Column:
        """By coalition, the documents that fail one of its filters."""
        return F.array(*[F.coalesce(F.sum(F.when(F.col("fails").bitwiseAND(c) != 0, F.col(counted))), F.lit(0))
                         for c in range(everyone + 1)]).alias(f"{counted}_by")

    parts = cells.groupBy("part").agg(F.sum("n").alias("documents"), removed("n"), removed("good"), removed("toxic"))
    shares = [sum((F.col("n_by")[c] * w for c, w in enumerate(row) if w), F.lit(0)) for row in shapley_weights(len(filters))]
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[j] for j in order), step, i, before, before | 1 << i, 1 << i, everyone - (1 << i)))
            before |= 1 << i
    table = judged.sparkSession.createDataFrame(steps, "filter_order string, step int, i int, before int, after int, own int, others int")
    # One row for each part and filter, joined with the steps at which that filter stands.
    by_filter = parts.select("*", F.posexplode(F.array(*shares)).alias("i", "shapley"))
    return by_filter.join(table, "i").selectExpr(
        "part", "filter_order", "step", "documents - n_by[after] AS kept", "n_by[after] - n_by[before] AS removed",
        "n_by[own] - (n_by[after] - n_by[before]) AS redundant", f"n_by[{everyone}] - n_by[others] AS unique_fails",
        "good_by[after] - good_by[before] AS good_lost", "toxic_by[after] - toxic_by[before] AS toxic_lost", "shapley")


def with_labels(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """``judged`` with flags ``good`` and ``toxic`` of (doc_id, quality, toxic); a repeated label counts once."""
    flags = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return judged.join(flags, "doc_id", "left")
