"""Removal of repeated passages against a search of every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from punctus.llm import passages
from punctus.llm.passages import remove_repeated_passages
from tests.llm.rows import ODD_TEXTS, documents


@pytest.mark.parametrize("stretches", [1 << 13, 3])  # with 3, most phrases are hot
def test_removed_words_equal_a_search_of_every_window(spark, monkeypatch, stretches):
    monkeypatch.setattr(passages, "STRETCHES", stretches)
    draw = random.Random(7)
    phrases = [[f"w{draw.randrange(500)}" for _ in range(draw.randrange(5, 40))] for _ in range(12)]
    texts = ODD_TEXTS + ["a " * 70, "again " * 19, "again " * 20]
    texts += ["\n".join(" ".join(draw.choice(phrases)) for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            gone |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    found = remove_repeated_passages(documents(spark, texts, kept="clash"))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected


def test_a_frequent_line_between_ever_different_words(spark):
    n = 100_000
    line = " ".join(f"line{i}" for i in range(19))
    own = lambda side: F.expr(f"array_join(transform(sequence(1, 15), i -> concat('{side}', id % {n - 10}, '_', i)), ' ')")
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat_ws(" ", own("a"), F.lit(line), own("b"), "id").alias("text"))
    found = remove_repeated_passages(docs).where("n_removed > 0").collect()  # the last ten repeat the first ten
    assert {r.doc_id: r.n_removed for r in found} == {i: 49 for i in range(n - 10, n)}


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_every_row_gives_one_row_though_ids_repeat(spark):
    long, other = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    rows = [(5, long), (5, other), (5, long), (7, "c " + long), (7, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept) for r in found) == [
        (5, 0, long), (5, 0, long), (5, 0, other), (7, 0, ""), (7, 30, "c")]
