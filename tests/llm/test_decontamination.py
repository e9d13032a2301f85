"""Planted benchmark items, whole and changed."""

import random

import pytest

from punctus.llm import decontamination
from punctus.llm.decontamination import find_benchmark_items
from tests.llm.rows import ODD_TEXTS, documents


def test_planted_items_are_found_and_others_left_alone(spark):
    draw = random.Random(4)
    text = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = [text(n) for n in (3, 15, 20, 40, 58, 70, 130)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)] + [(90, None), (91, " ")],
                                      "item_id long, text string")
    texts, expected = list(ODD_TEXTS), set()
    for i, words in enumerate(items):
        expected |= {(len(texts), i), (len(texts) + 1, i)}
        texts += [" ".join(text(50) + words + text(30)), "\n".join(words).upper()]
    changed = list(items[6])
    changed[60] = "other"
    expected.add((len(texts), 6))
    texts += [" ".join(text(9) + changed), " ".join(items[3][:20] + text(40)), " ".join(text(500))]
    found = find_benchmark_items(documents(spark, texts, item_id="clash"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert all(r.start_word in (0, 9, 50) and 0.8 <= r.similarity <= 1 for r in found)


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert find_benchmark_items(documents(spark, []), benchmark).count() == 0
    assert find_benchmark_items(documents(spark, ["a"]), benchmark.where("false")).count() == 0


def most_similar(items, document, k=5):
    """By item: the highest weighted similarity of any stretch of the document as long as the item."""
    cut = lambda words: {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}
    sets, best = [cut(words) for words in items], {}
    for i, own in enumerate(sets):
        weight = {s: (1 + 1 / sum(s in other for other in sets)) / 2 for s in own}
        whole = sum(weight.values())
        for start in range(max(1, len(document) - len(items[i]) + 1)):
            stretch = cut(document[start:start + len(items[i])])
            shared = sum(weight[s] for s in own & stretch)
            best[i] = max(best.get(i, 0), shared / (whole + whole / len(own) * len(stretch - own)))
    return best


@pytest.mark.parametrize("at_once", [20_000, 1])
def test_items_that_share_a_passage_equal_a_search_of_every_stretch(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
    draw = random.Random(8)
    text = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    passage = text(40)
    items = [passage + text(30) for _ in range(10)]
    texts = []
    for i, changed in enumerate((5, 20, 39, 45, 60, 69)):
        words = list(items[i])
        words[changed] = "other"
        texts.append(text(20) + words + text(20))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = find_benchmark_items(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    expected = {(d, i): s for d, t in enumerate(texts) for i, s in most_similar(items, t).items() if s >= 0.8}
    assert {(d, d) for d in range(6)} <= expected.keys()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(expected)
